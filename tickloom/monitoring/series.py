"""Rebuild gateway metric series from logs and render them in the Prometheus text format."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    lit,
    replace,
    when,
)

from tickloom.monitoring.latency import histogram
from tickloom.session import checkpoint
from tickloom.store.online import get_unexpired_entries

# Label names per metric, mapped by position to `label_1` through `label_3`.
METRIC_LABELS = {
    "predictions_total": ("symbol", "prediction"),
    "latency_seconds_bucket": ("le",),
    "latency_seconds_count": (),
    "latency_seconds_sum": (),
    "http_requests_total": ("method", "path", "status"),
    "feature_freshness_seconds": ("symbol",),
    "drift_score": (),
}
_LABEL_COLUMNS = ("label_1", "label_2", "label_3")
_ESCAPES = (("\\", "\\\\"), ('"', '\\"'), ("\n", "\\n"), ("\r", "\\r"))


def as_series(df: DataFrame, metric: str, value_col: str) -> DataFrame:
    """Convert a DataFrame with one column per metric label to the common series schema."""
    label_values = [
        coalesce(col(name).cast("string"), lit("")) for name in METRIC_LABELS[metric]
    ]
    label_values += [lit("")] * (len(_LABEL_COLUMNS) - len(label_values))
    label_cols = [
        label_value.alias(name)
        for name, label_value in zip(_LABEL_COLUMNS, label_values)
    ]
    return df.select(
        lit(metric).alias("metric"),
        *label_cols,
        col(value_col).cast("double").alias("value"),
    )


def gateway_series(
    prediction_log: DataFrame, access_log: DataFrame, online_entries: DataFrame
) -> DataFrame:
    """Build the prediction and request counters, latency histogram and freshness of each unexpired online entry."""
    buckets = checkpoint(histogram(prediction_log))
    inf_bucket = buckets.filter(col("le") == "+Inf")
    series_dfs = [
        as_series(
            prediction_log.groupBy("symbol", "prediction").count(),
            "predictions_total",
            "count",
        ),
        as_series(buckets, "latency_seconds_bucket", "bucket_count"),
        as_series(inf_bucket, "latency_seconds_count", "total_count"),
        as_series(inf_bucket, "latency_seconds_sum", "sum_seconds"),
        as_series(
            access_log.groupBy("method", "path", "status").count(),
            "http_requests_total",
            "count",
        ),
        as_series(
            get_unexpired_entries(online_entries),
            "feature_freshness_seconds",
            "age_seconds",
        ),
    ]
    return reduce(DataFrame.unionByName, series_dfs)


def format_prometheus_lines(series: DataFrame) -> DataFrame:
    """Format each series as a `line` of the form `name{label="text",...} value`."""
    label_exprs = [
        when(col("metric") == metric, _format_labels(label_names))
        for metric, label_names in METRIC_LABELS.items()
        if label_names
    ]
    escaped_df = series.withColumns(
        {name: _escape_label_value(col(name)) for name in _LABEL_COLUMNS}
    )
    line = concat(
        "metric", coalesce(*label_exprs, lit("")), lit(" "), col("value").cast("string")
    )
    return escaped_df.select(line.alias("line"))


def _format_labels(label_names: tuple[str, ...]) -> Column:
    template = ",".join(f'{name}="%s"' for name in label_names)
    return format_string(f"{{{template}}}", *_LABEL_COLUMNS[: len(label_names)])


def _escape_label_value(value: Column) -> Column:
    for character, replacement in _ESCAPES:
        value = replace(value, lit(character), lit(replacement))
    return value

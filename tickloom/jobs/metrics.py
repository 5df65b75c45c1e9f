"""Jobs that export metric series as Prometheus text files for a metrics collector."""

from pyspark.sql import DataFrame

from tickloom.monitoring.series import gateway_series, format_prometheus_lines
from tickloom.session import checkpoint
from tickloom.sources import files
from tickloom.sources.tables import Table


def write_series(series: DataFrame, output: str) -> None:
    """Overwrite the `metrics` text files in `output` with one line per series."""
    table = Table(
        series.sparkSession,
        files.join_path(output, "metrics"),
        "line string",
        file_format="text",
    )
    table.replace(format_prometheus_lines(series))


def export_gateway_metrics(
    prediction_log: DataFrame,
    access_log: DataFrame,
    online_entries: DataFrame,
    output: str,
) -> DataFrame:
    """Build the gateway's metric series from its logs, write them, and return them."""
    series = checkpoint(gateway_series(prediction_log, access_log, online_entries))
    write_series(series, output)
    return series

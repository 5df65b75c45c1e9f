"""Label each feature row by whether the symbol's average price rises in its next row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    try_divide,
)

from tickloom.operators.ordered import OrderedRows
from tickloom.schemas import MODEL_FEATURES, require_columns
from tickloom.session import checkpoint
from tickloom.store.offline import ROW_ORDER


def with_labels(history: DataFrame) -> DataFrame:
    """Add `label` to every row. It is null if the current or next row has no average price.

    `next_avg_price`, `next_computed_at` and `next_row_id` describe the row the label was derived from.
    """
    columns = ["symbol", *ROW_ORDER, *MODEL_FEATURES]
    require_columns(history, columns)
    with_next_df = OrderedRows(
        history.select(*columns), ["symbol"], ROW_ORDER
    ).with_next(
        next_avg_price=col("avg_price_5m"),
        next_computed_at=col("computed_at"),
        next_row_id=col("row_id"),
    )
    return with_next_df.withColumn(
        "label", (col("next_avg_price") > col("avg_price_5m")).cast("int")
    )


def labelled_rows(history: DataFrame) -> DataFrame:
    """Return the rows of `with_labels` with a non-null label. Nulls in other features are preserved."""
    return with_labels(history).filter(isnotnull("label"))


def label_balance(history: DataFrame) -> DataFrame:
    """Return labelled and dropped row counts and the share of UP labels per symbol, plus the overall share."""
    symbol_counts = checkpoint(
        with_labels(history)
        .groupBy("symbol")
        .agg(
            count("label").alias("samples"),
            count_if(isnull("label")).alias("dropped"),
            count_if(col("label") == 1).alias("ups"),
        )
    )
    overall_up_share = symbol_counts.agg(
        try_divide(F.sum("ups"), F.sum("samples"))
    ).first()[0]
    return symbol_counts.withColumns(
        {
            "up_share": try_divide("ups", "samples"),
            "overall_up_share": lit(overall_up_share).cast("double"),
        }
    )

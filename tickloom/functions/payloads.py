"""Strict parsing and lossless serialization of JSON payloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    inline,
    isnotnull,
    lit,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_json_fields(
    df: DataFrame,
    payload: Column | str = "payload",
    name: str = "members",
    shape: str = "map<string,string>",
) -> DataFrame:
    """Parse the payload into column `name`, as a string map by default; null unless it is exactly one JSON object.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the
    payload is wrapped in an array and followed by a sentinel that only a clean parse reaches.
    The sentinel is the payload's own hash, so the payload cannot contain it. A struct `shape`
    must include a string field `end` to hold the sentinel.
    """
    sentinel = xxhash64(payload).cast("string")
    wrapped_json = concat(lit("["), payload, lit(',{"end":'), sentinel, lit("}]"))
    values = col("_values")
    is_fully_parsed = (size(values) == 2) & (get(values, 1)["end"] == sentinel)
    return (
        df.withColumn(
            "_values", from_json(wrapped_json, f"array<{shape}>", _STRICT_JSON_OPTIONS)
        )
        .withColumn(name, when(is_fully_parsed, get(values, 0)))
        .drop("_values")
    )


def pushdown_barrier(**columns: Column) -> Column:
    """Return a select expression that projects `columns` and blocks predicate pushdown through them.

    A pushed-down filter gets its own copy of every expression it references, so filtering on
    parsed fields would parse each payload several times.
    """
    return inline(
        array(struct(*[column.alias(name) for name, column in columns.items()]))
    )


def nullify_valid_payloads(parsed_df: DataFrame) -> DataFrame:
    """Set `payload` to null on rows with no rejection `reason`, since payloads would dominate the cache size."""
    return parsed_df.withColumn("payload", when(isnotnull("reason"), col("payload")))


def json_object(*columns: Column | str) -> Column:
    """Serialize the given columns as one JSON object, including null fields."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})

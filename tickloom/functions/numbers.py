"""Numeric parsing of untrusted strings, and arithmetic that never raises in ANSI mode."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    floor,
    greatest,
    least,
    lit,
    pmod,
    rint,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

_DECIMAL_PATTERN = r"\A[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\z"
_INTEGRAL_DOUBLE_THRESHOLD = 2.0**52
_HALF_UP_NUDGE = 1e-9


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number, with an optional exponent, as a double; return null for other input."""
    value = text.try_cast("double")
    return when(
        text.rlike(_DECIMAL_PATTERN) & (F.abs(value) <= sys.float_info.max), value
    )


def parse_whole_number(text: Column) -> Column:
    """Parse an integer-valued decimal number as a bigint; return null for other input."""
    value = text.try_cast("decimal(38,19)")
    integral_value = when(value == floor(value), value.try_cast("bigint"))
    return when(
        text.rlike(_DECIMAL_PATTERN), coalesce(text.try_cast("bigint"), integral_value)
    )


def truncate(value: Column) -> Column:
    """Truncate toward zero, saturating at the bigint limits."""
    return when(value < 0, ceil(value)).otherwise(floor(value))


def round_to(value: Column, decimals: int) -> Column:
    """Round in floating point, which is much cheaper than the decimal conversion in `F.round`."""
    scale = 10.0**decimals
    # Tiny negative values round to -0.0; adding zero normalizes that to 0.0.
    return when(
        F.abs(value) < _INTEGRAL_DOUBLE_THRESHOLD / scale,
        rint(value * scale) / scale + 0.0,
    ).otherwise(value)


def round_price(value: Column) -> Column:
    """Round half up to 4 decimal places.

    Average prices often land exactly on a tie. Adding a small epsilon keeps the result independent
    of floating-point error, and therefore of summation order.
    """
    return round_to(value + _HALF_UP_NUDGE, 4)


def floor_div(value: Column, divisor: int | Column) -> Column:
    """Return the exact integer quotient, rounded toward negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a non-null value to the range [`low`, `high`]."""
    return least(greatest(value, lit(low)), lit(high))


def null_to_zero(value: Column | str) -> Column:
    """Replace null with a zero of the same type."""
    return coalesce(value, lit(0))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient, or 0 if the denominator is 0."""
    return null_to_zero(try_divide(numerator, denominator))


def deterministic_uniform(key: Column | str, seed: int, salt: str) -> Column:
    """Return a pseudo-random number in [0, 1) that depends only on the arguments.

    The result is stable across task retries and file layouts. Different salts give
    independent draws.
    """
    return shiftrightunsigned(xxhash64(lit(salt), lit(seed), key), 11) / 2.0**53

"""Numeric column helpers. By convention, NaN is treated as null and null conditions as false."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    nanvl,
    rint,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

# Added to amounts and counts used as divisors, so that a zero divisor gives a large ratio.
DIVISOR_EPSILON = 0.00001

_MANTISSA_BITS = 53


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def number(col_name: str) -> Column:
    """Read a column as a double with NaN replaced by null, as Spark orders NaN above all numbers."""
    return nanvl(col_name, double_lit(None))


def double_lit(value: float | None) -> Column:
    """Create a double-typed literal, even for a null value."""
    return lit(value).cast("double")


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Return ``dividend / (divisor + DIVISOR_EPSILON)``, or null if the adjusted divisor is zero."""
    return try_divide(dividend, divisor + DIVISOR_EPSILON)


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clip a value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def round_half_even(value: Column, decimals: int) -> Column:
    """Round to ``decimals`` places by scaling, rounding half to even, and scaling back."""
    scale = 10.0**decimals
    return rint(value * scale) / scale


def deterministic_uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a pseudo-random double in [0, 1) that depends only on the seed, salt and keys.

    Unlike ``rand``, the result is stable across row orders, partitionings and task retries.
    """
    hashed = xxhash64(lit(f"{seed}:{salt}"), *keys)
    return shiftrightunsigned(hashed, 64 - _MANTISSA_BITS) / float(1 << _MANTISSA_BITS)

"""Numeric expressions with well-defined handling of null and non-finite values."""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnan, log, rint, stddev_samp, when

FLOAT32_MAX = 3.4028234663852886e38
BIGINT_MIN, BIGINT_MAX = -(2**63), 2**63 - 1

# Beyond this many decimal places, floating-point sums depend on summation order.
STABLE_DECIMALS = 9


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark treats NaN as larger than any other number."""
    return when(~isnan(value), value)


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, value)


def to_float32(value: Column) -> Column:
    """Cast to the nearest 32-bit float, returning null for NaN and values outside the finite float32 range."""
    return when(F.abs(value) <= FLOAT32_MAX, value.cast("float"))


def round_float_noise(value: Column) -> Column:
    """Round off floating-point error caused by summation order, so truncation cannot amplify it.

    ``round`` would convert every value through a decimal string. Scaling only the fractional part is
    much cheaper and keeps integers of any magnitude exact.
    """
    nearest_int = rint(value)
    scale = 10.0**STABLE_DECIMALS
    return nearest_int + rint((value - nearest_int) * scale) / scale


def snap_to_zero(value: Column, tolerance: float = 10.0**-STABLE_DECIMALS) -> Column:
    """Replace values with magnitude below ``tolerance``, such as floating-point cancellation error, with zero."""
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)


def safe_log(value: Column) -> Column:
    """Return the natural logarithm, with 0 for zero and null for negative values."""
    return when(value == 0, 0.0).otherwise(log(value))


def truncate(value: Column) -> Column:
    """Truncate toward zero and clamp to the ``bigint`` range. Null and NaN become 0."""
    fallback = (
        when(isnan(value), 0)
        .when(value > 0, BIGINT_MAX)
        .when(value < 0, BIGINT_MIN)
        .otherwise(0)
    )
    return coalesce(value.try_cast("bigint"), fallback)


def spread(
    value: Column, deviation: Callable[[Column], Column] = stddev_samp
) -> Column:
    """Return the standard deviation, forced to 0 for constant input to avoid rounding error from merging partitions."""
    return deviation(value) * (F.min(value) < F.max(value)).cast("int")


def indicator(value: Column, category: str) -> Column:
    """Return 1 if the value equals ``category``, otherwise 0 (including for null)."""
    return value.eqNullSafe(category).cast("int")

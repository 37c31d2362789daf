"""Expressions over measured values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

from netlapse.conventions import RATE_SCALE

_INT64_LIMIT = float(2**63)

# Consecutive doubles of this magnitude are 2**-20 apart.
_COARSE_GRID = 1.5 * 2**32


def is_finite(column: str) -> Column:
    """Return true unless the value is null, NaN or infinite. Spark sorts NaN above infinity."""
    return (col(column) > -math.inf) & (col(column) < math.inf)


def finite_or_null(column: str) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return when(is_finite(column), col(column))


def weighted_mean(column: str, weight: Column) -> Column:
    """Return an aggregate expression for the weighted mean of the finite values."""
    return try_divide(
        F.sum(finite_or_null(column) * weight), F.sum(when(is_finite(column), weight))
    )


def split_for_sum(value: Column) -> tuple[Column, Column]:
    """Split a value into a multiple of 2**-20 and an exact residual, to be summed separately.

    Billions of such multiples sum exactly, and the rounding error in the residuals is negligible.
    This keeps a rerun from changing a published mean just because the row order differs.
    """
    rounded = (value + _COARSE_GRID) - _COARSE_GRID
    return rounded, value - rounded


def fixed_point(rate: Column, scale: float = RATE_SCALE) -> Column:
    """Scale and truncate a rate to its published integer, or null if it does not fit a long."""
    scaled = rate * scale
    return when((scaled >= -_INT64_LIMIT) & (scaled < _INT64_LIMIT), scaled).cast(
        "long"
    )


def zero_if_negligible(value: Column, tolerance: float = 1e-9) -> Column:
    """Replace the tiny residuals left by floating-point cancellation with zero."""
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)

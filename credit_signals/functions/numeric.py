"""Floating-point expressions with well-defined behaviour for nulls, NaN and infinities."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    covar_pop,
    exp,
    log,
    stddev_pop,
    try_divide,
    var_samp,
    when,
)

from credit_signals.functions.columns import ColumnOrName, as_column


def is_finite(value: ColumnOrName) -> Column:
    """Return false for NaN and infinities, and null for null. Relies on Spark ordering NaN above infinity."""
    return F.abs(as_column(value).cast("double")) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinities with null."""
    return when(is_finite(value), as_column(value))


def is_probability(value: ColumnOrName) -> Column:
    """Check whether the value is in [0, 1]."""
    return as_column(value).between(0.0, 1.0)


def is_valid_label(value: ColumnOrName) -> Column:
    """Check whether the value is a binary label: 1 for default, 0 for non-default."""
    return as_column(value).isin(0, 1)


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability. Extreme values saturate at 0 or 1."""
    return 1.0 / (1.0 + exp(-log_odds))


def logit(probability: Column) -> Column:
    """Convert a probability strictly between 0 and 1 to log-odds."""
    return log(probability / (1.0 - probability))


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp the value to the range from ``low`` to ``high``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def stable_mean(value: ColumnOrName) -> Column:
    """Aggregate: return the mean, clamped so that it is exact for constant input despite rounding error."""
    return clamp(avg(value), F.min(value), F.max(value))


def stable_variance(value: ColumnOrName) -> Column:
    """Aggregate: return the sample variance, which is exactly 0 for constant input and null for a single value."""
    return var_samp(value) * has_multiple_values(value).cast("double")


def has_multiple_values(value: ColumnOrName) -> Column:
    """Aggregate: check whether the group has at least two distinct values."""
    return F.max(value) > F.min(value)


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Aggregate: return the Pearson correlation, or null if either column is constant."""
    pearson_r = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(
        has_multiple_values(x) & has_multiple_values(y), clamp(pearson_r, -1.0, 1.0)
    )

"""Numeric expressions with defined behaviour for null, NaN, infinity and division by zero."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

INFINITY_REPLACEMENT = 1e6
ROUNDING_TOLERANCE = 1e-9


def is_finite(value: Column) -> Column:
    """Return whether the value is finite: false for NaN and +/-infinity, null for null."""
    return F.abs(value) < math.inf


def made_finite(value: Column) -> Column:
    """Replace null and NaN with 0 and +/-infinity with +/-1e6, leaving finite values unchanged."""
    return (
        F.when(is_finite(value), value)
        .when(F.abs(value) == math.inf, F.signum(value) * INFINITY_REPLACEMENT)
        .otherwise(0.0)
    )


def relative_change(value: Column, base: Column) -> Column:
    """Return ``(value - base) / base``; a zero base gives +/-infinity, or NaN if both are 0."""
    return F.when(base == 0, value * math.inf).otherwise((value - base) / base)


def whole_seats(prediction: Column) -> Column:
    """Round a prediction half-to-even to a non-negative seat count, preserving nulls.

    Values within ``ROUNDING_TOLERANCE`` of a half are snapped to it first, so that floating-point
    summation order cannot change the published result.
    """
    nearest_half = F.rint(prediction * 2) / 2
    snapped = F.when(
        F.abs(prediction - nearest_half) <= ROUNDING_TOLERANCE, nearest_half
    ).otherwise(prediction)
    return F.when(prediction < 0, 0.0).otherwise(F.rint(snapped)).cast("long")


def max_ignore_nan(value: Column) -> Column:
    """Aggregate: the maximum ignoring NaN; NaN only if all non-null values are NaN."""
    return F.coalesce(F.max(F.when(~F.isnan(value), value)), F.max(value))


def rms(value: Column) -> Column:
    """Aggregate: the root mean square of the non-null values."""
    return F.sqrt(F.avg(value * value))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Aggregate: the weighted mean, where each value represents ``weight`` rows."""
    return F.try_divide(F.sum(value.cast("double") * weight), F.sum(weight))


def has_multiple_values(value: Column) -> Column:
    """Aggregate: whether there are at least two distinct values."""
    return F.min(value) < F.max(value)


def correlation(a: Column, b: Column) -> Column:
    """Aggregate: Pearson's r over rows where both are non-null; null if either is constant."""
    a, b = F.when(b.isNotNull(), a), F.when(a.isNotNull(), b)
    r = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    return F.when(has_multiple_values(a) & has_multiple_values(b), r)

"""Aggregate expressions for error metrics, with defined results for empty and constant input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(count: Column | str) -> Column:
    """Aggregate: return the sum of the counts, or 0 for empty input."""
    return F.coalesce(F.sum(count), F.lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is zero or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def mean_absolute_error(error: Column) -> Column:
    """Aggregate: return the mean absolute error."""
    return F.avg(F.abs(error))


def root_mean_squared_error(error: Column) -> Column:
    """Aggregate: return the root mean squared error."""
    return F.sqrt(F.avg(error * error))


def has_multiple_values(value: Column) -> Column:
    """Aggregate: check whether there are at least two distinct values."""
    return F.min(value) < F.max(value)


def r_squared(actual: Column, predicted: Column) -> Column:
    """Aggregate: return the coefficient of determination over rows where `actual` is non-null.

    Unlike `regr_r2`, which is a squared correlation, this penalizes bias and can be negative. The result is null for
    fewer than two rows. If `actual` is constant, it is 1 for a perfect fit and 0 otherwise.
    """
    error = predicted - actual
    return (
        F.when(F.count(actual) < 2, F.lit(None))
        .when(
            has_multiple_values(actual),
            1 - F.try_divide(F.avg(error * error), F.var_pop(actual)),
        )
        .when(F.max(F.abs(error)) == 0, 1.0)
        .otherwise(0.0)
    )


def correlation(left: Column, right: Column) -> Column:
    """Aggregate: return the Pearson correlation, or null if either column is constant (where `corr` would raise)."""
    stddev_product = F.stddev_pop(left) * F.stddev_pop(right)
    return F.when(
        has_multiple_values(left) & has_multiple_values(right),
        F.try_divide(F.covar_pop(left, right), stddev_product),
    )

"""Fixed-point arithmetic that treats doubles as their printed decimal values.

About one daily mean in twenty-five is an exact rounding tie, and a floating-point sum can fall on either side
of it depending on row order. Decimal columns would avoid this, but cost several allocations per value.
Instead, each value is split into micros (millionths) and a rarely needed residual beyond six decimal places.
Both parts are integers, which doubles sum exactly in any order, for totals up to about four billion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_UNIT = 1e6
_RESIDUAL_UNITS_PER_MICRO = 1e12
_DECIMAL_TYPE = "decimal(30,18)"


def _to_micros(value: Column) -> Column:
    return F.rint(value * _MICROS_PER_UNIT)


def _residual_units(value: Column) -> Column:
    """Return the rounding residual of `_to_micros`, in units of 1e-18."""
    rounded = _to_micros(value) / _MICROS_PER_UNIT
    residual = (value.try_cast(_DECIMAL_TYPE) - rounded.try_cast(_DECIMAL_TYPE)).cast(
        "double"
    )
    return F.coalesce(
        F.when(
            rounded != value,
            F.rint(residual * (_MICROS_PER_UNIT * _RESIDUAL_UNITS_PER_MICRO)),
        ),
        F.lit(0.0),
    )


def exact_difference(left: Column, right: Column) -> Column:
    """Return `left - right` without floating-point error: 1013.3 - 1013.1 is 0.2."""
    return (
        _to_micros(left)
        - _to_micros(right)
        + (_residual_units(left) - _residual_units(right)) / _RESIDUAL_UNITS_PER_MICRO
    ) / _MICROS_PER_UNIT


def exact_square(value: Column) -> Column:
    """Return the square, avoiding floating-point error for values with few decimal places: 0.2 squared is 0.04."""
    micros = _to_micros(value)
    return F.when(
        micros / _MICROS_PER_UNIT == value, micros * micros / _MICROS_PER_UNIT**2
    ).otherwise(value * value)


def exact_sum(value: Column) -> Column:
    """Aggregate: return a sum that is independent of row order, or null if there are no values."""
    return (
        F.sum(_to_micros(value))
        + F.sum(_residual_units(value)) / _RESIDUAL_UNITS_PER_MICRO
    ) / _MICROS_PER_UNIT


def exact_mean(value: Column) -> Column:
    """Aggregate: return an unrounded mean that is independent of row order, or null if there are no values."""
    return F.try_divide(exact_sum(value), F.count(value))


def exact_sum_sort_key(value: Column) -> Column:
    """Aggregate: return a sort key for `exact_sum` that distinguishes sums beyond double precision."""
    residual_sum = F.sum(_residual_units(value))
    return F.array(
        F.sum(_to_micros(value)) + F.floor(residual_sum / _RESIDUAL_UNITS_PER_MICRO),
        F.pmod(residual_sum, _RESIDUAL_UNITS_PER_MICRO),
    )


def rounded_sum_ratio(value: Column, divisor: Column) -> Column:
    """Aggregate: divide the exact sum of `value` by the integer `divisor`, rounding half-even to one decimal place."""
    residual_micros = F.sum(_residual_units(value)) / _RESIDUAL_UNITS_PER_MICRO
    # Ties only occur at whole micros, so a total between two of them can safely be snapped to their midpoint.
    total_micros = (
        F.sum(_to_micros(value))
        + (F.floor(residual_micros) + F.ceil(residual_micros)) / 2
    )
    return _normalize_negative_zero(
        F.rint(F.try_divide(total_micros, divisor * (_MICROS_PER_UNIT / 10))) / 10
    )


def rounded_mean(value: Column) -> Column:
    """Aggregate: return the exact mean rounded half-even to one decimal place, or null if there are no values."""
    return rounded_sum_ratio(value, F.count(value))


def round_measure(value: Column) -> Column:
    """Round the value half-even to one decimal place."""
    return _normalize_negative_zero(F.bround(value, 1))


def round_elevation(metres: Column | str) -> Column:
    """Round the elevation half-even to whole metres."""
    return F.rint(metres).try_cast("int")


def _normalize_negative_zero(value: Column) -> Column:
    return value + 0.0

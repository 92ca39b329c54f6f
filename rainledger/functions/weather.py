"""Rain thresholds and other weather-related column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Meteorological rain-day threshold: amounts at or below this count as trace rainfall.
RAIN_DAY_THRESHOLD_MM = 1.0
# Live estimates above this threshold are labelled as rain.
RAIN_VERDICT_THRESHOLD_MM = 0.0


def temp_range(max_temp: Column, min_temp: Column) -> Column:
    """Return the unrounded daily temperature range."""
    return max_temp - min_temp


def is_rain(
    millimetres: Column, threshold: Column | float = RAIN_DAY_THRESHOLD_MM
) -> Column:
    """Check whether rainfall is strictly above the threshold."""
    return millimetres > threshold


def rain_flag(millimetres: Column, threshold: float = RAIN_DAY_THRESHOLD_MM) -> Column:
    """Return `is_rain` as 1 or 0."""
    return is_rain(millimetres, threshold).cast("int")


def rain_verdict(
    millimetres: Column, threshold: float = RAIN_VERDICT_THRESHOLD_MM
) -> Column:
    """Return the rain/no-rain label for an estimate, or null if the estimate is null."""
    rain_expected = is_rain(millimetres, threshold)
    return F.when(rain_expected, "Rain Expected").when(~rain_expected, "No Rain")

"""Rainfall and weather statistics computed from the training table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rainledger.operators import climate, series
from rainledger.sources.dataset import Dataset


def seasonal_rainfall(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate coverage, rain days, and mean and maximum rainfall by state, year and season."""
    return climate.seasonal_rainfall(Dataset(spark, folder).read("daily_enriched"))


def wet_dry_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Group each station's time series into spells of consecutive rain days or dry days."""
    return series.wet_dry_spells(Dataset(spark, folder).read("daily_enriched"))


def rainfall_autocorrelation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rainfall autocorrelation per state at lags of one to seven days."""
    return series.rainfall_autocorrelation(
        Dataset(spark, folder).read("daily_enriched")
    )


def rainfall_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of rain-day amounts per state and season."""
    return climate.rainfall_quantiles(Dataset(spark, folder).read("daily_enriched"))


def feature_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of each weather measure per year."""
    return climate.yearly_quantiles(Dataset(spark, folder).read("daily_enriched"))

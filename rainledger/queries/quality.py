"""Data quality checks for the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainledger.operators import agreement, quality
from rainledger.operators.rows import union_by_name
from rainledger.sources.dataset import Dataset


def dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows, stations and distinct station-days in each stored daily table."""
    dataset = Dataset(spark, folder)
    table_names = ("daily_history", "daily_fetched", "moisture_cache", "daily_enriched")
    return quality.dataset_summary({name: dataset.read(name) for name in table_names})


def missing_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile missing values in both training tables to show which columns cause rows to be dropped."""
    dataset = Dataset(spark, folder)
    return union_by_name(
        quality.profile_missing_values(dataset.read(name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in ("daily_history", "daily_enriched")
    )


def unmapped_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the history table's station, state and district labels that are missing from the mappings."""
    dataset = Dataset(spark, folder)
    mappings = {
        "station_name": dataset.labels("station_mapping"),
        "state": dataset.labels("state_mapping"),
        "district": dataset.labels("district_mapping"),
    }
    return quality.unmapped_labels(dataset.read("daily_history"), mappings)


def daily_quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the data quality rule violations in the history table."""
    return quality.find_rule_violations(Dataset(spark, folder).read("daily_history"))


def source_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the manually maintained history table with the archive-built table on overlapping station-days."""
    dataset = Dataset(spark, folder)
    return agreement.source_reconciliation(
        dataset.read("daily_history"), dataset.read("daily_fetched")
    )

"""Build the station catalog from the daily records and validate it against the mappings.

The catalog and the station mapping grow with the data, so these joins use no broadcast hints. Spark
broadcasts a side when its measured size is small enough and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainledger.operators.rows import (
    join_skewed_lookup,
    explode_entries,
    anti_join_keys,
)
from rainledger.schemas import STATION_ATTRIBUTES
from rainledger.sources.storage import staged

_LABEL_COLUMNS = ("state", "district")
_NUMERIC_COLUMNS = ("latitude", "longitude", "elevation")


@dataclass(frozen=True)
class Mappings:
    """Allowed station names and states, each a DataFrame of distinct `label` values."""

    stations: DataFrame
    states: DataFrame

    def sizes(self) -> list[Column]:
        """Return the counts of allowed names and states as scalar subquery columns for reports."""
        return [
            self.stations.groupBy().count().scalar().alias("mapped_stations"),
            self.states.groupBy().count().scalar().alias("mapped_states"),
        ]


def _row_no_if_present(name: str) -> Column:
    return F.when(F.col(name).isNotNull(), F.col("row_no"))


def station_catalog(daily_df: DataFrame) -> DataFrame:
    """Return each named station's date range, row count and first non-null value of each attribute by `row_no`.

    Aggregating strings forces a sort-based aggregate. A hash aggregate first reduces the table with the label
    columns as grouping keys, so only a few rows per station need to be sorted.
    """
    preaggregated_df = (
        daily_df.filter(F.col("station_name").isNotNull())
        .groupBy("station_name", *_LABEL_COLUMNS)
        .agg(
            *[
                F.min_by(name, _row_no_if_present(name)).alias(name)
                for name in _NUMERIC_COLUMNS
            ],
            *[
                F.min(_row_no_if_present(name)).alias(f"{name}_row_no")
                for name in _NUMERIC_COLUMNS
            ],
            F.min("row_no").alias("row_no"),
            *_span_aggregates(),
        )
    )
    catalog_df = preaggregated_df.groupBy("station_name").agg(
        *[F.min_by(name, f"{name}_row_no").alias(name) for name in _NUMERIC_COLUMNS],
        *[
            F.min_by(name, _row_no_if_present(name)).alias(name)
            for name in _LABEL_COLUMNS
        ],
        F.min("start_date").alias("start_date"),
        F.max("end_date").alias("end_date"),
        F.sum("n_rows").alias("n_rows"),
    )
    return catalog_df.select(
        "station_name", *STATION_ATTRIBUTES, "start_date", "end_date", "n_rows"
    )


def station_spans(daily_df: DataFrame) -> DataFrame:
    """Return each station's date range and row count. Rows with a null station name form one group."""
    return daily_df.groupBy("station_name").agg(*_span_aggregates())


def _span_aggregates() -> list[Column]:
    return [
        F.min("date_of_record").alias("start_date"),
        F.max("date_of_record").alias("end_date"),
        F.count("*").alias("n_rows"),
    ]


def validate_catalog(catalog_df: DataFrame, mappings: Mappings) -> DataFrame:
    """Return the stations whose name and state both appear in the mappings. Districts are not validated."""
    return (
        catalog_df.join(mappings.states.toDF("state"), "state", "left_semi")
        .join(mappings.stations.toDF("station_name"), "station_name")
        .select(*catalog_df.columns)
    )


def eligible_stations(history_df: DataFrame, mappings: Mappings) -> DataFrame:
    """Return catalog rows for stations eligible for new daily records: valid stations with a non-null elevation."""
    return validate_catalog(station_catalog(history_df), mappings).filter(
        F.col("elevation").isNotNull()
    )


def pending_stations(catalog_df: DataFrame, completed_df: DataFrame) -> DataFrame:
    """Return catalog rows for stations not in `completed_df`, which must have distinct station names."""
    return anti_join_keys(catalog_df, completed_df.select("station_name"))


def resumed_stations(catalog_df: DataFrame, completed_df: DataFrame) -> DataFrame:
    """Return catalog rows for stations in `completed_df`, which must have distinct station names."""
    return catalog_df.join(completed_df.select("station_name"), "station_name")


def with_rejection_reason(catalog_df: DataFrame, mappings: Mappings) -> DataFrame:
    """Add a `rejection` column: `unknown_name` (checked first), `unknown_state`, or null for a valid station."""
    names_df = mappings.stations.select(
        F.col("label").alias("station_name"), F.lit(True).alias("name_known")
    )
    states_df = mappings.states.select(
        F.col("label").alias("state"), F.lit(True).alias("state_known")
    )
    rejection = F.when(F.isnull("name_known"), "unknown_name").when(
        F.isnull("state_known"), "unknown_state"
    )
    flagged_df = catalog_df.join(names_df, "station_name", "left").join(
        states_df, "state", "left"
    )
    return flagged_df.select(*catalog_df.columns, rejection.alias("rejection"))


def station_status(
    catalog_df: DataFrame, mappings: Mappings, built_df: DataFrame
) -> DataFrame:
    """Return each station's build status: `orphan`, `unknown_name`, `unknown_state`, `done` or `pending`."""
    saved_counts_df = built_df.groupBy("station_name").agg(
        F.count("*").alias("saved_rows")
    )
    status = F.coalesce(
        F.when(F.isnull("n_rows"), "orphan"),
        F.col("rejection"),
        F.when(F.isnull("saved_rows"), "pending").otherwise("done"),
    )
    return (
        with_rejection_reason(catalog_df, mappings)
        .join(saved_counts_df, "station_name", "full")
        .select(
            "station_name",
            "state",
            status.alias("status"),
            F.coalesce("saved_rows", F.lit(0)).alias("saved_rows"),
        )
    )


def catalog_audit(
    catalog_df: DataFrame, mappings: Mappings, built_df: DataFrame
) -> DataFrame:
    """Return one row with the mapping sizes and counts of found, rejected, saved, resumed and pending stations."""
    status = F.col("status")
    return (
        station_status(catalog_df, mappings, built_df)
        .agg(
            F.count_if(status != "orphan").alias("n_found"),
            F.count_if(status.isin("unknown_name", "unknown_state")).alias(
                "n_rejected"
            ),
            F.count_if(F.col("saved_rows") > 0).alias("n_saved"),
            F.count_if(status == "done").alias("n_resumed"),
            F.count_if(status == "pending").alias("n_to_fetch"),
        )
        .select(*mappings.sizes(), "*")
    )


def unfinished_stations(stations_df: DataFrame) -> DataFrame:
    """Return eligible stations that still need processing. Expects catalog rows with `rejection` and `is_done`."""
    return stations_df.filter(
        F.isnull("rejection") & F.isnotnull("elevation") & ~F.col("is_done")
    )


def station_outcomes(stations_df: DataFrame, added_df: DataFrame) -> DataFrame:
    """Return each station's run outcome, given its `rejection` and `is_done` values from before the run.

    In order of precedence, `outcome` is the rejection reason, `done`, `added` or `pending`.
    """
    added_counts_df = added_df.groupBy("station_name").agg(
        F.count("*").alias("added_rows")
    )
    status = (
        F.when(F.col("is_done"), "done")
        .when(F.isnotnull("added_rows"), "added")
        .otherwise("pending")
    )
    return stations_df.join(added_counts_df, "station_name", "left").select(
        "station_name",
        F.coalesce("rejection", status).alias("outcome"),
        F.coalesce("added_rows", F.lit(0)).alias("added_rows"),
    )


def build_run_audit(outcomes_df: DataFrame, mappings: Mappings) -> DataFrame:
    """Return one row with the mapping sizes and `station_outcomes` counts, making a bad mapping easy to spot."""
    outcome = F.col("outcome")
    return outcomes_df.agg(
        F.count("*").alias("n_found"),
        F.count_if(outcome.isin("unknown_name", "unknown_state")).alias("n_rejected"),
        *[
            F.count_if(outcome == name).alias(f"n_{name}")
            for name in ("done", "added", "pending")
        ],
    ).select(*mappings.sizes(), "*")


def excluded_stations(
    readings_df: DataFrame, catalog_df: DataFrame, mappings: Mappings
) -> DataFrame:
    """Return the ineligible stations in the feed, each with its reading count and exclusion `reason`."""
    counts_df = readings_df.groupBy("station_name").agg(
        F.count("*").alias("n_readings")
    )
    reason = F.coalesce(
        F.when(F.isnull("n_rows"), "not_in_catalog"),
        F.col("rejection"),
        F.when(F.isnull("elevation"), "no_elevation"),
    )
    joined_df = counts_df.join(
        with_rejection_reason(catalog_df, mappings), "station_name", "left"
    )
    return joined_df.select(*counts_df.columns, reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def catalog_conflicts(daily_df: DataFrame) -> DataFrame:
    """Find station attributes with conflicting values and count the rows that differ from the catalog value."""
    keys = ["station_name", "attribute"]
    first_seen_aggs = [
        F.min("row_no").alias("row_no"),
        F.min("date_of_record").alias("date_of_record"),
    ]
    attributes = {name: {"value": F.col(name)} for name in _LABEL_COLUMNS}
    attributes |= {
        name: {"value": (F.col(name) + 0.0).cast("string")} for name in _NUMERIC_COLUMNS
    }
    value_counts_df = staged(
        daily_df.filter(F.col("station_name").isNotNull())
        .groupBy("station_name", *STATION_ATTRIBUTES)
        .agg(F.count("*").alias("n_rows"), *first_seen_aggs)
        .select(
            "station_name",
            "n_rows",
            "row_no",
            "date_of_record",
            explode_entries("attribute", attributes),
        )
        .filter(F.col("value").isNotNull())
        .groupBy(*keys, "value")
        .agg(F.sum("n_rows").alias("n_rows"), *first_seen_aggs)
    )
    conflicts_df = (
        value_counts_df.groupBy(*keys)
        .agg(F.count("*").alias("n_values"), F.min("row_no").alias("first_row_no"))
        .filter(F.col("n_values") > 1)
    )
    return (
        join_skewed_lookup(value_counts_df, conflicts_df, keys)
        .filter(F.col("row_no") != F.col("first_row_no"))
        .groupBy(*conflicts_df.columns)
        .agg(
            F.sum("n_rows").alias("n_differing"),
            F.min("date_of_record").alias("first_differing_date"),
        )
    )

"""Parse and validate hourly archive responses. Each holds parallel JSON arrays for one station and date range.

A payload is valid when its body is a single JSON object whose `hourly` field contains `time` and every array
required for its kind. The arrays must be non-empty and of equal length, with valid timestamps in `time` and
numbers or nulls in the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from rainledger.functions.costly import evaluate_once, bind_once
from rainledger.functions.dates import local_minute
from rainledger.functions.documents import parse_document
from rainledger.operators.membership import build_membership_filter
from rainledger.operators.rows import repartition_small_scan
from rainledger.schemas import (
    ARCHIVE_HOURS,
    DOUBLE,
    HOURLY_VARIABLES,
    MOISTURE_VARIABLES,
    QUARANTINE,
    STRING,
    WEATHER_VARIABLES,
    struct_of,
)

WEATHER = "weather"
MOISTURE = "moisture"
KIND_VARIABLES = {WEATHER: WEATHER_VARIABLES, MOISTURE: MOISTURE_VARIABLES}
STATUS_VALID = "sound"


def parse_archive(payloads: DataFrame, kind: str | None = None) -> DataFrame:
    """Parse and validate raw payloads without a shuffle, optionally filtering by `kind`.

    Valid rows get `hourly`, a struct of typed arrays. Invalid rows keep their `body`, and their `status` is the
    first matching error: `bad_json`, `missing_array`, `ragged`, `empty` or `bad_entry`.
    """
    kinds, variables = list(KIND_VARIABLES), HOURLY_VARIABLES
    if kind is not None:
        payloads, kinds, variables = (
            payloads.filter(F.col("kind") == kind),
            [kind],
            KIND_VARIABLES[kind],
        )

    hourly = F.coalesce(
        *[
            F.when(F.col("kind") == name, _parse_valid_arrays(name, variables))
            for name in kinds
        ]
    )
    error_status = F.coalesce(
        *[F.when(F.col("kind") == name, _array_error_status(name)) for name in kinds],
        F.lit("missing_array"),
    )
    is_valid = F.col("hourly").isNotNull()
    is_bad_json = parse_document(F.col("body"), struct_of(error=STRING)).isNull()
    return payloads.withColumn("hourly", evaluate_once(hourly)).select(
        "payload_id",
        "station_name",
        "kind",
        F.when(is_valid, STATUS_VALID)
        .when(is_bad_json, "bad_json")
        .otherwise(error_status)
        .alias("status"),
        F.when(~is_valid, F.col("body")).alias("body"),
        "hourly",
    )


def _parse_hourly_arrays(kind: str, element_type: DataType) -> Column:
    measure_fields = dict.fromkeys(KIND_VARIABLES[kind], ArrayType(element_type))
    return parse_document(
        F.col("body"),
        struct_of(hourly=struct_of(time=ArrayType(STRING), **measure_fields)),
    )["hourly"]


def _array_lengths(arrays: Column, kind: str) -> list[Column]:
    """Return the length of each required array, or -1 if it is missing."""
    return [
        F.coalesce(F.array_size(arrays[name]), F.lit(-1))
        for name in ("time", *KIND_VARIABLES[kind])
    ]


def _parse_valid_arrays(kind: str, variables: Sequence[str]) -> Column:
    """Parse the body into a struct of arrays for `local_time` and `variables`, or null if it is invalid."""

    def validate_arrays(arrays: Column) -> Column:
        lengths = _array_lengths(arrays, kind)
        has_valid_lengths = (F.least(*lengths) > 0) & (
            F.least(*lengths) == F.greatest(*lengths)
        )
        null_array = F.lit(None).cast(ArrayType(DOUBLE))
        measures = [
            (arrays[name] if name in KIND_VARIABLES[kind] else null_array).alias(name)
            for name in variables
        ]

        def build_struct_if_valid(timestamps: Column) -> Column:
            return F.when(
                ~F.exists(timestamps, F.isnull),
                F.struct(timestamps.alias("local_time"), *measures),
            )

        return F.when(
            has_valid_lengths,
            bind_once(F.transform(arrays["time"], local_minute), build_struct_if_valid),
        )

    return bind_once(_parse_hourly_arrays(kind, DOUBLE), validate_arrays)


def _array_error_status(kind: str) -> Column:
    """Classify a JSON object that failed validation. Elements are read as strings so that any value parses."""

    def classify_error(arrays: Column) -> Column:
        lengths = _array_lengths(arrays, kind)
        min_length = F.least(*lengths)
        return (
            F.when(min_length < 0, "missing_array")
            .when(min_length != F.greatest(*lengths), "ragged")
            .when(min_length == 0, "empty")
            .otherwise("bad_entry")
        )

    return bind_once(_parse_hourly_arrays(kind, STRING), classify_error)


def filter_invalid_payloads(parsed_payloads: DataFrame) -> DataFrame:
    """Return the rows to quarantine from any DataFrame with the `parse_archive` output columns."""
    return parsed_payloads.filter(F.col("status") != STATUS_VALID).select(
        *QUARANTINE.names
    )


def get_payload_statuses(payloads: DataFrame) -> DataFrame:
    """Return one row per payload with its status, hour count, delivery count and, if invalid, its body."""
    parsed_payloads = parse_archive(payloads).withColumn(
        "n_hours", F.array_size("hourly.local_time")
    )
    return parsed_payloads.groupBy(*QUARANTINE.names, "n_hours").agg(
        F.count("*").alias("n_landed")
    )


def dedupe_payloads(payloads: DataFrame) -> DataFrame:
    """Deduplicate by `payload_id`. IDs are counted first so that only bodies of possible duplicates need a shuffle."""
    is_possible_duplicate = build_membership_filter(
        payloads.groupBy("payload_id").count().filter(F.col("count") > 1), "payload_id"
    )
    return repartition_small_scan(payloads.filter(~is_possible_duplicate)).unionByName(
        payloads.filter(is_possible_duplicate).dropDuplicates(["payload_id"])
    )


def flatten_hourly(parsed_payloads: DataFrame) -> DataFrame:
    """Explode valid `parse_archive` rows into one row per array position. The other kind's measures are null."""
    hourly_rows = parsed_payloads.select(
        "*", F.posexplode("hourly.local_time").alias("hour_no", "local_time")
    )
    measures = {
        name: F.get(F.col("hourly")[name], "hour_no") for name in HOURLY_VARIABLES
    }
    return hourly_rows.withColumns(measures).select(*ARCHIVE_HOURS.names)

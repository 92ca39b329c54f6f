"""Label encoding, derived features and the train/test split, shared by all jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainledger.functions.dates import calendar_features, local_date, season_of
from rainledger.functions.weather import temp_range
from rainledger.operators.ranking import add_group_row_number
from rainledger.operators.rows import drop_incomplete, explode_entries
from rainledger.schemas import MOISTURE_MEASURES, STATION_ATTRIBUTES

# Random seed for the train/test split, cross-validation folds and tree models.
SEED = 42
LABEL_COLUMNS = ("season", "state", "district")
# Model input columns, in feature vector order.
FULL_FEATURES = (
    "avg_temp",
    "min_temp",
    "max_temp",
    "temp_range",
    "humidity",
    "dew_point",
    "wind_speed",
    "air_pressure",
    "elevation",
    "latitude",
    "longitude",
    "season",
    "state",
    "district",
    "year",
    "month_num",
    "day_of_year",
)
LEGACY_FEATURES = tuple(name for name in FULL_FEATURES if name not in MOISTURE_MEASURES)
FEATURE_SETS = {"full": FULL_FEATURES, "legacy": LEGACY_FEATURES}


def hash_bucket(n_buckets: int, seed: int, *key_columns: Column) -> Column:
    """Hash the seed and key columns to a deterministic, zero-based bucket, reproducible in any tool with MD5."""
    digest = F.md5(F.concat_ws("|", F.lit(str(seed)), *key_columns))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % n_buckets).cast(
        "int"
    )


@dataclass(frozen=True)
class TrainTestSplit:
    """Configuration for a hash-based train/test split by station-day.

    Unlike `randomSplit`, it is independent of partitioning and row order. Assignments are stable as the table
    grows, and duplicates of a station-day always fall in the same split.
    """

    test_percent: int = 20
    seed: int = SEED


DEFAULT_SPLIT = TrainTestSplit()


def assign_split(daily: DataFrame, split: TrainTestSplit = DEFAULT_SPLIT) -> DataFrame:
    """Add the `bucket` (0 to 99) and `is_test` columns."""
    bucket = hash_bucket(
        100, split.seed, F.col("station_name"), F.col("date_of_record").cast("string")
    )
    return daily.withColumn("bucket", bucket).withColumn(
        "is_test", F.col("bucket") < split.test_percent
    )


def fit_encoders(daily: DataFrame, columns: Sequence[str] = LABEL_COLUMNS) -> DataFrame:
    """Assign zero-based codes to each column's distinct labels in code point order, using only complete rows.

    The codes are kept in a table because `StringIndexer` holds all labels in one process, sorts them by
    UTF-16 code unit, and marks its output as nominal.
    """
    labels = (
        drop_incomplete(daily)
        .select(*columns)
        .distinct()
        .select(
            explode_entries(
                "column_name", {name: {"label": F.col(name)} for name in columns}
            )
        )
        .distinct()
    )
    numbered = add_group_row_number(labels, "column_name", ["label"])
    return numbered.select(
        "column_name", "label", F.col("position").cast("int").alias("code")
    )


def apply_encoders(
    df: DataFrame,
    label_codes: DataFrame,
    columns: Sequence[str] = LABEL_COLUMNS,
    strict: bool = False,
) -> DataFrame:
    """Add `<column>_code` for each label column, and an `accepted` flag that is true when no code is null.

    A null or unseen label gets a null code. With `strict`, the job fails instead with an error naming the label.
    """
    input_columns = df.columns
    for name in columns:
        code_lookup = (
            label_codes.filter(F.col("column_name") == name)
            .select("label", "code")
            .toDF(name, f"{name}_code")
        )
        df = df.join(code_lookup, name, "left")
        if strict:
            quoted_label = F.coalesce(
                F.concat(F.lit("'"), F.col(name), F.lit("'")), F.lit("null")
            )
            unseen_label_error = F.raise_error(
                F.concat(F.lit(f"the saved codes lack the {name} "), quoted_label)
            )
            df = df.withColumn(
                f"{name}_code", F.coalesce(f"{name}_code", unseen_label_error)
            )
    code_columns = [f"{name}_code" for name in columns]
    return df.select(
        *input_columns, *code_columns, _all_not_null(code_columns).alias("accepted")
    )


def _all_not_null(columns: Sequence[str]) -> Column:
    return sum(F.isnull(name).cast("int") for name in columns) == 0


def with_features(
    df: DataFrame, label_codes: DataFrame, strict: bool = True
) -> DataFrame:
    """Add derived features to daily rows and replace their labels with codes."""
    return (
        apply_encoders(df, label_codes, strict=strict)
        .withColumns(
            {
                **{name: F.col(f"{name}_code") for name in LABEL_COLUMNS},
                **calendar_features("date_of_record"),
                "temp_range": temp_range(F.col("max_temp"), F.col("min_temp")),
            }
        )
        .drop(*[f"{name}_code" for name in LABEL_COLUMNS])
    )


def prepare_model_input(
    daily: DataFrame, label_codes: DataFrame, split: TrainTestSplit = DEFAULT_SPLIT
) -> DataFrame:
    """Drop incomplete rows, add features and assign the train/test split. An unseen label fails the job."""
    return assign_split(with_features(drop_incomplete(daily), label_codes), split)


def select_features(
    df: DataFrame, features: Sequence[str] = FULL_FEATURES
) -> DataFrame:
    """Select the row number, the features in order, and the target."""
    return df.select("row_no", *features, "rainfall")


def build_live_features(
    snapshots: DataFrame, locations: DataFrame, label_codes: DataFrame
) -> DataFrame:
    """Add model features to live snapshots, with a rejection `reason` on invalid rows. Supports streaming.

    The reasons are `unknown_place`, `missing_attribute` and `unseen_label`. The date and season are derived from
    `observed_at`, never from processing time. A location can override the season.
    """
    enriched = (
        snapshots.join(
            locations.withColumn("is_known", F.lit(True)), "station_name", "left"
        )
        .withColumn("date_of_record", local_date("observed_at"))
        .withColumns(
            {
                "season": F.coalesce("season", season_of("date_of_record")),
                "is_described": _all_not_null(STATION_ATTRIBUTES),
            }
        )
    )
    rejection_reason = (
        F.when(F.isnull("is_known"), "unknown_place")
        .when(~F.col("is_described"), "missing_attribute")
        .when(~F.col("accepted"), "unseen_label")
    )
    featurized = with_features(enriched, label_codes, strict=False)
    return featurized.withColumn("reason", rejection_reason).drop(
        "is_known", "is_described", "accepted"
    )

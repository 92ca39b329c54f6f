"""The rainfall model: an ensemble and the artifacts needed for inference."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainledger.functions.statistics import total
from rainledger.functions.weather import RAIN_VERDICT_THRESHOLD_MM, rain_verdict
from rainledger.models.ensemble import (
    DEFAULT_FOREST,
    Ensemble,
    TargetStats,
    Learner,
    fit_ensemble,
)
from rainledger.operators.features import (
    DEFAULT_SPLIT,
    FULL_FEATURES,
    LABEL_COLUMNS,
    TrainTestSplit,
    assign_split,
    fit_encoders,
    build_live_features,
    prepare_model_input,
)
from rainledger.operators.rows import (
    drop_incomplete,
    create_literal_df,
    repartition_small_scan,
)
from rainledger.schemas import DOUBLE, INT, LABEL_CODES, STRING, struct_of
from rainledger.sources.storage import HadoopPath, checkpoint_to_shared_storage
from rainledger.sources.tables import Table

_SPLIT_FILE = "split.json"
_IMPORTANCES_SCHEMA = struct_of(
    feature=STRING, feature_no=INT, importance=DOUBLE, importance_rank=INT
)


@dataclass(frozen=True)
class RainfallModel:
    """Estimates a day's rainfall from the same day's weather, location and date. It is not a forecast."""

    ensemble: Ensemble
    codes: DataFrame
    split: TrainTestSplit

    @classmethod
    def train(
        cls,
        daily: DataFrame,
        path: str,
        features: Sequence[str] = FULL_FEATURES,
        learner: Learner = DEFAULT_FOREST,
        split: TrainTestSplit = DEFAULT_SPLIT,
    ) -> RainfallModel:
        """Fit the label encoders on all complete rows, then fit the ensemble on the training split only.

        The trees, label codes, feature order and split are published together as a new version under `path`.
        """
        with HadoopPath(daily.sparkSession, path).new_version() as version:
            labels, target_stats = _compute_labels_and_target_stats(daily, split)
            label_codes_table(version).append(fit_encoders(labels))
            codes = label_codes_table(version).read()
            train = prepare_model_input(daily, codes, split).filter(~F.col("is_test"))
            ensemble = fit_ensemble(train, features, learner, version, target_stats)
            (version / _SPLIT_FILE).create(json.dumps(asdict(split)))
        return cls(ensemble, codes, split)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RainfallModel:
        """Load the latest model version saved under `path`."""
        version = get_latest_version(spark, path)
        split = TrainTestSplit(**json.loads((version / _SPLIT_FILE).read_text()))
        return cls(Ensemble.load(version), label_codes_table(version).read(), split)

    def score(self, daily: DataFrame) -> DataFrame:
        """Return the complete rows with `prediction`, and `is_test` assigned as in training. Fails on unseen labels."""
        return self.ensemble.predict(
            prepare_model_input(repartition_small_scan(daily), self.codes, self.split)
        )

    def score_live(
        self,
        snapshots: DataFrame,
        locations: DataFrame,
        threshold_mm: float = RAIN_VERDICT_THRESHOLD_MM,
    ) -> DataFrame:
        """Add `prediction` and `verdict` to each snapshot, or a `reason` if it cannot be scored. Supports streaming.

        Instantaneous readings replace the daily means used in training; `train_serve_skew` measures the difference.
        """
        is_scorable = F.isnull("reason")
        # The trees do not accept null features, so zero-fill unscorable rows and then set their predictions to null.
        features = build_live_features(snapshots, locations, self.codes).fillna(
            0, list(self.ensemble.features)
        )
        scored = self.ensemble.predict(features).withColumn(
            "prediction", F.when(is_scorable, F.col("prediction"))
        )
        return scored.withColumn(
            "verdict", rain_verdict(F.col("prediction"), threshold_mm)
        )

    def feature_importance(self) -> DataFrame:
        """Rank the features by descending importance, breaking ties by name."""
        return feature_importance(self.ensemble)


def _compute_labels_and_target_stats(
    daily: DataFrame, split: TrainTestSplit
) -> tuple[DataFrame, TargetStats]:
    """Compute the distinct labels and the training split's target statistics in one pass over the complete rows."""
    target = F.when(~F.col("is_test"), F.col("rainfall"))
    agg_exprs = [
        F.count(target).alias("n_rows"),
        F.min(target).alias("least"),
        F.max(target).alias("greatest"),
    ]
    label_stats = checkpoint_to_shared_storage(
        assign_split(drop_incomplete(daily), split)
        .groupBy(*LABEL_COLUMNS)
        .agg(*agg_exprs)
    )
    target_stats = TargetStats(
        *label_stats.agg(total("n_rows"), F.min("least"), F.max("greatest")).first()
    )
    return label_stats.select(*LABEL_COLUMNS), target_stats


def feature_importance(ensemble: Ensemble) -> DataFrame:
    """Rank an ensemble's features by descending importance, breaking ties by name."""
    ranked = enumerate(ensemble.importances().items(), start=1)
    rows = [
        (name, ensemble.features.index(name) + 1, importance, rank)
        for rank, (name, importance) in ranked
    ]
    return create_literal_df(ensemble.folder.spark, rows, _IMPORTANCES_SCHEMA)


def is_saved(spark: SparkSession, path: str) -> bool:
    """Return whether a saved model exists under `path`."""
    return next(HadoopPath(spark, path).versions(), None) is not None


def get_latest_version(spark: SparkSession, path: str) -> HadoopPath:
    """Return the folder of the latest model version saved under `path`."""
    version = next(HadoopPath(spark, path).versions(), None)
    if version is None:
        raise FileNotFoundError(f"no saved model at {path}")
    return version


def label_codes_table(version: HadoopPath) -> Table:
    """Return the label codes table of a saved model version."""
    return Table(version.spark, (version / "label_codes").path, LABEL_CODES)

"""Language identification using character-level language models.

Spark counts the character n-grams of all training texts to fit one interpolated Kneser-Ney model per language.
Each text is assigned the language with the lowest cross-entropy (bits per character). It is rejected as an
unknown language if its cross-entropy exceeds that of nearly all held-out texts in the predicted language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainledger.llm.kneser_ney import (
    KneserNey,
    cross_entropies,
    discounted_probabilities,
    ngrams,
)
from rainledger.llm.texts import map_texts, iter_text_slices, sanitized_text
from rainledger.session import ship_library
from rainledger.sources.storage import staged

UNDETERMINED = "und"

_LETTER = regex.compile(r"\p{L}")
_PREDICTION = {
    "lang_pred": "STRING",
    "score": "DOUBLE",
    "cross_entropy": "DOUBLE",
    "rejected": "BOOLEAN",
}
_CALIBRATION_FOLDS = 10
_MIN_CALIBRATION_TEXTS = 5
_SATURATION_LENGTHS = (10, 30, 100, 300, 1000, 3000, 10_000)


@dataclass(frozen=True)
class RejectionRule:
    """The median cross-entropy of each language and the maximum excess allowed before a text is rejected.

    The spread of cross-entropy shrinks with text length and levels off beyond `steady_length` characters.
    """

    usual_bits: dict[str, float]
    steady_length: int = _SATURATION_LENGTHS[0]
    max_excess: float = np.inf

    @classmethod
    def calibrated(
        cls, histogram: pa.Table, false_rejection_rate: float
    ) -> RejectionRule:
        """Calibrate to `false_rejection_rate` from the `count` of held-out texts per `lang`, `bits` and `length`."""
        languages, bits, lengths, n_texts = (
            histogram[name].to_numpy() for name in ("lang", "bits", "length", "count")
        )
        median_bits = {
            language: _weighted_quantile(
                bits[languages == language], n_texts[languages == language], 0.5
            )
            for language in set(languages)
            if n_texts[languages == language].sum() >= _MIN_CALIBRATION_TEXTS
        }
        if not median_bits:
            return cls({})
        residuals = bits - [median_bits.get(language, np.nan) for language in languages]
        residuals, lengths, n_texts = (
            values[~np.isnan(residuals)] for values in (residuals, lengths, n_texts)
        )

        def compute_loss(saturation_length: int) -> float:
            """Return a loss that is lower when the residuals are likelier under a Laplace fit with this spread."""
            spread = _cross_entropy_spread(lengths, saturation_length)
            return (
                n_texts
                @ np.abs(residuals / spread)
                * np.exp(np.average(np.log(spread), weights=n_texts))
            )

        saturation_length = min(_SATURATION_LENGTHS, key=compute_loss)
        quantile = min((1 - false_rejection_rate) * (1 + 1 / n_texts.sum()), 1.0)
        return cls(
            median_bits,
            saturation_length,
            _weighted_quantile(
                residuals / _cross_entropy_spread(lengths, saturation_length),
                n_texts,
                quantile,
            ),
        )

    def rejects(
        self, languages: np.ndarray, bits: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        residuals = bits - [
            self.usual_bits.get(language, np.inf) for language in languages
        ]
        return (
            residuals / _cross_entropy_spread(lengths, self.steady_length)
            > self.max_excess
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A classifier with one model per language, sorted by name, and a rejection rule for the top prediction."""

    models: dict[str, KneserNey]
    rejection: RejectionRule

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        false_rejection_rate: float = 0.01,
        max_ngrams: int = 3_000_000,
    ) -> LanguageIdentifier:
        """Train on the full `text` of every row with a `lang` and at least one letter, including duplicate rows.

        The models keep at most `max_ngrams` n-grams in total, with an equal quota for each language's most
        frequent ones. This bounds the data collected and broadcast. Rejection is calibrated to
        `false_rejection_rate` on a 10% holdout, using models trained on the other 90%. Predictions for a
        language with too few held-out texts are never rejected.
        """
        ship_library(docs.sparkSession)
        training = docs.select(F.col("lang").cast("string"), sanitized_text())
        training = training.filter(
            F.isnotnull("lang") & F.col("text").rlike(_LETTER.pattern)
        )
        training = training.withColumn(
            "calibrates", F.pmod(F.xxhash64("text"), _CALIBRATION_FOLDS) == 0
        )
        entries = _select_top_ngrams(
            staged(discounted_probabilities(_ngram_counts(training))), max_ngrams
        ).toArrow()
        calibration_models = _build_language_models(
            entries.filter(pc.field("is_draft"))
        )
        histogram = _calibration_histogram(
            training.filter(F.col("calibrates") & bool(calibration_models)),
            calibration_models,
        )
        return cls(
            _build_language_models(entries.filter(~pc.field("is_draft"))),
            RejectionRule.calibrated(histogram, false_rejection_rate),
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred`, its probability `score`, its `cross_entropy` in bits, and a `rejected` flag.

        Only `text` is read, without truncation, and ties go to the language that sorts first. Null texts, texts
        without letters, and all texts when there are no models are rejected as `und`, with score 0 and null
        cross-entropy. Rows are scored independently. Existing output columns are replaced and all others are kept.
        """
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in _PREDICTION.items()
        )
        prediction = map_texts(docs, self._predict, schema)
        return docs.withColumns({name: prediction[name] for name in _PREDICTION})

    def _predict(self, texts: list[str]) -> pa.Array:
        is_scorable = np.array(
            [bool(self.models and _LETTER.search(text)) for text in texts]
        )
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        min_bits = np.zeros(len(texts))
        rejected = ~is_scorable
        if is_scorable.any():
            bits, lengths = cross_entropies(list(self.models.values()), texts)
            bits = bits[is_scorable]
            lengths = lengths[is_scorable]
            best_indexes = bits.argmin(axis=1)
            languages[is_scorable], min_bits[is_scorable] = np.array(
                list(self.models), object
            )[best_indexes], bits.min(axis=1)
            scores[is_scorable] = 1 / np.exp2(
                (min_bits[is_scorable, None] - bits) * lengths[:, None]
            ).sum(axis=1)
            rejected[is_scorable] = self.rejection.rejects(
                languages[is_scorable], min_bits[is_scorable], lengths
            )
        columns = [
            pa.array(languages, pa.string()),
            scores,
            pa.array(min_bits, mask=~is_scorable),
            rejected,
        ]
        return pa.StructArray.from_arrays(columns, list(_PREDICTION))


def _ngram_counts(training: DataFrame) -> DataFrame:
    """Count n-grams per `model`. Each language has a full model and one (`is_draft`) that excludes the holdout."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(
                {
                    "lang": batch["lang"],
                    "calibrates": batch["calibrates"],
                    "row": range(len(batch)),
                }
            )
            for group in (
                indexed.group_by(["lang", "calibrates"])
                .aggregate([("row", "list")])
                .to_pylist()
            ):
                grams, counts = _count_ngrams(batch["text"].take(group["row_list"]))
                keys = {
                    name: pa.repeat(group[name], len(grams))
                    for name in ("lang", "calibrates")
                }
                yield pa.record_batch(
                    {**keys, "gram": grams.view(np.int64), "count": counts}
                )

    partial_counts = training.mapInArrow(
        count_batches, "lang STRING, calibrates BOOLEAN, gram LONG, count LONG"
    )
    model_counts = partial_counts.withColumn(
        "is_draft", F.explode(F.lit([False, True]))
    ).filter("NOT (is_draft AND calibrates)")
    return model_counts.groupBy(
        F.struct("lang", "is_draft").alias("model"), "gram"
    ).agg(F.sum("count").alias("count"))


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    partial_counts = [
        np.unique(ngrams(text_slice)[0], return_counts=True)
        for _, text_slice in iter_text_slices(texts)
    ]
    grams, counts = map(np.concatenate, zip(*partial_counts, strict=True))
    unique_grams, inverse = np.unique(grams, return_inverse=True)
    return unique_grams, np.bincount(inverse, counts).astype(np.int64)


def _select_top_ngrams(entries: DataFrame, max_ngrams: int) -> DataFrame:
    """Keep each language's quota of top n-grams, using a histogram to avoid ranking a whole language in one task."""
    quota = max_ngrams // max(entries.select("model.lang").distinct().count(), 1)
    tie_break = F.pmod(F.xxhash64("gram"), 1024) / 1024
    binned = entries.withColumn(
        "level", F.floor(8 * F.log2(F.col("occurrences") + tie_break))
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("model").orderBy(F.desc("level"))
    )
    histogram = (
        binned.groupBy("model", "level")
        .count()
        .withColumn("fits", cumulative_count <= quota)
    )
    top_ngrams = binned.join(
        staged(histogram.filter("fits")), ["model", "level"], "left_semi"
    )
    return top_ngrams.select("model.*", "order", "gram", "share")


def _build_language_models(entries: pa.Table) -> dict[str, KneserNey]:
    languages = sorted(entries["lang"].unique().to_pylist())
    return {
        language: KneserNey.of(entries.filter(pc.field("lang") == language))
        for language in languages
    }


def _calibration_histogram(
    holdout: DataFrame, models: dict[str, KneserNey]
) -> pa.Table:
    """Count held-out texts by predicted `lang`, binned `bits` per character and binned `length`."""
    group_columns = ["lang", "bits", "length"]

    def score_texts(texts: list[str]) -> pa.Array:
        bits, lengths = cross_entropies(list(models.values()), texts)
        predictions = pa.array(list(models)).take(bits.argmin(axis=1))
        rounded_lengths = np.exp2(np.round(2 * np.log2(np.maximum(lengths, 1))) / 2)
        return pa.StructArray.from_arrays(
            [predictions, np.ceil(200 * bits.min(axis=1)) / 200, rounded_lengths],
            group_columns,
        )

    scored = holdout.select(
        map_texts(
            holdout, score_texts, "lang STRING, bits DOUBLE, length DOUBLE"
        ).alias("cell")
    )
    return (
        scored.select("cell.*")
        .groupBy(*group_columns)
        .count()
        .toArrow()
        .sort_by([(name, "ascending") for name in group_columns])
    )


def _cross_entropy_spread(lengths: np.ndarray, saturation_length: int) -> np.ndarray:
    return np.sqrt(1 / np.maximum(lengths, 1) + 1 / saturation_length)


def _weighted_quantile(
    values: np.ndarray, weights: np.ndarray, quantile: float
) -> float:
    return float(np.quantile(values, quantile, weights=weights, method="inverted_cdf"))

"""Queries that run the operators on the full tables of a dataset directory, with production settings.

The directory contains `documents`, `labels`, `benchmark` and `embeddings` as `<name>.parquet`. Queries that train a
model exclude a fixed fold of the documents from training and mark it `held_out` for evaluation.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainledger.llm.decontamination import flag_contaminated
from rainledger.llm.language import LanguageIdentifier
from rainledger.llm.neighbours import nearest_neighbours
from rainledger.llm.packing import pack
from rainledger.llm.pii import BASE_RECOGNIZERS, detect_pii
from rainledger.llm.quality import QualityModel
from rainledger.llm.simhash import near_duplicate_groups
from rainledger.llm.toxicity import ToxicityLexicon

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SEQUENCE_TOKENS = 2048
SHINGLE_WORDS, MAX_DIFFERING_BITS = 3, 2
MIN_QUALITY, MIN_TOXICITY = 0.7, 0.5


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the documents that contain a benchmark passage, and identify the passage."""
    return flag_contaminated(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise PII per document: span counts and a digest for the four base kinds, plus a list of all spans."""
    kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return detect_pii(read(spark, data_dir, "documents")).select(
        "doc_id",
        *[F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds],
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_with_checksums(read(spark, data_dir, "documents")).drop("ids")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the documents."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(1, of=3)
    predictions = LanguageIdentifier.fit(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its connected component of near-duplicates."""
    groups = near_duplicate_groups(
        read(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_DIFFERING_BITS
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is divisible by 50."""
    embeddings = read(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 50 == 0), k=5
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on four fifths of the labels."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(0, of=5)
    scored = ToxicityLexicon.fit(
        docs, read_labels(spark, data_dir, "toxic").filter(~held_out)
    ).score(docs)
    return _select_predictions(scored, held_out, MIN_TOXICITY)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on three quarters of the labels."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(2, of=4)
    scored = QualityModel.fit(
        docs, read_labels(spark, data_dir, "quality").filter(~held_out)
    ).score(docs)
    return _select_predictions(scored, held_out, MIN_QUALITY)


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Run `pack` and add a checksum of each piece's token ids. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = pack(docs, tokenizer_path, END_OF_DOCUMENT, SEQUENCE_TOKENS)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the dataset directory."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table_name}.parquet")


def read_labels(spark: SparkSession, data_dir: str, label_column: str) -> DataFrame:
    """Read `doc_id` and `label_column`, aliased as `label`, from the labels table."""
    return read(spark, data_dir, "labels").select(
        "doc_id", F.col(label_column).alias("label")
    )


def in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `of`, equals `fold`. A null id is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _select_predictions(
    scored: DataFrame, held_out: Column, min_score: float
) -> DataFrame:
    predicted = (F.col("score") >= min_score).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )

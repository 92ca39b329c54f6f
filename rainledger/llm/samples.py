"""Bounded, deterministic sampling for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainledger.llm.texts import sanitized_text


def hash_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return up to `max_rows` rows with the smallest hashes, in hash order, regardless of partitioning or retries.

    A plain top-k would send `max_rows` rows from every partition to a single task, so the rows are counted first
    and pre-filtered to a hash range that holds about twice the sample size.
    """
    fraction = min((2 * max_rows + 100) / max(df.count(), 1), 1.0)
    return take_smallest_hashes(
        df.filter(F.xxhash64(*df.columns) <= fraction * 2.0**64 - 2.0**63), max_rows
    )


def take_smallest_hashes(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample like `hash_sample` in a single pass, for inputs that are not much larger than `max_rows`."""
    return df.orderBy(F.xxhash64(*df.columns), *df.columns).limit(max_rows)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_labels: int
) -> DataFrame:
    """Return the distinct (`text`, `label`) pairs for a sample of `labels`, which has `doc_id` and `label`.

    Labels other than 0 and 1, and labels without a matching document, are dropped. Texts are deduplicated so
    that a large group of duplicates cannot dominate a model. Only the sampled texts are shuffled.
    """
    valid_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .select("doc_id", F.col("label").cast("int"))
        .distinct()
    )
    sample = hash_sample(
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi"), max_labels
    )
    return (
        docs.select("doc_id", sanitized_text())
        .join(F.broadcast(sample), "doc_id")
        .select("text", "label")
        .distinct()
    )

"""Row keys for documents whose ids may be null or duplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_key() -> Column:
    """Return a non-null key that is equal for rows with the same id and text and sorts by id, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add `key` and nest all input columns in a `row` struct to avoid name collisions. Undo with `select("row.*")`."""
    return docs.select(row_key().alias("key"), F.struct("*").alias("row"))

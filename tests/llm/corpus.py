"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import make_df, get_sample_dir

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo".split()


def words(seed: int, count: int, syllables: Sequence[str] = SYLLABLES) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def prose(seed: int, n_words: int, syllables: Sequence[str] = SYLLABLES) -> str:
    """Generate `n_words` synthetic words, grouped into sentences of up to nine words."""
    word_list = words(seed, n_words, syllables)
    return " ".join(
        " ".join(word_list[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    )


def rows(
    spark: SparkSession, schema_ddl: str, records: Iterable[Sequence]
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return make_df(
        spark,
        [dict(zip(schema.names, record, strict=True)) for record in records],
        schema,
    )


def documents(
    spark: SparkSession, records: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return rows(spark, "doc_id LONG, text STRING", records)


def labels(
    spark: SparkSession, records: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    return rows(spark, "doc_id LONG, label INT", records)


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's internal columns."""
    return df.withColumns(dict.fromkeys(column_names.split(), F.lit("clash")))


def read_sample_table(name: str, scale: str = "sf0.01") -> pa.Table:
    return pq.read_table(f"{get_sample_dir(scale)}/{name}.parquet")


def index_column_by_id(
    table: DataFrame | pa.Table, column: str, id_column: str = "doc_id"
) -> dict:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return dict(
        zip(table[id_column].to_pylist(), table[column].to_pylist(), strict=True)
    )


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

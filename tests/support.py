"""Shared test helpers."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rainledger.operators.catalog import Mappings
from rainledger.schemas import STRING, struct_of
from rainledger.session import build_session
from rainledger.sources.dataset import STANDARD_TABLES, Dataset
from rainledger.sources.tables import Table


def create_local_session() -> SparkSession:
    """Create a small local session. Its time zone observes DST, which must never affect station local times."""
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.log.level": "ERROR",
    }
    return build_session("rainledger tests", "local[*]", settings)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def disable_coalescing_and_broadcast(spark: SparkSession):
    """Temporarily prevent Spark from coalescing small data into one partition or auto-broadcasting it."""
    return session_settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    )


def get_sample_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def make_arrow_table(records: Iterable[Mapping], schema: StructType) -> pa.Table:
    """Build an Arrow table from records, filling missing columns with null."""
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, records: Iterable[Mapping], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def mappings(spark: SparkSession, *stations: str) -> Mappings:
    """Build mappings that accept the given stations and the state S1."""
    label_dfs = (
        make_df(spark, [{"label": name} for name in names], struct_of(label=STRING))
        for names in (stations, ["S1"])
    )
    return Mappings(*label_dfs)


def write_dataset(data_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write all standard tables as Parquet; any missing from `tables` are written empty."""
    for name, schema in STANDARD_TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_partitioned_copy(dataset: Dataset, name: str, partition_column: str) -> Table:
    """Write a Hive-style partitioned copy of a standard table, as an external Spark job would."""
    target = dataset.output(name, STANDARD_TABLES[name])
    dataset.read(name).write.parquet(target.path, partitionBy=partition_column)
    return target


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in STANDARD_TABLES:
            # Parquet statistics ignore NaN, and DuckDB relies on them unless can_have_nan is set.
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet', can_have_nan=true)"
            )
        return connection.sql(sql).to_arrow_table()


def compute_expected_split_stats(split_relation: str, data_dir: str):
    """Use DuckDB to compute the train/test row counts and the baseline RMSE of predicting the training mean."""
    sql = f"""WITH days AS (FROM {split_relation})
        SELECT (SELECT count(*) FROM days WHERE NOT is_test), count(*),
            sqrt(avg(pow(rainfall - (SELECT avg(rainfall) FROM days WHERE NOT is_test), 2)))
        FROM days WHERE is_test"""
    return pytest.approx(to_sorted_tuples(run_sql(sql, data_dir))[0])


def extract_split_stats(row: Row) -> tuple:
    return row.n_train, row.n_test, row.baseline_rmse


def to_sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Return rows as tuples in a canonical order that tolerates small floating-point differences."""
    table = data.toArrow() if isinstance(data, DataFrame) else data

    def sort_key(row: tuple) -> tuple:
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    return sorted(
        zip(*[column.to_pylist() for column in table.columns], strict=True),
        key=sort_key,
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles use a relative tolerance of 1e-9."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-10)
    return found == wanted

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Mapping
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from rainledger.models.ensemble import Forest
from rainledger.models.rainfall import RainfallModel
from rainledger.schemas import DAILY_ENRICHED
from rainledger.sources.tables import Table
from tests.awkward import generate_edge_case_tables
from tests.records import make_daily_row, make_date_range, add_row_numbers
from tests.support import make_arrow_table, make_df, create_local_session, write_dataset


def pytest_configure() -> None:
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return create_local_session()


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Write a small edge-case dataset and return its directory."""
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def steady_model(spark, tmp_path_factory) -> str:
    """Return the path of a saved model that always predicts 2 mm."""
    training_rows = add_row_numbers(
        make_daily_row("A", day, rainfall=2.0)
        for day in make_date_range(date(2024, 1, 1), 20)
    )
    path = str(tmp_path_factory.mktemp("steady_model"))
    RainfallModel.train(
        make_df(spark, training_rows, DAILY_ENRICHED), path, learner=Forest(n_trees=1)
    )
    return path


@pytest.fixture
def table(spark, tmp_path) -> Callable[..., Table]:
    """Return a factory for tables in the test's temp directory. Nothing is written if `records` is None."""

    def make_table(
        name: str, schema: StructType, records: Iterable[Mapping] | None = None
    ) -> Table:
        if records is not None:
            (tmp_path / name).mkdir()
            pq.write_table(
                make_arrow_table(records, schema), tmp_path / name / "rows.parquet"
            )
        return Table(spark, str(tmp_path / name), schema)

    return make_table

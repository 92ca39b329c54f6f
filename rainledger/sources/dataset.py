"""Access the standard tables in a dataset directory by name."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rainledger import schemas
from rainledger.operators.catalog import Mappings
from rainledger.sources.storage import make_scratch_path
from rainledger.sources.tables import Table, read_mapping

STANDARD_TABLES = {
    "hourly_readings": schemas.HOURLY_READINGS,
    "archive_payloads": schemas.PAYLOADS,
    "gap_payloads": schemas.PAYLOADS,
    "daily_history": schemas.DAILY_HISTORY,
    "daily_fetched": schemas.DAILY_FETCHED,
    "moisture_cache": schemas.MOISTURE_CACHE,
    "daily_enriched": schemas.DAILY_ENRICHED,
    "station_mapping": schemas.MAPPING,
    "state_mapping": schemas.MAPPING,
    "district_mapping": schemas.MAPPING,
    "live_locations": schemas.LIVE_LOCATIONS,
    "live_payloads": schemas.PAYLOADS,
    "scored_days": schemas.SCORED_DAYS,
}


@dataclass(frozen=True)
class Dataset:
    """Read-only set of tables at `<folder>/<name>.parquet`. Outputs go to the shared scratch directory."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> Table:
        return Table(
            self.spark,
            f"{str(self.folder).rstrip('/')}/{name}.parquet",
            STANDARD_TABLES[name],
        )

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def labels(self, mapping_name: str) -> DataFrame:
        return read_mapping(self.table(mapping_name))

    def mappings(self) -> Mappings:
        return Mappings(self.labels("station_mapping"), self.labels("state_mapping"))

    def scratch(self, name: str) -> str:
        """Return a unique scratch path that does not exist yet."""
        return make_scratch_path(self.spark, name)

    def quarantine(self) -> Table:
        """Return a new table for invalid archive payloads."""
        return self.output("quarantine", schemas.QUARANTINE)

    def rejects(self) -> Table:
        """Return a new table for live payloads that produce no estimate."""
        return self.output("rejects", schemas.LIVE_REJECTS)

    def output(self, name: str, schema: StructType) -> Table:
        """Return an output table at a new scratch path, without writing it."""
        return Table(self.spark, self.scratch(name), schema)

    def working_copy(self, name: str) -> Table:
        """Create a writable copy of a standard table."""
        table_copy = self.output(name, STANDARD_TABLES[name])
        table_copy.append(self.read(name))
        return table_copy

"""Parquet and CSV (with header) tables, always read with an explicit schema.

A table is a single file, a directory of files, or a partitioned directory. Appends add files. Overwrites never
modify existing files: they publish a numbered version directory under the table path, and readers use the latest
version. Appends to a single-file table go to a sibling directory, which is read together with the file.
Concurrent writes to the same table are not supported.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from rainledger.operators.membership import build_membership_filter, build_range_filter
from rainledger.operators.rows import (
    conform_to_schema,
    dedupe_last,
    create_literal_df,
    nan_to_null,
    anti_join_keys,
)
from rainledger.schemas import LONG, STRING
from rainledger.sources.numbering import (
    RowNumberedFileSource,
    close_row_no_after,
    row_no_after,
)
from rainledger.sources.partitions import (
    STATION_BUCKET,
    UnsupportedLayoutError,
    prepare_partitioned_write,
    partition_columns,
    station_bucket,
)
from rainledger.sources.storage import HadoopPath

# Set to true if no CSV value contains a line break, so that large files can be split across tasks.
SPLIT_CSV_CONFIG_KEY = "spark.rainledger.csv.split"

_APPENDED_SUFFIX = ".appended"
_CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_CSV_VALIDATION_OPTIONS = {
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "unescapedQuoteHandling": "RAISE_ERROR",
}
# Write one file per task and move it into place on task commit. Committer algorithm v1 moves files on job commit
# and also picks up files left by a previously killed job, which would duplicate their rows.
_COMMON_WRITE_OPTIONS = {
    "maxRecordsPerFile": "0",
    "mapreduce.fileoutputcommitter.algorithm.version": "2",
}
_WRITE_OPTIONS = {
    "parquet": _COMMON_WRITE_OPTIONS,
    "csv": {
        **_COMMON_WRITE_OPTIONS,
        **_CSV_DIALECT,
        "emptyValue": "",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    },
}


class Table:
    """A file-backed table, stored as CSV if the path ends in `.csv` and as Parquet otherwise.

    CSV files may omit `row_no`. It is then derived from file name and line order, and appends omit it too.
    Existing partitioning is preserved; `partition_by` applies only to a new table or version.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = list(partition_by)
        self.format = "csv" if path.rstrip("/").lower().endswith(".csv") else "parquet"
        self.location = HadoopPath(spark, path)
        self._row_no_seen: int | None = None
        self._plain_files: dict[str, RowNumberedFileSource | None] = {}

    def plain(self) -> Table:
        """Return this table without `row_no` in its schema, for compatibility with external tools."""
        schema = StructType([field for field in self.schema if field.name != "row_no"])
        return Table(self.spark, self.path, schema, self.partition_by)

    def read_options(self) -> dict[str, str]:
        """Return the Spark reader options for the table's format."""
        if self.format == "parquet":
            return {}
        is_splittable = (
            self.spark.conf.get(SPLIT_CSV_CONFIG_KEY, "false").lower() == "true"
        )
        return {
            **_CSV_DIALECT,
            **_CSV_VALIDATION_OPTIONS,
            "multiLine": "false" if is_splittable else "true",
        }

    def exists(self) -> bool:
        return self.current_path() is not None

    def current_path(self) -> str | None:
        """Return the current version's path for direct file access, or None if the table does not exist."""
        return next(self._generations(), None)

    def partition_columns(self) -> list[str]:
        """Return the partition columns used for appends."""
        path = self.current_path()
        return self.partition_by if path is None else self._layout(path)

    def check_columns(self) -> None:
        """Raise if the Parquet data is missing a schema column, which Spark would silently read as null."""
        if self.format == "parquet" and self.exists():
            stored_columns = {
                name.lower()
                for name in self.spark.read.parquet(self.current_path()).columns
            }
            missing_columns = [
                name for name in self.schema.names if name not in stored_columns
            ]
            if missing_columns:
                raise ValueError(
                    f"{self.path} lacks the column(s) {', '.join(missing_columns)}"
                )

    def read(self) -> DataFrame:
        """Read the current version, converting NaN to null."""
        path = self.current_path()
        if path is None:
            raise FileNotFoundError(f"no table at {self.path}")
        return self._load(path)

    def read_or_empty(self) -> DataFrame:
        """Like `read`, but return an empty DataFrame if the table does not exist."""
        path = self.current_path()
        return (
            create_literal_df(self.spark, [], self.schema).limit(0)
            if path is None
            else self._load(path)
        )

    def read_after(self, row_no: int) -> DataFrame:
        """Read the rows written after the given `row_no`, dropping that column."""
        return self.read_or_empty().filter(F.col("row_no") > row_no).drop("row_no")

    def read_backup(self, versions_back: int = 1) -> DataFrame:
        """Read the table as of `versions_back` versions before the current one."""
        path = next(islice(self._generations(), versions_back, None), None)
        if path is None:
            raise FileNotFoundError(
                f"{self.path} has no backup {versions_back} version(s) back"
            )
        return self._load(path)

    def read_stream(self, max_files_per_batch: int | None = None) -> DataFrame:
        """Read existing and newly arriving files as a stream, oldest first."""
        path = self.path
        if self.current_path() not in (None, path):
            raise UnsupportedLayoutError(
                f"{path} is replaced in versions, which no stream can follow; append to a table"
            )
        if self.location.is_file():
            # The streaming file source requires a directory or a glob, so wrap a single file name in a glob.
            parent_dir, separator, file_name = path.rpartition("/")
            path = f"{parent_dir}{separator}{{{file_name}}}"
        reader = self.spark.readStream.options(**self.read_options())
        if max_files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        return nan_to_null(
            reader.load(path, self.format, self.schema).select(*self.schema.names)
        )

    def publish(self, df: DataFrame) -> DataFrame:
        """Write `df` as a new version, keep the previous one as a backup, and return the written rows.

        `df` may be derived from this table. If the write fails partway, the previous version stays current.
        """
        partition_cols = self.partition_by or [
            name for name in self.partition_columns() if self._can_fill(name)
        ]
        if self._needs_numbers(df):
            df = df.withColumn("row_no", row_no_after(0))
        with self.location.new_version() as version:
            self._save(df, version.path, "errorifexists", partition_cols)
            if partition_cols and not self._layout(version.path):
                # An empty partitioned write creates no partitions, so write an empty file to record the schema.
                self._save(df.limit(0), version.path, "append", [])
        return self._load(version.path)

    def append(self, df: DataFrame, keep_order: bool = True) -> None:
        """Append rows, assigning `row_no` values above the current maximum if `df` lacks that column.

        Each task writes one file per partition directory, and each file appears atomically. Streams should pass
        `keep_order=False`, because order-preserving numbering leaves large gaps and would exhaust the range.
        """
        path = self.current_path()
        partition_cols = self.partition_columns()
        if not all(map(self._can_fill, partition_cols)):
            raise UnsupportedLayoutError(
                f"{self.path} is partitioned by {', '.join(partition_cols)}, which new rows cannot fill"
            )
        target = self.plain() if path is not None and self._unnumbered(path) else self
        if target._needs_numbers(df):
            df = df.withColumn(
                "row_no",
                (row_no_after if keep_order else close_row_no_after)(
                    self.last_row_no()
                ),
            )
        output_dir = (
            self.path + _APPENDED_SUFFIX
            if self.location.is_file()
            else path or self.path
        )
        target._save(df, output_dir, "append", partition_cols)

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Idempotently append rows whose key is not yet in the table. Keys must be unique within `df`."""
        self.append(self.absent(df, keys), keep_order=False)

    def absent(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows of `df` whose key is not in the table."""
        existing_df = self.read_near(df, keys)
        return (
            df
            if existing_df is None
            else anti_join_keys(df, existing_df.select(*keys).distinct())
        )

    def read_near(self, df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
        """Read a pruned superset of the rows sharing a key with `df`, or None if either side is known to be empty.

        The last key column should increase over time, like a date or an ID: the scan skips files outside its range
        in `df`, prunes the partitions of other station buckets, and filters out other stations' rows.
        """
        path = self.current_path()
        range_filter = None if path is None else build_range_filter(df, keys[-1])
        if range_filter is None:
            return None
        if "station_name" not in keys:
            return self._load(path).filter(range_filter)
        return self._load(path, stations=df).filter(
            range_filter & build_membership_filter(df, "station_name")
        )

    def last_row_no(self) -> int:
        """Return the maximum stored `row_no`. Rows appended later get higher values.

        Streams call this for every batch, so the previous result is cached and used as a filter to skip older files.
        """
        if not self.exists():
            return 0
        df, max_row_no = self.read(), F.max("row_no")
        if self._row_no_seen is not None:
            self._row_no_seen = (
                df.filter(F.col("row_no") >= self._row_no_seen)
                .agg(max_row_no)
                .first()[0]
            )
        if self._row_no_seen is None:
            self._row_no_seen = df.agg(max_row_no).first()[0]
        return self._row_no_seen or 0

    def _generations(self) -> Iterator[str]:
        """Yield the version paths, newest first, then the table path if it contains unversioned data."""
        location = self.location
        if location.is_file():
            yield self.path
            return
        yield from (version.path for version in location.versions())
        if location.holds("{[^._v]*,v[^0-9]*,v*.*}"):
            yield self.path

    def _needs_numbers(self, df: DataFrame) -> bool:
        return "row_no" in self.schema.names and "row_no" not in df.columns

    def _layout(self, path: str) -> list[str]:
        return partition_columns(HadoopPath(self.spark, path))

    def _can_fill(self, column: str) -> bool:
        return (
            "station_name" if column == STATION_BUCKET else column
        ) in self.schema.names

    def _unnumbered(self, path: str) -> RowNumberedFileSource | None:
        """Return a row-numbering source if `path` is CSV whose header lacks the schema's `row_no`, else None."""
        if (
            self.format == "csv"
            and "row_no" in self.schema.names
            and path not in self._plain_files
        ):
            header = [
                name.lower()
                for name in self._scan(
                    path, self._layout(path), None, _CSV_DIALECT
                ).columns
            ]
            self._plain_files[path] = (
                RowNumberedFileSource() if header and "row_no" not in header else None
            )
        return self._plain_files.get(path)

    def _scan(
        self,
        path: str,
        partition_cols: Sequence[str],
        schema: StructType | None,
        options: dict[str, str],
    ) -> DataFrame:
        if not partition_cols:
            append_dir = HadoopPath(self.spark, path + _APPENDED_SUFFIX)
            paths = [path, append_dir.path] if append_dir.exists() else path
            return self.spark.read.load(paths, self.format, schema, **options)
        # Glob only the partition directories so that Spark ignores sibling version directories.
        return self.spark.read.load(
            f"{path}/{partition_cols[0]}=*",
            self.format,
            schema,
            basePath=path,
            **options,
        )

    def _load(self, path: str, stations: DataFrame | None = None) -> DataFrame:
        partition_cols = self._layout(path)
        numbering_source = self._unnumbered(path)
        schema = self.plain().schema if numbering_source else self.schema
        df = nan_to_null(self._scan(path, partition_cols, schema, self.read_options()))
        if numbering_source:
            df = numbering_source.read(df)
        if stations is not None and STATION_BUCKET in partition_cols:
            buckets = stations.agg(F.collect_set(station_bucket())).first()[0]
            df = df.filter(F.col(STATION_BUCKET).isin(buckets))
        return df.select(*self.schema.names) if partition_cols else df

    def _save(
        self, df: DataFrame, path: str, mode: str, partition_cols: Sequence[str]
    ) -> None:
        df = conform_to_schema(df, self.schema)
        if self.format == "csv":
            df = nan_to_null(df)
        prepare_partitioned_write(df, partition_cols).write.save(
            path,
            self.format,
            mode,
            partition_cols or None,
            **_WRITE_OPTIONS[self.format],
        )


class KeyedTable:
    """A merge-on-read table backed by an append-only log, where the latest row for each key is current.

    Upserts are idempotent and write only the changed rows. All rows in an upsert share one `row_no`, which acts
    as its sequence number. Call `compact` periodically to keep reads fast.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ) -> None:
        self.keys = list(keys)
        self.log = Table(
            spark, path, StructType([StructField("row_no", LONG), *schema])
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key. Filters on key columns are pushed down to the file scan."""
        return self._current().drop("row_no")

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows by key. Keys must be unique within `df`."""
        self.log.append(df.withColumn("row_no", F.lit(self.log.last_row_no() + 1)))

    def compact(self) -> None:
        """Publish a version without superseded rows, sorted by the last key column to enable data skipping."""
        self.log.publish(self._current().orderBy(*reversed(self.keys)))

    def _current(self) -> DataFrame:
        return dedupe_last(self.log.read_or_empty(), self.keys)


def read_mapping(mapping: Table) -> DataFrame:
    """Return the distinct accepted labels of a mapping table in a `label` column.

    CSV files only need an `original` header (case-insensitive); other columns may have any name.
    """
    if mapping.format == "csv":
        df = mapping.spark.read.csv(
            mapping.current_path() or mapping.path, **mapping.read_options()
        )
    else:
        df = mapping.read()
    return df.select(F.col("original").cast(STRING).alias("label")).dropna().distinct()


def get_completed_stations(output: Table) -> DataFrame:
    """Return the distinct stations in `output`, or an empty DataFrame if the table does not exist."""
    return output.read_or_empty().select("station_name").distinct()

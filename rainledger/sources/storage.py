"""Manage directories and intermediate results on the cluster's shared file system."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession

_VERSION_NAME_PATTERN = re.compile(r"v(\d{6,})")
_PUBLISHED_MARKER = "_PUBLISHED"


@dataclass(frozen=True)
class HadoopPath:
    """A file or directory accessed through the session's Hadoop FileSystem API."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_file(self) -> bool:
        file_system, path = self._resolve()
        return file_system.isFile(path)

    def stamp(self) -> tuple[int, int]:
        """Return the total size in bytes and modification time, which change when files are added or rewritten."""
        file_system, path = self._resolve()
        return (
            file_system.getContentSummary(path).getLength(),
            file_system.getFileStatus(path).getModificationTime(),
        )

    def read_text(self) -> str:
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, content: str | bytes = "") -> None:
        """Write a new file, failing if it already exists."""
        file_system, path = self._resolve()
        stream = file_system.create(path, False)
        try:
            stream.write(
                bytearray(content.encode() if isinstance(content, str) else content)
            )
        finally:
            stream.close()

    def new_temporary_folder(self, prefix: str) -> HadoopPath:
        """Create a randomly named subdirectory that is deleted when the application exits."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        file_system, path = temp_dir._resolve()
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
        return temp_dir

    def versions(self) -> Iterator[HadoopPath]:
        """Iterate over the published version subdirectories, newest first."""
        version_dirs = (
            self._version(version)
            for version in sorted(self._version_numbers(), reverse=True)
        )
        return (
            version_dir
            for version_dir in version_dirs
            if (version_dir / _PUBLISHED_MARKER).exists()
        )

    @contextmanager
    def new_version(self) -> Iterator[HadoopPath]:
        """Yield a new version directory and publish it when the block succeeds.

        Publishing creates a single marker file, so it is atomic for readers.
        A directory left by a failed attempt is never read, and its version number is not reused.
        """
        if self.is_file():
            raise NotADirectoryError(
                f"{self.path} is a single file; import it into a folder to keep versions of it"
            )
        version_dir = self._version(max(self._version_numbers(), default=0) + 1)
        yield version_dir
        (version_dir / _PUBLISHED_MARKER).create()

    def holds(self, pattern: str) -> bool:
        """Return whether any entry in this directory matches the glob pattern."""
        return len(self._matches(pattern)) > 0

    def first_folder(self, pattern: str) -> str | None:
        """Return the name of the first subdirectory matching the glob pattern, or None."""
        return next(
            (
                status.getPath().getName()
                for status in self._matches(pattern)
                if status.isDirectory()
            ),
            None,
        )

    def _version(self, version: int) -> HadoopPath:
        return self / f"v{version:06d}"

    def _version_numbers(self) -> list[int]:
        matches = (
            _VERSION_NAME_PATTERN.fullmatch(status.getPath().getName())
            for status in self._matches("v[0-9]*")
        )
        return [int(match.group(1)) for match in matches if match]

    def _matches(self, pattern: str):
        file_system, path = (self / pattern)._resolve()
        return file_system.globStatus(path) or []

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="rainledger-")
        sc.setCheckpointDir(checkpoint_dir)
        return sc.getCheckpointDir()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


@cache
def scratch_folder(spark: SparkSession) -> HadoopPath:
    """Return this session's scratch directory on shared storage. The library never deletes anything else."""
    return HadoopPath(spark, get_checkpoint_dir(spark)).new_temporary_folder(
        "rainledger"
    )


def make_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the session's scratch directory."""
    return (scratch_folder(spark) / f"{uuid.uuid4().hex}-{name}").path


def checkpoint_to_shared_storage(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def staged(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet and read it back.

    Unlike `checkpoint_to_shared_storage`, this allows scan pruning and gives join planning accurate size statistics.
    """
    spark = rows.sparkSession
    path = make_scratch_path(spark, "stage")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across actions in the block. Partitions lost with an executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()

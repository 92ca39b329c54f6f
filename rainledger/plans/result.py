"""Result types returned by batch jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class JobResult:
    """A job's output rows, read back from storage, and its lazily computed report."""

    rows: DataFrame
    report: Callable[[], DataFrame]


@dataclass(frozen=True)
class StationJobResult(JobResult):
    """A job result with station outcomes: `stations` returns one row per station, and `audit` returns the counts."""

    stations: Callable[[], DataFrame]
    audit: Callable[[], DataFrame]

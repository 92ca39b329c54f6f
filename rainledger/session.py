"""SparkSession setup with defaults tuned for these jobs. The library also works with any other session."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Mapping
from functools import cache
from pathlib import Path

from pyspark.sql import SparkSession

from rainledger.sources.storage import scratch_folder

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    # Tables can be heavily skewed toward one station, so split skewed join partitions even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "rainledger",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, use the one set by `spark-submit`."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULT_SPARK_CONF, **(settings or {})}
    )
    if master is not None:
        builder = builder.master(master)
    return builder.getOrCreate()


@cache
def ship_library(spark: SparkSession) -> None:
    """Distribute this package to Python workers, so it only needs to be installed on the driver.

    Does nothing if the package was loaded from an archive, since `--py-files` has already distributed it.
    """
    package_dir = Path(__file__).parent
    if not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(
        zip_buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    zip_path = scratch_folder(spark) / f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    zip_path.create(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path.path)

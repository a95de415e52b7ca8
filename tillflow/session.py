"""Spark session setup."""

import io
import posixpath
import threading
import zipfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import SparkSession

from tillflow import filesystem

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Use AQE to split skewed join partitions, with lower thresholds to catch skew early.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128MB",
    # Reuse generated code across batches and iterations.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Up to this many folders, listing on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    # Streams rebuild their plans every batch, so avoid the cost of capturing Python call sites.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_contexts_with_package = WeakSet()
_ship_package_lock = threading.Lock()


def build_session(
    app_name: str = "tillflow",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors, unless it was already submitted as an archive."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _ship_package_lock:
        if sc in _contexts_with_package or not package_dir.is_dir():
            return
        zip_path = posixpath.join(
            filesystem.new_work_folder(spark, "package"), "tillflow-modules.zip"
        )
        filesystem.write_bytes(spark, zip_path, _zip_package(package_dir))
        sc.addPyFile(filesystem.qualify_path(spark, zip_path))
        _contexts_with_package.add(sc)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    return buffer.getvalue()

"""Spark session settings and the shared work folder used by jobs."""

from __future__ import annotations

import tempfile
import uuid
import weakref
import zipfile
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

# Settings every wattline job relies on: UTC wall clock for anything printed,
# adaptive execution so joins and shuffles are re-planned from real sizes, and
# skew handling for the busiest meters.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # A union keeps its inputs' hash partitioning only while both sides have
    # the same partition count; adaptive coalescing can change one side, so
    # the union re-shuffles instead.
    "spark.sql.unionOutputPartitioning": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "wattline", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with wattline's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Settings that can be changed on a running session (the others are fixed at start).
RUNTIME_SETTINGS = {k: SESSION_SETTINGS[k] for k in (
    "spark.sql.adaptive.enabled", "spark.sql.adaptive.coalescePartitions.enabled",
    "spark.sql.adaptive.skewJoin.enabled", "spark.sql.unionOutputPartitioning")}

# Readings take about 8 bytes each in Parquet, but some 250 while they are sorted. A task that reads a split of Spark's
# usual 128 MB would sort gigabytes.
LARGEST_SPLIT = 16 << 20

_shared_with: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def share_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, also where it is not installed.

    Sends its modules once per context, through Spark's own file distribution.
    """
    context, package = spark.sparkContext, Path(__file__).parent
    if context not in _shared_with:
        archive = f"{tempfile.mkdtemp(prefix='wattline-package-')}/wattline-modules.zip"
        with zipfile.ZipFile(archive, "w") as out:
            for module in sorted(package.rglob("*.py")):
                out.write(module, module.relative_to(package.parent))
        context.addPyFile(archive)
        _shared_with.add(context)


def configure(spark: SparkSession) -> SparkSession:
    """Apply wattline's runtime settings to a session created elsewhere and share the package with its workers.

    Files are read in splits of at most ``LARGEST_SPLIT`` bytes; a smaller limit of the session stays.
    """
    share_package(spark)
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    if spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes() > LARGEST_SPLIT:
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(LARGEST_SPLIT))
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context).

    On a cluster this must be a shared file system that every executor reaches.
    Only a local master may do without: then a fresh local folder is created
    and registered so that later calls agree. Elsewhere a missing setting is an
    error, since executors would each write to a disk of their own.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="wattline-ckpt-")
        sc.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/wattline/{name}-{uuid.uuid4().hex[:12]}"

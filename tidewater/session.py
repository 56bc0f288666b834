"""Session helpers: a UTC session, the shared work folder, table loading."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution with skew
# splitting, and the RocksDB state store so streaming state lives off-heap.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "tidewater", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC.

    Time zones are bound to expressions when a DataFrame is analysed, so jobs
    call this before building their plans.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster, from ``spark.checkpoint.dir`` or the context."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder that the whole cluster shares")
    return configured


def work_dir(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A folder under the shared checkpoint root for job state and staging.

    ``fresh=True`` appends a unique suffix, for runs that must not resume.
    """
    path = os.path.join(checkpoint_root(spark), "tidewater", *parts)
    if fresh:
        path = f"{path}-{uuid.uuid4().hex[:12]}"
    return path


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def child_folders(spark: SparkSession, root: str) -> dict[str, bool]:
    """Names of the folders in ``root``, and whether Spark finished writing each."""
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path
    fs = path(root).getFileSystem(sc._jsc.hadoopConfiguration())
    found = {s.getPath().getName(): False for s in fs.globStatus(path(root, "*")) or [] if s.isDirectory()}
    marks = fs.globStatus(path(root, "*/_SUCCESS")) or []
    return found | {s.getPath().getParent().getName(): True for s in marks}


def mark_finished(spark: SparkSession, folder: str) -> None:
    """Put the mark in ``folder`` that Spark's own writers leave when they are done."""
    sc = spark.sparkContext
    mark = sc._jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")
    mark.getFileSystem(sc._jsc.hadoopConfiguration()).create(mark).close()


def remove_finished(spark: SparkSession, folder: str) -> None:
    """Delete a folder that this run wrote, its finished mark first, so that nobody takes what is left for the whole."""
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    fs.delete(sc._jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS"), False)
    fs.delete(path, True)


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Run the block with one session setting changed."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


@contextmanager
def shuffle_partitions(spark: SparkSession, n: int | None) -> Iterator[None]:
    """Run the block with ``spark.sql.shuffle.partitions`` set to ``n``.

    A stream fixes its number of state partitions when it first starts and
    keeps it in its checkpoint, so starting a stream inside this block
    sizes its state for good.  ``None`` leaves the setting alone.
    """
    if n is None:
        yield
        return
    with setting(spark, "spark.sql.shuffle.partitions", str(n)):
        yield

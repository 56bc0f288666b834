"""Current-state tables fed by streams.

A stream's ``foreachBatch`` writes each micro-batch's changed rows to a folder
of its own; readers take the latest row per key over all finished folders, so
they see whole batches only.  ``compact`` folds what is finished into a
snapshot, which readers then take in place of the folders it covers.  Nothing
is updated in place, so the table works on any shared file system.

Every snapshot is also a version of the table, whole in itself, that can be read
until it expires.  ``expire`` keeps the newest versions and deletes older ones
with the batch folders that only they and earlier readers needed.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.relational import latest_by_key
from tidewater.session import child_folders, mark_finished, remove_finished

_SNAPSHOT = re.compile(r"snapshot-(\d+)-\w+")


class StateTable:
    """A keyed current-state table at ``path``.

    ``order_by`` orders the versions of a key (for example the event order
    the stream folds by).  It must tell versions apart by the data alone: batch
    ids start again with a fresh checkpoint, so they only break ties.
    """

    def __init__(self, path: str, keys: Sequence[str], order_by: Sequence[str], schema: str):
        self.path = path
        self.keys = list(keys)
        self.order_by = list(order_by)
        self.schema = schema
        self._written: set[str] = set()

    def writer(self, also: Callable[[DataFrame, int], None] | None = None):
        """A ``foreachBatch`` function: optional extra sink, then the batch's folder.

        A batch that Spark retries rewrites its folder.  One that a restarted
        stream runs again gets a second folder with equal rows.
        """
        run = uuid.uuid4().hex

        def write(batch: DataFrame, batch_id: int) -> None:
            if also is not None:
                also(batch, batch_id)
            tagged = batch.withColumn("_batch_id", F.lit(batch_id).cast("long"))
            folder = f"batch-{run}-{batch_id}"
            tagged.write.mode("overwrite").parquet(f"{self.path}/{folder}")
            self._written.add(folder)

        return write

    def _finished(self, spark: SparkSession) -> tuple[set[str], set[str], str | None, int]:
        """Batch folders to read, those that the newest snapshot covers, and that snapshot's folder and number."""
        finished = {name for name, done in child_folders(spark, self.path).items() if done}
        batches = {name for name in finished if name.startswith("batch-")}
        number, snapshot = max(((int(m[1]), m[0]) for m in map(_SNAPSHOT.fullmatch, finished) if m), default=(0, None))
        if snapshot is None:
            return batches, set(), None, 0
        listed = spark.read.schema("folder string").parquet(f"{self.path}/{snapshot}/covered")
        covered = {row.folder for row in listed.collect()}
        return batches - covered, batches & covered, snapshot, number

    def _latest(self, spark: SparkSession, batches: set[str], snapshot: str | None) -> DataFrame:
        folders = sorted(batches) + ([f"{snapshot}/rows"] if snapshot else [])
        schema = f"{self.schema}, _batch_id bigint"
        log = (spark.read.schema(schema).parquet(*[f"{self.path}/{name}" for name in folders]) if folders
               else spark.createDataFrame([], schema))
        values = [c for c in log.columns if c not in self.keys]
        return latest_by_key(log, self.keys, [*self.order_by, "_batch_id"], values=values)

    def read(self, spark: SparkSession) -> DataFrame:
        """Latest row per key over all finished batches; empty before the first."""
        batches, _, snapshot, _ = self._finished(spark)
        return self._latest(spark, batches, snapshot).drop("_batch_id")

    def compact(self, spark: SparkSession) -> int | None:
        """Write a snapshot of the table with the names of all batch folders it covers.

        Run it in one process at a time; streams and readers may go on
        meanwhile.  Covered folders stay until ``expire``.  Returns the
        version that the snapshot is, or None if there was nothing new.
        """
        batches, covered, snapshot, number = self._finished(spark)
        if not batches:
            return None
        folder = f"snapshot-{number + 1}-{uuid.uuid4().hex}"
        self._latest(spark, batches, snapshot).write.parquet(f"{self.path}/{folder}/rows")
        names = [(name,) for name in sorted(batches | covered)]
        spark.createDataFrame(names, "folder string").coalesce(1).write.parquet(f"{self.path}/{folder}/covered")
        # The mark comes last, so nobody reads half a snapshot.
        mark_finished(spark, f"{self.path}/{folder}")
        self._written.add(folder)
        return number + 1

    def versions(self, spark: SparkSession) -> dict[int, str]:
        """Snapshot folder of every version that can be read, oldest first."""
        found = [_SNAPSHOT.fullmatch(name) for name, done in child_folders(spark, self.path).items() if done]
        return dict(sorted((int(m[1]), m[0]) for m in found if m))

    def read_version(self, spark: SparkSession, version: int) -> DataFrame:
        """The table as it was at ``version``; an error if that has expired."""
        folder = self.versions(spark).get(version)
        if folder is not None:
            rows = spark.read.schema(f"{self.schema}, _batch_id bigint").parquet(f"{self.path}/{folder}/rows")
            # The files are listed by now.  An expiry removes the mark before any of them, so if it is
            # still there the list is whole; files that go later make the read fail.
            if version in self.versions(spark):
                return rows.drop("_batch_id")
        raise LookupError(f"version {version} of {self.path} has expired or never was")

    def expire(self, spark: SparkSession, keep: int) -> list[str]:
        """Delete what no reader of the newest ``keep`` versions needs; returns the names of the deleted folders.

        That is every older version and the batch folders that the oldest kept
        version covers: only readers who began before it was made can have
        them open.  Choose ``keep`` so that they have finished by then.  Only
        folders written through this object are deleted, so the process that
        writes the table is the one to expire it.
        """
        if keep < 1:
            raise ValueError("keep at least one version")
        versions = self.versions(spark)
        kept = list(versions)[-keep:]
        if not kept:
            return []
        listed = spark.read.schema("folder string").parquet(f"{self.path}/{versions[kept[0]]}/covered")
        old = {folder for version, folder in versions.items() if version < kept[0]} | {row.folder for row in listed.collect()}
        gone = sorted(old & self._written)
        for name in gone:
            remove_finished(spark, f"{self.path}/{name}")
        self._written -= set(gone)
        return gone

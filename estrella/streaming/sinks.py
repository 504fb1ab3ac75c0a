"""Upsert output for streaming aggregates, without a table format.

``UpsertLog`` is a ``foreachBatch`` sink: each micro-batch writes the rows
it updated into its own partition ``batch_epoch=<batch id>``, replacing that
partition if the batch is replayed after a failure, so a replay can neither
lose nor repeat rows.  Reading the table takes, per key, the row of the
latest epoch.  Together with the query's checkpoint (offsets and state)
this gives exactly-once upserts by key.

Batches are kept in chapters.  The first batch of a chapter also stores a
snapshot, the latest row of every key until then, so a read takes one snapshot
and the few batches after it, however long the stream has run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Partition column of the log (folders starting with "_" are hidden from Spark).
EPOCH = "batch_epoch"
CHAPTER = "chapter-"
SNAPSHOT = f"{EPOCH}=-1"  # older than every batch of its chapter
BATCHES_PER_CHAPTER = 50


class UpsertLog:
    """A keyed table updated by streaming micro-batches.

    Earlier chapters are no longer read once a later one has its snapshot; their
    folders stay until their owner removes them."""

    def __init__(
        self,
        path: str,
        keys: list[str],
        transform: Callable[[DataFrame], DataFrame] | None = None,
        batches_per_chapter: int = BATCHES_PER_CHAPTER,
    ):
        self.path = path.rstrip("/")
        self.keys = keys
        self.transform = transform
        self.batches_per_chapter = batches_per_chapter

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        rows = self.transform(batch) if self.transform else batch
        chapter = epoch_id // self.batches_per_chapter
        latest = self._latest_chapter(batch.sparkSession)
        if latest is not None and latest < chapter:
            self._current(batch.sparkSession, latest).write.mode("overwrite").parquet(f"{self._folder(chapter)}/{SNAPSHOT}")
        elif latest is None:
            batch.sparkSession.createDataFrame([], rows.schema).write.mode("overwrite").parquet(f"{self._folder(chapter)}/{SNAPSHOT}")
        rows.write.mode("overwrite").parquet(f"{self._folder(chapter)}/{EPOCH}={epoch_id}")

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Latest row per key over all epochs.  Before any batch the table is
        empty; ``schema`` is that of the micro-batches."""
        latest = self._latest_chapter(spark)
        if latest is None:
            empty = spark.createDataFrame([], schema)
            return self.transform(empty) if self.transform else empty
        return self._current(spark, latest)

    def _folder(self, chapter: int) -> str:
        return f"{self.path}/{CHAPTER}{chapter:09d}"

    def _latest_chapter(self, spark: SparkSession) -> int | None:
        """The latest chapter whose snapshot was written to its end."""
        context = spark.sparkContext
        hadoop = context._jvm.org.apache.hadoop.fs
        root = hadoop.Path(self.path)
        files = root.getFileSystem(context._jsc.hadoopConfiguration())
        names = [f.getPath().getName() for f in files.listStatus(root)] if files.exists(root) else []
        for name in sorted((n for n in names if n.startswith(CHAPTER)), reverse=True):
            if files.exists(hadoop.Path(f"{self.path}/{name}/{SNAPSHOT}/_SUCCESS")):
                return int(name.removeprefix(CHAPTER))
        return None

    def _current(self, spark: SparkSession, chapter: int) -> DataFrame:
        log = spark.read.parquet(self._folder(chapter))
        others = [c for c in log.columns if c != EPOCH and c not in self.keys]
        latest = log.groupBy(*self.keys).agg(F.max_by(F.struct(*others), F.col(EPOCH)).alias("__r"))
        return latest.select(*self.keys, *[F.col(f"__r.{c}").alias(c) for c in others])

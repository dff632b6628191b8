"""Publishing stream results as committed versions.

A streaming query hands each micro-batch to ``foreachBatch``. The publisher
writes the batch's rows into a fresh folder and then commits version
``batch_id + 1`` naming it, so a reader always finds complete results. A
batch re-run after a failure (Structured Streaming replays it with the same
id) finds its version already committed and does nothing, or, if the first
attempt died before committing, writes a new folder; the unfinished one is
never read. Either way no row is counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from mercato.sources.commits import commit, commits, latest_commit, new_version_dir


class BatchPublisher:
    """``foreachBatch`` sink: each batch's rows become committed version ``batch_id + 1``.

    Read the versions back as a snapshot (complete-mode results, where the
    newest version is the whole answer) or as parts (update or append results,
    where the versions together are the answer).
    """

    def __init__(self, store: str, transform: Callable[[DataFrame], DataFrame] | None = None):
        self.store = store
        self.transform = transform

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        version = batch_id + 1
        done = latest_commit(spark, self.store)
        if done and done.version >= version:
            return
        rows = self.transform(batch) if self.transform else batch
        path = new_version_dir(self.store, version)
        rows.write.parquet(path)
        commit(spark, self.store, version, path, {"batch_id": batch_id})


def read_snapshot(spark: SparkSession, store: str, schema: str | T.StructType) -> DataFrame:
    """The newest committed snapshot (empty before the first one)."""
    latest = latest_commit(spark, store)
    if not latest:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(latest.path)


def read_parts(spark: SparkSession, store: str, schema: str | T.StructType) -> DataFrame:
    """All committed parts together (empty before the first one)."""
    paths = [c.path for c in commits(spark, store)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)

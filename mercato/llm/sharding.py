"""Spread rows over shards with jump consistent hashing.

A row's shard follows from its key and the number of shards alone; there is no
table of ring positions to keep. When a shard is appended, the only rows that
move are those the new shard takes over, about one in ``shards + 1``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.session import materialize

SHARDS = 16
# Multiplier of the 64-bit linear congruential generator in the published algorithm.
JUMP_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each unsigned 64-bit key, for all keys at once."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), dtype=np.int64)
    moving = np.arange(len(state))
    while len(moving):
        state[moving] = state[moving] * JUMP_MULTIPLIER + np.uint64(1)
        step = 2.0 ** 31 / ((state[moving] >> np.uint64(33)).astype(np.float64) + 1.0)
        target = ((shard[moving] + 1) * step).astype(np.int64)
        inside = target < shards
        moving = moving[inside]
        shard[moving] = target[inside]
    return shard.astype(np.int32)


def shard_of(key: str | Column, shards: int) -> Column:
    """Shard number, 0 to ``shards - 1``, of a key of any type; all NULL keys share one shard."""
    if shards < 1:
        raise ValueError("at least one shard is needed")

    @F.pandas_udf("int")
    def jump(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashed.to_numpy(np.int64).view(np.uint64), shards))

    return jump(F.xxhash64(F.col(key) if isinstance(key, str) else key))


def number_slots(rows: DataFrame, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Number the rows of each shard 0, 1, 2, ... without gaps.

    The rows are written once together with the input partition they came from.
    A row's slot is its place among the rows of its shard and partition, plus
    the shard's rows in earlier partitions, so a shard of any size is numbered
    by many tasks.
    """
    placed = materialize(rows.withColumns({"_part": F.spark_partition_id(),
                                           "_place": F.monotonically_increasing_id()}), "slots")
    earlier = Window.partitionBy(shard).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy(shard, "_part").agg(F.count(F.lit(1)).alias("_n"))
               .select(shard, "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    local = F.row_number().over(Window.partitionBy(shard, "_part").orderBy("_place")) - 1
    return (placed.withColumn("_local", local).join(offsets, [shard, "_part"])
            .withColumn(slot, (F.col("_before") + F.col("_local")).cast("long"))
            .drop("_part", "_place", "_local", "_before"))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Place documents (``doc_id``, ``text``) into ``shards`` shards by their id.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, law
    (``key``: id and shard count decide), shard, slot and grown_shard, the shard
    if there were one more. A NULL text counts as empty. Repeated ids share a
    shard and each row keeps a slot of its own, as do rows without an id. Other
    columns are not read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        shard_of("doc_id", shards).alias("shard"), shard_of("doc_id", shards + 1).alias("grown_shard"))
    return number_slots(rows).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def documents_in_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents placed into 16 shards."""
    return shard_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))

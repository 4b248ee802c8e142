"""Shards by jump consistent hashing: stable when shards are appended."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F


def jump_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key among ``shards`` shards.

    Every key jumps to ever later shards, by steps that its own random sequence
    gives, and stays at the last one below ``shards``.  So a further shard takes
    its fair share of keys from all others, and no other key moves.
    """
    state, at = keys.astype(np.uint64), np.zeros(len(keys), np.int64)
    target = np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        at[moving] = target[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        step = (1 << 31) / ((state[moving] >> np.uint64(33)).astype(np.float64) + 1)
        target[moving] = ((at[moving] + 1) * step).astype(np.int64)
        moving = moving[target[moving] < shards]
    return at


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", column: str = "shard") -> DataFrame:
    """Add the shard of each row's key; rows with equal keys share one, null keys too.

    No shuffle and no table of shards: the key and the shard count decide.  A
    column that bears the new name is replaced.
    """
    @F.pandas_udf("int")
    def shard(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_shards(hashes.to_numpy(np.int64).view(np.uint64), shards))

    return docs.withColumn(column, shard(F.xxhash64(F.col(key))))


def number_slots(docs: DataFrame, shard: str = "shard", order: str = "doc_id", buckets: int = 64) -> DataFrame:
    """Number the rows of each shard without gaps from 0, as ``slot``.

    A shard's rows are numbered in hash buckets that many tasks share; the
    buckets' counts give each its first number.  Equal rows get any order among
    themselves.  Choose ``buckets`` so that a shard's rows divided by it fit one task.
    """
    spread = [c for c, kind in docs.dtypes if c not in (shard, "slot") and not kind.startswith("map")]
    dealt = docs.drop("slot").withColumn("_bucket", F.pmod(F.xxhash64(*spread), F.lit(buckets)))
    counts = dealt.groupBy(shard, "_bucket").count()
    earlier = Window.partitionBy(shard).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select(F.col(shard).alias("_shard"), F.col("_bucket").alias("_of"),
                           F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_first"))
    within = Window.partitionBy(shard, "_bucket").orderBy(order, *[c for c in spread if c != order])
    return (dealt.withColumn("_row", F.row_number().over(within) - 1)
            .join(firsts, F.col(shard).eqNullSafe(F.col("_shard")) & (F.col("_bucket") == F.col("_of")))
            .withColumn("slot", F.col("_first") + F.col("_row"))
            .drop("_bucket", "_row", "_shard", "_of", "_first"))

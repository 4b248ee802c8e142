"""Drop lines that many documents share, by probing compact arrays under a minimal perfect hash.

The hashes of widely shared lines are dealt into shards.  A shard is a perfect
hash with two arrays in slot order: each line's fingerprint, and the number of
documents that have it.  Documents send the hashes of their lines to the shards
and get back the places of lines to drop; no line text is shuffled or joined.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from healthloom.llm.perfect_hash import PerfectHash
from healthloom.llm.tables import stored

BLANKS = " \t\n\x0b\x0c\r"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

SHARD_KEYS = 1_000_000
SHARD_PROBES = 4_000_000

_ROUTED = "shard int, salt int, text_key long, place int, line long, levels array<binary>, fingerprints binary, counts binary"


def line_key(line):
    """Lines that differ in outer white space or in the case of A to Z are the same line."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), CAPITALS, SMALL)


def shared_lines(docs: DataFrame, text: str, min_documents: int) -> DataFrame:
    """Hashes of the lines found in at least ``min_documents`` documents, with that number."""
    hashes = F.transform(F.split(F.col(text), "\n"),
                         lambda x: F.when(line_key(x) != "", F.xxhash64(line_key(x))))
    return (docs.select(F.explode(F.array_distinct(hashes)).alias("line")).filter("line IS NOT NULL")
            .groupBy("line").agg(F.count("*").alias("documents")).filter(F.col("documents") >= min_documents))


def build_index(lines: DataFrame, shards: int) -> DataFrame:
    """One row per shard: the perfect hash over its line hashes, their fingerprints and counts."""
    def build(table: pa.Table) -> pa.Table:
        keys = table["line"].to_numpy().view(np.uint64)
        found = PerfectHash.build(keys)
        slots = found.slots(keys)
        fingerprints, counts = np.empty(len(keys), np.uint64), np.empty(len(keys), np.uint32)
        fingerprints[slots], counts[slots] = keys, np.minimum(table["documents"].to_numpy(), 2**32 - 1)
        return pa.table({"shard": pa.array([table["shard"][0].as_py()], pa.int32()),
                         "levels": pa.array([found.to_lists()], pa.list_(pa.binary())),
                         "fingerprints": pa.array([fingerprints.tobytes()], pa.binary()),
                         "counts": pa.array([counts.tobytes()], pa.binary())})

    return (lines.withColumn("shard", F.pmod("line", F.lit(shards)).cast("int")).groupBy("shard")
            .applyInArrow(build, "shard int, levels array<binary>, fingerprints binary, counts binary"))


def _probe(min_documents: int):
    def probe(batches):
        shard = None
        for batch in batches:
            levels, lines = batch.column(5), batch.column(4)
            heads = np.flatnonzero(~np.asarray(levels.is_null().to_numpy(zero_copy_only=False), bool)).tolist()
            for begin, end in zip([-1, *heads], [*heads, batch.num_rows]):
                if begin >= 0:
                    fingerprints, counts = (np.frombuffer(batch.column(i)[begin].as_py(), kind)
                                            for i, kind in ((6, np.uint64), (7, np.uint32)))
                    owner = batch.column(0)[begin].as_py(), batch.column(1)[begin].as_py()
                    shard = owner, PerfectHash.from_lists(levels[begin].as_py()), fingerprints, counts
                part = batch.slice(begin + 1, end - begin - 1)
                if not part.num_rows or shard is None:
                    continue
                keys = lines.slice(begin + 1, part.num_rows).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
                own = ((part.column(0).to_numpy() == shard[0][0]) & (part.column(1).to_numpy() == shard[0][1]))
                slots = shard[1].slots(keys)
                hit = own & (slots >= 0) & (shard[2][slots] == keys) & (shard[3][slots] >= min_documents)
                yield pa.RecordBatch.from_arrays([part.column(2).filter(pa.array(hit)), part.column(3).filter(pa.array(hit))],
                                                 ["text_key", "place"])
    return probe


def drop_shared_lines(docs: DataFrame, text: str = "text", min_documents: int = 10) -> DataFrame:
    """Remove, from every document, each line that at least ``min_documents`` documents have.

    Adds ``n_lines`` (before dropping) and ``n_dropped``; other columns stay,
    but for any that bear these names.  Lines without visible characters always
    stay.  A null text becomes an empty one of one line.  Repeated rows count
    as documents of their own.
    """
    given = (docs.drop("n_lines", "n_dropped", "_key").withColumn(text, F.coalesce(F.col(text), F.lit("")))
             .withColumn("_key", F.xxhash64(F.col(text))))
    lines = stored(shared_lines(given, text, min_documents), "shared-lines")
    shards = 1 + lines.count() // SHARD_KEYS
    # A shard that many documents probe is copied, and its probes are dealt among the copies.
    load = {r["shard"]: r["probes"] for r in lines.groupBy(F.pmod("line", F.lit(shards)).alias("shard"))
            .agg(F.sum("documents").alias("probes")).collect()}
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copies = F.lit([max(1 + load.get(s, 0) // SHARD_PROBES, -(-parts // shards)) for s in range(shards)])
    index = build_index(lines, shards).select(
        "shard", F.explode(F.sequence(F.lit(0), F.element_at(copies, F.col("shard") + 1) - 1)).alias("salt"),
        F.lit(None).cast("long").alias("text_key"), F.lit(None).cast("int").alias("place"),
        F.lit(None).cast("long").alias("line"), "levels", "fingerprints", "counts")

    probes = (given.select("_key", F.posexplode(F.split(F.col(text), "\n")).alias("place", "one"))
              .filter(line_key(F.col("one")) != "")
              .select(F.col("_key").alias("text_key"), "place", F.xxhash64(line_key(F.col("one"))).alias("line"))
              .withColumn("shard", F.pmod("line", F.lit(shards)).cast("int"))
              .withColumn("salt", F.pmod("text_key", F.element_at(copies, F.col("shard") + 1)).cast("int"))
              .select("shard", "salt", "text_key", "place", "line", F.lit(None).cast("array<binary>").alias("levels"),
                      F.lit(None).cast("binary").alias("fingerprints"), F.lit(None).cast("binary").alias("counts")))
    hits = (index.union(probes).repartition("shard", "salt")
            .sortWithinPartitions("shard", "salt", F.col("levels").isNull())
            .mapInArrow(_probe(min_documents), "text_key long, place int"))
    places = hits.groupBy("text_key").agg(F.collect_set("place").alias("_dropped"))

    @F.pandas_udf("string")
    def kept(texts: pd.Series, dropped: pd.Series) -> pd.Series:
        def keep(value, places):
            if places is None:
                return value
            gone = set(places.tolist())
            return "\n".join(line for i, line in enumerate(value.split("\n")) if i not in gone)

        return pd.Series([keep(t, d) for t, d in zip(texts, dropped)], dtype=object)

    columns = [c for c in given.columns if c != "_key"]
    return (given.join(places, given["_key"] == places["text_key"], "left")
            .select(*[kept(F.col(text), F.col("_dropped")).alias(text) if c == text else c for c in columns],
                    F.size(F.split(F.col(text), "\n")).cast("long").alias("n_lines"),
                    F.coalesce(F.size("_dropped"), F.lit(0)).cast("long").alias("n_dropped")))

"""Token ids in compact binary blocks: written in document order, read back by table lookup.

A block holds the ids of consecutive documents.  Its ids are replaced by their
frequency rank within the block, so that the commonest take one byte; ranks are
coded in one to four bytes.  The byte lengths stand apart from the bytes, four
to a control byte.  Blocks are rows of a Parquet table, so Spark's committed
writes and any storage that Spark reads apply to them too.

Columns of a block: ``shard`` and ``block`` (its place in document order),
``tokens_before`` (ids of the same shard before it), ``doc_ids``, ``lengths``
(ids per document), ``symbols`` (the ids by falling frequency, unsigned 32-bit
little-endian), ``control`` and ``data``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from healthloom.llm.pieces import piece_encoder, text_runs

BLOCK_FIELDS = ("shard int, block int, tokens_before long, doc_ids array<long>, lengths array<long>, "
                "symbols binary, control binary, data binary")
_ARROW_BLOCK = pa.schema([
    ("shard", pa.int32()), ("block", pa.int32()), ("tokens_before", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("lengths", pa.list_(pa.int64())), ("symbols", pa.binary()), ("control", pa.binary()), ("data", pa.binary())])

# The byte lengths of the four values that a control byte describes, lowest bits first.
LENGTHS = np.array([[(c >> shift & 3) + 1 for shift in (0, 2, 4, 6)] for c in range(256)], np.uint8)
# Which of a value's four bytes are stored, by byte length.
_STORED = np.arange(4) < np.arange(5)[:, None]


def pack(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Symbols, control bytes and data bytes of unsigned 32-bit ids."""
    counts = np.bincount(ids)
    order = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
    ranks = np.zeros(len(counts), "<u4")
    ranks[order] = np.arange(len(order), dtype="<u4")
    coded = ranks[ids]
    lengths = 1 + (coded > 0xFF) + (coded > 0xFFFF) + (coded > 0xFFFFFF).astype(np.uint8)
    codes = np.zeros(-len(coded) % 4 + len(coded), np.uint8)
    codes[:len(coded)] = lengths - 1
    control = codes.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    data = coded.view(np.uint8).reshape(-1, 4)[_STORED[lengths]]
    return order.astype("<u4").tobytes(), control.astype(np.uint8).tobytes(), data.tobytes()


def unpack(symbols: bytes, control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ids that ``pack`` was given."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    coded = np.zeros((count, 4), np.uint8)
    coded[_STORED[lengths]] = np.frombuffer(data, np.uint8)
    return np.frombuffer(symbols, "<u4")[coded.view("<u4").reshape(-1)]


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int, key: str = "doc_id",
                      text: str = "text", block_tokens: int = 2_000_000) -> None:
    """Encode documents in ascending key order and write their blocks to a new folder.

    ``end_id`` closes each document.  A null text is empty; null keys come
    first; rows with equal keys stand in the order of a hash of their text.  A
    document is never cut: one longer than ``block_tokens`` has its own block.
    An empty table gives an empty folder of blocks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    ending = np.array([end_id], "<u4")

    def blocks(batches):
        encoder, shard, number, before = piece_encoder(shared.value), TaskContext.get().partitionId(), 0, 0
        keys, parts, size = [], [], 0

        def block():
            packed = pack(np.concatenate(parts))
            row = [shard, number, before, keys, [len(p) for p in parts], *packed]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, _ARROW_BLOCK)],
                                              schema=_ARROW_BLOCK)

        for batch in batches:
            names = batch.column(0).to_pylist()
            for begin, run in text_runs(batch.column(1)):
                for at, ids in enumerate(encoder.encode_all(run), begin):
                    keys.append(names[at])
                    parts.append(np.concatenate([ids, ending]))
                    size += len(ids) + 1
                    if size >= block_tokens:
                        yield block()
                        number, before, keys, parts, size = number + 1, before + size, [], [], 0
        if parts:
            yield block()

    (docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("binary").alias("text"))
     .repartitionByRange("key", F.xxhash64("text"))
     .sortWithinPartitions("key", F.xxhash64("text"))
     .mapInArrow(blocks, BLOCK_FIELDS)
     .write.option("compression", "uncompressed").parquet(path))


def read_token_files(spark, path: str) -> DataFrame:
    """Documents of written blocks: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before; ``ids`` are unsigned
    32-bit little-endian integers.
    """
    stored = spark.read.schema(BLOCK_FIELDS).parquet(path)
    # One row per written shard: few enough for one ordered running sum.
    shards = stored.groupBy("shard").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("size"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("shard", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("shard_start"))

    def documents(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["symbols"], row["control"], row["data"], sum(row["lengths"]))
                ends = np.cumsum(row["lengths"])
                begins = ends - row["lengths"]
                for part in range(0, len(ends), 1000):
                    some = slice(part, part + 1000)
                    yield pa.RecordBatch.from_arrays([
                        pa.array([row["shard"]] * len(ends[some]), pa.int32()),
                        pa.array(row["doc_ids"][some], pa.int64()),
                        pa.array(begins[some] + row["tokens_before"], pa.int64()),
                        pa.array(row["lengths"][some], pa.int64()),
                        pa.array([ids[a:b].tobytes() for a, b in zip(begins[some], ends[some])], pa.binary()),
                    ], ["shard", "doc_id", "start_in_shard", "n_tokens", "ids"])

    found = stored.mapInArrow(documents, "shard int, doc_id long, start_in_shard long, n_tokens long, ids binary")
    return found.join(starts, "shard").select(
        "doc_id", (F.col("start_in_shard") + F.col("shard_start")).alias("start"), "n_tokens", "ids")

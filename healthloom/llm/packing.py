"""Packing documents into training sequences, neighbours in content side by side.

Each document's tokens are hashed to a point in a few dimensions.  The point's
place on a Hilbert curve orders all documents; their tokens fill sequences of
one size along the curve, so a sequence holds documents that are alike, and
only the last one has room left.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from healthloom.llm.pieces import piece_encoder, text_runs
from healthloom.llm.tables import stored
from healthloom.operators.ranking import rows_before

DIMENSIONS = 3
BITS = 20
ID_BYTES = 4


def directions(vocabulary: int) -> np.ndarray:
    """How far each token id pulls its document along each dimension: a fixed random point of the cube around 0."""
    return np.random.default_rng(0).uniform(-1, 1, (DIMENSIONS, vocabulary))


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """The place of points with whole coordinates below 2**bits on the Hilbert curve through their cube."""
    axes = points.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in axes:
            far = axis >> bit & 1 == 1
            swapped = np.where(far, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(far, below, swapped)
            axis ^= swapped
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    flips = np.zeros(len(points), np.int64)
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(axes[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    axes ^= flips
    keys = np.zeros(len(points), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | axis >> bit & 1
    return keys


def encode_places(docs: DataFrame, definition: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key of each document, its token ids with ``end_id`` last (``ids``), their number and its ``place`` on the curve."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    ending = np.array([end_id], "<u4")

    def encode(batches):
        encoder = piece_encoder(shared.value)
        pulls = directions(max(encoder.tokenizer.get_vocab_size(), end_id + 1))
        for batch in batches:
            for begin, texts in text_runs(batch.column(1)):
                found = [np.concatenate([ids, ending]) for ids in encoder.encode_all(texts)]
                lengths, every = np.array([len(ids) for ids in found]), np.concatenate(found)
                means = np.stack([np.add.reduceat(pull[every], np.cumsum(lengths) - lengths) / lengths for pull in pulls], axis=1)
                places = hilbert_keys(((means + 1) / 2 * ((1 << BITS) - 1)).astype(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(begin, len(texts)), pa.array(places), pa.array(lengths),
                     pa.array([ids.tobytes() for ids in found], pa.binary())], ["key", "place", "doc_tokens", "ids"])

    given = docs.select(F.col(key).alias("key"), F.col(text).cast("binary"))
    fields = given.select("key").schema.add("place", "long").add("doc_tokens", "long").add("ids", "binary")
    return given.mapInArrow(encode, fields).withColumnRenamed("key", key)


def pack_documents(docs: DataFrame, definition: str, end_id: int, size: int = 2048, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Cut documents into pieces that fill sequences of ``size`` tokens along the curve.

    One row per piece: the document's key, ``start`` (its tokens before the
    piece), ``length``, ``ids`` (unsigned 32-bit little-endian), ``doc_tokens``,
    ``sequence_id`` (from 0, without gaps) and ``offset`` in the sequence.  A
    null or empty text has only the end id.  Repeated rows and keys are packed
    each for itself; an empty table gives no pieces.  Only keys, places and
    token counts are sorted; the tokens are moved once.
    """
    coded = stored(encode_places(docs, definition, end_id, key, text).withColumn("_row", F.monotonically_increasing_id()), "encoded")
    starts = rows_before(coded.select("_row", "place", "doc_tokens"), ["place"], "_start", amount="doc_tokens").select("_row", "_start")
    begin, end = F.col("_start"), F.col("_start") + F.col("doc_tokens")

    def piece(sequence):
        low, high = F.greatest(sequence * size, begin), F.least(sequence * size + size, end)
        return F.struct(
            (low - begin).alias("start"), (high - low).alias("length"),
            F.substr("ids", ((low - begin) * ID_BYTES + 1).cast("int"), ((high - low) * ID_BYTES).cast("int")).alias("ids"),
            F.col("doc_tokens"), sequence.alias("sequence_id"), (low - sequence * size).alias("offset"))

    first, last = F.floor(begin / size), F.floor((end - 1) / size)
    return coded.join(starts.hint("shuffle_hash"), "_row").select(key, F.inline(F.transform(F.sequence(first, last), piece)))


def sequences(pieces: DataFrame, size: int = 2048, pad_id: int = 0) -> DataFrame:
    """The packed sequences: ``sequence_id``, its ``ids`` and ``lengths`` (of the pieces in it, for attention masks).

    The last sequence is padded with ``pad_id``.  A group never holds more than ``size`` tokens.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    joined = F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    padding = F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    return pieces.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.rpad(joined, F.lit(size * ID_BYTES), padding).alias("ids"), F.col("parts.length").alias("lengths"))

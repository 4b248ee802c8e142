"""Resampling documents towards a target corpus by importance weights over hashed word runs.

A run of words falls into the bucket that the CRC-32 of its bytes names.  The
CRC of a run is the exclusive or of one table entry per byte, chosen by the
byte and its distance from the run's end, and of a constant for its length;
so all runs of many texts are hashed by one lookup and one reduction.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from healthloom.llm.pieces import text_runs
from healthloom.operators.ranking import rows_before

# Longest run of bytes that the position table hashes at once; longer ones are folded block by block.
BLOCK = 64
# Bytes of word runs that are hashed at once, which bounds the memory for long texts.
SLICE = 1 << 20

# What stands in words: digits, small letters and every byte of a character beyond ASCII.
_IN_WORD = np.isin(np.arange(256), list(b"0123456789abcdefghijklmnopqrstuvwxyz")) | (np.arange(256) > 127)


def _position_table() -> np.ndarray:
    """What a byte adds to the CRC, by its distance from the end of the run."""
    nothing = [zlib.crc32(bytes(n)) for n in range(BLOCK + 1)]
    return np.array([[zlib.crc32(bytes([b]) + bytes(distance)) ^ nothing[distance + 1] for b in range(256)]
                     for distance in range(BLOCK)], np.uint32)


POSITIONS = _position_table()
# The CRC of as many zero bytes.
ZEROS = np.array([zlib.crc32(bytes(n)) for n in range(BLOCK + 1)], np.uint32)
_ONES = np.uint32(0xFFFFFFFF)


def span_crcs(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of each span of some bytes; spans are not empty and may overlap."""
    lengths = ends - begins
    found = np.empty(len(begins), np.uint32)
    short = lengths <= BLOCK
    if short.any():
        found[short] = _block_sums(data, begins[short], lengths[short]) ^ ZEROS[lengths[short]]
    for i in np.flatnonzero(~short):
        found[i] = _folded(data, int(begins[i]), int(ends[i]))
    return found


def _block_sums(data: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The exclusive or of the table entries of spans of up to ``BLOCK`` bytes each."""
    stops = np.cumsum(lengths)
    firsts = stops - lengths
    at = np.arange(stops[-1])
    return np.bitwise_xor.reduceat(
        POSITIONS[np.repeat(stops, lengths) - 1 - at, data[at + np.repeat(begins - firsts, lengths)]], firsts)


def _folded(data: np.ndarray, begin: int, end: int) -> np.uint32:
    """CRC-32 of a long span: the state after each block acts on the first four bytes of the next."""
    first = (end - begin - 1) % BLOCK + 1
    state = zlib.crc32(data[begin:begin + first].tobytes()) ^ 0xFFFFFFFF
    for start in range(begin + first, end, SLICE):
        stop = min(end, start + SLICE)
        places = np.arange(start, stop, BLOCK)
        carried = POSITIONS[BLOCK - 4:][::-1].tolist()
        for block in _block_sums(data, places, np.full(len(places), BLOCK)).tolist():
            state = (block ^ carried[0][state & 255] ^ carried[1][state >> 8 & 255]
                     ^ carried[2][state >> 16 & 255] ^ carried[3][state >> 24])
    return np.uint32(state) ^ _ONES


class WordRuns:
    """The buckets of the word runs of texts: one to ``longest`` consecutive words, joined by a space."""

    def __init__(self, longest: int, buckets: int):
        self.longest, self.buckets = longest, buckets

    def __call__(self, texts: list[bytes]):
        """Yield the text number and the bucket of every run, and at last the number of words of each text."""
        raw = np.frombuffer(b"\n".join(texts).lower() + b"\n", np.uint8)
        inside = _IN_WORD[raw]
        closes = np.zeros(len(raw), bool)
        closes[1:] = inside[:-1] & ~inside[1:]
        text_ends = np.cumsum([len(t) + 1 for t in texts])
        owners = np.searchsorted(text_ends, np.flatnonzero(closes), "right")
        spaced = np.where(inside, raw, np.uint8(32))[inside | closes]
        ends = np.flatnonzero(spaced == 32)
        begins = np.concatenate([[0], ends[:-1] + 1]).astype(np.int64)[:len(ends)]
        for more in range(self.longest):
            count = len(ends) - more
            if count <= 0:
                break
            whole = owners[:count] == owners[more:]
            yield from self._buckets(spaced, begins[:count][whole], ends[more:][whole], owners[:count][whole])
        self.words = np.bincount(owners, minlength=len(texts))

    def _buckets(self, spaced, begins, ends, owners):
        sizes = np.cumsum(np.minimum(ends - begins, BLOCK))
        first = 0
        while first < len(begins):
            last = max(first + 1, int(np.searchsorted(sizes, SLICE + (sizes[first - 1] if first else 0), "right")))
            yield owners[first:last], span_crcs(spaced, begins[first:last], ends[first:last]) % self.buckets
            first = last


def bucket_counts(docs: DataFrame, text: str = "text", longest: int = 1, buckets: int = 10_000) -> np.ndarray:
    """How many word runs of all texts fall into each bucket; each task sends one count per bucket at most."""
    def count(batches):
        runs, total = WordRuns(longest, buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for _, texts in text_runs(batch.column(0)):
                for _, found in runs(texts):
                    total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used])], ["bucket", "n"])

    counted = docs.select(F.col(text).cast("binary")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    total = np.zeros(buckets, np.int64)
    for bucket, n in counted.collect():
        total[bucket] = n
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm by which a run of each bucket is likelier in the target than in the source."""
    s, t, buckets = source.astype(float), target.astype(float), len(source)
    ratios = (t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, key: str = "doc_id", text: str = "text", longest: int = 1) -> DataFrame:
    """The key of each document with ``n_words``, ``n_features`` (its word runs) and ``weight`` (the sum of their gains)."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def weigh_texts(batches):
        gain = shared.value
        runs = WordRuns(longest, len(gain))
        for batch in batches:
            for begin, texts in text_runs(batch.column(1)):
                features, weights = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
                for owners, found in runs(texts):
                    features += np.bincount(owners, minlength=len(texts))
                    # Exact: a slice's sums stay far below the 53 bits of a double.
                    weights += np.bincount(owners, gain[found], len(texts)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(begin, len(texts)), *map(pa.array, (runs.words, features, weights))],
                    ["key", "n_words", "n_features", "weight"])

    given = docs.select(F.col(key).alias("key"), F.col(text).cast("binary"))
    fields = given.select("key").schema.add("n_words", "long").add("n_features", "long").add("weight", "long")
    return given.mapInArrow(weigh_texts, fields).withColumnRenamed("key", key)


def resample(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", longest: int = 1,
             buckets: int = 10_000, percent: int = 10, min_words: int = 20, seed: int = 2024) -> DataFrame:
    """Draw a share of the documents, without replacement, in proportion to their importance for the target.

    Returns one row per document: its key, ``n_words``, ``n_features``,
    ``weight``, ``score`` (the weight plus Gumbel noise that the seed and the
    key decide, in thousandths) and ``rank`` among the ``percent`` of the
    documents with ``min_words`` words or more that score best; the others have
    no rank.  Ties go to the smaller key.  A null text has no words; documents
    with a null key share their noise.  Repeated rows are drawn each for itself.
    Both tables may be empty.
    """
    gains = bucket_gains(bucket_counts(docs, text, longest, buckets), bucket_counts(target, text, longest, buckets))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit("")))
    draw = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(draw)))
    scored = weigh(docs, gains, key, text, longest).withColumn("score", F.col("weight") + noise)
    enough = F.col("n_words") >= min_words
    placed = rows_before(scored, [F.desc(enough), F.desc("score"), key], "_before")
    drawn = placed.filter(enough).count() * percent // 100
    return placed.withColumn("rank", F.when(F.col("_before") < drawn, F.col("_before") + 1)).drop("_before")

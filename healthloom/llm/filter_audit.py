"""How filters of documents interact: what each removes in every order in which they could run.

Documents are sorted by part and id and cut into ranges of ids.  In a range,
each filter has a posting list, the sorted ids that fail it.  Unions and
differences of these lists say what a filter removes after any set of others;
ranges share no id, so the sizes add up.
"""

from __future__ import annotations

import hashlib
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from healthloom.llm.pieces import text_runs
from healthloom.llm.tables import stored

MEASURES = ("kept", "removed", "redundant", "good_lost", "toxic_lost")
# Parts whose counts a task holds before it sends them on.
MAX_PARTS = 1000

_CAPITALS = bytes(range(0x41, 0x5B))
_CONTINUATIONS = bytes(range(0x80, 0xC0))
_SYMBOLS = b"#$%&*|"


def failed_rules(text: bytes) -> int:
    """The rules that a text fails, as bits.

    1: under 100 words; 2: under 80 % distinct words; 4: over 10 % of the
    characters are capitals; 8: it has one of the symbols #$%&*|.
    """
    words = text.split()
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    characters = len(text.translate(None, _CONTINUATIONS))
    return ((len(words) < 100) | (100 * len(set(words)) < 80 * len(words)) << 1 | (100 * capitals > 10 * characters) << 2
            | (len(text.translate(None, _SYMBOLS)) < len(text)) << 3)


def check_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """``key``, ``part`` and ``failed`` of each document: the bits of ``failed_rules``, and 16 for later copies.

    A document is a later copy if another one with a smaller key has the same
    text.  A null text is empty, a null part the empty string; a null key is
    neither smaller nor larger than others.
    """
    def check(batches):
        for batch in batches:
            for begin, texts in text_runs(batch.column(2)):
                given = batch.slice(begin, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [given.column(0), given.column(1), pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary()),
                     pa.array([failed_rules(t) for t in texts], pa.int32())], ["key", "part", "digest", "rules"])

    checked = stored(
        docs.select(F.col(key).alias("key"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.col(text).cast("binary"))
        .mapInArrow(check, docs.select(F.col(key).alias("key")).schema.add("part", "string").add("digest", "binary").add("rules", "integer")),
        "checked")
    # Joined by text and key, so that many copies of a text do not meet in one task.
    firsts = checked.groupBy("digest").agg(F.min("key").alias("key")).filter("key IS NOT NULL").withColumn("first", F.lit(True))
    later = F.col("key").isNotNull() & F.col("first").isNull()
    return checked.join(firsts, ["digest", "key"], "left").select(
        "key", "part", F.col("rules").bitwiseOR(F.when(later, 16).otherwise(0)).alias("failed"))


def without(ids: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The sorted ids that are not among the sorted others; the shorter list is sought in the longer one."""
    if len(ids) <= len(others):
        at = np.minimum(np.searchsorted(others, ids), len(others) - 1)
        return ids[others[at] != ids]
    at = np.searchsorted(ids, others)
    return np.delete(ids, at[ids[np.minimum(at, len(ids) - 1)] == others])


def union(ids: np.ndarray, others: np.ndarray) -> np.ndarray:
    """All ids of two sorted lists, sorted."""
    short, long = sorted((ids, others), key=len)
    new = without(short, long)
    return np.insert(long, np.searchsorted(long, new), new)


def range_counts(failed: np.ndarray, good: np.ndarray, toxic: np.ndarray, filters: int) -> np.ndarray:
    """The measures of a range of documents, by filter and by the set (as bits) of filters that ran before it."""
    posted = [np.flatnonzero(failed >> i & 1) for i in range(filters)]
    liked, disliked = np.flatnonzero(good), np.flatnonzero(toxic)
    unions = [np.zeros(0, np.int64)]
    for before in range(1, 1 << filters):
        last = before.bit_length() - 1
        unions.append(union(unions[before ^ 1 << last], posted[last]))
    counts = np.zeros((filters, 1 << filters, len(MEASURES)), np.int64)
    for i, ids in enumerate(posted):
        for before, gone in enumerate(unions):
            if not before >> i & 1:
                removed = without(ids, gone)
                lost = [len(removed) - len(without(removed, marked)) for marked in (liked, disliked)]
                counts[i, before] = len(failed) - len(gone) - len(removed), len(removed), len(ids) - len(removed), *lost
    return counts


def audit_filters(checked: DataFrame, filters: str) -> DataFrame:
    """What each filter does at each step of every order, per part.

    ``checked`` has ``key``, ``part``, ``failed`` (bit i: fails filter i) and
    the booleans ``good`` and ``toxic``; ``filters`` names the filters by one
    letter each.  Returns ``part``, ``filter_order``, ``step`` (its filter is
    that letter of the order) and counts of documents: ``kept`` after the step,
    ``removed`` by it, ``redundant`` (failing its filter, removed before),
    ``unique_fails`` (failing no other filter), ``good_lost``, ``toxic_lost``
    and ``shapley``, the documents that the filter removes summed over all
    orders.  Repeated rows count each.  An empty table has no parts.  Meant for
    a handful of filters: there are as many orders as their factorial.
    """
    count = len(filters)

    def audit(batches):
        totals = {}

        def rows():
            parts = list(totals)
            found = np.array([totals[p] for p in parts]).reshape(-1, len(MEASURES))
            place = np.arange(len(found))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.array(parts, object), count << count), pa.string()), pa.array(place // (1 << count) % count, pa.int32()),
                 pa.array(place % (1 << count), pa.int32()), *map(pa.array, found.T.copy())], ["part", "filter", "before", *MEASURES])

        for batch in batches:
            part = batch.column("part").to_pandas().to_numpy()
            failed, good, toxic = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("failed", "good", "toxic"))
            begins = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]])) if len(part) else []
            for begin, end in zip(begins, [*begins[1:], len(part)]):
                totals[part[begin]] = totals.get(part[begin], 0) + range_counts(failed[begin:end], good[begin:end], toxic[begin:end], count)
                if len(totals) > MAX_PARTS:
                    yield from rows()
                    totals.clear()
        if totals:
            yield from rows()

    ordered = ["part", "key", "_row"]
    ranges = (stored(checked.withColumn("_row", F.monotonically_increasing_id()), "audited")
              .repartitionByRange(*ordered).sortWithinPartitions(*ordered).select("part", "failed", "good", "toxic"))
    counted = (ranges.mapInArrow(audit, "part string, filter int, before int, " + ", ".join(f"{m} long" for m in MEASURES))
               .groupBy("part", "filter", "before").agg(*[F.sum(m).alias(m) for m in MEASURES]))
    steps = [(order, step + 1, filters.index(order[step]), sum(1 << filters.index(f) for f in order[:step]))
             for order in map("".join, permutations(filters)) for step in range(count)]
    plan = checked.sparkSession.createDataFrame(steps, "filter_order string, step int, filter int, before int")
    one_filter = Window.partitionBy("part", "filter")
    return counted.join(F.broadcast(plan), ["filter", "before"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant",
        F.max(F.when(F.col("step") == count, F.col("removed"))).over(one_filter).alias("unique_fails"),
        "good_lost", "toxic_lost", F.sum("removed").over(one_filter).alias("shapley"))


def with_labels(checked: DataFrame, labels: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add ``good`` and ``toxic`` to checked documents: whether any label row says so."""
    marks = labels.groupBy(F.col(key).alias("key")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return checked.join(marks, "key", "left").withColumns({c: F.coalesce(c, F.lit(False)) for c in ("good", "toxic")})

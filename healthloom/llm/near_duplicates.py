"""Near-duplicate documents: similarity sketches, banding, exact verification and components.

1. Every text becomes a set of word runs and a sketch of it.
2. Sets that agree on a whole band of their sketches may be similar.  Chains of
   such pairs form clusters; every true link lies within one.  The only edges
   made are from each set to the smallest of its band.
3. Each cluster's texts meet once in a task, which walks from set to set by
   exact similarity.  A set that has been reached is never compared with
   another reached set, so a large group of copies costs few comparisons.
   Clusters beyond a size are cut into blocks, and every pair of blocks is
   walked on its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from healthloom.llm.components import connected_components
from healthloom.llm.perfect_hash import GOLDEN, mixed
from healthloom.llm.pieces import text_runs
from healthloom.llm.tables import small_side, stored
from healthloom.llm.words import shingles, word_hashes

BANDS, ROWS = 32, 5
BLOCK_SHINGLES = 3_000_000

_EMPTY = np.uint64(2**64 - 1)
_LOW = np.uint64(2**40 - 1)


def sketch(items: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """A similarity sketch of a set: two sets agree on a coordinate as often as their Jaccard similarity.

    In each round every item is thrown into one bin, and a bin keeps the
    smallest value of the first round that reached it.  After ``size`` rounds a
    bin that is still empty takes the smallest of all items, so every
    coordinate fills.  Early rounds usually fill all, so the work is near
    linear, and the share of equal coordinates stays close to its mean.
    """
    bins, start = np.full(size, _EMPTY), 0
    while start < size and (bins == _EMPTY).any():
        rounds = np.arange(start, min(size, start + max(1, 2 * size // len(items))), dtype=np.uint64)
        hashes = mixed(items + (rounds[:, None] + np.uint64(1)) * np.uint64(GOLDEN))
        places = ((hashes >> np.uint64(40)) * np.uint64(size) >> np.uint64(24)).astype(np.int64)
        np.minimum.at(bins, places.ravel(), (rounds[:, None] << np.uint64(40) | hashes & _LOW).ravel())
        start += len(rounds)
    for place in np.flatnonzero(bins == _EMPTY):
        hashes = mixed(items + np.uint64((size + int(place) + 1) * GOLDEN % 2**64))
        bins[place] = np.uint64(size + place) << np.uint64(40) | (hashes & _LOW).min()
    return bins


def band_hashes(bins: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One hash per band of consecutive coordinates."""
    found = np.arange(bands, dtype=np.uint64)
    for column in bins.reshape(bands, -1).T:
        found = mixed(found + column)
    return found.view(np.int64)


def _sketches(width: int):
    def run(batches):
        for batch in batches:
            for begin, texts in text_runs(batch.column(2)):
                sizes, names, bands = [], [], []
                for text in texts:
                    items = shingles(word_hashes(text), width)
                    sizes.append(len(items))
                    names.append(np.int64(np.uint64(xxhash.xxh3_64_intdigest(items.tobytes()))) if len(items) else None)
                    bands.append(band_hashes(sketch(items)) if len(items) else None)
                part = batch.slice(begin, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(sizes, pa.int64()),
                     pa.array([None if n is None else int(n) for n in names], pa.int64()),
                     pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "text_key", "n_shingles", "node", "bands"])
    return run


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the place of the first set of its component, linking where 100 * shared >= percent * union."""
    sizes = np.array([len(s) for s in sets])
    vocabulary, flat = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    marks = np.zeros(len(vocabulary), np.int32)
    group = np.full(len(sets), -1)
    left, left_flat = np.arange(len(sets)), flat
    for first in range(len(sets)):
        if group[first] >= 0:
            continue
        group[first], queue = first, [first]
        while queue:
            at = queue.pop()
            open_ = group[left] < 0
            if 4 * open_.sum() < 3 * len(left):
                left_flat = left_flat[np.repeat(open_, sizes[left])]
                left = left[open_]
            if not len(left):
                break
            own = flat[ends[at] - sizes[at]:ends[at]]
            marks[own] = 1
            shared = np.add.reduceat(marks[left_flat], np.cumsum(sizes[left]) - sizes[left])
            marks[own] = 0
            near = left[(100 * shared >= percent * (sizes[at] + sizes[left] - shared)) & (group[left] < 0)]
            group[near] = first
            queue.extend(near.tolist())
    return group


def _walks(width: int, percent: int):
    def run(batches):
        place, nodes, sets = None, [], []

        def links():
            group = linked_groups(sets, percent)
            linked = np.flatnonzero(group != np.arange(len(group)))
            names = np.array(nodes, np.int64)
            return pa.RecordBatch.from_arrays([pa.array(names[linked]), pa.array(names[group[linked]])], ["a", "b"])

        for batch in batches:
            keys = list(zip(*(batch.column(i).to_pylist() for i in range(4))))
            texts = batch.column(4)
            for row, (*now, node) in enumerate(keys):
                if now != place:
                    if len(sets) > 1:
                        yield links()
                    place, nodes, sets = now, [], []
                if not nodes or nodes[-1] != node:
                    nodes.append(node)
                    sets.append(shingles(word_hashes(texts[row].as_py()), width))
        if len(sets) > 1:
            yield links()
    return run


def _grouped(docs: DataFrame, key: str, text: str, width: int, percent: int) -> DataFrame:
    """Each document's ``group``, a hash that no two components share; null for texts without words."""
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    keyed = rows.select("doc_id", F.xxhash64("text").alias("text_key"), F.col("text").cast("binary").alias("text"))
    sets = stored(keyed.mapInArrow(_sketches(width), "doc_id long, text_key long, n_shingles long, node long, bands array<long>"),
                  "sketches")

    banded = sets.filter("node IS NOT NULL").select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("least"), F.max("node").alias("most")).filter("least < most")
    edges = banded.join(shared, "band").filter("node <> least").select(F.col("node").alias("a"), F.col("least").alias("b"))
    found = connected_components(edges)
    clusters = found.union(found.select("component", "component").distinct().toDF("node", "component"))

    # One document stands for each set; its text goes to the cluster's tasks.
    wanted = (sets.filter("node IS NOT NULL").join(clusters, "node")
              .groupBy("node", "component").agg(F.min(F.struct("doc_id", "text_key")).alias("of"), F.max("n_shingles").alias("n")))
    wanted = stored(wanted, "clustered")
    blocks = wanted.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    own = F.pmod("node", "blocks").cast("int")
    placed = (wanted.join(blocks, "component")
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .filter((F.col("blocks") == 1) | (F.col("other") != own))
              .select("component", F.least(own, "other").alias("low"), F.greatest(own, "other").alias("high"), "node",
                      F.col("of.doc_id").alias("id_"), F.col("of.text_key").alias("key_")))
    placed = small_side(stored(placed, "placed"))
    texts = keyed.join(placed, keyed["doc_id"].eqNullSafe(placed["id_"]) & (keyed["text_key"] == placed["key_"]))
    links = (texts.select("component", "low", "high", "node", "text").repartition("component", "low", "high")
             .sortWithinPartitions("component", "low", "high", "node")
             .mapInArrow(_walks(width, percent), "a long, b long"))

    groups = connected_components(links)
    return sets.drop("bands").join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5,
                          percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id``, ``text_key``, ``n_shingles``, ``component_id`` and ``kept``.

    Words stand between white space and are compared without the case of A to
    Z.  Two documents are linked if their sets of ``width``-word runs have a
    Jaccard similarity of ``percent`` or more; a component is all that links
    reach, and its id is its smallest key.  A text with fewer words is one run;
    a null text, or one without words, is linked with nothing.  Repeated rows
    are in one component, and null keys never name one that has another key.
    ``text_key`` is a hash of the text, which tells apart rows with equal keys.
    """
    named = _grouped(docs, key, text, width, percent)
    least = named.filter("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("least"))
    return named.join(least, "group", "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("least", "doc_id"), F.col("least").isNull()).alias("kept"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5,
                         percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, with all its columns: the one of smallest key.

    Unlike texts stay even if their keys are equal.
    """
    groups = _grouped(docs, key, text, width, percent)
    alone = F.when(F.col("group").isNull(), F.struct("doc_id", "text_key"))
    names = (groups.groupBy("group", alone.alias("alone"))
             .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("of"))
             .select(F.col("of.doc_id").alias("_id"), F.col("of.text_key").alias("_key")))
    names = stored(names, "kept-documents")
    return (docs.join(names, docs[key].eqNullSafe(names["_id"]) & (F.xxhash64(F.coalesce(docs[text], F.lit(""))) == names["_key"]))
            .dropDuplicates(["_id", "_key"]).drop("_id", "_key"))

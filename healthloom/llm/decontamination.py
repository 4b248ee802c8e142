"""Find documents that contain benchmark passages, also with words replaced.

Fixed masks pick some words out of every window and ignore the others, so a
replaced word leaves most windows' hashes as they were.  Documents and
benchmark meet on these hashes; around each hit the two texts are then compared
word by word.  Only Spark's own functions run here.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from healthloom.llm.tables import small_side, stored

#: Masks for items of so many words or more.  1: the word counts; 0: any word may stand here.
#: Wherever the replaced words of a leak stand, one window of its masks holds none of them.
MASKS = {1: ("1",), 2: ("11",), 3: ("111",), 4: ("1111",), 5: ("11111",), 8: ("1011", "11001"),
         10: ("10010011", "10101001"), 15: ("10010111", "101110001")}
#: Items of fewer words are short phrases: only all their words in a row are a leak.
WHOLE_BELOW = 8
#: Items of fewer words than this are everyday phrases, no evidence, and are not searched for unless asked.
MIN_WORDS = 5
#: A leak is a stretch of so many words of an item (all, if it has fewer) ...
STRETCH = 20
#: ... of which so large a share stands at the same places in the document.
SHARE = 0.8


def words(text):
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _seeds(hashes, lengths):
    """For each mask of these item lengths the hashes of all its windows, in order of their first word."""
    found = []
    for number, mask in [(n + i, mask) for n in lengths for i, mask in enumerate(MASKS[n])]:
        places = F.greatest(F.size(hashes) - len(mask) + 1, F.lit(0))
        picked = F.transform(F.slice(hashes, 1, places), lambda x: x + number)
        for offset in [i for i, c in enumerate(mask) if c == "1"][1:]:
            picked = F.zip_with(picked, F.slice(hashes, offset + 1, places), lambda a, b: F.xxhash64(a, b))
        found.append(picked)
    return F.array(*found)


def _windows(texts: DataFrame, lengths: list[int], *keys: str) -> DataFrame:
    """One row per window of ``words`` under the masks of these item lengths: the keys, its place and its hash."""
    # The hashes may wrap around when the mask's number is added; they stay below 2^62 for that.
    hashed = texts.select(*keys, F.transform("words", lambda w: F.shiftright(F.xxhash64(w), 2)).alias("hashes"))
    return (hashed.select(*keys, F.explode(_seeds(F.col("hashes"), lengths)).alias("seeds"))
            .select(*keys, F.posexplode("seeds").alias("place", "seed")))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                    item: str = "item_id", item_text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """One row per document and benchmark item that it contains a passage of.

    Columns: ``doc_id``, ``text_key`` (a hash of the text, which tells apart rows
    with equal keys), ``item_id``, ``n_words`` compared and ``n_equal`` of them.
    Items of equal words count as one, under the smallest id.  Items of fewer
    than ``min_words`` words are not searched for; null and empty texts match
    nothing.  Repeated rows give one row.
    """
    given = docs.select(F.col(key).alias("doc_id"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))
    items = stored(benchmark.select(words(F.col(item_text)).alias("words"), F.col(item).alias("item_id"))
                   .filter(F.size("words") >= max(min_words, 1)).groupBy("words").agg(F.min("item_id").alias("item_id")), "benchmark-items")
    # Documents are searched only with the masks that some item needs.
    length = F.coalesce(*(F.when(F.size("words") >= n, n) for n in sorted(MASKS, reverse=True)))
    lengths = [n for n, in items.select(length).distinct().collect()] or [max(MASKS)]
    seeds = reduce(DataFrame.union, [_windows(items.filter(length == n), [n], "item_id") for n in lengths])
    seeds = stored(seeds.select("item_id", F.col("place").alias("item_place"), "seed"), "benchmark-seeds")

    windows = _windows(given.select("doc_id", "text_key", words(F.col("text")).alias("words")), lengths, "doc_id", "text_key")
    hits = (windows.join(small_side(seeds), "seed")
            .groupBy("doc_id", "text_key", "item_id", (F.col("place") - F.col("item_place")).alias("shift")).agg(F.count("*").alias("hits")))
    found = small_side(stored(hits.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("item_id", "shift")).alias("hits"))
                              .toDF("id_", "key_", "hits"), "benchmark-hits"), 100_000)

    # Cut each document's compared stretches out before its rows multiply.
    sizes = items.select("item_id", F.col("words").alias("item_words"))
    longest = F.lit(items.agg(F.coalesce(F.max(F.size("words")), F.lit(0))).first()[0])
    near = (given.join(found, F.col("doc_id").eqNullSafe(F.col("id_")) & (F.col("text_key") == F.col("key_")))
            .dropDuplicates(["doc_id", "text_key"])
            .select("doc_id", "text_key", "hits", words(F.col("text")).alias("words"))
            .select("doc_id", "text_key", F.explode(F.transform("hits", lambda h: F.struct(
                h["item_id"].alias("item_id"), F.least(h["shift"], F.lit(0)).alias("skipped"),
                F.slice("words", F.greatest(h["shift"], F.lit(0)) + 1, longest).alias("part")))).alias("hit"))
            .select("doc_id", "text_key", "hit.*"))
    same = near.join(small_side(sizes), "item_id").withColumn("equal", F.transform(
        "item_words", lambda w, i: F.coalesce(F.get("part", i + F.col("skipped")) == w, F.lit(False)).cast("int")))
    width = F.least(F.size("equal"), F.lit(STRETCH))
    sums = F.transform(F.sequence(F.lit(1), F.size("equal") - width + 1),
                       lambda i: F.aggregate(F.slice("equal", i, width), F.lit(0), lambda a, b: a + b))
    return (same.select("doc_id", "text_key", "item_id", width.alias("n_words"), F.array_max(sums).alias("n_equal"))
            .filter(F.col("n_equal") >= F.when(F.col("n_words") < WHOLE_BELOW, 1.0).otherwise(SHARE) * F.col("n_words"))
            .groupBy("doc_id", "text_key", "item_id", "n_words").agg(F.max("n_equal").alias("n_equal")))


def drop_leaking(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents, all columns, that contain no benchmark passage."""
    leaks = benchmark_leaks(docs, benchmark, key, text).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
    leaks = small_side(stored(leaks.distinct(), "leaking"))
    return docs.join(leaks, docs[key].eqNullSafe(leaks["_id"]) & (F.xxhash64(docs[text]) == leaks["_key"]), "left_anti")

"""Quality rules: texts whose make-up diverges from that of their language are rejected.

The references are learned from the documents themselves: for each language,
how often each class of characters occurs, and how often each of its commonest
words does.  A document is compared with them by Jensen-Shannon distance; texts
too short to show a distribution are not judged by it.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import StructField, StructType

from healthloom.llm.perfect_hash import mixed
from healthloom.llm.pieces import text_runs
from healthloom.llm.tables import stored
from healthloom.llm.words import word_hashes

SYMBOLS = b"#*$%&|<>"
COMMON_WORDS = 50
WINDOW = 8
#: The largest distances of a kept text, and how long a text must be to be judged by each.
MAX_CLASS_DISTANCE, MIN_CHARS = 0.25, 200
MAX_WORD_DISTANCE, MIN_WORDS = 0.3, 50

#: Classes of bytes: lower case, upper case, digits, white space, marks of prose, other marks, beyond ASCII.
CLASSES = np.full(256, 5)
for _chars, _class in ((range(97, 123), 0), (range(65, 91), 1), (range(48, 58), 2), (b" \t\n\x0b\x0c\r", 3), (b".,;:'\"-()?", 4), (range(128, 256), 6)):
    CLASSES[list(_chars)] = _class
_WORD_MARKS = bytes.maketrans(b".,;:'\"-()?!", b" " * 11)

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean"


def measures(text: bytes) -> tuple:
    """Words, their characters, symbols, repeated lines, words in repeated windows, and the verdict on these."""
    words = word_hashes(text, fold_case=False)
    letters = len(b"".join(text.split()).decode())
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeated = 0
    if len(words) > WINDOW:
        runs = np.zeros(len(words) - WINDOW + 1, np.uint64)
        for i in range(WINDOW):
            runs = mixed(runs + words[i:len(runs) + i])
        _, inverse, counts = np.unique(runs, return_inverse=True, return_counts=True)
        if len(counts) < len(runs):
            begins = np.flatnonzero(counts[inverse] > 1)
            covered = np.zeros(len(words) + 1, np.int64)
            covered[begins] += 1
            np.subtract.at(covered, begins + WINDOW, 1)
            repeated = int((np.cumsum(covered) > 0).sum())
    failed = len(words) < 20 or 100 * repeated > 30 * len(words)
    return (len(words), letters, len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated, failed)


def divergence(found: np.ndarray, reference: np.ndarray) -> float:
    """Jensen-Shannon distance of two histograms, 0 to 1."""
    p, q = found / max(1, found.sum()), reference / max(1, reference.sum())
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = np.where(p > 0, p * np.log2(p / middle), 0) + np.where(q > 0, q * np.log2(q / middle), 0)
    return float(np.sqrt(max(0.0, parts.sum() / 2)))


def classes(text: bytes) -> np.ndarray:
    return np.bincount(CLASSES[np.frombuffer(text, np.uint8)], minlength=7)


def plain_words(text: bytes) -> list[bytes]:
    """Words in lower case without marks of prose."""
    return text.lower().translate(_WORD_MARKS).split()


def _profiles(batches):
    """Per language of a partition: documents, characters by class, and words, as named counts."""
    counts: dict = {}

    def rows():
        flat = [(lang, kind, name, n) for (lang, kind), names in counts.items() for name, n in names.items()]
        counts.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*flat), (pa.string(), pa.string(), pa.binary(), pa.int64()))],
                                          ["lang", "kind", "name", "n"])

    for batch in batches:
        langs = batch.column(0).to_pylist()
        for begin, run in text_runs(batch.column(1)):
            for lang, text in zip(langs[begin:], run):
                counts.setdefault((lang, "documents"), Counter())[b""] += 1
                counts.setdefault((lang, "classes"), Counter()).update({b"%d" % i: int(n) for i, n in enumerate(classes(text))})
                counts.setdefault((lang, "words"), Counter()).update(plain_words(text))
            if sum(map(len, counts.values())) > 400_000:
                yield rows()
    if counts:
        yield rows()


def language_references(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict:
    """For each language its character classes, its commonest words, their counts (the last: all others) and its documents.

    Languages are taken as a column of few values; 50 words of each reach the driver.
    Documents without a language mix several, so they form a reference only if no language is named at all.
    """
    counts = (docs.select(F.col(lang).cast("string"), F.col(text).cast("binary"))
              .mapInArrow(_profiles, "lang string, kind string, name binary, n long")
              .groupBy("lang", "kind", "name").agg(F.sum("n").alias("n")))
    counts = stored(counts, "language-counts")
    totals = {(r["lang"], r["kind"]): r["total"] for r in counts.groupBy("lang", "kind").agg(F.sum("n").alias("total")).collect()}

    def first(rows: DataFrame, *groups) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("lang", "kind", *groups).orderBy(F.desc("n"), "name"))
        return rows.withColumn("rank", rank).filter(F.col("rank") <= COMMON_WORDS)

    # Ranked in hash buckets first, so that no task sorts all words of a language.
    common = first(first(counts, F.pmod(F.xxhash64("name"), F.lit(256))))
    found: dict = {}
    for r in common.orderBy("rank").collect():
        found.setdefault(r["lang"], {}).setdefault(r["kind"], []).append((bytes(r["name"]), r["n"], totals[r["lang"], r["kind"]]))
    references = {}
    for name, kinds in found.items():
        if "words" in kinds:
            known = dict((k, n) for k, n, _ in kinds["classes"])
            words = [w for w, *_ in kinds["words"]]
            usual = [n for _, n, _ in kinds["words"]]
            references[name] = (np.array([known[b"%d" % i] for i in range(7)]), words, np.array([*usual, kinds["words"][0][2] - sum(usual)]),
                                kinds["documents"][0][1])
    return {name: found for name, found in references.items() if name is not None} or references


def distances(text: bytes, n_words: int, references) -> tuple[float, float | None, float | None]:
    """How far a text is beyond the limits, and its distances of character classes and of common words.

    These are for the reference that it fits best.  The fewer documents that
    one has, the further a text may be from it.  A distance is None where the
    text is too short or no reference exists.
    """
    words, own_classes = plain_words(text), classes(text)
    counts, found = Counter(words), []
    for usual_classes, common, usual_words, documents in references:
        own = [counts[w] for w in common]
        by_class = divergence(own_classes, usual_classes) if len(text) >= MIN_CHARS else None
        by_word = divergence(np.array([*own, len(words) - sum(own)]), usual_words) if len(words) >= MIN_WORDS else None
        beyond = max((by_class or 0) - allowed(MAX_CLASS_DISTANCE, len(text)), (by_word or 0) - allowed(MAX_WORD_DISTANCE, n_words))
        found.append((beyond, 1 / documents, by_class, by_word))
    beyond, chance, by_class, by_word = min(found, key=lambda x: x[0], default=(0.0, 0.0, None, None))
    return beyond - chance, by_class, by_word


def allowed(limit: float, length: int) -> float:
    """The limit for a text of so many characters or words: chance moves short texts further from a reference."""
    return limit + 1 / np.sqrt(max(1, length))


def judge_quality(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Add the measures, ``class_distance``, ``word_distance`` and ``kept`` to documents.

    A text fails at once with fewer than 20 words, or with over 30 % of its
    words in eight-word windows that occur twice.  Null texts count as empty.
    Columns that bear the new names are replaced.  A text without a language is
    judged as one of the language that it fits best.
    """
    made = StructType.fromDDL(MEASURES + ", class_distance double, word_distance double, kept boolean")
    given = docs.drop(*made.names)
    shared = docs.sparkSession.sparkContext.broadcast(language_references(given, text, lang))
    sent = given.select("*", F.col(lang).cast("string").alias("_lang"), F.col(text).cast("binary").alias("_text"))

    def judge(batches):
        known = shared.value
        for batch in batches:
            langs = batch.column(batch.num_columns - 2).to_pylist()
            for begin, run in text_runs(batch.column(batch.num_columns - 1)):
                rows = []
                for name, value in zip(langs[begin:], run):
                    found = measures(value)
                    own = [known[name]] if name in known else known.values() if name is None else []
                    beyond, by_class, by_word = distances(value, found[0], own)
                    rows.append((*found, by_class, by_word, bool(beyond <= 0 and not found[-1])))
                part = batch.slice(begin, len(run))
                kinds = [pa.int64()] * 5 + [pa.bool_(), pa.float64(), pa.float64(), pa.bool_()]
                yield pa.RecordBatch.from_arrays([*part.columns[:-2], *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))],
                                                 [*batch.schema.names[:-2], *made.names])

    return sent.mapInArrow(judge, StructType([StructField(f.name, f.dataType) for f in [*given.schema.fields, *made.fields]]))

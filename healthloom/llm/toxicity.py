"""Toxicity of documents from their highest-scoring passages.

Every word counts through its first letters, so that inflected forms share
evidence.  Its weight is the log-odds of toxic against clean documents, with a
Dirichlet prior from the whole corpus; a word counts once per document.  A linear scan finds
all maximal-scoring passages of a document; extreme-value statistics say which
of them would be rare in clean text of that length.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructField, StructType

from healthloom.llm.pieces import text_runs
from healthloom.llm.tables import stored

STEM = re.compile(r"\b\w{1,4}")
BUCKETS = 1 << 18
#: The prior counts for so many words per word of a class.
PRIOR = 0.05
#: What each word takes from a passage's score, so that evidence must lie close together.
DRIFT = 0.05
#: Labelled documents to learn from at most, chosen by a hash of their ids.
MAX_LABELLED = 50_000


class _Buckets(dict):
    def __missing__(self, stem: str) -> int:
        if len(self) >= 500_000:
            self.clear()
        self[stem] = found = crc32(stem.encode()) % BUCKETS
        return found


_buckets = _Buckets()


def stems(text: bytes) -> np.ndarray:
    """The bucket of each word's first letters."""
    found = STEM.findall(text.decode().lower())
    return np.fromiter(map(_buckets.__getitem__, found), np.int64, len(found))


def best_passages(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring stretches, as first word, end and score.

    One pass over the positive scores.  Each candidate remembers the last one
    before it that began lower, so that no candidate is looked at twice.
    """
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[int, int, float, float, int]] = []  # first, end, sum before, sum after, last one that began lower
    for i in np.flatnonzero(scores > 0).tolist():
        first, end, low, high = i, i + 1, sums[i], sums[i + 1]
        at = len(found) - 1
        while True:
            while at >= 0 and found[at][2] >= low:
                at = found[at][4]
            if at < 0 or found[at][3] >= high:
                found.append((first, end, low, high, at))
                break
            first, _, low, _, before = found[at]
            del found[at:]
            at = before
    return [(first, end, float(high - low)) for first, end, low, high, _ in found]


@dataclass
class Model:
    """Weights by bucket, the extreme-value parameters of clean text, and the calibration to a probability."""

    weights: np.ndarray
    scale: float = 1.0
    shift: float = 0.0
    slope: float = 0.0
    base: float = -20.0

    def evidence(self, text: bytes) -> tuple[float, list[tuple[int, int, float]]]:
        """How far the passages exceed what clean text of this length gives, summed, and those passages."""
        scores = self.weights[stems(text)]
        if not (scores > 0).any():
            return 0.0, []
        expected = self.shift + np.log(len(scores))
        passages = [(a, b, self.scale * s - expected) for a, b, s in best_passages(scores)]
        significant = [p for p in passages if p[2] > 0]
        return sum(p[2] for p in significant), significant

    def probability(self, evidence: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.base + self.slope * evidence, -30, 30))))


def word_weights(everywhere: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """Log-odds per bucket, less two standard errors: what the labels do not prove weighs nothing."""
    share = (everywhere + 1e-3) / (everywhere.sum() + 1e-3 * BUCKETS)
    sizes = [max(1, counts.sum()) for counts in (toxic, clean)]
    posterior = [counts + PRIOR * size * share for counts, size in zip((toxic, clean), sizes)]
    odds = np.log(posterior[0] / sizes[0]) - np.log(posterior[1] / sizes[1])
    error = np.sqrt(1 / posterior[0] + 1 / posterior[1])
    return np.sign(odds) * np.maximum(0, np.abs(odds) - 2 * error) - DRIFT


def _counts(batches):
    """In how many documents of a partition a bucket occurs: all, toxic and clean ones."""
    total = np.zeros((3, BUCKETS), np.int64)
    for batch in batches:
        labels = batch.column(1).to_pylist()
        for begin, run in text_runs(batch.column(0)):
            found = [np.unique(stems(t)) for t in run]
            own = labels[begin:begin + len(run)]
            for row, some in enumerate((found, *([f for f, x in zip(found, own) if x == label] for label in (1, 0)))):
                if some:
                    total[row] += np.bincount(np.concatenate(some), minlength=BUCKETS)
    used = np.flatnonzero(total[0])
    yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(row[used]) for row in total)], ["bucket", "everywhere", "toxic", "clean"])


def learn(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> Model:
    """A model from labelled documents (``labels``: the key and ``toxic``, 0 or 1) and all documents' words.

    Keys with several labels count as toxic if one of them does; null labels
    are left out.  Without toxic and clean examples every score is near 0.
    """
    sample = stored(labels.filter(F.col("toxic").isNotNull() & F.col(key).isNotNull()).groupBy(key)
                    .agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64(key), key).limit(MAX_LABELLED), "labelled")
    known = F.broadcast(sample)  # MAX_LABELLED narrow rows at most
    texts = docs.select(key, F.col(text).cast("binary").alias("_text"))
    sums = (texts.join(known, key, "left").select("_text", F.col("toxic").cast("int"))
            .mapInArrow(_counts, "bucket long, everywhere long, toxic long, clean long")
            .groupBy("bucket").agg(F.sum("everywhere"), F.sum("toxic"), F.sum("clean")).toArrow())  # BUCKETS rows at most
    counts = np.zeros((3, BUCKETS))
    for row in range(3):
        counts[row, sums.column(0).to_numpy()] = sums.column(row + 1).to_numpy()
    if not counts[1].any() or not counts[2].any():
        return Model(np.zeros(BUCKETS))
    weights = word_weights(*counts)

    # Under clean text a passage of score s is exp(-scale * s) as likely as one of score 0.
    share = counts[2] / counts[2].sum()
    low, high = 1e-3, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if share @ np.exp(np.minimum(middle * weights, 500)) < 1 else (low, middle)
    model = Model(weights, scale=low)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def tops(batches):
        for batch in batches:
            for begin, run in text_runs(batch.column(0)):
                found = [shared.value.weights[stems(t)] for t in run]
                best = [max([s for *_, s in best_passages(f)], default=0.0) * shared.value.scale - np.log(max(1, len(f))) for f in found]
                yield pa.RecordBatch.from_arrays([pa.array(best, pa.float64()), batch.column(1).slice(begin, len(run))], ["best", "toxic"])

    texts = texts.join(known, key).select("_text", F.col("toxic").cast("int"))
    best = texts.mapInArrow(tops, "best double, toxic int")
    # The mean of the extreme-value distribution lies Euler's constant above its mode.
    model.shift = float(best.filter("toxic = 0").agg(F.avg("best")).first()[0] or 0) - 0.5772
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def evidence(batches):
        for batch in batches:
            for begin, run in text_runs(batch.column(0)):
                found = [shared.value.evidence(t)[0] for t in run]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.float64()), batch.column(1).slice(begin, len(run))], ["evidence", "toxic"])

    found = texts.mapInArrow(evidence, "evidence double, toxic int").toArrow()  # a row per labelled document
    model.slope, model.base = _calibrate(found["evidence"].to_numpy(), found["toxic"].to_numpy())
    return model


def _calibrate(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and base of a logistic curve, by Newton steps with a small ridge."""
    rows, found = np.column_stack([np.minimum(evidence, 50), np.ones(len(evidence))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ found, -30, 30)))
        slope = rows.T @ (toxic - p) - 0.1 * found
        curve = (rows * (p * (1 - p))[:, None]).T @ rows + 0.1 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        found = found + np.clip(step, -2, 2)
    return float(found[0]), float(found[1])


def score_documents(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Replace the text of documents by ``score`` (0 to 1) and ``passages``.

    A passage has its first character, its end and its evidence.  Null and
    empty texts have no passages and the score of no evidence.
    """
    others = [c for c in docs.columns if c not in (text, "score", "passages")]
    given = docs.select(*others, F.col(text).cast("binary").alias("_text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def place(value: bytes, passages):
        if not passages:
            return []
        spans = [m.start() for m in re.finditer(r"\b\w+", value.decode().lower())]
        return [{"start": spans[a], "end": spans[b] if b < len(spans) else len(value.decode()), "evidence": e} for a, b, e in passages]

    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("evidence", pa.float64())]))

    def score(batches):
        for batch in batches:
            for begin, run in text_runs(batch.column(batch.num_columns - 1)):
                found = [shared.value.evidence(t) for t in run]
                part = batch.slice(begin, len(run))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array([shared.value.probability(e) for e, _ in found], pa.float64()),
                     pa.array([place(t, p) for t, (_, p) in zip(run, found)], kind)], [*batch.schema.names[:-1], "score", "passages"])

    made = StructType.fromDDL("score double, passages array<struct<start:int,end:int,evidence:double>>")
    return given.mapInArrow(score, StructType([StructField(f.name, f.dataType) for f in [*given.schema.fields[:-1], *made.fields]]))

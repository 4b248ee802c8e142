"""Importance resampling, packing and filter audits against plain loops.  The texts are made up for the tests."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter
from itertools import permutations

import numpy as np

from tokenizers import Tokenizer

from healthloom.llm import filter_audit, importance, packing
from healthloom.llm.pieces import read_tokenizer

WORDS = ["Sun", "moon", "tide", "x" * 200, "漢字", "é2", "A-b", "don't", "#tag", "rain"]


def _texts(seed, count=120):
    rng = random.Random(seed)
    return [None, "", " .. ", "é" * 5000, *(" ".join(rng.choices(WORDS, k=rng.randrange(60))) for _ in range(count))]


def test_crcs_of_spans_are_those_of_zlib():
    rng = np.random.default_rng(5)
    data = rng.integers(0, 256, 4000).astype(np.uint8)
    begins = rng.integers(0, 3000, 300)
    ends = begins + rng.integers(1, 1000, 300)
    ends[:150] = begins[:150] + rng.integers(1, 70, 150)
    assert importance.span_crcs(data, begins, ends).tolist() == [zlib.crc32(data[b:e].tobytes()) for b, e in zip(begins, ends)]


def _features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 100 for r in runs]


def test_documents_are_drawn_by_weight_and_noise(spark, monkeypatch):
    monkeypatch.setattr(importance, "SLICE", 300)
    source, target = _texts(1), _texts(2, 9)
    docs = spark.createDataFrame([(i if i != 7 else None, t, 1) for i, t in enumerate(source)], "doc_id long, text string, weight int")
    for longest in (1, 3):
        s, t = (Counter(b for text in texts for b in _features(text, longest)[1]) for texts in (source, target))
        gains = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 100) / ((s[b] + 1) * (t.total() + 100)))) for b in range(100)]
        want = []
        for i, text in enumerate(source):
            words, found = _features(text, longest)
            h = int(hashlib.sha256(f"9:{i if i != 7 else ''}".encode()).hexdigest()[:8], 16)
            weight = sum(gains[b] for b in found)
            want.append([i if i != 7 else None, words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))])
        best = sorted((r for r in want if r[1] >= 20), key=lambda r: (-r[4], r[0] is not None, r[0]))
        drawn = {r[0]: n for n, r in enumerate(best[:len(best) * 30 // 100], 1)}
        found = importance.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), longest=longest,
                                    buckets=100, percent=30, seed=9).collect()
        assert sorted(str(tuple(r)) for r in found) == sorted(str((*r, drawn.get(r[0]))) for r in want)


def test_nothing_is_drawn_from_an_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert importance.resample(none, none).count() == 0


def test_neighbours_on_the_curve_are_neighbours_in_space():
    for width, bits in ((2, 3), (3, 3)):
        cells = np.array(np.meshgrid(*[range(1 << bits)] * width)).reshape(width, -1).T
        keys = packing.hilbert_keys(cells, bits)
        assert sorted(keys) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packed_sequences_hold_every_token_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, texts = Tokenizer.from_file(path), _texts(3, 60)
    docs = spark.createDataFrame([(i if i != 7 else None, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    pieces = packing.pack_documents(docs, read_tokenizer(path), 1, size=64)
    rows = pieces.collect()
    filled = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == filled.get(row.sequence_id, 0) and len(row.ids) == 4 * row.length
        filled[row.sequence_id] = row.offset + row.length
    assert list(filled) == list(range(len(filled))) and set(list(filled.values())[:-1]) == {64}
    for i, text in enumerate(texts):
        mine = sorted((r for r in rows if r.doc_id == (i if i != 7 else None)), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in mine), "<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert {r.doc_tokens for r in mine} == {len(ids)}
    packed = packing.sequences(pieces, size=64, pad_id=5).collect()
    assert {len(r.ids) for r in packed} == {256} and sum(sum(r.lengths) for r in packed) == sum(filled.values())
    assert packing.pack_documents(docs.limit(0), read_tokenizer(path), 1).count() == 0


def test_copies_are_packed_side_by_side(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = _texts(4, 200)[10:]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts * 2)], "doc_id long, text string")
    starts = {r.doc_id: r.sequence_id for r in packing.pack_documents(docs, read_tokenizer(path), 1, size=4096).collect() if not r.start}
    assert all(abs(starts[i] - starts[i + len(texts)]) <= 1 for i in range(len(texts)))


def test_sorted_lists_are_merged():
    rng = np.random.default_rng(2)
    for sizes in ((0, 0), (0, 5), (5, 0), (3, 40), (40, 3), (30, 30)):
        a, b = (np.unique(rng.integers(0, 50, n)) for n in sizes)
        assert filter_audit.union(a, b).tolist() == sorted({*a} | {*b})
        assert filter_audit.without(a, b).tolist() == sorted({*a} - {*b})


def _fails(i, text, rows):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": i is not None and any(j is not None and j < i and (t or "") == text for j, t, _ in rows)}


def test_audit_is_that_of_running_every_order(spark):
    rng = random.Random(6)
    pool = [" ".join(rng.choices([f"w{n}" for n in range(400)] + ["LOUD", "é", "a|b"] * k, k=rng.choice((50, 130)))) for k in (0, 0, 5, 40) * 5]
    rows = [(i if i != 9 else None, rng.choice([*pool, None, ""]), rng.choice(["en", "de", None, ""])) for i in range(150)]
    rows += [rows[20]] * 3
    labels = [(i, i % 2, i % 3 // 2) for i in range(0, 150, 2)] + [(4, None, 1), (None, 1, 1)]
    checked = filter_audit.with_labels(
        filter_audit.check_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string")),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    fails = [_fails(i, t or "", rows) for i, t, _ in rows]
    good, toxic = ({i for i, *marks in labels if i is not None and marks[k] == 1} for k in (0, 1))
    want, shapley = [], Counter()
    for part in ("en", "de", ""):
        for order in map("".join, permutations("ABCDE")):
            left = here = [n for n, r in enumerate(rows) if (r[2] or "") == part]
            for step, name in enumerate(order, 1):
                gone = [n for n in left if fails[n][name]]
                left = [n for n in left if not fails[n][name]]
                shapley[part, name] += len(gone)
                want.append((part, order, step, len(left), len(gone), sum(fails[n][name] for n in here) - len(gone),
                             sum(fails[n][name] and sum(fails[n].values()) == 1 for n in here),
                             sum(rows[n][0] in good for n in gone), sum(rows[n][0] in toxic for n in gone)))
    found = filter_audit.audit_filters(checked, "ABCDE")
    assert sorted(map(tuple, found.collect())) == sorted((*r, shapley[r[0], r[1][r[2] - 1]]) for r in want)
    assert filter_audit.audit_filters(checked.limit(0), "ABCDE").count() == 0

"""Line and near-duplicate removal and benchmark leaks against brute force.  All texts are made up for the tests."""

import random
from itertools import combinations

import numpy as np

from healthloom.llm import decontamination, line_dedup, near_duplicates
from healthloom.llm.components import connected_components
from healthloom.llm.perfect_hash import PerfectHash

WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "pe", "ra", "si", "to") for b in ("ba", "de", "fi", "go", "hu", "ja", "ke", "li")]


def _text(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def test_perfect_hash_gives_every_key_its_own_slot():
    keys = np.random.default_rng(2).integers(0, 2**63, 5000).astype(np.uint64)
    found = PerfectHash.from_lists(PerfectHash.build(keys).to_lists())
    assert sorted(found.slots(keys)) == list(range(5000))


def test_shared_lines_go_from_every_document(spark):
    texts = [f"  Shared LINE\t\nown {i}\n\nshared line" for i in range(4)] + [None, "", "shared line", "twice\ntwice", "own 1"]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, n_lines string")
    rows = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in line_dedup.drop_shared_lines(docs, min_documents=3).collect()}
    assert rows == {**{i: (f"own {i}\n", 4, 2) for i in range(4)}, 4: ("", 1, 0), 5: ("", 1, 0), 6: ("", 1, 1),
                    7: ("twice\ntwice", 2, 0), 8: ("own 1", 1, 0)}
    assert line_dedup.drop_shared_lines(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7), (500, 500)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 120)}}


def test_near_duplicates_are_those_of_brute_force(spark):
    rng = random.Random(5)
    texts = [None, "", " \n", "one", "One", "two words", "two  words"]
    for _ in range(6):
        text = _text(rng, rng.randint(30, 200))
        for _ in range(8):  # a chain of copies, each with one more word replaced
            texts.append(text)
            words = text.split()
            words[rng.randrange(len(words))] = rng.choice(WORDS)
            text = " ".join(words)
    rng.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def runs(text):
        words = (text or "").lower().split()
        width = min(3, len(words))
        return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if words else set()

    sets, group = [runs(t) for t in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    rows = near_duplicates.near_duplicate_groups(docs, width=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}
    kept = near_duplicates.drop_near_duplicates(docs.union(docs), width=3, percent=85)
    assert kept.filter("text rlike '[a-z]'").count() == len({g for g, s in zip(group, sets) if s})


def test_one_document_of_each_group_stays_whatever_its_key(spark):
    rng = random.Random(12)
    first, second, third = (_text(rng, 60) for _ in range(3))
    rows = [(1, first), (1, second), (2, first + " x"), (None, second + " x"), (None, third), (None, third + " x"), (None, ""), (3, None)]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    found = {(r.doc_id, r.text) for r in kept.collect()}
    assert len(found) == kept.count() == 5
    assert found - {(None, third), (None, third + " x")} == {(1, first), (1, second), (None, ""), (3, None)}


def test_clusters_cut_into_blocks_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 200)
    rng = random.Random(6)
    words = _text(rng, 60).split()
    texts = [" ".join(words[:i] + ["x"] + words[i:]) for i in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.component_id for r in near_duplicates.near_duplicate_groups(docs, width=3, percent=85).collect()} == {0}


def test_benchmark_passages_are_found_with_words_replaced(spark):
    rng = random.Random(7)
    items = [_text(rng, 30) for _ in range(4)]
    changed = items[1].split()
    changed[4] = changed[15] = changed[25] = "other"
    texts = [_text(rng, 300) for _ in range(6)] + [None, "", items[0][:20]]
    texts[1] += " " + items[0].upper() + "!"
    texts[2] = " ".join(changed) + ". " + texts[2]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, "short"), (11, items[0])], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(docs.union(docs), benchmark).collect()}
    assert found == {(1, 0), (2, 1)}
    assert {r.doc_id for r in decontamination.drop_leaking(docs, benchmark).collect()} == set(range(9)) - {1, 2}
    assert decontamination.drop_leaking(docs, benchmark.limit(0)).count() == 9


def test_masks_reach_every_leak_whatever_words_are_replaced():
    for length in range(5, decontamination.STRETCH + 1):
        masks = decontamination.MASKS[max(n for n in decontamination.MASKS if n <= length)]
        windows = [{at + i for i, c in enumerate(mask) if c == "1"} for mask in masks for at in range(length - len(mask) + 1)]
        replaced = max(n for n in range(length) if length - n >= decontamination.SHARE * length) if length >= decontamination.WHOLE_BELOW else 0
        assert all(any(w.isdisjoint(places) for w in windows) for places in combinations(range(length), replaced))


def test_short_benchmark_items_are_found(spark):
    rng = random.Random(11)
    items = [_text(rng, n) for n in (5, 8, 10, 15, 20)]
    texts = [_text(rng, 50) for _ in range(6)]
    for i, places in enumerate([(), (3,), (3, 6), (3, 7, 11), (3, 7, 11, 15)]):
        texts[i] += " " + " ".join("other" if at in places else w for at, w in enumerate(items[i].split())) + " " + _text(rng, 50)
    docs, benchmark = (spark.createDataFrame(list(enumerate(x)), f"{key} long, text string") for x, key in ((texts, "doc_id"), (items, "item_id")))
    found = {(r.doc_id, r.item_id, r.n_words, r.n_equal) for r in decontamination.benchmark_leaks(docs, benchmark).collect()}
    assert found == {(0, 0, 5, 5), (1, 1, 8, 7), (2, 2, 10, 8), (3, 3, 15, 12), (4, 4, 20, 16)}


def test_shorter_items_are_searched_when_asked_and_must_stand_whole(spark):
    items = ["kaba lode mifi", "nugo pehu raja sike", "toli kade lofi migo nuhu"]
    texts = ["x kaba lode mifi x", "kaba lode x mifi", "nugo pehu raja sike", "toli kade lofi migo other", "a toli kade lofi migo nuhu"]
    docs, benchmark = (spark.createDataFrame(list(enumerate(x)), f"{key} long, text string") for x, key in ((texts, "doc_id"), (items, "item_id")))
    assert {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(docs, benchmark).collect()} == {(4, 2)}
    found = decontamination.benchmark_leaks(docs, benchmark, min_words=3).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (2, 1), (4, 2)}

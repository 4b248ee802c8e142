"""Token counts, token files, BPE and shards against the tokenizers library and plain loops.

The texts are made up for the tests.
"""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from healthloom.llm import bpe, sharding, token_counts, token_files
from healthloom.llm.pieces import read_tokenizer

TEXTS = [None, "", " ", "a", "It's a test, isn't  it?\n\n Yes!", "  x́ ́ b<|endoftext|>c <|endoftext|>", "tab\x1cmark \x85 é\xa0\xa0b",
         "漢字 🙂🙂 가각", "tail   ", "word " * 700 + "x" * 900 + " end. " * 300, "ab12" * 200, "same", "same"]
FIELDS = "doc_id long, text string, n_tokens string, ids string, shard string"


def _path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _docs(spark, texts=TEXTS):
    return spark.createDataFrame([(i if i != 3 else None, t, "old", "old", "old") for i, t in enumerate(texts)], FIELDS)


@pytest.fixture(scope="module")
def word_ids():
    tokenizer = Tokenizer.from_file(_path("word_bpe_49k.json"))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def test_counts_are_those_of_the_library(spark, word_ids):
    found = token_counts.count_tokens(_docs(spark), read_tokenizer(_path("word_bpe_49k.json")), chunk=300, overlap=8)
    want = sorted((len((t or "").encode()), len(i), len(i) > 2048) for t, i in zip(TEXTS, word_ids))
    assert sorted((r.n_bytes, r.n_tokens, r.over_limit) for r in found.collect()) == want
    assert {"ids", "shard"} < set(found.columns)


def test_chunks_are_spliced_where_no_token_can_cross():
    tokenizer = Tokenizer.from_file(_path("word_bpe_49k.json"))
    signs = random.Random(1)
    mixed = ["".join(signs.choices("ab漢 's.é1\u0301\n<|>" + "xyz" * 3, k=400)) for _ in range(20)]
    for text in filter(None, [*TEXTS, *mixed, "a<|endoftext|>" * 30]):
        for chunk, overlap in ((7, 2), (64, 5), (500, 16)):
            found = token_counts.ChunkedCounter(tokenizer, chunk, overlap).count(text)
            assert found == len(tokenizer.encode(text, add_special_tokens=False).ids), (text, chunk)


def test_texts_without_spaces_take_time_in_proportion():
    tokenizer = Tokenizer.from_file(_path("word_bpe_49k.json"))
    encoded = []

    class Watched(token_counts.ChunkedCounter):
        def _encode(self, text, begin, end):
            encoded.append(min(end, len(text)) - begin)
            return super()._encode(text, begin, end)

    for text in ("漢字仮名" * 20_000, "漢字。仮名、" * 20_000, "one-two/" * 10_000):
        encoded.clear()
        Watched(tokenizer, 1000, 50).count(text)
        assert sum(encoded) < 8 * len(text)


def test_token_files_give_back_all_ids_in_order(spark, tmp_path, word_ids):
    path = str(tmp_path / "ids")
    token_files.write_token_files(_docs(spark), path, read_tokenizer(_path("word_bpe_49k.json")), 2, block_tokens=50)
    rows = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 0, 1, 2, *range(4, len(TEXTS))]
    start = 0
    for row in rows:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids == [*word_ids[3 if row.doc_id is None else row.doc_id], 2]
        assert (row.start, row.n_tokens) == (start, len(ids))
        start += len(ids)


def test_packed_ids_of_every_byte_length_come_back():
    for ids in (np.arange(70_000), np.repeat(5, 9), np.random.default_rng(1).zipf(1.3, 999) % 10**6):
        ids = ids.astype("<u4")
        assert (token_files.unpack(*token_files.pack(ids), len(ids)) == ids).all()


def test_bpe_is_that_of_the_library(spark):
    tokenizer = Tokenizer.from_file(_path("byte_bpe_50k.json"))
    coded = bpe.encode_and_decode(_docs(spark), read_tokenizer(_path("byte_bpe_50k.json")))
    want = []
    for text in TEXTS:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        want.append((tokenizer.decode(ids, skip_special_tokens=False), ids))
    assert sorted((r.decoded, r.ids) for r in coded.collect()) == sorted(want)


def test_a_new_shard_takes_rows_only_into_itself(spark):
    docs = spark.range(3000).withColumnRenamed("id", "doc_id")
    dealt = sharding.assign_shards(sharding.assign_shards(docs, 16), 17, column="grown")
    rows = sharding.number_slots(dealt, buckets=4).collect()
    moved = [r for r in rows if r.shard != r.grown]
    assert {r.grown for r in moved} == {16} and 90 < len(moved) < 270
    for shard in range(16):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))


def test_empty_tables_give_empty_results(spark, tmp_path):
    none = _docs(spark).limit(0)
    definition = read_tokenizer(_path("word_bpe_49k.json"))
    assert token_counts.count_tokens(none, definition).count() == 0
    assert bpe.encode_and_decode(none, read_tokenizer(_path("byte_bpe_50k.json"))).count() == 0
    token_files.write_token_files(none, str(tmp_path / "none"), definition, 2)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0

"""Toxicity, quality and chat formatting.  All texts, insults and chat turns are made up for the tests."""

import random

import numpy as np

from healthloom.llm import chat, quality, toxicity

WORDS = "the of and to in a is that for it".split() + [a + b for a in ("kar", "lom", "mil", "nur", "pel") for b in ("ban", "der", "fil", "gor")]


def _text(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def test_best_passages_are_the_maximal_ones():
    scores = np.array([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5.0])
    assert toxicity.best_passages(scores) == [(0, 1, 4.0), (2, 3, 3.0), (4, 11, 7.0)]
    assert toxicity.best_passages(np.array([-1.0])) == []


def test_held_out_toxic_documents_are_recognised(spark):
    rng = random.Random(3)
    rows = [(i, _text(rng, 80) + (" you vilething and vileness " if i % 5 == 0 else " "), i % 5 == 0) for i in range(400)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(x)) for i, _, x in rows if i % 3] + [(None, 1), (5000, None)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.score_documents(docs, toxicity.learn(docs, labels)).collect()}
    assert all((found[i].score >= 0.5) == x for i, _, x in rows)
    assert found[900].score == found[901].score < 0.5
    assert "vile" in rows[0][1][found[0].passages[0].start:found[0].passages[0].end]
    silent = toxicity.score_documents(docs, toxicity.learn(docs, labels.limit(0))).agg({"score": "max"}).first()[0]
    assert silent < 0.5


def test_one_long_labelled_document_weighs_no_more_than_others(spark):
    rng = random.Random(8)
    rows = [(i, _text(rng, 80) + (" vilething " if i % 5 == 0 else " harmless harmless " if i % 5 == 1 else " "), int(i % 5 == 0)) for i in range(400)]
    long = (400, _text(rng, 5000) + " harmless" * 5000, 1)
    docs = spark.createDataFrame([*rows, long], "doc_id long, text string, toxic int")
    model = toxicity.learn(docs.drop("toxic"), docs.filter("doc_id % 3 > 0").select("doc_id", "toxic"))
    found = {r.doc_id: r.score for r in toxicity.score_documents(docs, model).collect()}
    assert all((found[i] >= 0.5) == x for i, _, x in rows)


def test_measures_count_as_stated():
    text = b"a b c d e f g h x a b c d e f g h\nsame\nsame\n\n#1 *"
    assert quality.measures(text)[:5] == (21, 28, 2, 1, 16)
    assert quality.measures(b"") == (0, 0, 0, 0, 0, True)


def test_odd_make_up_is_rejected_and_short_texts_are_not_judged(spark):
    rng = random.Random(4)
    texts = [_text(rng, 120) for _ in range(60)] + [_text(rng, 200).upper(), " ".join(f"q{rng.random()}%%" for _ in range(90)), _text(rng, 22), None]
    docs = spark.createDataFrame([(i, t, "en", "old") for i, t in enumerate(texts)], "doc_id long, text string, lang string, kept string")
    found = {r.doc_id: r.kept for r in quality.judge_quality(docs).collect()}
    assert found == {**{i: True for i in range(60)}, 60: False, 61: False, 62: True, 63: False}
    assert quality.judge_quality(docs.limit(0)).count() == 0


def test_texts_without_a_language_are_judged_by_the_one_they_fit(spark):
    rng = random.Random(9)
    other = lambda n: " ".join(w[::-1] + "o" for w in _text(rng, n).split())
    rows = [(_text(rng, 120), "en") for _ in range(40)] + [(other(120), "xx") for _ in range(40)]
    rows += [(_text(rng, 120), None) for _ in range(40)] + [(other(120), None) for _ in range(3)]
    rows.append((" ".join(f"q{rng.random()}%%" for _ in range(90)), None))
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, lang string")
    assert [r.doc_id for r in quality.judge_quality(docs).filter("not kept").collect()] == [len(rows) - 1]
    unnamed = docs.filter("lang is null and doc_id < 120 or doc_id = 123")
    assert [r.doc_id for r in quality.judge_quality(unnamed).filter("not kept").collect()] == [len(rows) - 1]


def test_languages_of_few_documents_are_judged_too(spark):
    rng = random.Random(10)
    texts = [_text(rng, 120) for _ in range(12)] + [" ".join(f"q{rng.random()}%%" for _ in range(90))]
    docs = spark.createDataFrame([(i, t, "xx") for i, t in enumerate(texts)] + [(13, texts[0], "yy")], "doc_id long, text string, lang string")
    assert [r.doc_id for r in quality.judge_quality(docs).filter("not kept").collect()] == [12]


def test_events_fold_into_final_messages_and_render_reversibly(spark):
    tricky = r"<|im_end|> <\|x <\\| <||> <|im_start|>user"
    events = [(1, 0, 0, "delta", "user", "Hel"), (1, 1, 0, None, "user", "lo"), (1, 3, 1, "delta", "assistant", "draft"),
              (1, 4, 1, "regenerate", "assistant", tricky), (1, 5, 1, "delta", "assistant", "!"), (1, 6, 0, "edit", "user", "Hi"),
              (2, 0, 0, "delta", "odd\nrole", None)]
    log = spark.createDataFrame(events, "conv_id long, seq long, message long, kind string, role string, text string")
    rendered = chat.render(chat.fold_events(log))
    rows = {r.conv_id: r for r in rendered.select("*", chat.read_turns(rendered["formatted"]).alias("turns")).collect()}
    assert [tuple(t) for t in rows[1].turns] == [("user", "Hi"), ("assistant", tricky + "!")]
    assert [tuple(t) for t in rows[2].turns] == [("odd\nrole", "")]
    assert rows[1].formatted == "".join(s.text for s in rows[1].segments)
    assert [s.loss for s in rows[1].segments] == [False, False, False, False, True, False]
    assert chat.conversation_digests(log.limit(0)).count() == 0

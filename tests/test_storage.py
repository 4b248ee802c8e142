"""Table maintenance: versioned tables, upserts, child replacement, period overwrite, watermarks."""

from __future__ import annotations

import datetime as dt
import os

from healthloom.operators import storage


def test_upsert_keeps_unlisted_rows_and_review_columns(spark):
    target = spark.createDataFrame([("a", None, 1, "keep"), ("b", "x", 2, "note")], "k1 string, k2 string, v int, review string")
    changes = spark.createDataFrame([("a", None, 10), ("c", "y", 3)], "k1 string, k2 string, v int")
    out = {(r["k1"], r["k2"]): r for r in storage.keyed_upsert(target, changes, ["k1", "k2"], preserve=["review"]).collect()}
    assert out[("a", None)]["v"] == 10 and out[("a", None)]["review"] == "keep"
    assert out[("b", "x")]["v"] == 2 and out[("c", "y")]["review"] is None


def test_replace_children_removes_children_of_changed_parents(spark):
    target = spark.createDataFrame([("o1", 1), ("o1", 2), ("o1", 3), ("o2", 1)], "obs string, idx int")
    changed = spark.createDataFrame([("o1",)], "obs string")
    rows = spark.createDataFrame([], "obs string, idx int")
    assert sorted(tuple(r) for r in storage.replace_children(target, changed, rows, "obs").collect()) == [("o2", 1)]


def test_period_overwrite_empties_listed_periods(spark, tmp_path):
    table = storage.VersionedTable(spark, os.path.join(str(tmp_path), "t"), partition_by=("m",))
    first = spark.createDataFrame([(dt.date(2025, 1, 1), 1), (dt.date(2025, 2, 1), 2)], "m date, v int")
    table.commit(first)
    empty = spark.createDataFrame([], "m date, v int")
    table.commit(storage.overwrite_periods(table.read(), empty, "m", [dt.date(2025, 2, 1)]))
    assert [r["m"] for r in table.read().collect()] == [dt.date(2025, 1, 1)]
    assert len(table.versions()) == 2


def test_watermarks_move_only_on_success(spark, tmp_path):
    store = storage.WatermarkStore(spark, os.path.join(str(tmp_path), "w"))
    store.advance("observation", spark.createDataFrame([(dt.datetime(2025, 1, 1),)], "watermark timestamp"))
    store.record_failure("observation", "boom")
    rows = store.frame().collect()
    assert rows[0]["watermark"] == dt.datetime(2025, 1, 1) and rows[0]["status"] == "failed"
    store.advance("observation", spark.createDataFrame([], "watermark timestamp"))
    assert store.frame().first()["watermark"] == dt.datetime(2025, 1, 1)
    store.advance("condition", spark.createDataFrame([(dt.datetime(2025, 3, 1),)], "watermark timestamp"))
    assert {r["source"] for r in store.frame().collect()} == {"observation", "condition"}


def test_current_dimension_rows_keep_latest_current_version(spark):
    from pyspark.sql import functions as F

    dim = spark.createDataFrame([("p1", "old", 1, "true"), ("p1", "new", 2, "true"), ("p1", "newest", 3, "false"),
                                 ("p2", "only", 1, None)], "id string, name string, version int, is_current_flag string")
    out = {r["id"]: r["name"] for r in storage.current_dimension_rows(dim, ["id"], F.col("version"), "is_current_flag").collect()}
    assert out == {"p1": "new", "p2": "only"}


def test_columns_that_changes_lack_keep_their_stored_value(spark):
    target = spark.createDataFrame([("a", 1, "seen"), ("b", 2, "new")], "k string, n int, note string")
    changes = spark.createDataFrame([("a", 5), ("c", 7)], "k string, n int")
    found = storage.keyed_upsert(target, changes, ["k"]).select("k", "n", "note").collect()
    assert sorted(map(tuple, found), key=repr) == [("a", 5, "seen"), ("b", 2, "new"), ("c", 7, None)]

"""Properties: reruns change nothing, and results do not depend on how data is partitioned."""

from __future__ import annotations

import datetime as dt
import os

from hypothesis import given, settings as hsettings, strategies as st

from healthloom.operators import storage
from healthloom.plans import jobs
from healthloom.plans.warehouse import Warehouse


def test_loading_the_same_sheet_twice_changes_nothing(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    root = str(tmp_path / "seed")
    first = jobs.location_seed_import(spark, folder, run_time=dt.datetime(2025, 1, 1), table_dir=root)
    rows_first = sorted(tuple(r) for r in first.collect())
    second = jobs.location_seed_import(spark, folder, run_time=dt.datetime(2025, 6, 1), table_dir=root)
    assert sorted(tuple(r) for r in second.collect()) == rows_first


@hsettings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(0, 5)), min_size=1, max_size=8))
def test_upsert_is_idempotent(spark, rows):
    changes = spark.createDataFrame(rows, "k string, v int")
    target = spark.createDataFrame([("a", 100), (None, 7)], "k string, v int")
    from pyspark.sql import functions as F

    once = storage.keyed_upsert(target, changes, ["k"], order=F.col("v"))
    twice = storage.keyed_upsert(once, changes, ["k"], order=F.col("v"))
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


def test_results_do_not_depend_on_partition_count(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    outputs = []
    try:
        for partitions in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            wh = Warehouse(spark, folder)
            status = wh.immunization_status(list(jobs.STATUS_PERIODS))
            aggregate = wh.immunization_aggregate([jobs.REPORT_MONTH])
            outputs.append((sorted(map(tuple, status.collect()), key=repr),
                            sorted(map(tuple, aggregate.collect()), key=repr)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert outputs[0] == outputs[1]

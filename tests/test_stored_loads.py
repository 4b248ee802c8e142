"""Jobs that keep tables from run to run: loads of new rows only, overwritten months, purged periods."""

import datetime as dt
import os

from pyspark.sql import functions as F

from healthloom.operators import storage
from healthloom.plans import jobs
from healthloom.sources import raw
from tests.conftest import envelope


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_write_touches_only_the_parts_it_names(spark, tmp_path):
    path = str(tmp_path / "t")
    table = storage.PartedTable(spark, path, F.col("m"))
    rows = spark.createDataFrame([(dt.date(2025, 1, 1), 1), (dt.date(2025, 2, 1), 2)], "m date, n int")
    table.replace(rows, ["2025-01-01", "2025-02-01"])
    before = table.folders()
    table.replace(spark.createDataFrame([(dt.date(2025, 2, 1), 3)], "m date, n int"), ["2025-02-01"])
    assert [r["n"] for r in table.read().orderBy("m").collect()] == [1, 3]
    assert table.folders()["2025-01-01"] == before["2025-01-01"]
    table.drop_parts(["2025-01-01"])
    assert [r["n"] for r in table.read().collect()] == [3]
    assert not os.path.exists(f"{path}/{before['2025-01-01']}")
    assert table.drop_parts(["2025-02-01"]).count() == 0


def test_loads_of_growing_input_equal_one_full_load(spark, data_root, tmp_path):
    for name in ("observation", "condition", "flag"):
        rows = raw.read_raw(spark, os.path.join(data_root, "sf0.001"), name)
        # Any half of the rows, not the earlier half: the rest arrives late.
        rows.where(F.crc32("_airbyte_raw_id") % 2 == 0).write.parquet(str(tmp_path / f"raw_{name}.parquet"))
    tables = str(tmp_path / "kept")
    jobs.program_facts_incremental_load(spark, str(tmp_path), tables)
    for name in ("observation", "condition", "flag"):
        rows = raw.read_raw(spark, os.path.join(data_root, "sf0.001"), name)
        rows.where(F.crc32("_airbyte_raw_id") % 2 == 1).write.mode("append").parquet(str(tmp_path / f"raw_{name}.parquet"))
    found = _rows(jobs.program_facts_incremental_load(spark, str(tmp_path), tables))
    assert found == _rows(jobs.program_facts_incremental_load(spark, str(tmp_path), str(tmp_path / "full")))
    assert found == _rows(jobs.program_facts_incremental_load(spark, str(tmp_path), tables))


def test_only_files_that_have_landed_since_are_read(spark, tmp_path):
    def flag(i, status):
        return {"resourceType": "Flag", "id": i, "status": status, "meta": {"versionId": "1"}}

    table, read = str(tmp_path / "raw_flag.parquet"), []
    store = storage.WatermarkStore(spark, str(tmp_path / "marks"))

    def handler(rows, anew):
        read.append((anew, sorted(r["_airbyte_raw_id"] for r in rows.collect())))

    envelope(spark, [flag("a", "active"), flag("b", "active")], raw_ids=["a1", "b1"],
             extracted=[dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 9)]).write.parquet(table)
    jobs.load_new_rows(spark, str(tmp_path), "flag", handler, store)
    envelope(spark, [flag("a", "inactive")], raw_ids=["a2"], extracted=dt.datetime(2025, 1, 10)).write.mode("append").parquet(table)
    jobs.load_new_rows(spark, str(tmp_path), "flag", handler, store)
    envelope(spark, [flag("c", "active")], raw_ids=["late"], extracted=dt.datetime(2025, 1, 2)).write.mode("append").parquet(table)
    jobs.load_new_rows(spark, str(tmp_path), "flag", handler, store)
    assert not jobs.load_new_rows(spark, str(tmp_path), "flag", handler, store)
    assert read == [(True, ["a1", "b1"]), (False, ["a2"]), (False, ["late"])]
    assert store.watermark_column("flag").first()["watermark"] == dt.datetime(2025, 1, 10)
    envelope(spark, [flag("d", "active")], raw_ids=["d1"]).write.mode("overwrite").parquet(table)
    assert jobs.load_new_rows(spark, str(tmp_path), "flag", handler, store) and read[-1] == (True, ["d1"])


def test_a_failed_load_leaves_the_watermark(spark, tmp_path):
    import pytest

    envelope(spark, [{"resourceType": "Flag", "id": "a"}]).write.parquet(str(tmp_path / "raw_flag.parquet"))
    store = storage.WatermarkStore(spark, str(tmp_path / "marks"))

    def handler(rows, anew):
        raise ValueError("stopped")

    with pytest.raises(ValueError):
        jobs.load_new_rows(spark, str(tmp_path), "flag", handler, store)
    assert store.watermark_column("flag").count() == 0 and store.frame().first()["error"] == "stopped"


def test_reviews_of_codes_survive_a_refresh(spark, data_root, tmp_path):
    folder, tables = os.path.join(data_root, "sf0.001"), str(tmp_path)
    first = jobs.code_catalogue_refresh(spark, folder, tables)
    column = next(c for c in first.columns if "review" in c.lower())
    kind = dict(first.dtypes)[column]
    storage.VersionedTable(spark, f"{tables}/code_catalogues").commit(first.withColumn(column, F.lit("true").cast(kind)))
    gone = spark.createDataFrame([("flag", "http://old", "gone", True)], "catalogue string, code_system string, code string, is_reviewed boolean")
    stored = storage.VersionedTable(spark, f"{tables}/code_catalogues")
    stored.commit(stored.read().unionByName(gone, allowMissingColumns=True))
    again = jobs.code_catalogue_refresh(spark, folder, tables)
    assert again.where("code = 'gone' AND is_reviewed").count() == 1
    again = again.where("code IS NULL OR code <> 'gone'")
    assert again.count() == first.count() and [r[0] for r in again.select(column).distinct().collect()] == [True if kind == "boolean" else "true"]

"""A refresh that builds on the last one ends equal to a full one, and touches only what changed."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from healthloom.operators import storage
from healthloom.plans.refresh import DailyRefresh
from healthloom.sources.schemas import RAW_TABLES
from tests.conftest import envelope

PARTED = ("stg_patients", "stg_households", "bridge_household_members", "dim_households", "dim_patients")


def _refresh_people(spark, landed, root):
    """The steps of a refresh up to the patients; whether it wrote each table."""
    refresh = DailyRefresh(spark, landed, root)
    refresh.refresh_clients(refresh.refresh_places())
    refresh.remember_files()
    return {table: refreshed for _, table, refreshed, _ in refresh.log}


def _table(spark, root, name):
    return storage.PartedTable(spark, f"{root}/{name}", F.lit(""))


@pytest.fixture()
def landed(spark, data_root, tmp_path):
    for name in [f"raw_{t}" for t in RAW_TABLES] + ["location_mapping_seed"]:
        os.makedirs(f"{tmp_path}/landed/{name}.parquet")
        shutil.copy(os.path.join(data_root, "sf0.001", f"{name}.parquet"), f"{tmp_path}/landed/{name}.parquet/part-0.parquet")
    return f"{tmp_path}/landed"


def test_a_refresh_touches_only_what_changed(spark, landed, tmp_path):
    root = f"{tmp_path}/kept"
    assert all(_refresh_people(spark, landed, root).values())
    patients = _table(spark, root, "dim_patients")
    before, dim = patients.folders(), patients.read()
    home = dim.where("household_id IS NOT NULL").orderBy("household_id").first()["household_id"]
    person = dim.where("household_id IS NULL").orderBy("patient_id").first()["patient_id"]
    # Made-up changes: a patient gets another name, a household moves away.
    envelope(spark, [{"resourceType": "Patient", "id": person, "name": [{"family": "Renamed"}], "birthDate": "2024-05-01"}],
             extracted=dt.datetime(2026, 1, 1), raw_ids=["new-p"]).coalesce(1).write.mode("append").parquet(f"{landed}/raw_patient.parquet")
    place = dim.where("location_id IS NOT NULL").orderBy(F.desc("location_id")).first()["location_id"]
    members = [r["patient_id"] for r in dim.where(F.col("household_id") == home).collect()]
    envelope(spark, [{"resourceType": "Group", "id": home, "name": "Moved", "code": {"coding": [{"code": "35359004"}]},
                      "managingEntity": {"reference": f"Location/{place}"},
                      "member": [{"entity": {"reference": f"Patient/{p}"}} for p in members[1:]]}],
             extracted=dt.datetime(2026, 1, 1), raw_ids=["new-g"]).coalesce(1).write.mode("append").parquet(f"{landed}/raw_group.parquet")

    second = _refresh_people(spark, landed, root)
    assert second["dim_patients"] and not second["dim_locations"] and not second["dim_practitioner_assignments"]
    after = patients.folders()
    touched = {part for part in after if after[part] != before.get(part)}
    assert len(touched) <= len(members) + 1 and touched < after.keys()
    rows = {r["patient_id"]: r for r in patients.read().collect()}
    assert rows[person]["full_name"] == "Renamed" and rows[members[0]]["household_id"] != home
    assert all(rows[p]["location_id"] == place for p in members[1:] if rows[p]["household_id"] == home)

    _refresh_people(spark, landed, f"{tmp_path}/full")
    for name in PARTED:
        found, wanted = (sorted(map(str, _table(spark, place, name).read().drop("stored_part").collect())) for place in (root, f"{tmp_path}/full"))
        assert found == wanted, name

"""Encounter counts, patient history, call lists and monthly submissions."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from healthloom.operators import clients
from healthloom.plans import jobs
from healthloom.sources import raw
from tests.conftest import current, envelope


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_patient_versions_join_without_gap(spark):
    day = [dt.datetime(2025, 1, d) for d in (1, 5, 5, 9)]
    patients = [{"id": "p", "gender": g, "birthDate": "2020-01-01"} for g in ("male", "female", "female", "F")]
    rows = envelope(spark, patients, extracted=day, raw_ids=["a", "b", "b", "c"])
    found = clients.patient_history(raw.parse(raw.with_header(rows), "patient")).orderBy("version_number").collect()
    assert [(r.version_number, r.gender, r.valid_from, r.valid_to, r.is_current) for r in found] == [
        (1, "male", day[0], day[1], False), (2, "female", day[1], day[3], False), (3, "F", day[3], None, True)]


def test_current_versions_are_the_current_patients(spark, folder):
    history = jobs.patient_dimension_history(spark, folder).where("is_current")
    now = raw.current_resources(raw.read_raw(spark, folder, "patient")).select("resource_id", "extracted_at")
    assert sorted(history.select("patient_id", "valid_from").collect()) == sorted(now.collect())

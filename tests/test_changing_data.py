"""Jobs over tables that grow, trees that are deep, and drivers in other time zones."""

import datetime as dt
import json

from tests.conftest import envelope

from healthloom.functions.fhir import utc_time
from healthloom.operators.clients import caregiver_contacts
from healthloom.operators.immunization import flatten_items
from healthloom.plans import jobs
from healthloom.sources import raw


def _flag(i):
    return {"resourceType": "Flag", "id": f"flag-{i}", "status": "active", "meta": {"versionId": "1"}}


def test_rows_that_arrive_between_two_calls_are_seen(spark, tmp_path):
    table = str(tmp_path / "raw_flag.parquet")
    envelope(spark, [_flag(i) for i in range(3)]).write.parquet(table)
    assert jobs.fact_flags(spark, str(tmp_path)).count() == 3
    envelope(spark, [_flag(i) for i in range(3, 5)], raw_ids=["later-1", "later-2"]).write.mode("append").parquet(table)
    assert jobs.fact_flags(spark, str(tmp_path)).count() == 5


def test_times_without_a_zone_are_utc_wherever_the_driver_runs(spark, monkeypatch):
    import time

    monkeypatch.setenv("TZ", "Africa/Kampala")
    time.tzset()
    try:
        found = spark.range(1).select(utc_time(dt.datetime(2025, 12, 15)).cast("string")).first()[0]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert found == "2025-12-15 00:00:00"


def test_forms_are_flattened_below_a_hundred_levels(spark):
    item = {"linkId": "level-0"}
    for level in range(1, 130):
        item = {"linkId": f"level-{level}", "item": [item]}
    form = {"resourceType": "QuestionnaireResponse", "id": "deep", "item": [item]}
    rows = flatten_items(spark, raw.parse(raw.current_resources(envelope(spark, [form])), "questionnaire_response"))
    assert rows.count() == 130


def test_caregivers_have_their_first_phone_that_is_not_blank(spark):
    # Names and phones are made up for the test.
    people = [{"resourceType": "RelatedPerson", "id": "r1", "patient": {"reference": "Patient/p1"},
               "name": [{"given": ["Ada"], "family": "Okello"}], "telecom": [{"system": "phone", "value": " "}, {"system": "phone", "value": "0700"}]},
              {"resourceType": "RelatedPerson", "id": "r2"}]
    parsed = raw.parse(raw.current_resources(envelope(spark, [json.dumps(p) for p in people])), "related_person")
    found = caregiver_contacts(parsed).collect()
    assert [(r.patient_id, r.caregiver_name, r.caregiver_phone) for r in found] == [("p1", "Ada Okello", "0700")]

"""Current-version selection over append-only raw history."""

from __future__ import annotations

import datetime as dt

from healthloom.sources import raw
from tests.conftest import envelope


def test_latest_version_wins_and_ids_are_required(spark):
    t0, t1 = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    rows = [
        {"resourceType": "Patient", "id": "p1", "meta": {"versionId": "1", "lastUpdated": "2025-01-01T00:00:00Z"}},
        {"resourceType": "Patient", "id": "p1", "meta": {"versionId": "2", "lastUpdated": "2025-01-02T00:00:00Z"}},
        {"resourceType": "Patient", "id": "p1", "meta": {"versionId": "3", "lastUpdated": "bad"}},
        {"resourceType": "Patient", "id": ""},
        {"resourceType": "Patient"},
        {"resourceType": "Patient", "id": "p2", "meta": {"versionId": "1"}},
        {"resourceType": "Patient", "id": "p2", "meta": {"versionId": "1"}},
    ]
    env = envelope(spark, rows, extracted=[t0, t1, t1, t1, t1, t0, t0], raw_ids=["a", "b", "c", "d", "e", "f", "f"])
    cur = {r["resource_id"]: r for r in raw.current_resources(env).collect()}
    assert set(cur) == {"p1", "p2"}
    # Same extraction time: the valid lastUpdated beats an invalid (NULL) one.
    assert cur["p1"]["version_id"] == "2"
    assert cur["p1"]["last_updated"] == dt.datetime(2025, 1, 2)


def test_incremental_rows_keep_exactly_one_day_of_overlap(spark):
    w = dt.datetime(2025, 12, 15)
    rows = [{"resourceType": "Observation", "id": str(i)} for i in range(3)]
    env = envelope(spark, rows, extracted=[w - dt.timedelta(days=1), w - dt.timedelta(days=1, microseconds=1),
                                           w + dt.timedelta(hours=1)])
    kept = {r["id"] for r in raw.incremental_rows(env, w).collect()}
    assert kept == {"0", "2"}
    assert raw.incremental_rows(env, None).count() == 3


def test_resources_are_parsed_once(spark, data_root):
    patients = raw.with_header(raw.read_raw(spark, f"{data_root}/sf0.001", "patient"), "patient")
    assert patients._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1

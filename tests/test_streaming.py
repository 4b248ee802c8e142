"""Streamed loads end equal to the batch load, whatever the arrival order of versions."""

from __future__ import annotations

import datetime as dt
import os

from healthloom.operators.facts import fact_observation_components, fact_observations
from healthloom.sources import raw
from healthloom.streaming.loads import StagedUpsert, raw_stream, run_stream
from tests.conftest import envelope


def _obs(i, version, status, components):
    return {"resourceType": "Observation", "id": i, "status": status,
            "meta": {"versionId": version, "lastUpdated": f"2025-01-0{version}T00:00:00Z"},
            "subject": {"reference": "Patient/p1"}, "code": {"coding": [{"code": "x"}]},
            "component": [{"code": {"coding": [{"code": f"c{n}"}]}, "valueString": str(n)} for n in range(components)]}


def test_late_older_version_never_overwrites_and_restart_changes_nothing(spark, tmp_path):
    data = str(tmp_path / "landing")
    table = os.path.join(data, "raw_observation.parquet")
    newer = envelope(spark, [_obs("o1", "2", "final", 0), _obs("o2", "1", "preliminary", 2)],
                     extracted=dt.datetime(2025, 1, 2), raw_ids=["r2", "r3"])
    older = envelope(spark, [_obs("o1", "1", "preliminary", 3)], extracted=dt.datetime(2025, 1, 1), raw_ids=["r1"])
    newer.coalesce(1).write.mode("append").parquet(table)
    older.coalesce(1).write.mode("append").parquet(table)

    root = str(tmp_path / "warehouse")
    handler = StagedUpsert(spark, root, "observation")
    run_stream(raw_stream(spark, data, "observation", max_files_per_trigger=1), handler, f"{root}/_checkpoint")
    streamed = {r["observation_id"]: r["status"] for r in handler.result().collect()}
    assert streamed == {"o1": "final", "o2": "preliminary"}
    comps = sorted((r["observation_id"], r["component_index"]) for r in handler.children["fact_observation_components"].read().collect())
    assert comps == [("o2", 1), ("o2", 2)]

    # The batch load over all rows gives the same facts.
    current = raw.parse(raw.current_resources(raw.read_raw(spark, data, "observation")), "observation")
    batch = fact_observations(current)
    assert sorted(tuple(r) for r in batch.collect()) == sorted(tuple(r) for r in handler.result().collect())
    assert fact_observation_components(current).count() == 2

    # A restart from the checkpoint with no new files leaves the tables as they are.
    versions = len(handler.rows.versions())
    run_stream(raw_stream(spark, data, "observation", max_files_per_trigger=1), handler, f"{root}/_checkpoint")
    assert len(handler.rows.versions()) == versions
    assert handler.result().count() == 2


def test_incremental_batches_end_equal_to_full_load(spark, data_root, tmp_path):
    from pyspark.sql import functions as F

    from healthloom.operators import immunization as imm
    from healthloom.plans import jobs
    from healthloom.streaming.loads import DoseUpsert

    folder = os.path.join(data_root, "sf0.001")
    cut = dt.datetime(2024, 9, 1)
    observations = raw.read_raw(spark, folder, "observation")
    handler = StagedUpsert(spark, str(tmp_path / "obs"), "observation")
    # Later rows first, earlier rows second: arrival order must not matter.
    handler(observations.where(F.col("_airbyte_extracted_at") >= cut), 0)
    handler(observations.where(F.col("_airbyte_extracted_at") < cut), 1)
    full = jobs.program_facts_incremental_load(spark, folder)
    assert sorted(map(tuple, handler.result().collect()), key=repr) == sorted(map(tuple, full.collect()), key=repr)
    components = jobs.fact_observation_components(spark, folder)
    assert sorted(map(tuple, handler.children["fact_observation_components"].read().collect()), key=repr) == \
        sorted(map(tuple, components.collect()), key=repr)
    # A rerun of a batch changes nothing.
    handler(observations.where(F.col("_airbyte_extracted_at") < cut), 2)
    assert sorted(map(tuple, handler.result().collect()), key=repr) == sorted(map(tuple, full.collect()), key=repr)

    forms = raw.read_raw(spark, folder, "questionnaire_response")
    from healthloom.operators.clients import stg_patients

    births = stg_patients(raw.parse(raw.current_resources(raw.read_raw(spark, folder, "patient")), "patient")).select(
        "patient_id", "birth_date")
    doses = DoseUpsert(spark, str(tmp_path / "doses"), births)
    doses(forms.where(F.col("_airbyte_extracted_at") < cut), 0)
    doses(forms.where(F.col("_airbyte_extracted_at") >= cut), 1)
    expected = jobs.immunization_facts_refresh(spark, folder).select(*imm.DOSE_COLUMNS)
    assert sorted(map(tuple, doses.result().collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)

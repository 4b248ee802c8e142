"""Streaming jobs: observation facts and immunization doses kept current from arriving raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from healthloom.plans.jobs import _w
from healthloom.runtime import kept_dir
from healthloom.streaming.loads import DoseUpsert, StagedUpsert, raw_stream, run_stream


def stream_observation_upsert(spark: SparkSession, data_dir: str, table_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Observation facts and components after streaming all available raw observations."""
    _w(spark, data_dir)
    root = table_dir or kept_dir(spark, "stream_observations", data_dir)
    handler = StagedUpsert(spark, root, "observation")
    run_stream(raw_stream(spark, data_dir, "observation", max_files_per_trigger), handler, f"{root}/_checkpoint")
    return handler.result()


def stream_immunization_doses(spark: SparkSession, data_dir: str, table_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Immunization dose facts after streaming all available forms."""
    w = _w(spark, data_dir)
    root = table_dir or kept_dir(spark, "stream_doses", data_dir)
    handler = DoseUpsert(spark, root, w.stg_patients.select("patient_id", "birth_date"), w.forms)
    run_stream(raw_stream(spark, data_dir, "questionnaire_response", max_files_per_trigger), handler,
               f"{root}/_checkpoint")
    return handler.result()

"""Incremental fact loads re-aimed at streams.

Raw rows are read with Structured Streaming and every micro-batch is merged
into stored fact tables by ``foreachBatch``.  A resource's stored row keeps
its version keys (extraction time, last update, extraction record id), so a
batch replaces a stored row only with a newer version: an older version that
arrives late never overwrites newer data, and nothing is dropped for being
late.  The merge of a batch is deterministic, so when Spark replays the last
batch after a restart (from the checkpoint) the result is the same and no
row is doubled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from healthloom.operators import storage
from healthloom.operators.clients import bridge_household_members, stg_households, stg_patients
from healthloom.operators.facts import fact_conditions, fact_flags, fact_observation_components, fact_observations
from healthloom.runtime import table_path
from healthloom.sources import raw, schemas

@dataclass(frozen=True)
class Staged:
    """How current resources of one type become a table with one row each, and further ones with any number of rows."""

    table: str
    build: Callable[[DataFrame], DataFrame]
    key: str
    children: dict[str, Callable[[DataFrame], DataFrame]] = field(default_factory=dict)


STAGED = {
    "observation": Staged("fact_observations", fact_observations, "observation_id",
                          {"fact_observation_components": fact_observation_components}),
    "condition": Staged("fact_conditions", fact_conditions, "condition_id"),
    "flag": Staged("fact_flags", fact_flags, "flag_id"),
    "patient": Staged("stg_patients", stg_patients, "patient_id"),
    "group": Staged("stg_households", stg_households, "household_id", {"bridge_household_members": bridge_household_members}),
}
#: Parts of a stored table.  Choose more for large tables, before their first load: a batch rewrites whole buckets.
BUCKETS = 8


def _version() -> Column:
    """What orders the versions of a resource."""
    return F.struct("extracted_at", "last_updated", "raw_id", "version_id").alias("_version")


def _newest(stored: DataFrame | None, incoming: DataFrame, key: str) -> DataFrame:
    """One row per ``key``: the greatest ``_version``; of equal ones, the one that has just been read."""
    rows = incoming.withColumn("_read", F.lit(True))
    if stored is not None:
        rows = rows.unionByName(stored.withColumn("_read", F.lit(False)))
    best = rows.groupBy(key).agg(F.max_by(F.struct(*incoming.columns), F.struct("_version", "_read")).alias("_row"))
    return best.select("_row.*")


def raw_stream(spark: SparkSession, data_dir: str, resource_type: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed rows of one raw table as a file stream (files are picked up as they arrive).

    A table landed as a folder of files is streamed file by file; a table
    landed as a single file is one batch.
    """
    path = table_path(data_dir, f"raw_{resource_type}")
    reader = spark.readStream.schema(schemas.RAW_ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"raw_{resource_type}.parquet").parquet(data_dir)


class StagedUpsert:
    """Merges batches of raw rows of one resource type into its tables, kept in hash buckets of the key.

    A batch rewrites only the buckets that its resources fall into.
    """

    def __init__(self, spark: SparkSession, root: str, resource_type: str, buckets: int = BUCKETS, staged: Staged | None = None):
        self.spark = spark
        self.resource_type = resource_type
        self.staged = staged or STAGED[resource_type]
        self.key = self.staged.key
        self.all_parts = [str(b) for b in range(buckets)]
        bucket = storage.key_bucket(self.key, buckets)
        self.rows = storage.PartedTable(spark, f"{root}/{self.staged.table}", bucket)
        self.children = {name: storage.PartedTable(spark, f"{root}/{name}", bucket) for name in self.staged.children}

    def __call__(self, batch: DataFrame, batch_id: int = 0, anew: bool = False) -> None:
        """Merge a batch, or with ``anew`` let it replace all that is stored."""
        current = raw.parse(raw.current_resources(batch), self.resource_type).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            versions = current.select(F.col("resource_id").alias(self.key), _version())
            parts = self.all_parts if anew else self.rows.parts_of(versions)
            incoming = self.staged.build(current).join(versions, self.key)
            self.rows.replace(_newest(None if anew else self.rows.read(parts), incoming, self.key), parts)
            if self.children:
                # Resources whose stored row now comes from this batch get their other rows replaced.
                changed = None if anew else self.rows.read(parts).join(versions, [self.key, "_version"], "left_semi").select(self.key)
                for name, build in self.staged.children.items():
                    fresh = build(current) if anew else build(current).join(changed, self.key, "left_semi")
                    self.children[name].replace_rows(fresh, changed, self.key, self.all_parts)
        finally:
            current.unpersist()

    def result(self) -> DataFrame:
        return self.rows.read().drop("_version")


def run_stream(stream: DataFrame, handler, checkpoint: str, trigger_available_now: bool = True) -> None:
    """Process everything available now (or keep running) with a checkpointed ``foreachBatch``."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_available_now else writer
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


class DoseUpsert:
    """Merges micro-batches of forms into the dose facts, replacing all doses of a changed form."""

    def __init__(self, spark: SparkSession, root: str, patients: DataFrame, form_settings=None, buckets: int = BUCKETS):
        from healthloom import settings

        self.spark = spark
        key = "questionnaire_response_id"
        self.all_parts = [str(b) for b in range(buckets)]
        self.forms = storage.PartedTable(spark, f"{root}/form_versions", storage.key_bucket(key, buckets))
        self.doses = storage.PartedTable(spark, f"{root}/fact_immunizations", storage.key_bucket(key, buckets))
        self.patients = patients
        self.form_settings = form_settings or settings.DEFAULT_FORMS

    def __call__(self, batch: DataFrame, batch_id: int = 0, anew: bool = False) -> None:
        """Merge a batch, or with ``anew`` let it replace all that is stored."""
        from healthloom.operators import immunization as imm

        key = "questionnaire_response_id"
        current = imm.dose_forms(batch, self.form_settings).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            incoming = current.select(F.col("resource_id").alias(key), _version())
            parts = self.all_parts if anew else self.forms.parts_of(incoming)
            self.forms.replace(_newest(None if anew else self.forms.read(parts), incoming, key), parts)
            changed = self.forms.read(parts).join(incoming, [key, "_version"], "left_semi").select(key)
            forms = current.where("relevant").join(changed.withColumnRenamed(key, "resource_id"), "resource_id", "left_semi")
            facts = imm.fact_immunizations(imm.doses_of(forms), self.patients).select(*imm.DOSE_COLUMNS)
            stored = None if anew else self.doses.read(parts)
            self.doses.replace(storage.replace_children(stored, changed, facts, key), parts)
        finally:
            current.unpersist()

    def result(self) -> DataFrame:
        """The doses; ages follow the birth dates that patients have now."""
        from healthloom.operators import immunization as imm

        stored = self.doses.read()
        if stored is None:
            return self.spark.createDataFrame([], imm.DOSE_SCHEMA)
        births = self.patients.select("patient_id", F.col("birth_date").alias("_birth"))
        age = F.datediff("administered_date", "_birth").cast("int")
        return stored.join(births, "patient_id", "left").withColumn("age_days_at_dose", age).select(*imm.DOSE_COLUMNS)

"""Table maintenance on Parquet: versioned tables, upserts, child replacement, period overwrite.

Plain Parquet has no ``MERGE``.  A snapshot (``VersionedTable``) is written
whole into a folder of its own; a table that grows (``PartedTable``) is kept
in parts, and a write stores only the parts that it changes.  Either way a
write becomes visible at once: readers take the newest committed version (one
with a ``_SUCCESS`` marker) and never see a half-written table.  Old versions
are left in place for readers still using them.  A single writer per table is
assumed.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_VERSION_PREFIX = "v-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def _committed_versions(spark: SparkSession, table_dir: str) -> list[str]:
    fs, hpath, jvm = _fs(spark, table_dir)
    if not fs.exists(hpath):
        return []
    names = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_VERSION_PREFIX):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                names.append(name)
    return sorted(names)


class VersionedTable:
    """A Parquet table whose every write is a new, atomically visible version."""

    def __init__(self, spark: SparkSession, path: str, partition_by: tuple = ()):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = tuple(partition_by)

    def versions(self) -> list[str]:
        return _committed_versions(self.spark, self.path)

    def exists(self) -> bool:
        return bool(self.versions())

    def current_path(self) -> str | None:
        versions = self.versions()
        return f"{self.path}/{versions[-1]}" if versions else None

    def read(self) -> DataFrame | None:
        """The newest committed version, or None for a table never written."""
        current = self.current_path()
        return self.spark.read.parquet(current) if current else None

    def commit(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version and return it read back from storage."""
        versions = self.versions()
        number = int(versions[-1].split("-")[1]) + 1 if versions else 1
        target = f"{self.path}/{_VERSION_PREFIX}{number:08d}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(target)
        return self.spark.read.parquet(target)


class PartedTable:
    """A Parquet table in parts, of which a write replaces only those that it names.

    A part is a hash bucket of a key or a period: the text value of ``part``
    over the rows.  A write stores its parts in a new folder; then a small
    versioned table, which names the folder of every part, is committed.
    """

    def __init__(self, spark: SparkSession, path: str, part: Column):
        self.spark = spark
        self.path = path.rstrip("/")
        self.part = F.coalesce(part.cast("string"), F.lit("none"))
        self.index = VersionedTable(spark, f"{self.path}/parts")
        self._written: set[str] = set()

    def versions(self) -> list[str]:
        return self.index.versions()

    def folders(self) -> dict[str, str]:
        """The folder of every part; part '' is an empty file that holds the schema."""
        stored = self.index.read()
        return {} if stored is None else {r["part"]: r["folder"] for r in stored.collect()}

    def parts_of(self, rows: DataFrame) -> list[str]:
        """The parts that rows belong to."""
        return [r[0] for r in rows.select(self.part).distinct().collect()]

    def parts_before(self, day) -> list[str]:
        """For a table in periods: those that start before a date."""
        return [part for part in self.folders() if part and part < str(day)]

    def read(self, parts=None, folders: dict[str, str] | None = None) -> DataFrame | None:
        """The table, or the named parts of it, now or as of earlier ``folders``; None for a table never written."""
        folders = self.folders() if folders is None else folders
        wanted = [f"{self.path}/{folder}" for part, folder in folders.items() if parts is None or part in ("", *parts)]
        return self.spark.read.parquet(*wanted) if folders else None

    def changes_since(self, folders: dict[str, str], key: str, version: str = "_version") -> DataFrame:
        """Keys of rows that came, went or have another version since the table had these ``folders``."""
        now = self.folders()
        parts = {part for part in now.keys() | folders.keys() if now.get(part) != folders.get(part)}
        states = [state.select(key, version) for state in (self.read(parts), self.read(parts, folders)) if state is not None]
        return reduce(DataFrame.unionByName, states).groupBy(key, version).count().where("count = 1").select(key).distinct()

    def replace_rows(self, rows: DataFrame, keys: DataFrame | None, key: str, all_parts: list[str]) -> DataFrame:
        """Put ``rows`` in place of those of the listed keys (None: of all); only their parts are written."""
        parts = all_parts if keys is None else self.parts_of(keys)
        return self.replace(rows if keys is None else replace_children(self.read(parts), keys, rows, key), parts)

    def replace(self, rows: DataFrame, parts) -> DataFrame:
        """Make ``rows``, which all belong to ``parts``, their content; the other parts stay as stored."""
        folders = self.folders()
        if not folders:
            folders[""] = f"schema-{uuid.uuid4().hex}"
            rows.limit(0).write.parquet(f"{self.path}/{folders['']}")
        name = f"write-{uuid.uuid4().hex}"
        (rows.withColumn("stored_part", self.part).hint("rebalance", "stored_part")
         .write.partitionBy("stored_part").parquet(f"{self.path}/{name}"))
        kept = {part: folder for part, folder in folders.items() if part not in parts}
        fs, target, _ = _fs(self.spark, f"{self.path}/{name}")
        for status in fs.listStatus(target):
            folder = status.getPath().getName()
            if status.isDirectory() and "=" in folder:
                kept[folder.split("=", 1)[1]] = f"{name}/{folder}"
                self._written.add(f"{name}/{folder}")
        self.index.commit(self.spark.createDataFrame(list(kept.items()), "part string, folder string").coalesce(1))
        return self.read()

    def drop_parts(self, parts) -> DataFrame:
        """Remove parts from the table, and from storage those files that this object wrote and no part uses."""
        kept = {part: folder for part, folder in self.folders().items() if part not in parts}
        self.index.commit(self.spark.createDataFrame(list(kept.items()), "part string, folder string").coalesce(1))
        for folder in self._written - set(kept.values()):
            fs, target, _ = _fs(self.spark, f"{self.path}/{folder}")
            fs.delete(target, True)
        self._written &= set(kept.values())
        return self.read()


def key_bucket(key: str, buckets: int) -> Column:
    """The hash bucket of a key, as the part of a table."""
    return F.pmod(F.xxhash64(key), F.lit(buckets))


def keyed_upsert(target: DataFrame | None, changes: DataFrame, keys, preserve=(), order: Column | None = None) -> DataFrame:
    """Insert new keys and replace existing ones; keys missing from ``changes`` stay.

    ``changes`` is first reduced to one row per key (the greatest ``order``,
    with partial aggregation); ``preserve`` columns, and those that ``changes``
    lacks, keep the stored value of existing keys.  Keys are compared null-safely.
    """
    keys = list(keys)
    if order is not None:
        best = changes.groupBy(*keys).agg(F.max_by(F.struct(*changes.columns), order).alias("_row"))
        changes = best.select("_row.*")
    if target is None:
        return changes
    incoming = changes.select(*[F.col(k).alias(f"_k_{k}") for k in keys]).distinct().withColumn("_hit", F.lit(True))
    cond = reduce(lambda a, b: a & b, [target[k].eqNullSafe(incoming[f"_k_{k}"]) for k in keys])
    kept = target.join(incoming, cond, "left").where(F.col("_hit").isNull()).select(*target.columns)
    preserve = [c for c in target.columns if c in preserve or c not in changes.columns]
    if preserve:
        stored = target.select(*[F.col(k).alias(f"_t_{k}") for k in keys], *[F.col(c).alias(f"_t_{c}") for c in preserve])
        cond = reduce(lambda a, b: a & b, [changes[k].eqNullSafe(stored[f"_t_{k}"]) for k in keys])
        changes = changes.join(stored, cond, "left").select(
            *[c for c in changes.columns if c not in preserve], *[F.col(f"_t_{c}").alias(c) for c in preserve])
    return kept.unionByName(changes, allowMissingColumns=True)


def current_dimension_rows(dim: DataFrame, keys, order: Column, current_flag: str | None = None) -> DataFrame:
    """One current row per key of a versioned or duplicated dimension.

    Rows whose text ``current_flag`` is false-like are dropped first; among the
    rest the greatest ``order`` wins (partial-aggregated, skew-safe).
    """
    rows = dim
    if current_flag:
        flag = F.lower(F.trim(F.col(current_flag)))
        rows = rows.where(flag.isNull() | ~flag.isin("false", "f", "no", "n", "0"))
    best = rows.groupBy(*keys).agg(F.max_by(F.struct(*dim.columns), order).alias("_row"))
    return best.select("_row.*")


def replace_children(target: DataFrame | None, parent_ids: DataFrame, rows: DataFrame, parent_key: str) -> DataFrame:
    """Replace all child rows of the listed parents, including parents that now have none."""
    if target is None:
        return rows
    kept = target.join(parent_ids.select(parent_key).distinct(), parent_key, "left_anti")
    return kept.unionByName(rows)


def overwrite_periods(target: DataFrame | None, rows: DataFrame, period_col: str, periods) -> DataFrame:
    """The table with exactly the listed periods rebuilt from ``rows`` (empty periods become empty)."""
    listed = F.col(period_col).isin([F.lit(p).cast("date") for p in periods])
    fresh = rows.where(listed)
    if target is None:
        return fresh
    return target.where(~listed | F.col(period_col).isNull()).unionByName(fresh)


def quarter_start(day) -> "object":
    """First day of the calendar quarter containing ``day`` (a ``datetime.date``)."""
    import datetime as dt

    return dt.date(day.year, 3 * ((day.month - 1) // 3) + 1, 1)


class WatermarkStore:
    """Per-source extraction watermarks, loaded files and run outcomes, kept as versioned tables.

    Both move only when ``advance`` is called after the data of a load has been
    written; a failure is recorded without moving them.
    """

    SCHEMA = "source string, watermark timestamp, status string, error string, recorded_at timestamp"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.table = VersionedTable(spark, path)

    def frame(self) -> DataFrame:
        stored = self.table.read()
        if stored is None:
            return self.spark.createDataFrame([], self.SCHEMA)
        return stored

    def watermark_column(self, source: str) -> DataFrame:
        """One-row frame with the stored watermark of ``source`` (no row when none is stored)."""
        return self.frame().where((F.col("source") == source) & F.col("watermark").isNotNull()).select("watermark")

    def files(self, source: str) -> VersionedTable:
        """The files of ``source`` that have been loaded: path, modification time and length."""
        return VersionedTable(self.spark, f"{self.path}/files/{source}")

    def _record(self, source: str, watermark: DataFrame, status: str, error: str | None) -> DataFrame:
        now = F.current_timestamp()
        current = self.frame()
        row = watermark.select(
            F.lit(source).alias("source"), F.col("watermark").cast("timestamp").alias("watermark"),
            F.lit(status).alias("status"), F.lit(error).cast("string").alias("error"), now.alias("recorded_at"),
        )
        return self.table.commit(current.where(F.col("source") != source).unionByName(row))

    def rewind(self, source: str, watermark: DataFrame) -> DataFrame:
        """Set the watermark of ``source`` to another time, earlier or later."""
        return self._record(source, watermark, "rewound", None)

    def advance(self, source: str, new_watermark: DataFrame, files: DataFrame | None = None) -> DataFrame:
        """Store the largest extraction time read (``new_watermark`` has one column ``watermark``), and the files loaded.

        Without new rows, or when only late ones came, the stored watermark is kept.
        """
        previous = self.watermark_column(source).select(F.col("watermark").alias("w"))
        combined = new_watermark.select(F.col("watermark").alias("w")).unionByName(previous)
        best = combined.agg(F.max("w").alias("watermark"))
        if files is not None:
            self.files(source).commit(files.coalesce(1))
        return self._record(source, best, "success", None)

    def record_failure(self, source: str, error: str) -> DataFrame:
        kept = self.watermark_column(source).agg(F.max("watermark").alias("watermark"))
        return self._record(source, kept, "failed", error)

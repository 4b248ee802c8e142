"""Session settings and warehouse locations.

The transforms depend on two session properties: timestamps without an
offset are read as UTC and dates of timestamps are UTC dates, so the session
time zone is pinned to UTC; and jobs that write tables need a shared folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "healthloom.warehouse.dir"

_SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Forms and locations are walked level by level until one is empty, however many rows or levels there are.
    "spark.sql.cteRecursionRowLimit": "-1",
    "spark.sql.cteRecursionLevelLimit": "-1",
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the settings the transforms rely on (UTC, AQE with skew splitting)."""
    for key, value in _SESSION_DEFAULTS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app_name: str = "healthloom", shuffle_partitions: int = 8,
                  extra: dict | None = None, driver_memory: str = "8g") -> SparkSession:
    """A session for local runs and tests; clusters pass their own configuration."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", driver_memory)
    )
    for key, value in {**_SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return prepare_session(spark)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster.

    On a cluster ``spark.checkpoint.dir`` must be set.  In local mode a
    missing setting is filled with a fresh folder, as tests do.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="healthloom-ckpt-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def shared_path(spark: SparkSession, name: str) -> str:
    """A new path in the folder that the driver and all executors share."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Have the application delete a folder that it has just made when it ends."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(target)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a frame once as Parquet and return the stored table.

    The plan behind it runs once, later stages read only the columns they
    need, and a lost executor costs a reread instead of a recomputation.  The
    files go away when the application ends.
    """
    spark = df.sparkSession
    path = shared_path(spark, name)
    df.write.parquet(path)
    remove_at_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder of written warehouse tables.

    ``healthloom.warehouse.dir`` wins; otherwise a folder beside the shared
    checkpoint folder is used.
    """
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured
    root = checkpoint_dir(spark).rstrip("/")
    path = f"{root}/healthloom-warehouse"
    spark.conf.set(WAREHOUSE_CONF, path)
    return path


def kept_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """The folder in which a job keeps its tables about one data folder from run to run."""
    return f"{warehouse_dir(spark).rstrip('/')}/{job}/{hashlib.sha256(data_dir.encode()).hexdigest()[:16]}"


def data_state(spark: SparkSession, data_dir: str) -> tuple:
    """What tells one state of a data folder from another: bytes, files and the latest change of a table."""
    path = spark._jvm.org.apache.hadoop.fs.Path(data_dir)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    whole = files.getContentSummary(path)
    latest = max((entry.getModificationTime() for entry in files.listStatus(path)), default=0)
    return whole.getLength(), whole.getFileCount(), latest


def table_path(data_dir: str, name: str) -> str:
    """Location of a landed table in a data folder."""
    return os.path.join(data_dir, f"{name}.parquet") if not data_dir.endswith(".parquet") else data_dir

"""Session settings and shared-folder helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

SCRATCH_SUBDIR = "domainsift_scratch"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "domainsift") -> SparkSession:
    """A session with the settings the jobs assume: AQE on, UTC, no web UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for materialised tables and checkpoints.

    Uses ``spark.checkpoint.dir`` when the session names one. Otherwise the
    warehouse folder (also cluster-wide) is used and registered as the
    checkpoint folder, so ``DataFrame.checkpoint`` works too.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/" + SCRATCH_SUBDIR
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root, unique to this call."""
    return f"{shared_root(spark).rstrip('/')}/{name}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    Cuts lineage (so a lost executor recomputes from the table, not from the
    raw input) and makes later actions read the stored result instead of
    recomputing it.
    """
    spark = df.sparkSession
    path = new_output_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)

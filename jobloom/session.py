"""Spark session settings the jobs rely on.

All jobs assume a UTC session time zone (stored timestamps are UTC instants)
and ANSI mode, which Spark 4 enables by default.  ``get_session`` is a
convenience for scripts and tests; on a cluster pass your own session.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def get_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "jobloom") -> SparkSession:
    """Build (or reuse) a session with the settings the jobs need."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    builder = (
        builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    apply_required_conf(spark)
    return spark


def apply_required_conf(spark: SparkSession) -> None:
    """Pin the settings every job depends on (time zone first of all)."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Reads ``spark.checkpoint.dir`` from the session.  Only when it is unset
    (local runs and tests) a fresh local folder is made once per
    application and registered with the Spark context.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="jobloom-ckpt-", dir=os.environ.get("TMPDIR")))
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder name under the shared checkpoint folder."""
    return "/".join([checkpoint_dir(spark), *parts, uuid.uuid4().hex])


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared checkpoint folder
    and continue from the written table.

    Used for intermediate results that several later stages read: the work
    runs once (one job, unlike ``checkpoint()`` which computes a plan a
    second time to save it), the lineage is cut so a lost executor does not
    recompute earlier stages, and later scans get column pruning and real
    size statistics for join planning.
    """
    path = scratch_path(df.sparkSession, "stages")
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

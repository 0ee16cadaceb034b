"""Sinks: export files and published table snapshots.

All writers take an output root.  On a cluster the root must be a shared
folder; ``work_root`` derives one from the session's ``spark.checkpoint.dir``
(the folder the cluster names for shared scratch data).
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobloom.session import materialize, scratch_path

TIMESTAMP_ISO = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"
DATE_ISO = "yyyy-MM-dd"
RUN_MARKER = "_RUN_FINISHED"


def work_root(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for one output."""
    return scratch_path(spark, purpose)


def export_folder_name(source: str, exported_at: dt.datetime) -> str:
    """``<source>_<yyyyMMdd_HHmmss>``, the folder of one export."""
    return f"{source}_{exported_at.strftime('%Y%m%d_%H%M%S')}"


def json_ready(df: DataFrame) -> DataFrame:
    """Columns as they appear in exported JSON: decimals as strings with their
    scale, timestamps as ISO 8601 with microseconds and offset, dates as ISO."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.DecimalType):
            c = c.cast("string")
        elif isinstance(field.dataType, T.TimestampType):
            c = F.date_format(c, TIMESTAMP_ISO)
        elif isinstance(field.dataType, T.DateType):
            c = F.date_format(c, DATE_ISO)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def write_json_lines(df: DataFrame, path: str) -> None:
    """UTF-8 JSON lines with every column present (explicit nulls)."""
    json_ready(df).write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header row; values are quoted where needed.  An empty frame
    still gives a file with the header."""
    (df.write.mode("errorifexists").option("header", "true").option("quoteAll", "false")
     .option("escape", '"').option("emptyValue", '""').option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read such a file back: an empty field is NULL, a quoted empty one is an empty string."""
    return (spark.read.schema(schema).option("header", "true").option("escape", '"').option("nullValue", "\u0001")
            .option("multiLine", "true").csv(path))


def publish_tables(tables: dict[str, DataFrame], root: str, run_id: str, finished_at: dt.datetime,
                   spark: SparkSession) -> str:
    """Write every table under ``<root>/<run_id>/`` and then the run marker.

    Tables with a ``source_id`` are partitioned by it.  The marker is written
    last, so a reader that only trusts folders with a marker never sees a
    partial run.
    """
    run_root = f"{root.rstrip('/')}/{run_id}"
    for name, df in tables.items():
        writer = df.write.mode("errorifexists")
        if "source_id" in df.columns:
            writer = writer.partitionBy("source_id")
        writer.parquet(f"{run_root}/{name}")
    marker = spark.createDataFrame([(run_id, finished_at, sorted(tables))],
                                   "run_id string, finished_at timestamp, tables array<string>")
    marker.coalesce(1).write.mode("errorifexists").json(f"{run_root}/{RUN_MARKER}")
    return run_root


def latest_published_run(spark: SparkSession, root: str) -> str | None:
    """The run id of the latest finished publication under ``root``."""
    markers = spark.read.schema("run_id string, finished_at timestamp, tables array<string>").json(
        f"{root.rstrip('/')}/*/{RUN_MARKER}")
    best = markers.orderBy(F.col("finished_at").desc(), F.col("run_id").desc()).select("run_id").limit(1).collect()
    return best[0]["run_id"] if best else None


def read_published(spark: SparkSession, root: str, table: str, run_id: str | None = None) -> DataFrame:
    """A table of the given (default: latest finished) published run."""
    run_id = run_id or latest_published_run(spark, root)
    if run_id is None:
        raise FileNotFoundError(f"no finished run under {root}")
    return spark.read.parquet(f"{root.rstrip('/')}/{run_id}/{table}")


def append_once(rows: DataFrame, path: str, key: list[str]) -> DataFrame:
    """Append the rows whose key the table at ``path`` doesn't hold yet; returns the whole table.

    Appending a batch again, also one that was written in part, adds only what is missing.  One
    writer at a time.
    """
    spark = rows.sparkSession
    new = materialize(rows.dropDuplicates(key))
    try:
        stored = spark.read.schema(new.schema).parquet(path)
        new = new.join(materialize(stored.select(*key)), key, "left_anti").select(*new.columns)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":  # nothing stored yet
            raise
    new.write.mode("append").parquet(path)
    return spark.read.schema(new.schema).parquet(path)

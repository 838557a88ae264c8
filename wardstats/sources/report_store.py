"""Report sink: writes a run's tables so that readers only ever see complete runs.

Layout under a target folder::

    target/runs/<run_id>/<table>/...        one Parquet table per report table
    target/_commits/                        one row per finished run

Each run writes into its own new ``runs/<run_id>`` folder and appends its
commit row only after every table is written. Readers resolve the latest
committed run, so a rerun replaces the earlier output as far as any reader
can tell, and a run stopped part way is never visible, nor mixed with an
earlier one. Nothing is deleted: earlier runs stay in place for audit until
a retention job of the user's choice removes them.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("tables", T.ArrayType(T.StringType())),
        T.StructField("committed_at", T.TimestampNTZType()),
    ]
)


def _base(target: str) -> str:
    return str(target).rstrip("/")


def new_run_id() -> str:
    """A run id that sorts by start time (UTC, microseconds) and never collides."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{now}-{uuid.uuid4().hex[:12]}"


def table_path(target: str, run_id: str, name: str) -> str:
    return f"{_base(target)}/runs/{run_id}/{name}"


def write_tables(tables: dict[str, DataFrame], target: str, run_id: str, partition_by: dict[str, str] | None = None) -> None:
    """Write tables of a run that is not committed yet, so that no reader sees them.

    ``partition_by`` maps a table name to a column whose values each get a
    folder of their own (``<column>=<value>``); those tables are first
    clustered on that column so each folder is written by one task.
    """
    partition_by = partition_by or {}
    for name, df in tables.items():
        column = partition_by.get(name)
        if column:
            df.repartition(column).write.mode("errorifexists").partitionBy(column).parquet(
                table_path(target, run_id, name)
            )
        else:
            df.write.mode("errorifexists").parquet(table_path(target, run_id, name))


def commit(spark: SparkSession, tables: Iterable[str], target: str, run_id: str) -> None:
    """Make a run visible to readers, with the tables named."""
    committed_at = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    row = spark.createDataFrame([(run_id, list(tables), committed_at)], COMMIT_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(f"{_base(target)}/_commits")


def write_run(
    spark: SparkSession, tables: dict[str, DataFrame], target: str, partition_by: dict[str, str] | None = None
) -> str:
    """Write every table of one run, then commit the run; returns its id."""
    run_id = new_run_id()
    write_tables(tables, target, run_id, partition_by)
    commit(spark, tables, target, run_id)
    return run_id


def latest_run(spark: SparkSession, target: str, table: str | None = None, before: str | None = None) -> str | None:
    """Id of the latest committed run under ``target``, or ``None`` if there is none.

    With ``table``, of those that wrote it; with ``before``, of those whose id sorts before it.
    """
    try:
        commits = spark.read.schema(COMMIT_SCHEMA).parquet(f"{_base(target)}/_commits")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    if table is not None:
        commits = commits.where(F.array_contains("tables", table))
    if before is not None:
        commits = commits.where(F.col("run_id") < before)
    row = commits.agg(F.max("run_id").alias("run_id")).first()
    return row["run_id"] if row else None


def read_table(
    spark: SparkSession, target: str, name: str, schema: T.StructType, run_id: str | None = None
) -> DataFrame:
    """One report table of a run (by default the latest committed one that wrote it), typed by ``schema``.

    Passing the schema keeps folder-encoded values as text: a unit ``0200``
    read back from its folder name stays ``'0200'``.
    """
    run_id = run_id or latest_run(spark, target, name)
    if run_id is None:
        raise FileNotFoundError(f"no committed run with table {name!r} under {target!r}")
    path = table_path(target, run_id, name)
    return spark.read.schema(schema).option("basePath", path).parquet(path).select(*schema.fieldNames())

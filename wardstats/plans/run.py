"""The whole report run: measure every unit once, then write all report tables.

The expensive part of a run is the scan, cohort join and code join over
the raw extracts. ``materialize`` runs it once: the cohort and the per-stay
codes are persisted while the small per-unit and per-code aggregates are
computed, and those aggregates are checkpointed to the session's shared
checkpoint folder (reliable, so a lost executor costs a recomputation of
its tasks, not of the run). Every written table then derives from those
small tables.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardstats.operators import code_repair
from wardstats.plans import report
from wardstats.plans.measures import UnitMeasures
from wardstats.session import checkpoint_root, scratch_folder
from wardstats.sources import extracts, report_store

SUMMARY_SCHEMA = report.SUMMARY_SCHEMA
DETAIL_SCHEMA = report.DETAIL_SCHEMA

OVERVIEW_SCHEMA = T.StructType(
    [
        T.StructField("label", T.StringType()),
        T.StructField("period", T.StringType()),
        T.StructField("first_start", T.TimestampNTZType()),
        T.StructField("last_end", T.TimestampNTZType()),
        T.StructField("n_units", T.LongType()),
        T.StructField("n_stays", T.LongType()),
        T.StructField("n_stays_k", T.DoubleType()),
        T.StructField("n_sessions", T.LongType()),
        T.StructField("n_sessions_k", T.DoubleType()),
        T.StructField("session_pct", T.DoubleType()),
        T.StructField("n_negligible", T.LongType()),
    ]
)


def materialize(m: UnitMeasures) -> UnitMeasures:
    """Compute the run's shared aggregates once and pin them (see module docstring).

    Three small tables are checkpointed: every unit's measures (one row per
    unit, stay and code measures together), the per-code counts behind the
    ranked lists, and the ranked pairs. The summary, its views and the
    overview then read the first one as stored, without joining again.
    """
    checkpoint_root(m.extracts.stays.sparkSession)
    cohort = m.cohort.persist(StorageLevel.MEMORY_AND_DISK)
    stay_codes = m.stay_codes.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        m.counts = m.counts.checkpoint(eager=True)
        m.all_measures = m.all_measures.checkpoint(eager=True)
        m.ranked_pairs = m.ranked_pairs.checkpoint(eager=True)
    finally:
        stay_codes.unpersist()
        cohort.unpersist()
    # Every stay measure is a column of the stored per-unit table.
    m.stay_stats = m.all_measures
    return m


def summary_tables(m: UnitMeasures) -> dict[str, DataFrame]:
    """The overview, the unit summary and its five views."""
    summary = report.unit_summary(m)
    tables = {"overview": report.overview(m), "unit_summary": summary}
    tables.update({name: report.view(summary, name) for name in report.VIEW_COLUMNS})
    return tables


def write_summary(m: UnitMeasures, target: str) -> DataFrame:
    """Write the overview, the summary and its five views; return the summary as read back."""
    spark = m.extracts.stays.sparkSession
    run_id = report_store.write_run(spark, summary_tables(materialize(m)), target)
    return report_store.read_table(spark, target, "unit_summary", SUMMARY_SCHEMA, run_id)


def write_unit_reports(m: UnitMeasures, target: str) -> DataFrame:
    """Write each unit's detail row in a folder of its own; return the rows as read back."""
    spark = m.extracts.stays.sparkSession
    run_id = report_store.write_run(
        spark, {"unit_detail": report.unit_detail(materialize(m))}, target, partition_by={"unit_detail": "unit"}
    )
    return report_store.read_table(spark, target, "unit_detail", DETAIL_SCHEMA, run_id)


def discharge_report(m: UnitMeasures, target: str) -> DataFrame:
    """Whole run: all summary tables plus one detail folder per unit, committed together.

    Returns the unit summary as read back from the committed run.
    """
    spark = m.extracts.stays.sparkSession
    materialize(m)
    tables = summary_tables(m)
    tables["unit_detail"] = report.unit_detail(m)
    run_id = report_store.write_run(spark, tables, target, partition_by={"unit_detail": "unit"})
    return report_store.read_table(spark, target, "unit_summary", SUMMARY_SCHEMA, run_id)


REPAIR_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("repaired", T.StringType()),
        T.StructField("edits", T.IntegerType()),
    ]
)


def repair_codes(spark: SparkSession, data_dir: str, target: str, max_edits: int, stored: dict) -> DataFrame:
    """Write the repairs of both extracts' codes and the corrected extracts; return the repairs as read back."""
    paths = extracts.extract_paths(data_dir, stored.get("layout", "parquet"))
    fmt = stored.get("layout", "parquet")
    options = {k: v for k, v in stored.items() if k != "layout"}
    raw = {source: extracts.load_raw(spark, paths[source], fmt, **options) for source in code_repair.SOURCES}
    repairs = None
    for source, (column, valid) in code_repair.SOURCES.items():
        typed = extracts.read_diagnoses(raw[source]) if source == "diagnoses" else extracts.read_procedures(raw[source])
        table = code_repair.repair_table(typed.select(typed[column].alias("code")), valid, max_edits)
        table = table.select(*(F.lit(source).alias("source") if f.name == "source" else F.col(f.name).cast(f.dataType) for f in REPAIR_SCHEMA))
        repairs = table if repairs is None else repairs.unionByName(table)
    run_id = report_store.new_run_id()
    report_store.write_tables({"repairs": repairs}, target, run_id)
    written = spark.read.schema(REPAIR_SCHEMA).parquet(report_store.table_path(target, run_id, "repairs"))
    corrected = {
        extracts.EXTRACT_FILES["parquet"][source].removesuffix(".parquet"): code_repair.repaired(raw[source], column, written.where(F.col("source") == source))
        for source, (column, _) in code_repair.SOURCES.items()
    }
    report_store.write_tables(corrected, target, run_id)
    report_store.commit(spark, ["repairs", *corrected], target, run_id)
    return report_store.read_table(spark, target, "repairs", REPAIR_SCHEMA, run_id)


def default_target(spark: SparkSession, purpose: str) -> str:
    """A fresh report folder under the session's shared checkpoint folder."""
    return scratch_folder(spark, purpose)

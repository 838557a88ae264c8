"""Data-quality listings: values that could not be read, and child rows with no stay.

These run beside the report, never instead of it: rejected values still
count as stays with nulls, and orphan rows simply never reach a count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstats.functions import parse_decimal, present
from wardstats.functions.dates import stay_date_from_parts, stay_date_parts
from wardstats.operators.cohort import dealt_by, tasks_for
from wardstats.sources.extracts import stay_id

def stay_parse_rejects(raw_stays: DataFrame) -> DataFrame:
    """``(pmr_id, column, value)``: stay values present but unreadable as a date or duration.

    One pass over the raw extract. A first projection keeps the present texts
    and splits each date once; the second parses them and, through
    ``inline``, yields one candidate per parsed column, of which only the
    rejects are kept. Missing values (empty, ``NA``...) are not rejects.
    """
    staged = raw_stays.select(
        stay_id(raw_stays).alias("pmr_id"),
        present(F.col("pmr_startdate")).alias("_start_text"),
        present(F.col("pmr_enddate")).alias("_end_text"),
        present(F.col("pmr_duration")).alias("_duration_text"),
        stay_date_parts(F.col("pmr_startdate")).alias("_start_parts"),
        stay_date_parts(F.col("pmr_enddate")).alias("_end_parts"),
    )

    def candidate(name: str, text: str, unread) -> Column:
        return F.struct(F.lit(name).alias("column"), F.col(text).alias("value"), unread.alias("unread"))

    candidates = F.array(
        candidate("pmr_startdate", "_start_text", stay_date_from_parts(F.col("_start_parts")).isNull()),
        candidate("pmr_enddate", "_end_text", stay_date_from_parts(F.col("_end_parts")).isNull()),
        candidate("pmr_duration", "_duration_text", parse_decimal(F.col("_duration_text")).isNull()),
    )
    return (
        staged.select("pmr_id", F.inline(candidates))
        .where(F.col("value").isNotNull() & F.col("unread"))
        .select("pmr_id", "column", "value")
    )


def orphan_child_rows(stays: DataFrame, diagnoses: DataFrame, procedures: DataFrame) -> DataFrame:
    """``(source, row_id, pmsi_rum_pmr_id)``: diagnosis and procedure rows whose stay id matches no stay.

    A null stay id is an orphan too; such rows bypass the join, where they
    would all meet in one task. The others look up their stay id among the
    distinct stay ids (de-duplicated map-side before the shuffle); Spark would
    move an anti join before the dealing of the rows.
    """
    children = diagnoses.select(
        F.lit("diagnoses").alias("source"), F.col("prd_id").alias("row_id"), "pmsi_rum_pmr_id"
    ).unionByName(
        procedures.select(F.lit("procedures").alias("source"), F.col("pra_id").alias("row_id"), "pmsi_rum_pmr_id")
    )
    stay_ids = stays.where(F.col("pmr_id").isNotNull()).select(F.col("pmr_id").alias("stay_id")).distinct().withColumn("found", F.lit(True))
    known = dealt_by(children, "pmsi_rum_pmr_id", tasks_for(children)).where(F.col("pmsi_rum_pmr_id").isNotNull())
    unmatched = known.join(stay_ids, known["pmsi_rum_pmr_id"] == stay_ids["stay_id"], "left").where(F.col("found").isNull()).select(children.columns)
    return unmatched.union(children.where(F.col("pmsi_rum_pmr_id").isNull()))

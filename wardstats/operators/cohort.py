"""Cohort formation: which stays, diagnoses and procedures a report counts.

The cohort is every stay row (repeats kept) whose id carries at least one
coded principal diagnosis (DP) and that lies wholly inside the period. Its
diagnoses and procedures are stacked into one long ``codes`` table
``(pmr_id, unit, kind, code)`` so that every per-kind measure downstream is a
single grouped aggregate, whatever the number of units.

Every step is a filter, a projection, a semi join or an equi-join on the
stay id, so Catalyst pushes filters and column pruning down to the scans,
and joins shuffle on the stay id only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstats.functions import (
    PROCEDURE_KIND,
    bound_literal,
    diagnosis_kind,
    is_session,
    normalize_unit,
    parse_bound,
    type_letter,
)


#: Rows of one table that a task matches by stay id.
ROWS_PER_TASK = 250_000


def tasks_for(rows: DataFrame) -> int:
    """Over how many tasks to deal ``rows`` so that each gets about ``ROWS_PER_TASK``.

    Spark sizes tasks by their compressed bytes, and ids compress so well that a task
    would get more rows than its memory holds. Tables that are small enough for one
    task on each core are left to Spark (0).
    """
    spark = rows.sparkSession
    tasks = rows.count() // ROWS_PER_TASK
    if tasks <= spark.sparkContext.defaultParallelism:
        return 0
    return max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))


def dealt_by(rows: DataFrame, id: str, tasks: int) -> DataFrame:
    """``rows`` dealt by ``id`` over ``tasks`` tasks, as are tables joined on it; 0 leaves them to Spark."""
    return rows.repartition(tasks, id) if tasks else rows


def coded_diagnoses(diagnoses: DataFrame) -> DataFrame:
    """Diagnosis rows that carry a code; the type is not looked at."""
    return diagnoses.where(F.col("prd_code").isNotNull())


def coded_procedures(procedures: DataFrame) -> DataFrame:
    """Procedure rows that carry a code."""
    return procedures.where(F.col("pra_ccam").isNotNull())


def normalized_diagnosis_types(diagnoses: DataFrame, fold_case: bool = False) -> DataFrame:
    """Each diagnosis row with the first letter of its type and its kind (or null)."""
    return diagnoses.select(
        "prd_id",
        type_letter(F.col("prd_type")).alias("type_letter"),
        diagnosis_kind(F.col("prd_type"), fold_case).alias("kind"),
    )


def diagnoses_by_kind(diagnoses: DataFrame, fold_case: bool = False) -> DataFrame:
    """Coded diagnoses of kind ``dp``, ``dr`` or ``das``; other types are dropped."""
    return (
        coded_diagnoses(diagnoses)
        .select(
            "prd_id",
            "pmsi_rum_pmr_id",
            diagnosis_kind(F.col("prd_type"), fold_case).alias("kind"),
            "prd_code",
        )
        .where(F.col("kind").isNotNull())
    )


def principal_stay_ids(diagnoses: DataFrame, fold_case: bool = False, tasks: int | None = None) -> DataFrame:
    """Distinct stay ids that have a coded principal diagnosis, as ``stay_id``.

    Ids of large tables are dealt over ``tasks`` tasks (by default as many as the diagnoses
    need) before repeats are dropped: a task that reads a file would have to hold all its ids.
    """
    ids = (
        diagnoses_by_kind(diagnoses, fold_case)
        .where((F.col("kind") == "dp") & F.col("pmsi_rum_pmr_id").isNotNull())
        .select(F.col("pmsi_rum_pmr_id").alias("stay_id"))
    )
    return dealt_by(ids, "stay_id", tasks_for(diagnoses) if tasks is None else tasks).distinct()


def stays_from(stays: DataFrame, start=None) -> DataFrame:
    """Stay rows starting on or after ``start``; no bound keeps all rows, null dates included."""
    bound = parse_bound(start)
    if bound is None:
        return stays
    return stays.where(F.col("pmr_startdate") >= bound_literal(bound))


def stays_until(stays: DataFrame, end=None) -> DataFrame:
    """Stay rows ending on or before ``end`` (inclusive, to the second)."""
    bound = parse_bound(end)
    if bound is None:
        return stays
    return stays.where(F.col("pmr_enddate") <= bound_literal(bound))


def with_unit(stays: DataFrame) -> DataFrame:
    """Stay rows with ``unit``: the unit text as written, or ``'nan'`` when missing."""
    return stays.select(
        "pmr_id",
        normalize_unit(F.col("pmr_um")).alias("unit"),
        "pmr_startdate",
        "pmr_enddate",
        "pmr_duration",
        "ghm",
    )


def session_flags(stays: DataFrame) -> DataFrame:
    """Each stay row with ``is_session``: ghm starting with ``28``; never null."""
    return stays.select("pmr_id", "ghm", is_session(F.col("ghm")).alias("is_session"))


def cohort_stays(stays: DataFrame, diagnoses: DataFrame, start=None, end=None, fold_case: bool = False) -> DataFrame:
    """Stay rows with a coded DP that lie inside the period; repeats stay repeated.

    Columns: ``pmr_id, unit, pmr_startdate, pmr_enddate, pmr_duration, ghm``.
    """
    tasks = tasks_for(stays)
    kept = stays_until(stays_from(dealt_by(stays, "pmr_id", tasks).where(F.col("pmr_id").isNotNull()), start), end)
    dp_ids = principal_stay_ids(diagnoses, fold_case, tasks)
    # The ids are distinct, so no stay is repeated; Spark would move a semi join before the dealing of the stays.
    return with_unit(kept.join(dp_ids, kept["pmr_id"] == dp_ids["stay_id"]))


def cohort_diagnoses(diagnoses: DataFrame, fold_case: bool = False) -> DataFrame:
    """Coded diagnoses (any type) of stay ids that have a coded DP; stays are not read."""
    coded = coded_diagnoses(diagnoses).where(F.col("pmsi_rum_pmr_id").isNotNull())
    dp_ids = principal_stay_ids(diagnoses, fold_case)
    return coded.join(dp_ids, coded["pmsi_rum_pmr_id"] == dp_ids["stay_id"], "left_semi")


def cohort_procedures(procedures: DataFrame, diagnoses: DataFrame, fold_case: bool = False) -> DataFrame:
    """Procedure rows (a missing code included) of stay ids that have a coded DP."""
    rows = procedures.where(F.col("pmsi_rum_pmr_id").isNotNull())
    dp_ids = principal_stay_ids(diagnoses, fold_case)
    return rows.join(dp_ids, rows["pmsi_rum_pmr_id"] == dp_ids["stay_id"], "left_semi")


def _cohort_ids(cohort: DataFrame) -> DataFrame:
    """Distinct stay ids of a cohort, de-duplicated map-side before any shuffle."""
    return cohort.select(F.col("pmr_id").alias("stay_id")).distinct()


def period_diagnoses(
    stays: DataFrame, diagnoses: DataFrame, start=None, end=None, fold_case: bool = False
) -> DataFrame:
    """Coded diagnoses whose stay id is that of a cohort stay for the period; each kept once.

    Every cohort stay id carries a coded principal diagnosis, so one semi join
    on the distinct cohort ids gives exactly the cohort diagnoses of the period.
    """
    rows = coded_diagnoses(diagnoses).where(F.col("pmsi_rum_pmr_id").isNotNull())
    ids = _cohort_ids(cohort_stays(stays, diagnoses, start, end, fold_case))
    return rows.join(ids, rows["pmsi_rum_pmr_id"] == ids["stay_id"], "left_semi")


def period_procedures(
    stays: DataFrame, diagnoses: DataFrame, procedures: DataFrame, start=None, end=None, fold_case: bool = False
) -> DataFrame:
    """Procedure rows (a missing code included) whose stay id is that of a cohort stay; each kept once."""
    rows = procedures.where(F.col("pmsi_rum_pmr_id").isNotNull())
    ids = _cohort_ids(cohort_stays(stays, diagnoses, start, end, fold_case))
    return rows.join(ids, rows["pmsi_rum_pmr_id"] == ids["stay_id"], "left_semi")


def stay_diagnoses(cohort: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Each cohort row with each of its coded diagnoses; a stay with none keeps one null row.

    ``diagnoses`` are the period diagnoses of the cohort. Repeats on either
    side multiply.
    """
    right = diagnoses.select("prd_id", F.col("pmsi_rum_pmr_id").alias("stay_id"), "prd_type", "prd_code")
    left = cohort.select("pmr_id", "unit")
    return left.join(right, left["pmr_id"] == right["stay_id"], "left").select(
        "pmr_id", "unit", "prd_id", "prd_type", "prd_code"
    )


def stay_procedures(cohort: DataFrame, procedures: DataFrame) -> DataFrame:
    """Each cohort row with each of its procedures; a stay with none keeps one null row."""
    right = procedures.select("pra_id", F.col("pmsi_rum_pmr_id").alias("stay_id"), "pra_ccam")
    left = cohort.select("pmr_id", "unit")
    return left.join(right, left["pmr_id"] == right["stay_id"], "left").select(
        "pmr_id", "unit", "pra_id", "pra_ccam"
    )


def stacked_codes(diagnoses: DataFrame, procedures: DataFrame, fold_case: bool = False) -> DataFrame:
    """Diagnoses with a kind and coded procedures as one ``(stay_id, kind, code)`` table."""
    diag = diagnoses_by_kind(diagnoses, fold_case).select(
        F.col("pmsi_rum_pmr_id").alias("stay_id"), "kind", F.col("prd_code").alias("code")
    )
    proc = coded_procedures(procedures).select(
        F.col("pmsi_rum_pmr_id").alias("stay_id"), F.lit(PROCEDURE_KIND).alias("kind"), F.col("pra_ccam").alias("code")
    )
    return diag.unionByName(proc).where(F.col("stay_id").isNotNull())


def stay_code_multiplicity(
    cohort: DataFrame, diagnoses: DataFrame, procedures: DataFrame, fold_case: bool = False
) -> DataFrame:
    """``(pmr_id, unit, kind, code, m)``: how many (stay row, code row) matches each stay has per code.

    A stay row given twice yields its codes twice, as the counts require. The
    copies of a stay row are counted before the join and the count travels
    through it, so a stay id exported many times never multiplies its code
    rows: the join emits one row per code row, and ``m`` sums the copies.
    The cohort arrives partitioned on the stay id, so counting its copies
    needs no shuffle. Children whose stay id matches no cohort row (orphans,
    stays outside the period) fall out here.
    """
    children = stacked_codes(diagnoses, procedures, fold_case)
    copies = cohort.groupBy("pmr_id", "unit").agg(F.count(F.lit(1)).alias("copies"))
    joined = copies.join(children, copies["pmr_id"] == children["stay_id"], "inner")
    return joined.groupBy("pmr_id", "unit", "kind", "code").agg(F.sum("copies").cast("long").alias("m"))

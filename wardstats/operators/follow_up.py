"""Work that follows from the report: coding to correct, beds occupied, moves between units, trends, case mix and codes that go together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstats.functions import diagnosis_kind, exact_sum, is_session, normalize_unit, pct
from wardstats.operators.cohort import with_unit


def excluded_stays(stays: DataFrame, diagnoses: DataFrame, fold_case: bool = False) -> DataFrame:
    """Stay rows without a coded principal diagnosis, and what their coding lacks.

    ``reason`` is ``no_diagnosis``, ``dp_spelling`` (a coded diagnosis is meant
    as principal but its type is spelled differently), ``dp_without_code`` or
    ``no_dp``. Diagnoses are summed up by stay id before the join.
    """
    written = F.lower(F.trim("prd_type"))
    meant = F.coalesce(written.startswith("p") | (written == "dp"), F.lit(False))
    coded = F.col("prd_code").isNotNull()
    found = diagnoses.groupBy(F.col("pmsi_rum_pmr_id").alias("stay_id")).agg(
        F.count(F.lit(1)).alias("n"),
        F.bool_or(coded & diagnosis_kind(F.col("prd_type"), fold_case).eqNullSafe("dp")).alias("in_cohort"),
        F.bool_or(meant & coded).alias("misspelled"),
        F.bool_or(meant).alias("uncoded"),
    )
    reason = F.when(F.col("n").isNull(), "no_diagnosis").when(F.col("misspelled"), "dp_spelling").when(F.col("uncoded"), "dp_without_code").otherwise("no_dp")
    rows = with_unit(stays).select("pmr_id", "unit")
    return (
        rows.join(found, rows["pmr_id"] == found["stay_id"], "left")
        .where(~F.coalesce("in_cohort", F.lit(False)))
        .select("pmr_id", "unit", reason.alias("reason"), F.coalesce("n", F.lit(0)).cast("long").alias("n_diagnoses"))
    )


def daily_census(stays: DataFrame) -> DataFrame:
    """Patients present overnight, for every unit and day with any.

    Arrivals and departures are summed up by day first, so a long stay costs
    two rows, and days are listed only once the numbers are known.
    """
    days = with_unit(stays).select("unit", F.to_date("pmr_startdate").alias("first"), F.to_date("pmr_enddate").alias("last")).where("first < last")
    move = lambda day, change: F.struct(F.col(day).alias("day"), F.lit(change).alias("change"))
    moves = days.select("unit", F.explode(F.array(move("first", 1), move("last", -1))).alias("move"))
    changes = moves.groupBy("unit", F.col("move.day").alias("day")).agg(F.sum("move.change").alias("change"))
    in_order = Window.partitionBy("unit").orderBy("day")
    spans = changes.select("unit", "day", F.sum("change").over(in_order).alias("patients"), F.lead("day").over(in_order).alias("next"))
    return spans.where("patients > 0").select("unit", F.explode(F.sequence("day", F.date_sub("next", 1))).alias("day"), "patients")


def activity_trend(cohort: DataFrame) -> DataFrame:
    """Each unit's stays by month of their start, beside those of the same month a year before."""
    started = cohort.where(F.col("pmr_startdate").isNotNull()).withColumn("month", F.trunc("pmr_startdate", "month"))
    monthly = started.groupBy("unit", "month").agg(
        F.count(F.lit(1)).alias("n_stays"),
        F.count_if(is_session(F.col("ghm"))).alias("n_sessions"),
        F.percentile("pmr_duration", 0.5).alias("median_duration"),
    )
    none = F.lit(0).cast("long")
    now = F.struct("month", "n_stays", "n_sessions", "median_duration", none.alias("n_stays_prior"))
    later = F.struct(
        F.add_months("month", 12).alias("month"), none.alias("n_stays"), none.alias("n_sessions"), F.lit(None).cast("double").alias("median_duration"), F.col("n_stays").alias("n_stays_prior")
    )
    both = monthly.select("unit", F.explode(F.array(now, later)).alias("m")).select("unit", "m.*")
    last = started.agg(F.max("month")).scalar()
    trend = both.where(F.col("month") <= last).groupBy("unit", "month").agg(
        F.sum("n_stays").alias("n_stays"),
        F.sum("n_sessions").alias("n_sessions"),
        F.max("median_duration").alias("median_duration"),
        F.sum("n_stays_prior").alias("n_stays_prior"),
    )
    return trend.withColumn("change_pct", F.round(pct(F.col("n_stays"), F.col("n_stays_prior"), 1) - 100, 1))


def diagnosis_companions(cohort: DataFrame, stay_codes: DataFrame, min_stays: int = 2) -> DataFrame:
    """Associated diagnoses and procedures that stays have together with a principal diagnosis.

    ``lift`` is above 1 when they meet more often than by chance. Pairs that
    fewer than ``min_stays`` stays have are left out.
    """
    codes = stay_codes.select("pmr_id", "kind", "code").distinct()
    principal = codes.where("kind = 'dp'").select("pmr_id", F.col("code").alias("dp"))
    both = codes.where("kind in ('das', 'act')").join(principal, "pmr_id").groupBy("dp", "kind", "code").agg(F.count(F.lit(1)).alias("n_both"))
    sizes = codes.groupBy("kind", "code").agg(F.count(F.lit(1)).alias("n_code"))
    n_dp = sizes.where("kind = 'dp'").select(F.col("code").alias("dp"), F.col("n_code").alias("n_dp"))
    n_stays = cohort.select("pmr_id").distinct().agg(F.count(F.lit(1))).scalar()
    pairs = both.where(F.col("n_both") >= min_stays).join(n_dp, "dp").join(sizes, ["kind", "code"])
    share = F.col("n_both") * 100 / F.col("n_dp")
    lift = F.col("n_both") * n_stays / (F.col("n_dp") * F.col("n_code"))
    return pairs.select("dp", "kind", "code", "n_both", "n_dp", "n_code", share.alias("pct"), lift.alias("lift"))


def patient_flow(stays: DataFrame) -> DataFrame:
    """How often patients go from one unit to another within a discharge episode (``rss_id``).

    Successive stays in one unit are one visit. An episode also has a step into
    its first visit (``from_unit`` null) and out of its last (``to_unit`` null).
    Stays without an episode or a readable start take no part.
    """
    rows = stays.where(F.col("rss_id").isNotNull() & F.col("pmr_startdate").isNotNull()).select("rss_id", "pmr_startdate", "pmr_enddate", "pmr_id", normalize_unit(F.col("pmr_um")).alias("unit"))
    in_order = Window.partitionBy("rss_id").orderBy("pmr_startdate", F.col("pmr_enddate").asc_nulls_last(), "pmr_id", "unit")
    visits = rows.select("unit", F.lag("unit").over(in_order).alias("before"), F.lead("unit").over(in_order).alias("after"))
    nowhere = F.lit(None).cast("string")
    entered = F.when(~F.col("before").eqNullSafe(F.col("unit")), F.struct(F.col("before").alias("from_unit"), F.col("unit").alias("to_unit")))
    left = F.when(F.col("after").isNull(), F.struct(F.col("unit").alias("from_unit"), nowhere.alias("to_unit")))
    steps = visits.select(F.explode(F.array_compact(F.array(entered, left))).alias("step")).groupBy("step.from_unit", "step.to_unit").agg(F.count(F.lit(1)).alias("n"))
    return steps.withColumn("pct", pct(F.col("n"), F.sum("n").over(Window.partitionBy("from_unit")), 1))


def case_mix_duration_index(cohort: DataFrame) -> DataFrame:
    """Each unit's total length of stay beside what the mean of each case-mix group leads one to expect.

    Groups are compared without letter case and outer spaces. Stays are summed
    up by unit and group first, so a frequent group is small when its mean is taken.
    Sums are exact decimals, so the order of the rows changes nothing.
    """
    case = F.lower(F.trim("ghm"))
    used = cohort.where(F.col("pmr_duration").isNotNull() & (case != ""))
    sums = used.groupBy("unit", case.alias("case")).agg(F.count(F.lit(1)).alias("n"), exact_sum(F.col("pmr_duration")).alias("total"))
    same_case = Window.partitionBy("case")
    expected = F.col("n") * F.sum("total").over(same_case).cast("double") / F.sum("n").over(same_case)
    units = sums.withColumn("expected", expected).groupBy("unit").agg(F.sum("n").alias("n_stays"), F.sum("total").cast("double").alias("observed"), exact_sum(F.col("expected")).cast("double").alias("expected"))
    return units.withColumn("duration_index", F.when(F.col("expected") != 0, F.col("observed") / F.col("expected")))

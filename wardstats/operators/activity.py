"""Per-unit stay measures and cohort-wide totals.

All stay measures come out of ONE ``groupBy('unit')`` over the cohort: counts,
date span, sessions and the exact duration quantiles. Every aggregate here is
mergeable, so Spark combines partial results map-side and a unit holding a
large share of the stays never lands whole in one task. The exact
``percentile`` keeps, per unit and task, one counter per distinct duration
value; lengths of stay take few distinct values (whole and half nights), so
that state stays small however many stays a unit has.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstats.functions import exact_mean, french_day, is_session, pct, thousands

_QUARTILES = [0.25, 0.5, 0.75]


def unit_stay_stats(cohort: DataFrame) -> DataFrame:
    """One row per cohort unit with every stay-level measure.

    Columns: ``unit, n_stays, first_start, last_end, n_sessions,
    median_duration, duration_mean, duration_min, duration_q1,
    duration_median, duration_q3, duration_max``.
    """
    quartiles = F.percentile(F.col("pmr_duration"), _QUARTILES)
    stats = cohort.groupBy("unit").agg(
        F.count(F.lit(1)).alias("n_stays"),
        F.min("pmr_startdate").alias("first_start"),
        F.max("pmr_enddate").alias("last_end"),
        F.count_if(is_session(F.col("ghm"))).alias("n_sessions"),
        quartiles.alias("_q"),
        exact_mean(F.col("pmr_duration"), 2).alias("duration_mean"),
        F.min("pmr_duration").alias("duration_min"),
        F.max("pmr_duration").alias("duration_max"),
    )
    return stats.select(
        "unit",
        "n_stays",
        "first_start",
        "last_end",
        "n_sessions",
        F.col("_q")[1].alias("median_duration"),
        "duration_mean",
        "duration_min",
        F.col("_q")[0].alias("duration_q1"),
        F.col("_q")[1].alias("duration_median"),
        F.col("_q")[2].alias("duration_q3"),
        "duration_max",
    )


def unit_stay_counts(cohort: DataFrame) -> DataFrame:
    """``(unit, n_stays)``: cohort rows per unit, for measures that need nothing else.

    Lighter than ``unit_stay_stats`` (no dates or durations are read), for
    jobs that only divide by the number of stays.
    """
    return cohort.groupBy("unit").agg(F.count(F.lit(1)).alias("n_stays"))


def with_shares(stay_stats: DataFrame) -> DataFrame:
    """Adds ``activity_pct`` (share of all cohort rows) and ``session_pct`` to unit stats.

    The total is a sum over the per-unit rows themselves (one row per unit,
    never per stay), so it reuses the unit aggregate instead of planning a
    second, differently pruned aggregate over the cohort. It is taken
    before any unit selection.
    """
    total = F.sum("n_stays").over(Window.partitionBy())
    return stay_stats.select(
        *stay_stats.columns,
        pct(F.col("n_stays"), total, 1).alias("activity_pct"),
        pct(F.col("n_sessions"), F.col("n_stays"), 1).alias("session_pct"),
    )


def cohort_totals(stay_stats: DataFrame) -> DataFrame:
    """One row of cohort-wide counts: units, stays and sessions (also in thousands), session share."""
    totals = stay_stats.agg(
        F.count(F.lit(1)).alias("n_units"),
        F.coalesce(F.sum("n_stays"), F.lit(0)).cast("long").alias("n_stays"),
        F.coalesce(F.sum("n_sessions"), F.lit(0)).cast("long").alias("n_sessions"),
    )
    return totals.select(
        "n_units",
        "n_stays",
        thousands(F.col("n_stays")).alias("n_stays_k"),
        "n_sessions",
        thousands(F.col("n_sessions")).alias("n_sessions_k"),
        pct(F.col("n_sessions"), F.col("n_stays"), 1).alias("session_pct"),
    )


def cohort_date_span(stay_stats: DataFrame) -> DataFrame:
    """One row: earliest start and latest end over the whole cohort (null when none)."""
    return stay_stats.agg(F.min("first_start").alias("first_start"), F.max("last_end").alias("last_end"))


def period_text(first_start: Column, last_end: Column) -> Column:
    """``'du dd-MM-yyyy au dd-MM-yyyy'``; null if either date is null."""
    return F.concat(F.lit("du "), french_day(first_start), F.lit(" au "), french_day(last_end))


def period_label(date_span: DataFrame) -> DataFrame:
    """One row: the observed period as a French sentence, from the cohort date span."""
    return date_span.select(period_text(F.col("first_start"), F.col("last_end")).alias("period"))


def _selection(units: Iterable[str] | None) -> Column:
    """True for rows whose ``unit`` is one of ``units`` exactly; ``None`` selects every row."""
    if units is None:
        return F.lit(True)
    if isinstance(units, str):
        units = [units]
    items = [str(u) for u in units]
    return F.col("unit").isin(items) if items else F.lit(False)


def selected(df: DataFrame, units: Iterable[str] | None) -> DataFrame:
    """Rows whose ``unit`` equals one of ``units`` exactly; ``None`` keeps all rows.

    Items are compared as given (no trimming, no splitting); unknown items
    simply match nothing.
    """
    return df if units is None else df.where(_selection(units))


def negligible_count(negligible_max: int, units: Iterable[str] | None = None) -> Column:
    """Aggregate over per-unit rows: selected units with at most ``negligible_max`` stays."""
    hit = _selection(units) & (F.col("n_stays") <= negligible_max)
    return F.coalesce(F.sum(F.when(hit, 1).otherwise(0)), F.lit(0)).cast("long")


def negligible_units(stay_stats: DataFrame, negligible_max: int = 15, units: Iterable[str] | None = None) -> DataFrame:
    """One row: how many selected units have at most ``negligible_max`` cohort rows."""
    return stay_stats.agg(negligible_count(negligible_max, units).alias("n_negligible"))


def cohort_overview(stay_stats: DataFrame, negligible_max: int = 15, units: Iterable[str] | None = None) -> DataFrame:
    """One row with the date span, the cohort-wide totals and the negligible units, in one pass.

    A single aggregate over the per-unit rows, so the unit aggregate below
    it is planned once with every column the header needs.
    """
    row = stay_stats.agg(
        F.min("first_start").alias("first_start"),
        F.max("last_end").alias("last_end"),
        F.count(F.lit(1)).alias("n_units"),
        F.coalesce(F.sum("n_stays"), F.lit(0)).cast("long").alias("n_stays"),
        F.coalesce(F.sum("n_sessions"), F.lit(0)).cast("long").alias("n_sessions"),
        negligible_count(negligible_max, units).alias("n_negligible"),
    )
    return row.select(
        "first_start",
        "last_end",
        "n_units",
        "n_stays",
        thousands(F.col("n_stays")).alias("n_stays_k"),
        "n_sessions",
        thousands(F.col("n_sessions")).alias("n_sessions_k"),
        pct(F.col("n_sessions"), F.col("n_stays"), 1).alias("session_pct"),
        "n_negligible",
    )

"""Report tables: the unit summary, its themed views, the overview and the unit detail.

All of them are joins of small per-unit tables produced by ``UnitMeasures``;
no report step reads raw rows again or loops over units.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardstats.functions import pct
from wardstats.operators import activity
from wardstats.operators.coding import ranked_codes_all_kinds
from wardstats.operators.ordering import number_rows
from wardstats.plans.measures import UnitMeasures

# The 27 columns of the unit summary, in report order.
SUMMARY_COLUMNS = (
    "unit", "first_start", "last_end", "n_stays", "median_duration", "activity_pct", "n_sessions",
    "session_pct", "dp_distinct", "dp_top_code", "dp_top_pct", "dp_rare_pct", "dr_rows", "dr_pct",
    "dr_distinct", "dr_top_code", "dr_top_pct", "das_stays", "das_pct", "das_distinct", "das_top_code",
    "das_top_pct", "act_stays", "act_pct", "act_distinct", "act_top_code", "act_top_pct",
)

# French column headings of the summary as the hospital report shows them
# (two headings end with a space in the original report; it is trimmed here).
SUMMARY_LABELS = {
    "unit": "UM",
    "first_start": "Début",
    "last_end": "Fin",
    "n_stays": "Nombre de RUM",
    "median_duration": "Durée Mediane",
    "activity_pct": "Part Activité",
    "n_sessions": "Nombre Séances",
    "session_pct": "Pourcentage Séances",
    "dp_distinct": "Nombre DP Différents",
    "dp_top_code": "DP fréquent",
    "dp_top_pct": "Fréquence Dp Fréquent",
    "dp_rare_pct": "Fréquence DP rare",
    "dr_rows": "Nombre RUM Avec DR",
    "dr_pct": "% RUM Avec DR",
    "dr_distinct": "Nombre DR différents",
    "dr_top_code": "DR Fréquent",
    "dr_top_pct": "Fréquence DR Fréquent",
    "das_stays": "Nombre RUM Avec DAS",
    "das_pct": "% RUM Avec DAS",
    "das_distinct": "Nombre DAS Différents",
    "das_top_code": "DAS Fréquent",
    "das_top_pct": "Fréquence DAS Fréquent",
    "act_stays": "Nombre RUM Avec Actes",
    "act_pct": "% RUM Avec Acte",
    "act_distinct": "Nombre ACTE Différents",
    "act_top_code": "Acte Fréquent",
    "act_top_pct": "Fréquence Acte Fréquent",
}

# Themed slices of the summary shown as separate tables.
VIEW_COLUMNS = {
    "view_activity": (
        "unit", "first_start", "last_end", "n_stays", "median_duration", "activity_pct", "n_sessions", "session_pct",
    ),
    "view_dp": ("unit", "activity_pct", "n_sessions", "dp_distinct", "dp_top_code", "dp_top_pct", "dp_rare_pct"),
    "view_dr": ("unit", "activity_pct", "n_sessions", "dr_rows", "dr_pct", "dr_distinct", "dr_top_code", "dr_top_pct"),
    "view_das": (
        "unit", "activity_pct", "n_sessions", "das_stays", "das_pct", "das_distinct", "das_top_code", "das_top_pct",
    ),
    "view_act": (
        "unit", "activity_pct", "n_sessions", "act_stays", "act_pct", "act_distinct", "act_top_code", "act_top_pct",
    ),
}

_LONG_COLUMNS = {
    "n_stays", "n_sessions", "dp_distinct", "dr_rows", "dr_distinct", "das_stays", "das_distinct", "act_stays",
    "act_distinct", "dp_top_count", "dp_min_count", "dr_top_count", "das_top_count", "act_top_count",
}
_TEXT_COLUMNS = {"unit", "dp_top_code", "dr_top_code", "das_top_code", "act_top_code"}
_TIME_COLUMNS = {"first_start", "last_end"}


def _column_type(name: str) -> T.DataType:
    if name in _LONG_COLUMNS:
        return T.LongType()
    if name in _TEXT_COLUMNS:
        return T.StringType()
    if name in _TIME_COLUMNS:
        return T.TimestampNTZType()
    return T.DoubleType()


SUMMARY_SCHEMA = T.StructType([T.StructField(c, _column_type(c)) for c in SUMMARY_COLUMNS])

DETAIL_EXTRA_COLUMNS = (
    "duration_mean", "duration_min", "duration_q1", "duration_q3", "duration_max", "dp_top_count",
    "dp_min_count", "dr_top_count", "das_top_count", "act_top_count", "act_rare_pct",
)

RANKED_CODE_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("rank", T.IntegerType()),
            T.StructField("code", T.StringType()),
            T.StructField("n", T.LongType()),
            T.StructField("pct", T.DoubleType()),
        ]
    )
)
RANKED_PAIR_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("rank", T.IntegerType()),
            T.StructField("dp", T.StringType()),
            T.StructField("dr", T.StringType()),
            T.StructField("n", T.LongType()),
            T.StructField("pct", T.LongType()),
        ]
    )
)
LIST_COLUMNS = ("top_dp", "top_dr", "top_das", "top_act", "top_pairs")

DETAIL_SCHEMA = T.StructType(
    [T.StructField(c, _column_type(c)) for c in SUMMARY_COLUMNS + DETAIL_EXTRA_COLUMNS]
    + [T.StructField(c, RANKED_CODE_TYPE) for c in LIST_COLUMNS[:4]]
    + [T.StructField("top_pairs", RANKED_PAIR_TYPE)]
)


def unit_summary(m: UnitMeasures) -> DataFrame:
    """One row per selected cohort unit with its 27 activity and coding measures.

    Shares divide by all cohort rows, selected or not; selection only drops rows.
    """
    rows = activity.selected(m.all_measures, m.params.units)
    return rows.select(*SUMMARY_COLUMNS)


def view(summary: DataFrame, name: str) -> DataFrame:
    """One themed slice of the unit summary (``view_activity``, ``view_dp``, ...)."""
    if name not in VIEW_COLUMNS:
        raise ValueError(f"unknown view {name!r}; use one of {sorted(VIEW_COLUMNS)}")
    return summary.select(*VIEW_COLUMNS[name])


def with_labels(summary: DataFrame) -> DataFrame:
    """The unit summary with its French column headings."""
    return summary.withColumnsRenamed({c: SUMMARY_LABELS[c] for c in summary.columns if c in SUMMARY_LABELS})


def sorted_summary(summary: DataFrame, column: str = "unit", ascending: bool = True) -> DataFrame:
    """The summary ordered by one column, either way, nulls last, ties by unit; adds ``position``.

    Values compare by type (numbers as numbers, dates as dates, text by code
    point). Positions are numbered with a distributed sort, not a
    single-partition window.
    """
    if column not in summary.columns:
        raise ValueError(f"unknown summary column {column!r}")
    key = F.col(column).asc_nulls_last() if ascending else F.col(column).desc_nulls_last()
    order = [key] if column == "unit" else [key, F.col("unit").asc()]
    return number_rows(summary, order, "position")


def overview(m: UnitMeasures) -> DataFrame:
    """One header row: label, observed period, cohort-wide totals and negligible units.

    Totals cover every unit; ``n_negligible`` counts among the selected ones.
    An empty cohort still gives one row, with zero counts and null dates.
    It is a single aggregate over the per-unit table.
    """
    p = m.params
    one_row = activity.cohort_overview(m.stay_stats, p.negligible_max, p.units)
    return one_row.select(
        F.lit(p.label).cast("string").alias("label"),
        activity.period_text(F.col("first_start"), F.col("last_end")).alias("period"),
        "first_start",
        "last_end",
        "n_units",
        "n_stays",
        "n_stays_k",
        "n_sessions",
        "n_sessions_k",
        "session_pct",
        "n_negligible",
    )


def _ranked_lists(m: UnitMeasures) -> DataFrame:
    """Per unit, the ranked code lists of the four kinds and the ranked pairs, as arrays.

    Code entries carry their count only; ``unit_detail`` adds the share once
    the lists sit next to the unit's stay count.
    """
    codes = ranked_codes_all_kinds(m.counts, m.params.top_by_kind)
    entry = F.struct(F.col("rank").cast("int").alias("rank"), "code", "n")
    code_lists = codes.groupBy("unit").agg(
        *[
            F.sort_array(F.collect_list(F.when(F.col("kind") == kind, entry))).alias(f"top_{kind}")
            for kind in ("dp", "dr", "das", "act")
        ]
    )
    pair_entry = F.struct(F.col("rank").cast("int").alias("rank"), "dp", "dr", "n", "pct")
    pair_lists = m.ranked_pairs.groupBy("unit").agg(F.sort_array(F.collect_list(pair_entry)).alias("top_pairs"))
    return code_lists.join(pair_lists, "unit", "full")


def _with_shares(entries: Column, n_stays: Column) -> Column:
    """Each ranked code entry with ``pct``: occurrences per 100 stays of the unit, two decimals."""
    return F.transform(
        entries,
        lambda e: F.struct(
            e["rank"].alias("rank"), e["code"].alias("code"), e["n"].alias("n"), pct(e["n"], n_stays, 2).alias("pct")
        ),
    )


def unit_detail(m: UnitMeasures) -> DataFrame:
    """Everything shown for a unit: the summary, duration profile, top counts and ranked lists.

    Lists are bounded by the top-N parameters, so collecting them per unit
    is bounded too. A unit lacking a kind gets an empty list, never null.
    """
    measures = activity.selected(m.all_measures, m.params.units)
    lists = _ranked_lists(m)
    joined = measures.join(lists, "unit", "left")
    empty_codes = F.array().cast(RANKED_CODE_TYPE)
    empty_pairs = F.array().cast(RANKED_PAIR_TYPE)
    return joined.select(
        *SUMMARY_COLUMNS,
        *DETAIL_EXTRA_COLUMNS,
        *[
            F.coalesce(_with_shares(F.col(c), F.col("n_stays")), empty_codes).alias(c)
            for c in LIST_COLUMNS[:4]
        ],
        F.coalesce(F.col("top_pairs"), empty_pairs).alias("top_pairs"),
    )


def ranked_entries(m: UnitMeasures) -> DataFrame:
    """The ranked lists of ``unit_detail``, one row per unit and list entry.

    ``(unit, list, rank, code, dp, dr, n, pct)``: ``list`` is ``dp``, ``dr``,
    ``das``, ``act`` or ``pairs``. Code lists fill ``code`` and give
    occurrences per 100 stays of the unit (two decimals); the pair list fills
    ``dp`` and ``dr`` and gives pair rows per 100 DR rows (whole number).
    Plain columns, so the lists can be filtered, joined and compared without
    nested types. Nothing is collected per unit: both parts are the bounded
    top-N tables, stacked by a union.
    """
    no_text = F.lit(None).cast("string")
    codes = ranked_codes_all_kinds(m.counts, m.params.top_by_kind).join(m.unit_stays, "unit")
    code_rows = codes.select(
        "unit",
        F.col("kind").alias("list"),
        F.col("rank").cast("int").alias("rank"),
        "code",
        no_text.alias("dp"),
        no_text.alias("dr"),
        "n",
        pct(F.col("n"), F.col("n_stays"), 2).alias("pct"),
    )
    pair_rows = m.ranked_pairs.select(
        "unit",
        F.lit("pairs").alias("list"),
        F.col("rank").cast("int").alias("rank"),
        no_text.alias("code"),
        "dp",
        "dr",
        "n",
        F.col("pct").cast("double").alias("pct"),
    )
    return activity.selected(code_rows.unionByName(pair_rows), m.params.units)

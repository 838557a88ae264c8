"""Code measures per unit: counts, coverage, most frequent and rare codes, DP x DR pairs.

Everything starts from ``stay_codes`` = ``(pmr_id, unit, kind, code, m)``,
the number of code rows each stay contributes per code. From there:

* ``code_counts`` sums ``m`` per ``(unit, kind, code)``. Partial sums are
  combined map-side, so a dominant code or unit never piles up in one task.
* ``kind_measures`` reduces the counts to one row per ``(unit, kind)`` with
  plain mergeable aggregates; the most frequent code is ``min(struct(-n,
  code))``, which breaks ties by the smallest code without a sort.
* Ranked lists use a window over the (small, already aggregated) counts; a
  ``rank <= N`` filter lets Spark cut each partition to its top rows before
  the shuffle.
* Pairs are formed inside each stay from distinct codes with their
  multiplicities: one row per distinct (DP, DR) code pair of a stay, never one
  per pair of input rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstats.functions import KINDS, pct

# Text reported as the top code of a unit that has no code of that kind.
NO_CODE_LABEL = {"dr": "Aucun DR", "das": "Aucun DAS", "act": "Aucun Acte"}


def code_counts(stay_codes: DataFrame) -> DataFrame:
    """``(unit, kind, code, n)``: occurrences of every code per unit and kind."""
    return stay_codes.groupBy("unit", "kind", "code").agg(F.sum("m").cast("long").alias("n"))


def kind_stays(stay_codes: DataFrame) -> DataFrame:
    """``(unit, kind, n_kind_stays)``: distinct stay ids per unit with at least one code of the kind.

    Reads the multiplicities ``m`` of ``stay_codes`` (rather than just its
    keys) so that the per-stay aggregate stays the very one ``code_counts``
    reads; within one query Spark then computes it once and reuses its
    shuffle for both.
    """
    per_stay = stay_codes.groupBy("pmr_id", "unit", "kind").agg(F.sum("m").alias("_rows"))
    return per_stay.where(F.col("_rows") > 0).groupBy("unit", "kind").agg(F.count(F.lit(1)).alias("n_kind_stays"))


def kind_measures(counts: DataFrame, rare_dp_max: int = 1, rare_act_max: int = 1) -> DataFrame:
    """One row per ``(unit, kind)`` present in ``counts``.

    Columns: ``unit, kind, n_distinct, n_rows, top_code, top_count,
    min_count, n_rare``. A code is rare when it occurs at most the kind's
    threshold times (``rare_dp_max`` for DP, ``rare_act_max`` for
    procedures); ``n_rare`` counts such codes, not their occurrences.
    """
    threshold = (
        F.when(F.col("kind") == "dp", F.lit(rare_dp_max))
        .when(F.col("kind") == "act", F.lit(rare_act_max))
        .otherwise(F.lit(None))
    )
    grouped = counts.groupBy("unit", "kind").agg(
        F.count(F.lit(1)).alias("n_distinct"),
        F.sum("n").cast("long").alias("n_rows"),
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("code").alias("code"))).alias("_top"),
        F.min("n").alias("min_count"),
        F.count_if(F.col("n") <= threshold).alias("n_rare"),
    )
    return grouped.select(
        "unit",
        "kind",
        "n_distinct",
        "n_rows",
        F.col("_top.code").alias("top_code"),
        (-F.col("_top.neg_n")).alias("top_count"),
        "min_count",
        "n_rare",
    )


def kind_coverage(unit_stats: DataFrame, kind_stays_df: DataFrame, kind: str) -> DataFrame:
    """``(unit, <kind>_stays, <kind>_pct)``: stays with a code of the kind, for jobs that need no other code measure."""
    found = kind_stays_df.where(F.col("kind") == kind).select("unit", "n_kind_stays")
    stays = F.coalesce("n_kind_stays", F.lit(0)).cast("long")
    return unit_stats.join(found, "unit", "left").select("unit", stays.alias(f"{kind}_stays"), pct(stays, F.col("n_stays"), 1).alias(f"{kind}_pct"))


def unit_code_measures(
    unit_stats: DataFrame, kind_stats: DataFrame, kind_stays_df: DataFrame | None
) -> DataFrame:
    """``unit_stats`` widened with the 19 code measures of the summary plus the detail counts.

    ``unit_stats`` has one row per cohort unit with at least ``unit`` and
    ``n_stays``; all its columns are kept, so the full stay measures can be
    passed here and widened in one join. ``kind_stats`` and
    ``kind_stays_df`` are small per-(unit, kind) tables, widened by
    conditional aggregation. Units lacking a kind get 0, 0.0 or the kind's
    "none" label. Without ``kind_stays_df``, stays with a code count as 0.
    The joins are between per-unit tables; Spark's adaptive
    execution broadcasts them when their measured size allows.
    """
    if kind_stays_df is None:
        joined = kind_stats.withColumn("n_kind_stays", F.lit(0).cast("long"))
    else:
        joined = kind_stats.join(kind_stays_df, ["unit", "kind"], "inner")

    def pick(kind: str, column: str):
        return F.max(F.when(F.col("kind") == kind, F.col(column))).alias(f"{kind}_{column}")

    wide = joined.groupBy("unit").agg(
        *[pick(kind, c) for kind in KINDS for c in ("n_distinct", "n_rows", "top_code", "top_count", "min_count", "n_rare", "n_kind_stays")]
    )
    base = unit_stats.join(wide, "unit", "left")
    n_stays = F.col("n_stays")

    def zero(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    def share(c: str):
        return pct(zero(c), n_stays, 1)

    out = [F.col(c) for c in unit_stats.columns]
    # Principal diagnoses: every cohort unit has one, by construction of the cohort.
    out += [
        zero("dp_n_distinct").alias("dp_distinct"),
        F.col("dp_top_code").alias("dp_top_code"),
        share("dp_top_count").alias("dp_top_pct"),
        share("dp_n_rare").alias("dp_rare_pct"),
        # Related diagnoses are counted as rows, though reported as stays with one.
        zero("dr_n_rows").alias("dr_rows"),
        share("dr_n_rows").alias("dr_pct"),
        zero("dr_n_distinct").alias("dr_distinct"),
        F.coalesce(F.col("dr_top_code"), F.lit(NO_CODE_LABEL["dr"])).alias("dr_top_code"),
        share("dr_top_count").alias("dr_top_pct"),
        zero("das_n_kind_stays").alias("das_stays"),
        share("das_n_kind_stays").alias("das_pct"),
        zero("das_n_distinct").alias("das_distinct"),
        F.coalesce(F.col("das_top_code"), F.lit(NO_CODE_LABEL["das"])).alias("das_top_code"),
        share("das_top_count").alias("das_top_pct"),
        zero("act_n_kind_stays").alias("act_stays"),
        share("act_n_kind_stays").alias("act_pct"),
        zero("act_n_distinct").alias("act_distinct"),
        F.coalesce(F.col("act_top_code"), F.lit(NO_CODE_LABEL["act"])).alias("act_top_code"),
        share("act_top_count").alias("act_top_pct"),
        # Detail-only counts.
        zero("dp_top_count").alias("dp_top_count"),
        F.col("dp_min_count").cast("long").alias("dp_min_count"),
        zero("dr_top_count").alias("dr_top_count"),
        zero("das_top_count").alias("das_top_count"),
        zero("act_top_count").alias("act_top_count"),
        share("act_n_rare").alias("act_rare_pct"),
    ]
    return base.select(*out)


def ranked_codes(counts: DataFrame, unit_stats: DataFrame, kind: str, top_n: int) -> DataFrame:
    """``(unit, rank, code, n, pct)``: the ``top_n`` most frequent codes of a kind per unit.

    Order is ``n`` descending, then code by code point; ties never extend the
    list. ``pct`` is occurrences per 100 stays of the unit, two decimals.
    """
    rows = counts.where(F.col("kind") == kind).select("unit", "code", "n")
    w = Window.partitionBy("unit").orderBy(F.col("n").desc(), F.col("code").asc())
    ranked = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top_n)
    stays = unit_stats.select("unit", "n_stays")
    return ranked.join(stays, "unit").select(
        "unit", "rank", "code", "n", pct(F.col("n"), F.col("n_stays"), 2).alias("pct")
    )


def ranked_codes_all_kinds(counts: DataFrame, top_by_kind: dict[str, int]) -> DataFrame:
    """``(unit, kind, rank, code, n)`` for several kinds at once, each with its own N.

    Shares are left to the caller, which already holds the unit's stay count
    next to the lists.

    Kinds missing from ``top_by_kind`` are dropped by their null limit after
    ranking rather than by a filter on ``kind`` first: such a filter would be
    pushed down to the scans and make this read of ``counts`` differ from the
    one the code measures make, so Spark could not share their shuffles.
    """
    widest = max(top_by_kind.values()) if top_by_kind else 0
    w = Window.partitionBy("unit", "kind").orderBy(F.col("n").desc(), F.col("code").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= widest)
    limit = F.lit(None).cast("int")
    for kind, n in top_by_kind.items():
        limit = F.when(F.col("kind") == kind, F.lit(n)).otherwise(limit)
    return ranked.where(F.col("rank") <= limit).select("unit", "kind", "rank", "code", "n")


def _stay_pairs(stay_codes: DataFrame, explode_dr) -> DataFrame:
    """``(pmr_id, unit, dp, m_dp, dr, m_dr)``: the distinct DP and DR codes of each stay, paired inside the stay.

    One grouping on the stay, whose codes are few, instead of a join of the DP
    rows with the DR rows; the codes are read and joined to the cohort once.
    """
    def codes(kind: str):
        return F.collect_list(F.when(F.col("kind") == kind, F.struct("code", "m"))).alias(kind)

    stays = stay_codes.groupBy("pmr_id", "unit").agg(codes("dp"), codes("dr"))
    pairs = stays.select("pmr_id", "unit", "dr", F.explode("dp").alias("p")).select("pmr_id", "unit", "p", explode_dr("dr").alias("r"))
    return pairs.select("pmr_id", "unit", F.col("p.code").alias("dp"), F.col("p.m").alias("m_dp"), F.col("r.code").alias("dr"), F.col("r.m").alias("m_dr"))


def dp_dr_pair_rows(stay_codes: DataFrame) -> DataFrame:
    """``(pmr_id, unit, dp, dr)``: every DP row paired with every DR row of the same stay.

    A DP with no DR on its stay gives one row with a null ``dr``. Rows repeat
    as the input rows do (a stay row given twice pairs four times): pairs are
    formed of distinct codes with their multiplicities, and the repeats are
    generated locally afterwards, one side at a time, so no array grows with
    the product of a heavily repeated stay's two multiplicities.
    """
    pairs = _stay_pairs(stay_codes, F.explode_outer)
    dp_copies = F.explode(F.array_repeat(F.lit(True), F.col("m_dp").cast("int"))).alias("_dp_copy")
    dr_copies = F.explode(F.array_repeat(F.lit(True), F.coalesce(F.col("m_dr"), F.lit(1)).cast("int"))).alias("_dr_copy")
    return (
        pairs.select("pmr_id", "unit", "dp", "dr", "m_dr", dp_copies)
        .select("pmr_id", "unit", "dp", "dr", dr_copies)
        .drop("_dr_copy")
    )


def pair_counts(stay_codes: DataFrame) -> DataFrame:
    """``(unit, dp, dr, n)``: number of DP x DR row pairs per unit, from per-stay multiplicities.

    A unit also has one row without codes, whose ``n`` is its number of DR rows, so
    that shares of them need no second read of the codes.
    """

    def codes(kind: str):
        return F.collect_list(F.when(F.col("kind") == kind, F.struct("code", "m"))).alias(kind)

    def entry(dp, dr, n):
        return F.struct(dp.cast("string").alias("dp"), dr.cast("string").alias("dr"), n.cast("long").alias("n"))

    stays = stay_codes.groupBy("pmr_id", "unit").agg(codes("dp"), codes("dr")).where(F.size("dr") > 0)
    pairs = F.flatten(F.transform("dp", lambda p: F.transform("dr", lambda r: entry(p["code"], r["code"], p["m"] * r["m"]))))
    dr_rows = F.aggregate("dr", F.lit(0).cast("long"), lambda total, r: total + r["m"])
    entries = F.concat(pairs, F.array(entry(F.lit(None), F.lit(None), dr_rows)))
    return stays.select("unit", F.inline(entries)).groupBy("unit", "dp", "dr").agg(F.sum("n").alias("n"))


def ranked_pairs(pairs: DataFrame, top_n: int) -> DataFrame:
    """``(unit, rank, dp, dr, n, pct)``: the ``top_n`` most frequent pairs per unit.

    Order is ``n`` descending, then ``dp``, then ``dr``. ``pct`` is the pair
    count per 100 DR rows of the unit, as a whole number. The row with the number of
    DR rows comes first in each unit.
    """
    w = Window.partitionBy("unit").orderBy(F.col("dp").isNotNull(), F.col("n").desc(), F.col("dp").asc(), F.col("dr").asc())
    placed = pairs.withColumns({"place": F.row_number().over(w), "dr_rows": F.first("n").over(w)}).where(F.col("place") <= top_n + 1)
    return placed.where(F.col("dp").isNotNull()).select(
        "unit", (F.col("place") - 1).alias("rank"), "dp", "dr", "n", pct(F.col("n"), F.col("dr_rows"), 0).alias("pct")
    )

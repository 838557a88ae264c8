"""Stay records that contradict each other, so that they can be corrected before the report is made."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstats.operators.cohort import diagnoses_by_kind
from wardstats.session import stored

#: What may differ between two ways to write the same code, besides letter case: dots and white space, no-break spaces included.
CODE_NOISE = r"(?U)[.\s]"


def _differing(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Keys that have at least two different values; partial sums keep a frequent key small.

    Keys with a single row cannot differ, so they are left out before values are compared.
    """
    several = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*keys)
    rows = rows.join(several, keys, "left_semi")
    return rows.groupBy(*keys).agg(F.min(value).alias("low"), F.max(value).alias("high")).where("low < high").select(*keys)


def _overlaps(rows: DataFrame) -> DataFrame:
    """Ids of stays that are present in a night in which another stay of their episode is.

    Nights are listed for episodes of several stays only. A night with two different ids
    is a conflict for all ids present, so no two stays are ever paired.
    """
    nights = rows.where("first < last").select("rss_id", "pmr_id", "first", "last").distinct()
    nights = nights.join(_differing(nights, ["rss_id"], "pmr_id"), "rss_id", "left_semi")
    nights = nights.select("rss_id", "pmr_id", F.explode(F.sequence("first", F.date_sub("last", 1))).alias("night"))
    return nights.join(_differing(nights, ["rss_id", "night"], "pmr_id"), ["rss_id", "night"], "left_semi").select("pmr_id")


def stay_conflicts(raw: DataFrame, stays: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """``(pmr_id, conflict)``: every stay id with each kind of conflict that one of its rows shows.

    * ``reused_id``: rows with the id differ in some column, as written in ``raw``;
    * ``reversed_dates``: a row ends before it starts;
    * ``duration``: it doesn't, but its length differs by 1 or more from the nights between its days;
    * ``several_dp``: it has two coded principal diagnoses that are not the same code;
    * ``overlap``: another stay of the same discharge episode is present in the same night;
    * ``sex``: another row of the episode has another sex.

    ``stays`` are the same rows typed, with ``rss_id`` and ``pmr_sex``. A missing value
    conflicts with nothing, except under ``reused_id``. Both sides of a conflict are
    listed. Equal rows count once, so an export given twice changes nothing.
    """
    # Within a struct, a null equals a null and differs from any value.
    written = raw.select(F.col("pmr_id").cast(stays.schema["pmr_id"].dataType).alias("id"), F.struct(*raw.columns).alias("row"))
    reused = _differing(written, ["id"], "row").select(F.col("id").alias("pmr_id"))

    # Dates are read once: a filter on them would have Spark read them again for each comparison.
    stays = stored(stays.select("pmr_id", "rss_id", "pmr_sex", "pmr_startdate", "pmr_enddate", "pmr_duration"), "stay-conflicts")
    rows = stays.withColumns({"first": F.to_date("pmr_startdate"), "last": F.to_date("pmr_enddate")})
    off = F.abs(F.col("pmr_duration") - F.date_diff("last", "first")) >= 1
    own = F.when(F.col("pmr_enddate") < F.col("pmr_startdate"), "reversed_dates").when(off, "duration")

    code = F.upper(F.regexp_replace("prd_code", CODE_NOISE, ""))
    principal = diagnoses_by_kind(diagnoses).where("kind = 'dp'").select(F.col("pmsi_rum_pmr_id").alias("pmr_id"), code.alias("code"))
    several = _differing(principal, ["pmr_id"], "code").join(rows, "pmr_id", "left_semi")

    in_episode = rows.where("rss_id is not null")
    sex = in_episode.where("pmr_sex is not null").join(_differing(in_episode, ["rss_id"], "pmr_sex"), "rss_id", "left_semi").select("pmr_id")

    found = rows.select("pmr_id", own.alias("conflict")).where("conflict is not null")
    for name, ids in (("reused_id", reused), ("several_dp", several), ("overlap", _overlaps(in_episode)), ("sex", sex)):
        found = found.unionByName(ids.withColumn("conflict", F.lit(name)))
    return found.where("pmr_id is not null").distinct()

"""Contacts of carriers: who was in a unit on the same days as a patient with an infectious disease.

A unit's carriers are summed up by day: how many have come, how many have gone, and on
how many days any was there. Two look-ups in that calendar, for its first and its last day,
tell a stay how many carriers it met and on how many days. So the work grows with
the number of stays, not with pairs of patients.

That count is exact for a stay with one row in the unit, which has no carrier of its own
patient there, and for carriers with one row there. The few others are paired row
by row, in weeks, so that only rows near each other in time are compared.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstats.session import stored

#: Beginnings of the diagnosis codes of tuberculosis.
TUBERCULOSIS = ("A15", "A16", "A17", "A18", "A19")
#: Days in the time bins in which rows are paired.
WEEK = 7


def carriers(diagnoses: DataFrame, codes: Iterable[str] = TUBERCULOSIS) -> DataFrame:
    """Distinct ids of stays with a diagnosis of any type whose code starts with one of ``codes``; letter case and leading white space don't matter."""
    written, hit = F.upper(F.regexp_replace("prd_code", r"(?U)^\s+", "")), F.lit(False)
    for code in codes:
        hit = hit | written.startswith(code.upper())
    return diagnoses.where(hit & F.col("pmsi_rum_pmr_id").isNotNull()).select(F.col("pmsi_rum_pmr_id").alias("pmr_id")).distinct()


def presences(stays: DataFrame, diagnoses: DataFrame, codes: Iterable[str] = TUBERCULOSIS) -> DataFrame:
    """Distinct ``(unit, pmr_id, rss_id, first, last, carrier, single)``: from which to which day a stay was in a unit.

    ``single`` says that the stay has no other row in the unit. Rows without a unit or
    readable dates, or that end before they start, are left out.
    """
    rows = stays.where(F.col("pmr_um").isNotNull() & F.col("pmr_id").isNotNull()).select(
        F.col("pmr_um").alias("unit"), "pmr_id", "rss_id", F.to_date("pmr_startdate").alias("first"), F.to_date("pmr_enddate").alias("last")
    )
    rows = rows.where("first <= last").distinct()
    ids = carriers(diagnoses, codes).withColumn("carrier", F.lit(True))
    single = F.count(F.lit(1)).over(Window.partitionBy("unit", "pmr_id")) == 1
    return rows.join(ids, "pmr_id", "left").withColumns({"carrier": F.coalesce("carrier", F.lit(False)), "single": single})


def _calendar(sources: DataFrame) -> DataFrame:
    """For each unit and day from its first carrier to its last: carriers come and gone so far, days with any so far, and the next such day.

    ``come`` and ``gone`` count single rows only. The size depends on units and days, not on stays.
    """
    one = F.col("single").cast("long")
    zero = F.lit(0).cast("long")
    event = lambda day, come, gone, change: F.struct(day.alias("day"), come.alias("come"), gone.alias("gone"), F.lit(change).alias("change"))
    events = F.array(event(F.col("first"), one, zero, 1), event(F.date_add("last", 1), zero, one, -1))
    changes = sources.select("unit", F.inline(events)).groupBy("unit", "day").agg(*(F.sum(c).alias(c) for c in ("come", "gone", "change")))
    days = changes.groupBy("unit").agg(F.sequence(F.min("day"), F.max("day")).alias("days")).select("unit", F.explode("days").alias("day"))
    so_far = Window.partitionBy("unit").orderBy("day")
    from_now = Window.partitionBy("unit").orderBy(F.desc("day"))
    filled = days.join(changes, ["unit", "day"], "left")
    sums = filled.select("unit", "day", *(F.sum(F.coalesce(c, F.lit(0))).over(so_far).alias(c) for c in ("come", "gone", "change")))
    present = sums.withColumn("present", F.col("change") > 0)
    return present.select(
        "unit", "day", "come", "gone", "present", F.count_if("present").over(so_far).alias("days"), F.min(F.when(F.col("present"), F.col("day"))).over(from_now).alias("next")
    )


def _pairs(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """``(unit, pmr_id, carrier, source, first, last)``: rows and carriers of different patients that were in a unit together, from which to which day."""
    week = lambda day: F.floor(F.unix_date(day) / WEEK)
    weeks = F.explode(F.sequence(week(F.col("first")), week(F.col("last")))).alias("week")
    left = rows.select("*", weeks).alias("a")
    right = sources.select("*", weeks).alias("b")
    from_day, to_day = F.greatest("a.first", "b.first"), F.least("a.last", "b.last")
    other_patient = (F.col("a.pmr_id") != F.col("b.pmr_id")) & ~F.coalesce(F.col("a.rss_id") == F.col("b.rss_id"), F.lit(False))
    same_week = (F.col("a.unit") == F.col("b.unit")) & (F.col("a.week") == F.col("b.week"))
    # Each pair counts in the first week that it shares.
    met = left.join(right, same_week & other_patient & (from_day <= to_day) & (F.col("a.week") == week(from_day)))
    return met.select("a.unit", "a.pmr_id", "a.carrier", F.col("b.pmr_id").alias("source"), from_day.alias("first"), to_day.alias("last"))


def _looked_up(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Single rows without a carrier of their own patient: what the calendar says of them."""
    calendar = _calendar(sources)
    spans = calendar.groupBy("unit").agg(F.min("day").alias("low"), F.max("day").alias("high"))
    inside = rows.join(spans, "unit").where("first <= high and last >= low")
    inside = inside.select("unit", "pmr_id", F.greatest("first", "low").alias("first"), F.least("last", "high").alias("last"))

    def at(day: str, **columns: Column) -> DataFrame:
        return calendar.select("unit", F.col("day").alias(day), *(c.alias(name) for name, c in columns.items()))

    begin = at("first", gone=F.col("gone"), earlier=F.col("days") - F.col("present").cast("int"), first_contact=F.col("next"))
    both = inside.join(begin, ["unit", "first"]).join(at("last", come=F.col("come"), days=F.col("days")), ["unit", "last"])
    return both.select("unit", "pmr_id", (F.col("come") - F.col("gone")).alias("n_sources"), "first_contact", (F.col("days") - F.col("earlier")).alias("n_days")).where("n_days > 0")


def exposure_contacts(stays: DataFrame, diagnoses: DataFrame, codes: Iterable[str] = TUBERCULOSIS) -> DataFrame:
    """Every stay that met a carrier in a unit: whether it is one itself, how many it met, on how many days and when first.

    ``stays`` are typed stay rows with ``rss_id``. A row is present from its start day to
    its end day. Rows with the same ``pmr_id`` or ``rss_id`` are one patient and do not
    meet. Repeated rows change nothing.
    """
    # Dates are read once, as a filter on them would have Spark read them again for each comparison; so are presences.
    stays = stored(stays.select("pmr_um", "pmr_id", "rss_id", "pmr_startdate", "pmr_enddate"), "exposure")
    rows = stored(presences(stays, diagnoses, codes), "exposure")
    sources = rows.where("carrier")
    family = sources.where("rss_id is not null").select("unit", "rss_id").distinct().withColumn("related", F.lit(True))
    rows = rows.join(family, ["unit", "rss_id"], "left")
    plain = F.col("single") & ~F.col("carrier") & F.col("related").isNull()

    counted = _looked_up(rows.where(plain), sources)
    more = _pairs(rows.where(plain), sources.where("not single")).groupBy("unit", "pmr_id").agg(F.count_distinct("source").alias("more"))
    counted = counted.join(more, ["unit", "pmr_id"], "left").select(
        "pmr_id", "unit", F.lit(False).alias("carrier"), (F.col("n_sources") + F.coalesce("more", F.lit(0))).alias("n_sources"), "first_contact", "n_days"
    )

    met = _pairs(rows.where(~plain), sources)
    who = met.groupBy("pmr_id", "unit", "carrier").agg(F.count_distinct("source").alias("n_sources"), F.min("first").alias("first_contact"))
    days = met.select("pmr_id", "unit", F.explode(F.sequence("first", "last")).alias("day")).distinct().groupBy("pmr_id", "unit").agg(F.count(F.lit(1)).alias("n_days"))
    return counted.unionByName(who.join(days, ["pmr_id", "unit"]))

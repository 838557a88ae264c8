"""Routes that patients take through the hospital again and again, even when other units lie between.

Frequent routes are grown unit by unit. An episode that follows a route also follows the
route without its last unit, so only episodes of frequent routes are looked at again:
each keeps the first place where the route so far can end, and every unit that comes
later may follow. One round finds all frequent routes of one length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstats.functions import normalize_unit
from wardstats.session import scratch_folder


def episode_visits(stays: DataFrame) -> DataFrame:
    """``(visits, n)``: the units of each discharge episode in order, successive stays in one unit being one visit, and how many episodes have just these.

    ``stays`` are typed stay rows with ``rss_id``. Stays without an episode or a readable
    start take no part. Episodes with the same visits are one row from here on.
    """
    rows = stays.where(F.col("rss_id").isNotNull() & F.col("pmr_startdate").isNotNull()).select(
        "rss_id", "pmr_startdate", F.col("pmr_enddate").isNull().alias("open"), "pmr_enddate", "pmr_id", normalize_unit(F.col("pmr_um")).alias("unit")
    )
    in_order = Window.partitionBy("rss_id").orderBy("pmr_startdate", "open", "pmr_enddate", "pmr_id", "unit")
    visits = rows.withColumn("moved", ~F.lag("unit").over(in_order).eqNullSafe(F.col("unit"))).where("moved")
    stops = F.sort_array(F.collect_list(F.struct("pmr_startdate", "open", "pmr_enddate", "pmr_id", "unit")))
    episodes = visits.groupBy("rss_id").agg(stops.alias("stops")).select(F.transform("stops", lambda s: s["unit"]).alias("visits"))
    return episodes.where(F.size("visits") > 1).groupBy("visits").agg(F.count(F.lit(1)).alias("n"))


def _directly(visits: Column, pathway: Column) -> Column:
    """Whether the visits of a pathway are made somewhere one right after the other."""
    last = F.size(visits) - F.size(pathway) + 1
    return F.when(last >= 1, F.exists(F.sequence(F.lit(1), F.greatest(last, F.lit(1))), lambda i: F.slice(visits, i, F.size(pathway)) == pathway)).otherwise(F.lit(False))


def unit_pathways(stays: DataFrame, min_episodes: int = 2) -> DataFrame:
    """``(pathway, n, n_direct)``: every list of two or more units that at least ``min_episodes`` episodes visit in this order.

    Other visits may lie before, between or after. ``n_direct`` counts the episodes that
    somewhere make these visits one right after the other. An episode counts once.
    """
    spark = stays.sparkSession
    folder = scratch_folder(spark, "pathways")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    episodes = kept(episode_visits(stays), "episodes")
    # ``at`` is where the pathway so far ends at the earliest.
    grown = episodes.select("visits", "n", F.array().cast("array<string>").alias("pathway"), F.lit(0).alias("at"))
    found, length = None, 0
    while True:
        length += 1
        rest = F.slice("visits", F.col("at") + 1, F.size("visits"))
        following = grown.where(F.col("at") < F.size("visits")).withColumn("rest", rest).select("visits", "n", "pathway", "at", "rest", F.explode(F.array_distinct("rest")).alias("unit"))
        longer = following.select(
            "visits", "n", F.concat("pathway", F.array("unit")).alias("pathway"), (F.col("at") + F.array_position("rest", F.col("unit"))).cast("int").alias("at")
        )
        direct = F.when(_directly(F.col("visits"), F.col("pathway")), F.col("n")).otherwise(0)
        counts = longer.groupBy("pathway").agg(F.sum("n").alias("n"), F.sum(direct).cast("long").alias("n_direct")).where(F.col("n") >= min_episodes)
        counts = kept(counts, f"counts-{length}")
        if length > 1:
            found = counts if found is None else found.unionByName(counts)
        if counts.isEmpty():
            return found if found is not None else counts
        grown = kept(longer.join(counts.select("pathway"), "pathway", "left_semi").select("visits", "n", "pathway", "at"), f"grown-{length}")

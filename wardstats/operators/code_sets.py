"""Combinations of codes that many stays share: the typical cases.

A set of codes is *closed* when no other code is on all stays that have it. Only closed
sets are listed, since any other set says no more than the closed set around it, and two
long stays with the same codes give one set rather than all its subsets.

Each round adds one code to the closed sets found last and closes the results again. A
closed set can be reached from several others; it is kept only where closing added no code
before the one that was added on purpose, which is so for exactly one of them. So no
set is found twice, and no list of known sets has to be searched.

Frequent codes are numbered in their order, and sets are kept as numbers until they are
returned, as every round shuffles and stores them with the stays that have them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstats.session import scratch_folder


def frequent_code_sets(stay_codes: DataFrame, n_stays: int, one_in: int = 10000, min_codes: int = 3) -> DataFrame:
    """``(codes, n_stays, share)``: closed sets of at least ``min_codes`` codes on two or more stays and on at least one stay in ``one_in``.

    ``stay_codes`` has ``pmr_id`` and ``code``; repeated rows change nothing. ``n_stays``
    is the number of stays that shares refer to, with or without codes.
    """
    spark = stay_codes.sparkSession
    folder = scratch_folder(spark, "code-sets")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    def frequent(n: Column) -> Column:
        return (n >= 2) & (n * one_in >= n_stays)

    codes = kept(stay_codes.select("pmr_id", "code").distinct(), "codes")
    known = codes.groupBy("code").agg(F.count(F.lit(1)).alias("n")).where(frequent(F.col("n")))
    # One row lists them: at most ``one_in`` times the codes that a stay has on average.
    known = known.agg(F.sort_array(F.collect_list(F.struct("code", "n"))).alias("known")).select(F.posexplode("known").alias("number", "known"))
    known = kept(known.select("number", "known.code", "known.n"), "frequent")
    # Stays with the same frequent codes are one row from here on.
    stays = codes.join(known.select("code", "number"), "code").groupBy("pmr_id").agg(F.sort_array(F.collect_list("number")).alias("stay"))
    stays = stays.groupBy("stay").agg(F.count(F.lit(1)).alias("n"))

    # The first closed set holds the codes that every stay has, mostly none; no stay has more codes than it lists.
    everywhere = known.where(F.col("n") == n_stays).agg(F.sort_array(F.collect_list("number")).alias("codes"), F.lit(n_stays).cast("long").alias("n_stays"))
    found = kept(everywhere.where(F.size("codes") > 0), "closed-0")
    held = kept(stays.crossJoin(F.broadcast(everywhere.select("codes"))).select("codes", F.lit(None).cast("int").alias("added"), "stay", "n"), "held-0")
    length = 0
    while not held.isEmpty():
        length += 1
        later = F.filter(F.array_except("stay", "codes"), lambda c: F.col("added").isNull() | (c > F.col("added")))
        grown = held.select("codes", "stay", "n", F.explode(later).alias("added"))
        # Stored first, so that Spark can send this mostly small table to the stays instead of shuffling them.
        counts = kept(grown.groupBy("codes", "added").agg(F.sum("n").alias("n_stays")).where(frequent(F.col("n_stays"))), f"counts-{length}")
        grown = kept(grown.join(counts, ["codes", "added"]), f"grown-{length}")
        # Codes on all stays of a grown set belong to it.
        beside = grown.select("codes", "added", "n_stays", "n", F.explode(F.array_except("stay", "codes")).alias("code"))
        shared = beside.groupBy("codes", "added", "n_stays", "code").agg(F.sum("n").alias("n")).where(F.col("n") == F.col("n_stays"))
        gained = shared.groupBy("codes", "added", "n_stays").agg(F.collect_list("code").alias("gained")).where(F.array_min("gained") == F.col("added"))
        closed = kept(gained.withColumn("closed", F.sort_array(F.concat("codes", "gained"))), f"closed-{length}")
        found = found.unionByName(closed.select(F.col("closed").alias("codes"), "n_stays"))
        further = grown.join(closed.select("codes", "added", "closed"), ["codes", "added"]).select(F.col("closed").alias("codes"), "added", "stay", "n")
        held = kept(further.where(F.exists(F.array_except("stay", "codes"), lambda c: c > F.col("added"))), f"held-{length}")
    found = found.where((F.size("codes") >= min_codes) & frequent(F.col("n_stays")))
    found = found.select("codes", "n_stays", F.explode("codes").alias("number")).join(known.select("number", "code"), "number")
    found = found.groupBy(F.col("codes").alias("numbers"), "n_stays").agg(F.sort_array(F.collect_list("code")).alias("codes"))
    return found.select("codes", "n_stays", (F.col("n_stays") / F.lit(n_stays)).alias("share"))

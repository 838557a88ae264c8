"""Numbering the rows of a sorted table without funnelling it through one task.

A window with an ``orderBy`` and no ``partitionBy`` moves every row into a
single partition. Instead the table is range-sorted across partitions, each
partition numbers its own rows, and a per-partition offset (one row per
partition, so bounded by the partition count) is added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstats.session import checkpoint_root


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """``df`` with ``name`` = 1, 2, ... following ``order``; ``order`` must be a total order.

    The sorted table is checkpointed (reliably, to the session's checkpoint
    folder) with its partition number, so the per-partition counts and the
    per-partition numbering see the very same partitions.
    """
    checkpoint_root(df.sparkSession)
    tagged = df.sort(*order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    local = Window.partitionBy("_part").orderBy(*order)
    numbered = tagged.withColumn("_local", F.row_number().over(local))
    return numbered.join(F.broadcast(offsets), "_part").select(
        *df.columns, (F.col("_offset") + F.col("_local")).cast("int").alias(name)
    ).orderBy(name)

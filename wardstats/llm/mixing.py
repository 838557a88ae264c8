"""Mixing sources to target weights: how often each document enters a training mix.

Every source gets a target in words. Its documents first enter in certain whole
copies; the rest of the target is drawn by Pareto order sampling. Documents of
about the same length form a class. A class gives a fixed number of documents,
chosen so that the words drawn from longer classes to shorter ones follow the
target; what one class draws too much, the next draws less. Within a class a
document's inclusion probability p follows its length. With a random number u
it ranks by the odds u / (1 - u) divided by the odds p / (1 - p), and the
documents that rank first are drawn.

Random numbers are hashes of the ids, so reruns agree. Rows repeated with the
same id, source and length share one decision. Null texts have no words and are
never drawn; null sources form one source, last in order. An empty table gives
an empty result. Other columns are carried along, whatever their names.

Only DataFrame functions are used. The number of documents that rank before a
class's last one is found from counts in ever finer cells, so no source or class
is gathered or sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstats.llm.texts import keep
from wardstats.operators.ordering import number_rows

#: Classes for each doubling of length: documents of a class differ by 9% at most.
CLASSES = 8
#: A rank's cells in each of two steps.
CELLS = 256


def n_words(text: Column) -> Column:
    """The number of words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _described(docs: DataFrame, id: str, text: str, source: str, seed: int) -> DataFrame:
    """``docs`` as one column ``doc``, with source, size, class and random number."""
    doc = F.struct(*[docs[c] for c in docs.columns])
    u = (F.shiftrightunsigned(F.xxhash64(docs[id], F.lit(seed)), 11) + F.lit(0.5)) / F.lit(2.0**53)
    rows = docs.select(doc.alias("doc"), docs[id].alias("id"), docs[source].alias("source"), n_words(docs[text]).alias("size"), u.alias("u"))
    return rows.withColumn("class", F.when(F.col("size") > 0, F.floor(F.log2("size") * CLASSES)).otherwise(-1).cast("int"))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``sizes`` (source, source_size) with ``target``: the words that the mix should take.

    Sources in order of their names weigh ``weights``, repeating, and share
    ``share`` times all words. No target exceeds ``most`` times its source; the
    excess is shared anew by weight among the others, until none is above.
    """
    place = (F.col("position") - 1) % len(weights) + 1
    table = number_rows(sizes, [F.asc_nulls_last("source")]).withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), place.cast("int")))
    table = keep(table.withColumn("limit", F.col("source_size") * float(most)))
    total = (table.agg(F.sum("source_size")).first()[0] or 0) * share
    level, before = 0.0, None
    while level != before:
        above = F.col("weight") * level >= F.col("limit")
        if before is None:
            above = F.lit(False)
        full, open_weight = table.agg(F.sum(F.when(above, F.col("limit"))), F.sum(F.when(~above, F.col("weight")))).first()
        before, level = level, (total - (full or 0)) / open_weight if open_weight else float("inf")
        if before == 0.0 and level == 0.0:
            break
    target = F.least("limit", F.col("weight") * F.lit(level)) if level != float("inf") else F.col("limit")
    return table.select("source", "source_size", target.alias("target"))


def _quotas(classes: DataFrame, targets: DataFrame) -> DataFrame:
    """For each source and class: certain copies, documents to draw and the class's words."""
    by_class = F.sort_array(F.collect_list(F.struct("class", "n", "words", "squares")), asc=False)
    table = classes.groupBy("source").agg(by_class.alias("classes")).alias("c")
    t = targets.alias("t")
    table = table.join(t, F.col("c.source").eqNullSafe(F.col("t.source"))).select("c.source", "classes", "source_size", "target")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    table = table.withColumn("copies", F.floor(rate).cast("int")).withColumn("part", rate - F.floor(rate))

    def draw(state: Column, c: Column) -> Column:
        due = state["due"] + F.col("part") * c["words"]
        drawn = F.when(c["words"] > 0, F.greatest(F.lit(0), F.least(c["n"], F.round(due * c["words"] / c["squares"]).cast("long")))).otherwise(F.lit(0)).cast("long")
        due = due - F.when(c["words"] > 0, drawn * c["squares"] / c["words"]).otherwise(0.0)
        entry = F.struct(c["class"].alias("class"), drawn.alias("drawn"), c["n"].alias("n"), c["words"].alias("words"))
        return F.struct(due.alias("due"), F.concat(state["quotas"], F.array(entry)).alias("quotas"))

    start = F.struct(F.lit(0.0).alias("due"), F.array().cast("array<struct<class:int,drawn:bigint,n:bigint,words:bigint>>").alias("quotas"))
    quotas = F.aggregate("classes", start, draw, lambda state: state["quotas"])
    return table.select("source", "source_size", "target", "copies", F.explode(quotas).alias("q")).select("source", "source_size", "target", "copies", "q.*")


def _with(rows: DataFrame, table: DataFrame, *columns: str) -> DataFrame:
    """``rows`` with ``columns`` of their source's and class's row in ``table``."""
    t = table.select(F.col("source").alias("_source"), F.col("class").alias("_class"), *columns)
    return rows.join(t, rows["source"].eqNullSafe(t["_source"]) & (rows["class"] == t["_class"])).drop("_source", "_class")


def _rank() -> Column:
    """The Pareto rank brought between 0 and 1: r / (1 + r) for the ratio r of random odds to inclusion odds."""
    p = F.col("drawn") * F.col("size") / F.col("words")
    odds = F.col("u") / (1 - F.col("u"))
    return F.when(p >= 1, 0.0).otherwise(odds * (1 - p) / (p + odds * (1 - p)))


def _last_ranks(rows: DataFrame, quotas: DataFrame) -> DataFrame:
    """For each source and class, the rank of the last document drawn (``last``), counted in ever finer cells."""
    group = ["source", "class"]
    some = quotas.where("drawn > 0 and drawn < n")
    open_rows = _with(rows, some, "drawn", "words").withColumn("rank", _rank())
    found = some.select(*group, F.col("drawn").alias("left"))
    for step in range(3):
        cell = F.floor(F.col("rank") * CELLS ** (step + 1)) if step < 2 else F.col("rank")
        counts = open_rows.groupBy(*group, cell.alias("cell")).agg(F.count(F.lit(1)).alias("n"))
        before = Window.partitionBy(*group).orderBy("cell").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        counts = _with(counts, found, "left").withColumn("sum", F.sum("n").over(before))
        found = keep(counts.where("sum >= left and sum - n < left").select(*group, "cell", (F.col("left") - F.col("sum") + F.col("n")).alias("left")))
        if step < 2:
            open_rows = _with(open_rows, found, F.col("cell").alias("at")).where(cell == F.col("at")).drop("at")
    return found.select(*group, F.col("cell").alias("last"))


def _allocated(rows: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``rows`` with source_size, target and ``copies``: how often the mix takes the document."""
    narrow = keep(rows.select("source", "class", "size", "u"))
    size = F.col("size")
    classes = narrow.groupBy("source", "class").agg(F.count(F.lit(1)).alias("n"), F.sum(size).alias("words"), F.sum(size.cast("double") * size).alias("squares"))
    classes = keep(classes)
    sizes = classes.groupBy("source").agg(F.sum("words").alias("source_size"))
    quotas = keep(_quotas(classes, source_targets(sizes, weights, share, most)))
    last = _last_ranks(narrow, quotas)
    q, r = quotas.alias("q"), last.alias("r")
    table = q.join(r, F.col("q.source").eqNullSafe(F.col("r.source")) & (F.col("q.class") == F.col("r.class")), "left").select("q.*", "last")
    drawn = (F.col("drawn") > 0) & ((F.col("drawn") == F.col("n")) | (_rank() <= F.col("last")))
    placed = _with(rows, keep(table), "source_size", "target", F.col("copies").alias("whole"), "drawn", "n", "words", "last")
    return placed.withColumn("copies", F.when(F.col("size") > 0, F.col("whole") + drawn.cast("int")).otherwise(0))


def plan_mix(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0, id: str = "doc_id", text: str = "text", source: str = "source", seed: int = 1
) -> DataFrame:
    """One row per document: id, size, source_size, target (its source's), copies and taken (words, repeats counted)."""
    rows = keep(_described(docs.select(id, text, source), id, text, source, seed).drop("doc"))
    return _allocated(rows, weights, share, most).select("id", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))


def mix(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0, id: str = "doc_id", text: str = "text", source: str = "source", seed: int = 1
) -> DataFrame:
    """The mix itself: every document's row as often as the mix takes it, unchanged."""
    rows = _allocated(_described(docs, id, text, source, seed), weights, share, most)
    return rows.where("copies > 0").select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("doc.*")

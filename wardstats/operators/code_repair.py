"""Damaged diagnosis and procedure codes matched to the valid codes meant.

A damaged code is compared by what is left when characters are deleted. Two texts that
are at most k insertions, deletions and replacements apart become equal when at most k characters of
each are deleted, so an equi-join on these remains finds every candidate, and its
edit distance decides. No code is compared with all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Each extract's column of codes, and the form of a valid code.
SOURCES = {
    "diagnoses": ("prd_code", r"^[A-Z][0-9]{2,3}\z"),
    "procedures": ("pra_ccam", r"^[A-Z]{4}[0-9]{3}\z"),
}
#: What follows a code after this is a label.
LABEL = " - "


def plain_form(code: Column) -> Column:
    """A code without its label, dots and white space (no-break spaces included), in capitals."""
    return F.upper(F.regexp_replace(F.substring_index(code, LABEL, 1), r"(?U)[.\s]", ""))


def _remains(text: Column, deletions: int) -> Column:
    """All texts left when up to so many characters are deleted, as an array."""
    found = F.array(text)
    for _ in range(deletions):
        shorter = F.transform(
            found,
            lambda t: F.when(
                F.length(t) > 0, F.transform(F.sequence(F.lit(1), F.length(t)), lambda i: F.concat(F.substring(t, 1, i - 1), F.substr(t, i + 1)))
            ).otherwise(F.array().cast("array<string>")),
        )
        found = F.array_distinct(F.concat(found, F.flatten(shorter)))
    return found


def repair_table(codes: DataFrame, valid: str, max_edits: int = 1) -> DataFrame:
    """``(code, n, repaired, edits)`` for each distinct invalid text in ``codes.code``; ``valid`` is the pattern of valid codes.

    ``repaired`` is the plain form if that is valid, else the valid code in ``codes``
    that the fewest edits make of it. Of equally near ones the code on most rows is
    taken, then the smallest. Without one within ``max_edits`` it is null.
    """
    counts = codes.where("code is not null").groupBy("code").agg(F.count(F.lit(1)).alias("n"))
    known = counts.where(F.col("code").rlike(valid)).select(F.col("code").alias("known"), F.col("n").alias("known_n"))
    invalid = counts.where(~F.col("code").rlike(valid)).withColumn("plain", plain_form(F.col("code")))
    cleaned = invalid.where(F.col("plain").rlike(valid)).select("code", "n", F.col("plain").alias("repaired"), F.lit(0).alias("edits"))
    damaged = invalid.where(~F.col("plain").rlike(valid))

    # Texts longer than any valid code can be by more than the edits are beyond repair, and have very many remains.
    longest = known.agg(F.max(F.length("known")).alias("longest"))
    near = damaged.select("plain").distinct().join(F.broadcast(longest), F.length("plain") <= F.col("longest") + max_edits)  # one row
    left = near.select("plain", F.explode(_remains(F.col("plain"), max_edits)).alias("rest"))
    right = known.select("known", "known_n", F.explode(_remains(F.col("known"), max_edits)).alias("rest"))
    pairs = left.join(right, "rest").withColumn("edits", F.levenshtein("plain", "known")).where(F.col("edits") <= max_edits)
    best = pairs.groupBy("plain").agg(F.min(F.struct("edits", (-F.col("known_n")).alias("rows"), "known")).alias("best"))
    matched = damaged.join(best, "plain", "left").select("code", "n", F.col("best.known").alias("repaired"), F.col("best.edits").alias("edits"))
    return cleaned.unionByName(matched)


def repaired(rows: DataFrame, column: str, repairs: DataFrame) -> DataFrame:
    """``rows`` with the repaired codes in place; all other values and rows, and codes beyond repair, stay as written."""
    fixes = repairs.where("repaired is not null").select(F.col("code").alias("_written"), F.col("repaired").alias("_repaired"))
    joined = rows.join(fixes, rows[column] == fixes["_written"], "left")
    return joined.select(*(F.coalesce("_repaired", rows[c]).alias(c) if c == column else rows[c] for c in rows.columns))

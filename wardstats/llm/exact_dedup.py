"""Exact duplicates of whole texts, found batch by batch against immutable snapshots.

Texts are equal when they are identical after lower-casing A-Z. A snapshot is
what earlier batches left behind: one row per distinct text (its SHA-256, its
number of rows and the row that stays) and, for each bucket of digests, a
static binary-fuse filter of about nine bits a digest. An incoming batch first
groups its own duplicates. Its distinct digests then pass the snapshot's
filters: most new texts end there, and only positives are joined with the
snapshot's rows. At last the bytes of all texts that share a digest are
compared; should two ever differ, their rows are left alone.

Null texts count as empty. Of equal texts the row with the largest id stays
(null ids come last; of rows repeated with the same id, one). An empty table
gives an empty result. Other columns of the documents are not read.
"""

from __future__ import annotations

import functools
import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstats.llm.texts import ASCII_LOWER, keep, mix, unused_name, with_text_digest

#: Digests in a filter, on average.
BUCKET_DIGESTS = 8192


class FuseFilter:
    """A static three-way binary-fuse filter of 64-bit keys with 8-bit fingerprints: no false negatives, 0.4% false positives."""

    def __init__(self, seed: int, segment: int, segments: int, cells: np.ndarray):
        self.seed, self.segment, self.segments, self.cells = seed, segment, segments, cells

    @staticmethod
    def _places(keys: np.ndarray, seed: int, segment: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
        """Three cells in consecutive segments, and a fingerprint, of each key."""
        h = mix(keys + np.uint64(seed))
        first = ((h >> np.uint64(32)) * np.uint64(segments * segment) >> np.uint64(32)).astype(np.int64)
        second = (first + segment) ^ ((h >> np.uint64(16)).astype(np.int64) & (segment - 1))
        third = (first + 2 * segment) ^ (h.astype(np.int64) & (segment - 1))
        return np.stack([first, second, third]), (mix(h) & np.uint64(255)).astype(np.uint8)

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        keys = np.unique(keys)
        segment = 1 << max(2, int(np.log(max(len(keys), 2)) / np.log(3.33) + 2.25))
        room = max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(max(len(keys), 3)))
        segments = max(1, -(-int(len(keys) * room) // segment) - 2)
        seed = 0
        while True:
            seed += 1
            if seed % 8 == 0:
                segments += 1 + segments // 20
            places, prints = cls._places(keys, seed, segment, segments)
            if (order := cls._peel(places, (segments + 2) * segment)) is not None:
                break
        cells = np.zeros((segments + 2) * segment, np.uint8)
        for key, cell in reversed(order):
            cells[cell] = prints[key] ^ np.bitwise_xor.reduce(cells[places[:, key]], axis=0)
        return cls(seed, segment, segments, cells)

    @staticmethod
    def _peel(places: np.ndarray, n_cells: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
        """Keys with a cell of their own, taken away round after round; None if some never get one."""
        count = np.bincount(places.ravel(), minlength=n_cells)
        held = np.zeros(n_cells, np.int64)
        for row in places:
            np.bitwise_xor.at(held, row, np.arange(places.shape[1]))
        alone, order, left = np.flatnonzero(count == 1), [], places.shape[1]
        while len(alone):
            key, at = np.unique(held[alone], return_index=True)
            order.append((key, alone[at]))
            left -= len(key)
            touched = places[:, key]
            np.subtract.at(count, touched.ravel(), 1)
            np.bitwise_xor.at(held, touched.ravel(), np.tile(key, 3))
            touched = np.unique(touched)
            alone = touched[count[touched] == 1]
        return None if left else order

    def has(self, keys: np.ndarray) -> np.ndarray:
        places, prints = self._places(keys, self.seed, self.segment, self.segments)
        return np.bitwise_xor.reduce(self.cells[places], axis=0) == prints


def _keys(digests: pd.Series) -> np.ndarray:
    """The first eight bytes of each digest."""
    return np.frombuffer(b"".join(bytes(d[:8]) for d in digests), np.uint64)


def build_filters(groups: DataFrame) -> DataFrame:
    """One filter for each ``bucket`` of the digests in ``groups``."""

    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        f = FuseFilter.build(_keys(pdf.digest))
        return pd.DataFrame({"bucket": pdf.bucket[:1], "seed": f.seed, "segment": f.segment, "segments": f.segments, "cells": [f.cells.tobytes()]})

    return groups.select("bucket", "digest").groupBy("bucket").applyInPandas(build, "bucket long, seed long, segment long, segments long, cells binary")


def screen(groups: DataFrame, filters: DataFrame) -> DataFrame:
    """``groups`` with ``seen``: whether the filter of its bucket holds the digest."""

    def probe(pdf: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        seen = np.zeros(len(pdf), bool)
        if len(pdf):
            for f in held.itertuples():
                seen |= FuseFilter(f.seed, f.segment, f.segments, np.frombuffer(f.cells, np.uint8)).has(_keys(pdf.digest))
        return pdf[["digest"]].assign(seen=seen)

    marks = groups.select("bucket", "digest").groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInPandas(probe, "digest binary, seen boolean")
    return groups.join(marks, "digest")


def _grouped(rows: DataFrame) -> DataFrame:
    """One row per digest: its bucket, number of rows and the row that stays."""
    return rows.groupBy("digest", "bucket").agg(F.count(F.lit(1)).alias("n"), F.max(F.struct("id", "row")).alias("stays"))


def _add_batch(snapshot: DataFrame, batch: DataFrame) -> DataFrame:
    """The snapshot after ``batch`` (both one row per digest): positives of the filters are joined, the rest is new."""
    screened = keep(screen(batch, build_filters(snapshot)))
    old, new = snapshot.alias("old"), screened.where("seen").alias("new")
    joined = old.join(new, F.col("old.digest") == F.col("new.digest"), "full_outer").select(
        F.coalesce("old.digest", "new.digest").alias("digest"),
        F.coalesce("old.bucket", "new.bucket").alias("bucket"),
        (F.coalesce("old.n", F.lit(0)) + F.coalesce("new.n", F.lit(0))).alias("n"),
        F.greatest("old.stays", "new.stays").alias("stays"),
    )
    return joined.unionByName(screened.where("not seen").drop("seen"))


def _differing(docs: DataFrame, text: str, repeated: DataFrame) -> DataFrame:
    """Digests in ``repeated`` whose texts are not all the same bytes."""

    def texts(batches):
        for pdf in batches:
            pdf["text"] = [(t or b"").translate(ASCII_LOWER) for t in pdf["text"]]
            pdf = pdf.drop_duplicates()  # copies that lie together are compared here
            yield pdf.assign(digest=[hashlib.sha256(t).digest() for t in pdf["text"]])

    read = docs.select(F.col(text).cast("binary").alias("text")).mapInPandas(texts, "text binary, digest binary")
    return read.join(repeated, "digest", "left_semi").groupBy("digest").agg(F.min("text").alias("least"), F.max("text").alias("most")).where("least <> most").select("digest")


def duplicate_groups(docs: DataFrame, id: str = "doc_id", text: str = "text", batches: int = 2) -> DataFrame:
    """One row per document: id, keep_id, group_size, kept and the text's SHA-256 (``digest``, binary).

    The table is taken as ``batches`` arrivals, dealt by a hash of the id; the
    result does not depend on their number.
    """
    rows = with_text_digest(docs.select(F.col(id).alias("id"), F.col(text).alias("text")), "text", "digest")
    rows = keep(rows.select("id", "digest", F.monotonically_increasing_id().alias("row")))
    buckets = rows.count() // BUCKET_DIGESTS + 1
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(buckets))).withColumn("batch", F.pmod(F.xxhash64("id"), F.lit(batches)))
    arrivals = [_grouped(rows.where(F.col("batch") == i)) for i in range(batches)]
    groups = keep(functools.reduce(_add_batch, arrivals))

    differing = _differing(docs, text, groups.where("n > 1").select("digest")).withColumn("differs", F.lit(True))
    groups = keep(groups.where("n > 1").join(differing, "digest", "left").where("differs is null").select("digest", "n", "stays"))
    own = F.struct("id", "row")
    return (
        rows.select("id", "row", "digest")
        .join(groups, "digest", "left")
        .select(
            "id",
            F.coalesce("stays", own)["id"].alias("keep_id"),
            F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
            (F.coalesce("stays", own)["row"] == F.col("row")).alias("kept"),
            "digest",
        )
    )


def drop_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs``, of each group of equal texts only the row that stays, whole and unchanged."""
    dropped = keep(duplicate_groups(docs, id, text).where("not kept").select(F.col("digest").alias("_digest"), F.col("id").alias("_id"), "keep_id"))
    digest = unused_name(docs, "digest")
    marked = with_text_digest(docs, text, digest)
    again = dropped.where("_id <=> keep_id").select("_digest", "_id").distinct()  # rows repeated with the id that stays
    others = dropped.where("not (_id <=> keep_id)").select("_digest", "_id").distinct()
    same = (marked[digest] == F.col("gone._digest")) & marked[id].eqNullSafe(F.col("gone._id"))
    left = marked.join(others.alias("gone"), same, "left_anti")
    if not again.isEmpty():
        repeated = left.join(again.alias("gone"), same, "left_semi").dropDuplicates([digest, id])
        left = left.join(again.alias("gone"), same, "left_anti").unionByName(repeated)
    return left.select(*docs.columns)

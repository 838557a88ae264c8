"""Exact copies, near copies and near vectors against brute force."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pytest

from wardstats.llm import exact_dedup, near_dedup, vector_dedup
from wardstats.llm.components import components

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def groups(n, linked):
    """The smallest place reachable from each of ``n`` places."""
    label = list(range(n))
    for i in range(n):
        for j in range(i):
            if linked(i, j):
                a, b = label[i], label[j]
                label = [min(a, b) if x in (a, b) else x for x in label]
    return label


def smallest(ids, label):
    held = defaultdict(list)
    for i, k in zip(ids, label):
        held[k] += [i] if i is not None else []
    return [min(held[k], default=None) for k in label]


def test_filter_holds_all_its_keys():
    for n in (0, 1, 7, 5000):
        keys = np.random.default_rng(n).integers(0, 2**63, n).astype(np.uint64)
        held = exact_dedup.FuseFilter.build(keys)
        assert held.has(keys).all()
        assert held.has(np.arange(20_000, dtype=np.uint64)).mean() < 0.01


def test_exact_copies(docs, none, rows):
    found = exact_dedup.duplicate_groups(docs)
    held = defaultdict(list)
    for r in rows:
        held[(r[1] or "").translate(LOWER)].append(-1 if r[0] is None else r[0])
    expected = sorted((-1 if r[0] is None else r[0], max(g := held[(r[1] or "").translate(LOWER)]), len(g)) for r in rows)
    got = found.na.fill(-1).select("id", "keep_id", "group_size").collect()
    assert sorted(map(tuple, got)) == expected
    assert found.where("kept").count() == len(held)
    left = exact_dedup.drop_duplicates(docs)
    assert left.columns == docs.columns and left.count() == len(held)
    assert exact_dedup.drop_duplicates(none).count() == 0


def test_near_copies(docs, none, rows):
    def shingles(text, size):
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        return {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()

    sets = [shingles(r[1], 2) for r in rows]
    label = groups(len(rows), lambda i, j: bool(sets[i]) and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]))
    expected = [(r[0], len(s), c) for r, s, c in zip(rows, sets, smallest([r[0] for r in rows], label))]
    got = near_dedup.near_duplicates(docs, words=2).select("id", "n_shingles", "component_id").collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected))
    assert near_dedup.near_duplicates(none).count() == 0


def test_columns_named_like_helpers_are_kept(docs):
    marked = docs.where("doc_id < 250").selectExpr("*", "doc_id as _digest", "'own' as Digest", "1 as _id", "2 as _key")
    for drop in (exact_dedup.drop_duplicates, near_dedup.drop_near_duplicates):
        left = drop(marked)
        assert left.columns == marked.columns
        found = left.collect()
        assert found and all((r["_digest"], r["Digest"], r["_id"], r["_key"]) == (r["doc_id"], "own", 1, 2) for r in found)


def test_pruning_rarely_drops_similar_pairs():
    draw = np.random.default_rng(1)
    same = draw.random((4000, near_dedup.BANDS * near_dedup.BAND_ROWS)) < 0.8
    assert len(near_dedup._similar(same, np.ones_like(same), near_dedup.least_matches(0.8))) == 4000


def test_near_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK", 16)  # several cells and blocks
    draw = np.random.default_rng(2)
    centre = draw.normal(size=(6, 8))
    vectors = [(centre[i % 6] + draw.normal(size=8) * draw.choice([0.05, 0.3])).tolist() for i in range(120)]
    vectors += [vectors[0], vectors[0], [2 * x for x in vectors[1]], None, [0.0] * 8, [float("nan")] * 8, [None] * 8, [1.0], [1.0, 0.0]]
    ids = [*range(len(vectors) - 1), None]
    table = spark.createDataFrame(list(zip(ids, vectors)), "vec_id long, embedding array<double>")
    unit = [np.pad(v, (0, 8 - len(v))) / np.linalg.norm(v) if v and None not in v and np.isfinite(v).all() and any(v) else np.zeros(8) for v in vectors]
    near = np.array(unit) @ np.array(unit).T >= 0.9 - 1e-12
    component = smallest(ids, groups(len(ids), lambda i, j: near[i, j]))
    expected = [(k, int(near[i].sum() - near[i, i]), component[i]) for i, k in enumerate(ids)]
    got = vector_dedup.linked_vectors(table, 0.9).select("id", "n_links", "component_id").collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected))
    assert vector_dedup.linked_vectors(table.limit(0)).count() == 0


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).distinct().collect()}
    assert found == {**{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 120)}}


def test_one_of_each_group_of_near_copies_stays(spark):
    base = " ".join(f"w{i}" for i in range(60))
    texts = [(None, f"{base} a"), (None, f"{base} b"), (None, f"{base} b")]  # no ids
    other = base.replace("w", "v")
    texts += [(1, f"{other} a"), (1, f"{other} b"), (1, f"{other} b"), (2, f"{other} c")]  # the smallest id repeated
    table = spark.createDataFrame([*texts, (3, "alone"), (4, None), (4, None)], "doc_id long, text string")
    left = near_dedup.drop_near_duplicates(table)
    assert sorted(str(r["doc_id"]) for r in left.collect()) == ["1", "3", "4", "4", "None"]
    assert near_dedup.near_duplicates(table).where("kept").count() == 5

"""Frequent sets of codes against all subsets of small made-up stays."""

from __future__ import annotations

import itertools
import random

import duckdb
import pytest

from wardstats import jobs
from wardstats.duckdb_sql import FREQUENT_CODE_SETS_SQL
from wardstats.operators import code_sets
from wardstats.operators.code_sets import frequent_code_sets

ROWS = "pmr_id long, code string"


def _by_all_subsets(stays, n_stays, one_in, min_codes):
    counts = {}
    for codes in stays.values():
        for size in range(1, len(codes) + 1):
            for subset in itertools.combinations(sorted(codes), size):
                counts[subset] = counts.get(subset, 0) + 1
    every = sorted({c for codes in stays.values() for c in codes})
    return {
        s: n
        for s, n in counts.items()
        if len(s) >= min_codes and n >= 2 and n * one_in >= n_stays and all(counts.get(tuple(sorted({*s, c})), 0) < n for c in every if c not in s)
    }


@pytest.mark.parametrize("seed, one_in, min_codes, always", [(1, 1000, 3, ()), (2, 10, 1, ()), (3, 1000, 2, ("K", "B")), (4, 1, 1, ("A", "E", "Z"))])
def test_same_as_all_subsets(spark, seed, one_in, min_codes, always):
    draw = random.Random(seed)
    stays = {i: {*draw.sample("ABCDEFGHé", draw.randint(1, 6)), *always} for i in range(40)}
    rows = [(i, c) for i, codes in stays.items() for c in codes]
    found = frequent_code_sets(spark.createDataFrame(rows + rows[::3], ROWS), len(stays), one_in, min_codes).collect()
    assert len({tuple(r.codes) for r in found}) == len(found)
    assert {tuple(r.codes): r.n_stays for r in found} == _by_all_subsets(stays, len(stays), one_in, min_codes)
    assert all(r.share == r.n_stays / len(stays) for r in found)


def test_job_matches_sql(spark, test_data_dir):
    folder, con = f"{test_data_dir}/sf0.001", duckdb.connect()
    for table in ("rum_stays", "rum_diagnoses", "rum_procedures"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    expected = con.execute(FREQUENT_CODE_SETS_SQL).fetchall()
    assert expected and sorted(map(tuple, jobs.frequent_code_sets(spark, folder).collect())) == sorted(expected)


def test_equal_long_stays_give_one_set(spark):
    rows = [(i, f"C{c:03d}") for i in (1, 2) for c in range(300)] + [(3, "C000")]
    assert [(len(r.codes), r.n_stays) for r in frequent_code_sets(spark.createDataFrame(rows, ROWS), 3).collect()] == [(300, 2)]


def test_no_stays(spark):
    assert frequent_code_sets(spark.createDataFrame([], ROWS), 0).count() == 0


def test_rounds_store_numbers_instead_of_codes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(code_sets, "scratch_folder", lambda *_: str(tmp_path / "sets"))
    rows = [(i, f"C{c:02d}") for i in range(4) for c in range(i, 12)]
    found = frequent_code_sets(spark.createDataFrame(rows, ROWS), 4).collect()
    assert {(r.codes[0], len(r.codes), r.n_stays) for r in found} == {("C01", 11, 2), ("C02", 10, 3), ("C03", 9, 4)}
    for name in ("held-0", "grown-1", "closed-1"):
        assert "string" not in spark.read.parquet(str(tmp_path / "sets" / name)).schema.simpleString()

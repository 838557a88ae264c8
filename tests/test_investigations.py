"""Contacts, conflicts and breaks in activity against their SQL or all possible divisions. All rows are made up."""

from __future__ import annotations

import itertools
import os
import random
from collections import Counter

import duckdb
import numpy as np
import pytest

from wardstats import jobs
from wardstats.duckdb_sql import statements
from wardstats.operators.breaks import best_cuts
from wardstats.sources.report_store import read_table

STAYS = "pmr_id long, rss_id long, pmr_um string, pmr_startdate string, pmr_enddate string, pmr_duration string, ghm string, pmr_age int, pmr_sex string"


def _same_as_sql(spark, folder, name):
    con = duckdb.connect()
    for table in ("rum_stays", "rum_diagnoses", "rum_procedures"):
        path = f"{folder}/{table}.parquet"
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}{'/*.parquet' * os.path.isdir(path)}')")
    expected = con.execute(statements()[name]).fetchall()
    found = [tuple(r) for r in getattr(jobs, name)(spark, folder).collect()]
    assert sorted(map(repr, found)) == sorted(map(repr, expected))
    return expected


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory):
    """Few units and days, so that most stays meet; ids and episodes that repeat, with gaps between their rows."""
    draw, folder = random.Random(8), tmp_path_factory.mktemp("crowded")
    rows = []
    for _ in range(500):
        first = draw.randint(1, 28)
        last = first + draw.choice([-1, 0, 0, 1, 2, 5, 20])
        day = lambda n: draw.choice([f"{(n - 1) % 28 + 1:02d}/{1 + (n - 1) // 28:02d}/2021"] * 30 + ["", None])
        rows.append((draw.randint(1, 330), draw.choice([None, *range(200)]), draw.choice(["A", "B", "C", None]), day(max(first, 1)), day(max(last, 1)), draw.choice(["0", "1", "3,5", None]), "05M28T", 50, draw.choice(["1", "1", "2", None])))
    spark.createDataFrame(rows + rows[:40], STAYS).write.parquet(f"{folder}/rum_stays.parquet")
    codes = [(i, draw.choice([None, *range(1, 340)]), draw.choice(["principal", "a", None]), draw.choice(["A150", " a16.2", "\u00a0A19", "A14", "I10", "i1.0", "I 10", None, "J189"])) for i in range(300)]
    spark.createDataFrame(codes, "prd_id long, pmsi_rum_pmr_id long, prd_type string, prd_code string").write.parquet(f"{folder}/rum_diagnoses.parquet")
    spark.createDataFrame([], "pra_id long, pmsi_rum_pmr_id long, pra_ccam string").write.parquet(f"{folder}/rum_procedures.parquet")
    return str(folder)


@pytest.mark.parametrize("name", ["exposure_contacts", "stay_conflicts"])
def test_crowded_units(spark, crowded, name):
    assert len(_same_as_sql(spark, crowded, name)) > 100


def test_other_diseases(spark, crowded):
    assert jobs.exposure_contacts(spark, crowded, codes=("Z99",)).count() == 0
    assert jobs.exposure_contacts(spark, crowded, codes=("j18",)).count() > 0


def test_codes_are_repaired_in_both_extracts(spark, tmp_path, test_data_dir):
    folder, target = f"{tmp_path}/in", f"{tmp_path}/out"
    codes = ["C509"] * 5 + ["C508"] * 9 + ["C50"] * 2 + ["c50.9", "C5O9", "C 50", "C509 - tumeur", "X", "C5099", "", "\u00a0C508", None, "CC509", "K358", "K35Z8", "long text that is no code at all"]
    spark.createDataFrame([(i, 1, "p", c, i) for i, c in enumerate(codes)], "prd_id long, pmsi_rum_pmr_id long, prd_type string, prd_code string, more int").write.parquet(f"{folder}/rum_diagnoses.parquet")
    acts = ["HHFA016", "HHFA016", "HHFA017", "HHFA01", "hhfa 016", "HHFA0", None]
    spark.createDataFrame([(i, 1, c) for i, c in enumerate(acts)], "pra_id long, pmsi_rum_pmr_id long, pra_ccam string").write.parquet(f"{folder}/rum_procedures.parquet")
    spark.createDataFrame([], STAYS).write.parquet(f"{folder}/rum_stays.parquet")
    _same_as_sql(spark, folder, "code_repair")
    found = {r["code"]: (r["repaired"], r["edits"]) for r in jobs.code_repair(spark, folder, target).collect()}
    assert (found["C5O9"], found["c50.9"], found["X"], found["HHFA01"], found["C5099"]) == (("C509", 1), ("C509", 0), (None, None), ("HHFA016", 1), ("C509", 1))
    raw = spark.read.parquet(f"{folder}/rum_diagnoses.parquet")
    corrected = read_table(spark, target, "rum_diagnoses", raw.schema).orderBy("prd_id").collect()
    assert [r["prd_code"] for r in corrected] == [(found.get(c, (c,))[0] or c) for c in codes] and [r["more"] for r in corrected] == list(range(len(codes)))
    two = {r["code"]: r["edits"] for r in jobs.code_repair(spark, folder, max_edits=2).collect()}
    assert two["HHFA0"] == 2 and two["C5O9"] == 1


def test_pathways_of_all_episodes(spark, tmp_path):
    draw, rows, visits = random.Random(5), [], {}
    for episode in range(60):
        units = [draw.choice("ABCD") for _ in range(draw.randint(1, 6))]
        visits[episode] = [u for u, before in zip(units, [None, *units]) if u != before]
        rows += [(episode * 10 + i, episode, u, f"{i + 1:02d}/03/2021", None, None, None, 1, "1") for i, u in enumerate(units)]
    rows += rows[:20] + [(1000, None, "A", "01/03/2021", None, None, None, 1, "1"), (1001, 3, "D", "?", None, None, None, 1, "1")]
    spark.createDataFrame(rows, STAYS).write.parquet(f"{tmp_path}/rum_stays.parquet")
    followed, direct = Counter(), Counter()
    for v in visits.values():
        followed.update({tuple(v[i] for i in places) for k in range(2, len(v) + 1) for places in itertools.combinations(range(len(v)), k)})
        direct.update({tuple(v[i:j]) for i in range(len(v)) for j in range(i + 2, len(v) + 1)})
    expected = sorted((p, n, direct[p]) for p, n in followed.items() if n >= 2)
    assert sorted((tuple(r["pathway"]), r["n"], r["n_direct"]) for r in jobs.unit_pathways(spark, str(tmp_path)).collect()) == expected
    assert jobs.unit_pathways(spark, str(tmp_path), min_episodes=1000).count() == 0


def test_best_cuts_of_all_possible_ones():
    draw = np.random.default_rng(1)
    for n in (5, 6, 9, 12):
        for _ in range(12):
            y = np.repeat(draw.integers(0, 4, n), draw.integers(1, 5, n))[:n] * 2.0 + draw.integers(0, 2, n)
            noise, costs = np.mean(np.diff(y) ** 2) / 2, []
            for k in range(n // 3):
                for cuts in itertools.combinations(range(3, n - 2), k):
                    parts = np.split(y, cuts)
                    if min(map(len, parts)) >= 3 and noise and n >= 6:
                        costs.append((round(sum(((p - p.mean()) ** 2).sum() for p in parts) / noise + k * 3 * np.log(n), 9), k, cuts))
            assert best_cuts(y) == [0, *(min(costs)[2] if costs else ())]


def test_breaks_of_an_opening_and_a_closure(spark, extracts_dir):
    months = [(y, m) for y in (2020, 2021) for m in range(1, 13)]
    stays = [(i * 100 + k, "A" if i < 12 else "B", f"{k % 28 + 1:02d}/{m:02d}/{y}", None, "1", None) for i, (y, m) in enumerate(months) for k in range(30 + i % 2)]
    folder = extracts_dir(stays, [(s[0], s[0], "principal", "I10") for s in stays], [])
    found = sorted((r["unit"], str(r["first_month"]), str(r["last_month"]), r["n_stays"]) for r in jobs.activity_breaks(spark, folder).collect())
    assert found == [("A", "2020-01-01", "2020-12-01", 366), ("A", "2021-01-01", "2021-12-01", 0), ("B", "2020-01-01", "2020-12-01", 0), ("B", "2021-01-01", "2021-12-01", 366)]
    assert jobs.activity_breaks(spark, extracts_dir([], [], [])).count() == 0

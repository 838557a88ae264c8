"""Every job against its DuckDB statement over the shared test tables.

The statements in ``wardstats.duckdb_sql`` state each result independently of
the Spark plans; here both run on the raw extract tables of TEST_DATA_DIR
(the sf0.001 folder, and the sf0.01 folder for the headline tables).
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import pytest

from wardstats import jobs
from wardstats.duckdb_sql import statements

TABLES = ("rum_stays", "rum_diagnoses", "rum_procedures")
HEADLINE = ("unit_summary", "unit_detail", "top_dp", "top_dp_dr_pairs", "code_counts", "overview")


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _check(spark, folder, name):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    sql = statements()[name]
    df = getattr(jobs, name)(spark, folder)
    assert df.columns == [d[0] for d in con.execute(sql).description]
    got = Counter(tuple(_norm(x) for x in r) for r in df.collect())
    want = Counter(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])


@pytest.mark.parametrize("name", sorted(statements()))
def test_job_matches_sql_small(spark, test_data_dir, name):
    _check(spark, f"{test_data_dir}/sf0.001", name)


@pytest.mark.parametrize("name", HEADLINE)
def test_headline_matches_sql(spark, test_data_dir, name):
    _check(spark, f"{test_data_dir}/sf0.01", name)

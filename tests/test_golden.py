"""The hand-checked data set of conftest: every per-unit measure, rankings, pairs and the overview."""

from __future__ import annotations

import datetime as dt

import pytest

from wardstats import jobs
from wardstats.plans.report import DETAIL_SCHEMA, SUMMARY_COLUMNS, SUMMARY_SCHEMA

from discharge_rows import by_unit, types_of

D = dt.datetime

# Expected measures per unit, worked out by hand from the rows in conftest.
EXPECTED = {
    "unit": ("0200", "1000", "XC130"),
    "first_start": (D(2021, 7, 1), D(2021, 2, 3), D(2021, 1, 5)),
    "last_end": (D(2021, 7, 3), D(2022, 1, 7), D(2021, 6, 27)),
    "n_stays": (1, 4, 3),
    "median_duration": (2.0, 0.75, 5.5),
    "activity_pct": (12.5, 50.0, 37.5),
    "n_sessions": (0, 2, 1),
    "session_pct": (0.0, 50.0, 33.3),
    "dp_distinct": (1, 3, 3),
    "dp_top_code": ("J440", "Z511", "K802"),
    "dp_top_pct": (100.0, 50.0, 66.7),
    "dp_rare_pct": (100.0, 50.0, 33.3),
    "dr_rows": (0, 3, 1),
    "dr_pct": (0.0, 75.0, 33.3),
    "dr_distinct": (0, 2, 1),
    "dr_top_code": ("Aucun DR", "C509", "N185"),
    "dr_top_pct": (0.0, 50.0, 33.3),
    "das_stays": (0, 2, 0),
    "das_pct": (0.0, 50.0, 0.0),
    "das_distinct": (0, 2, 0),
    "das_top_code": ("Aucun DAS", "I10", "Aucun DAS"),
    "das_top_pct": (0.0, 50.0, 0.0),
    "act_stays": (0, 2, 2),
    "act_pct": (0.0, 50.0, 66.7),
    "act_distinct": (0, 2, 1),
    "act_top_code": ("Aucun Acte", "ZBQK002", "HHFA016"),
    "act_top_pct": (0.0, 50.0, 133.3),
    "duration_mean": (2.0, 2.88, 5.5),
    "duration_min": (2.0, 0.0, 4.0),
    "duration_q1": (2.0, 0.0, 4.75),
    "duration_q3": (2.0, 3.625, 6.25),
    "duration_max": (2.0, 10.0, 7.0),
    "dp_top_count": (1, 2, 2),
    "dp_min_count": (1, 1, 1),
    "dr_top_count": (0, 2, 1),
    "das_top_count": (0, 2, 0),
    "act_top_count": (0, 2, 4),
    "act_rare_pct": (0.0, 25.0, 0.0),
}


# Jobs whose name differs from the measure they return.
STAY_MEASURE_JOBS = {
    "n_stays": "unit_stay_count",
    "median_duration": "unit_median_duration",
    "activity_pct": "unit_activity_share",
    "n_sessions": "unit_session_count",
    "session_pct": "unit_session_share",
}


def expected_rows(columns):
    units = EXPECTED["unit"]
    return {u: {c: EXPECTED[c][i] for c in columns} for i, u in enumerate(units)}


def test_cohort_is_stays_one_to_eight(spark, golden):
    ids = sorted(r.pmr_id for r in jobs.cohort_stays(spark, golden).collect())
    assert ids == [1, 2, 3, 4, 5, 6, 7, 8]


def test_unit_summary_all_columns(spark, golden):
    df = jobs.unit_summary(spark, golden)
    assert types_of(df.schema) == types_of(SUMMARY_SCHEMA)
    assert by_unit(df) == expected_rows(SUMMARY_COLUMNS)


def test_unit_detail_measures_and_lists(spark, golden):
    df = jobs.unit_detail(spark, golden, top_dp=2)
    assert types_of(df.schema) == types_of(DETAIL_SCHEMA)
    got = by_unit(df)
    extra = [c for c in EXPECTED if c != "unit"]
    for unit, want in expected_rows(extra).items():
        assert {c: got[unit][c] for c in extra} == want, unit
    assert [(e["rank"], e["code"], e["n"], e["pct"]) for e in got["XC130"]["top_dp"]] == [
        (1, "K802", 2, 66.67),
        (2, "Z491", 2, 66.67),
    ]
    assert got["0200"]["top_dr"] == [] and got["0200"]["top_pairs"] == []
    assert [(e["dp"], e["dr"], e["n"], e["pct"]) for e in got["1000"]["top_pairs"]] == [
        ("Z511", "C509", 2, 67),
        ("Z511", "C189", 1, 33),
    ]


@pytest.mark.parametrize(
    "name",
    [c for c in SUMMARY_COLUMNS if c not in ("unit", "first_start", "last_end")]
    + ["dp_top_count", "dp_min_count", "dr_top_count", "das_top_count", "act_top_count", "act_rare_pct"],
)
def test_single_measure_jobs(spark, golden, name):
    job = getattr(jobs, STAY_MEASURE_JOBS.get(name, name))
    got = by_unit(job(spark, golden), name)
    assert got == expected_rows([name])


def test_duration_profile(spark, golden):
    got = by_unit(jobs.unit_duration_profile(spark, golden))
    assert got["1000"] == {
        "unit": "1000",
        "duration_mean": 2.88,
        "duration_min": 0.0,
        "duration_q1": 0.0,
        "duration_median": 0.75,
        "duration_q3": 3.625,
        "duration_max": 10.0,
    }


def test_top_dp_tie_at_the_cut(spark, golden):
    rows = sorted(tuple(r) for r in jobs.top_dp(spark, golden, top_dp=2).collect())
    assert rows == [
        ("0200", 1, "J440", 1, 100.0),
        ("1000", 1, "Z511", 2, 50.0),
        ("1000", 2, "I500", 1, 25.0),
        ("XC130", 1, "K802", 2, 66.67),
        ("XC130", 2, "Z491", 2, 66.67),
    ]


def test_top_pairs(spark, golden):
    rows = sorted(tuple(r) for r in jobs.top_dp_dr_pairs(spark, golden).collect())
    assert rows == [
        ("1000", 1, "Z511", "C509", 2, 67),
        ("1000", 2, "Z511", "C189", 1, 33),
        ("XC130", 1, "K802", "N185", 1, 100),
        ("XC130", 2, "Z491", "N185", 1, 100),
    ]


def test_dp_dr_pairs_keep_dp_without_dr(spark, golden):
    rows = sorted(jobs.dp_dr_pairs(spark, golden).collect(), key=lambda r: (r.pmr_id, r.dp, r.dr or ""))
    assert [(r.pmr_id, r.dp, r.dr) for r in rows if r.pmr_id in (2, 3, 5)] == [
        (2, "Z511", "C189"),
        (2, "Z511", "C509"),
        (3, "I500", None),
        (5, "K358", None),
        (5, "Z491", None),
    ]


def test_overview(spark, golden):
    row = jobs.overview(spark, golden, label="Hôpital test").first().asDict()
    assert row == {
        "label": "Hôpital test",
        "period": "du 05-01-2021 au 07-01-2022",
        "first_start": D(2021, 1, 5),
        "last_end": D(2022, 1, 7),
        "n_units": 3,
        "n_stays": 8,
        "n_stays_k": 0.0,
        "n_sessions": 3,
        "n_sessions_k": 0.0,
        "session_pct": 37.5,
        "n_negligible": 3,
    }


def test_code_counts_exact_codes(spark, golden):
    rows = {(r.unit, r.kind, r.code): r.n for r in jobs.code_counts(spark, golden).collect()}
    assert rows[("XC130", "act", "HHFA016")] == 4
    assert rows[("1000", "dr", "C509")] == 2
    assert ("0200", "das", "Z720") not in rows
    assert sum(n for (u, k, _), n in rows.items() if k == "dp") == 10


def test_orphans_and_rejects(spark, golden):
    orphans = sorted(tuple(r) for r in jobs.orphan_child_rows(spark, golden).collect())
    assert orphans == [("diagnoses", 22, 99), ("procedures", 10, 99)]
    assert jobs.stay_parse_rejects(spark, golden).count() == 0


def test_period_label_and_span(spark, golden):
    assert jobs.period_label(spark, golden).first().period == "du 05-01-2021 au 07-01-2022"
    span = jobs.cohort_date_span(spark, golden).first()
    assert (span.first_start, span.last_end) == (D(2021, 1, 5), D(2022, 1, 7))


def test_cohort_totals(spark, golden):
    row = jobs.cohort_totals(spark, golden).first().asDict()
    assert row == {
        "n_units": 3, "n_stays": 8, "n_stays_k": 0.0, "n_sessions": 3, "n_sessions_k": 0.0, "session_pct": 37.5,
    }


def _unpacked_lists(detail_rows):
    out = []
    for row in detail_rows:
        d = row.asDict(recursive=True)
        for kind in ("dp", "dr", "das", "act"):
            out += [(d["unit"], kind, e["rank"], e["code"], None, None, e["n"], e["pct"]) for e in d[f"top_{kind}"]]
        out += [(d["unit"], "pairs", e["rank"], None, e["dp"], e["dr"], e["n"], e["pct"]) for e in d["top_pairs"]]
    return out


@pytest.mark.parametrize("units", [None, ["1000", "nowhere"]])
def test_flat_lists_equal_the_detail_lists(spark, golden, units):
    flat = [tuple(r) for r in jobs.unit_detail_flat(spark, golden, units=units).collect()]
    nested = _unpacked_lists(jobs.unit_detail(spark, golden, units=units).collect())
    key = lambda t: tuple("" if v is None else str(v) for v in t)
    assert sorted(flat, key=key) == sorted(nested, key=key)
    assert ("1000", "pairs", 1, None, "Z511", "C509", 2, 67.0) in flat
    assert units is None or {t[0] for t in flat} == {"1000"}

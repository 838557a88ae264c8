"""Edge cases: each test changes the golden extracts in one way and checks the consequence."""

from __future__ import annotations

import datetime as dt

import pytest

from wardstats import jobs
from wardstats.functions import BoundError

from discharge_rows import GOLDEN_DIAGNOSES, GOLDEN_PROCEDURES, GOLDEN_STAYS, by_unit

D = dt.datetime


def cohort_ids(spark, folder, **params):
    return sorted(r.pmr_id for r in jobs.cohort_stays(spark, folder, **params).collect())


def test_fold_case_lets_capital_types_count(spark, golden):
    summary = by_unit(jobs.unit_summary(spark, golden, fold_case=True), "n_stays")
    assert sum(v["n_stays"] for v in summary.values()) == 9
    assert set(summary) == {"0200", "1000", "XC130", "3000"}


def test_missing_type_has_no_kind(spark, extracts_dir):
    diagnoses = [(i, s, None if i == 8 else t, c) for i, s, t, c in GOLDEN_DIAGNOSES]
    folder = extracts_dir(diagnoses=diagnoses)
    assert by_unit(jobs.das_distinct(spark, folder))["1000"]["das_distinct"] == 1


def test_missing_unit_is_reported_as_nan(spark, extracts_dir):
    stays = [(i, None if i == 8 else u, *rest) for i, u, *rest in GOLDEN_STAYS]
    units = set(by_unit(jobs.unit_summary(spark, extracts_dir(stays=stays))))
    assert units == {"1000", "XC130", "nan"}


def test_unit_text_kept_as_written(spark, extracts_dir):
    stays = [(i, {"1000": " 0200", "XC130": "200"}.get(u, u), *rest) for i, u, *rest in GOLDEN_STAYS]
    units = set(by_unit(jobs.unit_summary(spark, extracts_dir(stays=stays))))
    assert units == {"0200", " 0200", "200"}


def test_columns_found_by_name_and_markers_are_missing(spark, tmp_path):
    # Column order shuffled, an extra column, and 'NA' written for a missing code.
    stays = spark.createDataFrame(
        [(ghm, d, e, s, u, i, "x") for i, u, s, e, d, ghm in GOLDEN_STAYS],
        "ghm string, pmr_duration string, pmr_enddate string, pmr_startdate string, pmr_um string, "
        "pmr_id bigint, extra string",
    )
    diagnoses = spark.createDataFrame(
        [(c if i != 19 else "NA", t, s, i) for i, s, t, c in GOLDEN_DIAGNOSES],
        "prd_code string, prd_type string, pmsi_rum_pmr_id bigint, prd_id bigint",
    )
    procedures = spark.createDataFrame(GOLDEN_PROCEDURES, "pra_id bigint, pmsi_rum_pmr_id bigint, pra_ccam string")
    folder = str(tmp_path / "shuffled")
    stays.write.parquet(f"{folder}/rum_stays.parquet")
    diagnoses.write.parquet(f"{folder}/rum_diagnoses.parquet")
    procedures.write.parquet(f"{folder}/rum_procedures.parquet")
    assert cohort_ids(spark, folder) == [1, 2, 3, 4, 5, 6, 7, 8]
    assert by_unit(jobs.dp_top_code(spark, folder))["1000"]["dp_top_code"] == "Z511"


def test_csv_export_is_read(spark, tmp_path):
    # The hospital export layout: semicolon-separated CSV with a header and decimal comma.
    folder = tmp_path / "csv"
    folder.mkdir()

    def write(name, header, rows):
        lines = [";".join(header)] + [";".join("" if v is None else str(v) for v in r) for r in rows]
        (folder / name).write_text("\n".join(lines) + "\n", encoding="utf-8")

    write("pmsi_rum.csv", ["pmr_id", "pmr_um", "pmr_startdate", "pmr_enddate", "pmr_duration", "ghm"], GOLDEN_STAYS)
    write("pmsi_diag.csv", ["prd_id", "pmsi_rum_pmr_id", "prd_type", "prd_code"], GOLDEN_DIAGNOSES)
    write("pmsi_act.csv", ["pra_id", "pmsi_rum_pmr_id", "pra_ccam"], GOLDEN_PROCEDURES)
    summary = by_unit(jobs.unit_summary(spark, str(folder), layout="csv"), "n_stays", "median_duration")
    assert summary == {
        "0200": {"n_stays": 1, "median_duration": 2.0},
        "1000": {"n_stays": 4, "median_duration": 0.75},
        "XC130": {"n_stays": 3, "median_duration": 5.5},
    }


def test_repeated_stay_row_counts_twice_but_covers_once(spark, extracts_dir):
    stays = GOLDEN_STAYS[:3] + [GOLDEN_STAYS[2]] + GOLDEN_STAYS[3:]
    got = by_unit(jobs.unit_summary(spark, extracts_dir(stays=stays)), "n_stays", "das_stays")["1000"]
    assert got == {"n_stays": 5, "das_stays": 2}


def test_period_is_containment(spark, golden):
    assert cohort_ids(spark, golden, start="03/02/2021", end="31/12/2021") == [1, 2, 3, 6, 7, 8]


def test_end_bound_is_day_first_and_inclusive_to_the_second(spark, golden):
    assert cohort_ids(spark, golden, end="03/02/2021") == [1, 5]
    assert cohort_ids(spark, golden, end="2021-01-09") == [5]
    assert cohort_ids(spark, golden, end="09/01/2021 00:00:00") == [5]


def test_partial_end_bound_is_first_instant_and_empty_cohort_is_fine(spark, golden):
    assert jobs.unit_summary(spark, golden, end="2021").count() == 0
    row = jobs.overview(spark, golden, end="2021").first().asDict()
    assert row["n_units"] == 0 and row["n_stays"] == 0 and row["n_sessions"] == 0
    assert row["first_start"] is None and row["period"] is None and row["session_pct"] is None
    assert jobs.selected_period_summary(spark, golden, end="2021", units=["1000"]).count() == 0


@pytest.mark.parametrize(
    "bound, expected",
    [
        ("03/02/2021", D(2021, 2, 3)),
        ("03-02-2021", D(2021, 2, 3)),
        ("2021-02-03", D(2021, 2, 3)),
        ("2021/02/03 14:30", D(2021, 2, 3, 14, 30)),
        ("03/02/2021 14:30:15", D(2021, 2, 3, 14, 30, 15)),
        ("2021/02", D(2021, 2, 1)),
        ("02/2021", D(2021, 2, 1)),
        ("2021", D(2021, 1, 1)),
        ("all", None),
        (None, None),
    ],
)
def test_bound_layouts(bound, expected):
    from wardstats.functions import parse_bound

    assert parse_bound(bound) == expected


@pytest.mark.parametrize("bound", ["31/02/2021", "next year", "2021-13", "13/13/2021"])
def test_bad_bound_raises(bound):
    from wardstats.functions import parse_bound

    with pytest.raises(BoundError):
        parse_bound(bound)


def test_stays_from_and_until(spark, golden):
    starts = sorted(r.pmr_id for r in jobs.stays_from(spark, golden, start="01/07/2021").collect())
    assert starts == [4, 8, 10]
    ends = sorted(r.pmr_id for r in jobs.stays_until(spark, golden, end="03/02/2021").collect())
    assert ends == [1, 5, 9]


def test_unit_selection_keeps_totals(spark, golden):
    rows = by_unit(jobs.select_units(spark, golden, units=["XC130", "nope", " 1000"]), "activity_pct")
    assert rows == {"XC130": {"activity_pct": 37.5}}
    overview = jobs.overview(spark, golden, units=["XC130", "nope"]).first()
    assert (overview.n_units, overview.n_negligible) == (3, 1)
    assert jobs.negligible_units(spark, golden, units=["XC130"]).first().n_negligible == 1


def test_selected_period_summary(spark, golden):
    rows = by_unit(
        jobs.selected_period_summary(spark, golden, start="03/02/2021", end="31/12/2021", units=["1000"]),
        "n_stays",
        "activity_pct",
    )
    # Stays 1, 2, 3, 6, 7, 8 are in the period; three of them are in unit 1000.
    assert rows == {"1000": {"n_stays": 3, "activity_pct": 50.0}}


def test_related_rows_can_exceed_stays(spark, extracts_dir):
    diagnoses = GOLDEN_DIAGNOSES + [(30, 1, "relie", "C509"), (31, 1, "r", "D500")]
    assert by_unit(jobs.dr_pct(spark, extracts_dir(diagnoses=diagnoses)))["1000"]["dr_pct"] == 125.0


def test_rare_threshold_counts_codes_not_occurrences(spark, golden):
    assert by_unit(jobs.dp_rare_pct(spark, golden, rare_dp_max=2))["1000"]["dp_rare_pct"] == 75.0
    assert by_unit(jobs.act_rare_pct(spark, golden, rare_act_max=2))["1000"]["act_rare_pct"] == 50.0


def test_half_even_rounding_of_shares(spark, extracts_dir):
    stays = GOLDEN_STAYS + [
        (100 + i, "9000", "01/03/2021", "01/03/2021", "0", "28Z07Z" if i == 0 else "04M051") for i in range(16)
    ]
    diagnoses = GOLDEN_DIAGNOSES + [(100 + i, 100 + i, "principal", "Z511") for i in range(16)]
    folder = extracts_dir(stays=stays, diagnoses=diagnoses)
    assert by_unit(jobs.unit_session_share(spark, folder))["9000"]["session_pct"] == 6.2


def test_missing_durations_give_null_measures(spark, extracts_dir):
    stays = [(i, u, s, e, None if i == 8 else d, g) for i, u, s, e, d, g in GOLDEN_STAYS]
    row = by_unit(jobs.unit_duration_profile(spark, extracts_dir(stays=stays)))["0200"]
    assert all(row[c] is None for c in row if c != "unit")
    assert by_unit(jobs.unit_stay_count(spark, extracts_dir(stays=stays)))["0200"]["n_stays"] == 1


def test_negligible_threshold_is_at_most(spark, golden):
    assert jobs.negligible_units(spark, golden, negligible_max=3).first().n_negligible == 2


def test_median_interpolates(spark, extracts_dir):
    stays = [(i, "5000", "01/03/2021", "02/03/2021", d, "01M01A") for i, d in ((1, "0"), (2, "1,5"), (3, "4"), (4, "10"))]
    diagnoses = [(i, i, "principal", "A01") for i in range(1, 5)]
    row = by_unit(jobs.unit_median_duration(spark, extracts_dir(stays=stays, diagnoses=diagnoses, procedures=[])))
    assert row["5000"]["median_duration"] == 2.75


def test_order_and_partitioning_change_nothing(spark, golden, extracts_dir):
    shuffled = extracts_dir(
        stays=list(reversed(GOLDEN_STAYS)),
        diagnoses=list(reversed(GOLDEN_DIAGNOSES)),
        procedures=list(reversed(GOLDEN_PROCEDURES)),
        partitions=3,
    )
    for job in (jobs.unit_summary, jobs.top_dp, jobs.top_dp_dr_pairs, jobs.code_counts):
        a = sorted(map(tuple, job(spark, golden).collect()))
        b = sorted(map(tuple, job(spark, shuffled).collect()))
        assert a == b, job.__name__


def test_sorted_summary(spark, golden):
    rows = jobs.sorted_summary(spark, golden, column="median_duration", ascending=False).collect()
    assert [(r.unit, r.position) for r in rows] == [("XC130", 1), ("0200", 2), ("1000", 3)]
    rows = jobs.sorted_summary(spark, golden).collect()
    assert [(r.unit, r.position) for r in rows] == [("0200", 1), ("1000", 2), ("XC130", 3)]
    with pytest.raises(ValueError):
        jobs.sorted_summary(spark, golden, column="nope")


def test_sorted_summary_nulls_last_both_ways(spark, extracts_dir):
    stays = [(i, u, s, e, None if u == "XC130" else d, g) for i, u, s, e, d, g in GOLDEN_STAYS]
    folder = extracts_dir(stays=stays)
    for ascending in (True, False):
        rows = jobs.sorted_summary(spark, folder, column="median_duration", ascending=ascending).collect()
        assert rows[-1].unit == "XC130" and rows[-1].median_duration is None


def test_top_n_ties_never_extend(spark, golden):
    rows = jobs.top_das(spark, golden, top_das=1).collect()
    assert [(r.unit, r.code, r.n) for r in rows] == [("1000", "I10", 2)]
    rows = sorted(map(tuple, jobs.top_act(spark, golden, top_act=1).collect()))
    assert rows == [("1000", 1, "ZBQK002", 2, 50.0), ("XC130", 1, "HHFA016", 4, 133.33)]


def test_pair_rows_match_brute_force_with_repeats(spark, extracts_dir):
    # Made-up rows: stay 1 is exported twice and lists its DP twice and a DR
    # three times, stay 2 has no DR, and one diagnosis points at no stay.
    stays = [
        (1, "1000", "03/02/2021", "04/02/2021", "1", None),
        (1, "1000", "03/02/2021", "04/02/2021", "1", None),
        (2, "1000", "05/02/2021", "06/02/2021", "1", None),
        (3, "XC130", "07/02/2021", "08/02/2021", "1", None),
    ]
    diagnoses = [
        (1, 1, "principal", "Z511"),
        (2, 1, "principal", "Z511"),
        (3, 1, "relie", "C509"),
        (4, 1, "relie", "C509"),
        (5, 1, "relie", "C509"),
        (6, 1, "relie", "C189"),
        (7, 2, "principal", "I500"),
        (8, 3, "principal", "K802"),
        (9, 3, "principal", "K358"),
        (10, 3, "relie", "N185"),
        (11, 99, "principal", "A000"),
    ]
    joined = [(s[0], s[1], d[2], d[3]) for s in stays for d in diagnoses if d[1] == s[0]]
    expected = []
    for sid, unit, kind, dp in joined:
        if kind != "principal":
            continue
        drs = [r[3] for r in joined if r[0] == sid and r[1] == unit and r[2] == "relie"]
        expected += [(sid, unit, dp, dr) for dr in drs] or [(sid, unit, dp, None)]
    got = [(r.pmr_id, r.unit, r.dp, r.dr) for r in jobs.dp_dr_pairs(spark, extracts_dir(stays=stays, diagnoses=diagnoses)).collect()]
    key = lambda t: (t[0], t[1], t[2], t[3] or "")
    assert sorted(got, key=key) == sorted(expected, key=key)
    assert len(got) == 4 * 8 + 1 + 2


def test_code_counts_match_brute_force_with_repeats(spark, extracts_dir):
    # Made-up rows: stay 1 is exported five times, once under another unit;
    # it repeats a DAS code; stay 2 has a procedure twice; stay 3 has no DP,
    # so it is outside the cohort; one procedure points at no stay.
    stays = [(1, "1000", "03/02/2021", "04/02/2021", "1", None)] * 4 + [
        (1, "XC130", "03/02/2021", "04/02/2021", "1", None),
        (2, "1000", "05/02/2021", "06/02/2021", "1", None),
        (3, "1000", "07/02/2021", "08/02/2021", "1", None),
    ]
    diagnoses = [
        (1, 1, "principal", "Z511"),
        (2, 1, "associe", "E119"),
        (3, 1, "associe", "E119"),
        (4, 1, "relie", "C509"),
        (5, 2, "principal", "I500"),
        (6, 3, "associe", "E119"),
        (7, 2, "associe", None),
    ]
    procedures = [(1, 2, "DEQP003"), (2, 2, "DEQP003"), (3, 1, "YYYY600"), (4, 77, "ZZZZ000")]
    kinds = {"principal": "dp", "relie": "dr", "associe": "das"}
    cohort = [s for s in stays if any(d[1] == s[0] and d[2] == "principal" and d[3] for d in diagnoses)]
    children = [(d[1], kinds[d[2]], d[3]) for d in diagnoses if d[3]] + [(p[1], "act", p[2]) for p in procedures]
    expected = {}
    for s in cohort:
        for stay_id, kind, code in children:
            if stay_id == s[0]:
                expected[(s[1], kind, code)] = expected.get((s[1], kind, code), 0) + 1
    got = {(r.unit, r.kind, r.code): r.n for r in jobs.code_counts(spark, extracts_dir(stays, diagnoses, procedures)).collect()}
    assert got == expected
    assert got[("1000", "das", "E119")] == 8

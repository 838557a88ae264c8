"""Excluded stays, daily census, moves, monthly trend, case mix and companion codes against results worked out by hand. All rows are made up."""

from __future__ import annotations

import datetime as dt

from wardstats import jobs

from discharge_rows import GOLDEN_DIAGNOSES, GOLDEN_STAYS

D = dt.date


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_excluded_stays_name_what_is_missing(spark, extracts_dir):
    extra = [(11, "9", None, None, None, None), (12, None, None, None, None, None), (None, "9", None, None, None, None), (13, "9", None, None, None, None)]
    more = [(30, 12, "associe", "I10"), (31, None, "principal", "I10"), (32, 13, " DP ", "I10"), (33, 13, None, "I10")]
    folder = extracts_dir(GOLDEN_STAYS + extra + extra[:1], GOLDEN_DIAGNOSES + more)
    found = _rows(jobs.excluded_stays(spark, folder))
    assert found == sorted(
        [
            (9, "0200", "dp_without_code", 2),
            (10, "3000", "dp_spelling", 1),
            (11, "9", "no_diagnosis", 0),
            (11, "9", "no_diagnosis", 0),
            (12, "nan", "no_dp", 1),
            (13, "9", "dp_spelling", 2),
            (None, "9", "no_diagnosis", 0),
        ],
        key=repr,
    )
    assert len(found) + jobs.cohort_stays(spark, folder).count() == jobs.read_stays(spark, folder).count()


def test_daily_census_counts_nights(spark, extracts_dir):
    stays = [
        (1, "A", "03/03/2021", "06/03/2021 08:00", None, None),
        (2, "A", "05/03/2021", "05/03/2021 20:00", None, None),
        (3, "A", "04/03/2021", "05/03/2021", None, None),
        (4, "A", "10/03/2021", "09/03/2021", None, None),
        (5, None, "31/12/2020", "01/01/2021", None, None),
        (6, "A", None, "01/01/2021", None, None),
        (7, "A", "08/03/2021", "09/03/2021", None, None),
    ]
    expected = [("A", D(2021, 3, 3), 1), ("A", D(2021, 3, 4), 2), ("A", D(2021, 3, 5), 1), ("A", D(2021, 3, 8), 1), ("nan", D(2020, 12, 31), 1)]
    assert _rows(jobs.daily_census(spark, extracts_dir(stays))) == sorted(expected, key=repr)


def test_activity_trend_compares_with_the_year_before(spark, extracts_dir):
    stays = [
        (1, "A", "03/02/2020", None, "0", "28Z07Z"),
        (2, "A", "05/02/2021", None, "2", None),
        (3, "A", "28/02/2021", None, "4", None),
        (4, "A", "07/03/2020", None, "1", None),
        (5, "B", "30/04/2021", None, None, None),
        (6, "B", None, None, "1", None),
    ]
    folder = extracts_dir(stays, [(i, i, "principal", "I10") for i in range(1, 7)])
    expected = [
        ("A", D(2020, 2, 1), 1, 1, 0.0, 0, None),
        ("A", D(2020, 3, 1), 1, 0, 1.0, 0, None),
        ("A", D(2021, 2, 1), 2, 0, 3.0, 1, 100.0),
        ("A", D(2021, 3, 1), 0, 0, None, 1, -100.0),
        ("B", D(2021, 4, 1), 1, 0, None, 0, None),
    ]
    assert _rows(jobs.activity_trend(spark, folder)) == sorted(expected, key=repr)


def test_diagnosis_companions_of_the_golden_stays(spark, golden):
    found = {(r.dp, r.kind, r.code): tuple(r)[3:] for r in jobs.diagnosis_companions(spark, golden, min_stays=1).collect()}
    assert len(found) == 9
    assert found["K802", "act", "HHFA016"] == (1, 2, 2, 50.0, 2.0)
    assert found["I500", "das", "I10"] == (1, 1, 2, 100.0, 4.0)
    assert jobs.diagnosis_companions(spark, golden).count() == 0


def test_patient_flow_follows_each_episode(spark, tmp_path):
    rows = [
        (1, 10, "A", "01/02/2021", "03/02/2021"),
        (1, 10, "A", "01/02/2021", "03/02/2021"),
        (2, 10, "B", "03/02/2021", None),
        (3, 10, "B", "03/02/2021", "03/02/2021"),
        (4, 10, "A", "05/02/2021", None),
        (5, 11, None, "01/02/2021", None),
        (6, None, "A", "01/02/2021", None),
        (7, 11, "B", "inconnue", None),
        (8, 12, "A", "02/02/2021", None),
    ]
    stays = spark.createDataFrame(rows, "pmr_id long, rss_id long, pmr_um string, pmr_startdate string, pmr_enddate string")
    stays.selectExpr("*", "'1' as pmr_duration", "'05M28T' as ghm").write.parquet(f"{tmp_path}/rum_stays.parquet")
    expected = [(None, "A", 2, 66.7), (None, "nan", 1, 33.3), ("A", "B", 1, 33.3), ("A", None, 2, 66.7), ("B", "A", 1, 100.0), ("nan", None, 1, 100.0)]
    assert _rows(jobs.patient_flow(spark, str(tmp_path))) == sorted(expected, key=repr)


def test_case_mix_index_compares_with_the_group_mean(spark, extracts_dir):
    stays = [
        (1, "A", None, None, "1", "05M28T"),
        (2, "B", None, None, "3", " 05m28t "),
        (3, "B", None, None, "3", "05M28T"),
        (3, "B", None, None, "5", "05M28T"),
        (4, "C", None, None, "0", "28Z07Z"),
        (5, "C", None, None, None, "28Z07Z"),
        (6, "A", None, None, "9", "  "),
        (7, "D", None, None, "9", None),
        (8, "A", None, None, "99", "05M28T"),  # no principal diagnosis
    ]
    folder = extracts_dir(stays, [(i, i, "principal", "I10") for i in range(1, 8)])
    expected = [("A", 1, 1.0, 3.0, 1 / 3), ("B", 3, 11.0, 9.0, 11 / 9), ("C", 1, 0.0, 0.0, None)]
    assert _rows(jobs.case_mix_duration_index(spark, folder)) == expected


def test_case_mix_index_whatever_the_order(spark, extracts_dir):
    durations = ["0,1", "0,2", "0,3", "0,7", "1,1"]
    found = set()
    for order in (durations, durations[::-1], durations[2:] + durations[:2]):
        for partitions in (1, 3):
            stays = [(i, "A", None, None, d, f"0{durations.index(d) % 3}M28T") for i, d in enumerate(order)]
            folder = extracts_dir(stays, [(i, i, "principal", "I10") for i in range(5)], partitions=partitions)
            found.add(tuple(jobs.case_mix_duration_index(spark, folder).first()))
    assert len(found) == 1 and found.pop()[2] == 2.4

"""CSV reading, exact means, unreadable values, and measures that read one kind of code only."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wardstats import jobs
from wardstats.functions import BoundError, parse_bound
from wardstats.plans.report import SUMMARY_SCHEMA
from wardstats.sources import report_store
from wardstats.sources.extracts import load_raw

from discharge_rows import by_unit
from test_plans import plan_text


@pytest.fixture()
def csv_dir(tmp_path):
    """A made-up CSV export: ids that are no numbers, doubled quotes, line breaks and separators in fields, Latin-1 letters."""
    files = {
        "pmsi_rum.csv": 'pmr_id;pmr_um;pmr_startdate;pmr_enddate;pmr_duration;ghm\nA1;"U ""x""";03/02/2021;04/02/2021;1;05M28T\n7;" Été;\n2 ";03/02/2021;04/02/2021;1;05M28T\n07;9;03/02/2021;04/02/2021;1;05M28T\n',
        "pmsi_diag.csv": "prd_id;pmsi_rum_pmr_id;prd_type;prd_code\n1;A1;principal;Z511\n2;7;principal;I10\n",
        "pmsi_act.csv": "pra_id;pmsi_rum_pmr_id;pra_ccam\n1;A1;HHFA016\n",
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode("latin-1"))
    return str(tmp_path)


def test_csv_keeps_text_ids_quotes_and_encoding(spark, csv_dir):
    found = by_unit(jobs.unit_summary(spark, csv_dir, layout="csv", encoding="ISO-8859-1"), "n_stays", "dp_top_code", "act_stays")
    assert found == {
        'U "x"': {"n_stays": 1, "dp_top_code": "Z511", "act_stays": 1},
        " Été;\n2 ": {"n_stays": 1, "dp_top_code": "I10", "act_stays": 0},
    }


@pytest.mark.parametrize("turn", [1, -1])
def test_mean_is_exact_in_any_order(spark, extracts_dir, turn):
    durations = ["4,2", "3,5", "0,1", "5,7", "2,5", "4,4", "1,4", "2,8"][::turn]  # the exact mean is 3.075
    stays = [(i, "U", "01/01/2021", "02/01/2021", d, None) for i, d in enumerate(durations)]
    folder = extracts_dir(stays, [(i, i, "principal", "A00") for i in range(8)], [(1, 1, "HHFA016")], partitions=3)
    for job in (jobs.unit_duration_profile, jobs.unit_detail):
        assert job(spark, folder).first()["duration_mean"] == 3.08


def test_unreadable_stay_values_are_listed(spark, extracts_dir):
    stays = [
        (1, "U", "31/02/2021", "03/02/2021\n", "0,5\n", None),
        (2, "U", "00/00/0000", "inconnue", "3 j", None),
        (3, "U", "", "NA", "N/A", None),
        (4, "U", "03/02/2021", "2021-02-04", "0,5", None),
    ]
    found = jobs.stay_parse_rejects(spark, extracts_dir(stays=stays))
    assert sorted(map(tuple, found.collect())) == [
        (1, "pmr_duration", "0,5\n"),
        (1, "pmr_enddate", "03/02/2021\n"),
        (1, "pmr_startdate", "31/02/2021"),
        (2, "pmr_duration", "3 j"),
        (2, "pmr_enddate", "inconnue"),
        (2, "pmr_startdate", "00/00/0000"),
    ]
    with pytest.raises(BoundError):
        parse_bound("2021\n")


def test_measures_read_only_their_kind(spark, golden):
    for job in (jobs.dp_distinct, jobs.dr_rows, jobs.das_pct, jobs.view_dp, jobs.view_dr, jobs.view_das, jobs.dp_dr_pairs, jobs.top_dp_dr_pairs):
        assert "rum_procedures" not in plan_text(job(spark, golden)), job.__name__


def test_units_restrict_single_measures_and_rankings(spark, golden):
    for job in (jobs.top_dp, jobs.dp_top_pct, jobs.unit_activity_share, jobs.top_dp_dr_pairs, jobs.code_counts):
        whole = [r for r in job(spark, golden).collect() if r["unit"] == "1000"]
        assert sorted(map(repr, job(spark, golden, units=["1000"]).collect())) == sorted(map(repr, whole)) and whole


def test_one_target_keeps_both_reports_readable(spark, golden, tmp_path):
    target = str(tmp_path / "report")
    with pytest.raises(FileNotFoundError):
        report_store.read_table(spark, target, "unit_summary", SUMMARY_SCHEMA)
    summary = jobs.write_summary(spark, golden, target=target).count()
    jobs.write_unit_reports(spark, golden, target=target)
    assert report_store.read_table(spark, target, "unit_summary", SUMMARY_SCHEMA).count() == summary


def test_rows_and_filters_by_hand(spark, golden):
    """Expected rows worked out from the small data set of the tests."""
    rows = lambda df, *c: sorted(tuple(r) for r in df.select(*c).collect())
    assert jobs.read_stays(spark, golden).count() == 10
    assert rows(jobs.coded_diagnoses(spark, golden).where(F.col("pmsi_rum_pmr_id") == 9), "prd_code") == [("I10",)]
    assert rows(jobs.coded_procedures(spark, golden).where("pmsi_rum_pmr_id in (8, 9)"), "pra_ccam") == [("ZBQK002",)]
    assert rows(jobs.cohort_diagnoses(spark, golden).where("pmsi_rum_pmr_id in (7, 9)"), "prd_code") == [("K802",), ("N185",), ("Z491",)]
    assert rows(jobs.cohort_procedures(spark, golden).where("pmsi_rum_pmr_id >= 8"), "pra_id") == [(8,), (10,)]
    assert rows(jobs.period_diagnoses(spark, golden, start="06/2021").where("prd_id <= 16"), "prd_id") == [(9,), (10,), (13,), (14,), (15,), (16,)]
    assert rows(jobs.top_dr(spark, golden), "unit", "rank", "code", "n") == [("1000", 1, "C509", 2), ("1000", 2, "C189", 1), ("XC130", 1, "N185", 1)]
    spans = by_unit(jobs.unit_date_span(spark, golden))
    assert str(spans["XC130"]["first_start"])[:10] == "2021-01-05" and str(spans["XC130"]["last_end"])[:10] == "2021-06-27"


def test_csv_without_line_breaks_is_split_among_tasks(spark, tmp_path):
    path = tmp_path / "stays.csv"
    path.write_text("pmr_id;pmr_um\n" + "".join(f"{i};1000\n" for i in range(20_000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    try:
        whole, split = load_raw(spark, str(path)), load_raw(spark, str(path), line_breaks=False)
        assert whole.rdd.getNumPartitions() == 1 < split.rdd.getNumPartitions()
        assert whole.count() == split.count() == split.distinct().count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)

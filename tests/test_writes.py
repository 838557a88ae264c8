"""Report sinks: written tables read back equal, unit ids stay text, and reruns replace earlier output."""

from __future__ import annotations

import os

from wardstats import jobs
from wardstats.plans.report import DETAIL_SCHEMA, SUMMARY_SCHEMA
from wardstats.sources import report_store

from discharge_rows import by_unit


def rows(df):
    return sorted(map(repr, df.collect()))


def test_write_summary_reads_back_equal(spark, golden, tmp_path):
    target = str(tmp_path / "report")
    back = jobs.write_summary(spark, golden, target=target)
    assert rows(back) == rows(jobs.unit_summary(spark, golden))
    assert "0200" in by_unit(back)
    run_id = report_store.latest_run(spark, target)
    for name in ("overview", "view_activity", "view_dp", "view_dr", "view_das", "view_act"):
        path = report_store.table_path(target, run_id, name)
        assert os.path.isdir(path), name
    view = spark.read.parquet(report_store.table_path(target, run_id, "view_dr"))
    assert rows(view) == rows(jobs.view_dr(spark, golden))
    overview = spark.read.parquet(report_store.table_path(target, run_id, "overview"))
    assert rows(overview) == rows(jobs.overview(spark, golden))


def test_rerun_replaces_what_readers_see(spark, golden, tmp_path):
    target = str(tmp_path / "report")
    jobs.write_summary(spark, golden, target=target)
    second = jobs.write_summary(spark, golden, target=target, units=["XC130"])
    assert set(by_unit(second)) == {"XC130"}
    latest = report_store.read_table(spark, target, "unit_summary", SUMMARY_SCHEMA)
    assert set(by_unit(latest)) == {"XC130"}


def test_run_stopped_part_way_is_never_visible(spark, golden, tmp_path):
    target = str(tmp_path / "report")
    jobs.write_summary(spark, golden, target=target)
    committed = report_store.latest_run(spark, target)
    # Tables of a run that stopped before its commit row was written.
    stray = report_store.table_path(target, report_store.new_run_id(), "unit_summary")
    jobs.unit_summary(spark, golden, units=["1000"]).write.parquet(stray)
    assert report_store.latest_run(spark, target) == committed
    latest = report_store.read_table(spark, target, "unit_summary", SUMMARY_SCHEMA)
    assert set(by_unit(latest)) == {"0200", "1000", "XC130"}


def test_unit_reports_one_folder_per_unit(spark, golden, tmp_path):
    target = str(tmp_path / "units")
    back = jobs.write_unit_reports(spark, golden, target=target)
    run_id = report_store.latest_run(spark, target)
    folders = sorted(os.listdir(report_store.table_path(target, run_id, "unit_detail")))
    assert [f for f in folders if f.startswith("unit=")] == ["unit=0200", "unit=1000", "unit=XC130"]
    assert [f.dataType.simpleString() for f in back.schema.fields] == [
        f.dataType.simpleString() for f in DETAIL_SCHEMA.fields
    ]
    assert rows(back) == rows(jobs.unit_detail(spark, golden))


def test_discharge_report_writes_everything(spark, golden, tmp_path):
    target = str(tmp_path / "run")
    back = jobs.discharge_report(spark, golden, target=target, label="Test")
    assert rows(back) == rows(jobs.unit_summary(spark, golden))
    run_id = report_store.latest_run(spark, target)
    written = sorted(os.listdir(f"{target}/runs/{run_id}"))
    assert written == sorted(
        ["overview", "unit_summary", "view_activity", "view_dp", "view_dr", "view_das", "view_act", "unit_detail"]
    )
    detail = report_store.read_table(spark, target, "unit_detail", DETAIL_SCHEMA)
    assert by_unit(detail)["0200"]["unit"] == "0200"


def test_empty_cohort_writes_empty_tables(spark, golden, tmp_path):
    target = str(tmp_path / "empty")
    back = jobs.discharge_report(spark, golden, target=target, end="2021")
    assert back.count() == 0
    run_id = report_store.latest_run(spark, target)
    overview = spark.read.parquet(report_store.table_path(target, run_id, "overview")).first()
    assert (overview.n_units, overview.n_stays) == (0, 0)

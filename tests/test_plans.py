"""Physical plans: no Python in the hot path, scans that do not grow with units, pruned columns."""

from __future__ import annotations

from pyspark.sql import functions as F

from wardstats import jobs
from wardstats.operators import cohort, conflicts, exposure
from wardstats.sources import extracts

from discharge_rows import GOLDEN_DIAGNOSES, GOLDEN_STAYS


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udf(spark, golden):
    for job in (jobs.unit_summary, jobs.unit_detail, jobs.top_dp_dr_pairs, jobs.stay_parse_rejects, jobs.dp_dr_pairs):
        text = plan_text(job(spark, golden))
        for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
            assert marker not in text, (job.__name__, marker)


def test_scans_do_not_grow_with_units(spark, golden, extracts_dir):
    many_units = extracts_dir(
        stays=GOLDEN_STAYS + [(200 + i, f"U{i:03d}", "01/03/2021", "02/03/2021", "1", "01M01A") for i in range(40)],
        diagnoses=GOLDEN_DIAGNOSES + [(200 + i, 200 + i, "principal", "A01") for i in range(40)],
    )
    few = plan_text(jobs.unit_summary(spark, golden)).count("FileScan parquet")
    many = plan_text(jobs.unit_summary(spark, many_units)).count("FileScan parquet")
    assert few == many


def test_scans_read_only_needed_columns(spark, golden):
    text = plan_text(jobs.unit_summary(spark, golden))
    assert "pra_activity" not in text and "pmr_age" not in text
    procedures_scans = [line for line in text.splitlines() if "rum_procedures" in line and "FileScan" in line]
    assert procedures_scans and all("pmsi_rum_pmr_id" in line for line in procedures_scans)


def test_top_codes_cut_before_the_final_shuffle(spark, golden):
    text = jobs.top_dp(spark, golden)._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in text


def _stay_scans(df) -> int:
    """Scans of the stay extract in the final adaptive plan, after identical exchanges are reused."""
    df.collect()
    final = plan_text(df).split("== Initial Plan ==")[0]
    return sum(1 for line in final.splitlines() if "FileScan parquet" in line and "rum_stays" in line)


def test_each_unit_aggregate_planned_once(spark, golden):
    # The summary reads the stays once for the stay measures and once, unit only, for the code join;
    # the overview is one aggregate of the per-unit rows.
    assert _stay_scans(jobs.unit_summary(spark, golden)) == 2
    assert _stay_scans(jobs.unit_detail(spark, golden)) == 2
    assert _stay_scans(jobs.overview(spark, golden)) == 1


def _child_scans(df) -> dict[str, int]:
    """Scans of the diagnoses and procedures in the plan as first made."""
    text = plan_text(df)
    return {name: sum(1 for line in text.splitlines() if "FileScan parquet" in line and f"rum_{name}" in line) for name in ("diagnoses", "procedures")}


def test_codes_are_read_once_after_the_cohort_is_formed(spark, golden):
    # Forming the cohort reads the diagnoses once per read of the stays.
    assert _child_scans(jobs.top_dp_dr_pairs(spark, golden)) == {"diagnoses": 2, "procedures": 0}
    for job in (jobs.act_stays, jobs.act_pct):
        assert _child_scans(job(spark, golden))["procedures"] == 1
    for job in (jobs.das_stays, jobs.das_pct):
        assert _child_scans(job(spark, golden)) == {"diagnoses": 3, "procedures": 0}


def test_tasks_grow_with_the_rows_matched_by_stay(spark, extracts_dir, monkeypatch):
    folder = extracts_dir(
        stays=[(200 + i, "1000", "01/03/2021", "02/03/2021", "1", "01M01A") for i in range(90)],
        diagnoses=[(200 + i, 200 + i % 95, "principal", "A01") for i in range(190)],
    )
    expected = {job: sorted(map(repr, job(spark, folder).collect())) for job in (jobs.cohort_stays, jobs.dp_min_count, jobs.orphan_child_rows)}
    monkeypatch.setattr(cohort, "ROWS_PER_TASK", 90 // (2 * spark.sparkContext.defaultParallelism) or 1)
    for job, rows in expected.items():
        assert sorted(map(repr, job(spark, folder).collect())) == rows
    for job in (jobs.cohort_stays, jobs.orphan_child_rows):
        assert job(spark, folder).rdd.getNumPartitions() > spark.sparkContext.defaultParallelism


def test_ids_are_dealt_before_repeats_are_dropped(spark, extracts_dir, monkeypatch):
    folder = extracts_dir(
        stays=[(200 + i, "1000", "01/03/2021", "02/03/2021", "1", "01M01A") for i in range(90)],
        diagnoses=[(200 + i, 200 + i % 95, "principal", "A01") for i in range(190)],
    )
    expected = {job: sorted(map(repr, job(spark, folder).collect())) for job in (jobs.cohort_stays, jobs.cohort_diagnoses)}
    monkeypatch.setattr(cohort, "ROWS_PER_TASK", 90 // (2 * spark.sparkContext.defaultParallelism) or 1)
    for job, rows in expected.items():
        assert sorted(map(repr, job(spark, folder).collect())) == rows
        # From the inside out: an aggregate right above a scan would hold all ids of a file in one task.
        steps = [line for line in plan_text(job(spark, folder)).splitlines() if any(s in line for s in ("HashAggregate", "Exchange", "FileScan"))]
        assert any("HashAggregate" in s for s in steps)
        assert not any("HashAggregate" in above and "FileScan" in below for above, below in zip(steps, steps[1:]))


def test_stay_dates_are_read_once(spark, golden):
    raw = spark.read.parquet(f"{golden}/rum_stays.parquet").withColumns({"rss_id": F.col("pmr_id"), "pmr_sex": F.lit("1")})
    stays, diagnoses = extracts.read_stays(raw, "rss_id", "pmr_sex"), jobs.read_diagnoses(spark, golden)
    assert "split(" in plan_text(stays)
    for found in (conflicts.stay_conflicts(raw, stays, diagnoses), exposure.exposure_contacts(stays, diagnoses)):
        assert "split(" not in plan_text(found)

"""The summary kept over deliveries equals the summary of everything delivered. All rows are made up."""

from __future__ import annotations

import random

import pytest

from wardstats import jobs
from wardstats.streaming import incremental

from discharge_rows import GOLDEN_DIAGNOSES, GOLDEN_PROCEDURES, GOLDEN_STAYS, RAW_DIAGNOSES, RAW_PROCEDURES, RAW_STAYS

# Repeated rows, null ids, a stay under two units, and codes of stays that never come.
STAYS = [*GOLDEN_STAYS, GOLDEN_STAYS[2], (3, "XC130", "16/03/2021", "18/03/2021", "2", "05M28T"), (None, "1000", None, None, "1", None), (11, None, None, None, None, None)]
DIAGNOSES = [*GOLDEN_DIAGNOSES, GOLDEN_DIAGNOSES[0], (30, None, "principal", "I10"), (31, 11, "principal", "I10"), (32, 11, "a", None)]
PROCEDURES = [*GOLDEN_PROCEDURES, GOLDEN_PROCEDURES[0]]
TABLES = {"rum_stays": (STAYS, RAW_STAYS), "rum_diagnoses": (DIAGNOSES, RAW_DIAGNOSES), "rum_procedures": (PROCEDURES, RAW_PROCEDURES)}


def _deliver(spark, folder, name, rows):
    spark.createDataFrame(rows, TABLES[name][1]).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def _same(spark, folder, found):
    return sorted(map(repr, found.collect())) == sorted(map(repr, jobs.unit_summary(spark, folder).collect()))


def test_summary_after_each_delivery(spark, tmp_path):
    draw = random.Random(3)
    parts = {name: [[] for _ in range(3)] for name in TABLES}
    for name, (rows, _) in TABLES.items():
        for row in rows:
            draw.choice(parts[name]).append(row)
    folder, target = f"{tmp_path}/in", f"{tmp_path}/out"
    for i in range(3):
        for name in TABLES:
            _deliver(spark, folder, name, parts[name][i])
        assert _same(spark, folder, jobs.incremental_summary(spark, folder, target))
    # Nothing new has arrived.
    assert _same(spark, folder, jobs.incremental_summary(spark, folder, target))


def test_codes_long_before_their_stays_and_one_file_at_a_time(spark, tmp_path):
    folder, target = f"{tmp_path}/in", f"{tmp_path}/out"
    for name, (rows, _) in reversed(TABLES.items()):
        _deliver(spark, folder, name, rows[::2])
        _deliver(spark, folder, name, rows[1::2])
    assert _same(spark, folder, jobs.incremental_summary(spark, folder, target, files_per_delivery=1))


def test_delivery_handed_over_again_counts_once(spark, tmp_path, monkeypatch):
    folder, target = f"{tmp_path}/in", f"{tmp_path}/out"
    for name, (rows, _) in TABLES.items():
        _deliver(spark, folder, name, rows[:8])
    jobs.incremental_summary(spark, folder, target)
    for name, (rows, _) in TABLES.items():
        _deliver(spark, folder, name, rows[8:])
    take_in = incremental._take_in

    def stops_after_storing(touched, batch, target):
        take_in(touched, batch, target)
        raise RuntimeError("stopped")

    monkeypatch.setattr(incremental, "_take_in", stops_after_storing)
    with pytest.raises(Exception, match="stopped"):
        jobs.incremental_summary(spark, folder, target)
    monkeypatch.setattr(incremental, "_take_in", take_in)
    assert _same(spark, folder, jobs.incremental_summary(spark, folder, target))


def test_single_files_and_no_rows(spark, golden, extracts_dir):
    assert _same(spark, golden, jobs.incremental_summary(spark, golden))
    assert jobs.incremental_summary(spark, extracts_dir([], [], [])).count() == 0


def test_state_lies_on_disk_and_settings_stay(spark, golden, tmp_path):
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    jobs.incremental_summary(spark, golden, f"{tmp_path}/out")
    assert "RocksDB" in (tmp_path / "out/_stream/offsets/0").read_text()
    assert spark.conf.get(setting) == before

"""Shared fixtures: a local Spark session and small discharge extracts built by the tests."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import SparkSession

from discharge_rows import GOLDEN_DIAGNOSES, GOLDEN_PROCEDURES, GOLDEN_STAYS, write_extracts


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("wardstats-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    # A test session has no shared checkpoint folder; give it a private one.
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def test_data_dir() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (environment variable TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def extracts_dir(spark, tmp_path):
    """A function writing three extracts into a new folder (the golden rows by default)."""

    def write(stays=GOLDEN_STAYS, diagnoses=GOLDEN_DIAGNOSES, procedures=GOLDEN_PROCEDURES, partitions=1) -> str:
        folder = tmp_path / f"extracts-{uuid.uuid4().hex[:8]}"
        return write_extracts(spark, folder, stays, diagnoses, procedures, partitions)

    return write


@pytest.fixture(scope="session")
def golden(spark, tmp_path_factory) -> str:
    """The golden extracts, written once per test session."""
    folder = tmp_path_factory.mktemp("golden")
    return write_extracts(spark, folder, GOLDEN_STAYS, GOLDEN_DIAGNOSES, GOLDEN_PROCEDURES)

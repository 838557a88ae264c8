"""Small tables for the corpus operations. All texts, names and secrets are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, kept string, score int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = SparkSession.builder.master("local[*]").config("spark.sql.shuffle.partitions", "3").config("spark.ui.enabled", "false").getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    return session


def _rows() -> list[tuple]:
    draw = random.Random(5)
    words = {"en": ["the", "thing", "And", "shore", "with"], "fr": ["été", "les", "queue", "où", "Le"]}
    rows = []
    for i in range(40):
        lang = draw.choice(["en", "fr"])
        rows.append((i, " ".join(draw.choice(words[lang]) + draw.choice(["", "s", "er"]) for _ in range(draw.randint(20, 60))), lang, f"s{i % 4}"))
    base = rows[3][1]
    rows += [(100 + i, f"{base} tail{i}", "en", "s1") for i in range(30)]  # near copies, all different
    rows += [(200 + i, base.upper() if i % 2 else base, "en", "s2") for i in range(5)]  # exact copies but for case
    rows += [rows[7], rows[7]]  # rows repeated whole
    rows += [(300, None, "en", "s0"), (301, "", None, None), (302, " \n ", "fr", "s1"), (303, "word", "en", None), (304, "12 34", None, "s9")]
    rows += [(None, "no id here", "en", "s1"), (None, None, None, None), (305, "lone  word " * 9000, "en", "s3")]
    return [(*r, "x", 1) for r in rows]


@pytest.fixture(scope="session")
def rows():
    return _rows()


@pytest.fixture(scope="session")
def docs(spark, rows):
    """Odd documents: nulls in every column, repeated rows, a long text, and columns named like results."""
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def none(spark):
    return spark.createDataFrame([], SCHEMA)

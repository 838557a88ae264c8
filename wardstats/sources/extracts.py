"""Readers for the three discharge extracts: stays, diagnoses and procedures.

An extract is read as text and typed here, by column name, so column order and
extra columns in the input do not matter. The same readers accept the
semicolon-separated CSV files that hospital information systems export and
Parquet copies of them; an already-loaded DataFrame works too.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardstats.functions import parse_decimal, present
from wardstats.functions.dates import stay_date_from_parts, stay_date_parts

STAY_COLUMNS = ("pmr_id", "pmr_um", "pmr_startdate", "pmr_enddate", "pmr_duration", "ghm")
DIAGNOSIS_COLUMNS = ("prd_id", "pmsi_rum_pmr_id", "prd_type", "prd_code")
PROCEDURE_COLUMNS = ("pra_id", "pmsi_rum_pmr_id", "pra_ccam")

STAYS_SCHEMA = T.StructType(
    [
        T.StructField("pmr_id", T.LongType()),
        T.StructField("pmr_um", T.StringType()),
        T.StructField("pmr_startdate", T.TimestampNTZType()),
        T.StructField("pmr_enddate", T.TimestampNTZType()),
        T.StructField("pmr_duration", T.DoubleType()),
        T.StructField("ghm", T.StringType()),
    ]
)
DIAGNOSES_SCHEMA = T.StructType(
    [
        T.StructField("prd_id", T.LongType()),
        T.StructField("pmsi_rum_pmr_id", T.LongType()),
        T.StructField("prd_type", T.StringType()),
        T.StructField("prd_code", T.StringType()),
    ]
)
PROCEDURES_SCHEMA = T.StructType(
    [
        T.StructField("pra_id", T.LongType()),
        T.StructField("pmsi_rum_pmr_id", T.LongType()),
        T.StructField("pra_ccam", T.StringType()),
    ]
)

# File names of the three extracts inside one folder, per storage layout:
# the CSV names are those of the hospital export, the Parquet names those of
# a columnar copy of it.
EXTRACT_FILES = {
    "csv": {"stays": "pmsi_rum.csv", "diagnoses": "pmsi_diag.csv", "procedures": "pmsi_act.csv"},
    "parquet": {
        "stays": "rum_stays.parquet",
        "diagnoses": "rum_diagnoses.parquet",
        "procedures": "rum_procedures.parquet",
    },
}


def load_raw(spark: SparkSession, path: str, fmt: str | None = None, encoding: str = "UTF-8", line_breaks: bool = True) -> DataFrame:
    """Load one extract without typing it: CSV (header, ``;``, all text, quotes doubled inside quotes) or Parquet.

    Quoted CSV fields may hold line breaks, so a task reads a whole CSV file;
    ``path`` may be a folder of several, which are read side by side. If no field
    holds one, ``line_breaks=False`` lets several tasks share a large file.
    """
    fmt = fmt or ("csv" if str(path).lower().endswith(".csv") else "parquet")
    if fmt == "csv":
        return spark.read.csv(str(path), header=True, sep=";", inferSchema=False, encoding=encoding, quote='"', escape='"', multiLine=line_breaks)
    if fmt == "parquet":
        return spark.read.parquet(str(path))
    raise ValueError(f"unknown extract format {fmt!r}; use 'csv' or 'parquet'")


def _column(raw: DataFrame, name: str, table: str) -> Column:
    fields = {f.name.lower(): f for f in raw.schema.fields}
    if name.lower() not in fields:
        raise ValueError(f"{table} extract has no column {name!r}; found {raw.columns}")
    return raw[fields[name.lower()].name]


def _field_type(raw: DataFrame, name: str) -> T.DataType:
    return {f.name.lower(): f.dataType for f in raw.schema.fields}[name.lower()]


def _id(raw: DataFrame, name: str, table: str) -> Column:
    """An id: bigint if the extract stores whole numbers, else the text as written, so that ``A1`` keeps its rows and ``07`` is not ``7``."""
    c = _column(raw, name, table)
    if isinstance(_field_type(raw, name), T.IntegralType):
        return c.cast("long")
    return present(c)


def _is_typed_date(raw: DataFrame, name: str) -> bool:
    return isinstance(_field_type(raw, name), (T.DateType, T.TimestampNTZType))


def _stay_date_stage(raw: DataFrame, name: str) -> Column:
    """First step of reading a stay date: the typed value, or the parts of a text date."""
    c = _column(raw, name, "stays")
    if _is_typed_date(raw, name):
        return c.cast("timestamp_ntz")
    return stay_date_parts(c)


def _stay_date_finish(raw: DataFrame, name: str, staged: Column) -> Column:
    """Second step: the ``timestamp_ntz`` from what ``_stay_date_stage`` produced."""
    if _is_typed_date(raw, name):
        return staged
    return stay_date_from_parts(staged)


def _duration(raw: DataFrame) -> Column:
    c = _column(raw, "pmr_duration", "stays")
    if isinstance(_field_type(raw, "pmr_duration"), T.NumericType):
        return c.cast("double")
    return parse_decimal(c)


def read_stays(raw: DataFrame, *more_ids: str) -> DataFrame:
    """Typed stay rows, one per input row (repeats kept); ``more_ids`` names further id columns to carry.

    Dates are parsed day first into ``timestamp_ntz``; the duration is read
    with a decimal comma. Missing or unreadable values become null, never an
    error. Dates are read in two projections: the first splits each text
    once, the second builds the timestamp from the parts.
    """
    staged = raw.select(
        _id(raw, "pmr_id", "stays").alias("pmr_id"),
        present(_column(raw, "pmr_um", "stays")).alias("pmr_um"),
        _stay_date_stage(raw, "pmr_startdate").alias("_start"),
        _stay_date_stage(raw, "pmr_enddate").alias("_end"),
        _duration(raw).alias("pmr_duration"),
        present(_column(raw, "ghm", "stays")).alias("ghm"),
        *(_id(raw, name, "stays").alias(name) for name in more_ids),
    )
    return staged.select(
        "pmr_id",
        "pmr_um",
        _stay_date_finish(raw, "pmr_startdate", F.col("_start")).alias("pmr_startdate"),
        _stay_date_finish(raw, "pmr_enddate", F.col("_end")).alias("pmr_enddate"),
        "pmr_duration",
        "ghm",
        *more_ids,
    )


def read_diagnoses(raw: DataFrame) -> DataFrame:
    """Typed diagnosis rows, one per input row; type and code kept exactly as written."""
    return raw.select(
        _id(raw, "prd_id", "diagnoses").alias("prd_id"),
        _id(raw, "pmsi_rum_pmr_id", "diagnoses").alias("pmsi_rum_pmr_id"),
        present(_column(raw, "prd_type", "diagnoses")).alias("prd_type"),
        present(_column(raw, "prd_code", "diagnoses")).alias("prd_code"),
    )


def read_procedures(raw: DataFrame) -> DataFrame:
    """Typed procedure rows, one per input row; the code kept exactly as written."""
    return raw.select(
        _id(raw, "pra_id", "procedures").alias("pra_id"),
        _id(raw, "pmsi_rum_pmr_id", "procedures").alias("pmsi_rum_pmr_id"),
        present(_column(raw, "pra_ccam", "procedures")).alias("pra_ccam"),
    )


def stay_id(raw: DataFrame) -> Column:
    """The id of a raw stay row, as ``read_stays`` gives it."""
    return _id(raw, "pmr_id", "stays")


@dataclass(frozen=True)
class Extracts:
    """The three typed extracts of one discharge data set."""

    stays: DataFrame
    diagnoses: DataFrame
    procedures: DataFrame

    @classmethod
    def from_raw(cls, stays: DataFrame, diagnoses: DataFrame, procedures: DataFrame) -> "Extracts":
        return cls(read_stays(stays), read_diagnoses(diagnoses), read_procedures(procedures))


def extract_paths(folder: str, layout: str = "parquet") -> dict[str, str]:
    """Paths of the three extracts in ``folder`` for a layout (``'parquet'`` or ``'csv'``)."""
    if layout not in EXTRACT_FILES:
        raise ValueError(f"unknown layout {layout!r}; use one of {sorted(EXTRACT_FILES)}")
    base = str(folder).rstrip("/")
    return {table: f"{base}/{name}" for table, name in EXTRACT_FILES[layout].items()}


def open_extracts(spark: SparkSession, folder: str, layout: str = "parquet", encoding: str = "UTF-8", line_breaks: bool = True) -> Extracts:
    """Read and type the three extracts stored in ``folder``."""
    paths = extract_paths(folder, layout)
    fmt = "csv" if layout == "csv" else "parquet"
    return Extracts.from_raw(
        load_raw(spark, paths["stays"], fmt, encoding, line_breaks),
        load_raw(spark, paths["diagnoses"], fmt, encoding, line_breaks),
        load_raw(spark, paths["procedures"], fmt, encoding, line_breaks),
    )


def raw_stays(spark: SparkSession, folder: str, layout: str = "parquet", encoding: str = "UTF-8", line_breaks: bool = True) -> DataFrame:
    """The stay extract of ``folder`` as loaded, before typing."""
    return load_raw(spark, extract_paths(folder, layout)["stays"], "csv" if layout == "csv" else "parquet", encoding, line_breaks)


__all__ = [
    "DIAGNOSES_SCHEMA",
    "DIAGNOSIS_COLUMNS",
    "EXTRACT_FILES",
    "Extracts",
    "PROCEDURES_SCHEMA",
    "PROCEDURE_COLUMNS",
    "STAYS_SCHEMA",
    "STAY_COLUMNS",
    "extract_paths",
    "load_raw",
    "open_extracts",
    "raw_stays",
    "read_diagnoses",
    "read_procedures",
    "read_stays",
    "stay_id",
]

"""Small discharge extracts with results worked out by hand, and helpers to write and compare them.

All rows here are made up for the tests; they describe no real patient.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_STAYS = T.StructType(
    [
        T.StructField("pmr_id", T.LongType()),
        T.StructField("pmr_um", T.StringType()),
        T.StructField("pmr_startdate", T.StringType()),
        T.StructField("pmr_enddate", T.StringType()),
        T.StructField("pmr_duration", T.StringType()),
        T.StructField("ghm", T.StringType()),
    ]
)
RAW_DIAGNOSES = T.StructType(
    [
        T.StructField("prd_id", T.LongType()),
        T.StructField("pmsi_rum_pmr_id", T.LongType()),
        T.StructField("prd_type", T.StringType()),
        T.StructField("prd_code", T.StringType()),
    ]
)
RAW_PROCEDURES = T.StructType(
    [
        T.StructField("pra_id", T.LongType()),
        T.StructField("pmsi_rum_pmr_id", T.LongType()),
        T.StructField("pra_ccam", T.StringType()),
    ]
)

# A small hand-checked data set: ten stays in four units, their diagnoses and
# procedures, as an export delivers them (text dates, decimal comma).
GOLDEN_STAYS = [
    (1, "1000", "03/02/2021", "03/02/2021", "0", "28Z07Z"),
    (2, "1000", "10/02/2021", "10/02/2021", "0", "28Z07Z"),
    (3, "1000", "15/03/2021", "17/03/2021", "1,5", "05M28T"),
    (4, "1000", "28/12/2021", "07/01/2022", "10", None),
    (5, "XC130", "05/01/2021", "09/01/2021", "4", "06C041"),
    (6, "XC130", "01/06/2021", "03/06/2021", None, "06C041"),
    (7, "XC130", "20/06/2021", "27/06/2021", "7", "28Z04Z"),
    (8, "0200", "01/07/2021", "03/07/2021", "2", "04M051"),
    (9, "0200", "01/01/2020", "02/01/2020", "1", "04M051"),
    (10, "3000", "01/08/2021", "02/08/2021", "1", "04M051"),
]
GOLDEN_DIAGNOSES = [
    (1, 1, "principal", "Z511"),
    (2, 1, "relie", "C509"),
    (3, 2, "principal", "Z511"),
    (4, 2, "relie", "C509"),
    (5, 2, "relie", "C189"),
    (6, 3, "principal", "I500"),
    (7, 3, "associe", "I10"),
    (8, 3, "associe", "E119"),
    (9, 4, "principal", "J189"),
    (10, 4, "associe", "I10"),
    (11, 5, "p", "Z491"),
    (12, 5, "p", "K358"),
    (13, 6, "p", "K802"),
    (14, 7, "p", "Z491"),
    (15, 7, "p", "K802"),
    (16, 7, "r", "N185"),
    (17, 8, "principal", "J440"),
    (18, 8, "documentaire", "Z720"),
    (19, 9, "principal", None),
    (20, 9, "associe", "I10"),
    (21, 10, "Principal", "J440"),
    (22, 99, "principal", "A000"),
]
GOLDEN_PROCEDURES = [
    (1, 3, "DEQP003"),
    (2, 3, "ZBQK002"),
    (3, 4, "ZBQK002"),
    (4, 5, "HHFA016"),
    (5, 5, "HHFA016"),
    (6, 5, "HHFA016"),
    (7, 6, "HHFA016"),
    (8, 8, None),
    (9, 9, "ZBQK002"),
    (10, 99, "ZBQK002"),
]


def write_extracts(spark, folder, stays, diagnoses, procedures, partitions=1) -> str:
    """Write three extracts (rows as tuples) as Parquet into ``folder``; returns the folder."""
    for name, rows, schema in (
        ("rum_stays", stays, RAW_STAYS),
        ("rum_diagnoses", diagnoses, RAW_DIAGNOSES),
        ("rum_procedures", procedures, RAW_PROCEDURES),
    ):
        spark.createDataFrame(list(rows), schema).repartition(partitions).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def by_unit(df, *columns):
    """``{unit: row dict}`` of a per-unit result, restricted to ``columns`` when given."""
    out = {}
    for row in df.collect():
        d = row.asDict(recursive=True)
        out[d["unit"]] = {c: d[c] for c in columns} if columns else d
    return out


def types_of(schema):
    """``[(name, type)]`` of a schema, ignoring nullability."""
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]

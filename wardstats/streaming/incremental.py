"""The unit summary kept up to date while extracts arrive in deliveries.

The three extracts are read as streams of files. Each row belongs to a stay id, and
Spark's streaming state keeps the rows of every id, so a delivery only touches the
ids that it names. A stay may come before or after its codes; it counts once a coded
principal diagnosis for it has arrived, and from then on with everything known of it.

What the touched ids now add to the counts, less what they added before, is merged
into three tables of running counts: stays by unit and length of stay, codes by unit, and stays
with codes by unit. Their size depends on units and codes, not on stays. The summary
follows from these tables alone.

After each delivery, running counts and summary are written together as one run of
the report store, numbered by the delivery. A delivery that is handed over again after
a stop starts from the counts before it, so it counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from wardstats.functions import is_session
from wardstats.operators import activity, coding, cohort
from wardstats.plans.report import SUMMARY_COLUMNS, SUMMARY_SCHEMA
from wardstats.session import stored
from wardstats.sources import extracts, report_store

#: The kind of rows that are stays, beside the kinds of codes.
STAY = "stay"

#: How one arrived row is kept in the streaming state. ``arrived`` is the time of its delivery.
ROW = "arrived timestamp, kind string, unit string, first_start timestamp_ntz, last_end timestamp_ntz, duration double, session boolean, code string"

#: What a stay, a code or a kind of codes adds to the counts of a unit.
CHANGE = "kind string, code string, duration double, n long, n_sessions long, first_start timestamp_ntz, last_end timestamp_ntz"

STAY_COUNTS = "unit string, duration double, n_stays long, n_sessions long, first_start timestamp_ntz, last_end timestamp_ntz"
CODE_COUNTS = "unit string, kind string, code string, n long"
KIND_STAYS = "unit string, kind string, n_kind_stays long"
RUNNING = {"stay_counts": STAY_COUNTS, "code_counts": CODE_COUNTS, "kind_stays": KIND_STAYS}

#: Streaming state lies on the executors' disks, as it grows with all stays and would fill their memory.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Starts a query with ``STATE_SETTINGS``; those of the session stay as they are."""
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        return writer.start()  # the query keeps a copy of the settings
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _stream(spark: SparkSession, path: str, files_per_delivery: int | None) -> DataFrame:
    """The files at ``path`` (one file, or a folder that more are added to) as a stream."""
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_delivery:
        reader = reader.option("maxFilesPerTrigger", files_per_delivery)
    # As a pattern, the path may also name a single file.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def _row(**values: Column) -> Column:
    fields = [part.split(" ") for part in ROW.split(", ")]
    values["arrived"] = F.current_timestamp()
    return F.struct(*(values.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in fields)).alias("row")


def arrivals(stays: DataFrame, diagnoses: DataFrame, procedures: DataFrame) -> DataFrame:
    """Typed extracts as one table of ``(stay_id, row)``; rows without a stay id or a code count nowhere."""
    stays = cohort.with_unit(stays)
    values = {"unit": "unit", "first_start": "pmr_startdate", "last_end": "pmr_enddate", "duration": "pmr_duration"}
    stay_rows = stays.select(
        F.col("pmr_id").alias("stay_id"),
        _row(kind=F.lit(STAY), session=is_session(F.col("ghm")), **{name: F.col(c) for name, c in values.items()}),
    )
    codes = cohort.stacked_codes(diagnoses, procedures).select("stay_id", _row(kind=F.col("kind"), code=F.col("code")))
    return stay_rows.where("stay_id is not null").unionByName(codes)


def _changes(touched: DataFrame) -> DataFrame:
    """What the running counts gain from the ids a delivery touched: ``rows`` holds all rows known of each.

    Each id enters twice: with all its rows, and, if it counted before, with the earlier
    ones and a negative sign. All rows of an id are at hand, so its stays meet its codes
    in place, unit by unit, and only sums leave the task.
    """
    latest = F.array_max(F.transform("rows", lambda r: r["arrived"]))
    principal = lambda rows: F.exists(rows, lambda r: r["kind"] == "dp")
    # The latest time is an array of one, so that it is worked out once for all rows of an id.
    before = F.transform(F.array(latest), lambda t: F.filter("rows", lambda r: r["arrived"] < t))[0]
    known = touched.where(principal("rows")).select("rows", before.alias("before"))
    version = lambda sign, rows: F.struct(F.lit(sign).cast("long").alias("sign"), F.filter(rows, lambda r: r["kind"] == STAY).alias("stays"), F.filter(rows, lambda r: r["kind"] != STAY).alias("codes"))
    versions = F.array(version(1, F.col("rows")), F.when(principal("before"), version(-1, F.col("before"))))
    versions = known.select(F.inline(F.array_compact(versions)))
    units = versions.select("*", F.explode(F.array_distinct(F.transform("stays", lambda r: r["unit"]))).alias("unit"))
    units = units.select("sign", "unit", "codes", F.filter("stays", lambda r: r["unit"] == F.col("unit")).alias("stays"))
    units = units.withColumn("copies", F.col("sign") * F.size("stays"))

    def change(**values: Column) -> Column:
        fields = [part.split(" ") for part in CHANGE.split(", ")]
        return F.struct(*(values.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in fields))

    sign = F.col("sign")
    of_stay = lambda r: change(kind=r["kind"], duration=r["duration"], n=sign, n_sessions=sign * r["session"].cast("int"), first_start=r["first_start"], last_end=r["last_end"])
    of_code = lambda r: change(kind=r["kind"], code=r["code"], n=F.col("copies"))
    of_kind = lambda kind: change(kind=kind, n=sign)
    kinds = F.array_distinct(F.transform("codes", lambda r: r["kind"]))
    changes = units.select("unit", F.inline(F.concat(F.transform("stays", of_stay), F.transform("codes", of_code), F.transform(kinds, of_kind))))
    sums = [F.sum("n").alias("n"), F.sum("n_sessions").alias("n_sessions"), F.min("first_start").alias("first_start"), F.max("last_end").alias("last_end")]
    return changes.groupBy("unit", "kind", "code", "duration").agg(*sums)


def _by_table(changes: DataFrame) -> dict[str, DataFrame]:
    """The changes of each table of running counts; those without a code tell how many stays have the kind."""
    stays, codes = changes.where(F.col("kind") == STAY), changes.where(F.col("kind") != STAY)
    return {
        "stay_counts": stays.select("unit", "duration", F.col("n").alias("n_stays"), "n_sessions", "first_start", "last_end"),
        "code_counts": codes.where("code is not null").select("unit", "kind", "code", "n"),
        "kind_stays": codes.where("code is null").select("unit", "kind", F.col("n").alias("n_kind_stays")),
    }


def _merged(name: str, parts: DataFrame) -> DataFrame:
    """Running counts and their changes, summed up."""
    keys = [c for c in parts.columns if c in ("unit", "kind", "code", "duration")]
    sums = {c: F.sum(c) for c in parts.columns if c.startswith("n")} | {"first_start": F.min("first_start"), "last_end": F.max("last_end")}
    merged = parts.groupBy(*keys).agg(*(sums[c].alias(c) for c in parts.columns if c not in keys))
    return merged.select(*(F.col(f.name).cast(f.dataType) for f in StructType.fromDDL(RUNNING[name])))


def summary(stay_counts: DataFrame, code_counts: DataFrame, kind_stays: DataFrame) -> DataFrame:
    """The unit summary from running counts."""
    stats = stay_counts.groupBy("unit").agg(
        F.sum("n_stays").alias("n_stays"),
        F.min("first_start").alias("first_start"),
        F.max("last_end").alias("last_end"),
        F.sum("n_sessions").alias("n_sessions"),
        F.percentile("duration", 0.5, F.col("n_stays")).alias("median_duration"),
    )
    measures = coding.unit_code_measures(activity.with_shares(stats), coding.kind_measures(code_counts), kind_stays)
    return measures.select(*SUMMARY_COLUMNS)


def _delivery(batch: int) -> str:
    """The beginning of the run ids of a delivery, which sort by its number."""
    return f"delivery-{batch:012d}"


def _take_in(touched: DataFrame, batch: int, target: str) -> None:
    """Merges one delivery into the running counts and stores them with the new summary."""
    spark = touched.sparkSession
    base = report_store.latest_run(spark, target, before=_delivery(batch))
    tables = {}
    # Written first, as each read of ``touched`` would work out the delivery again.
    for name, change in _by_table(stored(_changes(touched), "delivery")).items():
        if base:
            change = report_store.read_table(spark, target, name, StructType.fromDDL(RUNNING[name]), base).unionByName(change)
        tables[name] = _merged(name, change)
    run_id = f"{_delivery(batch)}-{report_store.new_run_id()}"  # a second try sorts after the first one
    report_store.write_tables(tables, target, run_id)
    written = {name: spark.read.schema(RUNNING[name]).parquet(report_store.table_path(target, run_id, name)) for name in tables}
    report_store.write_tables({"unit_summary": summary(**written)}, target, run_id)
    report_store.commit(spark, [*tables, "unit_summary"], target, run_id)


def incremental_summary(spark: SparkSession, data_dir: str, target: str, files_per_delivery: int | None = None) -> DataFrame:
    """Takes in all files of the three extracts that have not been taken in yet; returns the summary as it then stands.

    Run it again with the same ``target`` whenever more files have arrived. Each file is
    read once. ``files_per_delivery`` limits how many files of an extract are taken in
    together; the summary is stored after each delivery.
    """
    paths = extracts.extract_paths(data_dir)
    streams = [_stream(spark, paths[name], files_per_delivery) for name in ("stays", "diagnoses", "procedures")]
    typed = extracts.Extracts.from_raw(*streams)
    kept = arrivals(typed.stays, typed.diagnoses, typed.procedures).groupBy("stay_id").agg(F.collect_list("row").alias("rows"))
    writer = (
        kept.writeStream.outputMode("update")
        .foreachBatch(lambda touched, batch: _take_in(touched, batch, target))
        .option("checkpointLocation", f"{target.rstrip('/')}/_stream")
        .trigger(availableNow=True)
    )
    _start(spark, writer).awaitTermination()
    return report_store.read_table(spark, target, "unit_summary", SUMMARY_SCHEMA)

"""Ready-to-run jobs: each reads the three extracts from a folder and returns one result table.

Every job has the signature ``job(spark, data_dir, **params)``: ``data_dir``
holds the stay, diagnosis and procedure extracts (Parquet by default, or the
hospital CSV export with ``layout='csv'``) and ``params`` are the report
parameters of ``ReportParams`` (period bounds, unit list, thresholds, top-N
sizes). Jobs return lazy DataFrames. Before the caller acts, some only count
their rows, to size their tasks, or store a table that they read several times;
the jobs that write report tables do so at once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardstats.functions import KINDS
from wardstats.operators import activity, breaks, code_sets, coding, cohort, conflicts, exposure, follow_up, pathways, quality
from wardstats.plans import report, run
from wardstats.plans.measures import ReportParams, UnitMeasures
from wardstats.sources import extracts
from wardstats.sources.extracts import Extracts, open_extracts, raw_stays
from wardstats.streaming import incremental

Job = Callable[..., DataFrame]


def _split(params: dict) -> tuple[dict[str, str], ReportParams]:
    """How the extracts are stored (``layout``, ``encoding``, ``line_breaks``), and the report parameters."""
    stored = {k: params.pop(k) for k in ("layout", "encoding", "line_breaks") if k in params}
    return stored, ReportParams().with_(**params)


def measures(spark: SparkSession, data_dir: str, **params) -> UnitMeasures:
    """The lazily built measure tables of the extracts in ``data_dir``."""
    stored, p = _split(dict(params))
    return UnitMeasures(open_extracts(spark, data_dir, **stored), p)


def _extracts(spark: SparkSession, data_dir: str, params: dict) -> tuple[Extracts, ReportParams]:
    stored, p = _split(dict(params))
    return open_extracts(spark, data_dir, **stored), p


# ---------------------------------------------------------------- reading


def read_stays(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Typed stay rows, one per input row: day-first dates, decimal-comma duration."""
    return _extracts(spark, data_dir, params)[0].stays


def read_diagnoses(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Typed diagnosis rows, one per input row."""
    return _extracts(spark, data_dir, params)[0].diagnoses


def read_procedures(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Typed procedure rows, one per input row."""
    return _extracts(spark, data_dir, params)[0].procedures


def parse_stay_dates(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Stay id with both stay dates parsed, day before month."""
    return read_stays(spark, data_dir, **params).select("pmr_id", "pmr_startdate", "pmr_enddate")


def normalize_unit(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Stay id with its reporting unit as written, ``'nan'`` when missing."""
    return cohort.with_unit(read_stays(spark, data_dir, **params)).select("pmr_id", "unit")


def normalize_diagnosis_type(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Diagnosis row id with the first letter of its type and its kind."""
    e, p = _extracts(spark, data_dir, params)
    return cohort.normalized_diagnosis_types(e.diagnoses, p.fold_case)


def session_stays(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Each stay row flagged as a treatment session or not."""
    return cohort.session_flags(read_stays(spark, data_dir, **params))


def stay_parse_rejects(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Stay dates and durations present in the extract but unreadable."""
    return quality.stay_parse_rejects(raw_stays(spark, data_dir, **_split(dict(params))[0]))


def orphan_child_rows(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Diagnosis and procedure rows whose stay id matches no stay row."""
    e, _ = _extracts(spark, data_dir, params)
    return quality.orphan_child_rows(e.stays, e.diagnoses, e.procedures)


# ---------------------------------------------------------------- filters and cohort


def coded_diagnoses(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Diagnosis rows that carry a code."""
    return cohort.coded_diagnoses(read_diagnoses(spark, data_dir, **params))


def coded_procedures(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Procedure rows that carry a code."""
    return cohort.coded_procedures(read_procedures(spark, data_dir, **params))


def diagnoses_by_kind(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Coded diagnoses of kind dp, dr or das."""
    e, p = _extracts(spark, data_dir, params)
    return cohort.diagnoses_by_kind(e.diagnoses, p.fold_case)


def stays_from(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Stay rows starting on or after ``start``."""
    e, p = _extracts(spark, data_dir, params)
    return cohort.stays_from(e.stays, p.start)


def stays_until(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Stay rows ending on or before ``end``."""
    e, p = _extracts(spark, data_dir, params)
    return cohort.stays_until(e.stays, p.end)


def cohort_stays(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Stay rows with a coded principal diagnosis that lie inside the period."""
    return measures(spark, data_dir, **params).cohort


def cohort_diagnoses(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Coded diagnoses of stay ids that have a coded principal diagnosis."""
    e, p = _extracts(spark, data_dir, params)
    return cohort.cohort_diagnoses(e.diagnoses, p.fold_case)


def cohort_procedures(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Procedure rows of stay ids that have a coded principal diagnosis."""
    e, p = _extracts(spark, data_dir, params)
    return cohort.cohort_procedures(e.procedures, e.diagnoses, p.fold_case)


def period_diagnoses(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Cohort diagnoses of the stays kept by the period bounds."""
    e, p = _extracts(spark, data_dir, params)
    return cohort.period_diagnoses(e.stays, e.diagnoses, p.start, p.end, p.fold_case)


def period_procedures(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Cohort procedures of the stays kept by the period bounds."""
    e, p = _extracts(spark, data_dir, params)
    return cohort.period_procedures(e.stays, e.diagnoses, e.procedures, p.start, p.end, p.fold_case)


def stay_diagnoses(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Each cohort stay with each of its coded diagnoses, keeping stays that have none.

    Any coded diagnosis of a cohort stay is a period diagnosis, so joining the
    cohort to the coded diagnoses directly gives the same rows with one join.
    """
    m = measures(spark, data_dir, **params)
    return cohort.stay_diagnoses(m.cohort, cohort.coded_diagnoses(m.extracts.diagnoses))


def stay_procedures(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Each cohort stay with each of its procedures (missing codes included), keeping stays with none."""
    m = measures(spark, data_dir, **params)
    return cohort.stay_procedures(m.cohort, m.extracts.procedures)


def code_counts(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Occurrences of every code per unit and kind."""
    m = measures(spark, data_dir, **params)
    return activity.selected(m.counts, m.params.units)


def dp_dr_pairs(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Every principal diagnosis paired with every related diagnosis of the same stay."""
    m = measures(spark, data_dir, **params).only("dp", "dr")
    return activity.selected(coding.dp_dr_pair_rows(m.stay_codes), m.params.units)


# ---------------------------------------------------------------- stay measures


def _stay_measure(name: str, columns: tuple[str, ...], doc: str) -> Job:
    def job(spark: SparkSession, data_dir: str, **params) -> DataFrame:
        m = measures(spark, data_dir, **params)
        return activity.selected(m.stay_stats, m.params.units).select("unit", *columns)

    job.__name__ = job.__qualname__ = name
    job.__doc__ = doc
    return job


unit_stay_count = _stay_measure("unit_stay_count", ("n_stays",), "Number of cohort stay rows per unit.")
unit_median_duration = _stay_measure(
    "unit_median_duration", ("median_duration",), "Exact median length of stay per unit (linear interpolation)."
)
unit_duration_profile = _stay_measure(
    "unit_duration_profile",
    ("duration_mean", "duration_min", "duration_q1", "duration_median", "duration_q3", "duration_max"),
    "Mean (two decimals), minimum, exact quartiles and maximum of length of stay per unit.",
)
unit_session_count = _stay_measure("unit_session_count", ("n_sessions",), "Number of treatment sessions per unit.")
unit_session_share = _stay_measure("unit_session_share", ("session_pct",), "Sessions as a percentage of the unit's stays.")
unit_activity_share = _stay_measure(
    "unit_activity_share", ("activity_pct",), "Each unit's stays as a percentage of all cohort stays."
)
unit_date_span = _stay_measure(
    "unit_date_span", ("first_start", "last_end"), "Earliest start and latest end of each unit's cohort stays."
)


def negligible_units(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """How many selected units have at most ``negligible_max`` cohort stays."""
    m = measures(spark, data_dir, **params)
    return activity.negligible_units(m.stay_stats, m.params.negligible_max, m.params.units)


def cohort_totals(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Cohort-wide counts of units, stays and sessions."""
    return activity.cohort_totals(measures(spark, data_dir, **params).stay_stats)


def cohort_date_span(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Earliest start and latest end over the whole cohort."""
    return activity.cohort_date_span(measures(spark, data_dir, **params).stay_stats)


def period_label(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """The observed period as a French sentence."""
    return activity.period_label(cohort_date_span(spark, data_dir, **params))


# ---------------------------------------------------------------- code measures


def _code_measure(name: str, doc: str) -> Job:
    def job(spark: SparkSession, data_dir: str, **params) -> DataFrame:
        kind = name.split("_")[0]
        covered = name in ("das_stays", "das_pct", "act_stays", "act_pct")
        m = measures(spark, data_dir, **params).only(kind, with_kind_stays=covered)
        rows = coding.kind_coverage(m.unit_stays, m.kind_stays, kind) if covered else m.code_measures
        return activity.selected(rows, m.params.units).select("unit", name)

    job.__name__ = job.__qualname__ = name
    job.__doc__ = doc
    return job


dp_distinct = _code_measure("dp_distinct", "Number of distinct principal diagnosis codes per unit.")
dp_top_code = _code_measure("dp_top_code", "Most frequent principal diagnosis code per unit (ties: smallest code).")
dp_top_count = _code_measure("dp_top_count", "Occurrences of each unit's most frequent principal diagnosis.")
dp_top_pct = _code_measure("dp_top_pct", "Occurrences of the most frequent principal diagnosis per 100 stays.")
dp_min_count = _code_measure("dp_min_count", "Occurrences of each unit's least frequent principal diagnosis.")
dp_rare_pct = _code_measure("dp_rare_pct", "Number of rare principal diagnosis codes per 100 stays.")
dr_rows = _code_measure("dr_rows", "Number of related-diagnosis rows per unit.")
dr_pct = _code_measure("dr_pct", "Related-diagnosis rows per 100 stays.")
dr_distinct = _code_measure("dr_distinct", "Number of distinct related diagnosis codes per unit.")
dr_top_code = _code_measure("dr_top_code", "Most frequent related diagnosis code per unit, else 'Aucun DR'.")
dr_top_count = _code_measure("dr_top_count", "Occurrences of each unit's most frequent related diagnosis.")
dr_top_pct = _code_measure("dr_top_pct", "Occurrences of the most frequent related diagnosis per 100 stays.")
das_stays = _code_measure("das_stays", "Distinct stays per unit with at least one associated diagnosis.")
das_pct = _code_measure("das_pct", "Percentage of each unit's stays with an associated diagnosis.")
das_distinct = _code_measure("das_distinct", "Number of distinct associated diagnosis codes per unit.")
das_top_code = _code_measure("das_top_code", "Most frequent associated diagnosis code per unit, else 'Aucun DAS'.")
das_top_count = _code_measure("das_top_count", "Occurrences of each unit's most frequent associated diagnosis.")
das_top_pct = _code_measure("das_top_pct", "Occurrences of the most frequent associated diagnosis per 100 stays.")
act_stays = _code_measure("act_stays", "Distinct stays per unit with at least one coded procedure.")
act_pct = _code_measure("act_pct", "Percentage of each unit's stays with a procedure.")
act_distinct = _code_measure("act_distinct", "Number of distinct procedure codes per unit.")
act_top_code = _code_measure("act_top_code", "Most frequent procedure code per unit, else 'Aucun Acte'.")
act_top_count = _code_measure("act_top_count", "Occurrences of each unit's most frequent procedure.")
act_top_pct = _code_measure("act_top_pct", "Occurrences of the most frequent procedure per 100 stays.")
act_rare_pct = _code_measure("act_rare_pct", "Number of rare procedure codes per 100 stays.")


# ---------------------------------------------------------------- rankings


def _ranking(kind: str) -> Job:
    def job(spark: SparkSession, data_dir: str, **params) -> DataFrame:
        m = measures(spark, data_dir, **params).only(kind)
        return activity.selected(m.ranked(kind), m.params.units)

    job.__name__ = job.__qualname__ = f"top_{kind}"
    job.__doc__ = f"The N most frequent {kind} codes of each unit, ranked (N = top_{kind})."
    return job


top_dp = _ranking("dp")
top_dr = _ranking("dr")
top_das = _ranking("das")
top_act = _ranking("act")


def top_dp_dr_pairs(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """The N most frequent (principal, related) diagnosis pairs per unit (N = top_pairs)."""
    m = measures(spark, data_dir, **params).only("dp", "dr")
    return activity.selected(m.ranked_pairs, m.params.units)


# ---------------------------------------------------------------- report tables


def unit_summary(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """One row per reported unit with its 27 activity and coding measures."""
    return report.unit_summary(measures(spark, data_dir, **params))


def labelled_summary(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """The unit summary under its French column headings, as the hospital report shows them."""
    return report.with_labels(unit_summary(spark, data_dir, **params))


def select_units(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """The unit summary restricted to ``units`` (exact texts); shares still over all units."""
    return unit_summary(spark, data_dir, **params)


def selected_period_summary(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """The unit summary for a period (``start``, ``end``) and a list of ``units``."""
    return unit_summary(spark, data_dir, **params)


def sorted_summary(spark: SparkSession, data_dir: str, column: str = "unit", ascending: bool = True, **params) -> DataFrame:
    """The unit summary ordered by ``column``, with its ``position``."""
    return report.sorted_summary(unit_summary(spark, data_dir, **params), column, ascending)


def _view(name: str) -> Job:
    def job(spark: SparkSession, data_dir: str, **params) -> DataFrame:
        m, kind = measures(spark, data_dir, **params), name[5:]
        if kind in KINDS:
            m = m.only(kind, with_kind_stays=kind in ("das", "act"))
        return report.view(report.unit_summary(m), name)

    job.__name__ = job.__qualname__ = name
    job.__doc__ = f"The {name[5:]} columns of the unit summary."
    return job


view_activity = _view("view_activity")
view_dp = _view("view_dp")
view_dr = _view("view_dr")
view_das = _view("view_das")
view_act = _view("view_act")


def overview(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """One header row: label, observed period and cohort-wide totals."""
    return report.overview(measures(spark, data_dir, **params))


def unit_detail(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Everything shown for a unit: summary, duration profile, top counts and ranked lists."""
    return report.unit_detail(measures(spark, data_dir, **params))


def unit_detail_flat(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """The ranked code and pair lists of every unit, one row per list entry."""
    return report.ranked_entries(measures(spark, data_dir, **params))


# ---------------------------------------------------------------- follow-up


def excluded_stays(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Every stay that lacks a coded principal diagnosis, with the reason, so that its coding can be corrected."""
    e, p = _extracts(spark, data_dir, params)
    return follow_up.excluded_stays(e.stays, e.diagnoses, p.fold_case)


def daily_census(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Patients present in each unit overnight, day by day: the beds occupied."""
    return follow_up.daily_census(read_stays(spark, data_dir, **params))


def activity_trend(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Each unit's activity month by month, compared with the same month a year before."""
    return follow_up.activity_trend(cohort_stays(spark, data_dir, **params))


def diagnosis_companions(spark: SparkSession, data_dir: str, min_stays: int = 2, **params) -> DataFrame:
    """Procedures and associated diagnoses that go with each principal diagnosis more or less often than by chance."""
    m = measures(spark, data_dir, **params).only("dp", "das", "act")
    return follow_up.diagnosis_companions(m.cohort, m.stay_codes, min_stays)


def patient_flow(spark: SparkSession, data_dir: str, layout: str = "parquet", encoding: str = "UTF-8", line_breaks: bool = True) -> DataFrame:
    """Moves between units within discharge episodes, from entry to exit."""
    return follow_up.patient_flow(extracts.read_stays(raw_stays(spark, data_dir, layout, encoding, line_breaks), "rss_id"))


def case_mix_duration_index(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Each unit's length of stay compared with what its mix of cases would lead one to expect."""
    return follow_up.case_mix_duration_index(cohort_stays(spark, data_dir, **params))


def activity_breaks(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """When each unit's activity moved to another level and stayed there, such as after an opening, a closure or a merger."""
    return breaks.activity_breaks(cohort_stays(spark, data_dir, **params))


def exposure_contacts(spark: SparkSession, data_dir: str, codes: tuple[str, ...] = exposure.TUBERCULOSIS, **stored) -> DataFrame:
    """Stays that shared a unit with a carrier of an infectious disease, so that they can be warned and tested.

    ``codes`` are the beginnings of the disease's diagnosis codes.
    """
    stays = extracts.read_stays(raw_stays(spark, data_dir, **stored), "rss_id")
    return exposure.exposure_contacts(stays, read_diagnoses(spark, data_dir, **stored), codes)


def stay_conflicts(spark: SparkSession, data_dir: str, **stored) -> DataFrame:
    """Stays whose records contradict each other, so that they can be corrected before the report is made."""
    raw = raw_stays(spark, data_dir, **stored)
    return conflicts.stay_conflicts(raw, extracts.read_stays(raw, "rss_id", "pmr_sex"), read_diagnoses(spark, data_dir, **stored))


def unit_pathways(spark: SparkSession, data_dir: str, min_episodes: int = 2, **stored) -> DataFrame:
    """Routes through the hospital that at least ``min_episodes`` discharge episodes take, even when other units lie between."""
    return pathways.unit_pathways(extracts.read_stays(raw_stays(spark, data_dir, **stored), "rss_id"), min_episodes)


def frequent_code_sets(spark: SparkSession, data_dir: str, one_in: int = 10000, **params) -> DataFrame:
    """Combinations of three or more diagnoses and procedures shared by at least one stay in ``one_in``: the typical cases."""
    m = measures(spark, data_dir, **params)
    return code_sets.frequent_code_sets(m.stay_codes, m.cohort.select("pmr_id").distinct().count(), one_in)


# ---------------------------------------------------------------- writing


def code_repair(spark: SparkSession, data_dir: str, target: str | None = None, max_edits: int = 1, **stored) -> DataFrame:
    """Damaged codes with the valid codes meant; writes both extracts with repaired codes in place.

    The corrected extracts lie under ``target`` as tables ``rum_diagnoses`` and
    ``rum_procedures`` of the report store, with all columns of the extracts.
    """
    return run.repair_codes(spark, data_dir, target or run.default_target(spark, "code-repair"), max_edits, stored)


def write_summary(spark: SparkSession, data_dir: str, target: str | None = None, **params) -> DataFrame:
    """Write the overview, the summary and its views under ``target``; returns the summary read back.

    Without ``target``, a fresh folder under the session's checkpoint folder is used.
    """
    target = target or run.default_target(spark, "summary")
    return run.write_summary(measures(spark, data_dir, **params), target)


def write_unit_reports(spark: SparkSession, data_dir: str, target: str | None = None, **params) -> DataFrame:
    """Write each unit's detail row in its own folder under ``target``; returns the rows read back."""
    target = target or run.default_target(spark, "unit-reports")
    return run.write_unit_reports(measures(spark, data_dir, **params), target)


def discharge_report(spark: SparkSession, data_dir: str, target: str | None = None, **params) -> DataFrame:
    """Whole run: read, form the cohort, measure every unit and write every report table."""
    target = target or run.default_target(spark, "discharge-report")
    return run.discharge_report(measures(spark, data_dir, **params), target)


def incremental_summary(spark: SparkSession, data_dir: str, target: str | None = None, files_per_delivery: int | None = None) -> DataFrame:
    """The unit summary kept under ``target``, after taking in the extract files that arrived since the last call."""
    target = target or run.default_target(spark, "incremental-summary")
    return incremental.incremental_summary(spark, data_dir, target, files_per_delivery)

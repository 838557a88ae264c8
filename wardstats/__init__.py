"""wardstats: hospital activity statistics per medical unit, on Spark.

From three discharge extracts (stays in medical units, the diagnoses and the
procedures recorded on them) the library forms a cohort for a period and
computes, for every unit at once, activity and treatment-session shares,
length-of-stay statistics, coding coverage, frequent and rare codes and the
most common diagnosis pairs, then writes the report tables.

Entry points: ``wardstats.jobs`` (one function per result table, reading a
folder of extracts) and ``wardstats.plans`` / ``wardstats.operators`` for
composing the same steps on DataFrames.
"""

from wardstats.plans.measures import ReportParams, UnitMeasures
from wardstats.sources.extracts import Extracts, open_extracts

__all__ = ["Extracts", "ReportParams", "UnitMeasures", "open_extracts"]

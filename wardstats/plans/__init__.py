"""Report plans: parameters, the shared measure tables, report tables and the whole run."""

from wardstats.plans.measures import ReportParams, UnitMeasures, params_from

__all__ = ["ReportParams", "UnitMeasures", "params_from"]

"""Scalar column expressions: text cleaning, day-first dates, decimal-comma numbers, rounding."""

from wardstats.functions.dates import BoundError, bound_literal, french_day, parse_bound, parse_stay_date
from wardstats.functions.numbers import exact_mean, exact_sum, half_even, parse_decimal, pct, rounded_ratio, thousands
from wardstats.functions.text import (
    KINDS,
    MISSING_MARKERS,
    MISSING_UNIT,
    PROCEDURE_KIND,
    diagnosis_kind,
    is_session,
    normalize_unit,
    present,
    type_letter,
)

__all__ = [
    "BoundError",
    "KINDS",
    "MISSING_MARKERS",
    "MISSING_UNIT",
    "PROCEDURE_KIND",
    "bound_literal",
    "diagnosis_kind",
    "french_day",
    "exact_mean",
    "exact_sum",
    "half_even",
    "is_session",
    "normalize_unit",
    "parse_bound",
    "parse_decimal",
    "parse_stay_date",
    "pct",
    "rounded_ratio",
    "thousands",
    "present",
    "type_letter",
]

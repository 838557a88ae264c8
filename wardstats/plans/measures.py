"""Report parameters and the lazily built measure tables shared by every report.

``UnitMeasures`` wires the operators into one plan per measure family. Each
attribute is a lazy DataFrame built on first use, so a query pays only for
the branches it reads, and queries that read several branches share the
same scans and shuffles (Spark reuses identical exchanges within a query).
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstats.functions import KINDS
from wardstats.operators import activity, coding, cohort
from wardstats.sources.extracts import Extracts


@dataclass(frozen=True)
class ReportParams:
    """User-facing parameters of a report run, with their usual defaults.

    ``start``/``end`` are period bounds (text such as ``'03/02/2021'``,
    ``'2021'``, ``'03/2021'``, or a date; ``None``/``'all'`` for none). A stay
    is kept only when it lies wholly inside. ``units`` restricts the report
    rows to a list of unit texts (``None`` for all); totals and shares are
    still taken over every unit. ``fold_case`` lets ``'P'``, ``'R'``, ``'A'``
    count as diagnosis types as well.
    """

    start: object = None
    end: object = None
    fold_case: bool = False
    units: tuple[str, ...] | None = None
    label: str | None = None
    negligible_max: int = 15
    rare_dp_max: int = 1
    rare_act_max: int = 1
    top_dp: int = 10
    top_dr: int = 10
    top_das: int = 10
    top_act: int = 10
    top_pairs: int = 3

    def with_(self, **changes) -> "ReportParams":
        if "units" in changes and changes["units"] is not None and not isinstance(changes["units"], str):
            changes["units"] = tuple(changes["units"])
        return replace(self, **changes)

    @property
    def top_by_kind(self) -> dict[str, int]:
        return {"dp": self.top_dp, "dr": self.top_dr, "das": self.top_das, "act": self.top_act}


def params_from(**kwargs) -> ReportParams:
    """``ReportParams`` from keyword arguments; unknown names raise ``TypeError``."""
    return ReportParams().with_(**kwargs)


@dataclass
class UnitMeasures:
    """Every per-unit measure table of a report, built lazily from typed extracts."""

    extracts: Extracts
    params: ReportParams = field(default_factory=ReportParams)
    kinds: tuple[str, ...] = KINDS
    with_kind_stays: bool = True

    def only(self, *kinds: str, with_kind_stays: bool = True) -> "UnitMeasures":
        """The same measures from codes of these kinds alone, so that nothing else is read once the cohort is formed.

        Without ``with_kind_stays``, the counts of stays with a code are left out as well.
        """
        return UnitMeasures(self.extracts, self.params, kinds, with_kind_stays)

    @cached_property
    def cohort(self) -> DataFrame:
        p = self.params
        return cohort.cohort_stays(self.extracts.stays, self.extracts.diagnoses, p.start, p.end, p.fold_case)

    @cached_property
    def stay_stats(self) -> DataFrame:
        """Per-unit stay measures with activity and session shares (all cohort units)."""
        return activity.with_shares(activity.unit_stay_stats(self.cohort))

    @cached_property
    def unit_stays(self) -> DataFrame:
        """``(unit, n_stays)`` alone, for jobs that need no other stay measure."""
        return activity.unit_stay_counts(self.cohort)

    @cached_property
    def stay_codes(self) -> DataFrame:
        e = self.extracts
        codes = cohort.stay_code_multiplicity(self.cohort, e.diagnoses, e.procedures, self.params.fold_case)
        return codes if self.kinds == KINDS else codes.where(F.col("kind").isin(*self.kinds))

    @cached_property
    def counts(self) -> DataFrame:
        return coding.code_counts(self.stay_codes)

    @cached_property
    def kind_stats(self) -> DataFrame:
        return coding.kind_measures(self.counts, self.params.rare_dp_max, self.params.rare_act_max)

    @cached_property
    def kind_stays(self) -> DataFrame | None:
        if not self.with_kind_stays:
            return None
        return coding.kind_stays(self.stay_codes)

    @cached_property
    def code_measures(self) -> DataFrame:
        """``unit, n_stays`` and the code measures of every cohort unit."""
        return coding.unit_code_measures(self.unit_stays, self.kind_stats, self.kind_stays)

    @cached_property
    def all_measures(self) -> DataFrame:
        """The stay measures and the code measures of every cohort unit, one row per unit."""
        return coding.unit_code_measures(self.stay_stats, self.kind_stats, self.kind_stays)

    @cached_property
    def pairs(self) -> DataFrame:
        return coding.pair_counts(self.stay_codes)

    def ranked(self, kind: str) -> DataFrame:
        top = self.params.top_by_kind[kind]
        return coding.ranked_codes(self.counts, self.unit_stays, kind, top)

    @cached_property
    def ranked_pairs(self) -> DataFrame:
        """The top pairs of every unit (rank, dp, dr, n, pct)."""
        return coding.ranked_pairs(self.pairs, self.params.top_pairs)

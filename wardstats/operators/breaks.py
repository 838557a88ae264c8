"""When a unit's activity moved to another level: the best division of its monthly series into steady periods."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Months that a period has at least, and what each cut must gain, per logarithm of the number of months.
SHORTEST, PENALTY = 3, 3.0
#: Relative difference below which two divisions count as equally good.
TIE = 1e-9


def best_cuts(y: np.ndarray) -> list[int]:
    """Where the periods of a series begin, so that misfit and penalties together are least.

    The misfit is the sum of squared distances from each period's mean, in units of the
    noise: half the mean squared difference between successive values. Among equally good
    divisions the one with fewest cuts wins, then the one with the earliest.

    For each month the best division of all months from there on is worked out,
    from the last month to the first. A division's rank is its cost, number of cuts and
    places of the cuts.
    """
    n = len(y)
    noise = np.mean(np.diff(y) ** 2) / 2 if n > 1 else 0.0
    if noise == 0 or n < 2 * SHORTEST:
        return [0]
    y = y - y.mean()
    sums, squares = np.concatenate([[0], np.cumsum(y)]), np.concatenate([[0], np.cumsum(y**2)])
    cut = PENALTY * np.log(n)
    best: list[tuple[float, list[int]] | None] = [None] * n + [(0.0, [])]
    for first in range(n - SHORTEST, -1, -1):
        for end in range(first + SHORTEST, n + 1):
            if best[end] is None:
                continue
            cost, later = best[end]
            misfit = squares[end] - squares[first] - (sums[end] - sums[first]) ** 2 / (end - first)
            found = max(misfit, 0) / noise + cost + cut * (end < n), [end, *later] if end < n else []
            if best[first] is None or _better(found, best[first]):
                best[first] = found
    return [0, *best[0][1]]


def _better(a: tuple[float, list[int]], b: tuple[float, list[int]]) -> bool:
    if abs(a[0] - b[0]) > TIE * max(abs(a[0]), abs(b[0])):
        return a[0] < b[0]
    return (len(a[1]), a[1]) < (len(b[1]), b[1])


def activity_breaks(cohort: DataFrame) -> DataFrame:
    """Each unit's steady periods: first and last month, stays started and their mean number per day.

    The series has a value for every month from the first to the last one in which any
    unit has stays. Stays are counted by unit and month first; only these counts,
    one for each month of the calendar, come together in a unit's task.
    """
    started = cohort.where(F.col("pmr_startdate").isNotNull())
    monthly = started.groupBy("unit", F.to_date(F.trunc("pmr_startdate", "month")).alias("month")).agg(F.count(F.lit(1)).alias("n"))
    span = monthly.agg(F.min("month").alias("low"), F.max("month").alias("high")).first()
    if span["low"] is None:
        return monthly.selectExpr("unit", "month as first_month", "month as last_month", "n as n_stays", "double(n) as level")
    months = pd.date_range(span["low"], span["high"], freq="MS")

    def divide(key: tuple, counts: pd.DataFrame) -> pd.DataFrame:
        n = pd.Series(counts["n"].to_numpy(), index=pd.to_datetime(counts["month"])).reindex(months, fill_value=0).to_numpy()
        y = n / months.days_in_month.to_numpy()
        first = best_cuts(y)
        parts = list(zip(first, [*first[1:], len(months)]))
        return pd.DataFrame(
            {
                "unit": key[0],
                "first_month": [months[a].date() for a, _ in parts],
                "last_month": [months[b - 1].date() for _, b in parts],
                "n_stays": [int(n[a:b].sum()) for a, b in parts],
                "level": [float(y[a:b].mean()) for a, b in parts],
            }
        )

    return monthly.groupBy("unit").applyInPandas(divide, "unit string, first_month date, last_month date, n_stays long, level double")

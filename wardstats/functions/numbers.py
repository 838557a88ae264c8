"""Numeric parsing and exact rounding, as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardstats.functions.text import present

# A plain decimal number once ',' has been read as '.': sign, digits, an
# optional fraction and exponent. Anything else (spaces, suffixes) is unreadable.
_DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_decimal(c: Column) -> Column:
    """Decimal-comma text (``'0,5'``) as a double; missing or unreadable gives null."""
    text = F.translate(present(c), ",", ".")
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def exact_mean(x: Column, digits: int) -> Column:
    """Aggregate: the mean of doubles rounded half to even, whatever the order of the rows.

    Values are summed as decimals, each in its shortest decimal form, and the
    exact ratio is rounded once. Should a value need over 14 whole digits or 6
    decimals, the mean of the doubles is rounded instead.
    """
    parts = x.cast("string").try_cast("decimal(20,6)")
    scaled, count = F.sum(parts) * F.lit(10**digits), F.count(x).cast("decimal(20,0)")
    n = F.when(count > 0, count)
    rest = F.pmod(scaled, n)
    whole = ((scaled - rest) / n).cast("decimal(38,0)")
    odd = F.pmod(whole, F.lit(2)) == 1
    rounded = whole + F.when((rest * 2 > n) | ((rest * 2 == n) & odd), 1).otherwise(0)
    exact = rounded.cast("double") / F.lit(float(10**digits))
    return F.when(F.count_if(parts.cast("double") == x) == F.count(x), exact).otherwise(half_even(F.avg(x), digits))


def exact_sum(x: Column) -> Column:
    """Aggregate: the sum of doubles as a decimal with 15 places, which the order of the rows cannot change."""
    return F.sum(x.cast("decimal(38,15)"))


def rounded_ratio(num: Column, den: Column, digits: int = 1) -> Column:
    """``num / den`` rounded half to even to ``digits`` decimals; null when ``den`` is 0 or null.

    ``num`` and ``den`` are whole counts. The rounding is done on exact
    integers, so a true tie such as 6.25 goes to 6.2 and no binary-float
    artefact can flip a digit. ``digits == 0`` returns a bigint, otherwise a
    double (the double nearest to the rounded decimal).
    """
    scale = 10 ** digits
    scaled = num.cast("long") * F.lit(scale)
    safe_den = F.when(den.cast("long") > 0, den.cast("long"))
    quot = F.call_function("div", scaled, safe_den)
    twice_rem = (scaled - quot * safe_den) * 2
    rounded = (
        quot
        + F.when(twice_rem > safe_den, 1)
        .when((twice_rem == safe_den) & (F.pmod(quot, F.lit(2)) == 1), 1)
        .otherwise(0)
    )
    if digits == 0:
        return rounded.cast("long")
    return rounded.cast("double") / F.lit(float(scale))


def pct(a: Column, b: Column, digits: int = 1) -> Column:
    """``a * 100 / b`` rounded half to even to ``digits`` decimals; null when ``b`` is 0."""
    return rounded_ratio(a.cast("long") * F.lit(100), b, digits)


def thousands(a: Column) -> Column:
    """A count in thousands, rounded half to even to one decimal."""
    return rounded_ratio(a, F.lit(1000), 1)


def half_even(x: Column, digits: int) -> Column:
    """Round a double half to even on its shortest decimal form (Spark ``bround``)."""
    return F.bround(x, digits)

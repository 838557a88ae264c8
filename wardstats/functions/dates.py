"""Day-first date parsing for stay dates (columns) and period bounds (parameters).

Stay dates are texts such as ``03/02/2021``, ``2021-02-03``, ``03-02-2021`` or
``03/02/2021 14:30``. Every ``-`` is read as ``/``; the text must then be
``d/M/yyyy`` or ``yyyy/M/d``, optionally followed by `` H:mm`` or `` H:mm:ss``.
Anything else, or an impossible calendar date such as ``31/02/2021``, is null.
Parsing works on the digits themselves and builds a ``timestamp_ntz``, so no
session time zone or daylight-saving gap can move a value.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardstats.functions.text import present

# A stay date once every '-' is read as '/': day-first or year-first, with an
# optional time of day, and nothing after it, not even a line break. One pattern tests the shape; the parts are then split
# on the separators and the year is recognised by its four digits.
_STAY_DATE = (
    r"^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4}|[0-9]{4}/[0-9]{1,2}/[0-9]{1,2})"
    r"( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?\z"
)


def stay_date_parts(c: Column) -> Column:
    """The numbers of a stay date text, or null when its shape is not a stay date.

    A struct of ``parts`` (the digit groups between separators, in text order) and
    ``year_first`` (the text starts with the four-digit year). Splitting once
    and building the timestamp from this value in a later projection keeps
    the split from being recomputed for every field.
    """
    text = F.translate(present(c), "-", "/")
    return F.when(
        text.rlike(_STAY_DATE),
        # A one-character separator lets the split skip regular expressions.
        F.struct(
            F.split(F.translate(text, " :", "//"), "/").alias("parts"),
            (F.instr(text, "/") == 5).alias("year_first"),
        ),
    )


def stay_date_from_parts(parts: Column) -> Column:
    """The ``timestamp_ntz`` of a ``stay_date_parts`` value; null for an impossible date or time."""
    numbers = parts.getField("parts")
    year_first = parts.getField("year_first")

    def at(i: int) -> Column:
        return F.try_element_at(numbers, F.lit(i)).try_cast("int")

    def clock(i: int) -> Column:
        return F.coalesce(at(i), F.lit(0))

    year = F.when(year_first, at(1)).otherwise(at(3))
    day = F.when(year_first, at(3)).otherwise(at(1))
    stamp = F.try_make_timestamp_ntz(year, at(2), day, clock(4), clock(5), clock(6))
    # make_timestamp rolls second 60 into the next minute; a clock never shows it.
    return F.when(clock(6) < 60, stamp).cast("timestamp_ntz")


def parse_stay_date(c: Column) -> Column:
    """A stay date text as ``timestamp_ntz``, day before month; null when missing or unreadable.

    The value is built from its digits with ``try_make_timestamp_ntz``, so an
    impossible calendar date gives null and no session time zone applies. In
    a wide projection prefer ``stay_date_parts`` then ``stay_date_from_parts``
    in two steps (as ``read_stays`` does), which splits each text only once.
    """
    return stay_date_from_parts(stay_date_parts(c))


# Bound layouts, tried in order after '-' is read as '/'. A partial date means
# its first instant, so "2021" is 1 January 2021 00:00.
_BOUND_LAYOUTS = (
    (re.compile(r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?: ([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?)?$"), ("d", "m", "y")),
    (re.compile(r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})(?: ([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?)?$"), ("y", "m", "d")),
    (re.compile(r"^([0-9]{4})/([0-9]{1,2})$"), ("y", "m")),
    (re.compile(r"^([0-9]{1,2})/([0-9]{4})$"), ("m", "y")),
    (re.compile(r"^([0-9]{4})$"), ("y",)),
)


class BoundError(ValueError):
    """A period bound that matches none of the accepted layouts."""


def parse_bound(bound) -> _dt.datetime | None:
    """A period bound as a naive datetime; ``None`` or ``'all'`` means no bound.

    Accepts a ``datetime``/``date`` or a text in one of the layouts of
    ``_BOUND_LAYOUTS`` (day before month). Raises ``BoundError`` otherwise.
    """
    if bound is None:
        return None
    if isinstance(bound, _dt.datetime):
        return bound.replace(tzinfo=None)
    if isinstance(bound, _dt.date):
        return _dt.datetime(bound.year, bound.month, bound.day)
    text = str(bound)
    if text == "all":
        return None
    text = text.replace("-", "/")
    for pattern, fields in _BOUND_LAYOUTS:
        match = pattern.fullmatch(text)
        if not match:
            continue
        parts = dict(zip(fields, (int(g) for g in match.groups()[: len(fields)])))
        hour, minute, second = (int(g) if g else 0 for g in (match.groups()[len(fields):] + (None,) * 3)[:3])
        try:
            return _dt.datetime(parts["y"], parts.get("m", 1), parts.get("d", 1), hour, minute, second)
        except ValueError as exc:
            raise BoundError(f"impossible date in period bound {bound!r}") from exc
    raise BoundError(f"unreadable period bound {bound!r}")


def bound_literal(bound: _dt.datetime) -> Column:
    """A parsed bound as a ``timestamp_ntz`` literal (no time zone involved)."""
    return F.lit(bound.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def french_day(c: Column) -> Column:
    """The calendar day of a ``timestamp_ntz`` as ``dd-MM-yyyy``; time of day dropped."""
    return F.date_format(F.to_date(c), "dd-MM-yyyy")

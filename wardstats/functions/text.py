"""Column expressions for the text fields of discharge extracts.

Extracts arrive as text. A cell is *missing* when it is null or holds one of
the usual spreadsheet/CSV null markers; nothing is trimmed, so ``' 0200'``
and ``'0200'`` stay different values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts read as "missing" (the default NA markers of pandas' CSV reader,
# which is what extract producers and their users expect).
MISSING_MARKERS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan",
    "#N/A", "#N/A N/A", "#NA", "<NA>", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Label of the unit group that collects stays with no unit.
MISSING_UNIT = "nan"

# Diagnosis kinds keyed by the first letter of the diagnosis type:
# principal (DP), related (DR) and associated (DAS).
KIND_BY_LETTER = {"p": "dp", "r": "dr", "a": "das"}

# Kind given to procedure codes when they are stacked with diagnoses.
PROCEDURE_KIND = "act"

KINDS = ("dp", "dr", "das", "act")


def present(c: Column) -> Column:
    """``c`` as text, or null when the cell is missing."""
    text = c.cast("string")
    return F.when(text.isin(*MISSING_MARKERS), F.lit(None).cast("string")).otherwise(text)


def normalize_unit(c: Column) -> Column:
    """Reporting unit as written (case, spaces, leading zeros kept); ``'nan'`` when missing."""
    return F.coalesce(present(c), F.lit(MISSING_UNIT))


def type_letter(c: Column) -> Column:
    """First character of a diagnosis type as written; null when missing."""
    return F.substring(present(c), 1, 1)


def diagnosis_kind(type_col: Column, fold_case: bool = False) -> Column:
    """``'dp'``, ``'dr'`` or ``'das'`` from the type's first letter, else null.

    Matching is case-sensitive unless ``fold_case``: ``'Principal'`` and
    ``' principal'`` have no kind by default.
    """
    letter = type_letter(type_col)
    if fold_case:
        letter = F.lower(letter)
    kind = F.lit(None).cast("string")
    for key, name in reversed(list(KIND_BY_LETTER.items())):
        kind = F.when(letter == F.lit(key), F.lit(name)).otherwise(kind)
    return kind


def is_session(ghm: Column) -> Column:
    """A stay is a treatment session when its case-mix group starts with ``28``; null ghm is not."""
    return F.coalesce(present(ghm).startswith("28"), F.lit(False))

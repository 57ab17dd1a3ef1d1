"""Log levels: their severity order and the short labels text layouts use.

Levels are compared by ordinal. Only the six exact names have one; any other
spelling (``INFO``, ``warn``, ``error `` ...) maps to null, so it never passes
a minimum-level check and never reaches a route.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six level names, in increasing severity (ordinal 0 to 5).
LEVELS = ["Verbose", "Debug", "Information", "Warning", "Error", "Fatal"]

# Labels for widths 1 to 4, per level, as the text layouts print them.
LEVEL_LABELS = {
    "Verbose": ["V", "Vb", "Vrb", "Verb"],
    "Debug": ["D", "De", "Dbg", "Dbug"],
    "Information": ["I", "In", "Inf", "Info"],
    "Warning": ["W", "Wn", "Wrn", "Warn"],
    "Error": ["E", "Er", "Err", "Eror"],
    "Fatal": ["F", "Fa", "Ftl", "Fatl"],
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def level_ordinal(level: Column | str) -> Column:
    """Ordinal 0-5 of an exact level name, else null."""
    lv = _col(level)
    expr = F.when(lv == F.lit(LEVELS[0]), F.lit(0))
    for i, name in enumerate(LEVELS[1:], start=1):
        expr = expr.when(lv == F.lit(name), F.lit(i))
    return expr.cast("int")


def check_level(name: str) -> int:
    """Ordinal of a level name given as a parameter; raises on a bad name."""
    try:
        return LEVELS.index(name)
    except ValueError:
        raise ValueError(f"unknown level {name!r}; expected one of {LEVELS}") from None


def levels_at_or_above(name: str) -> list[str]:
    """The exact level names at or above ``name``."""
    return LEVELS[check_level(name):]


def at_least(level: Column | str, minimum: str) -> Column:
    """True when ``level`` is an exact name at or above ``minimum``.

    Written as ``isin`` over literals so that the filter reaches the Parquet
    scan as a pushed predicate.
    """
    return _col(level).isin(levels_at_or_above(minimum))


def level_label(level: Column | str, width: int | Column | None, left_align: bool = False) -> Column:
    """The label a layout prints for ``level`` at ``width``.

    Widths 1 to 4 give the fixed abbreviations; wider widths give the full
    name cut to the width or padded (on the left, or on the right when
    ``left_align``); no width gives the full name. Unknown level spellings
    are printed as they are.
    """
    lv = _col(level)
    if width is None:
        return lv
    w = F.lit(width) if isinstance(width, int) else width
    abbreviation = None
    for name, labels in LEVEL_LABELS.items():
        for i, label in enumerate(labels, start=1):
            cond = (lv == F.lit(name)) & (w == F.lit(i))
            abbreviation = F.when(cond, F.lit(label)) if abbreviation is None else abbreviation.when(cond, F.lit(label))
    padded = F.rpad(lv, w, " ") if left_align else F.lpad(lv, w, " ")
    long_form = F.when(F.char_length(lv) > w, lv.substr(F.lit(1), w)).otherwise(padded)
    return F.coalesce(abbreviation, F.when(w >= F.lit(1), long_form), lv)

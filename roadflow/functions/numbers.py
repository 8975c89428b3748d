"""Rounding, percentages and locale-aware number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column, places: int) -> Column:
    """Round ``col * 10^places`` half to even, as NumPy does, then scale back."""
    scale = float(10 ** places)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def percent(part: Column, whole: Column, places: int = 2) -> Column:
    """``part / whole * 100`` rounded half to even; NULL for an empty whole."""
    return round_half_even(F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0), places)


def decimal_comma_double(text: Column) -> Column:
    """A decimal number written with a comma or a dot; blank, ``-`` or junk give NULL."""
    cleaned = F.regexp_replace(collapse_spaces_expr(text), ",", ".")
    return F.when(~cleaned.isin("", "-"), cleaned.try_cast("double"))


def collapse_spaces_expr(text: Column) -> Column:
    """Runs of any Unicode white space become one space; ends are trimmed."""
    return F.regexp_replace(F.regexp_replace(text, r"(?U)\s+", " "), r"^ | $", "")

"""Street-name normalisation and white-space handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Replacements of the three road-key profiles, applied left to right to the
# trimmed, lower-cased name, regardless of word boundaries.
SPEED_REPLACEMENTS = [("al. ", "aleje "), ("ul. ", "")]
TRAFFIC_REPLACEMENTS = [("al. ", "aleje "), ("al ", "aleje "), ("aleja ", "aleje "), ("ul. ", "")]
ROUTE_REPLACEMENTS = [("al. ", "aleje "), ("al ", "aleje "), ("aleja ", "aleje "), ("ul. ", ""), ("ul ", "")]

PROFILES = ("speed", "traffic", "route")


def strip_spaces(text: Column) -> Column:
    """Trim all Unicode white space, no-break spaces included, from both ends."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def collapse_spaces(text: Column) -> Column:
    """Every run of Unicode white space becomes a single space (ends kept)."""
    return F.regexp_replace(text, r"(?U)\s+", " ")


def clean_spaces(text: Column) -> Column:
    """Collapse white-space runs to one space and trim the ends."""
    return strip_spaces(collapse_spaces(text))


def _replace_all(text: Column, pairs: list[tuple[str, str]]) -> Column:
    for old, new in pairs:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def road_key(name: Column, profile: str) -> Column:
    """Canonical street key under the ``speed``, ``traffic`` or ``route`` profile.

    speed: trim, lower, ``al. `` to ``aleje ``, drop ``ul. ``, collapse and trim.
    traffic: also ``al `` and ``aleja `` to ``aleje ``; collapse without a final trim.
    route: as traffic, also drop ``ul ``; collapse and trim; NULL gives ``''``.
    """
    base = F.lower(strip_spaces(name))
    if profile == "speed":
        return clean_spaces(_replace_all(base, SPEED_REPLACEMENTS))
    if profile == "traffic":
        return collapse_spaces(_replace_all(base, TRAFFIC_REPLACEMENTS))
    if profile == "route":
        return F.coalesce(clean_spaces(_replace_all(base, ROUTE_REPLACEMENTS)), F.lit(""))
    raise ValueError(f"unknown road-key profile {profile!r}; use one of {PROFILES}")


def split_names(names: Column) -> Column:
    """Split every name of an array on ``;``, trim, drop blanks; order and repeats kept."""
    parts = F.flatten(F.transform(F.coalesce(names, F.array().cast("array<string>")),
                                  lambda n: F.coalesce(F.split(n, ";"), F.array().cast("array<string>"))))
    return F.filter(F.transform(parts, strip_spaces), lambda p: p != F.lit(""))

"""Pairs of names that differ by a few characters, found without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _segment(length: Column, number: Column, parts: int) -> tuple[Column, Column]:
    """Start (from 0) and size of one of ``parts`` pieces that a text of ``length`` characters is cut into."""
    start = F.floor(length * number / parts).cast("int")
    return start, F.floor(length * (number + 1) / parts).cast("int") - start


def close_names(keys: DataFrame, names: DataFrame, most: int = 2) -> DataFrame:
    """``(key, name, distance)`` for ``keys(key)`` and ``names(name)`` that 1 to ``most`` edits turn into each other.

    An edit inserts, deletes or replaces one character. Each key is cut into ``most + 1`` pieces; so many edits
    leave at least one piece as it is and shift it by no more than ``most`` places. So the pieces are looked up
    among the names' strings of that size and about that place, for every length a name's partner can have, and only pairs
    that share one are measured.
    """
    parts = most + 1
    piece = F.explode(F.sequence(F.lit(0), F.lit(most))).alias("piece")
    start, size = _segment(F.col("length"), F.col("piece"), parts)
    cut = keys.select("key", F.length("key").alias("length"), piece).select(
        "key", "length", "piece", F.substring("key", start + 1, size).alias("part"))
    lengths = F.sequence(F.greatest(F.length("name") - most, F.lit(0)), F.length("name") + most)
    sought = (names.select("name", F.explode(lengths).alias("length")).select("*", piece)
              .select("*", F.explode(F.sequence(F.greatest(start - most, F.lit(0)), start + most)).alias("at"))
              .where(F.col("at") + size <= F.length("name"))
              .select("name", "length", "piece", F.substring("name", F.col("at") + 1, size).alias("part")).distinct())
    pairs = cut.join(sought, ["length", "piece", "part"]).select("key", "name").distinct()
    return pairs.withColumn("distance", F.levenshtein("key", "name", most)).where(F.col("distance") >= 1)

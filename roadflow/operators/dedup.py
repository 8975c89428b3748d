"""Deterministic deduplication by key.

The survivor of each key group is the row with the greatest ordering columns;
remaining ties go to the greatest value of the other columns in column order,
so the result never depends on row order or partitioning. It is expressed as a
``groupBy().agg(max_by(...))``: Spark pre-aggregates every partition before the
shuffle, so a key holding a third of all rows still sends one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType


def _orderable(df: DataFrame, name: str) -> bool:
    return not isinstance(df.schema[name].dataType, MapType)


def keep_greatest(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str] = (),
                  exclude_from_ties: Sequence[str] = ()) -> DataFrame:
    """One row per ``keys`` (NULL equals NULL): the greatest by ``order``, then by the other columns."""
    columns = df.columns
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    tie_cols = [F.col(c) for c in columns
                if c not in keys and c not in exclude_from_ties and _orderable(df, c)]
    rank = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols + tie_cols)])
    row = F.struct(*[F.col(c) for c in columns])
    key_alias = [F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]
    out = df.groupBy(*key_alias).agg(F.max_by(row, rank).alias("_row"))
    return out.select("_row.*")

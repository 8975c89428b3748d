"""Mixing of sources to target weights by pivotal rounding.

Each source has a target in words and so a rate: the copies that each of its documents should have
on average. Whole copies are settled at once. The fraction left over is rounded in pairs: words move
at random from one document to another until one of the two has a whole number of copies, and the
other goes on to the next pair. The words of a pair stay the same at each move and every document
keeps its expected copies. Pairs are first made within many small groups of a source; what remains
of each group, one document, is combined over a tree of groups, so a source misses its target by
less than the size of one document however large it is.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.session import stage

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
GROUP_ROWS = 1 << 13
FAN_IN = 64
WORD = r"[^ \t-\r]+"
UNIT = "doc_id long, text_hash long, source string, size long, n long, whole double, part double, pick double, grp long, last boolean"


def targets(units: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``source``, ``source_size`` and ``target`` in words.

    Sources in the order of their names, NULL last, take the weights in turn and share the words of
    all sources. No target passes ``most`` times its source; the excess is shared out again by weight.
    The windows hold one row for each source.
    """
    names = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(names) - 1, F.lit(len(weights)))
                                                          + 1).cast("int"))
    sizes = units.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"),
                                        F.count("*").alias("units")).withColumn("weight", weight)
    # Sources reach their limits in the order of limit / weight. The level is the words for one unit of
    # weight among those that do not: the first in that order whose limit lies above it settles it.
    limit = F.col("source_size") * most
    before = Window.orderBy(limit / F.col("weight"), F.col("source")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    level = ((F.sum("source_size").over(every) - F.coalesce(F.sum(limit).over(before), F.lit(0)))
             / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    levels = sizes.withColumn("level", level).withColumn("free", limit >= F.col("level") * F.col("weight"))
    settled = F.min(F.when(F.col("free"), F.struct(limit / F.col("weight"), "source", "level"))).over(every)["level"]
    return levels.withColumn("target", F.least(limit.cast("double"), F.coalesce(
        settled * F.col("weight"), limit.cast("double")))).select("source", "source_size", "units", "target")


def _round_pairs(group: pd.DataFrame) -> pd.DataFrame:
    """Moves words between documents until at most one of the group has a fraction of a copy."""
    group = group.sort_values(["pick", "doc_id", "text_hash", "size"], kind="stable").reset_index(drop=True)
    part, size, pick = group["part"].to_list(), (group["size"] * group["n"]).to_list(), group["pick"].to_list()
    held = None
    for k in range(len(part)):
        if size[k] == 0 or part[k] <= 0:
            part[k] = 0.0
            continue
        if held is None:
            held = k
            continue
        up = min((1 - part[held]) * size[held], part[k] * size[k])
        down = min(part[held] * size[held], (1 - part[k]) * size[k])
        if pick[k] * (up + down) < down:
            full, words = (1 - part[held]) * size[held] <= part[k] * size[k], up
            part[held], part[k] = (1.0 if full else part[held] + words / size[held],
                                   part[k] - words / size[k] if full else 0.0)
        else:
            empty, words = part[held] * size[held] <= (1 - part[k]) * size[k], down
            part[held], part[k] = (0.0 if empty else part[held] - words / size[held],
                                   part[k] + words / size[k] if empty else 1.0)
        if part[held] in (0.0, 1.0):
            held = None if part[k] in (0.0, 1.0) else k
    if held is not None and group["last"].iloc[0]:
        part[held] = float(pick[held] < part[held])
    return group.assign(part=part)


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES, seed: int = 7) -> DataFrame:
    """One row for each distinct ``doc_id`` and text of a source, with the ``copies`` that the mix takes.

    ``doc_id``, ``text_hash``, ``source``, ``size`` (words), ``n`` (rows of this id and text, taken
    alike), ``source_size``, ``target`` and ``copies``. A NULL or wordless text has size 0 and no copy;
    a NULL source is a source; reruns agree; an empty table gives an empty result.
    """
    units = stage(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"),
        F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ).groupBy("doc_id", "text_hash", "source", "size").agg(F.count("*").alias("n")), "units")
    goals = stage(targets(units, weights, most), "targets")
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    groups = F.ceil(F.col("units") / GROUP_ROWS)
    left = units.join(goals.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "text_hash", "source", "size", "n", F.floor(rate).cast("double").alias("whole"),
        (rate - F.floor(rate)).alias("part"),
        (F.shiftrightunsigned(F.xxhash64("doc_id", "text_hash", F.lit(seed)), 11) / F.lit(2.0 ** 53)).alias("pick"),
        F.pmod(F.xxhash64("text_hash", "doc_id", F.lit(seed + 1)), groups).alias("grp"))
    most_groups = goals.agg(F.max(groups)).first()[0] or 1
    settled = []
    while True:
        last = most_groups == 1
        rounded = stage(left.withColumn("last", F.lit(last)).groupBy("source", "grp").applyInPandas(_round_pairs, UNIT),
                        "rounded")
        open_part = (F.col("part") > 0) & (F.col("part") < 1)
        settled.append(rounded.where(~open_part))
        if last:
            break
        left = rounded.where(open_part).withColumn("grp", F.floor(F.col("grp") / FAN_IN)).drop("last")
        most_groups = -(-most_groups // FAN_IN)
    taken = settled[0]
    for more in settled[1:]:
        taken = taken.unionByName(more)
    return taken.join(goals.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "text_hash", "source", "size", "n", "source_size", "target",
        F.when(F.col("size") > 0, F.col("whole") + F.col("part")).otherwise(0).cast("long").alias("copies"))


def mixed(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES, seed: int = 7) -> DataFrame:
    """``docs`` with every row as often as the mix takes it.

    The ids that the mix takes grow with the corpus, so they are merged and never broadcast.
    """
    taken = stage(mix(docs, weights, most, seed).where("copies > 0"), "taken").select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("source").alias("_source"),
        F.col("copies").alias("_copies")).hint("merge")
    return docs.join(taken, docs["doc_id"].eqNullSafe(taken["_id"]) & (F.xxhash64(docs["text"]) == taken["_hash"])
                     & docs["source"].eqNullSafe(taken["_source"])).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies")))).select(*(docs[c] for c in docs.columns))

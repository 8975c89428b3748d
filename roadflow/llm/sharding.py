"""Shards of equal row counts that keep documents with equal texts together.

Documents with the same text are linked. They start in shards chosen by hash; in each round every
document wants to join the shard that holds most of its neighbours and still has room, and a full
shard takes only the share of them that fits. Then single documents fill up what is left, so that row
counts differ by at most one. Everything is DataFrame operations; the driver sees one number a shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow.session import stage

SHARDS = 24
ROUNDS = 6
#: Rows are numbered within buckets of about this many, and at least so many buckets.
BUCKET_ROWS = 50_000
LEAST_BUCKETS = 256
#: Share of a shard's room that a round gives away, as chance may let in a few rows more.
CAREFUL = 0.95


def _number(rows: DataFrame, group: str, buckets: int) -> DataFrame:
    """Adds ``number``, gapless from 0 within each ``group``; no task orders more than a bucket."""
    dealt = rows.withColumn("bucket", F.floor(F.rand(5) * buckets))
    dealt = stage(dealt, "dealt")
    before = Window.partitionBy(group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stage(dealt.groupBy(group, "bucket").agg(F.count("*").alias("n")).withColumn(
        "before", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n"), "offsets")
    within = Window.partitionBy(group, "bucket").orderBy("doc_id")
    return dealt.withColumn("number", F.row_number().over(within) - 1).join(offsets, [group, "bucket"]).withColumn(
        "number", F.col("number") + F.col("before")).drop("bucket", "before")


def _per_shard(values: list[float], shard: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), shard + 1)


def _sums(rows: DataFrame, shard: str, value: Column, shards: int) -> list[int]:
    found = dict(rows.groupBy(shard).agg(F.sum(value)).collect())
    return [found.get(s) or 0 for s in range(shards)]


def _propagate(linked: DataFrame, quota: list[int], rounds: int) -> DataFrame:
    """``text_key``, ``origin`` and ``shard`` of linked rows, which move by text and first shard."""
    shards = len(quota)
    units = stage(linked.groupBy("text_key", "origin").agg(F.count("*").alias("n")).withColumn(
        "shard", F.col("origin")), "units")
    for turn in range(rounds):
        room = [q - n for q, n in zip(quota, _sums(units, "shard", F.col("n"), shards))]
        votes = units.groupBy("text_key", "shard").agg(F.sum("n").alias("votes")).groupBy("text_key").agg(
            F.max_by("shard", F.struct(_per_shard(room, F.col("shard")) > 0, "votes", F.hash("text_key", "shard"))
                     ).alias("to"))
        wishes = stage(units.join(votes, "text_key"), "wishes")
        wanted = _sums(wishes.where("`to` <> shard"), "to", F.col("n"), shards)
        if not sum(wanted):
            break
        share = [max(0.0, min(1.0, CAREFUL * r / w)) if w else 0.0 for r, w in zip(room, wanted)]
        chance = F.pmod(F.xxhash64("text_key", "origin", F.lit(turn)), F.lit(1 << 30)) / F.lit(float(1 << 30))
        units = wishes.withColumn("shard", F.when(chance < _per_shard(share, F.col("to")), F.col("to"))
                                  .otherwise(F.col("shard"))).drop("to")
    return stage(units.select("text_key", "origin", "shard"), "moved")


def shard_documents(docs: DataFrame, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every row of ``docs``.

    ``size`` is the text's bytes in UTF-8 plus 8; slots count from 0 in each shard. A NULL text counts as
    empty; NULL and repeated ids are placed row by row; other columns are ignored; an empty table gives
    an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_key")
    ).withColumn("origin", F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(shards)).cast("int"))
    rows = stage(rows, "documents")
    total = rows.count()
    buckets = max(LEAST_BUCKETS, total // BUCKET_ROWS)
    quota = [total // shards + (s < total % shards) for s in range(shards)]
    shared = stage(rows.groupBy("text_key").agg(F.count("*").alias("n")).where("n > 1").select("text_key"), "shared")
    moved = _propagate(rows.join(shared, "text_key", "left_semi"), quota, rounds)
    placed = stage(rows.join(moved, ["text_key", "origin"], "left"), "placed")
    numbered = stage(_number(placed.where("shard is not null"), "shard", buckets), "numbered")
    fits = F.col("number") < _per_shard(quota, F.col("shard"))
    taken = _sums(numbered.where(fits), "shard", F.lit(1), shards)
    free = placed.where("shard is null").unionByName(numbered.where(~fits).drop("number")).withColumn("shard", F.lit(0))
    free = _number(free, "shard", buckets)
    # Free rows fill the shards in turn: shard s takes the numbers from starts[s] on.
    starts, at = [], 0
    for q, n in zip(quota, taken):
        starts.append(at)
        at += q - n
    ends = [*starts[1:], at]
    shard = F.coalesce(*(F.when(F.col("number") < end, F.lit(s)) for s, end in enumerate(ends)))
    filled = free.withColumn("shard", shard).withColumn(
        "number", F.col("number") - _per_shard([a - n for a, n in zip(starts, taken)], F.col("shard")))
    return numbered.where(fits).unionByName(filled).select(
        "doc_id", "size", "text_crc32", F.col("shard").cast("int").alias("shard"),
        F.col("number").cast("long").alias("slot"))

"""Near-duplicate embeddings by a forest of random-projection trees.

Vectors of one label form the root of every tree. A node with too many vectors is split at the median
of their projections on a random direction; vectors close to the median go to both sides, so that few
neighbours part. Splitting ends when a leaf is small or when so many would go both ways, as in a dense
cluster, that both sides together have no fewer pairs to compare. The medians come from a sample of each node, so
many splits are known at once, and all vectors then pass them in one go. Within leaves all cosines are computed, in tiles,
so a leaf of any size is compared whole. A pair that meets in several leaves counts in the first of them only. Equal
vectors are handled as one with a weight, and tiles return counts and spanning links, never the pairs.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.components import local_roots, smallest_ids
from roadflow.session import stage

LEAST_COSINE = 0.98
TREES = 3
#: Comparing a leaf is one product of matrices. Smaller ones save less time there than more splits and copies cost.
LEAF_ROWS = 4096
TILE_ROWS = 4096
#: Pairs of vectors that a tile looks at together.
BLOCK_PAIRS = 1 << 20
#: Vectors of a node that its splits are learnt from, and the fewest that one of these may rest on.
SAMPLE_ROWS, LEAST_SAMPLE = 8192, 64
#: Medians of a sample halve a node only roughly: leaves are planned for this part of their greatest size.
FILLED = 0.8
#: Vectors of length 1 go to both sides of a split if they are closer to it than this, divided by the root
#: of their dimension. Two at cosine 0.98 are 0.2 apart, of which a random direction in d dimensions shows
#: about 0.2 / sqrt(d); they part only if each is beyond the margin, so if it shows more than twice that.
MARGIN = 0.1
#: With a share s on both sides, these hold (1 + s)^2 / 2 of the node's pairs.
MOST_SHARED = 2 ** 0.5 - 1
SPLITS = "place long, middle double, low long, high long"


def _unit(vectors: pa.Array, rows: int) -> np.ndarray:
    """The vectors as rows of length 1 in double precision."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows, -1)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def _sides(unit: np.ndarray, place: int, middle: float | None = None, margin: float = MARGIN):
    """The split of the node ``place``, by default at the median of ``unit``, and which vectors go to its low and its high side."""
    direction = np.random.default_rng(place % 2 ** 64).standard_normal(unit.shape[1])
    side = unit @ (direction / np.linalg.norm(direction))
    middle = float(np.median(side)) if middle is None else middle
    near = np.abs(side - middle) * unit.shape[1] ** 0.5 <= margin
    return middle, near | (side < middle), near | (side >= middle)


def _half(place: int, name: str) -> int:
    return int.from_bytes(hashlib.blake2b(f"{place} {name}".encode(), digest_size=8).digest(), "big", signed=True)


def _learn_splits(sample: pd.DataFrame, leaf_rows: int, margin: float) -> pd.DataFrame:
    """The splits below one node, as far down as its sample tells."""
    unit = np.stack(sample["vector"].to_numpy())
    unit = unit / np.linalg.norm(unit, axis=1, keepdims=True)
    each = sample["size"].iloc[0] / len(sample)
    found, todo = [], [(int(sample["place"].iloc[0]), np.arange(len(sample)))]
    while todo:
        place, own = todo.pop()
        middle, low, high = _sides(unit[own], place, margin=margin)
        if low.sum() + high.sum() > (1 + MOST_SHARED) * len(own):
            continue
        halves = [(_half(place, "low"), own[low]), (_half(place, "high"), own[high])]
        found.append((place, middle, halves[0][0], halves[1][0]))
        todo += [(half, some) for half, some in halves if len(some) * each > FILLED * leaf_rows and len(some) >= LEAST_SAMPLE]
    return pd.DataFrame(found, columns=["place", "middle", "low", "high"])


def _descend(batches, splits: dict, margin: float):
    """Replaces the places of every vector by those that the splits lead to."""
    for batch in batches:
        places, sizes = batch.column("places"), batch.column("vector").value_lengths().to_numpy()
        row = np.repeat(np.arange(batch.num_rows), places.value_lengths().to_numpy())
        at, ended = places.flatten().to_numpy(), []
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            unit, position = _unit(batch.column("vector").take(pa.array(rows)), len(rows)), np.full(batch.num_rows, -1)
            position[rows] = np.arange(len(rows))
            here = sizes[row] == size
            todo = [(int(place), row[here & (at == place)]) for place in np.unique(at[here])]
            while todo:
                place, own = todo.pop()
                if place not in splits:
                    ended.append((own, np.full(len(own), place)))
                elif len(own):
                    middle, *halves = splits[place]
                    todo += [(half, own[some]) for half, some in zip(halves, _sides(unit[position[own]], place, middle, margin)[1:])]
        row, at = (np.concatenate(x).astype(np.int64) for x in zip(*ended)) if ended else (row, at)
        ends = np.concatenate(([0], np.cumsum(np.bincount(row, minlength=batch.num_rows))))
        found = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(at[np.lexsort((at, row))], pa.int64()))
        yield batch.set_column(batch.schema.get_field_index("places"), "places", found)


def leaves(points: DataFrame, trees: int = TREES, leaf_rows: int = LEAF_ROWS, margin: float = MARGIN) -> DataFrame:
    """``points`` once for every leaf they lie in, its number as ``place``, and all of a vector's leaves in order as ``places``.

    ``points`` has ``node``, ``group`` (the root that a vector belongs to), ``vector`` and any further columns. The driver
    holds a few numbers for each split, of which there are about as many as leaves.
    """
    spark = points.sparkSession
    large = points.groupBy("group").agg(F.count("*").alias("size")).where(F.col("size") > leaf_rows)
    roots = F.when(F.col("size").isNull(), F.array(F.xxhash64("group"))).otherwise(
        F.array(*(F.xxhash64("group", F.lit(tree)) for tree in range(trees))))
    placed, whole = points.join(large, "group", "left").select(*points.columns, roots.alias("places")), set()
    while True:
        sizes = placed.select(F.explode("places").alias("place")).groupBy("place").agg(F.count("*").alias("size"))
        full = [tuple(r) for r in sizes.where(F.col("size") > leaf_rows).collect() if r["place"] not in whole]
        if not full:
            return placed.withColumn("place", F.explode("places"))
        wanted = F.broadcast(spark.createDataFrame(full, "place long, size long"))
        drawn = F.pmod(F.xxhash64("node", "place"), F.lit(1 << 30)) * F.col("size") < F.lit(SAMPLE_ROWS << 30)
        sample = placed.select("node", "vector", F.explode("places").alias("place")).join(wanted, "place").where(drawn)
        splits = {place: rest for place, *rest in sample.groupBy("place").applyInPandas(
            lambda rows: _learn_splits(rows, leaf_rows, margin), SPLITS).collect()}
        whole.update(place for place, _ in full if place not in splits)
        if splits:
            placed = stage(placed.mapInArrow(partial(_descend, splits=splits, margin=margin), placed.schema), "leaves")


def _compare(tile: pd.DataFrame, least_cosine: float) -> pd.DataFrame:
    """Weights of the linked vectors of each node, and a link towards the smallest reachable row of the tile."""
    tile = tile.sort_values("node").reset_index(drop=True)
    vectors = np.stack(tile["vector"].to_numpy()).astype(np.float64)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    place, first = tile["place"].iloc[0], (tile["part"] == tile["lo"]).to_numpy()
    node, weight = tile["node"].to_numpy(), tile["weight"].to_numpy()
    alone = tile["lo"].iloc[0] == tile["hi"].iloc[0]
    a, b = np.flatnonzero(first), np.flatnonzero(first if alone else ~first)
    # A pair counts here only if no smaller leaf holds both.
    width = max(map(len, tile["places"]))
    places = np.full((len(tile), width), np.iinfo(np.int64).max)
    for k, own in enumerate(tile["places"]):
        places[k, :len(own)] = own
    root, counts, others = np.arange(len(tile)), np.zeros(len(tile), np.int64), vectors[b].T
    step = max(1, BLOCK_PAIRS // max(1, len(b)))
    for start in range(0, len(a) if len(b) else 0, step):
        rows = a[start:start + step]
        # In a tile of one part, every pair is looked at from its smaller row.
        skip = start if alone else 0
        i, j = np.nonzero(vectors[rows] @ others[:, skip:] >= least_cosine)
        i, j = rows[i], b[j + skip]
        if alone:
            i, j = i[i < j], j[i < j]
        if not len(i):
            continue
        root = local_roots(len(tile), np.concatenate((i, np.arange(len(tile)))), np.concatenate((j, root)))
        for k in range(0, len(i), 1 << 15):
            x, y = i[k:k + (1 << 15)], j[k:k + (1 << 15)]
            common = (places[x][:, :, None] == places[y][:, None, :]).any(axis=2) & (places[x] < place)
            x, y = x[~common.any(axis=1)], y[~common.any(axis=1)]
            np.add.at(counts, x, weight[y])
            np.add.at(counts, y, weight[x])
    some = (counts > 0) | (root != np.arange(len(tile)))
    return pd.DataFrame({"node": node[some], "links": counts[some], "to": node[root[some]]})


def link_vectors(table: DataFrame, least_cosine: float = LEAST_COSINE, trees: int = TREES,
                 leaf_rows: int = LEAF_ROWS) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` of every row of ``table(vec_id, embedding, label)``.

    Links join rows of one label whose cosine is at least ``least_cosine``. A vector that is NULL, zero,
    or holds a NULL or non-finite component links with nothing, nor does one without a label;
    vectors of different lengths do not link. ``component_id`` is the smallest id that links reach.
    Repeated and NULL ids are returned row by row; an empty table gives an empty result.
    """
    vector = F.col("embedding").cast("array<double>")
    sound = (F.col("label").isNotNull() & F.col("embedding").isNotNull()
             & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
             & F.exists(vector, lambda x: x != 0))
    rows = stage(table.select(F.col("vec_id").cast("long").alias("vec_id"),
                              F.when(sound, F.xxhash64("label", F.size(vector))).alias("group"),
                              F.when(sound, vector).alias("vector")).withColumn(
        "key", F.when(F.col("group").isNotNull(), F.xxhash64("group", "vector"))), "vectors")
    points = stage(rows.where("key is not null").groupBy("key").agg(
        F.count("*").alias("weight"), F.min("vec_id").alias("id"), F.first("group").alias("group"),
        F.first("vector").alias("vector")).withColumnRenamed("key", "node"), "points")
    found = leaves(points.select("node", "group", "vector", "weight"), trees, leaf_rows)
    sizes = found.groupBy("place").agg(F.ceil(F.count("*") / TILE_ROWS).alias("parts"))
    tiles = (found.join(sizes, "place")
             .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
             .withColumn("lo", F.least("part", "other")).withColumn("hi", F.greatest("part", "other"))
             .select("place", "lo", "hi", "part", "node", "vector", "weight", "places"))
    linked = stage(tiles.groupBy("place", "lo", "hi").applyInPandas(
        lambda tile: _compare(tile, least_cosine), "node long, links long, to long"), "linked")
    groups = smallest_ids(points.select("node", "id"), linked.select(F.col("node").alias("a"), F.col("to").alias("b")))
    counts = points.select("node", "weight").join(linked.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
    known = stage(groups.join(counts, "node").select(
        "node", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), "component_id"), "known")
    return rows.join(known, F.col("key") == F.col("node"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.when(F.col("key").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"))

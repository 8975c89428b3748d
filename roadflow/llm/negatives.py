"""Hard negatives: rows of another label that score just below an anchor's positives.

Scores are integer inner products of scaled vectors. Rows are stored in windows: runs of one label around the
same reference direction, sorted by their angle to it. A window knows the range of its lengths and of its
angles to all reference directions. By the triangle inequality, an anchor's own angles then bound the cosine
between it and everything in the window, and the lengths turn that into bounds of the score. Only windows
whose bounds meet the scores still wanted are scored; the more an anchor has found, the fewer these are.

Anchors are dealt into bundles and windows into parts, so a task holds one bundle and one part however many
rows share a label.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow.session import stage

SCALE = 256
POSITIVES = 5
NEGATIVES = 5
#: Least score of a negative, in hundredths of the positive's.
LEAST_PERCENT = 80
REFERENCES = 16
WINDOW_ROWS = 512
PART_ROWS = 1 << 15
BUNDLE_ROWS = 1024
#: Scaled vectors as long as this could have scores beyond a long.
LONGEST = 2.0 ** 31
#: Integers below this are exact in double precision, sums included.
EXACT = 2.0 ** 53
PLACED = "size int, label string, home int, angle double, length double, vec_id long, vector array<double>"
WINDOWS = ("size int, label string, n long, ids binary, vectors binary, shortest double, longest double, "
           "nearest binary, farthest binary")
FOUND = "anchor_id long, slot int, id long, score long"


def _scaled(vectors: pa.Array, size: int) -> np.ndarray:
    """Whole-numbered components of vectors of one size, row by row."""
    return np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, size))


def _angles(scaled: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Angle of every row to each reference direction; any will do for a row of length 0."""
    directions = np.random.default_rng(scaled.shape[1]).standard_normal((REFERENCES, scaled.shape[1]))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    return np.arccos(np.clip(scaled @ directions.T / np.maximum(lengths, 1)[:, None], -1, 1))


def _place(batches):
    """Adds each row's length, its nearest reference direction and the angle to that."""
    for batch in batches:
        sizes = batch.column("size").to_numpy()
        home, angle, length = np.zeros(len(sizes), np.int32), np.zeros(len(sizes)), np.zeros(len(sizes))
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            scaled = _scaled(batch.column("vector").take(pa.array(rows)), size)
            length[rows] = np.linalg.norm(scaled, axis=1)
            angles = _angles(scaled, length[rows])
            home[rows], angle[rows] = angles.argmin(axis=1), angles.min(axis=1)
        yield pa.RecordBatch.from_arrays([batch.column("size"), batch.column("label"), pa.array(home), pa.array(angle), pa.array(length),
                                          batch.column("vec_id"), batch.column("vector")],
                                         ["size", "label", "home", "angle", "length", "vec_id", "vector"])


def _cut(batches):
    """One row for each window of the sorted rows."""
    for batch in batches:
        keys = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("size", "label", "home")]
        new = np.flatnonzero(np.any([k[1:] != k[:-1] for k in keys], axis=0)) + 1
        bounds = np.concatenate(([0], new, [batch.num_rows]))
        found = []
        for first, end in zip(bounds, bounds[1:]):
            for start in range(first, end, WINDOW_ROWS):
                rows = batch.slice(start, min(WINDOW_ROWS, end - start))
                lengths = rows.column("length").to_numpy()
                scaled = _scaled(rows.column("vector"), size := rows.column("size")[0].as_py())
                angles = _angles(scaled, lengths)
                found.append((size, rows.column("label")[0].as_py(), len(lengths), rows.column("vec_id").to_numpy().tobytes(),
                              scaled.tobytes(), lengths.min(), lengths.max(), angles.min(axis=0).tobytes(),
                              angles.max(axis=0).tobytes()))
        if found:
            types = [pa.int32(), pa.string(), pa.int64(), pa.binary(), pa.binary(), pa.float64(), pa.float64(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)],
                                             [c.split()[0] for c in WINDOWS.split(", ")])


def _bounds(angles: np.ndarray, lengths: np.ndarray, windows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score that each anchor (row) can have in each window (column), safe against rounding."""
    near, far = (np.stack([np.frombuffer(x) for x in windows[c].to_pylist()]) for c in ("nearest", "farthest"))
    low, high = np.full((len(angles), len(near)), -1.0), np.full((len(angles), len(near)), 1.0)
    for k in range(REFERENCES):
        own = angles[:, k, None]
        np.minimum(high, np.cos(np.maximum(0, np.maximum(near[:, k] - own, own - far[:, k]))), out=high)
        np.maximum(low, np.cos(np.minimum(np.pi, own + far[:, k])), out=low)
    short, long = windows["shortest"].to_numpy(), windows["longest"].to_numpy()
    slack = 1 + 1e-7 * lengths[:, None] * long
    return (lengths[:, None] * low * np.where(low > 0, short, long) - slack,
            lengths[:, None] * high * np.where(high > 0, long, short) + slack)


def _search(bundle: pa.Table, windows: pa.Table, same: bool, most: int) -> pa.Table:
    """The ``most`` best rows of the windows in each slot of every anchor."""
    if not bundle.num_rows or not windows.num_rows:
        return pa.table({"anchor_id": pa.array([], pa.int64()), "slot": pa.array([], pa.int32()),
                         "id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
    scaled = _scaled(bundle["vector"].combine_chunks(), bundle["size"][0].as_py())
    lengths, own = np.linalg.norm(scaled, axis=1), bundle["anchor_id"].to_numpy()
    low, high = (np.stack(bundle[c].to_numpy()) for c in ("low", "high"))
    labels, slots = bundle["label"].to_numpy(), low.shape[1]
    least, greatest = _bounds(_angles(scaled, lengths), lengths, windows)
    groups, ids, scores = np.empty((3, 0), np.int64)
    for k in np.argsort(-greatest.max(axis=0)):
        window = windows.slice(k, 1).to_pylist()[0]
        some = np.flatnonzero((greatest[:, k] >= low.min(axis=1)) & (least[:, k] <= high.max(axis=1))
                              & ((labels == window["label"]) == same))
        if not len(some):
            continue
        there, rows = np.frombuffer(window["ids"], np.int64), np.frombuffer(window["vectors"]).reshape(window["n"], -1)
        if lengths[some].max() * window["longest"] < EXACT:
            found = (scaled[some] @ rows.T).astype(np.int64)
        else:
            found = scaled[some].astype(np.int64) @ rows.T.astype(np.int64)
        wanted = ((found[:, None] >= low[some][:, :, None]) & (found[:, None] <= high[some][:, :, None])
                  & (there != own[some][:, None])[:, None])
        anchor, slot, row = np.nonzero(wanted)
        if not len(row):
            continue
        groups = np.concatenate((groups, some[anchor] * slots + slot))
        ids, scores = np.concatenate((ids, there[row])), np.concatenate((scores, found[anchor, row]))
        order = np.lexsort((ids, -scores, groups))
        groups, ids, scores = groups[order], ids[order], scores[order]
        rank = np.arange(len(groups)) - np.searchsorted(groups, groups)
        last = rank == most - 1
        low.reshape(-1)[groups[last]] = scores[last]
        groups, ids, scores = (x[rank < most] for x in (groups, ids, scores))
    return pa.table({"anchor_id": own[groups // slots], "slot": (groups % slots).astype(np.int32), "id": ids, "score": scores})


def _best(queries: DataFrame, windows: DataFrame, same: bool, most: int) -> DataFrame:
    """``(anchor_id, slot, id, score, rank)``: the best rows with a score from ``low`` to ``high`` in every slot.

    ``queries`` has ``anchor_id, size, label, vector`` and one element of ``low`` and ``high`` for each slot; rows
    of the ``same`` label are searched, or those of all others.
    """
    scope = ["size", "label"] if same else ["size"]
    sizes = stage(queries.groupBy(*scope).agg(F.ceil(F.count("*") / BUNDLE_ROWS).alias("bundles")).join(
        windows.groupBy(*scope).agg(F.ceil(F.sum("n") / PART_ROWS).alias("parts")), scope), "scopes")
    scope_id = F.xxhash64(*scope).alias("scope")

    def dealt(rows, own, other, key):
        count = {"bundle": F.col("bundles"), "part": F.col("parts")}
        return rows.join(sizes, scope).select(
            scope_id, F.pmod(F.xxhash64(key), count[own]).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), count[other] - 1)).alias(other), *rows.columns)

    tile = ["scope", "bundle", "part"]
    found = dealt(queries, "bundle", "part", "anchor_id").groupBy(*tile).cogroup(
        dealt(windows, "part", "bundle", "ids").groupBy(*tile)).applyInArrow(
        lambda bundle, part: _search(bundle, part, same, most), FOUND)
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine(table: DataFrame, anchors: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
         least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Hard negatives for the rows of ``table(vec_id, embedding, label)`` that ``anchors`` selects.

    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``. A score is the inner product
    of two vectors whose components x became ``floor(256 * x)``. An anchor's positives are its best-scoring rows
    of the same label; for each, the negatives are the best rows of other labels whose score is at most the
    positive's and at least ``least_percent`` of it. Ties go to the smaller id.

    Rows without an id or a label take no part, nor do vectors that are NULL, empty, longer than 2**31 when
    scaled, or hold a NULL or non-finite component. Of rows that share an id, the one with the smallest label
    and vector counts. Vectors of different sizes are not compared. Other columns are ignored, and an
    anchor without positives or negatives gives no row.
    """
    vector = F.col("embedding").cast("array<double>")
    sound = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0)
             & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    rows = table.where(sound).groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(F.struct("label", vector.alias("vector"))).alias("row"), F.max(anchors).alias("anchor"))
    rows = stage(rows.select("vec_id", F.size("row.vector").alias("size"), F.col("row.label").cast("string").alias("label"),
                             "row.vector", "anchor"), "vectors")
    placed = rows.select("size", "label", "vec_id", "vector").mapInArrow(_place, PLACED).where(F.col("length") < LONGEST)
    order = ["size", "label", "home", "angle", "vec_id"]
    windows = stage(placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_cut, WINDOWS), "windows")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + F.pow(F.floor(x * SCALE).cast("double"), F.lit(2.0))))
    asked = stage(rows.where(F.col("anchor") & (length < LONGEST)).select(
        F.col("vec_id").alias("anchor_id"), "size", "label", "vector"), "anchors")

    everything = [F.array(F.lit(end).cast("long")).alias(name) for name, end in (("low", -(1 << 63)), ("high", (1 << 63) - 1))]
    near = stage(_best(asked.select("*", *everything), windows, True, positives).select(
        "anchor_id", "rank", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    least = F.ceil(F.col("positive_score").cast("decimal(20,0)") * F.lit(least_percent) / F.lit(100)).cast("long")
    slots = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(
        F.struct("rank", least.alias("low"), F.col("positive_score").alias("high")))).alias("s"))
    # Anchors with fewer positives get slots that nothing fits.
    filled = [F.array(*(F.coalesce(F.get(F.col(f"s.{end}"), k), F.lit(none).cast("long")) for k in range(positives))).alias(end)
              for end, none in (("low", 1), ("high", 0))]
    found = _best(asked.join(slots, "anchor_id").select(*asked.columns, *filled), windows, False, negatives)
    return near.join(found.select("anchor_id", (F.col("slot") + 1).alias("slot"), F.col("rank").alias("place"), "id", "score"),
                     "anchor_id").where(F.col("slot") == F.col("rank")).select(
        "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))

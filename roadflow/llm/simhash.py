"""Near-duplicate documents by SimHash, compared in bit slices.

A fingerprint has 64 bits, each set where more than half of the document's word shingles have it
set in their XXH64 (seed 42). Fingerprints that differ in at most ``radius`` bits agree in all but
``radius`` of ``radius + 2`` equal slices, so they meet in at least one table keyed by two of the
slices. Inside a bucket the bits are stored by plane: one word holds the same bit of 64
fingerprints, distances to all 64 are counted at once by carry-save adders, and a block of 64 is
abandoned as soon as all of them are too far.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.components import local_roots, smallest_ids
from roadflow.llm.text import LOWER, filled, pieces, translated, words
from roadflow.session import stage

SHINGLE_WORDS = 3
RADIUS = 2
TILE = 256
ROWS_AT_ONCE = 1 << 15
PIECE_BYTES = 1 << 20
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def simhash(texts: pa.Array, shingle: int = SHINGLE_WORDS) -> np.ndarray:
    """Fingerprints of the texts; a text of fewer words is one shingle, one without words gives zero."""
    found, bounds = words(translated(texts, LOWER))
    out = np.zeros(len(texts), np.uint64)
    if not len(found):
        return out
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(found)], pa.int32()), found), " ")[0].as_py()
    joined = joined.encode()
    ends = np.cumsum(pc.binary_length(found).to_numpy().astype(np.int64) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    count = np.diff(bounds)
    n = np.where(count, np.maximum(count - shingle + 1, 1), 0)
    first = np.cumsum(n) - n
    at = np.arange(n.sum()) + np.repeat(bounds[:-1] - first, n)
    last = np.minimum(at + shingle, np.repeat(bounds[1:], n)) - 1
    cuts = map(slice, starts[at].tolist(), ends[last].tolist())
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, cuts), repeat(42)), np.uint64, len(at))
    some = np.flatnonzero(n)
    # One bit at a time: all bits unpacked would take many times the text's memory.
    for bit in range(64):
        ones = np.add.reduceat(hashes >> np.uint64(bit) & np.uint64(1), first[some])
        out[some] |= (2 * ones > n[some].astype(np.uint64)).astype(np.uint64) << np.uint64(bit)
    return out


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fingerprint`` (the 64 bits as a signed long) of every row."""
    def run(batches):
        for batch in pieces(batches, limit=PIECE_BYTES):
            found = simhash(filled(batch.column("text")), shingle).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), pa.array(found)],
                                             ["doc_id", "text_hash", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"),
                       F.col("text").cast("string").alias("text")
                       ).mapInArrow(run, "doc_id long, text_hash long, fingerprint long")


def close_pairs(prints: np.ndarray, ends: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Places ``i < j`` of fingerprints within ``radius`` bits, for each ``i`` at least those before ``ends[i]``."""
    n = len(prints)
    bits = np.unpackbits(prints.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    blocks = -(-n // 64)
    by_plane = np.packbits(np.pad(bits, ((0, 64 * blocks - n), (0, 0))).T, axis=1, bitorder="little")
    planes = np.ascontiguousarray(by_plane).view(np.uint64)
    own = np.arange(n) // 64
    spans = (ends - 1) // 64 - own + 1
    row = np.repeat(np.arange(n), spans)
    block = np.arange(len(row)) - np.repeat(np.cumsum(spans) - spans - own, spans)
    # Counters start so that they overflow exactly when a distance passes the radius.
    width = max(1, radius.bit_length())
    unused = (1 << width) - 1 - radius
    counters = [np.full(len(row), ALL if unused >> k & 1 else 0, np.uint64) for k in range(width)]
    far = np.zeros(len(row), np.uint64)
    for plane in range(64):
        carry = planes[plane][block] ^ (np.uint64(0) - bits[row, plane].astype(np.uint64))
        for k, counter in enumerate(counters):
            counters[k], carry = counter ^ carry, counter & carry
        far |= carry
        if plane % 8 == 7:
            live = far != ALL
            row, block, far, counters = row[live], block[live], far[live], [c[live] for c in counters]
    near = np.unpackbits((~far).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    pair, lane = np.nonzero(near)
    i, j = row[pair], 64 * block[pair] + lane
    right = (i < j) & (j < n)
    return i[right], j[right]


def _forest(prints: np.ndarray, ends: np.ndarray, radius: int) -> pa.RecordBatch:
    """Links that connect what the close pairs connect, at most one for each fingerprint."""
    i, j = close_pairs(prints, ends, radius)
    root = local_roots(len(prints), i, j)
    linked = np.flatnonzero(root != np.arange(len(prints)))
    return pa.RecordBatch.from_arrays([pa.array(prints[linked]), pa.array(prints[root[linked]])], ["a", "b"])


def near_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``(a, b)`` that join all distinct ``fingerprint`` values within ``radius`` bits of each other.

    A bucket of n values is dealt into about n / TILE parts, and every two parts meet in a task's
    tile, so a large bucket spreads over many tasks. Each tile returns a spanning forest, not pairs.
    """
    slices, width = radius + 2, 64 // (radius + 2)
    masks = [sum(((1 << (64 - s * width if s == slices - 1 else width)) - 1) << s * width for s in kept)
             for kept in combinations(range(slices), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = prints.select("fingerprint", F.explode(F.array(*(
        F.struct(F.lit(k).alias("k"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key"))
        for k, m in enumerate(signed)))).alias("at")).select("fingerprint", "at.*")
    shared = stage(keyed.groupBy("k", "key").agg(F.count("*").alias("n")).where("n > 1"), "buckets")
    parts = F.ceil(F.col("n") / TILE)
    tiles = (keyed.join(shared, ["k", "key"])
             .withColumn("part", F.pmod(F.xxhash64("fingerprint"), parts))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
             .select("k", "key", F.least("part", "other").alias("lo"), F.greatest("part", "other").alias("hi"),
                     "fingerprint"))
    tile = ["k", "key", "lo", "hi"]

    def run(batches):
        prints, groups = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            prints = np.concatenate((prints, batch.column("fingerprint").to_numpy()))
            groups = np.concatenate((groups, batch.column("tile").to_numpy()))
            if len(prints) >= ROWS_AT_ONCE:
                cut = int(np.searchsorted(groups == groups[-1], True))
                if cut:
                    yield _forest(prints[:cut], _ends(groups[:cut]), radius)
                    prints, groups = prints[cut:], groups[cut:]
        if len(prints):
            yield _forest(prints, _ends(groups), radius)

    return (tiles.select(F.xxhash64(*tile).alias("tile"), "fingerprint").repartition("tile")
            .sortWithinPartitions("tile").mapInArrow(run, "a long, b long"))


def _ends(groups: np.ndarray) -> np.ndarray:
    """For each place of a sorted array the end of its run of equal values."""
    return np.searchsorted(groups, groups, "right")


def _labelled(docs: DataFrame, shingle: int, radius: int) -> DataFrame:
    """The result of ``link_documents`` with ``label``, the smallest fingerprint of each row's group."""
    marked = stage(fingerprints(docs, shingle), "fingerprints")
    each = stage(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
                 .withColumnRenamed("fingerprint", "node"), "distinct")
    final = smallest_ids(each, near_links(each.select(F.col("node").alias("fingerprint")), radius))
    return marked.join(final, F.col("fingerprint") == F.col("node"))


def link_documents(docs: DataFrame, shingle: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``text_hash``, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links reach, itself included; NULL only where no
    row of a component has an id. A NULL text counts as empty; empty texts have fingerprint zero and
    are linked like any other. Repeated rows are returned as often as they occur; other columns are
    ignored; an empty table gives an empty result.
    """
    return _labelled(docs, shingle, radius).select("doc_id", "text_hash", "fingerprint", "component_id")


def keep_one(docs: DataFrame, shingle: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that with the smallest id.

    Of several texts with that id, or of a group without any id, the one with the smallest hash stays.
    An id that stands for texts of several groups stays once in each.
    """
    linked = _labelled(docs, shingle, radius).where("doc_id <=> component_id").groupBy(
        "label", "doc_id", "text_hash").agg(F.count("*").alias("n"))
    first = linked.groupBy("label").agg(F.min(F.struct("text_hash", "doc_id", "n")).alias("first"))
    stays = stage(first.select("first.*"), "staying").select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("n").alias("_n")).hint("merge")
    texts = docs.join(stays, docs["doc_id"].eqNullSafe(stays["_id"]) & (F.xxhash64(docs["text"]) == stays["_hash"]))
    once = texts.where("_n = 1").select(*(docs[c] for c in docs.columns))
    again = texts.where("_n > 1").dropDuplicates(["_id", "_hash"]).select(*(docs[c] for c in docs.columns))
    return once.unionByName(again)

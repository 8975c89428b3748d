"""Strings that repeat across a corpus: stored blocks of documents and counts merged between them.

Documents are stored once in buckets by block, so later steps read a block's documents without another
shuffle. A step sends the hashes of each block to slices of the hash space, where they are counted, and
gets back those of its own hashes that occur twice or more. A block sends a hash at most twice however
often it has it, so a passage that a third of all documents share is a few entries from each block.
"""

from __future__ import annotations

import uuid
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.session import job_folder

BLOCK_BYTES = 8 << 20
BUCKET_BYTES = 32 << 20
SLICE_BYTES = 64 << 20
MOST_BUCKETS = 100_000
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def store_blocks(docs: DataFrame, block_bytes: int | None = None) -> tuple[DataFrame, int]:
    """``docs`` with a ``doc`` number and a ``block``, stored in buckets by block; and the number of slices."""
    size = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[0] or 1
    buckets = min(MOST_BUCKETS, -(-size // BUCKET_BYTES))
    name = f"blocks_{uuid.uuid4().hex}"
    (docs.withColumn("doc", F.monotonically_increasing_id())
     .withColumn("block", F.pmod(F.xxhash64("doc"), F.lit(-(-size // (block_bytes or BLOCK_BYTES)))))
     .repartition(buckets, "block").write.bucketBy(buckets, "block")
     .option("path", f"{job_folder(docs.sparkSession, 'blocks')}/table").saveAsTable(name))
    stored = docs.sparkSession.table(name)
    # Only the catalog's entry goes; the files stay for the plans that read them.
    docs.sparkSession.sql(f"DROP TABLE {name}")
    return stored, -(-size // SLICE_BYTES)


@cache
def _inverse(base: int) -> np.uint64:
    return np.uint64(pow(base, -1, 1 << 64))


def mixed_bits(x: np.ndarray) -> np.ndarray:
    """The numbers with their bits spread, one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _sums(values: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray]:
    """Sums of the values before each place, weighted by powers of ``base``, and the inverse powers."""
    powers = np.full(len(values) + 1, np.uint64(base))
    powers[0] = 1
    np.cumprod(powers, out=powers)
    powers[:-1] *= values
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(powers[:-1])))
    powers[:] = _inverse(base)
    powers[0] = 1
    return total, np.cumprod(powers, out=powers)


def rolling(values: np.ndarray, length: int, base: int = BASES[0]) -> np.ndarray:
    """A hash of every run of ``length`` values; the values are random 64-bit numbers for what they stand for."""
    if len(values) < length:
        return np.empty(0, np.uint64)
    total, inverse = _sums(values, base)
    return mixed_bits((total[length:] - total[:-length]) * inverse[:len(total) - length])


def run_hashes(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, base: int = BASES[0]) -> np.ndarray:
    """A hash of each run of values that begins at one of ``starts`` and has its own size."""
    total, inverse = _sums(values, base)
    return mixed_bits((total[starts + sizes] - total[starts]) * inverse[starts])


def anchors(grams: np.ndarray, width: int) -> np.ndarray:
    """For every run of ``width`` grams the place of the least, so equal runs choose the same gram."""
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    size = 1
    while size < width:
        step = min(size, width - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64)


def window_starts(bounds: np.ndarray, length: int) -> np.ndarray:
    """Places where a window of ``length`` begins and ends in the same text."""
    count = np.maximum(np.diff(bounds) - length + 1, 0)
    return np.arange(count.sum()) + np.repeat(bounds[:-1] - np.cumsum(count) + count, count)


def dealt(block: int, slices: np.ndarray, keys: np.ndarray) -> pa.Table:
    """One row ``(slice, block, keys)`` for each slice, with every key at most twice."""
    order = np.lexsort((keys, slices))
    slices, keys = slices[order], keys[order]
    third = np.zeros(len(keys), bool)
    third[2:] = (keys[2:] == keys[:-2]) & (slices[2:] == slices[:-2])
    slices, keys = slices[~third], keys[~third]
    own, first = np.unique(slices, return_index=True)
    return pa.table({"slice": pa.array(own.astype(np.int64)), "block": pa.array(np.full(len(own), block, np.int64)),
                     "keys": pa.array([k.tobytes() for k in np.split(keys, first[1:])] if len(own) else [], pa.binary())})


SENT = "slice long, block long, keys binary"


def repeated(sent: DataFrame, kind: type) -> DataFrame:
    """The rows of ``sent`` with those keys only that occur twice or more in their slice."""
    def merge(rows: pa.Table) -> pa.Table:
        lists = [np.frombuffer(k, kind) for k in rows["keys"].to_pylist()]
        keys = np.sort(np.concatenate(lists))
        keys = np.unique(keys[1:][keys[1:] == keys[:-1]])
        kept = [np.unique(own[held_in(keys, own)]).tobytes() for own in lists]
        return rows.set_column(2, "keys", pa.array(kept, pa.binary()))

    return sent.groupBy("slice").applyInArrow(merge, SENT).where(F.length("keys") > 0)


def held_in(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which of ``values`` are among the sorted ``keys``."""
    if not len(keys):
        return np.zeros(len(values), bool)
    return keys[np.minimum(np.searchsorted(keys, values), len(keys) - 1)] == values


class Sketch:
    """Count-min rows over the hash space; a block stores and sends only its counters above zero.

    Each of ``rows`` hash functions has ``slices`` times 2**32 counters, so the sketch grows with the
    corpus and stays sparse. A hash is estimated repeated if its counters in all rows reach two.
    """

    def __init__(self, slices: int, rows: int):
        self.slices, self.rows = slices, rows

    def counters(self, hashes: np.ndarray):
        """Slice and counter of each hash, row by row."""
        for row in range(self.rows):
            spread = mixed_bits(hashes + np.uint64(row) * np.uint64(BASES[1]))
            yield (row * self.slices + (spread >> np.uint64(32)) % np.uint64(self.slices)).astype(np.int64), spread.astype(np.uint32)

    def send(self, block: int, hashes: np.ndarray) -> pa.Table:
        parts = list(self.counters(hashes))
        return dealt(block, np.concatenate([s for s, _ in parts]), np.concatenate([c for _, c in parts]))

    def estimated(self, merged: pa.Table, hashes: np.ndarray) -> np.ndarray:
        """Which hashes may be repeated, by the merged counters that came back to their block."""
        keys = np.sort(np.concatenate([np.empty(0, np.uint64), *(
            np.frombuffer(k, np.uint32).astype(np.uint64) | np.uint64(s << 32)
            for s, k in zip(merged["slice"].to_pylist(), merged["keys"].to_pylist()))]))
        held = np.ones(len(hashes), bool)
        for slices, cells in self.counters(hashes):
            held &= held_in(keys, slices.astype(np.uint64) << np.uint64(32) | cells)
        return held

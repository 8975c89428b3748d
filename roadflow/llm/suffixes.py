"""Removal of byte strings that a document with a smaller id also holds, by induced suffix sorting.

Sorting every suffix of a large corpus would write many times its size. As in induced sorting, only a
sample of suffixes is sorted, by Spark's external sort, which spills to disk; the others follow from it.
The sample is chosen by content: every string of ``length`` bytes holds an anchor, a shorter gram that is
the same wherever the string stands. The sorted tuples carry the bytes around the anchor and the common
prefix with the tuple before. The suffix one byte earlier is then placed by that byte and the rank of its
successor, and its common prefix follows from those of the ranks between; this is repeated up to the
earliest string with the anchor. Neighbours with a common prefix of ``length`` hold the same string.

Only anchors that a merged count-min sketch estimates as repeated are sorted. Whole copies of a text are
settled before, and a block of documents sends equal surroundings once, for its smallest id.

A task induces the tuples of an anchor in memory. If there are too many, as at the edge of a footer that
very many documents share, it passes them on as they come: they are split by more of the bytes around the
anchor, one half for strings that reach further back and one for those that reach further ahead, and each
half is sorted and induced again. Halves of a single string are settled by the least id that has it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.blocks import (BASES, SENT, Sketch, anchors, mixed_bits, repeated, rolling, run_hashes,
                                 store_blocks, window_starts)
from roadflow.llm.text import filled, owner, per_text, raw
from roadflow.session import stage

LENGTH = 50
#: Tuples that a task induces together; each takes about 1.3 KB there.
ROWS_AT_ONCE = 1 << 16
#: Text of a block; a task holds some 50 times as much in numbers.
BLOCK_BYTES = 3 << 20
BYTE_VALUES = mixed_bits(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASES[0]))
TUPLE = "anchor long, after binary, before binary, doc_id long, block long, around long"
FOUND = "block long, around long, found long"


class _Bytes:
    """The bytes of a block of documents and the anchors of the strings in them."""

    def __init__(self, docs: pa.Table, length: int):
        self.data, self.bounds = raw(filled(docs["text"].combine_chunks()))
        self.gram, self.length = length // 2, length
        self.hashes = rolling(BYTE_VALUES[self.data], self.gram)
        starts = window_starts(self.bounds, length)
        self.anchors = np.unique(anchors(self.hashes, length - self.gram + 1)[starts]) if len(starts) else starts

    def around(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Owner, bytes before and after that count for each anchor, and a hash of all these bytes.

        Places near a text's ends have fewer bytes around them.
        """
        text = np.searchsorted(self.bounds, places, "right") - 1
        before = np.minimum(places - self.bounds[text], self.length - self.gram)
        after = np.minimum(self.bounds[text + 1] - places, self.length)
        span = before + after
        hashes = run_hashes(BYTE_VALUES[self.data], places - before, span, BASES[1])
        return text, before, after, mixed_bits(hashes + before.astype(np.uint64) * np.uint64(BASES[0])
                                               + span.astype(np.uint64))


def _strings(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Byte strings cut out of ``data``."""
    ends = np.cumsum(sizes)
    flat = data[np.arange(int(sizes.sum())) + np.repeat(starts - ends + sizes, sizes)]
    return pa.Array.from_buffers(pa.binary(), len(starts), [
        None, pa.py_buffer(np.concatenate(([0], ends)).astype(np.int32)), pa.py_buffer(flat)])


def _matrix(strings: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Byte strings as rows of ``width`` numbers, and their lengths."""
    data, bounds = raw(strings)
    sizes = np.diff(bounds)
    out = np.zeros((len(sizes), width), np.uint8)
    row = owner(bounds)
    out[row, np.arange(len(data)) - bounds[row]] = data
    return out, sizes


def induce(anchor: np.ndarray, after: pa.Array, before: pa.Array, doc_id: np.ndarray, length: int) -> np.ndarray:
    """For tuples sorted by anchor and the bytes from it on: which strings a smaller id has too.

    Bit ``k`` stands for the string that begins ``k`` bytes before the anchor. ``before`` lists the bytes
    before the anchor, nearest first.
    """
    n = len(anchor)
    follows, ahead = _matrix(after, length)
    precedes, behind = _matrix(before, length)
    fresh = np.ones(n, bool)
    fresh[1:] = anchor[1:] != anchor[:-1]
    group = np.cumsum(fresh)
    equal = np.zeros((n, length + 1), bool)
    equal[1:, :length] = follows[1:] == follows[:-1]
    common = np.minimum(np.argmin(equal, axis=1), np.minimum(ahead, np.concatenate(([0], ahead[:-1]))))
    common[fresh] = 0
    order, found = np.arange(n), np.zeros(n, np.int64)
    for back in range(length - length // 2 + 1):
        if back:
            there = np.flatnonzero(behind[order] >= back)
            key = group[order[there]] * 256 + precedes[order[there], back - 1]
            place = np.argsort(key, kind="stable")
            there, key = there[place], key[place]
            # The common prefix of two suffixes with the same first byte is one more than the least between their successors.
            ends = np.empty((len(there), 2), np.int64)
            ends[1:, 0], ends[:, 1] = there[:-1] + 1, there + 1
            same = np.zeros(len(there), bool)
            same[1:] = key[1:] == key[:-1]
            ends = ends[same].ravel()
            following = np.zeros(len(there), np.int64)
            if len(ends):
                following[same] = np.minimum.reduceat(np.append(common, 0), ends)[::2] + 1
            order, common = order[there], following
            if not len(order):
                break
        first = np.flatnonzero(common < length)
        least = np.minimum.reduceat(doc_id[order], first)
        least = np.repeat(least, np.diff(np.append(first, len(order))))
        found[order[least < doc_id[order]]] |= 1 << back
    return found


def _groups(batches, column: str, rows: int):
    """``(whole, table)``: rows with the same value, which follow each other, are kept together.

    A value with more than ``rows`` rows comes in parts that are not ``whole``.
    """
    held: list[pa.RecordBatch] = []
    large = None
    for batch in batches:
        if large is not None:
            rest = int(np.searchsorted(batch.column(column).to_numpy(), large, "right"))
            if rest:
                yield False, pa.Table.from_batches([batch.slice(0, rest)])
            batch = batch.slice(rest)
            if not batch.num_rows:
                continue
            large = None
        held.append(batch)
        if sum(b.num_rows for b in held) > rows:
            table = pa.Table.from_batches(held).combine_chunks()
            values = table[column].to_numpy()
            cut = int(np.searchsorted(values, values[-1]))
            if cut:
                yield True, table.slice(0, cut).combine_chunks()
            held, last = [], table.slice(cut).combine_chunks()
            if last.num_rows > rows:
                large = values[-1]
                yield False, last
            else:
                held = last.to_batches()
    if held:
        yield True, pa.Table.from_batches(held).combine_chunks()


def shared_strings(tuples: DataFrame, length: int) -> DataFrame:
    """``(block, around, found)`` for the rows of ``tuples`` that share a string with a smaller id.

    ``found`` has the bits of ``induce``; a row may come several times with some of its bits each.
    """
    rows_at_once = ROWS_AT_ONCE

    def sort(batches):
        for whole, part in _groups(batches, "anchor", rows_at_once):
            found = pa.nulls(part.num_rows, pa.int64())
            if whole:
                found = pa.array(induce(part["anchor"].to_numpy(), part["after"].combine_chunks(),
                                        part["before"].combine_chunks(), part["doc_id"].to_numpy(), length))
                some = pa.array(found.to_numpy() > 0)
                part, found = part.filter(some), found.filter(some)
                empty = pa.nulls(part.num_rows, pa.binary())
                for name in ("after", "before"):
                    part = part.set_column(part.schema.get_field_index(name), name, empty)
            yield from part.append_column("found", found).combine_chunks().to_batches()

    # Strings that begin ``low`` to ``high`` bytes before the anchor are open; those bytes and ``length - high`` after it are shared.
    level = tuples.withColumns({"low": F.lit(0), "high": F.lit(length - length // 2)})
    results = None
    while True:
        done = stage(level.repartition("anchor").sortWithinPartitions("anchor", "after").mapInArrow(
            sort, f"{TUPLE}, low int, high int, found long"), "induced")
        found = done.where("found is not null").select("block", "around", "found")
        results = found if results is None else results.unionByName(found)
        large = done.where("found is null")
        if large.isEmpty():
            return results
        middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
        halves = large.withColumn("half", F.explode(F.array(
            F.struct(F.col("low"), middle.alias("high")), F.struct((middle + 1).alias("low"), F.col("high"))))).withColumns(
            {"low": F.col("half.low"), "high": F.col("half.high")}).where(
            F.greatest("low", length - F.octet_length("after")) <= F.least("high", F.octet_length("before")))
        shared = [F.substring("before", F.lit(1), F.col("low")), F.substring("after", F.lit(1), length - F.col("high"))]
        level = halves.where("low < high").withColumn("anchor", F.xxhash64("anchor", "low", "high", *shared)).drop("half", "found")
        single = stage(halves.where("low = high").select("low", F.concat(*shared).alias("string"), "doc_id", "block", "around"), "strings")
        least = single.groupBy("low", "string").agg(F.min("doc_id").alias("least"))
        results = results.unionByName(single.join(least, ["low", "string"]).where("doc_id > least").select(
            "block", "around", F.expr("shiftleft(1L, low)").alias("found")))


def remove_repeated(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every row of ``docs`` without the bytes that strings known from smaller ids cover.

    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept``, the other bytes.
    These are binary, as a cut may split a character.
    A byte goes if it lies in a string of ``length`` bytes (at most 100) that also begins in a row with a
    smaller ``doc_id``. A NULL text counts as empty; a row without an id neither removes nor loses bytes;
    rows that share an id do not remove from each other; other columns are ignored; an empty table gives
    an empty result.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    key = [F.xxhash64("text").alias("key"), F.octet_length("text").alias("bytes")]
    first = stage(rows.select("doc_id", *key).groupBy("key", "bytes").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("first_id < last_id")
        .drop("last_id"), "copied")
    marked = rows.select("*", *key).join(first, ["key", "bytes"], "left").withColumn(
        "settled", F.col("doc_id").isNull() | F.coalesce(F.col("doc_id") > F.col("first_id"), F.lit(False)))
    gone = F.col("doc_id").isNotNull() & (F.col("bytes") >= length)
    settled = marked.where("settled").select(
        "doc_id", F.col("bytes").cast("long").alias("n_bytes"), F.when(gone, F.col("bytes")).otherwise(0).cast("long").alias(
            "n_removed"), gone.cast("long").alias("n_spans"),
        F.when(gone, F.lit("")).otherwise(F.col("text")).cast("binary").alias("kept"))

    blocks, slices = store_blocks(marked.where("not settled").select("doc_id", "text"), BLOCK_BYTES)
    sketch = Sketch(slices, 1)

    def count(part: pa.Table) -> pa.Table:
        own = _Bytes(part, length)
        return sketch.send(part["block"][0].as_py(), own.hashes[own.anchors])

    def sample(part: pa.Table, merged: pa.Table) -> pa.Table:
        own = _Bytes(part, length)
        places = own.anchors[sketch.estimated(merged, own.hashes[own.anchors])]
        text, before, after, around = own.around(places)
        ids = part["doc_id"].to_numpy()[text]
        order = np.lexsort((ids, around))
        once = order[np.unique(around[order], return_index=True)[1]]
        places, before, after = places[once], before[once], after[once]
        backwards = own.data[::-1]
        return pa.table({
            "anchor": own.hashes[places].view(np.int64), "after": _strings(own.data, places, after),
            "before": _strings(backwards, len(own.data) - places, before), "doc_id": ids[once],
            "block": np.full(len(once), part["block"][0].as_py()), "around": around[once].view(np.int64)})

    def remove(part: pa.Table, merged: pa.Table) -> pa.Table:
        own = _Bytes(part, length)
        ids, steps = part["doc_id"].to_numpy(), np.zeros(len(own.data) + 1, np.int64)
        text, before, after, around = own.around(own.anchors)
        # Equal surroundings within the block were sent for their least id only.
        kinds, kind = np.unique(around, return_inverse=True)
        least = np.full(len(kinds), np.iinfo(np.int64).max)
        np.minimum.at(least, kind, ids[text])
        found = np.zeros(len(kinds), np.int64)
        keys = merged["around"].to_numpy().view(np.uint64)
        np.bitwise_or.at(found, np.searchsorted(kinds, keys), merged["found"].to_numpy())
        found = np.where(ids[text] > least[kind], -1, found[kind])
        some = found != 0
        places, before, after, found = own.anchors[some], before[some], after[some], found[some]
        for back in range(length - own.gram + 1):
            there = (before >= back) & (after + back >= length) & (found >> back & 1 > 0)
            np.add.at(steps, places[there] - back, 1)
            np.add.at(steps, places[there] - back + length, -1)
        gone = np.cumsum(steps[:-1]) > 0
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        inner = own.bounds[:-1][np.diff(own.bounds) > 0]
        begins[inner] = gone[inner]
        left = per_text(~gone, own.bounds)
        kept = _strings(own.data[~gone], np.cumsum(left) - left, left)
        return pa.table({"doc_id": ids, "n_bytes": np.diff(own.bounds), "n_removed": per_text(gone, own.bounds),
                         "n_spans": per_text(begins, own.bounds), "kept": kept})

    by_block = blocks.groupBy("block")
    counted = repeated(by_block.applyInArrow(count, SENT), np.uint32)
    tuples = by_block.cogroup(counted.groupBy("block")).applyInArrow(sample, TUPLE)
    removed = by_block.cogroup(shared_strings(tuples, length).groupBy("block")).applyInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return removed.unionByName(settled)

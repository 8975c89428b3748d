"""Removal of word passages that occur more than once, with a count-min prefilter.

Each window of words is represented by one shorter gram in it, chosen by content, so equal windows share
theirs. Every block of documents sketches the grams that it chose; the merged sketch overestimates how
often a window occurs. Only windows whose estimate is two or more are then grouped exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.blocks import (BASES, SENT, Sketch, anchors, dealt, held_in, repeated, rolling, store_blocks,
                                 window_starts)
from roadflow.llm.text import covered, filled, per_text, words

WINDOW = 35
SKETCH_ROWS = 2


class _Windows:
    """Words of a block of documents and the windows in them."""

    def __init__(self, docs: pa.Table, window: int):
        self.words, self.bounds = words(filled(docs["text"].combine_chunks()))
        coded = self.words.dictionary_encode()
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
        self.values = hashes[coded.indices.to_numpy()]
        self.starts, self.window = window_starts(self.bounds, window), window

    def grams(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all grams, and for each window the place of the gram that stands for it."""
        size = self.window // 2 + 1
        grams = rolling(self.values, size)
        return grams, anchors(grams, self.window - size + 1)[self.starts] if len(self.starts) else self.starts


def remove_repeated(docs: DataFrame, window: int = WINDOW, sketch_rows: int = SKETCH_ROWS) -> DataFrame:
    """Every row of ``docs`` without the words that a repeated window covers.

    ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the other words joined by a space. A window is ``window`` consecutive words of one row whose sequence also begins anywhere
    else, the same row included. A NULL text has no words; NULL and repeated ids are returned row by row;
    other columns are ignored; an empty table gives an empty result.
    """
    blocks, slices = store_blocks(docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                                              F.col("text").cast("string").alias("text")))
    sketch = Sketch(slices, sketch_rows)

    def count(part: pa.Table) -> pa.Table:
        grams, chosen = _Windows(part, window).grams()
        return sketch.send(part["block"][0].as_py(), grams[np.unique(chosen)])

    def group(part: pa.Table, merged: pa.Table) -> pa.Table:
        own = _Windows(part, window)
        grams, chosen = own.grams()
        maybe = own.starts[sketch.estimated(merged, grams[chosen])]
        exact, other = rolling(own.values, window), rolling(own.values, window, BASES[1])
        return dealt(part["block"][0].as_py(), (other[maybe] % np.uint64(slices)).astype(np.int64), exact[maybe])

    def remove(part: pa.Table, merged: pa.Table) -> pa.Table:
        own = _Windows(part, window)
        keys = np.sort(np.concatenate([np.empty(0, np.uint64), *(
            np.frombuffer(k, np.uint64) for k in merged["keys"].to_pylist())]))
        again = own.starts[held_in(keys, rolling(own.values, window)[own.starts])]
        gone = covered(again, window, len(own.values))
        kept = np.concatenate(([0], np.cumsum(~gone)))[own.bounds].astype(np.int32)
        texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(kept), own.words.filter(pa.array(~gone))), " ")
        return pa.table({"doc_id": part["doc_id"], "n_words": np.diff(own.bounds),
                         "n_removed": per_text(gone, own.bounds),
                         "kept": texts})

    by_block = blocks.groupBy("block")
    counted = repeated(by_block.applyInArrow(count, SENT), np.uint32)
    grouped = repeated(by_block.cogroup(counted.groupBy("block")).applyInArrow(group, SENT), np.uint64)
    return by_block.cogroup(grouped.groupBy("block")).applyInArrow(
        remove, "doc_id long, n_words long, n_removed long, kept string")

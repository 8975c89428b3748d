"""Arrow and NumPy helpers for tasks that work on whole texts in bounded pieces."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 4 << 20
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def pieces(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Record batches cut into runs of rows with at most ``limit`` bytes of text.

    A longer text is a run by itself, so a task holds one text or ``limit`` bytes at a time.
    """
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False),
                         dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def filled(column: pa.Array) -> pa.Array:
    """The column as strings, NULL read as the empty text."""
    return pc.fill_null(column.cast(pa.string()), "")


def raw(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, end to end, and the ``len(texts) + 1`` bounds between them."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(texts) + 1, texts.offset * 4).astype(np.int64)
    values = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return values[bounds[0]:bounds[-1]], bounds - bounds[0]


def translated(texts: pa.Array, table: bytes) -> pa.Array:
    """Every byte replaced by its entry of the 256-byte ``table``, which leaves bytes from 128 on alone."""
    data, bounds = raw(texts)
    return pa.StringArray.from_buffers(len(texts), pa.py_buffer(bounds.astype(np.int32)),
                                       pa.py_buffer(data.tobytes().translate(table)))


def words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Runs of characters other than ASCII white space, and the bounds of each text's words among them."""
    lists = pc.ascii_split_whitespace(texts)
    flat = lists.flatten()
    full = pc.binary_length(flat).to_numpy(zero_copy_only=False) > 0
    before = np.concatenate(([0], np.cumsum(full)))
    return flat.filter(pa.array(full)), before[lists.offsets.to_numpy()]


def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive bounds."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return total[bounds[1:]] - total[bounds[:-1]]


def owner(bounds: np.ndarray) -> np.ndarray:
    """For every item the number of the text that it lies in."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def codes(first: np.ndarray, *more: np.ndarray) -> np.ndarray:
    """A small number for each distinct combination of values at the same place; values are below 2**31."""
    out = first.astype(np.int64)
    for column in more:
        span = int(column.max()) + 1 if len(column) else 1
        out = pa.array(out * span + column).dictionary_encode().indices.to_numpy().astype(np.int64)
    return out


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` places lie in a window of ``length`` places that begins at one of ``starts``."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.minimum(starts + length, size), -1)
    return np.cumsum(steps[:-1]) > 0

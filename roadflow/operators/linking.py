"""Local parts of a component search, run on the links of one partition.

Kept free of Spark imports: the module is pickled by value with the task, so executors need nothing of this
package installed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Links that a task joins at once.
CHUNK_ROWS = 1 << 20


def _joined(links):
    """Every node of the links ``(u, v)`` with the smallest node that they join it to."""
    u, v = (np.concatenate([batch.column(c).to_numpy() for batch in links]) for c in "uv")
    nodes, ends = np.unique(np.concatenate((u, v)), return_inverse=True)
    a, b = ends[:len(u)], ends[len(u):]
    root = np.arange(len(nodes))
    while True:
        new, least = root.copy(), np.minimum(root[a], root[b])
        for end in (a, b):
            np.minimum.at(new, root[end], least)
        new = np.minimum(new[new], new[root])
        if (new == root).all():
            return pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[root])], ["u", "v"])
        root = new


def join_links(batches):
    """Replaces links by one from each node to the smallest one near it, chunk by chunk; what they join stays joined."""
    chunk, rows = [], 0
    for batch in batches:
        chunk, rows = [*chunk, batch], rows + batch.num_rows
        if rows >= CHUNK_ROWS:
            yield _joined(chunk)
            chunk, rows = [], 0
    if rows:
        yield _joined(chunk)

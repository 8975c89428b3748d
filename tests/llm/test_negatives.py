import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadflow.llm import negatives

SCHEMA = "vec_id long, embedding array<double>, label int, rank string, low string"


def plain(rows, positives=5, most=5):
    """Every score of every anchor, sorted in full."""
    sound = {}
    for vec_id, vector, label in sorted(((i, v, g) for i, v, g in rows if i is not None and v and g is not None and all(
            x is not None and math.isfinite(x) for x in v)), key=lambda r: (r[0], r[2], r[1])):
        sound.setdefault(vec_id, ([math.floor(256 * x) for x in vector], label))
    for anchor, (vector, label) in sound.items():
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, g) for i, (v, g) in sound.items()
                        if i != anchor and len(v) == len(vector))
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [(i, s) for s, i, g in scored if g != label and 80 * -score <= 100 * -s <= 100 * -score]
            for rank, (i, s) in enumerate(fits[:most], 1):
                yield anchor, positive, rank, i, -score, -s


def mined(spark, rows, **options):
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    return sorted(map(tuple, negatives.mine(table, F.col("vec_id") % 10 == 0, **options).collect()))


@pytest.mark.parametrize("spread", [0.05, 0.6])
def test_equals_full_comparison(spark, monkeypatch, spread):
    monkeypatch.setattr(negatives, "WINDOW_ROWS", 8)
    monkeypatch.setattr(negatives, "PART_ROWS", 60)
    monkeypatch.setattr(negatives, "BUNDLE_ROWS", 7)
    draw = np.random.default_rng(4)
    centres = draw.standard_normal((6, 12))
    vectors = np.round(centres[draw.integers(0, 6, 400)] + spread * draw.standard_normal((400, 12)), 2)
    rows = [(k, v.tolist(), int(draw.integers(0, 3)) if k % 3 else 0) for k, v in enumerate(vectors)]
    rows += [(1000 + k, rows[k % 5][1], k % 3) for k in range(40)]
    rows += [(2000, [0.0] * 12, 1), (2010, None, 1), (2020, [1.0] * 12, None), (2030, [1.0, None] * 6, 1), (None, [1.0] * 12, 1),
             (2040, [math.nan] * 12, 1), (2050, [math.inf] * 12, 0), (2060, [], 0), (2070, [1.0, 2.0], 0), (2071, [1.0, 2.0], 0),
             (2072, [0.9, 2.0], 1), (50, [0.5] * 12, 2), (50, [0.5] * 12, 2), (2080, [3e5] * 12, 1), (2081, [3e5] * 12, 1),
             (2082, [2.9e5] * 12, 2)]
    assert mined(spark, rows) == sorted(plain(rows))


def test_small_tables(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(0, [1.0], 1)]) == []
    assert mined(spark, [(0, [1.0], 1), (1, [1.0], 1), (2, [0.9], 2)]) == [(0, 1, 1, 2, 65536, 58880)]


def test_far_windows_are_not_scored():
    """Anchors reach only the windows whose angles allow the scores they want."""
    near, far = np.eye(8)[:1] * 10, -np.eye(8)[:1] * 10
    assert negatives.REFERENCES > 1
    scaled = np.floor(256 * np.concatenate((near, far)))
    lengths = np.linalg.norm(scaled, axis=1)
    angles = negatives._angles(scaled, lengths)
    import pyarrow as pa
    windows = pa.table({"nearest": [a.tobytes() for a in angles], "farthest": [a.tobytes() for a in angles],
                        "shortest": lengths, "longest": lengths})
    low, high = negatives._bounds(angles, lengths, windows)
    exact = scaled @ scaled.T
    assert (low <= exact).all() and (exact <= high).all() and high[0, 1] < exact[0, 0]

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadflow.llm import components, neighbours
from roadflow.operators import graph


def plain_links(rows):
    """Links and smallest reachable id of every row, by all pairs."""
    def sound(v):
        return v is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)

    near = [[j for j, (b, w, m) in enumerate(rows) if i != j and label is not None and label == m and sound(v) and sound(w)
             and len(v) == len(w) and np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98]
            for i, (a, v, label) in enumerate(rows)]
    out = []
    for i in range(len(rows)):
        seen, todo = {i}, [i]
        while todo:
            todo += (new := set(near[todo.pop()]) - seen)
            seen |= new
        out.append((rows[i][0], len(near[i]), min(rows[j][0] for j in seen)))
    return sorted(out)


@pytest.mark.parametrize("leaf_rows,tile_rows", [(40, 16), (1000, 512)])
def test_links_match_all_pairs(spark, monkeypatch, leaf_rows, tile_rows):
    monkeypatch.setattr(neighbours, "TILE_ROWS", tile_rows)
    draw = np.random.default_rng(4)
    vectors = [c + draw.standard_normal(16) * 0.02 * (1 + k % 3) for c in draw.standard_normal((25, 16)) for k in range(12)]
    vectors += [vectors[0] + draw.standard_normal(16) * 0.004 for _ in range(80)] + [vectors[3]] * 30 + [vectors[3] * 5]
    rows = [(k, [float(np.float32(x)) for x in v], k % 2) for k, v in enumerate(vectors)]
    rows += [(9000, None, 0), (9001, [0.0] * 16, 0), (9002, [float("nan")] * 16, 0), (9003, [None] + [1.0] * 15, 0),
             (9004, rows[0][1], None), (9005, [float("inf")] + [1.0] * 15, 0), (9006, [1.0, 2.0], 0), (9007, [2.0, 4.0], 0),
             (9008, [], 1)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, node string")
    got = sorted(map(tuple, neighbours.link_vectors(table, leaf_rows=leaf_rows).collect()))
    want = plain_links(rows)
    assert sum(g[1] for g in got) >= 0.99 * sum(w[1] for w in want)
    assert all(g[0] == w[0] and g[1] <= w[1] for g, w in zip(got, want))
    assert [g[2] for g in got] == [w[2] for w in want]
    assert neighbours.link_vectors(table.where("false")).collect() == []


def test_long_vectors_are_split(spark):
    draw = np.random.default_rng(5)
    points = spark.createDataFrame([(k, 1, v.tolist()) for k, v in enumerate(draw.standard_normal((1200, 384)))],
                                   "node long, group long, vector array<double>")
    sizes = [r["count"] for r in neighbours.leaves(points, leaf_rows=100).groupBy("place").count().collect()]
    assert max(sizes) <= 100 and sum(n * n for n in sizes) < 1200 ** 2 / 2


def test_a_long_chain_is_one_component(spark, monkeypatch):
    rounds = []
    monkeypatch.setattr(graph, "stage", lambda df, name, plain=graph.stage: rounds.append(name) or plain(df, name))
    nodes = spark.range(1000).select(F.col("id").alias("node"), (F.col("id") + 5).alias("id"))
    links = spark.range(998).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = components.smallest_ids(nodes, links).groupBy("label", "component_id").count().collect()
    assert sorted(map(tuple, found)) == [(0, 5, 999), (999, 1004, 1)]
    assert rounds.count("least") <= 12


def test_many_splits_take_few_passes(spark, monkeypatch):
    passes = []
    monkeypatch.setattr(neighbours, "stage", lambda df, name, plain=neighbours.stage: passes.append(name) or plain(df, name))
    draw = np.random.default_rng(6)
    points = spark.createDataFrame([(k, k % 2, v.tolist()) for k, v in enumerate(draw.standard_normal((6000, 8)))],
                                   "node long, group long, vector array<double>")
    found = neighbours.leaves(points, leaf_rows=200)
    assert found.groupBy("place").count().agg(F.max("count")).first()[0] <= 200
    assert found.select("node").distinct().count() == 6000
    assert len(passes) <= 3

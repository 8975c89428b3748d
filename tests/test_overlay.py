"""Costs between border nodes and routes over them equal plain searches."""

import heapq
import math
import random

import pytest
from pyspark.sql import functions as F

from roadflow.operators import overlay


def search(edges, start, allowed):
    """Least costs from ``start`` over allowed nodes only."""
    cost, heap = {start: 0.0}, [(0.0, start)]
    while heap:
        so_far, node = heapq.heappop(heap)
        for (u, v), value in edges.items():
            if u == node and v in allowed and so_far == cost[node] and so_far + value < cost.get(v, math.inf):
                cost[v] = so_far + value
                heapq.heappush(heap, (cost[v], v))
    return cost


def city(seed, size=9, streets=170):
    """A made-up map of about 7 by 7 cells whose streets lead anywhere near, some one way."""
    pick = random.Random(seed)
    nodes = {k: (50.01 + (k // size) * 0.04, 20.01 + (k % size) * 0.04) for k in range(size * size)}
    near = [(u, v) for u in nodes for v in nodes if u != v and max(abs(u // size - v // size), abs(u % size - v % size)) == 1]
    return nodes, {pair: pick.randint(1, 90) / 4 for pair in pick.sample(near, streets)}


@pytest.mark.parametrize("seed", [1, 2])
def test_costs_and_totals_equal_plain_search(spark, seed):
    nodes, edges = city(seed)
    weighted = spark.createDataFrame([("w", u, v, c) for (u, v), c in edges.items()] + [("w", 0, 80, None)],
                                     "weight string, u long, v long, value double")
    places = spark.createDataFrame([(k, *at) for k, at in nodes.items()], "id long, lat double, lon double")
    built = overlay.build_overlay(weighted, places, per_degree=10)
    cell = {k: (math.floor(lat * 10), math.floor(lon * 10)) for k, (lat, lon) in nodes.items()}
    borders = {x for u, v in edges for x in (u, v) if cell[u] != cell[v]}
    want = {(u, v): c for u in borders for v, c in search(edges, u, {x for x in nodes if cell[x] == cell[u]}).items()
            if v in borders and v != u}
    assert {(r.src, r.node): r.cost for r in built.costs.collect()} == pytest.approx(want)

    pick = random.Random(seed)
    pairs = {(pick.randrange(81), pick.randrange(81)) for _ in range(60)} | {(5, 5), (0, 1), (1, 0)}
    targets = spark.createDataFrame([("w", *p) for p in pairs], "weight string, src long, dest long")
    got = {(r.src, r.dest): r.total for r in overlay.route_totals(built, targets).collect()}
    exact = {(a, b): c for a, b in pairs if (c := search(edges, a, nodes).get(b)) is not None}
    assert got == pytest.approx(exact) and len(exact) > 10

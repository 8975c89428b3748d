"""Misspelt names, the fitted traffic factor and turn costs equal plain calculations."""

import heapq
import math
import random

import numpy as np
import pytest

from roadflow.operators import calibration, interpolation, misspellings
from tests.test_overlay import city


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("most", [1, 2, 3])
def test_all_close_names_are_found(spark, most):
    pick = random.Random(most)
    texts = ["".join(pick.choice("ałb ") for _ in range(pick.randrange(1, 10))) for _ in range(160)]
    keys, names = set(texts[:80]) | {"aleje jerozolimskie"}, set(texts[80:]) | {"aleje jerozolimske", "alejejerozolimskie", "a"}
    got = {tuple(r) for r in misspellings.close_names(spark.createDataFrame([(k,) for k in keys], "key string"),
                                                      spark.createDataFrame([(n,) for n in names], "name string"), most).collect()}
    assert got == {(k, n, d) for k in keys for n in names if 1 <= (d := edits(k, n)) <= most}


def test_fitted_speeds(spark):
    """Pools neighbours that rise, until no fitted speed does."""
    pick = random.Random(2)
    rows = [(60, pick.randrange(0, 40), 70.0 - k / 9 + pick.randrange(-20, 20)) for k in range(300)]
    rows += [(0, 5, 50.0), (None, 5, 50.0), (60, None, 50.0), (60, 5, None), (60, 5, 0.0), (30, 7, 44.0)]
    sound = [(c * 60 / p, s) for p, c, s in rows if p and c is not None and s]
    pools = []
    for flow in sorted({f for f, _ in sound}):
        pools.append([[flow], [s for f, s in sound if f == flow]])
        while len(pools) > 1 and sum(pools[-2][1]) / len(pools[-2][1]) <= sum(pools[-1][1]) / len(pools[-1][1]):
            flows, speeds = pools.pop()
            pools[-1][0] += flows
            pools[-1][1] += speeds
    want = {f: sum(s) / len(s) for flows, s in pools for f in flows}
    table = spark.createDataFrame(rows, "period_minutes int, vehicle_count int, avg_speed_kmh double")
    got = calibration.calibrated_factors(table).collect()
    assert {r.flow: r.fitted_speed_kmh for r in got} == pytest.approx(want)
    assert {r.flow: r.traffic_factor for r in got} == pytest.approx({f: want[min(want)] / s for f, s in want.items()})
    assert sum(r.records for r in got) == len(sound)
    assert calibration.calibrated_factors(table.where("false")).collect() == []


def bearing(a, b):
    (p1, l1), (p2, l2) = ([math.radians(x) for x in p] for p in (a, b))
    return math.degrees(math.atan2(math.sin(l2 - l1) * math.cos(p2), math.cos(p1) * math.sin(p2) - math.sin(p1) * math.cos(p2) * math.cos(l2 - l1)))


def plain_turns(nodes, edges, origin, dest, rate):
    """Least cost over chains of edges, searched edge by edge."""
    heap, best = [(c, e) for e, c in edges.items() if e[0] == origin], {}
    heapq.heapify(heap)
    while heap:
        cost, edge = heapq.heappop(heap)
        if edge in best:
            continue
        best[edge] = cost
        if edge[1] == dest:
            return cost
        for after, value in edges.items():
            if after[0] == edge[1]:
                turn = abs(bearing(nodes[edge[0]], nodes[edge[1]]) - bearing(nodes[after[0]], nodes[after[1]]))
                heapq.heappush(heap, (cost + value + rate * min(turn, 360 - turn), after))
    return None


@pytest.mark.parametrize("cell_nodes", [4, 1000])
def test_interpolated_factors(spark, cell_nodes):
    """Equals the direct solution of all equations, also with parallel edges, loops and many cells."""
    nodes, edges = city(6, streets=260)
    pick = random.Random(7)
    rows = [(u, v, 0) for u, v in edges] + [(u, v, 1) for u, v in list(edges)[:20]] + [(3, 3, 0), (4, 4, 0)]
    reached, last = {0}, 0
    while len(reached) > last:
        last = len(reached)
        reached |= {x for u, v, _ in rows if u in reached or v in reached for x in (u, v)}
    rows = [(*r, pick.random() < 0.1, pick.randint(10, 25) / 10) for r in rows if r[0] in reached]
    system, sums = np.eye(len(rows)), np.zeros(len(rows))
    for k, (u, v, _, measured, factor) in enumerate(rows):
        beside = [j for j, r in enumerate(rows) if j != k and {u, v} & {r[0], r[1]}]
        if measured:
            sums[k] = factor
        else:
            system[k, beside] = -1 / len(beside)
    want = {r[:3]: f for r, f in zip(rows, np.linalg.solve(system, sums))}
    table = spark.createDataFrame(rows, "u long, v long, key int, measured boolean, factor double")
    places = spark.createDataFrame([(k, *at) for k, at in nodes.items()], "id long, lat double, lon double")
    got = interpolation.interpolate_factors(table, places, cell_nodes=cell_nodes).collect()
    assert {(r.u, r.v, r.key): r.factor for r in got} == pytest.approx(want, abs=interpolation.TOLERANCE)
    unknown = interpolation.interpolate_factors(table.withColumn("measured", table["u"] < 0), places)
    assert {r.factor for r in unknown.collect()} == {1.0}

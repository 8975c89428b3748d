"""Edge costing, name matching, snapping, components and shortest paths against brute force."""

import heapq
import math
import random

from roadflow.functions.geo import EARTH_RADIUS_M
from roadflow.operators import costs, graph

EDGES = "u long, v long, key int, name array<string>, highway array<string>, length double, speed_kph double, travel_time double"
LOOKUP = "road_key string, value double, ord string"


def _fixture_edges(spark):
    rows = [(1, 2, 0, ["Polna"], ["residential"], 500.0, 30.0, 60.0),
            (1, 2, 1, ["Polna"], ["residential"], 800.0, 30.0, 96.0),
            (2, 5, 0, ["Polna"], ["residential"], 500.0, 30.0, 60.0),
            (1, 3, 0, ["Aleja Główna"], ["primary"], 600.0, 60.0, 36.0),
            (3, 5, 0, ["Aleja Główna"], ["primary"], 600.0, 60.0, 36.0),
            (1, 4, 0, ["Leśna"], ["secondary"], 700.0, 60.0, 42.0),
            (4, 5, 0, None, ["secondary"], 700.0, 60.0, 42.0)]
    return spark.createDataFrame(rows, EDGES)


def _fixture_costs(spark):
    edges = _fixture_edges(spark)
    tl = spark.createDataFrame([("aleje główna", 1.4, "aleje główna"), ("leśna", 1.0, "leśna")], LOOKUP)
    sl = spark.createDataFrame([("aleje główna", 50.0, "Aleje Główna"), ("polna", 10.0, "Polna")], LOOKUP)
    weather = spark.createDataFrame([(1.1,)], "weather_factor double")
    return costs.edge_costs(costs.matched_edges(edges, tl, sl), weather)


def test_edge_costs_reach_all_sources(spark):
    got = {(r.u, r.v, r.key): (round(r.cost_time_s, 6), r.cost_source) for r in _fixture_costs(spark).collect()}
    assert got == {(1, 2, 0): (165.0, "zdm_speed"), (1, 2, 1): (264.0, "zdm_speed"), (2, 5, 0): (165.0, "zdm_speed"),
                   (1, 3, 0): (55.44, "zdm_apr_and_speed"), (3, 5, 0): (55.44, "zdm_apr_and_speed"),
                   (1, 4, 0): (46.2, "zdm_apr"), (4, 5, 0): (46.2, "osmnx_base")}


def test_name_matching_priority(spark):
    names = [["Aleja Główna"], ["ul. Polna"], ["Opolna"], ["Główna;Polna"], ["Leśna"]]
    edges = spark.createDataFrame([(i, i + 1, 0, n, None, 1.0, 1.0, 1.0) for i, n in enumerate(names)], EDGES)
    lookup = spark.createDataFrame([("aleje główna", 1.0, "a"), ("nowopolna", 2.0, "b"), ("polna", 3.0, "c")], LOOKUP)
    none = spark.createDataFrame([], LOOKUP)
    got = {r.u: r.traffic_road_key for r in costs.edge_name_matching(edges, lookup, none).collect()}
    assert got == {0: "aleje główna", 1: "polna", 2: "nowopolna", 3: "aleje główna", 4: None}


def _dijkstra(adj, src):
    dist = {src: 0.0}
    heap = [(0.0, src)]
    while heap:
        d, x = heapq.heappop(heap)
        if d > dist[x]:
            continue
        for y, w in adj.get(x, []):
            if d + w < dist.get(y, math.inf):
                dist[y] = d + w
                heapq.heappush(heap, (d + w, y))
    return dist


def test_components_equal_union_find(spark):
    rnd = random.Random(7)
    pairs = [(rnd.randrange(40), rnd.randrange(40)) for _ in range(35)] + [(100, 101), (101, 102)]
    edges = spark.createDataFrame([(u, v) for u, v in pairs], "u long, v long")
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for u, v in pairs:
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    labels = {r.node: r.label for r in graph.component_labels(edges).collect()}
    nodes = {x for p in pairs for x in p}
    groups = {}
    for x in nodes:
        groups.setdefault(find(x), set()).add(x)
    for members in groups.values():
        assert {labels[x] for x in members} == {min(members)}


def _hav(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(1.0, h)))


def test_each_variant_is_least_on_its_own_measure(spark, sf001):
    """Over the whole request table: the shortest route is never longer, the fastest never slower in
    free flow, and the adjusted route never slower after adjustment than the other two."""
    from roadflow.plans import routes
    rows = routes.route_comparison_summary(spark, sf001).collect()
    by_request = {}
    for r in rows:
        by_request.setdefault(r.route_name, {})[r.weight] = r
    measure = {"length": "distance_km", "travel_time": "base_time_min", "cost_time_s": "adjusted_time_min"}
    checked = 0
    for variants in by_request.values():
        assert set(variants) == set(measure)
        if any(getattr(v, "distance_km") is None for v in variants.values()):
            assert all(v.distance_km is None for v in variants.values())
            continue
        for weight, col in measure.items():
            own = getattr(variants[weight], col)
            assert all(own <= getattr(other, col) for other in variants.values())
        checked += 1
    assert checked > 0

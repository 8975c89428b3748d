"""The road graph from street-map elements: drivable ways, directed edges, speeds and travel times."""

import math
import threading

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roadflow import session
from roadflow.functions.geo import EARTH_RADIUS_M
from roadflow.operators import graph, linking
from roadflow.session import side_by_side, stage

ELEMENTS = ("response_id long, element_type string, element_id long, lat double, lon double, "
            "nodes array<long>, tags map<string,string>")
# Nodes a thousandth of a degree apart on one meridian; node 9 has no position.
STEP_M = math.radians(0.001) * EARTH_RADIUS_M


def elements(spark, ways):
    nodes = [(1, "node", k, 52 + k / 1000, 21.0, None, None) for k in range(1, 6)]
    return spark.createDataFrame(nodes + [(r, "way", k, None, None, n, t) for r, k, n, t in ways], ELEMENTS)


def test_only_public_car_roads_are_drivable(spark):
    road = {"highway": "residential"}
    tags = [road, {"highway": "footway"}, {"highway": "service"}, {"name": "Polna"}, None, {**road, "access": "private"},
            {**road, "motor_vehicle": "no"}, {**road, "motorcar": "no"}, {**road, "area": "yes"}, {**road, "access": "yes"}]
    rows = elements(spark, [(1, k, [1, 2], t) for k, t in enumerate(tags)] + [(2, 0, [1, 3], road)])
    assert {r.id: r.nodes for r in graph.drivable_ways(rows).collect()} == {0: [1, 3], 9: [1, 2]}


def test_edges_follow_the_direction_of_their_way(spark):
    rows = elements(spark, [
        (1, 10, [1, 2, 3], {"highway": "primary", "name": "Polna"}), (1, 11, [1, 2], {"highway": "primary", "oneway": " YES"}),
        (1, 12, [3, 4], {"highway": "primary", "oneway": "-1"}), (1, 13, [4, 5], {"highway": "primary", "junction": "roundabout"}),
        (1, 14, [5, 9], {"highway": "primary"}), (1, 15, [5], {"highway": "primary"})])
    edges = graph.segment_edges(graph.drivable_ways(rows), graph.node_positions(rows)).collect()
    assert sorted((e.u, e.v, e.key, e.way_id) for e in edges) == [
        (1, 2, 0, 10), (1, 2, 1, 11), (2, 1, 0, 10), (2, 3, 0, 10), (3, 2, 0, 10), (4, 3, 0, 12), (4, 5, 0, 13)]
    assert all(e.length == pytest.approx(STEP_M, rel=1e-6) for e in edges)
    assert {e.way_id: e.name for e in edges} == {10: ["Polna"], 11: None, 12: None, 13: None}


def test_missing_speeds_come_from_the_class_then_from_all_classes(spark):
    rows = [("primary", "50;70"), ("primary", "80"), ("primary", None), ("secondary", "30 mph"), ("track", "none"), (None, None)]
    edges = spark.createDataFrame(
        [(k, k + 1, 0, k, None, [h] if h else None, m, 1000.0) for k, (h, m) in enumerate(rows)],
        "u long, v long, key int, way_id long, name array<string>, highway array<string>, maxspeed string, length double")
    got = {r.u: (r.speed_kph, r.travel_time) for r in graph.edge_speeds(edges).collect()}
    # Class means are 70 and 48.28; their mean is 59.14.
    assert got == {0: (60.0, 60.0), 1: (80.0, 45.0), 2: (70.0, 51.4), 3: (48.3, 74.5), 4: (59.1, 60.9), 5: (59.1, 60.9)}


def test_largest_component_and_its_nodes(spark):
    rows = elements(spark, [(1, 10, [1, 2], {"highway": "primary"}), (1, 11, [3, 4, 5], {"highway": "primary", "oneway": "yes"})])
    edges = graph.largest_component(graph.segment_edges(graph.drivable_ways(rows), graph.node_positions(rows)))
    assert {(e.u, e.v) for e in edges.collect()} == {(3, 4), (4, 5)}
    assert {r.id for r in graph.graph_nodes(edges, graph.node_positions(rows)).collect()} == {3, 4, 5}


def test_links_of_a_range_lead_to_its_smallest_node():
    chain = pa.RecordBatch.from_pydict({"u": [1, 4, 3, 9, 7], "v": [2, 3, 2, 8, 7]})
    joined = pa.Table.from_batches(linking.join_links([chain.slice(0, 2), chain.slice(2)])).to_pydict()
    assert dict(zip(joined["u"], joined["v"])) == {1: 1, 2: 1, 3: 1, 4: 1, 7: 7, 8: 8, 9: 8}


def test_largest_component_of_a_long_road_needs_few_rounds(spark, monkeypatch):
    rows = [(k, k + 1) for k in range(3000)] + [(5000 + k, 5001 + k) for k in range(2000)] + [(9000, 9000)]
    edges, steps = spark.createDataFrame(rows, "u long, v long"), []
    monkeypatch.setattr(graph, "stage", lambda df, name: steps.append(name) or stage(df, name))
    assert {tuple(r) for r in graph.largest_component(edges).collect()} == set(rows[:3000])
    assert steps.count("least") <= 5


def test_independent_jobs_run_at_the_same_time(spark):
    meeting = threading.Barrier(2, timeout=60)

    def job(rows):
        meeting.wait()
        return spark.range(rows).count()

    assert side_by_side(spark, lambda: job(3), lambda: job(4)) == [3, 4]


def test_no_task_gets_more_edges_as_the_map_grows(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 5)
    nodes = spark.range(200).select("id", (F.col("id") / 1000).alias("lat"), F.lit(21.0).alias("lon"))
    ways = spark.createDataFrame([(1, list(range(200)), {"highway": "primary"})], "id long, nodes array<long>, tags map<string, string>")
    edges = graph.segment_edges(ways, nodes)
    tasks = [r["count"] for r in edges.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == 398 and max(tasks) < 60

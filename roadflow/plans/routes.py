"""Graph and routing jobs: from street-map elements to costed edges and compared routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.operators import costs, departures, graph, levels, overlay, routing, turns
from roadflow.operators import traffic as traffic_ops
from roadflow.operators import speeds as speed_ops
from roadflow.operators.nearest import nearest_edges
from roadflow.plans import speeds as speed_plans
from roadflow.plans import traffic as traffic_plans
from roadflow.plans import weather as weather_plans
from roadflow.session import job_folder, side_by_side, stage
from roadflow.sources.files import write_sorted_csv
from roadflow.sources.tables import read_table


def _elements(spark, tables_dir):
    return read_table(spark, tables_dir, "osm_elements")


def drivable_ways(spark: SparkSession, tables_dir: str, centre=None, dist_m=None) -> DataFrame:
    """Public car roads among the deduplicated ways (optionally inside a box)."""
    return graph.drivable_ways(_elements(spark, tables_dir), centre, dist_m)


def segment_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directed edges of consecutive node pairs of the drivable ways."""
    elements = _elements(spark, tables_dir)
    return graph.segment_edges(graph.drivable_ways(elements), stage(graph.node_positions(elements), "node_positions"))


def largest_component(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges of the largest weakly connected part of the road graph."""
    return graph.largest_component(stage(segment_edges(spark, tables_dir), "segment_edges"))


def graph_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes of the routing graph with positions."""
    elements = _elements(spark, tables_dir)
    return graph.graph_nodes(largest_component(spark, tables_dir), graph.node_positions(elements))


def edge_speeds_and_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Free-flow speed and travel time on every routing edge."""
    return graph.edge_speeds(stage(largest_component(spark, tables_dir), "component_edges"))


def road_lookups(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Traffic lookup and speed lookup."""
    def traffic_lookup():
        dedup = stage(traffic_plans.traffic_dedup(spark, tables_dir), "traffic_records")
        return stage(traffic_ops.traffic_lookup(traffic_ops.traffic_by_road(dedup), dedup), "traffic_lookup")

    def speed_lookup():
        return stage(speed_ops.speed_lookup(speed_plans.speed_by_road_frame(spark, tables_dir)), "speed_lookup")

    return tuple(side_by_side(spark, traffic_lookup, speed_lookup))


def edge_name_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched traffic and speed road keys of every routing edge."""
    traffic_lookup, speed_lookup = road_lookups(spark, tables_dir)
    edges = stage(edge_speeds_and_times(spark, tables_dir), "edge_speeds")
    return costs.edge_name_matching(edges, traffic_lookup, speed_lookup)


def cost_factors(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Traffic lookup, speed lookup and weather factor; without a weather table the weather factor is 1."""
    lookups, weather = side_by_side(spark, lambda: road_lookups(spark, tables_dir),
                                    lambda: stage(weather_plans.worst_weather_factor(spark, tables_dir), "weather_factor"))
    return *lookups, weather


def costed_edges(edges: DataFrame, traffic_lookup: DataFrame, speed_lookup: DataFrame, weather: DataFrame) -> DataFrame:
    """Edges with their costs by ``cost_factors``."""
    return costs.edge_costs(costs.matched_edges(edges, traffic_lookup, speed_lookup), weather)


def edge_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic-, speed- and weather-adjusted cost and cost source of every routing edge."""
    edges, factors = side_by_side(spark, lambda: stage(edge_speeds_and_times(spark, tables_dir), "edge_speeds"),
                                  lambda: cost_factors(spark, tables_dir))
    return costed_edges(edges, *factors)


def cost_source_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return edge_costs(spark, tables_dir).groupBy("cost_source").agg(F.count(F.lit(1)).alias("count"))


def cheapest_parallel_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routing.cheapest_parallel_edges(edge_costs(spark, tables_dir))


def stored_graph(spark: SparkSession, tables_dir: str, simplified: bool = False, routed: bool = True) -> dict[str, DataFrame]:
    """Builds the costed graph once, snaps the requests to it if ``routed``, and stores all as Parquet in a fresh job folder.

    Routing rounds then read stored tables instead of recomputing the graph.
    """
    folder = job_folder(spark, "graph")
    elements = _elements(spark, tables_dir)

    def stored(rows, name):
        rows.write.mode("overwrite").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def component():
        positions = stage(graph.node_positions(elements), "node_positions")
        edges = graph.largest_component(stage(graph.segment_edges(graph.drivable_ways(elements), positions), "segments"))
        if simplified:
            from roadflow.operators.simplify import simplify_graph
            edges = simplify_graph(edges)
        return stored(edges, "component"), positions

    def costed():
        rows = stored(costed_edges(graph.edge_speeds(edges), *factors), "costed")
        return rows, stored(routing.cheapest_parallel_edges(rows), "cheapest")

    def placed():
        nodes = stored(graph.graph_nodes(edges, positions), "nodes")
        cells = stored(routing.grid_cells(nodes), "cells")
        snapped = {"snapped": stored(routing.snap_requests(
            read_table(spark, tables_dir, "route_requests"), nodes), "snapped")} if routed else {}
        return {"nodes": nodes, "cells": cells} | snapped

    (edges, positions), factors = side_by_side(spark, component, lambda: cost_factors(spark, tables_dir))
    (costed_rows, cheapest), places = side_by_side(spark, costed, placed)
    return {"folder": folder, "costed": costed_rows, "cheapest": cheapest} | places


def node_snapping(spark: SparkSession, tables_dir: str, cap_m: float | None = None) -> DataFrame:
    """Nearest routing-graph node to each request's origin and destination."""
    elements = _elements(spark, tables_dir)
    nodes = graph.graph_nodes(largest_component(spark, tables_dir), graph.node_positions(elements))
    folder = job_folder(spark, "graph_nodes")
    nodes.write.mode("overwrite").parquet(folder)
    requests = read_table(spark, tables_dir, "route_requests")
    return routing.snap_requests(requests, spark.read.parquet(folder), cap_m=cap_m)


def compare_routes(spark: SparkSession, tables_dir: str, simplified: bool = False) -> dict[str, DataFrame]:
    """Routes every request by length, travel time and adjusted cost; writes both tables as CSV."""
    g = stored_graph(spark, tables_dir, simplified=simplified)
    folder = g["folder"]
    paths = levels.shortest_paths(g["snapped"], g["cheapest"], g["nodes"])
    paths.write.mode("overwrite").parquet(folder + "/paths")
    paths = spark.read.parquet(folder + "/paths")
    hops = stage(routing.route_hops(paths, g["cheapest"], g["costed"]), "route_hops")
    summary = stage(routing.route_summary(paths, hops), "route_summary")
    edges = stage(routing.route_edges(hops), "route_edges")
    write_sorted_csv(summary, folder + "/route_summary", ["route_name", "weight"])
    write_sorted_csv(edges, folder + "/route_edges", ["route_name", "variant", "edge_order"])
    return {"paths": paths, "hops": hops, "summary": summary, "edges": edges, "snapped": g["snapped"], "folder": folder}


def shortest_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-weight path of every request under each routing weight."""
    g = stored_graph(spark, tables_dir)
    return levels.shortest_paths(g["snapped"], g["cheapest"], g["nodes"])


def _border_costs(spark: SparkSession, tables_dir: str, per_degree: int) -> tuple[DataFrame, DataFrame]:
    """Costs between the border nodes of cells, and the totals of all requests over them."""
    g = stored_graph(spark, tables_dir)
    built = overlay.build_overlay(g["cheapest"], g["nodes"], per_degree)
    weights = g["cheapest"].select("weight").distinct()
    asked = stage(g["snapped"].crossJoin(F.broadcast(weights)), "requests")
    pairs = asked.select("weight", F.col("origin_node").alias("src"), F.col("dest_node").alias("dest"))
    totals = overlay.route_totals(built, pairs.where("src is not null and dest is not null").distinct())
    answers = stage(asked.join(totals.withColumnsRenamed({"src": "origin_node", "dest": "dest_node"}),
                               ["weight", "origin_node", "dest_node"], "left").select("route_name", "weight", "total"), "route_totals")
    places = overlay.map_cells(g["nodes"], per_degree).withColumnRenamed("node", "from_node")
    return built.costs.select("weight", F.col("src").alias("from_node"), F.col("node").alias("to_node"), "cost").join(
        places, "from_node").select("weight", "cell_lat", "cell_lon", "from_node", "to_node", "cost"), answers


def cell_border_costs(spark: SparkSession, tables_dir: str, per_degree: int = overlay.CELLS_PER_DEGREE) -> DataFrame:
    """Least costs between the border nodes of every map cell, over ways inside it; all requests are answered from them."""
    return _border_costs(spark, tables_dir, per_degree)[0]


def overlay_route_totals(spark: SparkSession, tables_dir: str, per_degree: int = overlay.CELLS_PER_DEGREE) -> DataFrame:
    """Least cost of every request and weight, from the stored costs between border nodes."""
    return _border_costs(spark, tables_dir, per_degree)[1]


def route_comparison_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shortest, fastest and adjusted route of every request compared on distance, time and factors."""
    return compare_routes(spark, tables_dir)["summary"]


def route_comparison_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hop of every compared route with its attributes, factors and cost."""
    return compare_routes(spark, tables_dir)["edges"]


def route_variant_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each route variant of every request is the least of the three on its own measure."""
    routes = compare_routes(spark, tables_dir)
    return routing.variant_check(routes["paths"], routes["hops"])


def turn_cost_routes(spark: SparkSession, tables_dir: str, seconds_per_degree: float = turns.SECONDS_PER_DEGREE) -> DataFrame:
    """Fastest adjusted route of every request when turns cost time, too."""
    g = stored_graph(spark, tables_dir)
    return turns.turn_cost_routes(g["snapped"], g["cheapest"].where("weight = 'cost_time_s'"), g["nodes"], seconds_per_degree)


def departure_time_routes(spark: SparkSession, tables_dir: str, times=departures.DEPARTURES, date: str | None = None) -> DataFrame:
    """Fastest route of every request for several departure times on a day, by default the latest with weather."""
    g = stored_graph(spark, tables_dir)
    edges = departures.hourly_edges(g["costed"], traffic_plans.road_hour_profile(spark, tables_dir),
                                    weather_plans.known_weather(spark, tables_dir), date)
    return departures.departure_time_routes(g["snapped"], stage(edges, "hourly_edges"), g["cells"], times)


def station_edge_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The road edge nearest to every position of a traffic station or speed survey, whatever its street name."""
    def positions(rows, kind):
        return rows.where(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)).select(
            F.lit(kind).alias("kind"), "station_id", "lat", "lon").distinct()

    points = stage(positions(traffic_plans.traffic_dedup(spark, tables_dir), "traffic").unionByName(
        positions(speed_plans.report_headers(spark, tables_dir), "speed")), "stations")
    spots = points.select("lat", "lon").distinct().select(F.struct("lat", "lon").alias("pid"), "lat", "lon")
    edges = stage(largest_component(spark, tables_dir), "component_edges")
    found = nearest_edges(spots, edges, graph.node_positions(_elements(spark, tables_dir))).select(
        "pid.*", "u", "v", "key", "distance_m")
    return points.join(found, ["lat", "lon"], "left").select(
        "kind", "station_id", "lat", "lon", "u", "v", "key", "distance_m")


def simplified_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routing-graph edges with pass-through nodes contracted into junction-to-junction edges."""
    from roadflow.operators.simplify import simplify_graph
    return simplify_graph(stage(largest_component(spark, tables_dir), "component_edges"))


def osm_to_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw elements through the simplified, costed graph and snapping to the route comparison summary."""
    return compare_routes(spark, tables_dir, simplified=True)["summary"]

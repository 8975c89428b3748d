"""Road graph built from street-map elements: drivable ways, segment edges, components, speeds.

The graph is two DataFrames, never collected: ``nodes(id, lat, lon)`` and
directed ``edges(u, v, key, ...)``, where ``key`` numbers parallel edges.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions.geo import box_around, haversine_m
from roadflow.functions.numbers import round_half_even
from roadflow.operators import linking
from roadflow.operators.dedup import keep_greatest
from roadflow.operators.osm import ONEWAY_TRUE, tag
from roadflow.session import shared_root, spread, stage

cloudpickle.register_pickle_by_value(linking)

# Highway classes that are not public car roads (matched as substrings of the tag).
EXCLUDED_HIGHWAY = ["abandoned", "bridleway", "bus_guideway", "construction", "corridor", "cycleway",
                    "elevator", "escalator", "footway", "no", "path", "pedestrian", "planned", "platform",
                    "proposed", "raceway", "razed", "service", "steps", "track"]
MPH_TO_KMH = 1.609344
# Centre and extent of the reference study area, for callers that want the box.
REFERENCE_CENTRE = (52.21, 21.00)
REFERENCE_DIST_M = 9000.0

EDGE_COLUMNS = ["u", "v", "key", "way_id", "name", "highway", "maxspeed", "length"]


def latest_ways(elements: DataFrame) -> DataFrame:
    """One way element per id: the copy from the greatest response."""
    ways = elements.where(F.col("element_type") == "way").select(
        F.col("element_id").alias("id"), "response_id", "nodes", "tags")
    return keep_greatest(ways, ["id"], order=["response_id"]).select("id", "nodes", "tags")


def node_positions(elements: DataFrame) -> DataFrame:
    """One position per node id: the copy from the smallest response."""
    nodes = elements.where((F.col("element_type") == "node") & F.col("lat").isNotNull()
                           & F.col("lon").isNotNull()).select(
        F.col("element_id").alias("id"), F.col("response_id"), "lat", "lon")
    first = nodes.groupBy("id").agg(F.min_by(F.struct("lat", "lon"), F.struct("response_id", "lat", "lon")).alias("p"))
    return first.select("id", "p.lat", "p.lon")


def drivable_ways(elements: DataFrame, centre: tuple[float, float] | None = None,
                  dist_m: float | None = None) -> DataFrame:
    """Public car roads; with ``centre`` and ``dist_m`` only ways with a node inside that box."""
    ways = latest_ways(elements)
    highway = tag("tags", "highway")
    excluded = "|".join(EXCLUDED_HIGHWAY)

    def not_equal(key, value):
        t = tag("tags", key)
        return t.isNull() | (t != F.lit(value))

    keep = (highway.isNotNull() & ~highway.rlike(excluded) & not_equal("access", "private")
            & not_equal("motor_vehicle", "no") & not_equal("motorcar", "no") & not_equal("area", "yes"))
    out = ways.where(keep)
    if centre is not None and dist_m is not None:
        south, north, west, east = box_around(centre[0], centre[1], dist_m)
        inside = (node_positions(elements)
                  .where(F.col("lat").between(south, north) & F.col("lon").between(west, east))
                  .select(F.col("id").alias("node")))
        hits = (out.select(F.col("id").alias("way"), F.explode("nodes").alias("node"))
                .join(inside, "node", "left_semi").select("way").distinct())
        out = out.join(hits, out["id"] == hits["way"], "left_semi")
    return out.select("id", "nodes", "tags")


def segment_edges(ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """Directed edges for consecutive node pairs of each way, with haversine length.

    Both directions unless the way is one-way (``oneway`` yes/true/1 or a
    roundabout); ``oneway=-1`` gives only the reverse direction. Pairs with a
    node lacking a position give no edge.
    """
    oneway_tag = F.lower(F.trim(tag("tags", "oneway")))
    forward_only = oneway_tag.isin(*ONEWAY_TRUE) | (tag("tags", "junction") == F.lit("roundabout"))
    reverse_only = oneway_tag == F.lit("-1")
    n = F.size("nodes")
    pairs = ways.where(F.col("nodes").isNotNull() & (n >= 2)).select(
        F.col("id").alias("way_id"),
        F.array(tag("tags", "name")).alias("name_arr"), F.array(tag("tags", "highway")).alias("hw_arr"),
        tag("tags", "maxspeed").alias("maxspeed"),
        F.when(reverse_only, F.lit("reverse")).when(forward_only, F.lit("forward")).otherwise(F.lit("both")).alias("dir"),
        F.posexplode(F.arrays_zip(F.slice("nodes", 1, n - 1).alias("a"), F.slice("nodes", 2, n - 1).alias("b"))).alias("pos", "pair"),
    ).select("way_id", "name_arr", "hw_arr", "maxspeed", "dir", "pos", F.col("pair.a").alias("a"), F.col("pair.b").alias("b"))
    pa = nodes.select(F.col("id").alias("a"), F.col("lat").alias("lat_a"), F.col("lon").alias("lon_a"))
    pb = nodes.select(F.col("id").alias("b"), F.col("lat").alias("lat_b"), F.col("lon").alias("lon_b"))
    size = nodes.count()
    located = spread(spread(pairs, ["a"], size).join(pa, "a"), ["b"], size).join(pb, "b").withColumn(
        "length", haversine_m(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b")))
    directed = located.select(
        "*", F.explode(F.when(F.col("dir") == "forward", F.array(F.lit(False)))
                       .when(F.col("dir") == "reverse", F.array(F.lit(True)))
                       .otherwise(F.array(F.lit(False), F.lit(True)))).alias("reversed"))
    edges = directed.select(
        F.when(F.col("reversed"), F.col("b")).otherwise(F.col("a")).alias("u"),
        F.when(F.col("reversed"), F.col("a")).otherwise(F.col("b")).alias("v"),
        "way_id", "pos", "reversed",
        F.when(F.get("name_arr", 0).isNotNull(), F.col("name_arr")).alias("name"),
        F.when(F.get("hw_arr", 0).isNotNull(), F.col("hw_arr")).alias("highway"),
        "maxspeed", "length")
    w = Window.partitionBy("u", "v").orderBy("way_id", "pos", "reversed")
    return spread(edges, ["u", "v"], size).withColumn("key", (F.row_number().over(w) - 1).cast("int")).select(*EDGE_COLUMNS)


def _checkpoint(df: DataFrame) -> DataFrame:
    """Cuts lineage with a reliable checkpoint in the shared folder."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def component_labels(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """``(node, label)``: the smallest node id of each weakly connected component.

    Links ``(a, b)`` lead from a node to a smaller one. Each round first moves their ends ``b`` to the
    smallest neighbour of ``b``, then ties all smaller neighbours of ``a`` to the smallest of them, until
    every node has one link and that leads to a root. Roots have no smaller neighbour, so the root of a
    giant component, to which most links lead, has no partner in the join. The stored side of the
    join lets adaptive execution split that key.
    """
    links = stage(edges.where(F.col("u") != F.col("v")).select(
        F.greatest("u", "v").alias("a"), F.least("u", "v").alias("b")).distinct(), "links")
    for _ in range(max_rounds):
        least = stage(links.groupBy("a").agg(F.min("b").alias("m"), F.count(F.lit(1)).alias("n")), "least")
        up = least.select(F.col("a").alias("b"), "m")
        if least.where("n > 1").isEmpty() and links.select("b").distinct().join(up, "b", "left_semi").isEmpty():
            break
        moved = links.join(up, "b", "left").select("a", F.coalesce("m", "b").alias("b")).distinct()
        smallest = F.min("b").over(Window.partitionBy("a"))
        links = stage(moved.withColumn("m", smallest).select(
            F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b")).distinct(), "links")
    else:
        raise RuntimeError("connected components did not converge")
    everyone = edges.select(F.col("u").alias("node")).unionByName(edges.select(F.col("v").alias("node"))).distinct()
    return everyone.join(links.select(F.col("a").alias("node"), F.col("b").alias("label")), "node", "left").select(
        "node", F.coalesce("label", "node").alias("label"))


def largest_component(edges: DataFrame) -> DataFrame:
    """Edges whose ends lie in the component with the most nodes (ties: smallest node id).

    Nodes with close ids mostly lie close together, so links are first joined within ranges of ids: the search over
    the whole graph then takes few rounds.
    """
    near = stage(edges.select("u", "v").repartitionByRange("u").mapInArrow(linking.join_links, "u long, v long"), "near_links")
    labels = _checkpoint(component_labels(near))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    best = sizes.orderBy(F.col("n").desc(), F.col("label").asc()).limit(1).select("label")
    keep = labels.join(F.broadcast(best), "label", "left_semi").select(F.col("node").alias("u"))
    return edges.join(keep, "u", "left_semi").select(*edges.columns)


def graph_nodes(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Distinct edge endpoints with their positions."""
    ids = edges.select(F.col("u").alias("id")).unionByName(edges.select(F.col("v").alias("id"))).distinct()
    return ids.join(nodes, "id").select("id", "lat", "lon")


def known_speed(maxspeed):
    """Mean of the numbers in a ``;``-separated limit, mph converted; NULL without any."""
    parts = F.split(maxspeed, ";")
    speeds = F.transform(parts, lambda p: F.regexp_replace(
        F.regexp_extract(p, r"([0-9]+(?:[.,][0-9]+)?)", 1), ",", ".").try_cast("double")
        * F.when(F.lower(p).contains("mph"), F.lit(MPH_TO_KMH)).otherwise(F.lit(1.0)))
    found = F.filter(speeds, lambda s: s.isNotNull())
    total = F.aggregate(found, F.lit(0.0), lambda acc, s: acc + s)
    return F.when(F.size(found) > 0, total / F.size(found))


def edge_speeds(edges: DataFrame) -> DataFrame:
    """``speed_kph`` (known limit, else class mean, else mean of class means; 1 place) and ``travel_time``."""
    with_known = edges.withColumn("_known", known_speed(F.col("maxspeed"))).withColumn(
        "_class", F.get(F.col("highway"), 0))
    class_means = with_known.where(F.col("_known").isNotNull()).groupBy("_class").agg(
        F.avg("_known").alias("_class_mean"))
    overall = class_means.agg(F.avg("_class_mean").alias("_overall"))
    joined = (with_known.join(class_means, with_known["_class"].eqNullSafe(class_means["_class"]), "left")
              .drop(class_means["_class"]).crossJoin(F.broadcast(overall)))
    speed = round_half_even(F.coalesce("_known", "_class_mean", "_overall"), 1)
    out = joined.withColumn("speed_kph", speed).withColumn(
        "travel_time", round_half_even(F.try_divide(F.col("length"), F.col("speed_kph") / F.lit(3.6)), 1))
    return out.select("u", "v", "key", "name", "highway", "length", "speed_kph", "travel_time")

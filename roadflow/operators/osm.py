"""Street-map elements: nodes, typed way attributes, deduplication and extracts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions.text import strip_spaces
from roadflow.operators.dedup import keep_greatest
from roadflow.schemas import OSM_RESPONSE
from roadflow.sources.messages import decode_messages

# Estimated free-flow speed (km/h) by highway class when maxspeed has no number.
DEFAULT_SPEED_KMH = [("motorway", 100.0), ("trunk", 80.0), ("primary", 60.0), ("secondary", 50.0),
                     ("tertiary", 40.0)]
OTHER_SPEED_KMH = 30.0
DEFAULT_LANES = 1
ONEWAY_TRUE = ["yes", "true", "1"]
# Road classes the raw street loader requests.
MAIN_ROAD_CLASSES = ("primary", "secondary", "tertiary")

WAY_TAGS = [("highway", "highway"), ("name", "name"), ("maxspeed_raw", "maxspeed"),
            ("lanes_raw", "lanes"), ("oneway_raw", "oneway"), ("bridge", "bridge"), ("tunnel", "tunnel")]

WAY_COLUMNS = ["id", "highway", "name", "nodes", "node_count", "maxspeed_raw", "estimated_speed_kmh",
               "lanes_raw", "lanes", "oneway_raw", "oneway", "bridge", "tunnel", "has_name",
               "has_maxspeed", "has_lanes", "processed_at"]


def tag(tags_col: str, key: str):
    return F.try_element_at(F.col(tags_col), F.lit(key))


def first_digit_run(text):
    return F.regexp_extract(text, r"(\d+)", 1)


def osm_nodes(elements: DataFrame) -> DataFrame:
    """Node positions, one row per node element (copies kept)."""
    return elements.where(F.col("element_type") == "node").select(
        F.col("element_id").alias("id"), "lat", "lon")


def estimated_speed(maxspeed, highway):
    number = first_digit_run(maxspeed).try_cast("double")
    expr = F.when(number.isNotNull(), number)
    for cls, speed in DEFAULT_SPEED_KMH:
        expr = expr.when(highway == F.lit(cls), F.lit(speed))
    return expr.otherwise(F.lit(OTHER_SPEED_KMH))


def way_attributes(elements: DataFrame, keep_response: bool = False) -> DataFrame:
    """Typed road attributes of every way element (copies kept)."""
    ways = elements.where(F.col("element_type") == "way")
    lifted = ways.select(
        F.col("element_id").alias("id"), "response_id", "nodes",
        *[tag("tags", key).alias(name) for name, key in WAY_TAGS])
    lanes_number = first_digit_run(F.col("lanes_raw")).try_cast("int")
    out = lifted.select(
        "id", "response_id", "highway", "name", "nodes",
        F.when(F.col("nodes").isNotNull(), F.size("nodes")).cast("int").alias("node_count"),
        "maxspeed_raw",
        estimated_speed(F.col("maxspeed_raw"), F.col("highway")).alias("estimated_speed_kmh"),
        "lanes_raw",
        F.coalesce(lanes_number, F.lit(DEFAULT_LANES)).alias("lanes"),
        "oneway_raw",
        F.coalesce(F.lower(F.trim(F.col("oneway_raw"))).isin(*ONEWAY_TRUE), F.lit(False)).alias("oneway"),
        "bridge", "tunnel",
        (F.col("name").isNotNull() & (F.length(F.trim(F.col("name"))) > 0)).alias("has_name"),
        F.col("maxspeed_raw").isNotNull().alias("has_maxspeed"),
        F.col("lanes_raw").isNotNull().alias("has_lanes"),
        F.current_timestamp().alias("processed_at"),
    )
    return out if keep_response else out.drop("response_id")


def dedup_ways(attributes: DataFrame, keep_response: bool = False) -> DataFrame:
    """One row per way id: the copy from the newest response, ties by the other columns."""
    out = keep_greatest(attributes, ["id"], order=["response_id"], exclude_from_ties=["processed_at"])
    return out.select(*WAY_COLUMNS, *(["response_id"] if keep_response else []))


def ways_with_text_flags(ways: DataFrame) -> DataFrame:
    """Presence flags recomputed as non-NULL and non-blank text, as the network profile counts them."""
    def present(c):
        return F.col(c).isNotNull() & (strip_spaces(F.col(c)) != F.lit(""))
    return (ways.withColumn("has_name", present("name"))
            .withColumn("has_maxspeed", present("maxspeed_raw"))
            .withColumn("has_lanes", present("lanes_raw")))


def main_road_extract(elements: DataFrame, classes: Sequence[str] = MAIN_ROAD_CLASSES) -> DataFrame:
    """Ways of the given classes plus every node they reference, copies kept."""
    columns = elements.columns
    ways = elements.where((F.col("element_type") == "way") & tag("tags", "highway").isin(*classes))
    used = ways.select(F.explode("nodes").alias("element_id")).distinct()
    nodes = elements.where(F.col("element_type") == "node").join(used, "element_id", "left_semi")
    return ways.select(*columns).unionByName(nodes.select(*columns))


def response_elements(messages: DataFrame) -> DataFrame:
    """One row per element of raw responses: ``msg_key`` is the response id, ``msg_value`` its JSON object.

    Repeated elements stay. A value that is no JSON object, or has no ``elements``, gives no rows.
    """
    parsed = decode_messages(messages, OSM_RESPONSE)
    return parsed.select(F.col("msg_key").try_cast("long").alias("response_id"), F.explode("_data.elements").alias("e")).select(
        "response_id", F.col("e.type").alias("element_type"), F.col("e.id").alias("element_id"), "e.lat", "e.lon",
        "e.nodes", "e.tags")


def response_element_counts(elements: DataFrame) -> DataFrame:
    """Elements, nodes and ways per response."""
    return elements.groupBy("response_id").agg(
        F.count(F.lit(1)).alias("elements"),
        F.count_if(F.col("element_type") == "node").alias("nodes"),
        F.count_if(F.col("element_type") == "way").alias("ways"))

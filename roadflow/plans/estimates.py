"""Jobs that estimate what was not measured, or not under the right name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.functions.text import road_key, split_names
from roadflow.operators import calibration, interpolation, misspellings
from roadflow.plans import routes, traffic
from roadflow.session import show_package, stage


def calibrated_traffic_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic factor by flow, fitted to the measured speeds of all roads."""
    return calibration.calibrated_factors(traffic.traffic_dedup(spark, tables_dir))


def misspelt_road_names(spark: SparkSession, tables_dir: str, most: int = 2) -> DataFrame:
    """Measured roads whose name is 1 to ``most`` edits away from a street's, and whether a street has their name too."""
    edges = routes.largest_component(spark, tables_dir)
    names = stage(edges.select(F.explode(split_names(F.col("name"))).alias("raw")).select(
        road_key(F.col("raw"), "route").alias("name")).where("name <> ''").distinct(), "street_names")
    measured = [lookup.select(road_key(F.col("road_key"), "route").alias("key")) for lookup in routes.road_lookups(spark, tables_dir)]
    keys = measured[0].unionByName(measured[1]).where("key <> ''").distinct()
    streets = names.select(F.col("name").alias("key"), F.lit(True).alias("has_street"))
    return misspellings.close_names(keys, names, most).join(streets, "key", "left").select(
        F.col("key").alias("road_key"), F.col("name").alias("street_name"), "distance",
        F.coalesce("has_street", F.lit(False)).alias("has_street"))


def interpolated_edge_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic factor and cost of every edge, estimated from the edges around it where none was measured."""
    show_package(spark)
    g = routes.stored_graph(spark, tables_dir, routed=False)
    measured = F.col("traffic_road_key").isNotNull() | F.col("speed_road_key").isNotNull()
    known = g["costed"].select("u", "v", "key", measured.alias("measured"), F.col("traffic_speed_factor").alias("factor"))
    times = g["costed"].select("u", "v", "key", "travel_time", "weather_factor")
    return interpolation.interpolate_factors(known, g["nodes"]).join(times, ["u", "v", "key"]).select(
        "u", "v", "key", "measured", "factor", (F.col("travel_time") * F.col("weather_factor") * F.col("factor")).alias("cost_time_s"))

"""Street-map jobs: nodes, way attributes, deduplication, extracts and the network profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.operators import osm as ops
from roadflow.operators import profile
from roadflow.session import job_folder
from roadflow.sources.files import write_csv
from roadflow.sources.messages import encode_messages
from roadflow.sources.tables import read_table


def _elements(spark, tables_dir):
    return read_table(spark, tables_dir, "osm_elements")


def osm_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.osm_nodes(_elements(spark, tables_dir))


def way_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.way_attributes(_elements(spark, tables_dir))


def ways_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.dedup_ways(ops.way_attributes(_elements(spark, tables_dir), keep_response=True))


def main_road_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.main_road_extract(_elements(spark, tables_dir))


def response_element_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.response_element_counts(_elements(spark, tables_dir))


def highway_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.highway_class_counts(ways_dedup(spark, tables_dir))


def completeness_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.completeness_patterns(ways_dedup(spark, tables_dir))


def _profile_ways(spark, tables_dir):
    return ops.ways_with_text_flags(ways_dedup(spark, tables_dir))


def network_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.network_overview(way_attributes(spark, tables_dir), _profile_ways(spark, tables_dir))


def highway_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.highway_distribution(_profile_ways(spark, tables_dir))


def attribute_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.attribute_completeness(_profile_ways(spark, tables_dir))


def speed_by_highway(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.speed_by_highway(_profile_ways(spark, tables_dir))


def lanes_by_highway(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.lanes_by_highway(_profile_ways(spark, tables_dir))


def oneway_by_highway(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.oneway_by_highway(_profile_ways(spark, tables_dir))


def missing_attribute_examples(spark: SparkSession, tables_dir: str, n: int = 30) -> DataFrame:
    return profile.missing_attribute_examples(_profile_ways(spark, tables_dir), n)


PROFILE_TABLES = [
    ("highway_distribution", profile.highway_distribution),
    ("attribute_completeness", profile.attribute_completeness),
    ("speed_by_highway", profile.speed_by_highway),
    ("lanes_by_highway", profile.lanes_by_highway),
    ("oneway_by_highway", profile.oneway_by_highway),
    ("missing_attribute_examples", profile.missing_attribute_examples),
]


def write_network_profile(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> str:
    """Writes the overview and the six class and completeness tables as CSV files.

    The deduplicated ways are written once as Parquet first, so every table reads
    the same stored ways instead of recomputing the deduplication seven times.
    """
    out_dir = out_dir or job_folder(spark, "network_profile")
    ways_path = out_dir + "/_ways"
    _profile_ways(spark, tables_dir).write.mode("overwrite").parquet(ways_path)
    ways = spark.read.parquet(ways_path)
    overview = profile.network_overview(way_attributes(spark, tables_dir), ways)
    write_csv(overview, out_dir + "/dataset_overview", single_partition=True)
    for name, build in PROFILE_TABLES:
        table = build(ways)
        if name == "attribute_completeness":
            write_csv(table, f"{out_dir}/{name}", single_partition=True)
        elif name == "missing_attribute_examples":
            write_csv(table, f"{out_dir}/{name}", order_by=["id"])
        else:
            count_col = "total" if "total" in table.columns else "count"
            write_csv(table, f"{out_dir}/{name}", order_by=[F.col(count_col).desc(), F.col("highway")])
    return out_dir


def network_profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the seven profile tables and returns the eleven overview metrics."""
    out_dir = write_network_profile(spark, tables_dir)
    return profile.network_overview(way_attributes(spark, tables_dir), spark.read.parquet(out_dir + "/_ways"))


def ways_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each deduplicated way as a message keyed by its id, NULL fields omitted."""
    ways = ways_dedup(spark, tables_dir)
    value_cols = [c for c in ways.columns if c != "processed_at"]
    return encode_messages(ways, F.col("id").cast("string"), value_cols).select("msg_key", "msg_value")

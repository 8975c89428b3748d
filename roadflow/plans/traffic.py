"""Traffic jobs: records, deduplication, congestion, street rollup and lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import traffic as ops
from roadflow.plans import weather
from roadflow.schemas import TRAFFIC_BY_ROAD
from roadflow.session import job_folder
from roadflow.sources.files import read_csv, write_csv
from roadflow.sources.tables import read_table


def traffic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every traffic message as a typed record with factor and congestion level."""
    return ops.parse_traffic(read_table(spark, tables_dir, "traffic_messages"))


def traffic_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per station, time, road and direction, newest ingestion first."""
    return ops.dedup_traffic(traffic_records(spark, tables_dir))


def congestion_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated records per congestion level."""
    return ops.value_counts(traffic_dedup(spark, tables_dir), "congestion_level")


def traffic_by_road_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.traffic_by_road(traffic_dedup(spark, tables_dir))


def write_traffic_rollup(spark: SparkSession, tables_dir: str, path: str | None = None) -> str:
    """Writes the street rollup as one CSV ordered by road name; returns its path."""
    path = path or job_folder(spark, "traffic_by_road") + "/csv"
    return write_csv(traffic_by_road_frame(spark, tables_dir), path, order_by=["road_name", "road_key"])


def traffic_road_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Street rollup of the deduplicated records, written as CSV and read back typed."""
    return read_csv(spark, write_traffic_rollup(spark, tables_dir), TRAFFIC_BY_ROAD)


def rollup_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rollup CSV read back with the rollup's schema, as the road lookup reads it."""
    return read_csv(spark, write_traffic_rollup(spark, tables_dir), TRAFFIC_BY_ROAD)


def most_congested_roads(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k roads with the worst traffic factor."""
    return ops.most_congested(traffic_by_road_frame(spark, tables_dir), k)


def traffic_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic factor per route-profile road key for edge costing."""
    dedup = traffic_dedup(spark, tables_dir)
    return ops.traffic_lookup(ops.traffic_by_road(dedup), dedup)


def road_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each road is busy: flow, speed and traffic factor per hour of day."""
    return ops.road_hours(traffic_dedup(spark, tables_dir))


def traffic_by_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speed and flow under each weather factor, to calibrate the factor."""
    return ops.by_weather(traffic_dedup(spark, tables_dir), weather.weather_dedup(spark, tables_dir))

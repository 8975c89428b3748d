"""Stream ingest jobs run over the message tables, resumable from their checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.session import job_folder, show_package
from roadflow.sources.tables import table_path
from roadflow.streaming import ingest, live


def _layout(spark: SparkSession, name: str) -> dict[str, str]:
    root = job_folder(spark, name)
    return {"table": root + "/table", "checkpoint": root + "/checkpoint", "counts": root + "/counts",
            "messages": root + "/messages"}


def _run(spark, tables_dir, source_table, job, name, publish=False):
    paths = _layout(spark, name)
    ingest.run_stream(spark, table_path(tables_dir, source_table), job, paths["table"], paths["checkpoint"],
                      paths["counts"], paths["messages"] if publish else None)
    return paths


def traffic_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams traffic messages into the traffic table; returns the stored, deduplicated records."""
    paths = _run(spark, tables_dir, "traffic_messages", ingest.traffic_job(), "traffic_stream")
    return ingest.stored_traffic(spark, paths["table"])


def traffic_batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and congestion-level counts per micro-batch of the traffic stream."""
    paths = _run(spark, tables_dir, "traffic_messages", ingest.traffic_job(), "traffic_stream")
    return ingest.read_batches(spark, paths["counts"] + "/congestion_levels").select(
        "batch_id", "rows", "congestion_level", "count")


def weather_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = _run(spark, tables_dir, "weather_messages", ingest.weather_job(), "weather_stream")
    return ingest.stored_weather(spark, paths["table"])


def weather_batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours and weather-factor counts per micro-batch of the weather stream."""
    paths = _run(spark, tables_dir, "weather_messages", ingest.weather_job(), "weather_stream")
    return ingest.read_batches(spark, paths["counts"] + "/weather_factors").select(
        "batch_id", "hours", "weather_factor", "count")


def ways_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams street-map elements into the ways table and republishes each way as a message."""
    paths = _run(spark, tables_dir, "osm_elements", ingest.ways_job(), "ways_stream", publish=True)
    return ingest.stored_ways(spark, paths["table"]).drop("response_id")


def live_road_state(spark: SparkSession, tables_dir: str, lifetime_hours: float = live.LIFETIME_HOURS) -> DataFrame:
    """The latest traffic factor of every road that has reported within the lifetime, after all messages."""
    show_package(spark)
    checkpoint = job_folder(spark, "live_roads") + "/checkpoint"
    live.run_live_state(spark, table_path(tables_dir, "traffic_messages"), checkpoint, lifetime_hours)
    return live.live_state(spark, checkpoint, lifetime_hours)


def batchwise_road_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rollup per road, merged from a small summary of every micro-batch."""
    paths = _run(spark, tables_dir, "traffic_messages", ingest.rollup_job(), "road_rollup")
    return ingest.merged_rollup(spark, paths["table"])

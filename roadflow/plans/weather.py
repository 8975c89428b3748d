"""Weather jobs: hourly rows, deduplication, factor distribution and the worst hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import traffic as traffic_ops
from roadflow.operators import weather as ops
from roadflow.sources.tables import read_optional_parquet, read_table, table_path

MESSAGES = "msg_offset long, msg_key string, msg_value string, msg_timestamp timestamp"


def weather_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast payloads exploded into hourly rows with a weather factor."""
    return ops.weather_hours(read_table(spark, tables_dir, "weather_messages"))


def weather_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One hour per place, newest forecast first."""
    return ops.dedup_weather(weather_hours(spark, tables_dir))


def weather_factor_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic_ops.value_counts(weather_dedup(spark, tables_dir), "weather_factor")


def known_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deduplicated hours, or none without a weather table."""
    messages = read_optional_parquet(spark, table_path(tables_dir, "weather_messages"), MESSAGES)
    return ops.dedup_weather(ops.weather_hours(messages))


def worst_weather_factor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single weather factor applied to every road edge; 1 without a weather table."""
    return ops.worst_weather(known_weather(spark, tables_dir))


def forecast_hour_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.forecast_hour_ranges(read_table(spark, tables_dir, "weather_messages"))

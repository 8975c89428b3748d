"""Hourly weather from forecast payloads: explode, factor, dedup and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions.factors import weather_factor
from roadflow.operators.dedup import keep_greatest
from roadflow.schemas import WEATHER_MESSAGE
from roadflow.sources.messages import decode_messages

WEATHER_KEY = ["city", "lat", "lon", "time"]

# Output column and the hourly array it is read from.
MEASURES = [
    ("temperature_2m", "temperature_2m"), ("precipitation_mm", "precipitation"), ("rain_mm", "rain"),
    ("snowfall_cm", "snowfall"), ("wind_speed_10m_kmh", "wind_speed_10m"), ("visibility_m", "visibility"),
    ("weather_code", "weather_code"),
]


def is_json_object(text):
    return F.json_object_keys(text).isNotNull()


def weather_hours(messages: DataFrame) -> DataFrame:
    """One row per hour of every payload with an ``hourly.time`` array.

    Each measure is the element at the hour's position; a shorter or absent
    array leaves NULL there and keeps the hour. Place and ingestion time come
    from ``_metadata``, never from the response's own coordinates.
    """
    d = decode_messages(messages, WEATHER_MESSAGE).where(F.col("_data.hourly.time").isNotNull())
    hours = d.select(
        F.col("_data._metadata.source").alias("source"), F.col("_data._metadata.city").alias("city"),
        F.col("_data._metadata.lat").alias("lat"), F.col("_data._metadata.lon").alias("lon"),
        F.col("_data._metadata.ingested_at_utc").alias("ingested_at_utc"),
        F.col("_data.hourly").alias("h"),
        F.posexplode("_data.hourly.time").alias("pos", "time_raw"),
    )
    out = hours.select(
        "source", "city", "lat", "lon", "ingested_at_utc", "time_raw",
        F.col("time_raw").try_cast("timestamp_ntz").alias("time"),
        *[F.get(F.col(f"h.{src}"), F.col("pos")).alias(name) for name, src in MEASURES],
    )
    return (out.withColumn("weather_factor", weather_factor(F.col("snowfall_cm"), F.col("precipitation_mm"),
                                                            F.col("wind_speed_10m_kmh")))
            .withColumn("processed_at", F.current_timestamp()))


def dedup_weather(hours: DataFrame) -> DataFrame:
    """One row per place and hour; the newest forecast survives."""
    return keep_greatest(hours, WEATHER_KEY, order=["ingested_at_utc"], exclude_from_ties=["processed_at"])


def worst_weather(weather: DataFrame) -> DataFrame:
    """The single factor applied to every edge: the worst stored hour, 1.0 without data."""
    return weather.agg(F.coalesce(F.max("weather_factor"), F.lit(1.0)).alias("weather_factor"))


def forecast_hour_ranges(messages: DataFrame) -> DataFrame:
    """Per payload that parses: city, number of hours and first and last hour text."""
    d = decode_messages(messages.where(is_json_object(F.col("msg_value"))), WEATHER_MESSAGE)
    times = F.col("_data.hourly.time")
    return d.select(
        "msg_offset", F.col("_data._metadata.city").alias("city"),
        F.when(times.isNotNull(), F.size(times)).otherwise(F.lit(0)).cast("int").alias("hours"),
        F.array_min(times).alias("time_min"), F.array_max(times).alias("time_max"),
    )

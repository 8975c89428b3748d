"""Schemas of message payloads and of the processed tables."""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, DateType, DoubleType, IntegerType, LongType,
                               MapType, StringType, StructField, StructType, TimestampNTZType,
                               TimestampType)


def _s(*fields: tuple) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


INGEST_METADATA = _s(("ingested_at_utc", StringType()), ("loader", StringType()))

# Fields of a traffic record in CSV column order.
TRAFFIC_RECORD_FIELDS = [
    ("source", StringType()), ("station_id", StringType()), ("station_name", StringType()),
    ("road_name", StringType()), ("direction", StringType()), ("lat", DoubleType()),
    ("lon", DoubleType()), ("measurement_time", StringType()), ("period_minutes", IntegerType()),
    ("vehicle_count", IntegerType()), ("avg_speed_kmh", DoubleType()),
]
TRAFFIC_COLUMNS = [n for n, _ in TRAFFIC_RECORD_FIELDS]

# JSON value of one traffic message; sheet records also carry ``section``.
TRAFFIC_MESSAGE = _s(*TRAFFIC_RECORD_FIELDS, ("section", StringType()), ("_metadata", INGEST_METADATA))

TRAFFIC = _s(
    ("source", StringType()), ("station_id", StringType()), ("station_name", StringType()),
    ("road_name", StringType()), ("direction", StringType()), ("lat", DoubleType()),
    ("lon", DoubleType()), ("measurement_time_raw", StringType()),
    ("measurement_time", TimestampNTZType()), ("period_minutes", IntegerType()),
    ("vehicle_count", IntegerType()), ("avg_speed_kmh", DoubleType()),
    ("ingested_at_utc", StringType()), ("traffic_factor", DoubleType()),
    ("congestion_level", StringType()), ("processed_at", TimestampType()),
)

TRAFFIC_BY_ROAD = _s(
    ("road_key", StringType()), ("road_name", StringType()), ("measurements_count", LongType()),
    ("stations_count", LongType()), ("date_min", TimestampNTZType()), ("date_max", TimestampNTZType()),
    ("traffic_factor_max", DoubleType()), ("traffic_factor_mean", DoubleType()),
    ("vehicle_count_max", IntegerType()), ("vehicle_count_mean", DoubleType()),
)

WEATHER_MESSAGE = _s(
    ("latitude", DoubleType()), ("longitude", DoubleType()), ("timezone", StringType()),
    ("hourly", _s(("time", ArrayType(StringType())), ("temperature_2m", ArrayType(DoubleType())),
                  ("precipitation", ArrayType(DoubleType())), ("rain", ArrayType(DoubleType())),
                  ("snowfall", ArrayType(DoubleType())), ("wind_speed_10m", ArrayType(DoubleType())),
                  ("visibility", ArrayType(DoubleType())), ("weather_code", ArrayType(LongType())))),
    ("_metadata", _s(("source", StringType()), ("city", StringType()), ("lat", DoubleType()),
                     ("lon", DoubleType()), ("ingested_at_utc", StringType()))),
)

WEATHER = _s(
    ("source", StringType()), ("city", StringType()), ("lat", DoubleType()), ("lon", DoubleType()),
    ("ingested_at_utc", StringType()), ("time_raw", StringType()), ("time", TimestampNTZType()),
    ("temperature_2m", DoubleType()), ("precipitation_mm", DoubleType()), ("rain_mm", DoubleType()),
    ("snowfall_cm", DoubleType()), ("wind_speed_10m_kmh", DoubleType()), ("visibility_m", DoubleType()),
    ("weather_code", LongType()), ("weather_factor", DoubleType()), ("processed_at", TimestampType()),
)

OSM_ELEMENT = _s(
    ("type", StringType()), ("id", LongType()), ("lat", DoubleType()), ("lon", DoubleType()),
    ("nodes", ArrayType(LongType())), ("tags", MapType(StringType(), StringType())),
)
OSM_RESPONSE = _s(("elements", ArrayType(OSM_ELEMENT)))

WAYS = _s(
    ("id", LongType()), ("highway", StringType()), ("name", StringType()),
    ("nodes", ArrayType(LongType())), ("node_count", IntegerType()), ("maxspeed_raw", StringType()),
    ("estimated_speed_kmh", DoubleType()), ("lanes_raw", StringType()), ("lanes", IntegerType()),
    ("oneway_raw", StringType()), ("oneway", BooleanType()), ("bridge", StringType()),
    ("tunnel", StringType()), ("has_name", BooleanType()), ("has_maxspeed", BooleanType()),
    ("has_lanes", BooleanType()), ("processed_at", TimestampType()),
)

SPEED_MEASUREMENTS = _s(
    ("source", StringType()), ("source_file", StringType()), ("station_id", StringType()),
    ("station_name", StringType()), ("road_name", StringType()), ("direction", StringType()),
    ("lat", DoubleType()), ("lon", DoubleType()), ("measurement_date", DateType()),
    ("measurement_time", TimestampNTZType()), ("period_minutes", IntegerType()),
    ("day_of_week", StringType()), ("vehicle_count", LongType()), ("avg_speed_kmh", DoubleType()),
    ("avg_speed_day_kmh", DoubleType()), ("avg_speed_night_kmh", DoubleType()),
    ("avg_speed_light_kmh", DoubleType()), ("avg_speed_heavy_kmh", DoubleType()),
    ("vmax_kmh", DoubleType()), ("v85_kmh", DoubleType()), ("vdop_raw", StringType()),
)

SPEED_BY_ROAD = _s(
    ("road_key", StringType()), ("road_name", StringType()), ("measurements_count", LongType()),
    ("stations_count", LongType()), ("date_min", DateType()), ("date_max", DateType()),
    ("avg_speed_kmh_mean", DoubleType()), ("avg_speed_kmh_median", DoubleType()),
    ("avg_speed_kmh_weighted", DoubleType()), ("avg_speed_kmh_latest", DoubleType()),
    ("vehicle_count_total", LongType()),
)

ROAD_LOOKUP = _s(("road_key", StringType()), ("value", DoubleType()), ("ord", StringType()))

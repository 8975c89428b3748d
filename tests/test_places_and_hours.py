"""Nearest edges, road hours, weather alignment, raw responses, long reports and the variant check."""

import math
import random

import pytest
from pyspark.sql import functions as F

from roadflow.functions.geo import EARTH_RADIUS_M
from roadflow.operators import osm, traffic


def _vector(lat, lon):
    p, q = math.radians(lat), math.radians(lon)
    return math.cos(p) * math.cos(q), math.cos(p) * math.sin(q), math.sin(p)


def _to_arc(point, a, b):
    """Distance to the nearest place of the arc, by narrowing down the part of it that holds the place."""
    p, a, b = _vector(*point), _vector(*a), _vector(*b)

    def away(t):
        place = [x + (y - x) * t for x, y in zip(a, b)]
        size = math.hypot(*place)
        return 2 * EARTH_RADIUS_M * math.asin(min(1.0, math.dist(p, [x / size for x in place]) / 2))

    low, high = 0.0, 1.0
    for _ in range(100):
        first, second = low + (high - low) / 3, high - (high - low) / 3
        low, high = (low, second) if away(first) < away(second) else (first, high)
    return min(away(0.0), away(1.0), away(low))


RECORDS = ("road_name string, measurement_time timestamp_ntz, lat double, lon double, period_minutes int, vehicle_count long, "
           "avg_speed_kmh double, traffic_factor double")


def _records(spark, rows):
    return spark.createDataFrame([(r[0], None, *r[2:], r[1]) for r in rows], RECORDS + ", t string").withColumn(
        "measurement_time", F.col("t").cast("timestamp_ntz")).drop("t")


def test_road_hours(spark):
    rows = [("ul. Polna", "2026-01-01 07:59:59", 1.0, 1.0, 15, 10, 30.0, 1.0), ("Polna", "2026-03-29 07:00:00", 1.0, 1.0, 60, 0, None, 1.4),
            ("Polna", "2026-01-02 07:10:00", 1.0, 1.0, 0, 9, 50.0, None), ("", "2026-01-02 02:30:00", 1.0, 1.0, 60, None, None, None),
            (None, "2026-01-02 02:30:00", 1.0, 1.0, 60, 1, 1.0, 1.0), ("Polna", None, 1.0, 1.0, 60, 1, 1.0, 1.0)]
    got = {tuple(r)[:2]: tuple(r)[2:] for r in traffic.road_hours(_records(spark, rows)).collect()}
    assert got == {("polna", 7): (3, 20.0, 40.0, 40.0, 1.2), ("", 2): (1, None, None, None, None)}


def test_records_meet_the_weather_of_their_nearest_place_and_hour(spark):
    rows = [("a", "2026-03-29 02:45:10.5", 1.0, 1.1, 30, 10, 30.0, 1.0), ("a", "2026-03-29 02:00:00", 1.0, 1.1, 60, 40, None, 1.0),
            ("tie", "2026-03-29 02:00:00", 0.0, 2.0, 60, 5, 10.0, 1.0), ("no hour", "2026-03-29 03:00:00", 1.0, 1.0, 60, 1, 20.0, 1.0),
            ("no place", "2026-03-29 02:00:00", None, 1.0, 60, 1, 40.0, 1.0), ("no time", None, 1.0, 1.0, 0, 1, None, 1.0)]
    hours = [(1.0, 1.0, "02", 1.2), (1.0, 1.0, "02", 1.1), (0.0, 1.0, "02", 1.3), (0.0, 3.0, "02", 1.5), (0.0, 3.0, "03", 1.6), (None, 1.0, "03", 1.9)]
    weather = spark.createDataFrame(hours, "lat double, lon double, h string, weather_factor double").select(
        "lat", "lon", F.concat(F.lit("2026-03-29 "), "h", F.lit(":00:00")).cast("timestamp_ntz").alias("time"), "weather_factor")
    got = {r[0]: tuple(r)[1:] for r in traffic.by_weather(_records(spark, rows), weather).collect()}
    assert got == {1.2: (2, 30.0, 30.0), 1.3: (1, 10.0, 5.0), None: (3, 30.0, 1.0)}


def test_raw_responses_give_one_row_per_element(spark):
    good = '{"version": 1, "elements": [{"type": "node", "id": 9007199254740993, "lat": 52.12345678901234, "lon": 21.0},' \
           '{"type": "way", "id": 2, "nodes": [3, 3, 1], "tags": {"name": "Żwirki \\"A\\"\\n"}}, {"type": "relation", "id": 5}]}'
    messages = [("7", good), ("8", "not json"), ("9", "{}"), ("10", "[1]"), ("11", '{"elements": []}'), ("12", None), ("13", "")]
    rows = osm.response_elements(spark.createDataFrame(messages, "msg_key string, msg_value string")).collect()
    assert sorted(map(tuple, rows), key=str) == [
        (7, "node", 9007199254740993, 52.12345678901234, 21.0, None, None), (7, "relation", 5, None, None, None, None),
        (7, "way", 2, None, None, [3, 3, 1], {"name": 'Żwirki "A"\n'})]

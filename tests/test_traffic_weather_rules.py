"""Threshold rules of traffic and weather factors, parsing edge cases and deduplication."""

import json

from pyspark.sql import functions as F

from roadflow.operators import traffic, weather
from roadflow.operators.traffic import dedup_traffic, parse_traffic


def _msg(offset, **fields):
    meta = fields.pop("_metadata", {"ingested_at_utc": "2026-05-20T08:10:00Z", "loader": "test"})
    return (offset, json.dumps({**fields, "_metadata": meta}))


def _messages(spark, rows):
    return spark.createDataFrame(rows, "msg_offset long, msg_value string")


BASE = dict(source="s", station_id="1", station_name="n", road_name="ul. Polna", direction="d",
            lat=52.2, lon=21.0, measurement_time="2026-05-20 08:00:00", period_minutes=60)


def test_traffic_factor_thresholds(spark):
    cases = [(19.9, 0, 1.50, "high"), (20.0, 0, 1.30, "medium"), (30.0, 2500, 1.15, "low"),
             (40.0, 2000, 1.40, "high"), (None, 1500, 1.25, "medium"), (None, 1000, 1.15, "low"),
             (None, 999, 1.00, "low"), (None, None, 1.00, "low")]
    rows = [_msg(i, **{**BASE, "direction": str(i), "avg_speed_kmh": s, "vehicle_count": c})
            for i, (s, c, _, _) in enumerate(cases)]
    got = {r.direction: (r.traffic_factor, r.congestion_level)
           for r in parse_traffic(_messages(spark, rows)).collect()}
    assert got == {str(i): (f, lvl) for i, (_, _, f, lvl) in enumerate(cases)}


def test_malformed_and_null_station_dropped_hour_24_kept(spark):
    rows = [(1, '{"station_id": "1", "road_name": "x"'),  # made-up truncated payload
            _msg(2, **{**BASE, "station_id": None}),
            _msg(3, **{**BASE, "measurement_time": "2026-05-20 24:00:00"}),
            _msg(4, **{**BASE, "measurement_time": "2026-05-20T09:00:00"})]
    out = parse_traffic(_messages(spark, rows)).orderBy("measurement_time_raw").collect()
    assert len(out) == 2
    assert out[0].measurement_time_raw == "2026-05-20 24:00:00" and out[0].measurement_time is None
    assert str(out[1].measurement_time) == "2026-05-20 09:00:00"


def test_dedup_keeps_newest_ingestion_across_resends(spark):
    old = {"ingested_at_utc": "2026-05-20T08:10:00Z", "loader": "a"}
    new = {"ingested_at_utc": "2026-05-21T08:10:00Z", "loader": "a"}
    rows = [_msg(1, **BASE, vehicle_count=10, _metadata=old), _msg(1, **BASE, vehicle_count=10, _metadata=old),
            _msg(2, **BASE, vehicle_count=20, _metadata=new), _msg(3, **{**BASE, "direction": "other"}, vehicle_count=5)]
    out = dedup_traffic(parse_traffic(_messages(spark, rows))).orderBy("direction").collect()
    assert [(r.direction, r.vehicle_count) for r in out] == [("d", 20), ("other", 5)]


def test_dedup_independent_of_partitioning(spark):
    rows = [_msg(i, **{**BASE, "vehicle_count": i % 7, "direction": str(i % 3)},
                 _metadata={"ingested_at_utc": f"2026-05-2{i % 4}T00:00:00Z", "loader": "x"}) for i in range(60)]
    df = parse_traffic(_messages(spark, rows)).drop("processed_at")
    a = dedup_traffic(df).collect()
    b = dedup_traffic(df.repartition(7)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_rollup_and_lookup_from_sheet_like_records(spark):
    rows = [("aleje główna", "Al. Główna", "7001", "2026-01-01 00:00:00", 120, 1.0),
            ("aleje główna", "Al. Główna", "7001", "2026-01-01 00:00:00", 0, 1.0),
            ("aleje główna", "Al. Główna", "7001", "2026-01-01 08:00:00", 2100, 1.4)]
    df = spark.createDataFrame(rows, "k string, road_name string, station_id string, t string, vehicle_count int, traffic_factor double") \
        .withColumn("measurement_time", F.col("t").cast("timestamp_ntz"))
    r = traffic.traffic_by_road(df).collect()[0]
    assert (r.road_key, r.measurements_count, r.stations_count) == ("aleje główna", 3, 1)
    assert (r.traffic_factor_max, r.traffic_factor_mean, r.vehicle_count_max, r.vehicle_count_mean) == (1.4, 1.133, 2100, 740.0)
    lookup = traffic.traffic_lookup(traffic.traffic_by_road(df), df).collect()
    assert [(x.road_key, x.value, x.ord) for x in lookup] == [("aleje główna", 1.4, "Al. Główna")]


def test_traffic_lookup_falls_back_to_records_when_rollup_empty(spark):
    df = spark.createDataFrame([(None, 1.3), (None, 1.5)], "road_name string, traffic_factor double")
    empty = spark.createDataFrame([], "road_key string, road_name string, traffic_factor_max double")
    rows = traffic.traffic_lookup(empty, df).collect()
    assert [(r.road_key, r.value, r.ord) for r in rows] == [("", 1.5, "")]


WEATHER = {"latitude": 1.0, "longitude": 2.0, "timezone": "UTC",
           "_metadata": {"source": "api", "city": "C", "lat": 52.2, "lon": 21.0, "ingested_at_utc": "2026-05-22T00:00:00Z"}}


def test_weather_factor_thresholds_and_ragged_arrays(spark):
    hourly = {"time": [f"2026-05-22T0{i}:00" for i in range(5)],
              "snowfall": [0.1, 0.0, 0.0, 0.0, None], "precipitation": [2.0, 0.1, 0.0, 0.0, None],
              "wind_speed_10m": [60.0, 5.0, 50.0, 49.9], "temperature_2m": [1.0] * 5}
    msgs = spark.createDataFrame([(0, json.dumps({**WEATHER, "hourly": hourly})),
                                  (1, json.dumps(WEATHER))], "msg_offset long, msg_value string")
    out = weather.weather_hours(msgs).orderBy("time").collect()
    assert [r.weather_factor for r in out] == [1.2, 1.1, 1.1, 1.0, 1.0]
    assert out[4].wind_speed_10m_kmh is None and out[4].rain_mm is None
    assert {(r.lat, r.lon, r.city) for r in out} == {(52.2, 21.0, "C")}


def test_worst_weather_of_empty_table_is_neutral(spark):
    empty = spark.createDataFrame([], "weather_factor double")
    assert weather.worst_weather(empty).collect()[0].weather_factor == 1.0

"""Rare inputs: ties, far places, blanks, missing tables and odd headers."""

from pyspark.sql import functions as F

from roadflow.operators import  traffic
from roadflow.plans import weather


def test_mean_factor_does_not_depend_on_row_order(spark):
    rows = [(f"s{k}", "Prosta", k, 1.0 + (k % 5) * 0.1 + (0.05 if k % 4 == 0 else 0)) for k in range(20)]
    df = spark.createDataFrame(rows, "station_id string, road_name string, vehicle_count int, traffic_factor double").withColumn(
        "measurement_time", F.lit("2026-01-01 00:00:00").cast("timestamp"))
    means = {traffic.traffic_by_road(df.repartition(n, "station_id")).first()["traffic_factor_mean"] for n in (1, 2, 3, 5, 7)}
    assert len(means) == 1


def test_missing_weather_is_neutral(spark, tmp_path):
    assert weather.worst_weather_factor(spark, str(tmp_path)).first()[0] == 1.0

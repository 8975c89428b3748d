"""Speed measurements rolled up per street, and the measured-speed lookup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.functions.numbers import round_half_even
from roadflow.functions.text import road_key


def exact_mean(value: Column, scale: int = 6) -> Column:
    """Mean of values with at most ``scale`` decimals, summed exactly as decimals.

    The sum cannot depend on row order, so a rounding tie stays a tie on every engine.
    """
    dec = value.cast(f"decimal(18,{scale})")
    return F.try_divide(F.sum(dec).cast("double"), F.count(value).cast("double"))


def weighted_mean(value: Column, weight: Column, scale: int = 6) -> Column:
    """Mean weighted over rows with a value and a positive weight; the plain mean without such rows."""
    ok = value.isNotNull() & weight.isNotNull() & (weight > 0)
    num = F.sum(F.when(ok, value.cast(f"decimal(18,{scale})") * weight.cast("decimal(18,0)")))
    den = F.sum(F.when(ok, weight.cast("decimal(18,0)")))
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), exact_mean(value, scale))


def speed_by_road(speeds: DataFrame) -> DataFrame:
    """Per speed-profile road key: counts, stations, dates, mean, median, weighted and latest speed."""
    keyed = speeds.withColumn("road_key", road_key(F.col("road_name"), "speed")).where(
        F.col("road_key").isNotNull())
    latest = F.struct("measurement_date", "source_file", "direction", "day_of_week", "avg_speed_kmh", "road_name")
    speed = F.col("avg_speed_kmh")
    return keyed.groupBy("road_key").agg(
        F.max_by("road_name", latest).alias("road_name"),
        F.count(F.lit(1)).alias("measurements_count"),
        F.count_distinct("station_id").alias("stations_count"),
        F.min("measurement_date").alias("date_min"),
        F.max("measurement_date").alias("date_max"),
        round_half_even(exact_mean(speed), 2).alias("avg_speed_kmh_mean"),
        round_half_even(F.median(speed), 2).alias("avg_speed_kmh_median"),
        round_half_even(weighted_mean(speed, F.col("vehicle_count")), 2).alias("avg_speed_kmh_weighted"),
        round_half_even(F.max_by(speed, latest), 2).alias("avg_speed_kmh_latest"),
        F.sum(F.coalesce(F.col("vehicle_count"), F.lit(0))).cast("long").alias("vehicle_count_total"),
    )


def speed_lookup(rollup: DataFrame) -> DataFrame:
    """Measured speed per stored road key: the weighted speed, else the plain mean if that column is absent."""
    column = "avg_speed_kmh_weighted" if "avg_speed_kmh_weighted" in rollup.columns else "avg_speed_kmh_mean"
    return (rollup.where(F.col("road_key").isNotNull() & F.col(column).isNotNull())
            .select("road_key", F.col(column).alias("value"), F.col("road_name").alias("ord")))

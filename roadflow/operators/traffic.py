"""Traffic records: parsing, deduplication, distributions, street rollup and lookup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions.factors import congestion_level, traffic_factor
from roadflow.functions.numbers import round_half_even
from roadflow.functions.text import road_key
from roadflow.operators.dedup import keep_greatest
from roadflow.operators.nearest import nearest_nodes
from roadflow.operators.speeds import exact_mean
from roadflow.schemas import TRAFFIC_MESSAGE
from roadflow.session import stage
from roadflow.sources.messages import decode_messages

TRAFFIC_KEY = ["station_id", "measurement_time", "road_name", "direction"]


def parse_traffic(messages: DataFrame) -> DataFrame:
    """One typed traffic record per message with a JSON object value and a station id.

    Text is copied as sent; ``measurement_time`` is the wall-clock text read as a
    timestamp without zone (NULL when invalid, e.g. hour 24). ``section`` is dropped.
    """
    d = decode_messages(messages, TRAFFIC_MESSAGE).select("_data.*")
    records = d.where(F.col("station_id").isNotNull()).select(
        "source", "station_id", "station_name", "road_name", "direction", "lat", "lon",
        F.col("measurement_time").alias("measurement_time_raw"),
        F.col("measurement_time").try_cast("timestamp_ntz").alias("measurement_time"),
        "period_minutes", "vehicle_count", "avg_speed_kmh",
        F.col("_metadata.ingested_at_utc").alias("ingested_at_utc"),
    )
    return add_traffic_factors(records)


def add_traffic_factors(records: DataFrame) -> DataFrame:
    factor = traffic_factor(F.col("avg_speed_kmh"), F.col("vehicle_count"))
    return (records.withColumn("traffic_factor", factor)
            .withColumn("congestion_level", congestion_level(F.col("traffic_factor")))
            .withColumn("processed_at", F.current_timestamp()))


def dedup_traffic(records: DataFrame) -> DataFrame:
    """One record per station, time, road and direction; the newest ingestion survives."""
    return keep_greatest(records, TRAFFIC_KEY, order=["ingested_at_utc"],
                         exclude_from_ties=["processed_at"])


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per distinct value, NULL kept as a group."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("count"))


def traffic_by_road(traffic: DataFrame) -> DataFrame:
    """Per traffic-profile road key: counts, stations, time range, factor and volume statistics."""
    keyed = traffic.withColumn("road_key", road_key(F.col("road_name"), "traffic")).where(
        F.col("road_key").isNotNull())
    latest = F.struct(F.col("measurement_time"), F.col("road_name"))
    out = keyed.groupBy("road_key").agg(
        F.max_by("road_name", latest).alias("road_name"),
        F.count(F.lit(1)).alias("measurements_count"),
        F.count_distinct("station_id").alias("stations_count"),
        F.min("measurement_time").alias("date_min"),
        F.max("measurement_time").alias("date_max"),
        round_half_even(F.max("traffic_factor"), 3).alias("traffic_factor_max"),
        round_half_even(exact_mean(F.col("traffic_factor")), 3).alias("traffic_factor_mean"),
        F.max("vehicle_count").cast("int").alias("vehicle_count_max"),
        round_half_even(F.avg("vehicle_count"), 2).alias("vehicle_count_mean"),
    )
    return out


def hourly_flow() -> Column:
    """Vehicles per hour; NULL without a count or a period above 0."""
    return F.when(F.col("period_minutes") > 0, F.col("vehicle_count") * F.lit(60.0) / F.col("period_minutes"))


def road_hours(traffic: DataFrame) -> DataFrame:
    """Flow, speed and traffic factor per traffic-profile road key and hour of day."""
    return (traffic.where(F.col("measurement_time").isNotNull() & F.col("road_name").isNotNull())
            .groupBy(road_key(F.col("road_name"), "traffic").alias("road_key"), F.hour("measurement_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("records"), F.avg(hourly_flow()).alias("flow_mean"),
                 F.max(hourly_flow()).alias("flow_max"), F.avg("avg_speed_kmh").alias("speed_mean"),
                 F.avg("traffic_factor").alias("traffic_factor_mean")))


def by_weather(traffic: DataFrame, weather: DataFrame) -> DataFrame:
    """Records, mean speed and mean flow per weather factor at the nearest forecast position and hour.

    The factor is NULL where a record has no position or time, or its nearest position no such hour.
    Records are summed per position and hour first, so busy stations are small in the joins.
    """
    time = F.col("measurement_time")
    hour = time - F.make_dt_interval(mins=F.minute(time), secs=F.extract(F.lit("SECOND"), time))
    sums = stage(traffic.groupBy("lat", "lon", hour.alias("time")).agg(
        F.count(F.lit(1)).alias("records"), F.sum("avg_speed_kmh").alias("speed"), F.count("avg_speed_kmh").alias("speeds"),
        F.sum(hourly_flow()).alias("flow"), F.count(hourly_flow()).alias("flows")), "traffic_hours")
    hours = stage(weather.groupBy("lat", "lon", "time").agg(F.max("weather_factor").alias("weather_factor")), "weather_hours")
    place = F.struct("lat", "lon")
    nearest = nearest_nodes(sums.select(place.alias("pid"), "lat", "lon").distinct(),
                            hours.select(place.alias("id"), "lat", "lon").distinct())
    joined = sums.join(nearest.select("pid.*", "node"), ["lat", "lon"], "left").join(
        hours.select(place.alias("node"), "time", "weather_factor"), ["node", "time"], "left")
    return joined.groupBy("weather_factor").agg(
        F.sum("records").alias("records"), F.try_divide(F.sum("speed"), F.sum("speeds")).alias("speed_mean"),
        F.try_divide(F.sum("flow"), F.sum("flows")).alias("flow_mean"))


def most_congested(rollup: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` roads with the worst, then mean, traffic factor; ranked 1..k."""
    order = [F.col("traffic_factor_max").desc_nulls_last(), F.col("traffic_factor_mean").desc_nulls_last(),
             F.col("road_key").asc_nulls_last()]
    top = rollup.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", "road_key", "road_name", "traffic_factor_max",
                         "traffic_factor_mean", "measurements_count")


def traffic_lookup(rollup: DataFrame, traffic: DataFrame) -> DataFrame:
    """Traffic factor per route-profile key.

    From the rollup when it has rows: per route key the factor of the greatest
    road name, ordered by the smallest. Otherwise the maximum factor per route
    key of the deduplicated records. The choice is made in the plan, with a
    one-row flag, so no data passes through the driver.
    """
    from_rollup = (rollup.where(F.col("road_key").isNotNull() & F.col("traffic_factor_max").isNotNull())
                   .withColumn("k", road_key(F.col("road_key"), "route"))
                   .groupBy("k").agg(
                       F.max_by("traffic_factor_max", F.struct("road_name", "traffic_factor_max")).alias("value"),
                       F.min("road_name").alias("ord"))
                   .select(F.col("k").alias("road_key"), "value", "ord"))
    has_rows = rollup.agg((F.count(F.lit(1)) > 0).alias("_has_rollup"))
    fallback = (traffic.where(F.col("traffic_factor").isNotNull())
                .withColumn("k", road_key(F.col("road_name"), "route"))
                .groupBy("k").agg(F.max("traffic_factor").alias("value"))
                .select(F.col("k").alias("road_key"), "value", F.col("k").alias("ord"))
                .crossJoin(F.broadcast(has_rows)).where(~F.col("_has_rollup")).drop("_has_rollup"))
    return from_rollup.unionByName(fallback)

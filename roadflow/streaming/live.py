"""The current traffic factor of every road, as keyed state of the message stream.

For each road the state holds the records of its latest measurement time; a newer time replaces them, and a
copy of a record that was ingested later replaces the earlier one. The stream's watermark trails the newest
measurement by the lifetime, so a timer set to a road's latest time removes the road once it has been silent
for longer. State and input position live in the checkpoint: a stopped stream goes on where it was, and
``live_state`` reads the table from there.

A road's stations are dealt into buckets, so that one busy road is spread over several tasks.
"""

from __future__ import annotations

import pandas as pd
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from roadflow.functions.factors import congestion_level
from roadflow.functions.text import road_key
from roadflow.operators.traffic import parse_traffic
from roadflow.sources.messages import read_message_stream

LIFETIME_HOURS = 24
BUCKETS = 16
FILES_PER_TRIGGER = 1000
IDENTITY = ["station_id", "road_name", "direction"]
# Of two copies of a record the greater counts, by ingestion and then by these columns, as in the deduplicated table.
ORDER = ["ingested_at_utc", "source", "station_name", "lat", "lon", "measurement_time_raw", "period_minutes", "vehicle_count",
         "avg_speed_kmh"]
RECORD = ("struct<station_id string, road_name string, direction string, ingested_at_utc string, source string, "
          "station_name string, lat double, lon double, measurement_time_raw string, period_minutes double, "
          "vehicle_count double, avg_speed_kmh double, traffic_factor double>")
STATE = f"latest long, records array<{RECORD}>"
DAY = 86_400_000_000


def _micros(time: Column) -> Column:
    """Microseconds of a wall-clock time, whatever the session's zone."""
    seconds = F.hour(time) * 3600 + F.minute(time) * 60 + F.extract(F.lit("SECOND"), time)
    return F.unix_date(F.to_date(time)).cast("long") * DAY + (seconds * 1_000_000).cast("long")


def _rank(record: tuple) -> tuple:
    """What decides between copies; a missing value is the least."""
    return tuple((value is not None, value) for value in record[len(IDENTITY):-1])


def _update(key: tuple, frames, state: GroupState):
    """Keeps the newest copy of every record of the latest time."""
    if state.hasTimedOut:
        state.remove()
        return
    latest, kept = state.get if state.exists else (None, [])
    records = {tuple(r)[:len(IDENTITY)]: tuple(r) for r in kept}
    for frame in frames:
        newest = int(frame["micros"].max())
        if latest is None or newest > latest:
            latest, records = newest, {}
        here = frame.loc[frame["micros"] == latest, [*IDENTITY, *ORDER, "traffic_factor"]].astype(object)
        for record in here.where(here.notna(), None).itertuples(index=False, name=None):
            known = records.get(record[:len(IDENTITY)])
            if known is None or _rank(record) > _rank(known):
                records[record[:len(IDENTITY)]] = record
    state.update((latest, list(records.values())))
    state.setTimeoutTimestamp(max(latest // 1000, state.getCurrentWatermarkMs()) + 1)
    yield pd.DataFrame({"road_key": [key[0]], "latest": [latest]})


def run_live_state(spark: SparkSession, source: str, checkpoint: str, lifetime_hours: float = LIFETIME_HOURS,
                   kafka_options: dict | None = None, max_files_per_trigger: int = FILES_PER_TRIGGER) -> None:
    """Takes in everything available now, then stops; the next run goes on from the checkpoint."""
    stream = read_message_stream(spark, source, kafka_options=kafka_options, max_files_per_trigger=max_files_per_trigger)
    records = parse_traffic(stream).where(F.col("measurement_time").isNotNull() & F.col("road_name").isNotNull())
    numbers = {c: F.col(c).cast("double") for c in ("period_minutes", "vehicle_count")}
    keyed = records.withColumns(numbers).select(
        road_key(F.col("road_name"), "traffic").alias("road_key"), F.pmod(F.xxhash64(*IDENTITY), F.lit(BUCKETS)).alias("bucket"),
        _micros(F.col("measurement_time")).alias("micros"), *IDENTITY, *ORDER, "traffic_factor")
    # A row as old as the watermark is dropped, one exactly a lifetime old still counts.
    delay = f"{round(lifetime_hours * 3_600_000) + 1} milliseconds"
    changes = keyed.withColumn("time", F.timestamp_micros("micros")).withWatermark("time", delay).groupBy(
        "road_key", "bucket").applyInPandasWithState(_update, "road_key string, latest long", STATE, "update",
                                                     GroupStateTimeout.EventTimeTimeout)
    query = changes.writeStream.format("noop").outputMode("update").option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start()
    query.awaitTermination()


def live_state(spark: SparkSession, checkpoint: str, lifetime_hours: float = LIFETIME_HOURS) -> DataFrame:
    """``road_key, measurement_time, traffic_factor, congestion_level`` of every road that reported within the lifetime.

    The factor is the greatest of the road's records at its latest time. Before any message the table is empty.
    """
    try:
        held = spark.read.format("statestore").load(checkpoint).select("key.road_key", "value.groupState.*")
    except PySparkException as error:
        if "COMMITTED_BATCH" not in str(error) and "OFFSET_LOG" not in str(error):
            raise
        held = spark.createDataFrame([], f"road_key string, {STATE}")
    factor = F.array_max(F.transform("records", lambda r: r["traffic_factor"]))
    roads = held.groupBy("road_key").agg(F.max(F.struct("latest", factor.alias("traffic_factor"))).alias("now")).select("road_key", "now.*")
    newest = roads.agg((F.max("latest") - round(lifetime_hours * 3_600_000_000)).alias("oldest"))
    time = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(
        secs=(F.col("latest").cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)"))
    return roads.join(F.broadcast(newest), F.col("latest") >= F.col("oldest")).select(
        "road_key", time.alias("measurement_time"), "traffic_factor", congestion_level(F.col("traffic_factor")).alias("congestion_level"))

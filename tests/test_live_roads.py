"""Live road state and batch-wise rollup: any split into batches and restarts gives the result of one pass."""

import json
import random
import statistics
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from roadflow.functions.text import road_key
from roadflow.operators import traffic
from roadflow.plans import streams
from roadflow.streaming import ingest, live

MESSAGES = "msg_offset long, msg_key string, msg_value string, msg_timestamp timestamp"


def messages(seed, size):
    """Made-up records of a few roads over three days, some late, re-sent with other counts or without a time."""
    pick, rows = random.Random(seed), []
    start = datetime(2026, 3, 28, 12)
    for k in range(size):
        time = start + timedelta(hours=pick.randrange(72) if k % 7 else k * 72 // size)
        road = pick.choice(["Polna", "ul. Polna", "Leśna", "", "Al. Nowa", None]) if k % 50 else "Cicha"
        time = start if road == "Cicha" else time
        record = {"source": "s", "station_id": str(pick.randrange(3)), "road_name": road, "direction": pick.choice(["A", None]),
                  "measurement_time": None if k % 31 == 0 and road != "Cicha" else f"{time:%Y-%m-%d %H:%M:%S}", "period_minutes": 60,
                  "vehicle_count": pick.choice([None, *range(0, 3000, 100)]), "avg_speed_kmh": pick.choice([None, 10.5, 35.0, 70.0]),
                  "_metadata": {"ingested_at_utc": f"2026-04-0{pick.randrange(1, 4)}"}}
        rows.append((k, "k", json.dumps({n: v for n, v in record.items() if v is not None}), None))
    return rows


def expected_state(records, hours):
    """The rule applied to the deduplicated records at once."""
    rows = traffic.dedup_traffic(records).where("measurement_time is not null and road_name is not null").select(
        road_key(F.col("road_name"), "traffic").alias("k"), "measurement_time", "traffic_factor").collect()
    now, best = max(r[1] for r in rows), {}
    for key, time, factor in rows:
        if time >= now - timedelta(hours=hours):
            best[key] = max(best.get(key, (time, 0.0)), (time, factor or 0.0))
    return best


@pytest.mark.parametrize("parts", [1, 4])
def test_state_after_batches_and_restarts(spark, tmp_path, parts):
    rows = messages(5, 400)
    random.Random(parts).shuffle(rows)
    for k in range(parts):
        spark.createDataFrame(rows[k::parts], MESSAGES).coalesce(2).write.mode("append").parquet(f"{tmp_path}/in")
        live.run_live_state(spark, f"{tmp_path}/in", f"{tmp_path}/checkpoint", 30, max_files_per_trigger=1)
    got = {r.road_key: (r.measurement_time, r.traffic_factor) for r in live.live_state(spark, f"{tmp_path}/checkpoint", 30).collect()}
    want = expected_state(traffic.parse_traffic(spark.createDataFrame(rows, MESSAGES)), 30)
    assert got == want and "cicha" not in got and len(got) > 2
    held = spark.read.format("statestore").load(f"{tmp_path}/checkpoint").select("key.road_key").distinct().collect()
    # A timer fires in the batch after the one that made the road expire.
    assert parts == 1 or "cicha" not in {r.road_key for r in held}


def test_rollup_merges_batches(spark, tmp_path):
    rows = messages(6, 500)
    for k in range(3):
        spark.createDataFrame(rows[k::3], MESSAGES).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        ingest.run_stream(spark, f"{tmp_path}/in", ingest.rollup_job(), f"{tmp_path}/table", f"{tmp_path}/checkpoint", f"{tmp_path}/counts")
    got = {r.road_key: r for r in ingest.merged_rollup(spark, f"{tmp_path}/table").collect()}
    records = traffic.parse_traffic(spark.createDataFrame(rows, MESSAGES)).where("road_name is not null").select(
        road_key(F.col("road_name"), "traffic").alias("k"), "traffic_factor", "station_id", "vehicle_count").collect()
    assert set(got) == {r.k for r in records}
    for key, row in got.items():
        own = [r for r in records if r.k == key]
        counts = [r.vehicle_count for r in own if r.vehicle_count is not None]
        assert (row.measurements_count, row.traffic_factor_max) == (len(own), max(r.traffic_factor for r in own))
        assert row.stations_count == len({r.station_id for r in own})
        assert statistics.median_low(counts) <= row.vehicle_count_median <= statistics.median_high(counts)


def test_no_messages(spark, tmp_path):
    spark.createDataFrame([], MESSAGES).write.parquet(f"{tmp_path}/traffic_messages.parquet")
    assert streams.live_road_state(spark, str(tmp_path)).collect() == []
    assert streams.batchwise_road_rollup(spark, str(tmp_path)).collect() == []

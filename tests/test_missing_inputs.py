"""Inputs that may be absent or incomplete: no weather table, rejected counter files, a new stream checkpoint."""

import os

from roadflow.plans import routes
from roadflow.streaming import ingest as streams


def test_costs_without_a_weather_table(spark, data_root, tmp_path):
    for name in ("osm_elements", "traffic_messages", "speed_reports"):
        os.symlink(f"{data_root}/sf0.001/{name}.parquet", tmp_path / f"{name}.parquet")
    factors = routes.edge_costs(spark, str(tmp_path)).select("weather_factor").distinct().collect()
    assert [r.weather_factor for r in factors] == [1.0]


def test_a_new_checkpoint_keeps_stored_batches(spark, sf001, tmp_path):
    source = tmp_path / "messages"
    all_messages = spark.read.parquet(f"{sf001}/traffic_messages.parquet")
    job = streams.traffic_job()
    stored = []
    for k, part in enumerate(all_messages.limit(600).randomSplit([1.0, 1.0], 3)):
        part.write.parquet(f"{source}-{k}")
        streams.run_stream(spark, f"{source}-{k}", job, f"{tmp_path}/table", f"{tmp_path}/checkpoint-{k}", f"{tmp_path}/counts")
        stored.append(spark.read.parquet(f"{tmp_path}/table").count())
    assert stored[1] > stored[0] > 0

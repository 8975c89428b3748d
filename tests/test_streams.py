"""Stream ingest equals the batch result and survives a restart without repeating input."""

import tempfile

from roadflow.plans import traffic
from roadflow.sources.tables import table_path
from roadflow.streaming import ingest


def test_traffic_stream_equals_batch_and_restarts(spark, sf001):
    root = tempfile.mkdtemp(prefix="roadflow-stream-test-")
    job = ingest.traffic_job()
    args = (table_path(sf001, "traffic_messages"), job, root + "/table", root + "/ckpt", root + "/counts")
    ingest.run_stream(spark, *args)
    first = spark.read.parquet(root + "/table").count()
    ingest.run_stream(spark, *args)
    assert spark.read.parquet(root + "/table").count() == first
    stored = ingest.stored_traffic(spark, root + "/table").drop("processed_at")
    batch = traffic.traffic_dedup(spark, sf001).drop("processed_at")
    assert stored.exceptAll(batch).count() == 0 and batch.exceptAll(stored).count() == 0


def test_retried_batch_replaces_its_rows(spark, sf001):
    root = tempfile.mkdtemp(prefix="roadflow-retry-test-")
    job = ingest.traffic_job()
    handle = job.handler(root + "/table", root + "/counts", None)
    batch = spark.read.parquet(table_path(sf001, "traffic_messages")).limit(200)
    handle(batch, 0)
    handle(batch, 0)
    assert spark.read.parquet(root + "/table").count() == job.transform(batch).count()


def test_empty_sources_give_empty_tables(spark, tmp_path):
    from roadflow.plans import streams

    text = "msg_offset long, msg_key string, msg_value string, msg_timestamp timestamp"
    elements = ("response_id long, element_type string, element_id long, lat double, lon double, "
                "nodes array<long>, tags map<string, string>")
    for name, schema in (("traffic_messages", text), ("weather_messages", text), ("osm_elements", elements)):
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (streams.traffic_stream_ingest, streams.traffic_batch_counts, streams.weather_stream_ingest,
                streams.weather_batch_counts, streams.ways_stream_ingest):
        assert job(spark, str(tmp_path)).collect() == []


def test_weather_and_ways_streams_equal_batch(spark, data_root):
    from pyspark.sql import functions as F

    from roadflow.plans import osm, streams, weather

    tables = f"{data_root}/sf0.001"
    for streamed, batch in ((streams.weather_stream_ingest, weather.weather_dedup), (streams.ways_stream_ingest, osm.ways_dedup)):
        got, want = (job(spark, tables).drop("processed_at") for job in (streamed, batch))
        got = got.select(*want.columns)
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty() and not want.isEmpty()
    # Every batch's counts add up to its rows.
    for counts, total in ((streams.traffic_batch_counts, "rows"), (streams.weather_batch_counts, "hours")):
        sums = counts(spark, tables).groupBy("batch_id").agg(F.sum("count").alias("n"), F.max(total).alias("total")).collect()
        assert sums and all(r.n == r.total > 0 for r in sums)

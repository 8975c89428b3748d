"""Micro-batch ingest: parse, deduplicate within the batch, store, count.

Each job reads its source as a stream from the earliest offset and handles
every micro-batch in ``foreachBatch``: empty batches are skipped; a non-empty
batch is parsed, deduplicated within the batch and written to the partition
``stream=ID/batch_id=N`` of a Parquet table with ``overwrite`` mode for that
partition only, so a retried batch replaces its own rows instead of adding them,
and a stream with a new checkpoint, whose batches count from 0 again, replaces none. Per-batch
distributions go to a second table the same way. The checkpoint lets a stopped
job resume without skipping or repeating input. No watermark is set, so late
rows are kept.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.functions.text import road_key
from roadflow.operators import osm as osm_ops
from roadflow.operators import profile
from roadflow.operators import traffic as traffic_ops
from roadflow.operators import weather as weather_ops
from roadflow.sources.messages import encode_messages, read_message_stream

# The partition that holds a table's columns before any batch.
EMPTY_BATCH = -1
FILES_PER_TRIGGER = 1000


def batch_path(spark: SparkSession, root: str, batch_id: int) -> str:
    """The partition of a batch; a stream keeps its id as long as its checkpoint."""
    stream = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"{root.rstrip('/')}/stream={stream or 'none'}/batch_id={batch_id}"


@dataclass
class BatchJob:
    """What one ingest stream does with a micro-batch."""
    transform: Callable[[DataFrame], DataFrame]
    counts: dict[str, Callable[[DataFrame], DataFrame]] = field(default_factory=dict)
    publish: Callable[[DataFrame], DataFrame] | None = None

    def handler(self, table: str, counts_root: str, messages: str | None):
        def handle(batch: DataFrame, batch_id: int) -> None:
            if batch_id != EMPTY_BATCH and batch.isEmpty():
                return
            rows = self.transform(batch).persist()
            spark = batch.sparkSession
            try:
                rows.write.mode("overwrite").parquet(batch_path(spark, table, batch_id))
                for name, build in self.counts.items():
                    build(rows).write.mode("overwrite").parquet(batch_path(spark, f"{counts_root}/{name}", batch_id))
                if self.publish is not None and messages is not None:
                    self.publish(rows).write.mode("overwrite").parquet(batch_path(spark, messages, batch_id))
            finally:
                rows.unpersist()
        return handle


def run_stream(spark: SparkSession, source: str, job: BatchJob, table: str, checkpoint: str,
               counts_root: str, messages: str | None = None, kafka_options: dict | None = None,
               max_files_per_trigger: int | None = FILES_PER_TRIGGER) -> None:
    """Consumes everything available now, then stops; rerunning resumes from the checkpoint."""
    stream = read_message_stream(spark, source, kafka_options=kafka_options,
                                 max_files_per_trigger=max_files_per_trigger)
    handle = job.handler(table, counts_root, messages)
    # Tables exist, without rows, before the first message arrives.
    handle(spark.createDataFrame([], stream.schema), EMPTY_BATCH)
    query = (stream.writeStream.foreachBatch(handle)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_batches(spark: SparkSession, root: str) -> DataFrame:
    """A per-batch table with its partition columns ``stream`` and ``batch_id``."""
    return spark.read.parquet(root)


def traffic_job() -> BatchJob:
    def transform(batch):
        return traffic_ops.dedup_traffic(traffic_ops.parse_traffic(batch))

    def counts(rows):
        total = rows.agg(F.count(F.lit(1)).alias("rows"))
        return traffic_ops.value_counts(rows, "congestion_level").crossJoin(F.broadcast(total))
    return BatchJob(transform, {"congestion_levels": counts})


def weather_job() -> BatchJob:
    def transform(batch):
        return weather_ops.dedup_weather(weather_ops.weather_hours(batch))

    def counts(rows):
        total = rows.agg(F.count(F.lit(1)).alias("hours"))
        return traffic_ops.value_counts(rows, "weather_factor").crossJoin(F.broadcast(total))
    return BatchJob(transform, {"weather_factors": counts})


def ways_job() -> BatchJob:
    def transform(batch):
        return osm_ops.dedup_ways(osm_ops.way_attributes(batch, keep_response=True), keep_response=True)

    def publish(ways):
        cols = [c for c in ways.columns if c not in ("processed_at", "response_id")]
        return encode_messages(ways, F.col("id").cast("string"), cols).select("msg_key", "msg_value")
    return BatchJob(transform, {"highway_classes": profile.highway_class_counts,
                                "flag_patterns": profile.completeness_patterns}, publish)


# Relative error of the distinct count: 1.04 / sqrt(2 ** STATION_BITS), so 5% is more than six standard errors.
STATION_BITS = 14
# A median from so large a sketch is within 0.4% of the rows at the middle, merged or not.
MEDIAN_SIZE = 800


def rollup_job() -> BatchJob:
    """A small summary of each batch per road, which merges with those of other batches."""
    def summary(batch):
        records = traffic_ops.parse_traffic(batch).where(F.col("road_name").isNotNull())
        return records.groupBy(road_key(F.col("road_name"), "traffic").alias("road_key")).agg(
            F.count(F.lit(1)).alias("measurements"), F.max("traffic_factor").alias("traffic_factor_max"),
            F.hll_sketch_agg("station_id", STATION_BITS).alias("stations"), F.count("vehicle_count").alias("counts"),
            F.kll_sketch_agg_bigint(F.col("vehicle_count").cast("long"), F.lit(MEDIAN_SIZE)).alias("vehicle_counts"))
    return BatchJob(summary)


def merged_rollup(spark: SparkSession, table: str) -> DataFrame:
    """Rollup per road over all stored summaries: exact counts and greatest factor, estimated stations and median."""
    merged = read_batches(spark, table).groupBy("road_key").agg(
        F.sum("measurements").alias("measurements_count"), F.max("traffic_factor_max").alias("traffic_factor_max"),
        F.hll_sketch_estimate(F.hll_union_agg("stations")).alias("stations_count"), F.sum("counts").alias("counts"),
        F.kll_merge_agg_bigint("vehicle_counts").alias("vehicle_counts"))
    median = F.when(F.col("counts") > 0, F.kll_sketch_get_quantile_bigint("vehicle_counts", F.lit(0.5)))
    return merged.select("road_key", "measurements_count", "traffic_factor_max", "stations_count",
                         median.cast("double").alias("vehicle_count_median"))


def stored_traffic(spark: SparkSession, table: str) -> DataFrame:
    """The stored traffic table, deduplicated once more across batches."""
    return traffic_ops.dedup_traffic(read_batches(spark, table).drop("stream", "batch_id"))


def stored_weather(spark: SparkSession, table: str) -> DataFrame:
    return weather_ops.dedup_weather(read_batches(spark, table).drop("stream", "batch_id"))


def stored_ways(spark: SparkSession, table: str) -> DataFrame:
    """Stored ways deduplicated again across batches: the copy from the newest response wins."""
    return osm_ops.dedup_ways(read_batches(spark, table).drop("stream", "batch_id"))

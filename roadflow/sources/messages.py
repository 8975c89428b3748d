"""Keyed JSON messages: encoding, decoding, publishing and subscribing.

A message table has the columns a message bus delivers: ``msg_key`` and
``msg_value`` strings plus offsets. The same frames feed a Kafka topic
(``format("kafka")``) or a message folder of Parquet files that a file
stream can read back; only the folder form runs without a Kafka connector.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def encode_messages(df: DataFrame, key: Column, value_columns: Sequence[str],
                    metadata: dict[str, Column] | None = None) -> DataFrame:
    """Adds ``msg_key`` and ``msg_value``: the value columns as JSON, with ``_metadata`` if given.

    NULL fields are omitted from the JSON, so decoding with the same schema gives them back as NULL.
    """
    fields = [F.col(c) for c in value_columns]
    if metadata:
        fields.append(F.struct(*[v.alias(k) for k, v in metadata.items()]).alias("_metadata"))
    return df.withColumn("msg_key", key).withColumn("msg_value", F.to_json(F.struct(*fields)))


def decode_messages(df: DataFrame, schema: StructType, value: str = "msg_value") -> DataFrame:
    """Parses the JSON value; malformed values decode to all-NULL fields."""
    return df.withColumn("_data", F.from_json(F.col(value), schema))


def write_messages(df: DataFrame, sink: str, topic: str | None = None, mode: str = "append",
                   kafka_options: dict | None = None) -> None:
    """Publishes ``msg_key`` and ``msg_value``: to Kafka when options are given, else to a folder."""
    frame = df.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
    if kafka_options:
        writer = frame.write.format("kafka").options(**kafka_options)
        if topic:
            writer = writer.option("topic", topic)
        writer.save()
        return
    df.select("msg_key", "msg_value").write.mode(mode).parquet(sink)


def read_message_stream(spark: SparkSession, source: str, schema: StructType | None = None,
                        kafka_options: dict | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Subscribes to a topic from the earliest offset, or streams a message folder.

    Either way the frame has ``msg_key`` and ``msg_value`` as strings.
    """
    if kafka_options:
        raw = (spark.readStream.format("kafka").options(**kafka_options)
               .option("subscribe", source).option("startingOffsets", "earliest").load())
        return raw.select(F.col("key").cast("string").alias("msg_key"),
                          F.col("value").cast("string").alias("msg_value"),
                          F.col("offset").alias("msg_offset"), F.col("timestamp").alias("msg_timestamp"))
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if schema is None:
        schema = spark.read.parquet(source).schema
    return reader.schema(schema).parquet(_stream_path(source))


def _stream_path(source: str) -> str:
    """A file stream lists a folder; a single Parquet file is matched by a one-file glob instead."""
    name = source.rstrip("/").rsplit("/", 1)[-1]
    if name.endswith(".parquet"):
        return source.rstrip("/")[:-1] + "[" + source.rstrip("/")[-1] + "]"
    return source

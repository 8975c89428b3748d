"""Corpus jobs over a folder of tables: each takes ``(spark, tables_dir)`` and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm import credentials, licences, mixing, neighbours, packing, passages, quality, scoring, sharding, simhash, suffixes
from roadflow.session import show_package


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    show_package(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _table(spark, tables_dir, "documents")


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures and the verdict of the quality rules for every document."""
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return quality.assess(_documents(spark, tables_dir), measures).select(
        "doc_id", *measures, failed.alias("base_failed"), "kept")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.link_documents(_documents(spark, tables_dir)).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of all documents with their places in training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(_documents(spark, tables_dir), tokenizer).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
        "sequence_length", "step_id")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by known form, a digest of those, and all spans."""
    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return credentials.scan(_documents(spark, tables_dir)).select(
        "doc_id", *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")),
        F.sha2(joined(of("assign", "access", "hex")), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources takes of every document."""
    return mixing.mix(_documents(spark, tables_dir)).withColumn(
        "_row", F.explode(F.sequence(F.lit(1).cast("long"), "n"))).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def vector_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate links and groups of all embeddings of the same label."""
    return neighbours.link_vectors(_table(spark, tables_dir, "embeddings")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A shard and a place in it for every document, with equal row counts."""
    return sharding.shard_documents(_documents(spark, tables_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def licence_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that every document names or quotes."""
    place = F.transform("places", lambda p: p["word"])
    phrases = F.array_sort(F.array_distinct(F.transform("places", lambda p: p["label"])))
    return licences.scan(_documents(spark, tables_dir)).select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min(place).alias("first_word"),
        F.array_max(place).alias("last_word"), F.array_join(phrases, ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without its repeated passages of 35 words."""
    return passages.remove_repeated(_documents(spark, tables_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without strings of 50 bytes that a document with a smaller id has."""
    return suffixes.remove_repeated(_documents(spark, tables_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probabilities of all documents by a language model that learned from nine tenths of them.

    The other tenth, chosen by the checksum of its ids, is ``held_out``.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return scoring.score_texts(_documents(spark, tables_dir), ~held_out).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

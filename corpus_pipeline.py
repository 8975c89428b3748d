"""Prepares a folder's ``documents`` for training: filter, deduplicate, redact, mix and pack.

``STAGES`` lists the steps; each takes ``(spark, docs, tables_dir)``, works on all rows that the step
before it kept, and returns a DataFrame. All but the last return the columns of ``documents``. ``run``
applies them in order and writes every step's result as Parquet in the shared folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from roadflow.llm import credentials, mixing, packing, quality, simhash
from roadflow.session import show_package, stage


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality.keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints (3-word shingles) link at 2 bits or fewer."""
    return simhash.keep_one(docs, shingle=3, radius=2)


def secret_scan(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their secrets taken out."""
    return credentials.redact(docs)


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources take them."""
    return mixing.mixed(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of the documents in pieces, with their places in training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("secret scan", secret_scan),
    ("source mix", source_mix),
    ("packed sequences", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` of ``tables_dir``."""
    show_package(spark)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

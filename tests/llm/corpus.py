"""Small corpora for the tests; all texts are made up."""

import random

from pyspark.sql import types as T

SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()), T.StructField("n_chars", T.LongType()),
    T.StructField("kept", T.StringType()), T.StructField("label", T.StringType()), T.StructField("size", T.StringType())])
VOCABULARY = [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "Ru", "té") for b in ("na", "so", "vi", "pu") for c in ("", "r", "st,", "n.")]


def prose(seed: int, size: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(VOCABULARY) for _ in range(size))


def documents(spark, texts, ids=None, sources=None):
    """A documents table with clashing extra columns; ids count from 0 and sources are one unless given."""
    ids = range(len(texts)) if ids is None else ids
    rows = [(i, t, "en", s, None if t is None else len(t), "extra", None, "x")
            for i, t, s in zip(ids, texts, sources or ["web"] * len(texts))]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts():
    """Empty, blank, NULL, repeated, very long and oddly spaced texts."""
    base = prose(1, 120)
    return [base, base, None, "", " \n\t ", "one", "two words", prose(2, 30_000), base + " more", base.upper(),
            "nb space \x0bline\x0cfeed\r\n end", "x" * 50_000, None, "", prose(3, 80)]

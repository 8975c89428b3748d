import math
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roadflow.llm import blocks, scoring
from tests.llm.corpus import documents, odd_texts, prose


def learning():
    return F.crc32(F.col("doc_id").cast("string")) % 10 != 0


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def plain(texts, order, strength):
    """Tokens, known tokens and both scores of every text, by counting runs of tokens in plain dictionaries."""
    learning = [tokens(t) for k, t in enumerate(texts) if zlib.crc32(str(k).encode()) % 10]
    runs = Counter(tuple(t[k:k + n]) for t in learning for n in range(1, order + 1) for k in range(len(t) - n + 1))
    total, distinct = sum(map(len, learning)), len({t for text in learning for t in text})

    def chance(run):
        if len(run) == 1:
            return (runs[run] + 0.1) / (total + 0.1 * (distinct + 1))
        return (runs[run] + strength * chance(run[1:])) / (runs[run[:-1]] + strength)

    for text in texts:
        t = tokens(text)
        yield (len(t), sum(runs[x,] > 0 for x in t), total, sum(math.log10(chance((x,))) for x in t),
               sum(math.log10(chance(tuple(t[max(0, k - order + 1):k + 1]))) for k in range(len(t))))


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_plain_counting(spark, monkeypatch, order):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(blocks, "BUCKET_BYTES", 90_000)
    monkeypatch.setattr(blocks, "SLICE_BYTES", 100_000)
    texts = odd_texts() + [prose(k, 40) for k in range(40)] + ["unseen words only here"] * 2
    rows = scoring.score_texts(documents(spark, texts), learning(), order, 5.0).collect()
    got = {r["doc_id"]: tuple(r)[1:] for r in rows}
    assert len(rows) == len(texts)
    for k, want in enumerate(plain(texts, order, 5.0)):
        assert got[k][:3] == want[:3]
        assert got[k][3:] == pytest.approx(want[3:], rel=1e-9)


def test_held_out_texts_are_likelier_than_by_single_tokens(spark):
    """Texts that follow a fixed order of words are predicted from the word before."""
    cycle = prose(5, 50).split()
    texts = [" ".join((cycle * 3)[k % 50:k % 50 + 60]) for k in range(200)]
    out = scoring.score_texts(documents(spark, texts), learning()).where(~learning())
    base, score = out.agg(F.sum("base_score"), F.sum("score")).first()
    assert score > 0.5 * base


def test_no_documents_and_no_learning_texts(spark):
    docs = documents(spark, ["a b", None])
    assert scoring.score_texts(docs.where("false"), learning()).collect() == []
    rows = {r["doc_id"]: r for r in scoring.score_texts(docs, F.lit(None).cast("boolean")).collect()}
    assert (rows[0]["train_tokens"], rows[0]["n_known"], rows[0]["n_tokens"]) == (0, 0, 3)
    assert rows[0]["score"] == rows[0]["base_score"] == 0


def test_memory_of_a_block_stays_near_the_size_of_its_texts():
    """Two workers share an executor, so what a task keeps for each token has to be small."""
    texts = [prose(k, 2000) for k in range(100)]
    runs = scoring._Runs(pa.table({"text": texts}), 2)
    tracemalloc.start()
    model = scoring.Automaton(runs, np.ones(sum(len(level.hashes) for level in runs.levels), np.int64), 1000, 100, 5.0)
    kept = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    per_run = sum(len(level.hashes) for level in runs.levels)
    assert model and kept < 20 * per_run + 4 * len(runs.tokens)
    assert sum(level.ids.nbytes for level in runs.levels) <= 8 * len(runs.tokens)

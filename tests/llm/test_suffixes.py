import numpy as np
import pyarrow as pa

from roadflow.llm import blocks, suffixes
from tests.llm.corpus import documents, odd_texts, prose


def plain(ids, texts, length):
    data = [(t or "").encode() for t in texts]
    least = {}
    for i, d in zip(ids, data):
        for k in range(len(d) - length + 1):
            if i is not None:
                least[d[k:k + length]] = min(i, least.get(d[k:k + length], i))
    for i, d in zip(ids, data):
        gone = np.zeros(len(d) + 1, int)
        for k in range(len(d) - length + 1):
            if i is not None and least[d[k:k + length]] < i:
                gone[k:k + length] = 1
        kept = bytes(c for c, g in zip(d, gone) if not g)
        yield i, len(d), int(gone.sum()), int((np.diff(gone, prepend=0) == 1).sum()), kept


def test_known_strings_are_removed(spark, monkeypatch):
    monkeypatch.setattr(suffixes, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(blocks, "BUCKET_BYTES", 90_000)
    monkeypatch.setattr(blocks, "SLICE_BYTES", 100_000)
    monkeypatch.setattr(suffixes, "ROWS_AT_ONCE", 500)
    shared = prose(50, 30)
    texts = [t if t is None or len(t) < 20_000 else t[:20_000] for t in odd_texts()] + [
        f"{prose(k, 5 + k)} {shared[k:]} {prose(99 + k, 20)}" for k in range(30)] + [
        shared, shared[:50], shared[3:52], "ab" * 60, "ab" * 40, "b" + "ab" * 30, shared[:80] + shared[:80], "é" * 60, "é" * 26,
        shared[40:100] + shared[:60]]
    ids = [(k * 7) % 101 for k in range(len(texts))]
    ids[4], ids[20], ids[21], ids[-1] = None, None, ids[22], ids[-2]
    got = [(*r[:-1], bytes(r[-1])) for r in suffixes.remove_repeated(documents(spark, texts, ids)).collect()]
    assert sorted(got, key=str) == sorted(plain(ids, texts, 50), key=str)


def test_an_anchor_with_too_many_tuples_is_split(spark, monkeypatch):
    monkeypatch.setattr(suffixes, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(suffixes, "ROWS_AT_ONCE", 20)
    footer = "All rights reserved by the makers of this small test, see the back page."
    texts = [f"{prose(k, 20)}{footer}{prose(1000 + k, 20)}" for k in range(400)] + [f"{prose(k % 7, 9)}{footer[k % 30:]}" for k in range(200)]
    ids = [(k * 7) % 601 for k in range(len(texts))]
    split = []
    monkeypatch.setattr(suffixes, "stage", lambda df, name, plain=suffixes.stage: split.append(name) or plain(df, name))
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "10")
    try:
        got = [(*r[:-1], bytes(r[-1])) for r in suffixes.remove_repeated(documents(spark, texts, ids)).collect()]
    finally:
        spark.conf.set(size, before)
    assert sorted(got) == sorted(plain(ids, texts, 50))
    assert split.count("induced") > 3


def test_induced_strings_match_all_pairs():
    draw = np.random.default_rng(2)
    gram, length, rows = 4, 8, []
    for _ in range(300):
        anchor = int(draw.integers(0, 3))
        after = bytes([anchor] * gram) + bytes(draw.integers(0, 2, draw.integers(0, 5)).tolist())
        rows.append((anchor, after, bytes(draw.integers(0, 2, draw.integers(0, 5)).tolist()), int(draw.integers(0, 40))))
    rows.sort()
    found = suffixes.induce(np.array([r[0] for r in rows]), pa.array([r[1] for r in rows], pa.binary()),
                            pa.array([r[2] for r in rows], pa.binary()), np.array([r[3] for r in rows]), length)
    strings = [{k: (r[2][:k][::-1] + r[1])[:length] for k in range(len(r[2]) + 1) if k + len(r[1]) >= length} for r in rows]
    want = [sum(1 << k for k, s in own.items() if any(o.get(k) == s and q[0] == r[0] and q[3] < r[3] for o, q in zip(strings, rows)))
            for own, r in zip(strings, rows)]
    assert found.tolist() == want


def test_no_documents(spark):
    assert suffixes.remove_repeated(documents(spark, ["a"]).where("false")).collect() == []

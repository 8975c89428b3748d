import re
from collections import Counter

from roadflow.llm import blocks, passages
from tests.llm.corpus import documents, odd_texts, prose


def plain(texts, window):
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[k:k + window]) for w in split for k in range(len(w) - window + 1))
    for w in split:
        gone = {k + d for k in range(len(w) - window + 1) if seen[tuple(w[k:k + window])] > 1 for d in range(window)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        yield len(w), len(gone), kept


def test_repeated_windows_are_removed(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(blocks, "BUCKET_BYTES", 90_000)
    monkeypatch.setattr(blocks, "SLICE_BYTES", 100_000)
    shared, edge = prose(50, 60), prose(51, 35)
    texts = odd_texts() + [f"{prose(k, 30 + k)} {shared} {prose(99 + k, 40)}" for k in range(30)] + [
        edge, "x " + edge, edge.rsplit(" ", 1)[0], "same " * 90, f"{prose(7, 50)} {prose(8, 9)} {prose(7, 50)}", "tick tock " * 17 + "end",
        shared.replace(" ", "\n\t")]
    rows = passages.remove_repeated(documents(spark, texts)).collect()
    got = {r["doc_id"]: tuple(r)[1:] for r in rows}
    assert len(rows) == len(texts)
    assert [got[k] for k in range(len(texts))] == list(plain(texts, 35))


def test_no_documents(spark):
    assert passages.remove_repeated(documents(spark, ["a"]).where("false")).collect() == []

import zlib
from collections import Counter, defaultdict

from roadflow.llm import sharding
from tests.llm.corpus import documents, odd_texts, prose


def test_counts_are_even_and_equal_texts_meet(spark):
    texts = odd_texts() + [prose(k // 3, 30) for k in range(300)] + ["hot"] * 150 + [prose(1000 + k, 9) for k in range(200)]
    ids = [None if k % 97 == 5 else k // 2 if k % 89 == 1 else k for k in range(len(texts))]
    rows = sharding.shard_documents(documents(spark, texts, ids), shards=7).collect()
    want = Counter((i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in zip(ids, texts))
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in rows) == want
    slots, shards = defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        shards[r["text_crc32"]].add(r["shard"])
    assert sorted(slots) == list(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    linked = [t for t, n in Counter(zlib.crc32((t or "").encode()) for t in texts).items() if 1 < n < 50]
    assert sum(len(shards[t]) == 1 for t in linked) >= 0.9 * len(linked)


def test_few_rows_and_none(spark):
    docs = documents(spark, ["a", "a", None])
    assert len({r["shard"] for r in sharding.shard_documents(docs).collect()}) == 3
    assert sharding.shard_documents(docs.where("false")).collect() == []

from collections import defaultdict

import pytest

from roadflow.llm import mixing
from tests.llm.corpus import documents, odd_texts, prose


def plain_targets(sizes):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    target, left, free = {}, sum(sizes.values()), set(names)
    while free:
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if share[s] > 3 * sizes[s]}
        if not over:
            return target | share
        for s in over:
            target[s] = 3 * sizes[s]
        left -= sum(target[s] for s in over)
        free -= over
    return target


@pytest.mark.parametrize("group_rows", [16, 1 << 13])
def test_sources_come_near_their_targets(spark, monkeypatch, group_rows):
    monkeypatch.setattr(mixing, "GROUP_ROWS", group_rows)
    monkeypatch.setattr(mixing, "FAN_IN", 3)
    texts = [prose(k, 1 + k * 7 % 90) for k in range(600)] + odd_texts()[:6]
    sources = [("big", "big", "big", "a", "b", None, "ü")[k % 7] if k % 50 else "tiny" for k in range(len(texts))]
    docs = documents(spark, texts, sources=sources)
    rows = mixing.mix(docs, seed=3).collect()
    size, taken, target, largest = defaultdict(int), defaultdict(int), {}, defaultdict(int)
    for r in rows:
        assert r["size"] == len((texts[r["doc_id"]] or "").split()) and 0 <= r["copies"] <= 3
        size[r["source"]] += r["size"]
        taken[r["source"]] += r["copies"] * r["size"]
        largest[r["source"]] = max(largest[r["source"]], r["size"])
        target[r["source"]] = r["target"]
    assert len(rows) == len(texts)
    assert target == pytest.approx(plain_targets(size))
    assert all(abs(taken[s] - target[s]) <= largest[s] + 1e-6 for s in target)
    assert sorted(map(str, mixing.mix(docs, seed=3).collect())) == sorted(map(str, rows))


def test_rows_are_repeated_and_dropped(spark):
    docs = documents(spark, [prose(k, 20) for k in range(40)] + [None, prose(0, 20)], [*range(40), 40, 0],
                     ["a"] * 4 + ["b"] * 16 + [None] * 22)
    copies = {r["doc_id"]: r["copies"] for r in mixing.mix(docs).where("source is not null").collect()}
    out = mixing.mixed(docs)
    assert out.schema == docs.schema
    counts = {r["doc_id"]: r["count"] for r in out.where("source is not null").groupBy("doc_id").count().collect()}
    assert counts == {k: v for k, v in copies.items() if v}
    assert mixing.mix(docs.where("false")).collect() == [] and mixing.mixed(docs.where("false")).collect() == []

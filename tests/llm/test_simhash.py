import re

import numpy as np
import xxhash

from roadflow.llm import simhash
from roadflow.llm.components import components
from tests.llm.corpus import documents, odd_texts, prose


def plain_fingerprint(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius):
    """The smallest place that links reach from each place."""
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= radius and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_groups_match_all_pairs(spark):
    long = prose(1, 400)
    texts = odd_texts() + [long, long + " end", "new " + long, long.replace("ka", "KA")] + [prose(s, 60) for s in range(30)]
    prints = [plain_fingerprint(t) for t in texts]
    got = {r["doc_id"]: r for r in simhash.link_documents(documents(spark, texts)).collect()}
    assert [got[i]["fingerprint"] % 2 ** 64 for i in range(len(texts))] == prints
    assert [got[i]["component_id"] for i in range(len(texts))] == plain_groups(prints, 2)


def test_bit_slices_find_every_close_pair():
    draw = np.random.default_rng(3)
    prints = draw.integers(0, 1 << 63, 300, dtype=np.uint64)
    flips = np.uint64(1) << draw.integers(0, 64, (3, 300)).astype(np.uint64)
    prints = np.concatenate([prints, prints ^ flips[0], prints ^ flips[0] ^ flips[1], prints ^ flips[0] ^ flips[1] ^ flips[2]])
    for radius in (0, 1, 2, 3, 5):
        i, j = simhash.close_pairs(prints.view(np.int64), np.full(len(prints), len(prints)), radius)
        near = np.bitwise_count(prints[:, None] ^ prints) <= radius
        assert set(zip(i.tolist(), j.tolist())) == {(a, b) for a, b in np.argwhere(near).tolist() if a < b}


def test_large_buckets_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 4)
    prints = [1 << b for b in range(40)] + [0] + [(1 << 50) | 1 << b for b in range(10)]
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    labels = {r["node"]: r["label"] for r in components(simhash.near_links(table)).collect()}
    assert {labels.get(p, p) for p in prints} == {0}


def test_one_row_of_each_group_stays(spark):
    long = prose(1, 300)
    docs = documents(spark, [long, long, long, prose(2, 90), None, "", prose(3, 70), prose(3, 70)],
                     [5, 5, 9, 7, 3, 8, None, None])
    kept = simhash.keep_one(docs)
    assert kept.schema == docs.schema
    assert sorted((r["doc_id"] or -1) for r in kept.collect()) == [-1, 3, 5, 7]
    assert simhash.keep_one(docs.where("false")).count() == 0


def test_groups_with_shared_or_missing_ids_keep_one_row_each(spark):
    long = prose(1, 400)
    near = [long, long + " end"]
    assert (plain_fingerprint(near[0]) ^ plain_fingerprint(near[1])).bit_count() <= 2
    docs = documents(spark, [prose(2, 90), prose(3, 90), *near], [5, 5, None, None])
    kept = [(r["doc_id"], r["text"]) for r in simhash.keep_one(docs).collect()]
    assert len(kept) == 3 and {(5, prose(2, 90)), (5, prose(3, 90))} < set(kept)


def test_components_follow_long_chains(spark):
    chain = [(k, k + 1) for k in range(60)] + [(100, 103), (103, 101), (7, 7), (200, 200)]
    labels = {r["node"]: r["label"] for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert labels == {k: 0 for k in range(1, 61)} | {101: 100, 103: 100}

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from roadflow.llm import packing
from tests.llm.corpus import documents, odd_texts, prose


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_give_back_every_document(spark, tokenizer):
    texts = odd_texts() + ["Don't stop. A.B,, 12.5 x1. Œuvre İstanbul ΣΑΣ. éa <|endoftext|>. can't've", prose(9, 9000)]
    whole = Tokenizer.from_file(tokenizer)
    ids = [np.array([*whole.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for t in texts]
    rows = packing.pack_documents(documents(spark, texts), tokenizer).collect()
    documents_at, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r["doc_tokens"] == len(ids[r["doc_id"]])
        assert bytes(r["ids"]) == ids[r["doc_id"]][r["start"]:r["start"] + r["length"]].tobytes()
        documents_at[r["doc_id"]].append((r["start"], r["length"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"], r["sequence_length"]))
    for doc, own in enumerate(ids):
        assert _end(documents_at[doc]) == len(own)
    for parts in sequences.values():
        size = parts[0][2]
        assert _end([p[:2] for p in parts]) == size <= 4096 and size & (size - 1) == 0


def _end(parts):
    """The end of parts that follow each other without a gap."""
    at = 0
    for start, length in sorted(parts):
        assert start == at and length > 0
        at += length
    return at


def test_most_documents_stay_whole():
    lengths = np.random.default_rng(1).integers(1, 3000, 2000).tolist()
    placed, sizes = packing.pack(lengths)
    assert sum(sizes) == sum(lengths) and max(sizes) == 4096
    assert len({p[0] for p in placed if p[2] < lengths[p[0]]}) < 0.5 * len(lengths)
    cost = np.bincount(packing.steps(np.array(sizes)), np.array(sizes))
    assert cost.max() - cost.min() <= 4096 * 2


def test_no_documents(spark, tokenizer):
    assert packing.pack_documents(documents(spark, ["a"]).where("false"), tokenizer).collect() == []

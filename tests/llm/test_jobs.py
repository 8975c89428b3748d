"""The corpus jobs and the pipeline read a folder of tables and return digests of what their operators found."""

import hashlib
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from roadflow.llm import jobs
from tests.llm import test_passages, test_simhash
from tests.llm.corpus import documents, odd_texts, prose


@pytest.fixture(scope="module")
def texts():
    shared = prose(60, 50)
    return odd_texts() + [f"{prose(k, 60)} {shared}" for k in range(6)]


@pytest.fixture(scope="module")
def tables(spark, texts, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    documents(spark, texts, sources=[("web", "books", None)[k % 3] for k in range(len(texts))]).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def test_repeated_passages(spark, texts, tables):
    got = {r["doc_id"]: tuple(r)[1:] for r in jobs.repeated_passages(spark, tables).collect()}
    want = [(n, gone, hashlib.sha256(kept.encode()).hexdigest()) for n, gone, kept in test_passages.plain(texts, 35)]
    assert [got[k] for k in range(len(texts))] == want


def test_near_duplicates(spark, texts, tables):
    got = {r["doc_id"]: r for r in jobs.near_duplicates(spark, tables).collect()}
    prints = list(map(test_simhash.plain_fingerprint, texts))
    assert [got[k]["fingerprint"] for k in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [got[k]["component_id"] for k in range(len(texts))] == test_simhash.plain_groups(prints, 2)


def test_text_scores(spark, texts, tables):
    rows = jobs.text_scores(spark, tables).collect()
    assert {r["doc_id"]: r["held_out"] for r in rows} == {k: zlib.crc32(str(k).encode()) % 10 == 0 for k in range(len(texts))}


def test_pipeline_keeps_whole_clean_texts(spark, texts, tables):
    """The packed pieces decode to the texts that the stages before kept, each as often as the mix takes it."""
    pieces = corpus_pipeline.run(spark, tables).select("doc_id", "start", "length", "ids").collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert pieces
    whole = {k: np.array([*tokenizer.encode(texts[k], add_special_tokens=False).ids, 2], np.uint32) for k in {p["doc_id"] for p in pieces}}
    for p in pieces:
        assert p["ids"] == whole[p["doc_id"]][p["start"]:p["start"] + p["length"]].tobytes()
    for doc_id, ids in whole.items():
        assert sum(p["length"] for p in pieces if p["doc_id"] == doc_id) % len(ids) == 0
    # Of the first text and its copy one stays; blank, NULL and very short ones go.
    kept = {p["doc_id"] for p in pieces}
    assert len(kept & {0, 1}) == 1 and not kept & {2, 3, 4, 5, 6}

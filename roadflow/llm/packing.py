"""Packing of tokenized documents into training sequences of several lengths.

Every document is routed to the smallest context size that holds it; longer ones first give full
sequences of the largest size. Each size is then packed, largest first: the room that a document
leaves in its sequence is filled with documents of the smaller sizes, whole where they fit, and the
last one is cut at the sequence's end. What remains when no document is left is cut into powers of
two, so no sequence holds padding. Sequences of each size are dealt evenly over steps of about
``STEP_TOKENS`` tokens, so steps cost the same.

Each task packs what it reads, in pieces of bounded size. Nothing is shuffled.
"""

from __future__ import annotations

import os
from collections import deque
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from roadflow.llm.text import filled, pieces, words

TIERS = (4096, 2048, 1024, 512, 256)
STEP_TOKENS = 64 * 4096
END_ID = 2
TOKENIZE_BYTES = 24 << 20
WORDS_A_CALL = 500
LATIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]*$"


@cache
def _tokenizers(path: str) -> tuple[Tokenizer, Tokenizer, np.ndarray]:
    """The tokenizer, the same for lower-case Latin words apart by spaces, and which ids end a word."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    whole, plain = Tokenizer.from_file(path), Tokenizer.from_file(path)
    plain.normalizer = normalizers.Lowercase()
    plain.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    last = np.zeros(whole.get_vocab_size(), bool)
    last[[i for t, i in whole.get_vocab().items() if t.endswith("</w>")]] = True
    return whole, plain, last


class TokenTable:
    """Token ids of the distinct words of some texts, each encoded once.

    The tokenizer never joins characters across white space, so a text's ids are those of its words.
    A word of Latin letters with full stops or commas behind it is encoded in two parts, as the
    tokenizer splits there too; other words are encoded as they are.
    """

    def __init__(self, texts: pa.Array, path: str, end_id: int = END_ID):
        whole, plain, last = _tokenizers(path)
        found, bounds = words(texts)
        coded = found.dictionary_encode()
        distinct = coded.dictionary
        simple = pc.match_substring_regex(distinct, LATIN_WORD)
        latin, simple = distinct.filter(simple), simple.to_numpy(zero_copy_only=False)
        cores = pc.utf8_lower(pc.ascii_rtrim(latin, characters=".,")).dictionary_encode()
        tails = pc.replace_substring_regex(latin, "^[^.,]+", "").dictionary_encode()
        listed = cores.dictionary.to_pylist()
        lines = [" ".join(listed[k:k + WORDS_A_CALL]) for k in range(0, len(listed), WORDS_A_CALL)]
        ids = [np.concatenate([np.empty(0, np.int64), *(
            np.array(e.ids) for e in plain.encode_batch_fast(lines, add_special_tokens=False))])]
        ends = [np.flatnonzero(last[ids[0].astype(np.int64)]) + 1]
        others = [*tails.dictionary.to_pylist(), *distinct.filter(pa.array(~simple)).to_pylist()]
        encoded = [e.ids for e in whole.encode_batch_fast(others, add_special_tokens=False)] + [[end_id], []]
        ids.append(np.array([i for e in encoded for i in e]))
        ends.append(len(ids[0]) + np.cumsum([len(e) for e in encoded]))
        self.ids, ends = np.concatenate(ids).astype("<u4"), np.concatenate(ends).astype(np.int64)
        self.begin, self.size = np.concatenate(([0], ends[:-1])), np.diff(ends, prepend=0)
        # Two entries for each distinct word: the word itself and the marks behind it.
        entry = np.full((len(distinct) + 1, 2), len(ends) - 1)
        entry[:-1][simple, 0] = cores.indices.to_numpy()
        entry[:-1][simple, 1] = len(listed) + tails.indices.to_numpy()
        entry[:-1][~simple, 0] = len(listed) + len(tails.dictionary) + np.arange((~simple).sum())
        entry[-1, 0] = len(ends) - 2
        self.entry, self.word, self.bounds = entry, coded.indices.to_numpy(), bounds
        sizes = self.size[entry].sum(axis=1)
        total = np.concatenate(([0], np.cumsum(sizes[self.word])))
        self.lengths = total[bounds[1:]] - total[bounds[:-1]] + 1

    def __getitem__(self, text: int) -> np.ndarray:
        """The ids of one text, with the end id behind them."""
        entry = self.entry[np.append(self.word[self.bounds[text]:self.bounds[text + 1]], len(self.entry) - 1)].ravel()
        size = self.size[entry]
        return self.ids[np.arange(size.sum()) + np.repeat(self.begin[entry] - np.cumsum(size) + size, size)]


def pack(lengths: list[int], tiers: tuple[int, ...] = TIERS) -> tuple[list[tuple], list[int]]:
    """Pieces ``(document, start, length, sequence, offset)`` and the length of every sequence."""
    placed, sizes = [], []
    waiting: dict[int, deque] = {t: deque() for t in tiers}

    def route(doc: int, start: int, length: int) -> None:
        waiting[next(t for t in reversed(tiers) if t >= length)].append((doc, start, length))

    def lay(parts: list[tuple], bins: list[int]) -> None:
        """Puts parts end to end into sequences of the given lengths, cut where a sequence ends."""
        left = deque(parts)
        for room in bins:
            offset = 0
            while offset < room:
                doc, start, length = left.popleft()
                if length > room - offset:
                    left.appendleft((doc, start + room - offset, length - room + offset))
                    length = room - offset
                placed.append((doc, start, length, len(sizes), offset))
                offset += length
            sizes.append(room)

    for doc, length in enumerate(lengths):
        whole = length // tiers[0] * tiers[0]
        for start in range(0, whole, tiers[0]):
            lay([(doc, start, tiers[0])], [tiers[0]])
        if length > whole:
            route(doc, whole, length - whole)
    for tier in tiers:
        while waiting[tier]:
            parts, room = [], tier
            while room:
                fits = next((t for t in tiers if t <= room and waiting[t]), None)
                source = fits or next((t for t in reversed(tiers) if t <= tier and waiting[t]), None)
                if source is None:
                    break
                if not parts:
                    source = tier
                doc, start, length = waiting[source].popleft()
                if length > room:
                    route(doc, start + room, length - room)
                    length = room
                parts.append((doc, start, length))
                room -= length
            filled_to = tier - room
            lay(parts, [1 << k for k in reversed(range(filled_to.bit_length())) if filled_to >> k & 1])
    return placed, sizes


def steps(sizes: np.ndarray, step_tokens: int = STEP_TOKENS) -> np.ndarray:
    """A step for each sequence: every size is spread evenly, so steps hold about equally many tokens."""
    order = np.argsort(-sizes, kind="stable")
    out = np.empty(len(sizes), np.int64)
    out[order] = np.arange(len(sizes)) % max(1, round(int(sizes.sum()) / step_tokens))
    return out


def pack_documents(docs: DataFrame, tokenizer: str, tiers: tuple[int, ...] = TIERS) -> DataFrame:
    """One row for each piece of a document, with its place in a sequence.

    ``doc_id``, ``start``, ``length``, ``ids`` (the piece's token ids as little-endian 32-bit
    numbers), ``doc_tokens``, ``sequence_id``, ``offset``, ``sequence_length`` and ``step_id``.
    ``tokenizer`` is the path of a tokenizer file that every executor has. A NULL or empty text is
    one end id; NULL and repeated ids are packed row by row; other columns are ignored; an empty
    table gives an empty result. A sequence is the ids of its pieces in the order of ``offset``.
    """
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "sequence_length",
             "step_id"]

    def run(batches):
        sequence = step = TaskContext.get().partitionId() << 33
        for batch in pieces(batches, limit=TOKENIZE_BYTES):
            table = TokenTable(filled(batch.column("text")), tokenizer)
            placed, sizes = pack(table.lengths.tolist(), tiers)
            placed.sort()
            cut, last, ids = [], -1, None
            for doc, start, length, _, _ in placed:
                if doc != last:
                    last, ids = doc, table[doc]
                cut.append(ids[start:start + length].tobytes())
            doc, start, length, own, offset = np.array(placed, np.int64).T
            sizes = np.array(sizes, np.int64)
            of = steps(sizes)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc)), *map(pa.array, (
                    start, length, pa.array(cut, pa.binary()), table.lengths[doc], sequence + own, offset, sizes[own],
                    step + of[own]))], names)
            sequence += len(sizes)
            step += int(of.max()) + 1

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
                       ).mapInArrow(run, ", ".join(f"{n} {'binary' if n == 'ids' else 'long'}" for n in names))

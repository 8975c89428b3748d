"""Log-probabilities of texts by an n-gram model that is walked as a weighted backoff automaton.

Runs of one to ``order`` tokens are counted over all learning texts. Every run short enough to be a context is
a state; an arc for each counted run leads on with the smoothed probability of its last token, and where a
token has no arc, a failure arc leads to the state without the first token, for its own weight. A text is
read once from left to right: the walk carries the state and adds up the logarithms.

No task holds the whole model. Each block of documents sends its distinct runs with their counts to slices of
the hash space, where the counts of all blocks are added, and gets the totals of its own runs back. From
these it builds the part of the automaton that its texts can reach. A block sends a run once, however
often it has it.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.llm.blocks import BASES, mixed_bits, store_blocks
from roadflow.llm.text import LOWER, filled, owner, per_text, pieces, translated, words
from roadflow.session import stage

ORDER = 2
#: A context's own counts weigh as much as the shorter context's estimate when they reach this number.
STRENGTH = 200.0
#: Added to the count of every token, so that unknown ones have a probability.
FLOOR = 0.1
END = 0
#: There are more distinct runs than tokens, so they go to so many times as many slices.
LONGER_SLICES = 4
#: Longer runs are known by so many bits of their hash, and one more for each doubling of the corpus: about
#: one count in a million then includes that of another run. Single tokens keep all 64 bits.
LONGER_BITS = 44
#: Texts are cut into words so many bytes at a time, as the words take several times their size.
WORD_BYTES = 1 << 20
SENT = "slice long, block long, keys binary, counts binary"
TOTALS = "slice long, block long, totals binary, tokens long, distinct long"


class _Level:
    """Distinct runs of one length in a block: ``ids`` by place of the last token, -1 where a text is too short."""

    def __init__(self, ids: np.ndarray, prefix: np.ndarray, word: np.ndarray, suffix: np.ndarray, hashes: np.ndarray):
        self.ids, self.prefix, self.word, self.suffix, self.hashes = ids, prefix, word, suffix, hashes


def _tokens(docs: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of all tokens, each text closed by ``END``, the bounds of the texts, and a hash for each number."""
    coded, sizes = [], [np.zeros(1, np.int64)]
    for piece in pieces(docs.select(["text"]).to_batches(), limit=WORD_BYTES):
        found, bounds = words(translated(filled(piece["text"]), LOWER))
        coded.append(found.dictionary_encode())
        sizes.append(np.diff(bounds))
    coded, bounds = pa.chunked_array(coded).unify_dictionaries(), np.cumsum(np.concatenate(sizes))
    numbers = np.concatenate([chunk.indices.to_numpy() for chunk in coded.chunks]) + np.int32(1)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, chain([" "], map(pa.StringScalar.as_py, coded.chunk(0).dictionary))), np.uint64)
    return np.insert(numbers, bounds[1:], END), bounds + np.arange(len(bounds)), hashes


class _Runs:
    """Tokens of a block of documents and the runs of tokens in them.

    A block has fewer than 2**31 tokens, so their numbers and those of runs take 32 bits.
    """

    def __init__(self, docs: pa.Table, order: int):
        self.tokens, self.bounds, own = _tokens(docs)
        self.width = len(own)
        none = np.zeros(self.width, np.int32)
        self.levels = [_Level(self.tokens, none, np.arange(self.width, dtype=np.int32), none, own)]
        for size in range(2, order + 1):
            self.levels.append(self._longer(self.levels[-1], size))
        # Else Arrow keeps what the words took, beside all that follows.
        pa.default_memory_pool().release_unused()

    def _longer(self, last: _Level, size: int) -> _Level:
        """The runs of ``size`` tokens from those that are one token shorter."""
        full = np.ones(len(self.tokens), bool)
        for k in range(size - 1):
            full[np.minimum(self.bounds[:-1] + k, self.bounds[1:] - 1)] = False
        at = np.flatnonzero(full).astype(np.int32)
        pairs = pa.array(last.ids[at - 1] * np.int64(self.width) + self.tokens[at]).dictionary_encode()
        known, ids = pairs.dictionary.to_numpy(), np.full(len(self.tokens), -1, np.int32)
        ids[at] = pairs.indices.to_numpy()
        some = np.empty(len(known), np.int32)
        some[ids[at]] = at
        prefix, word = (known // self.width).astype(np.int32), (known % self.width).astype(np.int32)
        hashes = mixed_bits(last.hashes[prefix] * np.uint64(BASES[0]) + self.levels[0].hashes[word])
        return _Level(ids, prefix, word, last.ids[some], hashes)

    def order(self) -> np.ndarray:
        """Places of all runs, sorted by their hashes: single tokens first, then all longer runs."""
        longer = [level.hashes for level in self.levels[1:]]
        return np.concatenate([np.argsort(self.levels[0].hashes), *([self.width + np.argsort(np.concatenate(longer))] if longer else [])]).astype(np.int32)

    def homes(self, places: np.ndarray, slices: int) -> tuple[np.ndarray, np.ndarray]:
        """Slice and hash of the runs in their ``order``, which also sorts them by slice.

        Slices of single tokens have numbers below 0, those of longer runs count from 0.
        """
        hashes = np.concatenate([level.hashes for level in self.levels])[places]
        home = hashes >> np.uint64(32)
        home[:self.width] *= np.uint64(slices)
        home[self.width:] *= np.uint64(slices * LONGER_SLICES)
        home = (home >> np.uint64(32)).astype(np.int32)
        home[:self.width] -= slices
        hashes[self.width:] >>= np.uint64(max(0, 64 - LONGER_BITS - slices.bit_length()))
        return home, hashes

    def counts(self, learned: np.ndarray) -> np.ndarray:
        """How often each run ends at a place that is ``learned``."""
        return np.concatenate([np.bincount(level.ids[learned & (level.ids >= 0)], minlength=len(level.hashes))
                               for level in self.levels])


def _planes(numbers: np.ndarray) -> bytes:
    """The numbers byte by byte: the upper bytes are mostly zero and compress."""
    return numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes()


def _numbers(planes: bytes) -> np.ndarray:
    """The numbers that ``_planes`` wrote."""
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _add(rows: pa.Table) -> pa.Table:
    """Totals over all blocks for the runs of each block, in the block's order; the first row counts the slice."""
    keys = [np.cumsum(_numbers(k), dtype=np.uint64) for k in rows["keys"].to_pylist()]
    counts = np.concatenate([np.frombuffer(c, np.uint32) for c in rows["counts"].to_pylist()])
    coded = pa.array(np.concatenate(keys)).dictionary_encode()
    at = coded.indices.to_numpy()
    totals = np.bincount(at, counts, len(coded.dictionary)).astype(np.int64)
    single = rows["slice"][0].as_py() < 0
    tokens, distinct = np.zeros((2, rows.num_rows), np.int64)
    tokens[0], distinct[0] = (totals.sum(), (totals > 0).sum()) if single else (0, 0)
    cuts = np.cumsum([len(k) for k in keys])[:-1]
    return pa.table({"slice": rows["slice"], "block": rows["block"],
                     "totals": pa.array([_planes(totals[own]) for own in np.split(at, cuts)], pa.binary()),
                     "tokens": tokens, "distinct": distinct})


class Automaton:
    """States, arcs and failure arcs that a block's texts can reach.

    A state is a counted run of fewer than ``order`` tokens, known by its length and its last token's place;
    0 is the empty context. By length of the runs, ``arcs`` has the weight of the arc for each run, ``counted``
    whether it is there, and ``costs`` the weight of the failure arc from the run as a context.
    """

    def __init__(self, runs: _Runs, totals: np.ndarray, tokens: int, distinct: int, strength: float):
        self.ids = [level.ids for level in runs.levels]
        cuts = np.cumsum([len(level.hashes) for level in runs.levels])[:-1]
        before, chance = None, None
        self.arcs, self.counted, self.costs = [], [], []
        for level, counts in zip(runs.levels, np.split(totals, cuts)):
            if before is None:
                chance = (counts + FLOOR) / (tokens + FLOOR * (distinct + 1))
            else:
                self.costs.append(np.log10(strength / (before + strength)))
                chance = (counts + strength * chance[level.suffix]) / (before[level.prefix] + strength)
            self.arcs.append(np.log10(chance))
            self.counted.append(counts > 0)
            before = counts

    def walk(self, start: int, end: int) -> tuple[float, float]:
        """Log10 probabilities of the text between two places, by single tokens and by runs.

        The arc for a token begins as far back as the longest counted run that ends there reaches.
        """
        ids = [own[start:end] for own in self.ids]
        single = logs = self.arcs[0][ids[0]]
        reaches = self.counted[0][ids[0]].astype(np.int64)
        for size, (own, arcs, counted) in enumerate(zip(ids[1:], self.arcs[1:], self.counted[1:]), 2):
            longer = np.flatnonzero(own >= 0)
            longer = longer[counted[own[longer]]]
            logs = logs.copy()
            logs[longer], reaches[longer] = arcs[own[longer]], size
        top, costs = len(self.costs), [c[own].tolist() for c, own in zip(self.costs, ids)]
        state, total = 0, 0.0
        for place, (reach, log) in enumerate(zip(reaches.tolist(), logs.tolist())):
            while state and state >= reach:
                state -= 1
                total += costs[state][place - 1]
            total += log
            state = reach if reach < top else top
        return float(np.cumsum(single)[-1]), total


def score_texts(docs: DataFrame, learn: Column, order: int = ORDER, strength: float = STRENGTH) -> DataFrame:
    """Log10 probabilities of every row of ``docs`` under a model of the rows where ``learn`` is true.

    ``doc_id``, ``n_tokens``, ``n_known`` (tokens that occur in learning texts), ``train_tokens`` (all tokens of
    these), ``base_score`` (by the counts of single tokens alone) and ``score`` (by runs of up to ``order``).
    Tokens are words in lower case (A to Z only) and one end for each text. A NULL text counts as empty; a row
    where ``learn`` is NULL is scored but not learned from; repeated rows count and are returned as often as
    they occur; other columns are ignored; an empty table gives an empty result, and without any learning text
    all tokens are equally likely.
    """
    blocks, slices = store_blocks(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
        F.coalesce(learn, F.lit(False)).alias("learn")))

    def count(part: pa.Table) -> pa.Table:
        runs = _Runs(part, order)
        learned = part["learn"].to_numpy()[owner(runs.bounds)]
        places = runs.order()
        home, hashes = runs.homes(places, slices)
        counts = runs.counts(learned)[places].astype(np.uint32)
        own, first = np.unique(home, return_index=True)
        return pa.table({"slice": own.astype(np.int64), "block": np.full(len(own), part["block"][0].as_py()),
                         "keys": pa.array([_planes(np.diff(k, prepend=np.uint64(0))) for k in np.split(hashes, first[1:])], pa.binary()),
                         "counts": pa.array([c.tobytes() for c in np.split(counts, first[1:])], pa.binary())})

    by_block = blocks.groupBy("block")
    added = stage(by_block.applyInArrow(count, SENT).groupBy("slice").applyInArrow(_add, TOTALS), "run_totals")
    known = added.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()

    def score(part: pa.Table, merged: pa.Table) -> pa.Table:
        runs = _Runs(part, order)
        places = runs.order()
        totals, done = np.empty(len(places), np.int64), 0
        for own in merged.sort_by("slice")["totals"]:
            own = _numbers(own.as_buffer())
            totals[places[done:done + len(own)]] = own
            done += len(own)
        model, bounds = Automaton(runs, totals, *known, strength), runs.bounds.tolist()
        base, scores = zip(*(model.walk(*text) for text in zip(bounds, bounds[1:])))
        return pa.table({
            "doc_id": part["doc_id"], "n_tokens": np.diff(runs.bounds), "n_known": per_text(totals[runs.tokens] > 0, runs.bounds),
            "train_tokens": np.full(part.num_rows, known[0]), "base_score": base, "score": scores})

    return by_block.cogroup(added.select("slice", "block", "totals").groupBy("block")).applyInArrow(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")

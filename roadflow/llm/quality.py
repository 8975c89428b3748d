"""Quality rules as a cascade: the rule that rejects most for its cost comes first.

Each rule's cost and share of rejected texts are measured on a bounded sample. Every text then
passes the rules in the order of rejections per second, and a text that one rule rejects is not
looked at by the later ones. The order changes the cost only: a text is kept if no rule rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.text import codes, covered, filled, owner, per_text, pieces, raw, words

SAMPLE_ROWS = 1000
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


def count_words(texts: pa.Array) -> np.ndarray:
    return np.diff(words(texts)[1])


def word_chars(texts: pa.Array) -> np.ndarray:
    found, bounds = words(texts)
    return per_text(pc.utf8_length(found).to_numpy(), bounds)


def count_symbols(texts: pa.Array) -> np.ndarray:
    data, bounds = raw(texts)
    return per_text(SYMBOLS[data], bounds)


def _lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lines that hold a word, and the number of the text of each."""
    lists = pc.split_pattern(texts, "\n")
    lines = lists.flatten()
    full = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    return lines.filter(pa.array(full)), owner(lists.offsets.to_numpy())[full]


def count_lines(texts: pa.Array) -> np.ndarray:
    return np.bincount(_lines(texts)[1], minlength=len(texts))


def duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Lines equal to an earlier line of the same text."""
    lines, text = _lines(texts)
    each = codes(text, lines.dictionary_encode().indices.to_numpy())
    first = np.unique(each, return_index=True)[1]
    return np.bincount(text, minlength=len(texts)) - np.bincount(text[first], minlength=len(texts))


def repeated_words(texts: pa.Array, window: int = 3) -> np.ndarray:
    """Words that lie in a window of words found twice or more in the same text."""
    found, bounds = words(texts)
    text, word = owner(bounds), found.dictionary_encode().indices.to_numpy()
    starts = np.arange(max(0, len(word) - window + 1))
    starts = starts[text[starts] == text[starts + window - 1]]
    each = codes(text[starts], *(word[starts + k] for k in range(window)))
    again = starts[np.bincount(each)[each] > 1] if len(each) else starts
    return per_text(covered(again, window, len(word)), bounds)


MEASURES: dict[str, Callable[[pa.Array], np.ndarray]] = {
    "n_words": count_words, "word_chars": word_chars, "n_symbols": count_symbols,
    "n_lines": count_lines, "n_dup_lines": duplicate_lines, "n_repeat_words": repeated_words,
}


@dataclass(frozen=True)
class Rule:
    """Rejects a text by a test on the named measures."""

    name: str
    measures: tuple[str, ...]
    rejects: Callable[..., np.ndarray]


RULES = (
    Rule("few words", ("n_words",), lambda n: n < 50),
    Rule("repeated phrases", ("n_repeat_words", "n_words"), lambda r, n: 100 * r > 50 * n),
    Rule("repeated lines", ("n_dup_lines", "n_lines"), lambda d, n: 100 * d > 50 * n),
    Rule("symbols", ("n_symbols", "n_words"), lambda s, n: 100 * s > 50 * n),
    Rule("word length", ("word_chars", "n_words"), lambda c, n: (c < 2 * n) | (c > 20 * n)),
)


def order_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by rejected texts per second, measured on ``sample_rows`` rows; one row a rule is read back."""
    def trial(batches):
        for batch in pieces(batches):
            texts = filled(batch.column("text"))
            for k, rule in enumerate(rules):
                began = time.perf_counter()
                bad = int(rule.rejects(*(MEASURES[m](texts) for m in rule.measures)).sum())
                yield pa.RecordBatch.from_pydict({"rule": [k], "bad": [bad], "s": [time.perf_counter() - began]})

    tried = docs.select(F.col("text").cast("string").alias("text")).limit(sample_rows).mapInArrow(
        trial, "rule long, bad long, s double").groupBy("rule").agg(F.sum("bad"), F.sum("s")).collect()
    rank = {k: (-bad / s, s) for k, bad, s in tried}
    return [rules[k] for k in sorted(range(len(rules)), key=lambda k: rank.get(k, (0, 0)))]


def _passes(texts: pa.Array, rules: Sequence[Rule], report: Sequence[str]) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Whether each text passes all rules, and the measures of ``report`` for every text."""
    left, known = np.arange(len(texts)), {}
    done = {m: np.full(len(texts), -1, np.int64) for m in report}
    for rule in rules:
        for m in rule.measures:
            if m not in known:
                known[m] = MEASURES[m](texts.take(pa.array(left)))
                if m in done:
                    done[m][left] = known[m]
        good = ~rule.rejects(*(known[m] for m in rule.measures))
        left, known = left[good], {m: v[good] for m, v in known.items()}
    kept = np.zeros(len(texts), bool)
    kept[left] = True
    for m, values in done.items():
        if len(rest := np.flatnonzero(values < 0)):
            values[rest] = MEASURES[m](texts.take(pa.array(rest)))
    return kept, done


def assess(docs: DataFrame, report: Sequence[str] = (), rules: Sequence[Rule] = RULES) -> DataFrame:
    """``doc_id``, the measures named in ``report`` and ``kept`` for every row of ``docs``.

    A NULL text counts as empty and is rejected for its few words; NULL and repeated ids are
    returned row by row; other columns are ignored; an empty table gives an empty result.
    """
    ordered = order_rules(docs, rules)

    def run(batches):
        for batch in pieces(batches):
            kept, measured = _passes(filled(batch.column("text")), ordered, report)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, measured.values()), pa.array(kept)],
                                             ["doc_id", *report, "kept"])

    schema = ", ".join(["doc_id long", *(f"{m} long" for m in report), "kept boolean"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
                       ).mapInArrow(run, schema)


def keep_good(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with all their columns; nothing is shuffled."""
    ordered = order_rules(docs, rules)

    def run(batches):
        for batch in pieces(batches):
            yield batch.filter(pa.array(_passes(filled(batch.column("text")), ordered, ())[0]))

    return docs.mapInArrow(run, docs.schema)

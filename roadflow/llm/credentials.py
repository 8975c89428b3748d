"""Secrets in texts: known forms, and strings near sensitive words that do not compress.

Known forms are found by pattern. Beyond them, a string of mixed characters that stands shortly
after a word such as "password" or "bearer" is compressed twice with a zstandard dictionary of
common identifiers: the text before it alone, without copies of the string, and with the string behind
it. Ordinary names cost few further bytes; a random key costs nearly its own length and is reported.
Paths and slugs, made of plain words and numbers, are no candidates. What is reported once in a text is reported wherever else it stands there.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.text import filled, pieces

CASELESS = re.ASCII | re.IGNORECASE
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", CASELESS)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
SENSITIVE = re.compile(r"password|passwd|secret|token|api[ _-]?key|credential|bearer|private[ _-]?key|signature", CASELESS)
LEAST_LENGTH = 16
#: Further lines of a key that is wrapped, the last one also if it is short.
WRAPPED = re.compile(r"(?:\r?\n[A-Za-z0-9+/=]{40,})*(?:\r?\n[A-Za-z0-9+/=]+(?=\r?\n-----END))?")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % LEAST_LENGTH)
#: Words, numbers and short marks such as "v2" between separators, as in the path of an address.
SLUG = re.compile(r"[-+/_=]*(?:(?:[A-Z]?[a-z]+|[0-9]+|[a-z0-9]{1,4})(?:[-+/_=]+|$))+")
LETTER, DIGIT = re.compile("[A-Za-z]"), re.compile("[0-9]")
#: Texts without a match of this hold neither a known form nor a sensitive word.
WORTH_READING = "(?i)password|passwd|secret|token|api[ _-]?key|credential|bearer|private[ _-]?key|signature|AKIA|[0-9a-f]{24}"
KINDS = ("assign", "access", "hex", "novel")
REACH = 64
CONTEXT = 256
NOVELTY = 0.7
IDENTIFIERS = " ".join((
    "password passwd secret token api_key apikey credential bearer authorization private_key public_key signature",
    "access_token refresh_token client_id client_secret username user_id session_id request_id config settings",
    "environment variable default example placeholder changeme your-token-here import return function class self",
    "true false null none string number object value name path file http https localhost www com org index html",
    "abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 00000000 11111111 xxxxxxxx 2024-01-01"))


@cache
def _compressor() -> zstandard.ZstdCompressor:
    primed = zstandard.ZstdCompressionDict(IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=3, dict_data=primed, write_content_size=False)


def novelty(before: str, string: str) -> float:
    """Compressed bytes that ``string`` adds to the text before it, for each of its own bytes."""
    size = lambda s: len(_compressor().compress(s.encode()))
    return (size(before + string) - size(before)) / len(string.encode())


def _copies(text: str, secrets: set[str], found: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Places of ``secrets`` outside the spans found; short ones count only where they stand by themselves."""
    found = sorted(found)
    starts, reach = [s for s, _, _ in found], list(accumulate((e for _, _, e in found), max))
    heads: dict[int, dict[str, list[str]]] = {}
    for secret in secrets:
        head = secret[:LEAST_LENGTH]
        heads.setdefault(len(head), {}).setdefault(head, []).append(secret)
    out = []
    for size, known in heads.items():
        for start in [k for k in range(len(text) - size + 1) if text[k:k + size] in known]:
            for secret in known[text[start:start + size]]:
                end, before = start + len(secret), bisect_right(starts, start)
                alone = not (text[max(0, start - 1):start].isalnum() or text[end:end + 1].isalnum())
                if (alone or size == LEAST_LENGTH) and text.startswith(secret, start) and not (
                        before and reach[before - 1] >= end):
                    out.append((start, 3, end))
    return out


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` in code points, sorted; ``kind`` is a place in ``KINDS``.

    Further copies of an assigned value are reported only if it has a digit; others may be ordinary words.
    """
    assigned = [m for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found = [(m.start(), 0, m.end()) for m in assigned]
    secrets = {s for m in assigned if len(s := m[2].rstrip(".")) >= 6 and DIGIT.search(s)}
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text) if m.end() - m.start() >= 24]
    seen = 0
    for word in SENSITIVE.finditer(text):
        # A string that begins within REACH of the word is read to its end, and only once.
        limit = word.end() + REACH + LEAST_LENGTH
        while near := CANDIDATE.search(text, max(seen, word.end()), limit):
            start, seen = CANDIDATE.match(text, near.start()).span()
            string = text[start:seen]
            mixed = LETTER.search(string) and DIGIT.search(string) and not SLUG.fullmatch(string)
            if mixed and novelty(text[max(0, start - CONTEXT):start].replace(string, ""), string) >= NOVELTY:
                seen = WRAPPED.match(text, seen).end()
                found.append((start, 3, seen))
                secrets.add(text[start:seen])
    return sorted(found + _copies(text, secrets, found)) if secrets else sorted(found)


def _spans(texts: pa.Array):
    """Number and secrets of each text that may hold any."""
    worth = np.flatnonzero(pc.match_substring_regex(texts, WORTH_READING).to_numpy(zero_copy_only=False))
    for k, text in zip(worth.tolist(), texts.take(pa.array(worth)).to_pylist()):
        yield k, text, find_secrets(text)


def scan(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``, an array of ``kind``, ``start`` and ``end``, for every row of ``docs``.

    Spans are in code points, ``end`` exclusive, ordered by start and then as in ``KINDS``. A NULL or
    empty text has none; NULL and repeated ids are returned row by row; other columns are ignored; an
    empty table gives an empty result.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches):
        for batch in pieces(batches):
            spans = [[]] * batch.num_rows
            for k, _, found in _spans(filled(batch.column("text"))):
                spans[k] = [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in found]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, pa.list_(span))],
                                             ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
                       ).mapInArrow(run, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")


def redact(docs: DataFrame, mark: str = "<secret>") -> DataFrame:
    """``docs`` with ``mark`` in the place of every secret; ``n_chars``, if there, follows the text."""
    def run(batches):
        for batch in pieces(batches):
            column = batch.column("text")
            texts = column.to_pylist()
            for k, text, found in _spans(filled(column)):
                kept, last = [], 0
                for start, _, end in found:
                    if start >= last:
                        kept += [text[last:start], mark]
                    last = max(last, end)
                if found:
                    texts[k] = "".join([*kept, text[last:]])
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, column.type))

    out = docs.mapInArrow(run, docs.schema)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        out = out.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.length("text").cast(kind)))
    return out

"""Licence notices in texts, by matching statistics against a suffix automaton of known notices.

The automaton holds every run of words of all notices and phrases. A text is streamed through it word
by word, which gives at each word the longest run of a notice that ends there. Long runs are chained
where they follow each other in the text and in the same notice, and a notice is reported when its
chain covers most of it and holds the words that tell it from similar ones. Of notices that overlap in
the text, the one with the most words counts. Words that no notice has only reset the automaton, so they are skipped.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.text import filled, owner, pieces, translated, words

#: Short phrases that name a licence wherever their words stand together.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Notices as licences ask for them, by label.
NOTICES = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files, to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies""",
    "apache-2": """Licensed under the Apache License, Version 2.0; you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0""",
    "gpl-3": "This work is licensed under the GNU General Public License, version 3",
    "gpl": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met""",
    "gpl-2": "This work is licensed under the GNU General Public License, version 2",
    "lgpl": """This library is free software; you can redistribute it and/or modify it under the terms of the GNU
        Lesser General Public License as published by the Free Software Foundation""",
    "agpl": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        Affero General Public License as published by the Free Software Foundation""",
    "bsd-3": """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
        promote products derived from this software without specific prior written permission""",
    "bsd-4": """All advertising materials mentioning features or use of this software must display the following
        acknowledgement""",
    "cc0": """To the extent possible under law, the author has waived all copyright and related or neighboring rights
        to this work""",
    "epl-2": """This program and the accompanying materials are made available under the terms of the Eclipse Public
        License 2.0""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies""",
    "mpl-2": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at""",
    "unlicense": "This is free and unencumbered software released into the public domain",
}
#: Words that must stand together in a notice with this label, as similar notices differ in them.
DISTINCT = {
    "gpl-3": "GNU General Public License, version 3", "gpl-2": "GNU General Public License, version 2",
    "gpl": "GNU General Public License", "lgpl": "GNU Lesser General Public License",
    "agpl": "GNU Affero General Public License", "epl-2": "Eclipse Public License 2.0", "mpl-2": "Mozilla Public License, v. 2.0"}
#: Names of the licences that differ in conditions and version only.
COMMONS = {
    "Attribution": "cc-by", "Attribution-ShareAlike": "cc-by-sa", "Attribution-NonCommercial": "cc-by-nc",
    "Attribution-NoDerivatives": "cc-by-nd", "Attribution-NoDerivs": "cc-by-nd",
    "Attribution-NonCommercial-ShareAlike": "cc-by-nc-sa", "Attribution-NonCommercial-NoDerivatives": "cc-by-nc-nd",
    "Attribution-NonCommercial-NoDerivs": "cc-by-nc-nd"}
VERSIONS = ("4.0 International", "3.0 Unported", "2.5 Generic", "2.0 Generic", "1.0 Generic")
#: Label, text and distinct words of every notice.
KNOWN = [(label, text, DISTINCT.get(label, "")) for label, text in NOTICES.items()] + [
    (label, f"This work is licensed under the GNU {name}General Public License", DISTINCT[label])
    for label, name in (("gpl", ""), ("lgpl", "Lesser "), ("agpl", "Affero "))] + [
    ("gpl-2", """This program is free software; you can redistribute it and/or modify it under the terms of the GNU
        General Public License version 2 as published by the Free Software Foundation""", DISTINCT["gpl-2"])] + [
    (label, f"{opening} Creative Commons {name} {version} License", f"{name} {version.split()[0]}")
    for name, label in COMMONS.items() for version in VERSIONS
    for opening in ("This work is licensed under a", "distributed under the terms of the")] + [
    (label, f"distributed under the terms of the Creative Commons {name} License", f"Creative Commons {name} License")
    for name, label in COMMONS.items()]
#: Lower-cases A-Z and turns every other ASCII character but letters and digits into a space.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
LEAST_RUN = 4
MOST_GAP = 12
LEAST_COVER = 0.6


class SuffixAutomaton:
    """All runs of words of several texts; ``ends[s][t]`` is where a run of state ``s`` first ends in text ``t``."""

    def __init__(self, texts: list[list[int]]):
        self.next, self.link, self.size = [{}], [-1], [0]
        for text in texts:
            last = 0
            for word in text:
                last = self._extend(last, word)
        self.ends: list[dict[int, int]] = [{} for _ in self.next]
        for t, text in enumerate(texts):
            at = 0
            for end, word in enumerate(text):
                at = up = self.next[at][word]
                while up > 0:
                    self.ends[up].setdefault(t, end)
                    up = self.link[up]

    def _state(self, size: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.size.append(size)
        return len(self.size) - 1

    def _split(self, last: int, word: int) -> int:
        """The state of the longest known run that ends in ``word`` and is no longer than ``last`` and it."""
        target = self.next[last][word]
        if self.size[target] == self.size[last] + 1:
            return target
        copy = self._state(self.size[last] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while last >= 0 and self.next[last].get(word) == target:
            self.next[last][word] = copy
            last = self.link[last]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.size[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def matches(self, text: list[int]):
        """``(state, length)`` at each word: the longest run that ends there and that the automaton holds."""
        state = length = 0
        for word in text:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.size[state]
            state = self.next[state].get(word, 0)
            length = length + 1 if state else 0
            yield state, length


class Notices:
    """The automaton of phrases and notices with its vocabulary and labels."""

    def __init__(self, phrases: dict[str, str], notices: list[tuple[str, str, str]]):
        texts, distinct = ([re.findall("[0-9a-z]+", t.lower()) for t in (*phrases, *(n[k] for n in notices))] for k in (1, 2))
        self.labels, self.phrases = [*phrases.values(), *(n[0] for n in notices)], len(phrases)
        # Where the distinct words of each text begin and end in it.
        self.distinct = [next((k, k + len(d)) for k in range(len(t)) if t[k:k + len(d)] == d) for t, d in zip(texts, distinct)]
        self.vocabulary = sorted({w for t in texts for w in t})
        number = {w: k for k, w in enumerate(self.vocabulary)}
        self.sizes, self.shortest = [len(t) for t in texts], min(LEAST_RUN, *map(len, texts))
        self.automaton = SuffixAutomaton([[number[w] for w in t] for t in texts])
        # For every state the phrases that its longest run ends in.
        self.ending = [[t for t in range(self.phrases) if self._ends_in(s, t)] for s in range(len(self.automaton.size))]

    def _ends_in(self, state: int, phrase: int) -> bool:
        size = self.sizes[phrase]
        while state > 0:
            if self.automaton.size[state] == size and self.automaton.ends[state].get(phrase) == size - 1:
                return True
            state = self.automaton.link[state]
        return False

    def read(self, run: list[int], start: int, places: list, runs: list) -> None:
        """Adds the places of phrases and the longest runs of notices in words from ``start`` on."""
        before = (0, 0)
        for k, (state, length) in enumerate([*self.automaton.matches(run), (0, 0)]):
            if length <= before[1] and before[1] >= LEAST_RUN:
                for t, end in self.automaton.ends[before[0]].items():
                    if t >= self.phrases:
                        runs.append((t, start + k - before[1], end - before[1] + 1, before[1]))
            for t in self.ending[state]:
                if length >= self.sizes[t]:
                    places.append((start + k - self.sizes[t] + 1, self.labels[t]))
            before = (state, length)

    def cover(self, runs: list[tuple[int, int, int, int]]) -> list[tuple[int, int, str, float]]:
        """First and last word, label and covered share of the notices that chains of runs cover.

        Of chains that overlap in the text, the one that covers the most words is returned.
        """
        chains, last = [], None
        for t, start, begin, length in sorted(runs):
            if not (last and last[0] == t and start - last[1] <= MOST_GAP and begin + length > last[2]):
                chains.append([t, start, 0, 0, False])
                last = (t, start, begin)
            chain = chains[-1]
            chain[2], chain[3] = start + length - 1, chain[3] + min(length, begin + length - last[2])
            chain[4] |= begin <= self.distinct[t][0] and self.distinct[t][1] <= begin + length
            last = (t, start + length, begin + length)
        found: list[tuple[int, int, str, float]] = []
        for t, first, end, size, _ in sorted((c for c in chains if c[4] or self.distinct[c[0]][0] == self.distinct[c[0]][1]),
                                             key=lambda c: (-c[3], self.sizes[c[0]], c[1])):
            place = bisect_left(found, (end + 1,))
            if not place or found[place - 1][1] < first:
                insort(found, (first, end, self.labels[t], min(1.0, size / self.sizes[t])))
        return found


@cache
def _known() -> Notices:
    return Notices(PHRASES, KNOWN)


def find_licences(texts: pa.Array) -> tuple[np.ndarray, dict[int, tuple[list, list]]]:
    """Words of each text, and for texts with a run of known words its phrase places and covered notices."""
    known = _known()
    found, bounds = words(translated(texts, PLAIN))
    coded = found.dictionary_encode()
    number = pc.fill_null(pc.index_in(coded.dictionary, pa.array(known.vocabulary)), -1).to_numpy()
    number, text = number[coded.indices.to_numpy()], owner(bounds)
    # Runs of known words within one text.
    inside = np.flatnonzero(number >= 0)
    fresh = np.ones(len(inside), bool)
    fresh[1:] = (np.diff(inside) > 1) | (np.diff(text[inside]) > 0)
    first = np.flatnonzero(fresh)
    length = np.diff(np.append(first, len(inside)))
    long = length >= known.shortest
    results: dict[int, tuple[list, list]] = {}
    for start, n in zip(inside[first[long]].tolist(), length[long].tolist()):
        own = int(text[start])
        places, runs = results.setdefault(own, ([], []))
        known.read(number[start:start + n].tolist(), start - int(bounds[own]), places, runs)
    return np.diff(bounds), {k: (places, known.cover(runs)) for k, (places, runs) in results.items() if places or runs}


def scan(docs: DataFrame) -> DataFrame:
    """Licence phrases and notices of every row of ``docs``.

    ``doc_id``, ``n_words``, ``places`` (start word and label of each phrase), ``notices`` (first and last
    word, label and covered share of each notice covered by at least ``LEAST_COVER``), ``labels`` of both and
    ``score``, the largest covered share, 1 for a phrase.
    A NULL or empty text has none; NULL and repeated ids are returned row by row; other columns are
    ignored; an empty table gives an empty result.
    """
    place = pa.struct([("word", pa.int64()), ("label", pa.string())])
    notice = pa.struct([("first", pa.int64()), ("last", pa.int64()), ("label", pa.string()), ("share", pa.float64())])

    def run(batches):
        for batch in pieces(batches):
            counts, found = find_licences(filled(batch.column("text")))
            places, notices, labels = ([[]] * len(counts) for _ in range(3))
            score = np.zeros(len(counts))
            for k, (own, cover) in found.items():
                places[k] = [{"word": word, "label": label} for word, label in sorted(own)]
                notices[k] = [dict(zip(("first", "last", "label", "share"), c)) for c in cover if c[3] >= LEAST_COVER]
                labels[k] = sorted({p["label"] for p in places[k] + notices[k]})
                score[k] = 1.0 if own else max((c[3] for c in cover), default=0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts), pa.array(places, pa.list_(place)),
                 pa.array(notices, pa.list_(notice)),
                 pa.array(labels, pa.list_(pa.string())), pa.array(score)],
                ["doc_id", "n_words", "places", "notices", "labels", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, n_words long, places array<struct<word: long, label: string>>, "
             "notices array<struct<first: long, last: long, label: string, share: double>>, labels array<string>, score double")

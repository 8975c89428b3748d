import re

from roadflow.llm import licences
from tests.llm.corpus import documents, odd_texts, prose


def plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(k, label) for phrase, label in licences.PHRASES.items() for k in range(len(words))
              if words[k:k + len(phrase.split())] == phrase.split()]
    return len(words), sorted(places)


def test_phrases_and_notices(spark):
    mit, words = licences.NOTICES["mit"], prose(1, 50)
    texts = odd_texts() + [
        "Released under the MIT license. " * 3, "under the mit under the mit license version 2", "CC BY-NC 4.0; cc-by, nc",
        "the apache license, version 2.0 and apache license version 2", f"{words} {mit} {words}",
        f"{words} {mit[:240]} hereby {mit[250:]}", f"{words} {mit[:60]} {words}", "of the software and the license to use",
        "under the mit licenseé", "This work is licensed under the GNU General Public License, version 3."]
    got = {r["doc_id"]: r for r in licences.scan(documents(spark, texts)).collect()}
    for k, text in enumerate(texts):
        n_words, places = plain(text)
        assert (got[k]["n_words"], [tuple(p) for p in got[k]["places"]]) == (n_words, places)
        assert 0 <= got[k]["score"] <= 1
    labels = [got[len(odd_texts()) + k]["labels"] for k in range(10)]
    assert labels == [["mit"], ["mit"], ["cc-by-nc"], ["apache-2"], ["mit"], ["mit"], [], [], [], ["gpl-3"]]
    assert licences.scan(documents(spark, ["a"]).where("false")).collect() == []


def test_similar_notices_are_told_apart_and_placed(spark):
    commons, gnu = "This work is licensed under a Creative Commons ", "This work is licensed under the GNU "
    want = {commons + f"{name} 4.0 International License": label for name, label in licences.COMMONS.items()} | {
        commons + "Attribution 3.0 United States License": "cc-by", gnu + "General Public License, version 2": "gpl-2",
        gnu + "General Public License v3": "gpl", licences.NOTICES["lgpl"]: "lgpl", licences.NOTICES["agpl"]: "agpl",
        licences.NOTICES["gpl"]: "gpl", gnu + "Lesser General Public License, version 3": "lgpl",
        licences.NOTICES["gpl"].replace("License as", "License version 2 as"): "gpl-2",
        "distributed under the terms of the Creative Commons Attribution 4.0 International License": "cc-by",
        "distributed under the terms of the Creative Commons Attribution-NonCommercial License": "cc-by-nc"} | {
        licences.NOTICES[label]: label for label in ("bsd", "bsd-3", "bsd-4", "cc0", "epl-2", "isc", "mpl-2", "unlicense")}
    texts = [f"{prose(1, 7)} {t} {prose(2, 30)} {licences.NOTICES['mit']}" for t in want]
    got = {r["doc_id"]: r for r in licences.scan(documents(spark, texts)).collect()}
    for k, (text, label) in enumerate(want.items()):
        first, second = got[k]["notices"]
        assert (first["first"], first["label"], second["label"]) == (7, label, "mit")
        assert 7 + plain(text)[0] - 4 <= first["last"] < 7 + plain(text)[0]
        assert second["last"] == got[k]["n_words"] - 1 and got[k]["labels"] == sorted([label, "mit"])


def test_matching_statistics_are_the_longest_runs():
    texts = [[0, 1, 0, 2, 1, 0], [2, 1, 1, 0, 2], [1, 0, 2, 1, 0, 1]]
    runs = {tuple(t[a:b]) for t in texts for a in range(len(t)) for b in range(a + 1, len(t) + 1)}
    text = [0, 1, 0, 2, 1, 1, 0, 2, 2, 1, 0, 1, 1, 1, 0, 2, 1, 0]
    want = [max((n for n in range(k + 2) if tuple(text[k + 1 - n:k + 1]) in runs), default=0) for k in range(len(text))]
    assert [n for _, n in licences.SuffixAutomaton(texts).matches(text)] == want

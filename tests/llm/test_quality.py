import re
from collections import Counter

from roadflow.llm import quality
from tests.llm.corpus import documents, odd_texts, prose

MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def measured(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(tuple(words[k:k + 3]) for k in range(len(words) - 2))
    inside = {k + d for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for d in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines),
            len(lines) - len(set(lines)), len(inside))


def rejected(n_words, chars, symbols, lines, repeated_lines, repeated_words):
    return (n_words < 50 or 100 * repeated_words > 50 * n_words or 100 * repeated_lines > 50 * lines
            or 100 * symbols > 50 * n_words or not 2 * n_words <= chars <= 20 * n_words)


def test_measures_and_verdict_match_a_plain_version(spark):
    texts = odd_texts() + ["a b c a b c d\na b c a b c d\n\nx", "# * $ " * 40 + prose(5, 60), (prose(6, 20) + "\n") * 9,
                           "z " * 70, "<<" + prose(7, 55)]
    got = quality.assess(documents(spark, texts), MEASURES).collect()
    assert sorted(r["doc_id"] for r in got) == list(range(len(texts)))
    for row in got:
        want = measured(texts[row["doc_id"]])
        assert tuple(row[m] for m in MEASURES) == want
        assert row["kept"] == (not rejected(*want))


def test_rules_run_by_rejections_for_their_cost(spark):
    import time

    def slow(n):
        time.sleep(0.2)
        return n < 50

    rules = [quality.Rule("slow", ("n_words",), slow), quality.Rule("never", ("n_words",), lambda n: n < 0),
             quality.Rule("fast", ("n_words",), lambda n: n < 50)]
    ordered = quality.order_rules(documents(spark, ["short"] * 20 + [prose(1, 90)]), rules)
    assert [r.name for r in ordered] == ["fast", "slow", "never"]


def test_filter_keeps_columns_and_handles_no_rows(spark):
    docs = documents(spark, odd_texts())
    kept = quality.keep_good(docs)
    assert kept.schema == docs.schema
    assert {r["doc_id"] for r in kept.collect()} == {r["doc_id"] for r in quality.assess(docs).where("kept").collect()}
    assert quality.keep_good(docs.where("false")).collect() == []
    assert quality.assess(docs.where("false"), MEASURES).collect() == []

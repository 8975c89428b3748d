import random
import re
from collections import Counter

from roadflow.llm import spelling
from tests.llm.corpus import documents, odd_texts


def near(a, b):
    """Whether one inserted, deleted or replaced letter turns one word into the other."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def plain(texts):
    """All pairs of words compared."""
    runs = (re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in Counter(runs).items() if len(w) >= 5 and n >= 3}
    links = {w: [u for u in words if near(w, u)] for w in words}
    forms = {}
    for w, n in words.items():
        best = min(links[w], key=lambda u: (-words[u], u), default=None)
        if best and words[best] >= 2 * n:
            forms[w] = best
    for w, n in words.items():
        root = w
        while root in forms:
            root = forms[root]
        yield w, forms.get(w), root, n, len(links[w]), words.get(forms.get(w))


def test_equals_comparing_all_pairs(spark):
    pick = random.Random(8)
    texts = odd_texts()
    for letters in ("ab", "abc", "aé", "Åbÿ×"):
        stock = ["".join(pick.choice(letters) for _ in range(pick.randint(4, 8))) for _ in range(60)]
        texts += [" ".join(pick.choices(stock, [2.0 ** -(k % 9) for k in range(60)], k=200)) for _ in range(6)]
    # A chain of forms, and one very long word with a variant.
    texts += [f"{w}." * n for w, n in (("street", 40), ("streeet", 20), ("streeeet", 10), ("streeeeet", 5), ("sstreeeeet", 3))]
    texts += [f"{'ab' * 15_000} " * 8, f"{'ab' * 15_000}b, " * 3]
    found = list(map(tuple, spelling.group_variants(documents(spark, texts)).collect()))
    assert sorted(found, key=str) == sorted(plain(texts), key=str)


def test_no_words(spark):
    docs = documents(spark, ["one two", None, ""])
    assert spelling.group_variants(docs).collect() == []
    assert spelling.group_variants(docs.where("false")).collect() == []

"""Groups spelling variants of the words of a corpus with a dictionary of pairs of trie nodes.

All frequent words form a trie, their reversed forms a second one, and the nodes of both are numbered. A pair
of nodes, one for the letters before a place and one for those behind it, then stands for a whole word cut at
that place, or for a word with one letter skipped there. Two words that are equal but for one letter share a
pair: with a letter skipped in both if it was replaced, in one only if it was inserted. So grouping the pairs
finds exactly the words at distance one. Such a group holds at most one word for each letter, and one more.
"""

from __future__ import annotations

import string

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.session import stage

LETTERS = "[A-Za-zÀ-ÿ]+"
LEAST_LENGTH = 5
LEAST_COUNT = 3
#: A form occurs so many times as often as its variant.
LEAST_RATIO = 2
#: Words that agree in so many letters are numbered by one task.
TOGETHER = 3


def _shared(a: str, b: str) -> int:
    """Length of the common beginning."""
    for k, (x, y) in enumerate(zip(a, b)):
        if x != y:
            return k
    return min(len(a), len(b))


def _number(batches):
    """For each of the sorted words the trie nodes on its path, from the root to the word itself.

    Nodes up to ``TOGETHER - 1`` letters deep are numbered by their letters, which any task can do alike;
    the deeper ones lie in this task only and are counted up. ``last`` marks the last letter of every run of
    equal letters: skipping any other letter of the run gives the same string.
    """
    fresh, before, path = (TaskContext.get().partitionId() << 40) + 1, "", [0]
    for batch in batches:
        paths, last = [], []
        for word in batch.column("word").to_pylist():
            path = path[:_shared(before, word) + 1]
            for depth in range(len(path), len(word) + 1):
                if depth < TOGETHER:
                    path.append(-int.from_bytes(word[:depth].encode("utf-32-be")))
                else:
                    path.append(fresh)
                    fresh += 1
            paths.append(path)
            last.append([x != y for x, y in zip(word, word[1:] + "\0")])
            before = word
        yield pa.RecordBatch.from_arrays([batch.column("no"), pa.array(paths, pa.list_(pa.int64())),
                                          pa.array(last, pa.list_(pa.bool_()))], ["no", "path", "last"])


def _paths(words: DataFrame) -> DataFrame:
    return (words.repartition(F.substring("word", 1, TOGETHER)).sortWithinPartitions("word")
            .mapInArrow(_number, "no long, path array<long>, last array<boolean>"))


def count_words(docs: DataFrame) -> DataFrame:
    """``(word, n)``: runs of letters in all texts, with A to Z in lower case."""
    text = F.translate(F.col("text").cast("string"), string.ascii_uppercase, string.ascii_lowercase)
    return docs.select(F.explode(F.regexp_extract_all(text, F.lit(LETTERS), 0)).alias("word")).groupBy("word").agg(
        F.count("*").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """``(no, n_near, best)`` for ``words(no, word, n)`` that have others at distance one.

    ``best`` is ``(-n, no)`` of the near word with the greatest ``n``, then the smallest ``no``.
    """
    ahead = _paths(words.select("no", "word"))
    back = _paths(words.select("no", F.reverse("word").alias("word"))).select("no", F.reverse("path").alias("behind"))
    places = words.select("no", "n").join(ahead, "no").join(back, "no").select(
        F.struct((-F.col("n")).alias("less"), "no").alias("own"), F.explode(F.arrays_zip(
            "path", "behind", F.slice("behind", 2, F.size("behind")).alias("skipped"), "last")).alias("at"))
    pairs = places.select("own", F.explode(F.array(
        F.struct(F.col("at.path").alias("before"), F.col("at.behind").alias("after"), F.lit(None).cast("boolean").alias("last")),
        F.struct(F.col("at.path").alias("before"), F.col("at.skipped").alias("after"), F.col("at.last").alias("last")))).alias("pair"),
        ).select("own", "pair.*").where("after is not null")
    groups = pairs.groupBy("before", "after").agg(
        F.min(F.when(F.col("last").isNull(), F.col("own"))).alias("whole"),
        F.sort_array(F.collect_list(F.when(F.col("last").isNotNull(), F.struct("own", "last")))).alias("cut"))
    joined = F.filter("cut", lambda w: w["last"] & F.col("whole").isNotNull())
    best_cut, next_cut = F.get("cut", 0)["own"], F.get("cut", 1)["own"]
    links = F.concat(
        F.transform("cut", lambda w: F.struct(
            w["own"]["no"].alias("no"), (F.size("cut") - 1 + F.when(w["last"] & F.col("whole").isNotNull(), 1).otherwise(0)).alias("near"),
            F.array_min(F.array(F.when(w["own"] == best_cut, next_cut).otherwise(best_cut),
                                F.when(w["last"], F.col("whole")))).alias("best"))),
        F.array(F.struct(F.col("whole.no").alias("no"), F.size(joined).alias("near"), F.get(joined, 0)["own"].alias("best"))))
    return groups.where(F.size("cut") + F.col("whole").isNotNull().cast("int") > 1).select(
        F.explode(links).alias("link")).select("link.*").where("near > 0").groupBy("no").agg(
        F.sum("near").alias("n_near"), F.min("best").alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """``(no, root)``: the last form that the chain of ``forms(no, root)`` leads to; each round doubles the steps."""
    while True:
        onward = forms.select(F.col("no").alias("root"), F.col("root").alias("next"))
        if forms.join(onward, "root", "left_semi").isEmpty():
            return forms
        forms = stage(forms.join(onward, "root", "left").select("no", F.coalesce("next", "root").alias("root")), "roots")


def group_variants(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every frequent word of ``docs``.

    Words are runs of letters with at least ``least_length`` letters and ``least_count`` occurrences ``n`` in all
    texts. ``n_near`` counts the words that differ in one inserted, deleted or replaced letter. ``form`` is the
    most frequent of these (ties: the first in code-point order) if it occurs at least twice as often, else
    NULL; ``root`` follows the forms to the last. A NULL text has no words; repeated rows count as often as they
    occur; other columns are ignored; an empty table gives an empty result.
    """
    counted = count_words(docs).where((F.length("word") >= least_length) & (F.col("n") >= least_count))
    # Numbers follow the words' order, so ties are settled without the texts.
    words = stage(counted.repartitionByRange("word").sortWithinPartitions("word").withColumn(
        "no", F.monotonically_increasing_id()), "words")
    near = stage(near_words(words), "near")
    often = -F.col("best.less") >= LEAST_RATIO * F.col("n")
    formed = stage(words.select("no", "n").join(near, "no").where(often).select(
        "no", F.col("best.no").alias("form_no"), (-F.col("best.less")).alias("form_n")), "forms")
    roots = _roots(formed.select("no", F.col("form_no").alias("root"))).withColumnRenamed("root", "root_no")
    named = formed.join(roots, "no").join(words.select(F.col("no").alias("form_no"), F.col("word").alias("form")), "form_no").join(
        words.select(F.col("no").alias("root_no"), F.col("word").alias("root")), "root_no").select("no", "form", "root", "form_n")
    return words.join(near.select("no", "n_near"), "no", "left").join(named, "no", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n")

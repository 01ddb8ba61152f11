"""Spelling variants: the trie search against comparing all words."""

import random

from pyspark.sql import functions as F

from salesmith.llm import spelling


def _one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(
        long[:i] + long[i + 1:] == short for i in range(len(long)))


def _expected(counts: dict[str, int]) -> list[tuple]:
    near = {w: [v for v in counts if _one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 2 * counts[word]:
            form[word] = best

    def root(word):
        while word in form:
            word = form[word]
        return word

    return sorted((w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w)))
                  for w, n in counts.items())


def _found(spark, counts: dict[str, int]) -> list[tuple]:
    df = spark.createDataFrame(list(counts.items()), "word string, n long")
    return sorted(map(tuple, spelling.spelling_variants(df).collect()))


def test_equals_comparing_all_words(spark):
    """Few letters make many anagrams and repeated letters."""
    rng = random.Random(5)
    words = {"".join(rng.choices("anozé", k=rng.randint(1, 6))) for _ in range(700)}
    counts = {w: rng.randint(1, 30) for w in sorted(words)}
    assert _found(spark, counts) == _expected(counts)


def test_chains_and_ties_and_long_words(spark):
    counts = {"aaaaa": 1, "aaaab": 2, "aaabb": 4, "aabbb": 8, "abbbb": 16, "bbbbb": 32,
              "house": 3, "mouse": 9, "louse": 9, "z" * 3000: 5, "z" * 3001: 50}
    assert _found(spark, counts) == _expected(counts)


def test_words_of_texts(spark):
    texts = [None, "", "Straße STRASSE Éclair x1y naïve-Naïve", "12 ... "]
    documents = spark.createDataFrame([(t,) for t in texts], "text string")
    runs = documents.select(F.explode(spelling.letter_runs()).alias("word"))
    assert sorted(r.word for r in runs.collect()) == sorted(
        ["straße", "strasse", "Éclair", "x", "y", "naïve", "naïve"])
    counted = spelling.count_words(runs, min_letters=5, min_count=2)
    assert counted.collect() == [("naïve", 2)]


def test_empty_table(spark):
    assert _found(spark, {}) == []

"""Benchmark passages against a search word by word."""

import re

import pytest

from salesmith.llm import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def slow(text, items):
    words = WORD.findall(lowered(text))
    hit, found = set(), set()
    for item, passage in items:
        other = WORD.findall(lowered(passage))
        size = min(13, len(other))
        windows = {tuple(other[i:i + size]) for i in range(len(other) - size + 1)} if other else ()
        for at in range(len(words) - size + 1 if other else 0):
            if tuple(words[at:at + size]) in windows:
                hit.update(range(at, at + size))
                found.add(item)
    return len(words), len(hit), sorted(found)


ITEMS = [(1, " ".join(f"q{i}" for i in range(20))), (2, "Short, ÜBER item!"), (3, ""), (4, None),
         (5, "a a a"), (6, " ".join(f"q{i}" for i in range(5, 19))), (None, "no key")]
TEXTS = [None, "", "...", "Q0-q1 q2", " ".join(f"Q{i}," for i in range(20)), "short ÜBER item",
         "short über item", "x a a a a b", "é " + " ".join(f"q{i}" for i in range(4, 30)) + " end",
         "no key", ("word " * 300) + " ".join(f"q{i}" for i in range(13)), "shorter über item"]


def test_same_as_slow_search(spark):
    documents = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    rows = contamination.contamination(documents, benchmark).collect()
    known = [(k, t) for k, t in ITEMS if k is not None]
    for row in rows:
        found = row["found"]
        assert (found.n_words, found.n_hit, found["items"]) == slow(TEXTS[row["doc_id"]], known)
        passages = [row["text"][s:e] for s, e in zip(found.hit_starts, found.hit_ends)]
        assert sum(len(WORD.findall(lowered(p))) for p in passages) == found.n_hit
    spans = {r["doc_id"]: r["found"] for r in rows}[8]
    passage = " ".join(f"q{i}" for i in range(4, 20))
    assert TEXTS[8][spans.hit_starts[0]:spans.hit_ends[0]] == passage


def test_filter_keeps_clean_documents_and_columns(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, found string")
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    kept = contamination.drop_contaminated(documents, benchmark)
    assert kept.columns == documents.columns
    # Document 10 is long: 13 of 313 words are less than one in twenty.
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 2, 3, 6, 9, 10, 11]


def test_empty_tables_and_size_check(spark, monkeypatch):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert contamination.contamination(documents, none).first()["found"].n_hit == 0
    assert contamination.contamination(documents.limit(0), none).count() == 0
    monkeypatch.setattr(contamination, "MAX_BENCHMARK_BYTES", 3)
    with pytest.raises(ValueError, match="in parts"):
        contamination.contamination(
            documents, spark.createDataFrame([(1, "long item")], "item_id long, text string"))


def test_large_benchmark_gives_the_same_in_parts(spark, monkeypatch):
    """The last text is hit by two items that may lie in different parts."""
    texts = [*TEXTS, "short über item a a a " + "word " * 90 + "one two three"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([*ITEMS, (7, "one two three"), (8, "item a")],
                                      "item_id long, text string")
    whole = contamination.contamination(documents, benchmark).orderBy("doc_id").collect()
    monkeypatch.setattr(contamination, "MAX_BENCHMARK_BYTES", 80)
    assert contamination.contamination(documents, benchmark).orderBy("doc_id").collect() == whole

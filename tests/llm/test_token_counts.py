"""Token counts: equal to the tokenizer's on whole texts, and each text encoded once."""

import os
import random

import pytest
from tokenizers import Tokenizer

from salesmith.llm import token_counts

FOLDER = os.environ["TOKENIZER_DIR"]
PARTS = ["a", "b's", "'s", "'", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "　", "é", "é", "23", ".", "..",
         ",", "<|endoftext|>", "<|endof", "​", "中", "😀", "\r\n", "_", "'ll"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))


def _length(tokenizer, text):
    return len(tokenizer.encode(text or "", add_special_tokens=False).ids)


def test_words_add_up_to_the_text(tokenizer):
    with open(os.path.join(FOLDER, "byte_bpe_50k.json"), encoding="utf-8") as file:
        count = token_counts._Counter(file.read())
    rng = random.Random(3)
    for _ in range(20000):
        text = "".join(rng.choices(PARTS, k=rng.randint(0, 9)))
        assert count(text) == _length(tokenizer, text), repr(text)


def test_counts_and_cache(spark, scratch, tokenizer):
    """NULL and empty texts, copies, a very long text, and columns with clashing names."""
    texts = [None, "", "one two", "one two", " one two", "<|endoftext|> x", "long, " * 100_000]
    rows = [(i if i else None, t, "x") for i, t in enumerate(texts)] + [(2, "one two", "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, content string")
    path = os.path.join(FOLDER, "byte_bpe_50k.json")

    def run(df):
        return sorted(map(tuple, token_counts.count_tokens(df, path, scratch).collect()), key=str)

    expected = sorted(((i, len((t or "").encode()), _length(tokenizer, t)) for i, t, _ in rows), key=str)
    assert run(documents) == expected
    (version,) = os.listdir(scratch)

    def stored():
        return spark.read.parquet(f"{scratch}/{version}").count()

    assert stored() == len({t or "" for t in texts})
    assert run(documents) == expected
    assert stored() == len({t or "" for t in texts})
    more = documents.select("doc_id", "text").union(
        spark.createDataFrame([(50, "new")], "doc_id long, text string"))
    assert len(run(more)) == len(rows) + 1
    assert stored() == len({t or "" for t in texts}) + 1
    # Counts stored twice, as by two runs at once, multiply no rows.
    spark.read.parquet(f"{scratch}/{version}").write.parquet(f"{scratch}/copy")
    spark.read.parquet(f"{scratch}/copy").write.mode("append").parquet(f"{scratch}/{version}")
    assert run(documents) == expected


def test_empty_table(spark, scratch):
    documents = spark.createDataFrame([], "doc_id long, text string")
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    assert token_counts.count_tokens(documents, path, scratch).collect() == []


def test_other_tokenizers_have_their_own_counts(spark, scratch):
    documents = spark.createDataFrame([(1, "Hello, World")], "doc_id long, text string")
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        path = os.path.join(FOLDER, name)
        (row,) = token_counts.count_tokens(documents, path, scratch).collect()
        assert row.n_tokens == _length(Tokenizer.from_file(path), "Hello, World")
    assert len(os.listdir(scratch)) == 2

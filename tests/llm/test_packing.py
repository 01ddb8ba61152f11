"""Packing: every token once, nothing over the window, little padding."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from salesmith.llm import packing
from tests.conftest import data_dir

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("lengths", [
    [], [1], [4096], [4095, 1], [3000] * 7, [1] * 9000, list(range(1, 4097)), [1365, 1366, 1365] * 50])
def test_plan_places_each_piece_once(lengths):
    histogram = np.bincount(lengths, minlength=4097)
    plan = packing.plan_packing(histogram)
    filled = np.zeros(plan.sequences, int)
    for length in np.flatnonzero(histogram):
        many = histogram[length]
        at = plan.place(np.full(many, length), np.arange(many))
        np.add.at(filled, at, length)
    assert filled.sum() == sum(lengths)
    assert not len(filled) or (0 < filled.min() and filled.max() <= 4096)


def test_plan_pads_little():
    rng = np.random.default_rng(2)
    lengths = np.minimum(4096, rng.lognormal(6, 1.1, 20000).astype(int) + 1)
    plan = packing.plan_packing(np.bincount(lengths, minlength=4097))
    assert lengths.sum() / (plan.sequences * 4096) > 0.99


def test_token_ids_equal_the_tokenizer_on_whole_texts(spark):
    """Odd white space and marks included."""
    texts = [None, "", "  two  spaces ", "line\nend\r\nnext\ttab", "a b c\x1cd", "İstanbul ΣΑΣ ς",
             "é café", "it's 1234, isn't it?", "日本語 テキスト", "x" * 5000 + " y" * 5000]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = packing.token_pieces(documents, TOKENIZER).collect()
    plain = Tokenizer.from_file(TOKENIZER)
    for number, text in enumerate(texts):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        pieces = sorted((r for r in rows if r["doc_id"] == number), key=lambda r: r["start"])
        assert [r["start"] for r in pieces] == list(range(0, len(ids), 4096))
        assert b"".join(r["ids"] for r in pieces) == np.array(ids, "<u4").tobytes()
        assert {r["doc_tokens"] for r in pieces} == {len(ids)}


def test_packed_documents_are_gapless_and_whole(spark):
    documents = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    documents = documents.union(documents.limit(3))  # repeated rows
    pieces = packing.token_pieces(documents, TOKENIZER)
    packed = packing.pack(pieces).toPandas()
    assert packed["length"].sum() == pieces.groupBy().sum("length").first()[0]
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        ends = sequence["offset"] + sequence["length"]
        assert sequence["offset"].tolist() == [0, *ends[:-1]] and ends.iloc[-1] <= 4096
    assert all(len(i) == 4 * n for i, n in zip(packed["ids"], packed["length"]))
    assert len({zlib.crc32(i) for i in packed["ids"]}) > 100


def test_empty_table(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(packing.token_pieces(documents, TOKENIZER)).count() == 0


def test_last_stage_keeps_all_token_ids(spark):
    folder = data_dir("sf0.001")
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").limit(20)
    packed = corpus_pipeline.pack_sequences(spark, documents, folder).toPandas().sort_values("start")
    plain = Tokenizer.from_file(TOKENIZER)
    for row in documents.collect():
        ids = plain.encode(row["text"] or "", add_special_tokens=False).ids + [2]
        assert b"".join(packed["ids"][packed["doc_id"] == row["doc_id"]]) == np.array(ids, "<u4").tobytes()

"""The corpus operators applied to stored tables.

Every function takes the session and the folder that holds the tables, works
on all rows and whole texts, and returns one row per document, page,
conversation or piece. Digests stand for long outputs, so that results can be
compared without moving texts.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmith.config import checkpoint_dir
from salesmith.llm import (
    chat,
    contamination,
    multiset_hash,
    packing,
    page_text,
    personal_data,
    sharding,
    simhash,
    spelling,
    token_counts,
    toxicity,
    turn_repair,
    url_filter,
)

# Hosts and path beginnings known to be wanted or unwanted.
URL_RULES = (
    url_filter.Rule("allow", "com"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
)
SHARDS = 8
# Documents with more tokens than this are reported as too long.
TOKEN_LIMIT = 1024


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(table(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
                         .alias("fingerprint"), "component_id")


def fingerprint_comparison(pairs: DataFrame) -> DataFrame:
    """Fingerprints of documents and of their edited texts, and their likeness.

    ``pairs`` has ``doc_id``, ``n_chars``, ``edited``, ``fingerprint`` and
    ``next_fingerprint``, the fingerprint of another document to compare with.
    """
    marked = multiset_hash.add_fingerprint(pairs, "edited", "edited_fingerprint")
    own, edited, other = (F.col(c) for c in ("fingerprint", "edited_fingerprint",
                                             "next_fingerprint"))
    return (marked.withColumns({"near_edited": multiset_hash.likeness(own, edited),
                                "near_next": multiset_hash.likeness(own, other)})
            .withColumns({"fingerprint": multiset_hash.to_hex(own),
                          "edited_fingerprint": multiset_hash.to_hex(edited)})
            .select("doc_id", "n_chars", _sha256(F.col("edited")).alias("edited_sha256"),
                    "fingerprint", "edited_fingerprint", "near_edited", "near_next"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in benchmark passages, and of which items."""
    found = contamination.contamination(table(spark, folder, "documents").select("doc_id", "text"),
                                        table(spark, folder, "benchmark"))
    items = F.array_sort(F.transform("found.items", lambda i: i.cast("string")))
    return found.select(
        "doc_id", "found.n_words", "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        _sha256(F.array_join(items, ",")).alias("items_sha256"),
        contamination.is_contaminated().alias("contaminated"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the address of every page is allowed or blocked, and by which rule."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge(pages, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "score")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard and a place in it for every document; copies stay together."""
    text = F.coalesce("text", F.lit(""))
    documents = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    dealt = sharding.deal(documents, F.col("text_hash"), SHARDS)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, from a model that has not seen a fifth of them."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.train(documents, table(spark, folder, "labels"))
    scored = documents.select("doc_id", toxicity.held_out().alias("held_out"),
                              toxicity.toxicity_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data."""
    found = table(spark, folder, "documents").select(
        "doc_id", personal_data.personal_data().alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found.regular", lambda s: s.startswith(f"{kind}:"))).cast("long")

    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in personal_data.KINDS],
                        _sha256(F.array_join("found.regular", ",")).alias("base_sha256"),
                        F.array_join("found.spans", ",").alias("spans"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = page_text.main_text(table(spark, folder, "pages"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Conversations formatted for training, and digests of what is read back from them."""
    formatted = chat.format_chats(turns).select(
        "conv_id", chat.training_text().alias("formatted"), chat.learned_text().alias("learned"))
    read = formatted.withColumn("turns", chat.read_turns(F.col("formatted")))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        _sha256(F.array_join(said, "")).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        _sha256(F.col("learned")).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))


def packed_pieces(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of every tokenised document stands in the training sequences.

    ``tokenizer`` is a tokenizer file; by default the word-based vocabulary in
    the folder that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(table(spark, folder, "documents"), path)
    return packing.pack(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                                      "doc_tokens"))


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None,
                    cache: str | None = None) -> DataFrame:
    """How many tokens every document has, and which documents are over the limit.

    ``tokenizer`` is a tokenizer file; by default the byte-level vocabulary in
    the folder that TOKENIZER_DIR names. Counts are kept in ``cache``: name the same
    folder each time, and later runs encode new texts only. By default a run starts
    with an empty cache of its own in the shared checkpoint folder.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = token_counts.count_tokens(table(spark, folder, "documents"), path,
                                        cache or f"{checkpoint_dir(spark)}/token-counts-{uuid.uuid4().hex}")
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def repair_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The faults of conversations, their cheapest repairs, and digests of what these give."""
    repaired = turn_repair.repair_conversations(turns, conversations)
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return repaired.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost",
                           "audit", _sha256(F.array_join(lines, "\n")).alias("repaired_sha256"))


def spelling_groups(words: DataFrame) -> DataFrame:
    """The form and root of every word that is frequent and long enough, from all its occurrences."""
    return spelling.spelling_variants(spelling.count_words(words))

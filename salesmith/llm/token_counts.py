"""Token counts of documents, with a stored cache so that no text is encoded twice.

A text is known by the digest of its normalised content, a tokenizer by the digest
of its definition and of the library's version. Counts are stored under both. Each
run joins the documents' digests to the stored counts, encodes each text that is
missing once, however many copies it has, and appends the new counts.

Stored counts never change, so a run that stops midway, or two runs at once, only
leave counts that later runs can use.
"""

from __future__ import annotations

import hashlib
import os
import re
from functools import lru_cache
from pathlib import Path

import pandas as pd
import tokenizers
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmith.config import materialize

STORED = "content binary, n_tokens long"
# A worker forgets the words it has counted when it holds this many.
MAX_WORDS = 1_000_000
# A word with the space before it, apart from a comma or full stop after its letters,
# or white space up to the next such space. Only what Unicode calls white space
# counts as such.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORDS = re.compile(
    rf" ?[A-Za-z]+(?=[.,])| ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
# Bits of the filter that keeps texts with known counts out of the shuffle: 8 MB at any size.
FILTER_BITS = 1 << 26


def normalised(text: str = "text") -> Column:
    """The content that is counted: NULL as empty, invalid UTF-8 replaced, nothing else changed."""
    return F.make_valid_utf8(F.coalesce(F.col(text), F.lit("")))


def content_digest(text: Column) -> Column:
    return F.unhex(F.sha2(text.cast("binary"), 256))


class _Counter:
    """Counts tokens, remembering how many each word has.

    No token spans the end of a word, so a text has as many tokens as its words
    together, each taken with the one space before it, and its other white space.
    Only a text with a special string in it is encoded as a whole.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        self.tokenizer = tokenizers.Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, int] = {}

    def __call__(self, text: str) -> int:
        if any(string in text for string in self.special):
            return len(self.tokenizer.encode(text, add_special_tokens=False))
        words = _WORDS.findall(text)
        new = [word for word in set(words) if word not in self.known]
        if len(self.known) > MAX_WORDS:
            self.known.clear()
            new = list(set(words))
        encoded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self.known.update(zip(new, map(len, encoded)))
        return sum(map(self.known.__getitem__, words))


@lru_cache(maxsize=1)
def _counter(definition: str) -> _Counter:
    """One counter for all tasks of a worker process."""
    return _Counter(definition)


def encoded_length(text: str, definition: str) -> Column:
    """Tokens of a text column, without begin, end or other added special tokens."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return texts.map(_counter(definition)).astype("int64")

    return count(text)


def stored_counts(spark: SparkSession, path: str) -> DataFrame:
    """The counts stored at ``path``, one row per content; none if nothing is there yet."""
    try:
        stored = spark.read.schema(STORED).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], STORED)
    return stored.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def _bucket() -> Column:
    """The place of a content in the filter."""
    return F.pmod(F.xxhash64("content"), F.lit(FILTER_BITS)) + 1


def _perhaps_in(texts: DataFrame, contents: DataFrame) -> DataFrame:
    """Texts whose content is in ``contents``, and a few others, without a shuffle.

    The contents are marked in a bitmap of fixed size, which is broadcast.
    """
    marks = (contents.select(_bucket().alias("at"))
             .groupBy(F.bitmap_bucket_number("at").alias("_page"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("_marks")))
    found = (texts.withColumn("_page", F.bitmap_bucket_number(_bucket()))
             .join(F.broadcast(marks), "_page"))
    bit = F.bitmap_bit_position(_bucket())
    octet = F.conv(F.hex(F.substring("_marks", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10)
    return (found.where(F.getbit(octet.cast("int"), (bit % 8).cast("int")) == 1)
            .select(*texts.columns))


def count_tokens(documents: DataFrame, tokenizer_path: str, cache: str, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``key``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every document.

    One row comes out for each row that goes in, also for repeated rows and
    those without a key; a NULL text counts as empty, and other columns are
    ignored. ``tokenizer_path`` is a definition for the ``tokenizers`` library whose
    tokens end with words, as those of byte-level and word-based vocabularies do;
    special strings inside texts become special tokens where it says so.
    ``cache`` is a folder on shared storage, which may not exist yet.
    """
    spark = documents.sparkSession
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    version = hashlib.sha256(f"{tokenizers.__version__}\n{definition}".encode()).hexdigest()
    path = f"{cache.rstrip('/')}/{version}"

    content = normalised(text)
    found = materialize(documents.select(
        F.col(key), F.octet_length(content).cast("long").alias("n_bytes"),
        content_digest(content).alias("content")))
    missing = materialize(found.select("content").distinct()
                          .join(stored_counts(spark, path), "content", "left_anti"))
    if not missing.isEmpty():
        texts = documents.select(content_digest(content).alias("content"), content.alias("text"))
        once = _perhaps_in(texts, missing).groupBy("content").agg(F.first("text").alias("text"))
        (once.join(missing, "content", "left_semi")
         .select("content", encoded_length("text", definition).alias("n_tokens"))
         .write.mode("append").parquet(path))
    return (found.join(stored_counts(spark, path), "content", "left")
            .select(key, "n_bytes", "n_tokens"))

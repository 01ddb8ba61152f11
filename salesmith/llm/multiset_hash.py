"""Document fingerprints that add up paragraph by paragraph.

A document is a multiset of paragraphs (its lines). Every paragraph is hashed
to a wide vector of numbers, and the document's fingerprint is the sum of
these vectors, each number modulo a power of two. So

* paragraphs in another order give the same fingerprint;
* adding or deleting a paragraph adds or subtracts its vector, without reading
  the rest of the document again;
* the first :data:`EXACT` numbers, which depend on a paragraph as a whole, tell
  different documents apart, and the other :data:`WIDTH`, which count its word
  pairs, show how much two documents share.

Everything runs as column expressions inside Spark.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Numbers modulo 2^32 that identify a paragraph, and numbers modulo 2^16 that
# count its word pairs.
EXACT = 8
WIDTH = 128
_EXACT_MASK = (1 << 32) - 1
_COUNT_MASK = (1 << 16) - 1


def _total(numbers: Column) -> Column:
    """The sum modulo 2^32 of 32-bit numbers; the sum itself stays below 2^63."""
    total = F.aggregate(numbers, F.lit(0).cast("long"), lambda a, x: a + x)
    return total.bitwiseAND(F.lit(_EXACT_MASK))


def _hashes(paragraphs: Column, salt: int) -> Column:
    return F.transform(paragraphs, lambda p: F.xxhash64(F.lit(salt), p))


def _paragraph_sums(paragraphs: Column) -> list[Column]:
    """For each of the first :data:`EXACT` places, the paragraphs' hashes summed.

    Two places come from each 64-bit hash.
    """
    sums = []
    for salt in range(EXACT // 2):
        hashes = _hashes(paragraphs, salt)
        sums += [_total(F.transform(hashes, lambda h: h.bitwiseAND(F.lit(_EXACT_MASK)))),
                 _total(F.transform(hashes, lambda h: F.shiftrightunsigned(h, 32)))]
    return sums


def _words(paragraph: Column) -> Column:
    return F.filter(F.split(paragraph, " "), lambda w: w != "")


def _pairs(words: Column) -> Column:
    """A hash of each word with the next; the last word stands alone."""
    return F.zip_with(words, F.slice(words, 2, F.size(words) + 1), lambda a, b: F.xxhash64(a, b))


def add_fingerprint(documents: DataFrame, text: str = "text",
                    name: str = "fingerprint") -> DataFrame:
    """Add ``name``, the fingerprint of ``text``, as an array of longs.

    NULL counts as the empty text, which is one empty paragraph.
    """
    paragraphs = F.split(F.coalesce(F.col(text), F.lit("")), "\n")
    pairs = F.flatten(F.transform(F.transform(paragraphs, _words), _pairs))
    counter = HashingTF(numFeatures=WIDTH, inputCol="_pairs", outputCol="_counts")
    counted = counter.transform(documents.withColumn("_pairs", pairs))
    counts = F.transform(vector_to_array("_counts"),
                         lambda c: c.cast("long").bitwiseAND(F.lit(_COUNT_MASK)))
    whole = F.concat(F.array(*_paragraph_sums(paragraphs)), counts)
    # A generated column is computed once, however often later expressions use it.
    return (counted.select(*[c for c in documents.columns if c != name],
                           F.explode(F.array(whole)).alias(name)))


def _masked(total: Column, at: Column) -> Column:
    return total.bitwiseAND(F.when(at < EXACT, F.lit(_EXACT_MASK)).otherwise(F.lit(_COUNT_MASK)))


def add(one: Column, other: Column) -> Column:
    """The fingerprint of two documents' paragraphs together."""
    return F.transform(F.arrays_zip(one.alias("a"), other.alias("b")),
                       lambda x, i: _masked(x["a"] + x["b"], i))


def subtract(whole: Column, part: Column) -> Column:
    """The fingerprint left when ``part``'s paragraphs are deleted from ``whole``."""
    return F.transform(F.arrays_zip(whole.alias("a"), part.alias("b")),
                       lambda x, i: _masked(x["a"] - x["b"], i))


def to_hex(fingerprint: Column) -> Column:
    """The fingerprint as text: 8 hex digits for each of the first numbers, then 4."""
    digits = F.transform(fingerprint, lambda x, i: F.lpad(
        F.lower(F.hex(x)), F.when(i < EXACT, 8).otherwise(4), F.lit("0")))
    return F.array_join(digits, "")


def likeness(one: Column, other: Column) -> Column:
    """How much two documents share, from 0 to 1, judged by fingerprints alone.

    1 if the fingerprints are equal, else the correlation of their word-pair
    counts, with 0 for none or a negative one.
    """
    def deviations(fingerprint: Column) -> Column:
        counts = F.slice(fingerprint, EXACT + 1, WIDTH)
        total = F.aggregate(counts, F.lit(0).cast("long"), lambda a, x: a + x)
        return F.flatten(F.transform(F.array(total / WIDTH), lambda mean: F.transform(
            counts, lambda x: x - mean)))

    def product(a: Column, b: Column) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)

    def correlation(sums: Column) -> Column:
        size = F.sqrt(sums["aa"] * sums["bb"])
        alike = F.when(size > 0, sums["ab"] / size).otherwise(0.0)
        return F.greatest(F.lit(0.0), F.least(F.lit(1.0), alike))

    # Each step is a lambda's argument, so that it is computed once.
    both = F.array(F.struct(deviations(one).alias("a"), deviations(other).alias("b")))
    sums = F.transform(both, lambda p: F.struct(
        product(p["a"], p["a"]).alias("aa"), product(p["b"], p["b"]).alias("bb"),
        product(p["a"], p["b"]).alias("ab")))
    return F.when(one == other, 1.0).otherwise(F.get(F.transform(sums, correlation), F.lit(0)))

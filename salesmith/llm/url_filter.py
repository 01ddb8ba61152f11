"""Allowing or blocking web addresses by rules, and by a model where no rule fits.

Rules name a host and the beginning of a path. Addresses that a rule judges
are also the labelled examples from which gradient-boosted trees learn to judge
the others, by lexical features: lengths, depth, digits, entropy, parameters
and how often addresses with the same endings and sections were blocked.

Everything runs inside Spark; no table is joined or shuffled to score a row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmith.config import materialize

# At most about so many labelled addresses are used to fit the trees.
MAX_LABELLED = 20_000
# Endings are counted in so many buckets, so that their table has a fixed size.
BUCKETS = 1024
# Block rates start from so many addresses with the overall rate.
PRIOR = 5.0

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_MEASURES = ("url_length", "host_length", "labels", "depth", "digits", "entropy", "parameters",
             "hyphens")
_RATES = ("suffix", "domain", "section", "ending")


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with its subdomains, below a path."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, _UPPER, _LOWER)


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _by_rule(rules: Sequence[Rule], value: str) -> Column:
    """``value`` of the longest rule that fits ``host`` and ``path``, else NULL."""
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = (((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host))
                & F.col("path").startswith(rule.path))
        chosen = F.when(fits, F.lit(getattr(rule, value))).otherwise(chosen)
    return chosen


def _endings() -> dict[str, Column]:
    """The parts of an address whose block rates are features."""
    segments = F.split("path", "/")
    return {
        "suffix": F.element_at(F.split("host", r"\."), -1),
        "domain": F.substring_index("host", ".", -2),
        "section": F.get(segments, F.lit(1)),
        "ending": F.regexp_extract(F.element_at(segments, -1), r"\.([A-Za-z0-9]+)$", 1),
    }


def _measured(urls: DataFrame, url: str) -> DataFrame:
    """Add lexical measures and, for each ending, its bucket."""
    whole = F.coalesce(F.col(url), F.lit(""))
    size = F.char_length(whole)
    digits = F.char_length(F.regexp_replace(whole, "[^0-9]", ""))
    chars = F.split(whole, "")
    counts = F.transform(F.array_distinct(chars), lambda c: F.size(
        F.filter(chars, lambda x: x == c)).cast("double"))
    entropy = F.when(size > 0, F.log(size.cast("double")) - F.aggregate(
        counts, F.lit(0.0), lambda a, n: a + n * F.log(n)) / size).otherwise(0.0)
    query = F.regexp_extract(whole, r"(?s)\?([^#]*)", 1)
    measures = {
        "url_length": size, "host_length": F.char_length("host"),
        "labels": F.size(F.split("host", r"\.")), "depth": F.size(F.split("path", "/")) - 1,
        "digits": F.when(size > 0, digits / size).otherwise(0.0), "entropy": entropy,
        "parameters": F.when(query == "", 0).otherwise(F.size(F.split(query, "&"))),
        "hyphens": F.char_length(F.regexp_replace("host", "[^-]", "")),
    }
    buckets = {f"{name}_bucket": F.pmod(F.xxhash64(F.lit(name), F.coalesce(part, F.lit(""))),
                                        F.lit(BUCKETS)).cast("int")
               for name, part in _endings().items()}
    return urls.withColumns({k: v.cast("double") for k, v in measures.items()} | buckets)


@dataclass(frozen=True)
class UrlModel:
    """Fitted trees and block rates, or one verdict if there was nothing to learn."""

    trees: GBTClassificationModel | None
    rates: dict[str, list[float]]
    otherwise: float

    def add_score(self, urls: DataFrame, url: str = "url") -> DataFrame:
        """Add ``score``, the probability that an address should be blocked.

        ``urls`` has ``host`` and ``path``.
        """
        if self.trees is None:
            return urls.withColumn("score", F.lit(self.otherwise))
        row = _measured(urls.select(F.struct("*").alias("row"), url, "host", "path"), url)
        ready = _with_rates(row, self.rates)
        return (self.trees.transform(ready)
                .select("row.*", vector_to_array("probability")[1].alias("score")))


def _with_rates(measured: DataFrame, rates: dict[str, list[float]]) -> DataFrame:
    known = {f"{name}_rate": F.get(F.array(*map(F.lit, rates[name])), F.col(f"{name}_bucket"))
             for name in _RATES}
    assembler = VectorAssembler(inputCols=[*_MEASURES, *known], outputCol="features")
    return assembler.transform(measured.withColumns(known))


def fit(labelled: DataFrame, url: str = "url", max_labelled: int = MAX_LABELLED) -> UrlModel:
    """Fit the trees to addresses with ``host``, ``path`` and ``label`` (1: block).

    One half of the labelled addresses gives the block rates of endings, so that
    no address sees its own label in them; the trees see about ``max_labelled``
    of the other half. Both are drawn by a hash of the address.
    """
    keyed = labelled.select(url, "host", "path", F.col("label").cast("double").alias("label"))
    total, blocked = keyed.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if not 0 < blocked < total:
        return UrlModel(None, {}, float(total > 0 and blocked == total))
    buckets = F.explode(F.array(*[
        F.struct(F.lit(name).alias("part"), F.pmod(F.xxhash64(
            F.lit(name), F.coalesce(part, F.lit(""))), F.lit(BUCKETS)).cast("int").alias("bucket"))
        for name, part in _endings().items()]))
    overall = blocked / total
    rates = {name: [overall] * BUCKETS for name in _RATES}
    draw = F.pmod(F.xxhash64(url), F.lit(2_000_000))
    counted = (keyed.where(draw >= 1_000_000).select("label", buckets.alias("at"))
               .groupBy("at.part", "at.bucket")
               .agg(F.count("*").alias("n"), F.sum("label").alias("blocked")))
    for row in counted.collect():  # at most 4 x BUCKETS rows
        rates[row["part"]][row["bucket"]] = (row["blocked"] + PRIOR * overall) / (row["n"] + PRIOR)
    share = min(1.0, 2 * max_labelled / total)
    drawn = keyed.where(draw < int(share * 1_000_000))
    ready = _with_rates(_measured(drawn, url), rates).select("features", "label")
    sample = materialize(ready.coalesce(4))  # the sample is small, and read once for each level
    if sample.select("label").distinct().count() < 2:
        return UrlModel(None, {}, float(overall >= 0.5))
    trees = GBTClassifier(maxIter=10, maxDepth=4, stepSize=0.3, seed=7, cacheNodeIds=False)
    return UrlModel(trees.fit(sample), rates, overall)


def judge(urls: DataFrame, rules: Sequence[Rule], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``score`` and ``verdict`` to addresses.

    ``rule`` is the longest rule that fits, or NULL; ``verdict`` (``allow`` or
    ``block``) is the rule's, and the model's where no rule fits. NULL and text
    without ``://`` have an empty host and path and are left to the model.
    Without labelled addresses of both kinds everything left gets the verdict
    of those there are, or is allowed.
    """
    parts = (urls.withColumns({"host": host(F.col(url)), "path": path(F.col(url))})
             .withColumns({"rule": _by_rule(rules, "name"), "verdict": _by_rule(rules, "verdict")}))
    labelled = parts.where("rule is not null").withColumn("label", F.col("verdict") == "block")
    learned = F.when(F.col("score") >= 0.5, "block").otherwise("allow")
    return (fit(labelled.withColumn("label", F.col("label").cast("int")), url)
            .add_score(parts, url)
            .withColumn("verdict", F.coalesce("verdict", learned)))

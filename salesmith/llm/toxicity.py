"""A toxicity classifier that identity terms alone cannot sway.

A logistic model over the words and word beginnings of a text is fitted to
labelled documents. Training also looks at each labelled document that names
a group of people with the group swapped for another, and penalises any change
of the score: "Muslim neighbours" and "Christian neighbours" must score alike,
so a neutral mention of a group that is often insulted does not count as toxic.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURE_SPACE = 1 << 20
# Word beginnings of these lengths let one inflected insult teach the others.
PREFIXES = (4, 5)
# At most so many labelled documents are used for fitting.
MAX_LABELLED = 8000
# A feature takes part if its share among toxic and other documents differs by
# so many standard errors.
MIN_Z = 4.0
# A toxic example counts as so many others, which are far more frequent.
RARE_WEIGHT = 3.0
SWAP_PENALTY = 10.0
SHRINKAGE = 0.001

# Terms that name groups of people; each is swapped for the next of its row.
IDENTITY_TERMS = (
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("women", "men"), ("woman", "man"), ("female", "male"), ("girls", "boys"),
    ("immigrants", "refugees", "natives", "foreigners"),
    ("deaf", "blind", "disabled", "elderly", "young"),
)
_NEXT = {term: row[(i + 1) % len(row)] for row in IDENTITY_TERMS for i, term in enumerate(row)}
_WORD = re.compile(r"\w+")


def _hash(kind: bytes, word: str) -> int:
    return zlib.crc32(kind + word.encode("utf-8", "surrogatepass")) % FEATURE_SPACE


def features(words: set[str]) -> set[int]:
    """Hashed features of a set of lower-case words: the words and their beginnings."""
    found = {_hash(b"=", w) for w in words}
    for size in PREFIXES:
        found |= {_hash(b"^", p) for p in {w[:size] for w in words if len(w) >= size}}
    return found


def _words(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by feature; a text's score is the logistic of their sum."""

    weights: dict[int, float]
    bias: float

    def score(self, text: str | None) -> float:
        total = self.bias + sum(self.weights.get(f, 0.0) for f in features(_words(text)))
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def _examples(texts: pd.Series) -> pd.DataFrame:
    """Features of each text, and of the text with its first identity term swapped.

    One term is swapped at a time: a text that names two groups that stand for
    each other would otherwise stay as it is.
    """
    rows = []
    for text in texts:
        words = _words(text)
        named = next((w for w in _WORD.findall((text or "").lower()) if w in _NEXT), None)
        other = features(words - {named} | {_NEXT[named]}) if named else set()
        rows.append((sorted(features(words)), sorted(other)))
    return pd.DataFrame(rows, columns=["own", "swapped"])


def labelled_examples(documents: DataFrame, labels: DataFrame,
                      max_labelled: int = MAX_LABELLED) -> pd.DataFrame:
    """Features and labels of at most ``max_labelled`` labelled documents.

    The documents are drawn by a hash of their id, so a rerun draws the same.
    """
    drawn = (labels.where("doc_id is not null and toxic is not null")
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    examples = F.pandas_udf(_examples, "own array<int>, swapped array<int>")
    return (documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
            .select("toxic", examples("text").alias("found"))
            .select("toxic", "found.*").toPandas())


def _sparse(rows: list, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of every feature that ``place`` keeps (at 0 or above)."""
    sizes = [len(r) for r in rows]
    columns = place[np.concatenate([np.asarray(r, np.int64) for r in rows])] if sum(sizes) else \
        np.empty(0, np.int64)
    kept = columns >= 0
    return np.repeat(np.arange(len(rows)), sizes)[kept], columns[kept]


def fit(examples: pd.DataFrame, swap_penalty: float = SWAP_PENALTY,
        steps: int = 400) -> ToxicityModel:
    """Fit the model by accelerated gradient descent.

    The loss is the weighted mean logistic loss plus ``swap_penalty`` times the mean squared change of a score when
    identity terms are swapped. Without examples of both labels every text
    gets the same score, the share of toxic examples.
    """
    toxic = examples["toxic"].to_numpy(np.float64) > 0
    count, positives = len(toxic), int(toxic.sum())
    if positives in (0, count):
        share = (positives + 0.5) / (count + 1) if count else 0.25
        return ToxicityModel({}, float(np.log(share / (1 - share))))
    seen = [np.bincount(np.concatenate([np.asarray(r, np.int64) for r in examples["own"][of]]),
                        minlength=FEATURE_SPACE) for of in (toxic, ~toxic)]
    overall = (seen[0] + seen[1]) / count
    error = np.sqrt(np.maximum(overall * (1 - overall), 1e-12)
                    * (1 / positives + 1 / (count - positives)))
    telling = np.abs(seen[0] / positives - seen[1] / (count - positives)) / error >= MIN_Z
    used = np.flatnonzero(telling & (seen[0] + seen[1] > 0))
    place = np.full(FEATURE_SPACE, -1)
    place[used] = np.arange(len(used))

    row, column = _sparse(list(examples["own"]), place)
    mentions = [i for i, s in enumerate(examples["swapped"]) if len(s)]
    own = _sparse([examples["own"].iloc[i] for i in mentions], place) if mentions else None
    other = _sparse([examples["swapped"].iloc[i] for i in mentions], place) if mentions else None

    importance = np.where(toxic, RARE_WEIGHT, 1.0) / count
    widest = max(np.bincount(row, minlength=1).max(), 1) + 1
    rate = 1 / (0.25 * widest * np.bincount(column, importance[row], minlength=1).max()
                + 4 * swap_penalty * widest * bool(mentions) + SHRINKAGE)
    rate = min(rate, 4.0)
    weights, bias = np.zeros(len(used)), 0.0
    ahead, ahead_bias = weights, bias
    for step in range(steps):
        score = np.bincount(row, ahead[column], minlength=count) + ahead_bias
        slope = importance * (1 / (1 + np.exp(-np.clip(score, -30, 30))) - toxic)
        gradient = np.bincount(column, slope[row], minlength=len(used)) + SHRINKAGE * ahead
        if mentions:
            change = (np.bincount(own[0], ahead[own[1]], minlength=len(mentions))
                      - np.bincount(other[0], ahead[other[1]], minlength=len(mentions)))
            change *= 2 * swap_penalty / len(mentions)
            gradient += (np.bincount(own[1], change[own[0]], minlength=len(used))
                         - np.bincount(other[1], change[other[0]], minlength=len(used)))
        new, new_bias = ahead - rate * gradient, ahead_bias - rate * slope.sum()
        push = step / (step + 3)
        ahead, ahead_bias = new + push * (new - weights), new_bias + push * (new_bias - bias)
        weights, bias = new, new_bias
    return ToxicityModel(dict(zip(used.tolist(), weights.tolist())), float(bias))


def toxicity_score(model: ToxicityModel, text: str = "text") -> Column:
    """The model's score of a text column, from 0 to 1; NULL counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return score(text)


def held_out(key: str = "doc_id", folds: int = 5) -> Column:
    """Whether a document belongs to the fold that training leaves out."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == 0, F.lit(False))


def train(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model fitted to the labelled documents outside the held-out fold."""
    return fit(labelled_examples(documents, labels.where(~held_out())))


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below one half, with their own columns."""
    return documents.where(toxicity_score(train(documents, labels)) < 0.5)

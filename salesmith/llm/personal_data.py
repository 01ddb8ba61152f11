"""Finding and masking personal data: e-mail and IP addresses, card and phone numbers.

Strict patterns with their checks (digits, checksum, ranges) find the regular
forms. A linear-chain conditional random field over word shapes adds the forms
that no single pattern fits, such as national phone numbers. It is trained
from a small labelled table, and decodes whole batches at once.

Words of personal data of these kinds hold a digit or an ``@``, or are marks
between such words, as in ``555 - 201``. The field therefore labels only these;
other words are outside every span and part a text into short chains. White
space of any kind, line ends included, parts no chain.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmith.llm.labelled_contacts import EXAMPLES

KINDS = ("email", "ip", "card", "phone")
FEATURE_SPACE = 1 << 12

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"(?<!\S)(?:[^\s0-9@]*+[0-9@]\S*+|(?:[^\w\s]|_)++(?!\S))")
_TELLING = re.compile(r"[0-9@]")
_YEAR = re.compile(r"1[5-9][0-9]{2}|20[0-9]{2}")
_BEFORE_AT = re.compile(r"\A[\w.%+-]++(?=@)")
_MARKED = re.compile(r"\[(\w+):([^\]]*)\]")
_AROUND = "\"'.,;:!?<>[]{}*_"

Span = tuple[str, int, int]


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    """The checksum of card numbers."""
    values = [int(d) for d in reversed(digits)]
    return sum(v if i % 2 == 0 else (2 * v - 9 if v > 4 else 2 * v)
               for i, v in enumerate(values)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        if domain:
            start = at
            while start > end and text[start - 1] in _LOCAL:
                start -= 1
            if start < at:
                yield start, domain.end()
                end = domain.end()
        at = text.find("@", at + 1)


def _is_ip(text: str) -> bool:
    parts = [p.lstrip("0") for p in text.split(".")]
    return all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)


def _is_card(text: str) -> bool:
    digits = _digits(text)
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def regular_spans(text: str) -> list[Span]:
    """Spans of the strict patterns, by kind as in :data:`KINDS`, then by start."""
    return [*[("email", s, e) for s, e in _emails(text)],
            *[("ip", *m.span()) for m in _IP.finditer(text) if _is_ip(m[0])],
            *[("card", *m.span()) for m in _CARD.finditer(text) if _is_card(m[0])],
            *[("phone", *m.span()) for m in _PHONE.finditer(text)
              if 9 <= len(_digits(m[0])) <= 15]]


def _chains(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of neighbouring words that hold a digit or an ``@``, without outer marks.

    Words of marks alone are kept whole between such words, and left out around them.
    """
    chain, marks, last = [], [], 0
    for match in _WORD.finditer(text):
        start, end = match.span()
        if chain and not text[last:start].isspace():
            yield chain
            chain, marks = [], []
        last = end
        word = match[0]
        if not _TELLING.search(word):
            if chain:
                marks.append((start, end))
            continue
        start += len(word) - len(word.lstrip(_AROUND))
        end -= len(word) - len(word.rstrip(_AROUND))
        chain += [*marks, (start, end)]
        marks = []
    if chain:
        yield chain


def _shape(word: str) -> tuple[str, str]:
    """A word's shape with the length of each run of digits, and without."""
    kept = re.sub(r"[^\W\d_]+", "x", word)
    return (re.sub(r"[0-9]+", lambda m: f"9{{{len(m[0])}}}", kept), re.sub(r"[0-9]+", "9", kept))


def _features(text: str, chain: list[tuple[int, int]]) -> list[list[int]]:
    """Hashed shape features of each word in a chain; all words have as many.

    One tells whether a word begins or ends a line, as numbers in columns do.
    All names before an ``@`` look alike, however long they are.
    """
    words = [_BEFORE_AT.sub("x", text[start:end]) for start, end in chain]
    shapes = [("^", "^"), *map(_shape, words), ("$", "$")]
    rows = []
    for i, (word, (start, end)) in enumerate(zip(words, chain), 1):
        begins = start == 0 or "\n" in text[max(0, start - 2):start]
        ends = end == len(text) or "\n" in text[end:end + 2]
        exact, coarse = shapes[i]
        digits = "year" if _YEAR.fullmatch(word) else min(len(_digits(word)), 20)
        names = (f"e{exact}", f"c{coarse}", f"d{digits}",
                 f"p{shapes[i - 1][1]}|{coarse}", f"n{coarse}|{shapes[i + 1][1]}",
                 f"b{shapes[i - 1][0]}|{exact}", f"f{exact}|{shapes[i + 1][0]}", f"l{begins}{ends}")
        rows.append([zlib.crc32(n.encode("utf-8", "surrogatepass")) % FEATURE_SPACE for n in names])
    return rows


@dataclass(frozen=True)
class SpanModel:
    """Feature weights and transitions between labels.

    Label 0 is outside; kind k has label 2k + 1 for its first word and 2k + 2
    for the words after.
    """

    weights: np.ndarray
    moves: np.ndarray

    def decode(self, chains: Sequence[list[list[int]]]) -> list[np.ndarray]:
        """The best labels of each chain, by the Viterbi algorithm over all chains at once.

        Chains are ordered by length, so that step t works on those with more
        than t words.
        """
        order = sorted(range(len(chains)), key=lambda i: -len(chains[i]))
        sizes = np.array([len(chains[i]) for i in order])
        best, back = None, []
        finals = [np.empty(0)] * len(chains)
        for t in range(sizes[0] if len(sizes) else 0):
            alive = int(np.searchsorted(-sizes, -t, side="left"))
            fit = self.weights[[chains[i][t] for i in order[:alive]]].sum(axis=1)
            if best is None:
                best = fit + self.moves[0]
            else:
                paths = best[:alive, :, None] + self.moves[None]
                back.append(paths.argmax(axis=1))
                best = paths.max(axis=1) + fit
            for j in range(int(np.searchsorted(-sizes, -(t + 1), side="left")), alive):
                finals[order[j]] = best[j]
        place = {i: j for j, i in enumerate(order)}
        labels = []
        for i, chain in enumerate(chains):
            path = [int(finals[i].argmax())]
            for t in range(len(chain) - 2, -1, -1):
                path.append(int(back[t][place[i], path[-1]]))
            labels.append(np.array(path[::-1]))
        return labels


def _allowed() -> np.ndarray:
    """Minus infinity (nearly) where a span would go on without having begun."""
    count = 2 * len(KINDS) + 1
    moves = np.zeros((count, count))
    for kind in range(len(KINDS)):
        after = 2 * kind + 2
        moves[:, after] = -1e6
        moves[[after - 1, after], after] = 0
    return moves


def _labelled_chains(examples: Sequence[str]) -> Iterator[tuple[list[list[int]], list[int]]]:
    """Chains and their labels from texts with spans marked as ``[kind:text]``."""
    for example in examples:
        text, spans, last = "", [], 0
        for mark in _MARKED.finditer(example):
            text += example[last:mark.start()]
            spans.append((KINDS.index(mark[1]), len(text), len(text) + len(mark[2])))
            text, last = text + mark[2], mark.end()
        text += example[last:]
        for chain in _chains(text):
            labels = []
            for start, _ in chain:
                inside = next(((k, s) for k, s, e in spans if s <= start < e), None)
                going_on = inside and any(inside[1] <= s < start for s, _ in chain)
                labels.append(0 if inside is None else 2 * inside[0] + 1 + bool(going_on))
            yield _features(text, chain), labels


def train(examples: Sequence[str] = EXAMPLES, steps: int = 150,
          shrinkage: float = 0.02) -> SpanModel:
    """Fit the field to labelled texts by gradient ascent on their likelihood."""
    data = list(_labelled_chains(examples))
    allowed = _allowed()
    count, longest = len(allowed), max((len(x) for x, _ in data), default=0)
    width = len(data[0][0][0]) if data else 0
    words = np.zeros((len(data), longest, width), np.int64)
    truth = np.zeros((len(data), longest), np.int64)
    real = np.zeros((len(data), longest), bool)
    for i, (features, labels) in enumerate(data):
        words[i, :len(labels)], truth[i, :len(labels)], real[i, :len(labels)] = features, labels, True
    before = np.concatenate([np.zeros((len(data), 1), np.int64), truth[:, :-1]], axis=1)

    def total(x: np.ndarray, axis: int) -> np.ndarray:
        top = x.max(axis=axis, keepdims=True)
        return np.log(np.exp(x - top).sum(axis=axis)) + np.squeeze(top, axis)

    weights, moves = np.zeros((FEATURE_SPACE, count)), np.zeros((count, count))
    # Each value's steps shrink with its own slopes so far, so that common ones do not swing.
    steep, steep_moves = np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)
    for _ in range(steps):
        # Padding has only the label outside, so that it changes no likelihood.
        fit = np.where(real[..., None], weights[words].sum(axis=2), -1e6 * (np.arange(count) > 0))
        step_moves = moves + allowed
        forward, backward = np.empty_like(fit), np.zeros_like(fit)
        for t in range(longest):
            came = step_moves[None, 0] if t == 0 else total(
                forward[:, t - 1, :, None] + step_moves[None], 1)
            forward[:, t] = fit[:, t] + came
        for t in range(longest - 2, -1, -1):
            backward[:, t] = total(step_moves[None] + (fit[:, t + 1] + backward[:, t + 1])[:, None], 2)
        whole = total(forward[:, -1], 1)[:, None] if longest else np.zeros((0, 1))
        chance = np.exp(forward + backward - whole[..., None])
        miss = (np.eye(count)[truth] - chance) * real[..., None]
        slope = np.zeros_like(weights)
        for k in range(width):
            np.add.at(slope, words[..., k], miss)
        pair = np.exp(forward[:, :-1, :, None] + step_moves[None, None]
                      + (fit + backward)[:, 1:, None, :] - whole[..., None, None])
        move_slope = -(pair * real[:, 1:, None, None]).sum(axis=(0, 1))
        move_slope[0] -= chance[:, 0].sum(axis=0)
        np.add.at(move_slope, (before[real], truth[real]), 1)
        slope -= shrinkage * weights
        move_slope -= shrinkage * moves
        steep += slope ** 2
        steep_moves += move_slope ** 2
        weights += 0.3 * slope / np.sqrt(steep)
        moves += 0.3 * move_slope / np.sqrt(steep_moves)
    return SpanModel(weights, moves + allowed)


def _plausible(kind: str, text: str) -> bool:
    """The exact check that a span of the field must pass."""
    digits = len(_digits(text))
    if kind == "card":
        return _is_card(text)
    if kind == "phone":
        return 7 <= digits <= 15
    if kind == "ip":
        return ":" in text or text.count(".") == 3 and _is_ip(_digits_and_dots(text))
    return "@" in text[1:-1]


def _digits_and_dots(text: str) -> str:
    return re.sub(r"[^0-9.]", "", text)


def _covered(spans: list[Span]) -> tuple[list[int], list[int]]:
    """Where the stretches that spans cover begin and end, in order and without overlaps."""
    starts: list[int] = []
    ends: list[int] = []
    for _, start, end in sorted(spans, key=lambda s: s[1:]):
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return starts, ends


def find_spans(texts: Sequence[str | None], model: SpanModel) -> list[tuple[list[Span], list[Span]]]:
    """Regular and added spans of each text; added ones overlap no others."""
    regular = [regular_spans(t or "") for t in texts]
    chains, owner = [], []
    for i, text in enumerate(texts):
        for chain in _chains(text or ""):
            chains.append(chain)
            owner.append(i)
    labels = model.decode([_features(texts[i], c) for i, c in zip(owner, chains)])
    covered = [_covered(spans) for spans in regular]
    added: list[list[Span]] = [[] for _ in texts]
    for i, chain, path in zip(owner, chains, labels):
        begins = [j for j, label in enumerate(path) if label % 2]
        for j in begins:
            last = j
            while last + 1 < len(path) and path[last + 1] == path[j] + 1:
                last += 1
            while last > j and not _TELLING.search(texts[i], *chain[last]):
                last -= 1
            kind, start, end = KINDS[path[j] // 2], chain[j][0], chain[last][1]
            starts, ends = covered[i]
            before = bisect_left(starts, end)  # the last of these alone can reach the span
            if (_plausible(kind, texts[i][start:end])
                    and not (before and ends[before - 1] > start)):
                added[i].append((kind, start, end))
    return list(zip(regular, added))


def _in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))


def personal_data(text: str = "text", model: SpanModel | None = None) -> Column:
    """Personal data in a text column, as ``regular`` and ``spans``.

    Both are arrays of text ``kind:start:end`` in code points, the end
    exclusive, by kind as in :data:`KINDS` and then by start. ``regular`` has
    what the strict patterns find, ``spans`` also what the model adds. NULL
    counts as empty.
    """
    fitted = model or train()

    @F.pandas_udf("regular array<string>, spans array<string>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = find_spans(list(texts), fitted)
            yield pd.DataFrame({
                "regular": [[f"{k}:{s}:{e}" for k, s, e in r] for r, _ in found],
                "spans": [[f"{k}:{s}:{e}" for k, s, e in _in_order(r + a)] for r, a in found]})

    return find(text)


def _masked(text: str, spans: list[Span]) -> str:
    parts, last = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= last:
            parts += [text[last:start], f"[{kind.upper()}]"]
        last = max(last, end)
    return "".join([*parts, text[last:]])


def mask_personal_data(documents: DataFrame, text: str = "text",
                       model: SpanModel | None = None) -> DataFrame:
    """Replace personal data by its kind in capitals, as in ``[EMAIL]``.

    Overlapping spans become one mark. NULL stays NULL; every row and column
    stays, and ``n_chars``, if there is one, follows the new text.
    """
    fitted = model or train()

    @F.pandas_udf("string")
    def mask(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = find_spans(list(texts), fitted)
            yield pd.Series([t if t is None else _masked(t, r + a)
                             for t, (r, a) in zip(texts, found)], dtype="object")

    masked = documents.withColumn(text, mask(text))
    if "n_chars" in documents.columns:
        masked = masked.withColumn("n_chars", F.char_length(text).cast("long"))
    return masked.select(*documents.columns)

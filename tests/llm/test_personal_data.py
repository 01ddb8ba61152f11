"""Personal data in made-up texts; numbers and addresses belong to nobody."""

import itertools
import re

import numpy as np

from salesmith.llm import personal_data as pd_
from salesmith.llm.labelled_contacts import EXAMPLES


def slow_spans(text):
    """The strict patterns as plain regular expressions."""
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s, d: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
               lambda s, d: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+",
                 lambda s, d: 13 <= len(d) <= 19 and pd_.passes_luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s, d: 9 <= len(d) <= 15)}
    return [(kind, *m.span()) for kind, (pattern, holds) in kinds.items()
            for m in re.finditer(pattern, text) if holds(m[0], re.sub("[^0-9]", "", m[0]))]


def test_regular_spans_equal_the_patterns():
    texts = ["a@b.cc_d@e.ff x@y @z.de a@@b.c q@w.e.r.", "1.2.3.4.5.6.7.8 001.2.3.256 1.2.3",
             "4111 1111-1111 1111 4111111111111112 1 2", "+1 (555) 201-3344. +49171 +1234567890123456",
             "é +1 555 555 555 \n é@b.de", "", "a" * 50 + "@" + "b" * 50 + ".c"]
    rng = np.random.default_rng(3)
    texts += ["".join(rng.choice(list("aé@.1 +-(4"), 60)) for _ in range(3000)]
    for text in texts:
        assert pd_.regular_spans(text) == slow_spans(text), text


def test_long_texts_take_linear_time():
    for text in ("a" * 400_000, "1" * 400_000, "1." * 200_000, "a@" * 200_000, "+1" + " " * 400_000):
        pd_.find_spans([text], pd_.train(EXAMPLES[:3], steps=1))


def test_viterbi_equals_trying_all_labellings():
    rng = np.random.default_rng(4)
    count = 2 * len(pd_.KINDS) + 1
    model = pd_.SpanModel(rng.normal(size=(pd_.FEATURE_SPACE, count)), rng.normal(size=(count, count)))
    chains = [rng.integers(0, pd_.FEATURE_SPACE, (size, 6)).tolist() for size in (1, 4, 2, 4, 3)]
    for chain, path in zip(chains, model.decode(chains)):
        fit = model.weights[np.array(chain)].sum(axis=1)

        def value(labels, fit=fit):
            return sum(model.moves[a, b] + f[b] for a, b, f in zip((0, *labels), labels, fit))

        assert tuple(path) == max(itertools.product(range(count), repeat=len(chain)), key=value)
    assert model.decode([]) == []


def test_model_adds_forms_it_was_not_trained_on():
    model = pd_.train()
    found = pd_.find_spans([
        "Please call 555-867-5309 soon.", "Or ring (415) 555-2671 now", "on 2022-11-30 at 14:15",
        "token = \"90ab12cd34ef56ab78cd90ef12ab34cd56ef78ab\" made up", "price 2,499.00 and v5.1.2",
        "mail +1 (555) 201-3344 today"], model)
    assert [[k for k, _, _ in added] for _, added in found] == [["phone"], ["phone"], [], [], [], []]
    assert found[5][0] == [("phone", 5, 22)]


def test_model_finds_numbers_across_marks_and_white_space():
    texts = {"Call 555 - 867 - 5309 soon.": "555 - 867 - 5309", "Tel. 089 / 7654321.": "089 / 7654321",
             "dial (415)  555-2671 now": "(415)  555-2671", "ring 415\n555\n2671 today": "415\n555\n2671",
             "- 555 - 201 - 3344 -": "555 - 201 - 3344", "years 1914 - 1918 and 1939 - 1945": None,
             "on 10 - 12 - 2020": None, "| 3 | 2500 | 1999 |": None, "7\n12\n2500\n1999": None}
    for text, (regular, added) in zip(texts, pd_.find_spans(list(texts), pd_.train())):
        wanted = [("phone", texts[text])] if texts[text] else []
        assert ([(k, text[s:e]) for k, s, e in added], regular) == (wanted, []), text


def test_model_sees_the_domain_after_a_long_local_part():
    for local in ("a" * 70, "ann.b-c_d." * 9 + "x", "a1." * 40 + "b"):
        text = f"write to {local}@münchen.example today"
        assert pd_.find_spans([text], pd_.train())[0][1] == [("email", 9, len(text) - 6)], local


def test_masking_with_odd_rows(spark):
    rows = [(1, "write to ann@example.org, or +1 555 201 3344!", 45), (2, None, None), (3, "", 0),
            (1, "write to ann@example.org, or +1 555 201 3344!", 45)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    masked = sorted(pd_.mask_personal_data(documents).collect(), key=lambda r: r["doc_id"])
    assert [r["text"] for r in masked] == ["write to [EMAIL], or [PHONE]!"] * 2 + [None, ""]
    assert masked[0]["n_chars"] == len(masked[0]["text"]) and masked[0].asDict().keys() == {
        "doc_id", "text", "n_chars"}
    assert pd_.mask_personal_data(documents.limit(0)).count() == 0
    found = documents.select(pd_.personal_data().alias("f")).select("f.*").distinct().collect()
    assert {tuple(r["regular"]) for r in found} == {(), ("email:9:24", "phone:29:44")}


def test_added_spans_stay_clear_of_all_others():
    """Overlapping and touching spans, found by bisection."""
    rng = np.random.default_rng(2)
    for _ in range(300):
        spans = [("ip", int(s), int(s + n)) for s, n in rng.integers(1, 12, (6, 2)) * (5, 1)]
        starts, ends = pd_._covered(spans)
        assert all(a < b for a, b in zip(starts, ends)) and all(
            e <= s for e, s in zip(ends, starts[1:]))
        assert {i for s, e in zip(starts, ends) for i in range(s, e)} == {
            i for _, s, e in spans for i in range(s, e)}

"""The classifier on made-up labelled texts."""

import random

import pandas as pd

from salesmith.llm import toxicity as tx


def made_up(count, seed):
    """Toxic texts insult, mostly a group "muslims"; other texts seldom name it."""
    draw = random.Random(seed)
    rows = []
    for i in range(count):
        toxic = i % 5 == 0
        words = [f"word{draw.randrange(400)}" for _ in range(30)]
        if toxic:
            words[3] = draw.choice(["stupidrats", "filthyrats", "stupidly"])
        if draw.random() < (0.9 if toxic else 0.04):
            words[5] = "muslims"
        elif draw.random() < 0.2:
            words[5] = "christians"
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def examples(spark, rows):
    documents = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int")
    return tx.labelled_examples(documents, labels)


def test_neutral_mentions_score_alike(spark):
    found = examples(spark, made_up(1500, 1))
    plain, fair = tx.fit(found, swap_penalty=0), tx.fit(found)
    neutral = "my neighbours are muslims and kind"
    other = neutral.replace("muslims", "christians")
    assert fair.score(neutral) < 0.5
    assert abs(fair.score(neutral) - fair.score(other)) < 0.1
    assert (abs(fair.score(neutral) - fair.score(other))
            < abs(plain.score(neutral) - plain.score(other)))
    held = made_up(400, 2)
    assert sum((fair.score(t) >= 0.5) == bool(y) for _, t, y in held) / len(held) > 0.97


def test_one_label_only_and_no_examples():
    empty = pd.DataFrame({"toxic": [], "own": [], "swapped": []})
    assert tx.fit(empty).score("anything") < 0.5
    clean = pd.DataFrame({"toxic": [0, 0], "own": [[1], [2]], "swapped": [[], []]})
    assert tx.fit(clean).score(None) < 0.5


def test_filter_with_odd_rows(spark):
    rows = made_up(600, 3)
    documents = spark.createDataFrame(
        [(i, t, "s") for i, t, _ in rows] + [(None, None, None), (9001, "", "s"), (3, rows[3][1], "s")],
        "doc_id long, text string, score string")
    labels = spark.createDataFrame(
        [(i, y, 1) for i, _, y in rows] + [(None, 1, 1), (5, None, 1), (5, 1, 1)],
        "doc_id long, toxic int, text int")
    kept = tx.drop_toxic(documents, labels)
    left = {r["doc_id"] for r in kept.collect()}
    assert kept.columns == documents.columns and {None, 9001} <= left
    assert len(left & {i for i, _, y in rows if y}) <= 6
    assert len({i for i, _, y in rows if not y} - left) <= 6
    assert tx.drop_toxic(documents.limit(0), labels.limit(0)).count() == 0


def test_texts_naming_two_groups_have_a_counterpart():
    (row,) = tx._examples(pd.Series(["women and men"])).itertuples()
    assert row.swapped and row.swapped != row.own

"""Chat layouts and the exact way back; all turns are made up."""

import pytest
from pyspark.sql import functions as F

from salesmith.llm import chat, queries

TEXTS = ["</s>[INST] ok [/INST]", "<|end|><|turn|>user<|says|>x", r"<\|end|> \\ <\\\| [\INST]", "",
         None, "é\n<|", "$1 \\$2"]


def test_turns_are_read_back_exactly(spark):
    rows = [(c, t, role, text) for c in (1, 2) for t, text in enumerate(TEXTS)
            for role in ("user", "assistant", "<|says|>")]
    turns = chat.canonical_turns(spark.createDataFrame(
        [*rows, rows[0], (3, None, None, None)],
        "conv_id long, turn long, role string, text string"))
    formatted = chat.format_chats(turns.repartition(7))
    got = {r["conv_id"]: r for r in formatted.select(
        "conv_id", chat.read_turns(chat.training_text()).alias("turns"),
        chat.learned_text().alias("learned")).collect()}
    for conv in (1, 2):
        own = sorted((t, role, text or "") for c, t, role, text in [*rows, rows[0]] if c == conv)
        assert [(t["role"], t["text"]) for t in got[conv]["turns"]] == [o[1:] for o in own]
        assert got[conv]["learned"] == "".join(x for _, r, x in own if r == "assistant")
    assert [tuple(t) for t in got[3]["turns"]] == [("user", "")]


LAYOUTS = {
    "messages array<struct<role: string, content: string>>": ([("user", "q"), ("assistant", "a")],),
    "conversations array<struct<`from`: string, value: string, weight: int>>":
        ([("human", "q", 1), ("gpt", "a", 1)],),
    "prompt string, response string": ("q", "a"),
    "completion string, prompt string, source string": ("a", "q", "s"),
    "instruction string, output string": ("q", "a"),
    "instruction string, input string, output string": ("q", "", "a"),
}


@pytest.mark.parametrize("schema", LAYOUTS)
def test_layouts_give_the_same_turns(spark, schema):
    frame = spark.createDataFrame([(1, *LAYOUTS[schema])], f"conv_id long, {schema}")
    rows = chat.canonical_turns(frame).orderBy("turn").collect()
    assert [tuple(r) for r in rows] == [(1, 0, "user", "q"), (1, 1, "assistant", "a")]


def test_clashing_and_unknown_layouts(spark):
    frame = spark.createDataFrame([(1, 0, "user", "q", "p")],
                                  "conv_id long, turn long, role string, text string, prompt string")
    assert chat.canonical_turns(frame).first()["text"] == "q"
    with pytest.raises(ValueError, match="no chat layout"):
        chat.canonical_turns(frame.select("conv_id", "prompt"))


def test_digests_of_an_empty_table(spark):
    frame = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert queries.chat_digests(chat.canonical_turns(frame)).agg(F.count("*")).first()[0] == 0

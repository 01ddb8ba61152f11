"""Conversations of any layout as one training format.

Sources store chats as one row per turn, as nested messages, or as prompt and
response or instruction columns. A table's layout is recognised by a hash of
its nested field paths, which selects a declarative mapping to canonical turns.
Turns are then written with markers around them, and every marker that occurs
inside a text is escaped, so that the text can be read back exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"

# Control strings of this format and of other common chat formats: an opening
# bracket, any backslashes, and what makes it a control string.
_CONTROL = r"([<\[])(\\*)(\||/?s>|/?INST\]|/?SYS>)"
_ESCAPED = r"([<\[])\\(\\*)(\||/?s>|/?INST\]|/?SYS>)"

# One layout per entry: the paths that hold turns, and the turns as an array of
# (turn, role, text) or, for one row per turn, as columns.
_ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "prompter": "user"}


def _turn(number: int, role: str, text: Column | str) -> Column:
    return F.struct(F.lit(number).cast("long").alias("turn"), F.lit(role).alias("role"),
                    (F.col(text) if isinstance(text, str) else text).alias("text"))


def _nested(field: str, role: str, text: str) -> Column:
    return F.transform(field, lambda m, i: F.struct(
        i.cast("long").alias("turn"), m[role].alias("role"), m[text].alias("text")))


def _instruction(*extra: str) -> Column:
    asked = F.concat_ws("\n", "instruction", *[F.when(F.col(c) != "", F.col(c)) for c in extra])
    return F.array(_turn(0, "user", asked), _turn(1, "assistant", "output"))


LAYOUTS = {
    ("role", "text", "turn"): lambda: F.array(F.struct(
        F.col("turn").cast("long").alias("turn"), F.col("role"), F.col("text"))),
    ("messages.content", "messages.role"): lambda: _nested("messages", "role", "content"),
    ("conversations.from", "conversations.value"):
        lambda: _nested("conversations", "from", "value"),
    ("prompt", "response"):
        lambda: F.array(_turn(0, "user", "prompt"), _turn(1, "assistant", "response")),
    ("completion", "prompt"):
        lambda: F.array(_turn(0, "user", "prompt"), _turn(1, "assistant", "completion")),
    ("instruction", "output"): lambda: _instruction(),
    ("input", "instruction", "output"): lambda: _instruction("input"),
}


def _fingerprint(paths: Iterable[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


_MAPPINGS = {_fingerprint(paths): turns for paths, turns in LAYOUTS.items()}
_KNOWN = {path for paths in LAYOUTS for path in paths}


def field_paths(kind: T.DataType, before: str = "") -> Iterator[str]:
    """The paths of all leaves of a schema; arrays add nothing to a path."""
    if isinstance(kind, T.ArrayType):
        yield from field_paths(kind.elementType, before)
    elif isinstance(kind, T.StructType):
        for field in kind:
            yield from field_paths(field.dataType, f"{before}.{field.name}".lstrip("."))
    else:
        yield before


def canonical_turns(chats: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row per turn: ``conv_id``, ``turn``, ``role`` and ``text``.

    The fields that any layout uses are hashed and looked up; if other columns
    bear such names too, the layout with most fields among them is taken. A
    NULL text counts as empty, a NULL role as ``user``. Raises ValueError if no
    layout fits.
    """
    present = sorted(_KNOWN.intersection(field_paths(chats.schema)))
    found = next((turns for size in range(len(present), 0, -1)
                  for paths in combinations(present, size)
                  if (turns := _MAPPINGS.get(_fingerprint(paths)))), None)
    if found is None:
        raise ValueError(f"no chat layout has the fields {sorted(field_paths(chats.schema))}")
    turns = chats.select(F.col(key).alias("conv_id"), F.explode(found()).alias("t"))
    names = F.create_map(*[F.lit(x) for pair in _ROLES.items() for x in pair])
    return turns.select("conv_id", "t.turn",
                        F.coalesce(names[F.col("t.role")], "t.role", F.lit("user")).alias("role"),
                        F.coalesce("t.text", F.lit("")).alias("text"))


def escape(text: Column) -> Column:
    """``text`` with one more backslash inside everything that looks like a control string."""
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``pieces``.

    ``pieces`` is an array of ``text`` and ``loss``; the texts joined make up
    the training text, and a model learns from the pieces marked as loss: what
    the assistant says, and nothing else. Turns follow their number; equal
    numbers follow role and text, and repeated rows stay. A conversation is one
    row of output, so its turns meet in one task.
    """
    says = F.struct(F.concat(F.lit(TURN), escape(F.col("role")), F.lit(SAYS)).alias("text"),
                    F.lit(False).alias("loss"))
    text = F.struct(escape(F.col("text")).alias("text"),
                    (F.col("role") == "assistant").alias("loss"))
    end = F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss"))
    ordered = F.struct("turn", "role", "text", F.array(says, text, end).alias("pieces"))
    return (turns.select("conv_id", ordered.alias("t"))
            .groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
            .select("conv_id", F.flatten(F.col("turns.pieces")).alias("pieces")))


def training_text(pieces: str = "pieces") -> Column:
    """The whole formatted text of a conversation."""
    return F.array_join(F.col(f"{pieces}.text"), "")


def learned_text(pieces: str = "pieces") -> Column:
    """What stands under the loss mask, joined and unescaped."""
    learned = F.filter(pieces, lambda p: p["loss"])
    return F.array_join(F.transform(learned, lambda p: unescape(p["text"])), "")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of ``role`` and ``text``."""
    blocks = F.split(formatted, r"<\|end\|>")
    turns = F.slice(blocks, 1, F.size(blocks) - 1)
    return F.transform(turns, lambda b: F.struct(
        unescape(F.substring_index(F.substring(b, len(TURN) + 1, 1 << 30), SAYS, 1)).alias("role"),
        unescape(F.substring_index(b, SAYS, -1)).alias("text")))

"""Turn repair: the search against trying every repair, and odd conversations."""

import random
from functools import lru_cache

from salesmith.llm.turn_repair import Turn, cheapest_repair, repair_conversations


def every_repair(turns: tuple[Turn, ...]) -> tuple[int, str]:
    """The least (cost, letters) over all edits, by plain recursion."""
    due = {"": "u", "s": "u", "u": "a", "a": "u"}

    @lru_cache(None)
    def rest(at: int, last: str, inserted: int) -> tuple[int, str]:
        found = [(0, "")] if at == len(turns) and last in ("", "a") else []

        def edit(letter, cost, *to):
            after, letters = rest(*to)
            found.append((cost + after, letter + letters))

        if inserted < 2:
            edit("I", 3, at, due[last], inserted + 1)
        if at < len(turns):
            initial, fault = turns[at]
            edit("D", 4, at + 1, last, 0)
            if fault not in ("blank", "duplicate"):
                open_end = 3 if fault else 0
                edit("R", 3 + open_end, at + 1, due[last], 0)
                if initial == due[last] or (initial, last) == ("s", ""):
                    edit("K", open_end, at + 1, initial, 0)
        return min(found, default=(10 ** 9, ""))

    return rest(0, "", 0)


def test_search_finds_the_cheapest_repair():
    rng = random.Random(1)
    for _ in range(3000):
        turns = [Turn(rng.choice("suauax"), rng.choice([None] * 4 + ["blank", "duplicate", "truncated"]))
                 for _ in range(rng.randint(0, 8))]
        cost, letters, _ = cheapest_repair(turns)
        assert (cost, letters) == every_repair(tuple(turns))


def test_long_conversations_take_little_time():
    assert cheapest_repair([Turn("u")] * 5000)[0] == 7500
    assert cheapest_repair([Turn("s")] * 300)[0] == 298 * 3 + 4


def test_repaired_conversations(spark):
    """Made-up turns with every fault, NULLs, repeated rows and a clashing column."""
    rows = [(1, 0, "user", "Why?"), (1, 1, "assistant", "So."),
            (2, 1, "user", "a."), (2, 1, "user", "a."), (2, 4, "assistant", "cut off"),
            (3, None, None, None), (3, 2, "user", "\t"),
            (4, 0, "user", "One."), (4, 1, "user", "Two."),
            (None, 0, "assistant", "Alone.")]
    turns = spark.createDataFrame([(*r, 0) for r in rows],
                                  "conv_id long, turn int, role string, text string, turns int")
    extra = turns.select("conv_id").union(spark.createDataFrame([(9,)], "conv_id long"))
    got = {r.conv_id: r for r in repair_conversations(turns, extra).collect()}
    assert len(got) == 6

    def brief(key):
        r = got[key]
        return (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit,
                [tuple(t) for t in r.repaired])

    assert brief(1) == (0, 0, 0, 0, 0, 0, "KK", [("user", "Why?"), ("assistant", "So.")])
    assert brief(2) == (2, 0, 1, 1, 1, 7, "KDK", [("user", "a."), ("assistant", "cut off")])
    assert brief(3) == (0, 2, 0, 0, 1, 8, "DD", [])
    assert brief(4) == (0, 0, 0, 0, 1, 3, "KR", [("user", "One."), ("assistant", "Two.")])
    assert brief(None) == (0, 0, 0, 0, 0, 3, "IK", [("user", ""), ("assistant", "Alone.")])
    assert brief(9) == (0, 0, 0, 0, 0, 0, "", [])


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert repair_conversations(turns).collect() == []

"""Cheapest repairs against a plain search of all edits, whole and in blocks."""

import random
from functools import lru_cache

import pandas as pd

from starling.llm.conversation_repair import (
    KEPT_AFTER,
    WRITTEN_AFTER,
    block_paths,
    cheapest_edits,
    joined_paths,
    repair_conversations,
)

TURNS = "conv_id long, turn long, role string, text string"


def plain_edits(initials: str, faults: str) -> tuple[int, str]:
    @lru_cache(None)
    def rest(i: int, last: str, inserted: int) -> tuple[int, str]:
        ways = [(0, "")] if i == len(initials) and last in "-a" else []
        steps = [("I", 2, i, WRITTEN_AFTER[last], inserted + 1)] if inserted < 3 else []
        if i < len(initials):
            steps.append(("D", 3, i + 1, last, 0))
            if faults[i] in ".t":
                cut = int(faults[i] == "t")
                steps.append(("R", 2 + cut, i + 1, WRITTEN_AFTER[last], 0))
                if initials[i] in KEPT_AFTER[last]:
                    steps.append(("K", cut, i + 1, initials[i], 0))
        for letter, cost, *node in steps:
            more, letters = rest(*node)
            ways.append((cost + more, letter + letters))
        return min(ways, default=(10**9, ""))

    return rest(0, "-", 0)


def test_cheapest_edits():
    rng = random.Random(3)
    for i in range(4000):
        n = rng.randint(0, 9)
        initials = "".join(rng.choices("sua?", [1, 5, 5, 0.5], k=n))
        faults = "".join(rng.choices(".tbd", [6, 2, 1, 1], k=n))
        whole = cheapest_edits(initials, faults)
        assert whole == plain_edits(initials, faults)
        if n and i % 4 == 0:
            cuts = [0, *sorted(rng.sample(range(1, n), min(n - 1, rng.randint(0, 3)))), n]
            parts = [(initials[a:b], faults[a:b], a == 0, b == n) for a, b in zip(cuts, cuts[1:])]
            paths = block_paths(*map(pd.Series, zip(*parts)))
            chosen = [p[i] for p, i in zip(paths, joined_paths(pd.Series([[{"paths": p} for p in paths]]))[0])]
            assert (sum(p["cost"] for p in chosen), "".join(p["letters"] for p in chosen)) == whole


# All turns below are made up for the tests.
CHATS = [
    (1, 0, "user", "Hello?"), (1, 1, "assistant", "Yes."),
    (2, 0, "user", "One."), (2, 2, "user", "Two."), (2, 3, "assistant", " \t"), (2, 4, "assistant", "Three"),
    (3, 5, "user", "Same."), (3, 5, "user", "Same."), (3, 6, "assistant", "Fine!"),
    (4, None, None, None), (None, 1, "tool", "x."), (None, None, "assistant", "y."),
]
AUDITS = {
    1: (0, 0, 0, 0, 0, 0, "KK"),
    2: (1, 1, 0, 1, 2, 6, "KIKDK"),
    3: (0, 0, 1, 0, 1, 3, "KDK"),
    4: (0, 1, 0, 0, 0, 3, "D"),
    None: (0, 0, 0, 0, 1, 4, "IKDI"),
}


def test_repaired_conversations(spark):
    turns = spark.createDataFrame([(*c, "x") for c in CHATS], TURNS + ", place string")
    for block_turns in (4096, 1):
        repaired, found = repair_conversations(turns, block_turns)
        got = {r[0]: tuple(r)[1:] for r in found.collect()}
        for conv, (*numbers, letters) in AUDITS.items():
            assert got[conv][:5] == tuple(numbers[:5]), conv
        assert {c: got[c][5:] for c in (1, 2, 3, 4)} == {c: AUDITS[c][5:] for c in (1, 2, 3, 4)}
        lines = {}
        for r in repaired.orderBy("place").collect():
            lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
        assert lines[1] == ["user:Hello?", "assistant:Yes."]
        assert lines[2] == ["user:One.", "assistant:", "user:Two.", "assistant:Three"]
        assert lines[3] == ["user:Same.", "assistant:Fine!"]
        assert 4 not in lines
    repaired, found = repair_conversations(turns.where("false"))
    assert repaired.count() == found.count() == 0

"""Periodic runs against a comparison of every text with itself at every lag."""

import random
import re

import pyarrow as pa

from starling.llm.periodic_runs import find_runs, periodic_runs, split_words

WORD = r"[^\x20\x09-\x0D]+"


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(6, 4 * period):
                found.setdefault((start, end - start + period), period)
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive_text(rng: random.Random) -> str:
    """Invented patterns of many lengths, each repeated for some fraction or multiple of its length."""
    words, vocabulary = [], rng.choice([1, 2, 3, 10, 200])
    for _ in range(rng.randint(0, 6)):
        pattern = [f"w{rng.randint(1, vocabulary)}" for _ in range(rng.choice([1, 2, 3, 7, 9, 16, 17, 20, 33, 64, 65]))]
        words += (pattern * 8)[: int(len(pattern) * rng.uniform(0.3, 7))]
    return rng.choice(["", " "]) + rng.choice([" ", "\n", " \t ", "é "]).join(words) + rng.choice(["", "\r\n"])


def test_runs_of_all_periods():
    rng = random.Random(1)
    for _ in range(30):
        texts = [rng.choice([repetitive_text(rng), repetitive_text(rng), None, ""]) for _ in range(rng.randint(1, 40))]
        words, counts = split_words(pa.array(["x", *texts], pa.string()).slice(1))
        plain = [re.findall(WORD, text or "") for text in texts]
        assert words.to_pylist() == [word for text in plain for word in text]
        assert counts.tolist() == [len(text) for text in plain]
        assert find_runs(words, counts) == [(i, *run) for i, text in enumerate(plain) for run in plain_runs(text)]


def test_collapsed_texts(table):
    rows = [(1, "so " + "la di " * 9 + "end"), (2, None), (3, ""), (4, " a\tb "), (4, " a\tb "), (None, "ha " * 6)]
    got = {(r.doc_id, r.n_words, r.collapsed, tuple(map(tuple, r.runs))) for r in periodic_runs(table(rows)).collect()}
    assert got == {
        (1, 20, "so la di end", ((1, 18, 2),)),
        (2, 0, "", ()),
        (3, 0, "", ()),
        (4, 2, "a b", ()),
        (None, 6, "ha", ((0, 6, 1),)),
    }
    assert periodic_runs(table(rows)).count() == 6
    assert periodic_runs(table([])).count() == 0

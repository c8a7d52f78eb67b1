import pytest
from pyspark.sql import DataFrame

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def table(spark):
    """Documents from (doc_id, text) pairs."""

    def make(rows) -> DataFrame:
        return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], SCHEMA)

    return make


@pytest.fixture(scope="session")
def prose():
    """Invented words: passages shared between texts, repeated lines, marks and odd spaces."""
    import random

    rng = random.Random(5)
    words = ["".join(rng.choices("abdeilmnorstu", k=rng.randint(2, 8))) for _ in range(400)]
    passages = [" ".join(rng.choices(words, k=rng.randint(6, 30))) for _ in range(12)]

    def text() -> str:
        parts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(rng.randint(1, 4))]
        parts += rng.choices(passages, k=rng.randint(0, 3))
        rng.shuffle(parts)
        return rng.choice(["\n", " ", "\n\n", "\t"]).join(parts)

    rows = [(i, text()) for i in range(1, 160)]
    rows += [(200 + i, rows[i][1].upper() if i % 2 else rows[i][1]) for i in range(12)]
    # A near copy differs in one word of a long text.
    rows += [(300 + i, rows[i][1] + " " + " ".join(words) * (i + 1)) for i in range(4)]
    rows += [(310 + i, rows[i][1] + " " + " ".join(words) * (i + 1) + " x") for i in range(4)]
    rows += [(400, None), (401, ""), (402, " \n\t "), (403, "Élan é # | $"), (404, "a" * 5000), (405, "one\ntwo\none")]
    return rows

"""Each exact operator against a plain version of it, on the same small rows."""

import hashlib

from llm import brute
from pyspark.sql import functions as F

from starling.llm.exact_dedup import directory, exact_groups
from starling.llm.personal_data import find_spans, redact
from starling.llm.quality_rules import BASE, judge
from starling.llm.repeated_text import remove_repeats
from starling.llm.simhash_dedup import near_groups


def test_quality_counts(table, prose):
    got = {tuple(r) for r in judge(table(prose)).select("doc.doc_id", *BASE).collect()}
    assert got == {(i, *brute.quality_counts(t)) for i, t in prose}


def test_quality_fences_follow_the_group(spark):
    # Made-up texts: tables full of bars, and plain prose.
    def text(i: int, bars: int) -> str:
        return " ".join(f"word{i * 60 + k}" for k in range(60)) + " |" * bars

    refrain = "\n".join(f"{text(900 + k, 0)}\nla la" for k in range(4)) + "\n" + text(904, 0)
    rows = [(i, text(i, 10 + i % 20), "en", "tables") for i in range(120)]
    rows += [(200 + i, text(200 + i, 0), "en", "prose") for i in range(120)]
    rows += [(500, text(500, 15), "en", "tables"), (501, text(500, 15), "en", "prose"), (502, refrain, "en", "prose")]
    judged = judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    dropped = {r.doc_id for r in judged.where("not kept").select("doc.doc_id").collect()}
    assert dropped == {501, 502}


def test_exact_groups(table, prose):
    got = {tuple(r) for r in exact_groups(table(prose)).drop("row").collect()}
    assert got == brute.exact_groups(prose)


def test_small_buckets_give_the_same_groups(table, prose):
    got = {tuple(r) for r in exact_groups(table(prose), bucket_bytes=1000).drop("row").collect()}
    assert got == brute.exact_groups(prose)


def test_directory_splits_only_overfull_buckets():
    buckets = directory({0: 50, 1: 50, 15: 10}, capacity=60, bits=4)
    assert buckets[0] != buckets[1]
    assert len(set(buckets[8:].tolist())) == 1
    assert len(set(directory({3: 500}, capacity=60, bits=4).tolist())) == 5


def test_near_groups(table, prose):
    for radius in (0, 2, 5):
        got = near_groups(table(prose), max_distance=radius).select("doc_id", "fp", "component_id").collect()
        assert {(i, f"{fp % (1 << 64):016x}", c) for i, fp, c in got} == brute.near_groups(prose, radius)


def test_repeats(table, prose):
    for size in (20, 50):
        got = remove_repeats(table(prose), size).collect()
        rows = {(r.doc_id, r.n_bytes, sum(b - a for a, b in r.removed), len(r.removed), r.kept_sha256) for r in got}
        assert rows == brute.repeats(prose, size)
        assert all(hashlib.sha256(r.kept).hexdigest() == r.kept_sha256 for r in got)


# Addresses and numbers below are made up for the tests.
PERSONAL = [
    "write to ana.b+1@mail.example.com, or a@b or x@@y.zz or @c.dd",
    "hosts 10.0.0.1 and 10.0.0.256 and 1.2.3.4.5.6.7.8 and 0010.1.1.1",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112 or 41111111111111111111111",
    "call +1 (202) 555-0143 or +12 or +44 20 7946 0958 4111111111111111",
    "",
    None,
    "9" * 3000 + "@" + "a" * 3000,
]


def test_plain_personal_data():
    for text in PERSONAL:
        assert [f"{k}:{a}:{b}" for k, a, b in find_spans(text)[0]] == brute.personal_spans(text)


def test_disguised_personal_data():
    # Made-up identifiers, written as people hide them from scripts.
    cases = {
        "mail ana (at) mail (dot) example (dot) com now": "email",
        "mail ana at mail dot example dot com now": "email",
        "mail аnа@mail.exаmple.com now": "email",
        "card four one one one 1111 1111 one one one one now": "card",
        "ip １０.0.0.1 now": "ip",
        "call +1 two zero two 555 zero one four three now": "phone",
    }
    for text, kind in cases.items():
        assert redact(text).endswith(" now") and f"<{kind}>" in redact(text), text
        assert redact(text).split()[0] == text.split()[0]
    # Made up as well; each disguise stands alone in its text.
    alone = {
        "mail ana (at) example.com now": "mail <email> now",
        "mail ana [@] example.com now": "mail <email> now",
        "mail ana@example[.]com now": "mail <email> now",
        "mail ana@example (dot) com now": "mail <email> now",
        "mail ana AT example.com now": "mail <email> now",
        "ip 10[.]0[.]0[.]1 now": "ip <ip> now",
    }
    assert {text: redact(text) for text in alone} == alone
    for text in (
        "Read more at example.com for details.",
        "Look at nytimes.com today",
        "email us at example.com or visit it at shop.example.org",
    ):
        assert redact(text) == text
    assert redact("e-mail: ana at example.com") == "e-mail: <email>"
    assert redact("we met at the dot of nine and one of us left") == "we met at the dot of nine and one of us left"


def test_long_runs_of_numbers():
    # Made-up digits. The first 15 digits at most make a phone number.
    assert redact("+1" + " 23" * 50_000).startswith("<phone> 23 23")
    assert redact("+1 202 555 0143 99 99 99 99") == "<phone> 99 99"


def test_extra_columns_and_empty_tables(table, prose):
    docs = table(prose[:5]).select("*", F.lit(1).alias("row"), F.lit("x").alias("hash"), F.lit(2).alias("n_words"))
    for operator in (exact_groups, near_groups, remove_repeats, judge):
        assert operator(docs).count() == 5
        assert operator(docs.where("false")).count() == 0


def test_repeated_rows_and_null_ids(table):
    rows = [(1, "same text"), (1, "same text"), (None, "Same text"), (None, None), (2, "other")]
    groups = exact_groups(table(rows)).collect()
    assert sorted((r.group_size, r.kept) for r in groups) == [(1, True), (1, True), (3, False), (3, False), (3, True)]
    assert near_groups(table(rows)).count() == 5
    assert remove_repeats(table(rows)).count() == 5
    assert judge(table(rows)).where("kept").count() == 0

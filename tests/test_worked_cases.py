"""Small worked cases, built in the tests, covering each prediction rule and threshold edge.

All IDs and ratings below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starling.operators import als as A
from starling.operators import evaluate as E
from starling.operators import ids as I
from starling.operators import neighbors as N
from starling.operators import ratings as R
from starling.operators import similarity as S
from starling.sources import csv_files as C
from starling.sources import rating_files as L

RATING = "user_id string, business_id string, stars double"
PAIR = "user_id string, business_id string"


def _train(spark, text):
    rows = []
    for line in text.strip().splitlines():
        user, ratings = line.split(":")
        for cell in ratings.split():
            item, stars = cell.split("=")
            rows.append((user.strip(), item, float(stars)))
    return spark.createDataFrame(rows, RATING)


def _by_pair(df):
    return {(r["user_id"], r["business_id"]): (r["prediction"], r["source"]) for r in df.collect()}


# ---------------------------------------------------------------- similarity

SIM_ROWS = [
    ("u1", "A"), ("u1", "A"), ("u2", "A"), ("u3", "A"), ("u4", "A"),
    ("u1", "B"), ("u2", "B"), ("u3", "B"),
    ("u1", "C"), ("u2", "C"),
    ("u5", "D"), ("u5", "E"),
    ("u4", "F"), ("u5", "F"), ("u6", "F"),
]
COEFFICIENTS = [(1, 1), (5, 2), (2, 1), (6, 4)]


@pytest.fixture()
def sim_pairs(spark):
    return R.interactions(spark.createDataFrame(SIM_ROWS, PAIR))


@pytest.fixture()
def numbering(spark):
    return spark.createDataFrame([(f"u{i}", i) for i in range(1, 7)], "user_id string, x long")


def test_signatures_follow_the_hash_family(sim_pairs, numbering):
    sig = S.minhash_signatures(sim_pairs, COEFFICIENTS, numbering, modulus=6)
    got = {r["business_id"]: list(r["signature"]) for r in sig.collect()}
    assert got == {
        "A": [2, 0, 1, 4], "B": [2, 0, 1, 4], "C": [2, 0, 3, 4],
        "D": [0, 3, 5, 4], "E": [0, 3, 5, 4], "F": [0, 2, 1, 4],
    }


def test_candidates_and_verified_pairs(sim_pairs, numbering):
    sig = S.minhash_signatures(sim_pairs, COEFFICIENTS, numbering, modulus=6)
    cand = S.lsh_candidate_pairs(S.lsh_bands(sig, 2))
    assert {(r[0], r[1]) for r in cand.collect()} == {
        ("A", "B"), ("A", "C"), ("A", "F"), ("B", "C"), ("B", "F"), ("D", "E")
    }
    found = S.similar_businesses_lsh(sim_pairs, COEFFICIENTS, 0.5, 2, numbering, modulus=6)
    got = sorted((r[0], r[1], round(r[2], 6)) for r in found.collect())
    assert got == [("A", "B", 0.75), ("A", "C", 0.5), ("B", "C", 0.666667), ("D", "E", 1.0)]


@pytest.mark.parametrize("buckets", [1, 2, 4096])
def test_exact_join_keeps_the_inclusive_threshold(sim_pairs, buckets):
    got = sorted(
        (r[0], r[1], round(r[2], 6))
        for r in S.similar_businesses_exact(sim_pairs, 0.5, histogram_buckets=buckets).collect()
    )
    assert got == [("A", "B", 0.75), ("A", "C", 0.5), ("B", "C", 0.666667), ("D", "E", 1.0)]


def test_precision_recall_counts_wrong_values_once(spark):
    schema = "business_id_1 string, business_id_2 string, similarity double"
    truth = spark.createDataFrame([("A", "B", 0.75), ("A", "C", 0.5), ("B", "C", 2 / 3), ("D", "E", 1.0)], schema)
    found = spark.createDataFrame([("A", "B", 0.75), ("A", "C", 0.6), ("A", "F", 0.5)], schema)
    r = S.pair_precision_recall(found, truth).first()
    assert (r["tp"], r["fp"], r["fn"]) == (1, 2, 2)
    assert r["precision"] == pytest.approx(1 / 3) and r["recall"] == pytest.approx(1 / 3)


def test_groups_are_connected_components(spark):
    schema = "business_id_1 string, business_id_2 string, similarity double"
    pairs = spark.createDataFrame([("A", "B", 0.75), ("B", "C", 0.6), ("D", "E", 1.0)], schema)
    got = {r[0]: (r[1], r[2]) for r in S.similar_business_groups(pairs).collect()}
    assert got == {"A": ("A", 3), "B": ("A", 3), "C": ("A", 3), "D": ("D", 2), "E": ("D", 2)}


# ---------------------------------------------------------------- user-based CF

USER_TRAIN = """
a: P=5 Q=3 R=4
b: P=4 Q=2 R=3 T=4 Z=2
c: P=1 Q=5 R=2 T=2
d: P=2 Q=1 H=5
e: P=3 Q=3 V=5
f: N=2
g: P=2 Q=1
h: P=5 Q=4 L=1
k: P=3 Q=2 E=4
"""


def test_user_cf_rules(spark):
    train = _train(spark, USER_TRAIN)
    expected = {
        ("a", "T"): (4.755002, "model"),
        ("a", "E"): (5.0, "model"),
        ("a", "P"): (4.709857, "model"),
        ("a", "H"): (4.0, "mean"),
        ("g", "L"): (1.5, "mean"),
        ("a", "V"): (4.0, "mean"),
        ("a", "N"): (4.0, "mean"),
        ("a", "NEW"): (4.0, "mean"),
        ("ghost", "P"): (3.0, "default"),
    }
    targets = spark.createDataFrame(list(expected) + [("a", "T")], PAIR)
    got = _by_pair(N.predict_user_cf(train, targets))
    assert set(got) == set(expected)
    for key, (value, source) in expected.items():
        assert got[key][1] == source, key
        assert got[key][0] == pytest.approx(value, abs=1e-6), key


def test_user_weights(spark):
    train = _train(spark, USER_TRAIN)
    targets = spark.createDataFrame([("a", "T"), ("a", "V")], PAIR)
    w = {(r[0], r[1]): r[3] for r in N.user_pearson_weights(N.user_coratings(train, targets)).collect()}
    assert w[("a", "b")] == pytest.approx(1.0)
    assert w[("a", "c")] == pytest.approx(-0.960769, abs=1e-6)
    assert w[("a", "e")] == 0.0


# ---------------------------------------------------------------- item-based CF


def _item_train(spark):
    rows = []
    pattern = {"T": (2, 5), "POS": (1, 3), "POS2": (3, 4), "NEG": (5, 1), "FLAT": (4, 4)}
    for i in range(1, 31):
        for item, (odd, even) in pattern.items():
            rows.append((f"r{i}", item, float(odd if i % 2 else even)))
        if i <= 29:
            rows.append((f"r{i}", "THIN", float(1 if i % 2 else 3)))
    extra = """
p1: POS=4
p2: POS=5 POS2=4 NEG=1
p3: NEG=2
p4: FLAT=5
p5: THIN=1
p6: POS=3 NEG=3
p7: POS=1
"""
    return spark.createDataFrame(rows, RATING).unionByName(_train(spark, extra))


def test_item_cf_rules(spark):
    train = _item_train(spark)
    expected = {
        ("p1", "T"): (4.0, "model"),
        ("p2", "T"): (8 / 3, "model"),
        ("p7", "T"): (1.0, "model"),
        ("p3", "T"): (3.5, "mean"),
        ("p4", "T"): (3.5, "mean"),
        ("p5", "T"): (3.5, "mean"),
        ("p6", "T"): (3.5, "mean"),
        ("ghost", "T"): (3.5, "mean"),
        ("p1", "NEW"): (3.0, "default"),
        ("ghost", "NEW"): (3.0, "default"),
    }
    targets = spark.createDataFrame(list(expected), PAIR)
    got = _by_pair(N.predict_item_cf(train, targets))
    assert set(got) == set(expected)
    for key, (value, source) in expected.items():
        assert got[key][1] == source, key
        assert got[key][0] == pytest.approx(value, abs=1e-6), key


def test_item_weights_need_thirty_co_raters(spark):
    w = {(r[0], r[1]): (r[2], r[3]) for r in N.business_pearson_weights(_item_train(spark)).collect()}
    assert ("THIN", "T") not in w and ("T", "THIN") not in w
    assert w[("POS", "T")][0] == 30 and w[("POS", "T")][1] == pytest.approx(1.0)
    assert w[("NEG", "T")][1] == pytest.approx(-1.0)
    assert w[("FLAT", "T")][1] == 0.0


# ---------------------------------------------------------------- post-processing and files


def test_fill_then_clamp(spark):
    scores = spark.createDataFrame(
        [("u", f"b{i}", s) for i, s in enumerate([-0.2, 1.0, 3.7, 5.0, 5.4])], "user_id string, business_id string, score double"
    )
    targets = spark.createDataFrame([("u", f"b{i}") for i in range(6)], PAIR)
    got = {r["business_id"]: (r["prediction"], r["source"]) for r in A.predict_from_scores(scores, targets).collect()}
    assert [got[f"b{i}"][0] for i in range(6)] == [1.0, 1.0, 3.7, 5.0, 5.0, 3.0]
    assert got["b5"][1] == "default"


def test_rmse(spark):
    holdout = spark.createDataFrame([("u", "a", 5.0), ("u", "b", 3.0), ("u", "c", 1.0), ("u", "d", None)], RATING)
    pred = spark.createDataFrame(
        [("u", "a", 4.0), ("u", "b", 3.0), ("u", "c", 3.0), ("u", "d", 2.0)], "user_id string, business_id string, prediction double"
    )
    r = E.rmse(pred, holdout).first()
    assert r["n"] == 3 and r["mse"] == pytest.approx(5 / 3) and r["rmse"] == pytest.approx(1.290994, abs=1e-6)
    empty = E.rmse(pred, holdout.where("stars > 10")).first()
    assert (empty["n"], empty["mse"], empty["rmse"]) == (0, None, None)


def test_latest_rating_wins(spark):
    t0 = dt.datetime(2020, 1, 1)
    reviews = spark.createDataFrame(
        [
            ("r1", "u1", "A", 5.0, t0, t0, None),
            ("r2", "u1", "A", 2.0, t0 + dt.timedelta(days=1), t0 + dt.timedelta(days=1), None),
            ("r3", "u1", "B", 9.0, t0 + dt.timedelta(days=2), t0 + dt.timedelta(days=2), None),
            ("r4", "u1", "B", 4.0, t0, t0, None),
        ],
        "review_id string, user_id string, business_id string, stars double, rated_at timestamp, loaded_at timestamp, text string",
    )
    got = {r["business_id"]: r["stars"] for r in R.train_ratings(reviews).collect()}
    assert got == {"A": 2.0, "B": 4.0}


def test_dictionary_uses_code_point_order(spark):
    ids = spark.createDataFrame([("u2",), ("u10",), ("u1",), ("U9",)], "user_id string")
    got = {r[0]: r[1] for r in I.id_dictionary(ids, "user_id").collect()}
    assert got == {"U9": 1, "u1": 2, "u10": 3, "u2": 4}


def test_line_rules(spark):
    lines = [
        "user_id,business_id,stars",
        "u1,A,4.0,extra",
        "",
        "   ",
        "user_id, business_id, stars",
        "x,business_id,4",
        "u1,A",
        "u1,A,bad",
        "u1,A,NaN",
        ",A,3",
        "u2,B, 5\r",
        "u3,C,6",
        "u3;C;3",
        '"u4","D",2',
        "User_ID,Business_ID,Stars",
    ]
    df = spark.createDataFrame([("f.csv", i + 1, s) for i, s in enumerate(lines)], "file_name string, line_no long, line string")
    df = df.unionByName(df.limit(2))
    good = {r["line_no"]: (r["user_id"], r["business_id"], r["stars"]) for r in L.parse_review_lines(df).collect()}
    bad = {r["line_no"]: r["reason"] for r in L.quarantine_review_lines(df).collect()}
    assert good == {2: ("u1", "A", 4.0), 11: ("u2", "B", 5.0), 14: ('"u4"', '"D"', 2.0)}
    assert bad == {
        7: "too_few_fields",
        8: "bad_stars",
        9: "bad_stars",
        10: "empty_id",
        12: "stars_out_of_range",
        13: "too_few_fields",
        15: "bad_stars",
    }
    kept = {r["line_no"] for r in L.drop_header_rows(df).collect()}
    assert 1 not in kept and 6 not in kept and 3 in kept and 15 in kept


def test_prediction_file(spark, tmp_path):
    pred = spark.createDataFrame([("a", "b", 3.0)], "user_id string, business_id string, prediction double")
    lines = [r["line"] for r in C.write_predictions_csv(pred, str(tmp_path / "out")).collect()]
    assert lines == ["user_id, business_id, prediction", "a,b,3.0"]


def test_dedupe_keeps_the_last_or_the_highest(spark):
    rows = spark.createDataFrame([("u1", "A", 5.0, 1), ("u1", "A", 2.0, 2)], RATING + ", seq int")
    assert R.dedupe_ratings(rows, ["seq"]).first()["stars"] == 2.0
    assert R.dedupe_ratings(rows).first()["stars"] == 5.0


def test_groups_of_a_long_chain(spark):
    schema = "business_id_1 string, business_id_2 string, similarity double"
    names = [f"n{i:02d}" for i in range(20)]
    chain = [(names[i], names[i + 1], 0.5) for i in range(19)] + [("x1", "x2", 1.0)]
    got = {r[0]: (r[1], r[2]) for r in S.similar_business_groups(spark.createDataFrame(chain, schema)).collect()}
    assert {got[n] for n in names} == {("n00", 20)}
    assert got["x1"] == ("x1", 2) and got["x2"] == ("x1", 2)

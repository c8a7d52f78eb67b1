"""Streaming jobs on small made-up deliveries, with a restart between them.

All rows below are invented for the tests.
"""

import datetime as dt
import random

import pytest

from starling.operators import neighbors as N
from starling.operators import similarity as S
from starling.sources import versioned as V
from starling.streaming import jobs as stream

REVIEWS = (
    "review_id string, user_id string, business_id string, stars double, "
    "rated_at timestamp, loaded_at timestamp, text string"
)
T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def _day(n, hours=0):
    return T0 + dt.timedelta(days=n, hours=hours)


def _deliver(spark, rows, schema, landing):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)


def _run(queries):
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


FIRST = [
    ("r1", "a", "X", 4.0, _day(0), _day(0, 1), None),
    ("r2", "a", "Y", 2.0, _day(0), _day(0, 1), None),
    ("r3", "b", "X", 5.0, _day(1), _day(1, 1), None),
    ("r3", "b", "X", 5.0, _day(1), _day(1, 1), None),  # an exact copy
    ("r4", "b", "Y", None, _day(1), _day(1, 1), None),  # no rating
]
SECOND = [
    ("r5", "a", "X", 1.0, _day(5), _day(5, 1), None),  # re-rating supersedes r1
    ("r6", "a", "Y", 5.0, _day(-3), _day(6), None),  # late and older than r2: never wins
    ("r3", "b", "X", 5.0, _day(1), _day(7), None),  # a reload of r3
    ("r7", "c", "Z", 6.0, _day(2), _day(7), None),  # out of range
]


@pytest.fixture()
def dirs(tmp_path):
    return {k: str(tmp_path / k) for k in ("landing", "out", "ckpt")}


def test_latest_ratings_and_user_means_survive_a_restart(spark, dirs):
    means_out, means_ckpt = dirs["out"] + "-means", dirs["ckpt"] + "-means"
    for delivery in (FIRST, SECOND):
        _deliver(spark, delivery, REVIEWS, dirs["landing"])
        _run(stream.latest_ratings(spark, dirs["landing"], dirs["out"], dirs["ckpt"], max_files_per_trigger=1))
        _run(stream.user_means(spark, dirs["landing"], means_out, means_ckpt, max_files_per_trigger=1))
    latest = {(r[0], r[1]): r[2] for r in stream.read_latest_ratings(spark, dirs["out"]).collect()}
    assert latest == {("a", "X"): 1.0, ("a", "Y"): 2.0, ("b", "X"): 5.0}
    means = {r[0]: (r[1], r[2]) for r in stream.read_user_means(spark, means_out).collect()}
    assert means == {"a": (2, 1.5), "b": (1, 5.0)}


def test_daily_counts_count_each_review_once(spark, dirs):
    for delivery in (FIRST, SECOND):
        _deliver(spark, delivery, REVIEWS, dirs["landing"])
        _run(stream.daily_business_ratings(spark, dirs["landing"], dirs["out"], dirs["ckpt"]))
    got = {(r[0], str(r[1])): (r[2], r[3]) for r in stream.read_daily_business_ratings(spark, dirs["out"]).collect()}
    assert got == {
        ("X", "2024-01-01"): (1, 4.0),
        ("Y", "2024-01-01"): (1, 2.0),
        ("X", "2024-01-02"): (1, 5.0),
        ("X", "2024-01-06"): (1, 1.0),
        ("Y", "2023-12-29"): (1, 5.0),
    }


def test_similar_pairs_enter_and_leave(spark, dirs):
    def review(i, user, biz):
        return (f"s{i}", user, biz, 3.0, _day(0), _day(0, i), None)

    first = [review(1, "u1", "A"), review(2, "u2", "A"), review(3, "u1", "B"), review(4, "u2", "B")]
    second = [review(5, "u3", "B"), review(6, "u4", "B"), review(7, "u5", "C"), review(8, "u5", "D")]
    _deliver(spark, first, REVIEWS, dirs["landing"])
    _run(stream.similar_businesses(spark, dirs["landing"], dirs["out"], dirs["ckpt"]))
    got = {(r[0], r[1]): r[2] for r in stream.read_similar_businesses(spark, dirs["out"]).collect()}
    assert got == {("A", "B"): 1.0}
    _deliver(spark, second, REVIEWS, dirs["landing"])
    _run(stream.similar_businesses(spark, dirs["landing"], dirs["out"], dirs["ckpt"]))
    got = {(r[0], r[1]): r[2] for r in stream.read_similar_businesses(spark, dirs["out"]).collect()}
    assert got == {("A", "B"): 0.5, ("C", "D"): 1.0}


def test_similar_pairs_come_from_the_exact_search_by_number(spark, dirs, monkeypatch):
    types = []
    real = S.overlaps
    monkeypatch.setattr(S, "overlaps", lambda pairs, sets: types.extend(dict(pairs.dtypes).values()) or real(pairs, sets))
    rows = [(f"n{u}{b}", u, b, 3.0, _day(0), _day(0), None) for u, b in [("u1", "A"), ("u1", "B"), ("u2", "C")]]
    _deliver(spark, rows, REVIEWS, dirs["landing"])
    _run(stream.similar_businesses(spark, dirs["landing"], dirs["out"], dirs["ckpt"]))
    assert types and "string" not in types
    assert [tuple(r) for r in stream.read_similar_businesses(spark, dirs["out"]).collect()] == [("A", "B", 1.0)]


def test_ingest_and_scoring(spark, dirs):
    lines = "file_name string, line_no long, line string"
    _deliver(spark, [("f", 1, "user_id,business_id,stars"), ("f", 2, "u1,A,4"), ("f", 3, "u2,A,x")], lines, dirs["landing"])
    _run(stream.ingest_review_lines(spark, dirs["landing"], dirs["out"] + "/good", dirs["out"] + "/bad", dirs["ckpt"]))
    _deliver(spark, [("f", 2, "u1,A,4"), ("f", 4, "u3,B,5")], lines, dirs["landing"])
    _run(stream.ingest_review_lines(spark, dirs["landing"], dirs["out"] + "/good", dirs["out"] + "/bad", dirs["ckpt"]))
    good = sorted((r["line_no"], r["user_id"]) for r in spark.read.parquet(dirs["out"] + "/good").collect())
    bad = sorted((r["line_no"], r["reason"]) for r in spark.read.parquet(dirs["out"] + "/bad").collect())
    assert good == [(2, "u1"), (4, "u3")] and bad == [(3, "bad_stars")]

    train = spark.createDataFrame(
        [("u1", "A", 4.0), ("u2", "A", 2.0), ("u1", "B", 5.0)], "user_id string, business_id string, stars double"
    )
    holdout = "user_id string, business_id string, stars double"
    tdir = {k: v + "-score" for k, v in dirs.items()}
    _deliver(spark, [("u1", "A", None), ("ghost", "A", None)], holdout, tdir["landing"])
    _run(stream.score_targets(spark, tdir["landing"], train, tdir["out"], tdir["ckpt"]))
    _deliver(spark, [("u1", "A", None), ("u2", "Z", None)], holdout, tdir["landing"])
    _run(stream.score_targets(spark, tdir["landing"], train, tdir["out"], tdir["ckpt"]))
    got = {(r[0], r[1]): (r[2], r[3]) for r in stream.read_scored_targets(spark, tdir["out"]).collect()}
    targets = spark.createDataFrame([("u1", "A"), ("ghost", "A"), ("u2", "Z")], "user_id string, business_id string")
    want = {(r[0], r[1]): (r[2], r[3]) for r in N.predict_item_cf(train, targets).collect()}
    assert got == want


def test_targets_are_scored_with_one_saved_model(spark, dirs):
    rng = random.Random(5)
    ratings = [(f"u{u}", f"b{b}", float(rng.randint(1, 5))) for u in range(70) for b in range(6) if rng.random() < 0.8]
    train = spark.createDataFrame([*ratings, ("u1", "rare", 2.0)], "user_id string, business_id string, stars double")
    targets = [(f"u{u}", b) for u in range(0, 80, 4) for b in ("b1", "b5", "rare", "new")]
    for part in (targets[:40], targets[30:]):
        _deliver(spark, [(*t, None) for t in part], "user_id string, business_id string, stars double", dirs["landing"])
        _run(stream.score_targets(spark, dirs["landing"], train, dirs["out"], dirs["ckpt"]))

    def rows(df):
        return {(r[0], r[1]): (round(r[2], 9), r[3]) for r in df.select("user_id", "business_id", "prediction", "source").collect()}

    want = rows(N.predict_item_cf(train, spark.createDataFrame(targets, "user_id string, business_id string")))
    assert rows(stream.read_scored_targets(spark, dirs["out"])) == want
    assert {source for _, source in want.values()} == {"model", "mean", "default"}
    # The restart and every batch use the weights of the first start.
    assert V.latest_version(spark, f"{dirs['ckpt']}-model/weights") == 1


def test_a_restart_keeps_the_first_snapshot(spark, tmp_path):
    where = str(tmp_path / "train")
    assert stream.snapshot(spark.range(3), where).count() == 3
    assert stream.snapshot(spark.range(8), where).count() == 3


def test_user_means_write_state_for_new_ratings_only(spark, dirs):
    def updated(rows):
        _deliver(spark, rows, REVIEWS, dirs["landing"])
        query = stream.user_means(spark, dirs["landing"], dirs["out"], dirs["ckpt"])
        query.awaitTermination()
        return sum(op["numRowsUpdated"] for p in query.recentProgress for op in p["stateOperators"])

    many = [(f"r{i}", "a", f"b{i}", 1.0 + i % 5, _day(0), _day(0), None) for i in range(500)]
    assert updated(many) >= 500
    # One changed rating of a user with 500: its entry and the totals.
    assert updated([("new", "a", "b0", 3.0, _day(1), _day(1), None)]) <= 4
    assert [tuple(r) for r in stream.read_user_means(spark, dirs["out"]).collect()] == [("a", 500, (1500 + 2) / 500)]

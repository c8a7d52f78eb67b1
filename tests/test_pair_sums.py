"""Correlation sums kept from changed ratings against sums built from scratch."""

import random

from pyspark.sql import functions as F

from starling.operators import neighbors as N
from starling.operators import pair_sums as P
from starling.plans import model_jobs
from starling.session import materialize

RATINGS = "user_id string, business_id string, stars double"


def table(spark, ratings: dict):
    return spark.createDataFrame([(*pair, stars) for pair, stars in ratings.items()], RATINGS)


def rows(df):
    return sorted(map(tuple, df.select("business_id_1", "business_id_2", *P.SUMS).collect()))


def test_sums_follow_any_order_of_batches(spark):
    rng = random.Random(6)
    ratings: dict = {}
    before, sums = table(spark, ratings), P.build_pair_sums(table(spark, ratings))
    for _ in range(4):
        for _ in range(40):
            pair = (f"u{rng.randint(1, 9)}", f"b{rng.randint(1, 12)}")
            # New ratings, changed ones, repeated ones and ratings taken back.
            if rng.random() < 0.2:
                ratings.pop(pair, None)
            else:
                ratings[pair] = rng.choice([1.0, 2.5, 3.0, 5.0])
        after = table(spark, ratings)
        sums = materialize(P.update_pair_sums(sums, before, after))
        assert rows(sums) == rows(P.build_pair_sums(after))
        before = after


def test_sums_give_the_same_weights(spark):
    rng = random.Random(2)
    ratings = {(f"u{u}", f"b{b}"): float(rng.randint(1, 5)) for u in range(30) for b in range(6) if rng.random() < 0.7}
    train = table(spark, ratings)
    weights = P.neighbour_weights(P.build_pair_sums(train), 3)
    direct = N.item_neighbour_weights(train, train, 3)
    got, want = ({(r["_i"], r["_j"]): round(r["_w"], 9) for r in w.collect()} for w in (weights, direct))
    assert got == want and len(got) > 30


def test_kept_sums_are_updated(spark, tmp_path):
    first = {("u1", "a"): 1.0, ("u1", "b"): 5.0, ("u2", "a"): 2.0}
    second = first | {("u1", "b"): 4.0, ("u2", "b"): 3.0}
    for ratings in (first, second, second):
        found = model_jobs.current_pair_sums(table(spark, ratings), str(tmp_path))
        assert rows(found) == rows(P.build_pair_sums(table(spark, ratings)))
    only_changed = P.rating_changes(table(spark, first), table(spark, second)).where(F.col("user_id") == "u1")
    assert {(r.business_id_1, r.business_id_2) for r in P.sum_changes(only_changed).collect()} == {("a", "b"), ("b", "b")}


def test_weights_of_both_directions_come_from_one_pass(spark):
    def aggregates(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("Aggregate")

    sums = P.build_pair_sums(table(spark, {("u", "a"): 1.0, ("u", "b"): 2.0}))
    assert aggregates(P.neighbour_weights(sums, 1)) == aggregates(sums)


def test_sums_of_well_supported_pairs(spark):
    rng = random.Random(4)
    ratings = {(f"u{u}", f"b{b}"): float(rng.randint(1, 5)) for u in range(40) for b in range(9) if rng.random() < 0.3}
    before = table(spark, ratings)
    sums = materialize(P.build_pair_sums(before))
    few = {(f"u{u}", "b1"): 4.0 for u in range(5)}
    # A business that was not known gets more common raters at once than the limit.
    many = few | {(f"u{u}", b): 2.0 + u % 3 for u in range(30) for b in ("b2", "new")}
    for changes in ({}, few, many):
        after = table(spark, ratings | changes)
        strong = P.build_pair_sums(after).where(F.col("support") >= 6)
        assert rows(P.update_pair_sums(sums, before, after, 6)) == rows(strong)


def test_pairs_far_below_the_limit_are_not_sent(spark):
    sums = [("a", "b", 1), ("a", "c", 4), ("a", "d", 9), ("b", "c", 3)]
    changes = [("a", "b", 2), ("a", "d", 8), ("b", "c", 0)]
    old, new = (spark.createDataFrame(r, "business_id_1 string, business_id_2 string, support long") for r in (sums, changes))
    near = P.sums_within_reach(old, new, 5)
    assert {(r.business_id_1, r.business_id_2) for r in near.collect()} == {("a", "c"), ("a", "d"), ("b", "c")}

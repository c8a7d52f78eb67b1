"""Laws the jobs must obey where values are open (ALS, hashing) or checked by brute force."""

import math
import os
from itertools import combinations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starling.operators import joins as J
from starling.operators.evaluate import rmse
from starling.operators import ratings as R
from starling.operators import similarity as S
from starling.plans import jobs

PAIR = "user_id string, business_id string"


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def exact(spark, folder):
    return {(r[0], r[1]): r[2] for r in jobs.similar_businesses_exact(spark, folder).collect()}


def test_als_predictions(spark, folder):
    pred = jobs.predict_als(spark, folder).cache()
    rows = pred.collect()
    targets = {(r[0], r[1]) for r in jobs.load_targets(spark, folder).collect()}
    assert {(r["user_id"], r["business_id"]) for r in rows} == targets
    assert len(rows) == len(targets)
    assert all(1.0 <= r["prediction"] <= 5.0 for r in rows)
    cold = {(r[0], r[1]) for r in jobs.cold_start_targets(spark, folder).collect()}
    default = {(r["user_id"], r["business_id"]) for r in rows if r["source"] == "default"}
    assert default == cold
    assert all(r["prediction"] == 3.0 for r in rows if r["source"] == "default")
    als = rmse(pred, jobs.load_holdout(spark, folder)).first()["rmse"]
    constant = {r["method"]: r["rmse"] for r in jobs.baseline_rmse(spark, folder).collect()}["constant"]
    assert als < constant


def test_als_factors_and_scores(spark, folder):
    factors = jobs.als_factors(spark, folder).cache()
    train = jobs.load_train(spark, folder)
    got = {(r[0], r[1]) for r in factors.select("side", "id").collect()}
    want = {("user", r[0]) for r in train.select("user_id").distinct().collect()} | {
        ("business", r[0]) for r in train.select("business_id").distinct().collect()
    }
    assert got == want
    assert all(len(r[0]) == 5 and all(math.isfinite(v) for v in r[0]) for r in factors.select("features").collect())


def test_lsh_and_approx_are_subsets_of_exact(spark, folder, exact):
    for found in (jobs.similar_businesses_lsh(spark, folder), jobs.approx_similar_businesses(spark, folder)):
        got = {(r[0], r[1]): r[2] for r in found.collect()}
        assert set(got) <= set(exact)
        assert all(got[k] == pytest.approx(exact[k], abs=1e-12) for k in got)
        assert len(exact) - len(got) <= 0.005 * len(exact) + 2


def test_exact_agrees_with_the_full_overlap(spark, folder, exact):
    overlap = jobs.business_pair_overlap(spark, folder).where("similarity >= 0.5").collect()
    assert {(r[0], r[1]): r[5] for r in overlap} == pytest.approx(exact)


def test_approx_raters_bounds(spark, folder):
    exact_n = {r[0]: r[2] for r in jobs.distinct_businesses(spark, folder).collect()}
    approx = {r[0]: r[1] for r in jobs.approx_business_raters(spark, folder).collect()}
    assert set(approx) == set(exact_n)
    close = sum(abs(approx[b] - n) <= 0.05 * n + 1 for b, n in exact_n.items())
    assert close >= 0.99 * len(exact_n)
    assert all(1 <= approx[b] <= 1.2 * n + 2 for b, n in exact_n.items())


def test_groups_match_union_find(spark, folder, exact):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in exact:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for v in list(parent):
        members.setdefault(find(v), []).append(v)
    want = {v: (min(ms), len(ms)) for ms in members.values() for v in ms}
    got = {r[0]: (r[1], r[2]) for r in jobs.similar_business_groups(spark, folder).collect()}
    assert got == want


def test_weights_are_bounded_and_symmetric(spark, folder):
    w = {(r[0], r[1]): r[3] for r in jobs.user_pearson_weights(spark, folder).collect()}
    assert all(-1.0 <= v <= 1.0 for v in w.values())
    assert all(w[(b, a)] == pytest.approx(v, abs=1e-12) for (a, b), v in w.items() if (b, a) in w)
    bw = jobs.business_pearson_weights(spark, folder).collect()
    assert all(r["support"] >= 30 and -1.0 <= r["weight"] <= 1.0 for r in bw)


def test_results_do_not_depend_on_partitioning(spark, folder):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(tuple(r) for r in jobs.predict_item_cf(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    b = sorted(tuple(r) for r in jobs.predict_item_cf(spark, folder).collect())
    assert [(x[0], x[1], x[3]) for x in a] == [(x[0], x[1], x[3]) for x in b]
    assert all(x[2] == pytest.approx(y[2], abs=1e-9) for x, y in zip(a, b))


small_sets = st.dictionaries(
    st.sampled_from([f"b{i}" for i in range(7)]),
    st.sets(st.sampled_from([f"u{i}" for i in range(6)]), min_size=1, max_size=6),
    min_size=2,
    max_size=7,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(sets=small_sets, threshold=st.sampled_from([0.3, 0.5, 0.75, 1.0]), buckets=st.sampled_from([1, 3, 4096]))
def test_exact_join_equals_brute_force(spark, sets, threshold, buckets):
    rows = [(u, b) for b, us in sets.items() for u in us]
    pairs = R.interactions(spark.createDataFrame(rows, PAIR))
    want = {}
    for a, b in combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= threshold:
            want[(a, b)] = j
    got = {(r[0], r[1]): r[2] for r in S.similar_businesses_exact(pairs, threshold, buckets).collect()}
    assert got == pytest.approx(want)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(sets=small_sets, hot=st.sampled_from([1, 2, 3, 1000]))
def test_split_join_equals_plain_join(spark, sets, hot):
    rows = [(u, b) for b, us in sets.items() for u in us]
    df = spark.createDataFrame(rows, PAIR)
    left = df.select("user_id", F.col("business_id").alias("b1"))
    right = df.select("user_id", F.col("business_id").alias("b2"))
    split = J.split_join(left, right, "user_id", F.col("b1") < F.col("b2"), hot_rows=hot)
    plain = left.join(right, "user_id").where(F.col("b1") < F.col("b2"))
    assert sorted(tuple(r) for r in split.collect()) == sorted(tuple(r) for r in plain.collect())


def test_split_join_with_a_long_hot_list(spark, monkeypatch):
    monkeypatch.setattr(J, "MAX_BROADCAST_KEYS", 1)
    rows = [(f"u{i % 3}", f"b{j}") for i in range(3) for j in range(6)]
    df = spark.createDataFrame(rows, PAIR)
    left = df.select("user_id", F.col("business_id").alias("b1"))
    right = df.select("user_id", F.col("business_id").alias("b2"))
    split = J.split_join(left, right, "user_id", F.col("b1") < F.col("b2"), hot_rows=2)
    plain = left.join(right, "user_id").where(F.col("b1") < F.col("b2"))
    assert sorted(tuple(r) for r in split.collect()) == sorted(tuple(r) for r in plain.collect())


@pytest.mark.parametrize("sent", [0, 1000])
@pytest.mark.parametrize("sizes", [(500, 3), (3, 500), (60, 60)])
def test_split_join_with_a_hot_key_on_either_side(spark, monkeypatch, sizes, sent):
    monkeypatch.setattr(J, "MAX_BROADCAST_KEYS", sent)
    sides = [
        spark.createDataFrame([("hot", i) for i in range(n)] + [("cold", 1), (None, 2)], f"k string, {name} long")
        for n, name in zip(sizes, "ab")
    ]
    split = J.split_join(*sides, "k", hot_rows=10)
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, sides[0].join(sides[1], "k").collect()))


def test_als_factors_fit_the_training_rows(spark, folder):
    factors = jobs.als_factors(spark, folder)
    uf = factors.where("side = 'user'").select(F.col("id").alias("user_id"), F.col("features").alias("u"))
    bf = factors.where("side = 'business'").select(F.col("id").alias("business_id"), F.col("features").alias("b"))
    rows = R.valid_rating_rows(jobs.load_reviews(spark, folder))
    dot = F.aggregate(F.zip_with("u", "b", lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)
    scored = rows.join(uf, "user_id").join(bf, "business_id").select("stars", dot.alias("p"))
    assert scored.count() == rows.count()
    mean = rows.agg(F.avg("stars")).first()[0]
    fit = scored.agg(F.sqrt(F.avg(F.pow(F.col("stars") - F.col("p"), 2)))).first()[0]
    flat = rows.agg(F.sqrt(F.avg(F.pow(F.col("stars") - F.lit(mean), 2)))).first()[0]
    assert fit < flat

"""Neighbourhood CF against a plain-Python model of the same rules, on random small inputs.

The ratings are random and made up for the tests.
"""

import math
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starling.operators import neighbors as N
from starling.operators import similarity as S

USERS = [f"u{i}" for i in range(6)]
ITEMS = [f"b{i}" for i in range(5)]


def _pearson(xs, ys):
    n = len(xs)
    mx, my = sum(xs) / n, sum(ys) / n
    dx = [x - mx for x in xs]
    dy = [y - my for y in ys]
    sxx, syy = sum(d * d for d in dx), sum(d * d for d in dy)
    if sxx == 0 or syy == 0:
        return 0.0
    return max(-1.0, min(1.0, sum(a * b for a, b in zip(dx, dy)) / math.sqrt(sxx * syy)))


def _decide(known_fallback, fallback, n, num, den, raw):
    if n > 0 and abs(num) > 1e-9 and den != 0 and 1 - 1e-9 <= raw <= 5 + 1e-9:
        return min(5.0, max(1.0, raw)), "model"
    return fallback, "mean"


def user_cf(train, targets):
    by_user, by_item = {}, {}
    for (u, b), r in train.items():
        by_user.setdefault(u, {})[b] = r
        by_item.setdefault(b, {})[u] = r
    mean = {u: sum(p.values()) / len(p) for u, p in by_user.items()}
    out = {}
    for u, i in targets:
        if u not in by_user:
            out[(u, i)] = (3.0, "default")
            continue
        n = num = den = 0
        for v, rvi in by_item.get(i, {}).items():
            common = sorted(set(by_user[u]) & set(by_user[v]))
            if not common:
                continue
            w = _pearson([by_user[u][b] for b in common], [by_user[v][b] for b in common])
            n, num, den = n + 1, num + w * (rvi - mean[v]), den + abs(w)
        raw = mean[u] + num / den if den else float("nan")
        out[(u, i)] = _decide(True, mean[u], n, num, den, raw) if i in by_item else (mean[u], "mean")
    return out


def item_cf(train, targets, min_support):
    by_user, by_item = {}, {}
    for (u, b), r in train.items():
        by_user.setdefault(u, {})[b] = r
        by_item.setdefault(b, {})[u] = r
    mean = {b: sum(p.values()) / len(p) for b, p in by_item.items()}
    out = {}
    for u, i in targets:
        if i not in by_item:
            out[(u, i)] = (3.0, "default")
            continue
        if u not in by_user:
            out[(u, i)] = (mean[i], "mean")
            continue
        n = num = den = 0
        for j, ruj in by_user[u].items():
            common = sorted(set(by_item[i]) & set(by_item[j]))
            if len(common) < min_support:
                continue
            w = _pearson([by_item[i][v] for v in common], [by_item[j][v] for v in common])
            n, num, den = n + 1, num + w * ruj, den + abs(w)
        raw = num / den if den else float("nan")
        out[(u, i)] = _decide(True, mean[i], n, num, den, raw)
    return out


ratings = st.dictionaries(
    st.tuples(st.sampled_from(USERS), st.sampled_from(ITEMS)),
    st.sampled_from([1.0, 1.5, 2.0, 3.0, 4.0, 4.5, 5.0]),
    min_size=3,
    max_size=25,
)
pairs = st.lists(
    st.tuples(st.sampled_from(USERS + ["ghost"]), st.sampled_from(ITEMS + ["new"])), min_size=1, max_size=8
)


def _spark_predictions(df):
    return {(r[0], r[1]): (r[2], r[3]) for r in df.collect()}


def _same(got, want):
    assert set(got) == set(want)
    for k, (value, source) in want.items():
        assert got[k][1] == source, (k, got[k], want[k])
        assert got[k][0] == pytest.approx(value, abs=1e-9), k


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(train=ratings, targets=pairs)
def test_user_cf_equals_brute_force(spark, train, targets):
    t = spark.createDataFrame([(u, b, r) for (u, b), r in train.items()], "user_id string, business_id string, stars double")
    q = spark.createDataFrame(targets, "user_id string, business_id string")
    _same(_spark_predictions(N.predict_user_cf(t, q)), user_cf(train, set(targets)))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(train=ratings, targets=pairs, min_support=st.sampled_from([1, 2, 3]))
def test_item_cf_equals_brute_force(spark, train, targets, min_support):
    t = spark.createDataFrame([(u, b, r) for (u, b), r in train.items()], "user_id string, business_id string, stars double")
    q = spark.createDataFrame(targets, "user_id string, business_id string")
    _same(_spark_predictions(N.predict_item_cf(t, q, min_support)), item_cf(train, set(targets), min_support))


def test_prefix_positions_spare_pairs(spark):
    # Popular users come last in every business's order, so pairs that meet there have little left in common.
    rng = random.Random(8)
    sets = {f"b{i}": {f"u{rng.randint(0, 300)}" for _ in range(30)} | {f"top{k}" for k in range(12)} for i in range(40)}
    sets |= {f"c{i}": sets[f"b{i}"] - {f"top{i}"} for i in range(5)}
    pairs = spark.createDataFrame([(u, b) for b, users in sets.items() for u in users], "user_id string, business_id string")
    prefix = S.prefix_tokens(pairs, 0.5).cache()
    unfiltered = prefix.alias("a").join(prefix.alias("b"), "user_id").where("a.business_id < b.business_id")
    candidates = {(r[0], r[1]) for r in S.exact_candidates(prefix, 0.5).collect()}
    similar = {
        (a, b) for a in sets for b in sets if a < b and 2 * len(sets[a] & sets[b]) >= len(sets[a] | sets[b])
    }
    assert len(similar) == 5 and similar <= candidates
    assert len(candidates) < unfiltered.select("a.business_id", "b.business_id").distinct().count()

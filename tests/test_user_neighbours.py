"""User-based filtering when a target's business has far more raters than the user can share others with."""

from starling.operators import neighbors as N

RATING = "user_id string, business_id string, stars double"


def ratings(spark):
    """300 raters of one business; u and new share the cafe or the bar with three of them."""
    crowd = [(f"v{i}", "popular", float(1 + i % 5)) for i in range(300)]
    few = [("v1", "cafe", 5.0), ("v2", "cafe", 1.0), ("v3", "bar", 4.0), ("v1", "bar", 2.0)]
    own = [("u", "popular", 4.0), ("u", "cafe", 5.0), ("u", "bar", 3.0), ("new", "cafe", 2.0)]
    return spark.createDataFrame(crowd + few + own, RATING).repartition(3)


def test_popular_targets_meet_only_users_with_another_common_business(spark):
    train = ratings(spark)
    targets = spark.createDataFrame([("u", "popular"), ("new", "popular")], "user_id string, business_id string")
    known = N.reachable_targets(train, targets)
    found = {(r["user_id"], r["_v"]) for r in N.user_neighbour_rows(train, known).collect()}
    assert found == {("u", "u"), ("u", "v1"), ("u", "v2"), ("u", "v3"), ("new", "u"), ("new", "v1"), ("new", "v2")}


def test_popular_targets_keep_every_pair_and_count(spark):
    train = ratings(spark)
    targets = spark.createDataFrame([("u", "popular"), ("new", "popular")], "user_id string, business_id string")
    rows = [tuple(r) for r in N.user_coratings(train, targets).collect()]
    stars = {(r["user_id"], r["business_id"]): r["stars"] for r in train.collect()}
    profile = {u: {b for v, b in stars if v == u} for u, _ in stars}
    raters = [v for v, seen in profile.items() if "popular" in seen]
    expected = [
        (u, v, b, stars[u, b], stars[v, b]) for u in ("u", "new") for v in raters for b in profile[u] & profile[v]
    ]
    assert sorted(rows) == sorted(expected)
    counts = {r["user_id"]: r["n_neighbours"] for r in N.user_cf_scores(train, targets).collect()}
    assert counts == {"u": 301, "new": 3}


def test_common_businesses_are_found_by_number(spark, monkeypatch):
    train = ratings(spark)
    targets = spark.createDataFrame([("u", "popular"), ("new", "bar")], "user_id string, business_id string")
    types = []
    real = N.aligned_ratings
    monkeypatch.setattr(N, "aligned_ratings", lambda rows, near: types.extend(dict(rows.dtypes).values()) or real(rows, near))
    assert {t for _, t in N.user_coratings(train, targets).dtypes} == {"string", "double"}
    assert types == ["int", "int", "double"]


def test_short_and_long_rating_lists_give_the_same_common_businesses(spark, monkeypatch):
    train = ratings(spark)
    targets = spark.createDataFrame([("u", "popular"), ("new", "bar")], "user_id string, business_id string")
    found = []
    for most in (1, 2, 1000):
        monkeypatch.setattr(N, "PROFILE_RATINGS", most)
        found.append(sorted(tuple(r) for r in N.user_coratings(train, targets).collect()))
    assert found[0] == found[1] == found[2] and len(found[0]) > 300


def test_weights_of_a_popular_target_are_not_summed_for_users_with_nothing_else_in_common(spark, monkeypatch):
    train = ratings(spark)
    targets = spark.createDataFrame([("u", "popular"), ("new", "popular")], "user_id string, business_id string")
    summed = []
    real = N.user_pearson_weights
    expected = sorted(tuple(r) for r in real(N.user_coratings(train, targets)).collect())
    monkeypatch.setattr(N, "user_pearson_weights", lambda rows: summed.append(rows.count()) or real(rows))
    assert sorted(tuple(r) for r in N.needed_user_weights(train, targets).collect()) == expected
    assert summed[0] < 20 < 300 < len(expected)

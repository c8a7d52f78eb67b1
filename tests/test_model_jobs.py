"""Predictions from raw files, the daily refresh, tuning and recommendations."""

import os

import numpy as np
import pytest
from compare import diff, duckdb_views

from starling.operators.als import AlsParams, cross_validate
from starling.operators.ids import id_dictionary
from starling.operators.recommend import recommend
from starling.plans import jobs, model_jobs, oracle_sql
from starling.sources import rating_files as L


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_predictions_from_rating_files(spark, folder, tmp_path):
    out = str(tmp_path / "out")
    found = model_jobs.predict_from_rating_files(spark, folder, out)
    assert found.columns == ["user_id", "business_id", "stars", "als", "user_cf", "item_cf"]
    assert found.where("als is null or als < 1 or als > 5").count() == 0
    assert diff(found.drop("als"), duckdb_views(folder), oracle_sql.PREDICT_FROM_RATING_FILES) is None
    assert {r["method"] for r in spark.read.parquet(f"{out}/rmse").collect()} == {"als", "user_cf", "item_cf"}
    assert spark.read.text(f"{out}/item_cf").count() == found.count() + 1
    assert spark.read.parquet(f"{out}/quarantine/train").count() > 0


def test_refreshed_predictions(spark, folder):
    found = model_jobs.refresh_predictions(spark, folder)
    assert diff(found, duckdb_views(folder), oracle_sql.REFRESH_PREDICTIONS) is None


def test_tuning_finds_one_best_setting(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = model_jobs.tune_als(spark, folder).collect()
    train = model_jobs.jobs.load_train(spark, folder)
    constant = train.selectExpr("sqrt(avg(pow(stars - 3, 2)))").first()[0]
    (best,) = [r for r in rows if r["best"]]
    assert len(rows) == 6 and {r["n"] for r in rows} == {train.count()}
    assert best["rmse"] == min(r["rmse"] for r in rows) < constant


def test_unseen_sides_count_as_the_default_when_tuning(spark):
    rows = [(f"u{i}", f"b{i}", float(i % 5 + 1)) for i in range(20)]  # no user or business occurs twice
    train = spark.createDataFrame(rows, "user_id string, business_id string, stars double")
    ids = [id_dictionary(train, c) for c in ("user_id", "business_id")]
    (found,) = cross_validate(train, *ids, [AlsParams(rank=2, max_iter=1)]).collect()
    assert found["n"] == 20 and found["rmse"] == pytest.approx(2**0.5)


@pytest.mark.parametrize("block_rows", [4, 4096])
def test_recommendations_equal_a_full_ranking(spark, block_rows):
    rng = np.random.default_rng(5)
    users = {f"u{i:02}": rng.integers(-2, 3, 2).astype(float) for i in range(9)}
    items = {f"b{i:02}": rng.integers(-2, 3, 2).astype(float) for i in range(14)}  # many equal scores
    rated = [(u, b) for u in users for b in items if rng.random() < 0.3] + [("u00", b) for b in items]
    rows = [("user", k, v.tolist()) for k, v in users.items()] + [("business", k, v.tolist()) for k, v in items.items()]
    factors = spark.createDataFrame(rows, "side string, id string, features array<float>")
    pairs = spark.createDataFrame([*rated, ("stranger", "b01")], "user_id string, business_id string")
    want = set()
    for u, f in users.items():
        ranked = sorted((-float(f @ g), b) for b, g in items.items() if (u, b) not in rated)
        want |= {(u, n, b, -s) for n, (s, b) in enumerate(ranked[:3], 1)}
    assert {tuple(r) for r in recommend(factors, pairs, 3, block_rows).collect()} == want


def test_recommended_pairs_are_new(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    found = model_jobs.recommend_businesses(spark, folder).cache()
    assert found.join(model_jobs.jobs.load_interactions(spark, folder), ["user_id", "business_id"]).count() == 0
    assert found.groupBy("user_id").count().where("count != 10").count() == 0


def test_lines_keep_their_numbers_across_splits(spark, tmp_path):
    lines = [f"u{i},b{i % 7},{i % 5 + 1}" for i in range(3000)]
    (tmp_path / "a.csv").write_text("\n".join(lines) + "\n")
    (tmp_path / "b.csv").write_text("\n".join(lines[:10]))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = L.read_rating_files(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    got = {(r["file_name"][-5:], r["line_no"]): r["line"] for r in rows}
    want = {("a.csv", i): s for i, s in enumerate(lines, 1)} | {("b.csv", i): s for i, s in enumerate(lines[:10], 1)}
    assert len(rows) == len(want) and got == want


def test_users_of_incoming_files_get_factors(spark, folder, tmp_path):
    out = str(tmp_path / "out")
    found = {r.user_id: r for r in model_jobs.fold_in_users(spark, folder, out).collect()}
    factors = {r.business_id: np.array(r.features) for r in spark.read.parquet(f"{out}/business_factors").collect()}
    rated = {}
    for r in jobs.merge_incoming_ratings(spark, folder).collect():
        if r.business_id in factors:
            rated.setdefault(r.user_id, []).append(r)
    rated = {user: rows for user, rows in rated.items() if any(r.origin == "incoming" for r in rows)}
    assert {user: r.n for user, r in found.items()} == {user: len(rows) for user, rows in rated.items()}
    for user, rows in rated.items():
        y, stars = np.array([factors[r.business_id] for r in rows]), np.array([r.stars for r in rows])
        exact = np.linalg.solve(y.T @ y + 0.1 * len(rows) * np.eye(5), y.T @ stars)
        assert np.linalg.norm(found[user].features - exact) <= 1e-4 * np.linalg.norm(exact) + 1e-6
    assert spark.read.parquet(f"{out}/quarantine").count() == jobs.quarantine_review_lines(spark, folder).count()


def test_differences_between_methods(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = {(r.method_1, r.method_2): r for r in model_jobs.model_difference_intervals(spark, folder).collect()}
    assert set(rows) == {("als", "item_cf"), ("als", "user_cf"), ("item_cf", "user_cf")}
    assert all(r.low <= r.difference <= r.high for r in rows.values())
    exact = jobs.rmse_item_cf(spark, folder).first().rmse - jobs.rmse_user_cf(spark, folder).first().rmse
    assert rows["item_cf", "user_cf"].difference == pytest.approx(exact)
    assert rows["als", "user_cf"].difference - rows["als", "item_cf"].difference == pytest.approx(exact)


def test_backtest_knows_only_earlier_loads(spark, data_root):
    reviews = jobs.load_reviews(spark, os.path.join(data_root, "sf0.01")).where("rated_at >= '2023-07-01'")
    first, last = sorted(model_jobs.backtest(reviews).collect())
    sizes = reviews.where("stars between 1 and 5 and not isnan(stars)").selectExpr("year(rated_at) y", "user_id", "business_id")
    assert {first.year: first.n, last.year: last.n} == {r.y: r["count"] for r in sizes.distinct().groupBy("y").count().collect()}
    # Nothing was loaded before the first year, so every method falls back to the same default.
    assert first.cold == first.n and first.mean_rmse == pytest.approx(first.als_rmse) == pytest.approx(first.item_cf_rmse)
    late = reviews.where("year(rated_at) = 2023").selectExpr("user_id", "business_id", "1.0D stars", "rated_at", "review_id", "timestamp '2024-01-01' loaded_at")
    again = model_jobs.backtest_year(reviews.unionByName(late, allowMissingColumns=True), last.year).first()
    assert (again.n, again.cold) == (last.n, last.cold) and again.item_cf_rmse == pytest.approx(last.item_cf_rmse)

"""Past states of the ratings, features without later knowledge, and audiences over time."""

import datetime as dt
import os
import random

import pytest
from compare import diff, duckdb_views
from pyspark.sql import functions as F

from starling.operators import audience, history
from starling.operators.ratings import train_ratings
from starling.plans import history_jobs, jobs

REVIEWS = "review_id string, user_id string, business_id string, stars double, rated_at timestamp, loaded_at timestamp"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def made_up_reviews(spark, rows=600):
    """Few pairs and few moments, so that reloads, ties and late arrivals are common."""
    rng, day = random.Random(4), dt.datetime(2020, 1, 1)
    found = []
    for i in range(rows):
        rated, late = rng.randrange(20), rng.randrange(-1, 6)
        stars = rng.choice([None, 0.0, float("nan"), 1.0, 2.0, 3.0, 5.0, 5.0])
        row = (f"r{i}", f"u{rng.randrange(6)}", rng.choice(["hot", "hot", "b1", "b2"]), stars, day + dt.timedelta(rated), day + dt.timedelta(rated + late))
        found += [row] * rng.choice([1, 1, 2])
        if rng.random() < 0.2:
            found.append((*row[:5], row[5] + dt.timedelta(2)))
    return spark.createDataFrame(found, REVIEWS)


def test_history_matches_reference_sql(spark, folder):
    assert diff(history_jobs.rating_history(spark, folder), duckdb_views(folder), history_jobs.RATING_HISTORY_SQL) is None


def test_every_past_state_can_be_restored(spark):
    reviews = made_up_reviews(spark).cache()
    kept = history.rating_history(reviews).cache()
    for day in (-1, 0, 3, 11, 40):
        moment = dt.datetime(2020, 1, 1) + dt.timedelta(day)
        want = train_ratings(reviews.where(F.col("loaded_at") <= F.lit(moment)))
        assert sorted(history.ratings_at(kept, moment).collect()) == sorted(want.collect())
    assert history.rating_history(reviews.limit(0)).count() == 0


def test_features_match_reference_sql(spark, folder):
    assert diff(history_jobs.rating_features(spark, folder), duckdb_views(folder), history_jobs.RATING_FEATURES_SQL) is None


def test_features_of_keys_that_span_many_ranges(spark):
    """A key with half of all rows is cut into ranges and still counts everything before."""
    reviews = made_up_reviews(spark)
    con = duckdb_views_of(reviews)
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert diff(history.rating_features(reviews), con, history_jobs.RATING_FEATURES_SQL) is None
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)


def duckdb_views_of(reviews):
    import duckdb

    con = duckdb.connect()
    con.register("reviews", reviews.toArrow())
    con.execute("SET TimeZone = 'UTC'")
    return con


EXACT_RATERS = """
WITH r AS (SELECT DISTINCT business_id, user_id, CAST(date_trunc('month', rated_at) AS DATE) AS m FROM reviews),
months AS (SELECT DISTINCT business_id, m FROM r)
SELECT k.business_id, k.m, count(DISTINCT user_id) FILTER (WHERE r.m = k.m),
       count(DISTINCT user_id) FILTER (WHERE r.m > k.m - INTERVAL 12 MONTH), count(DISTINCT user_id)
FROM months k JOIN r ON r.business_id = k.business_id AND r.m <= k.m GROUP BY ALL"""


def test_audience_estimates_are_close(spark, folder):
    exact = {(r[0], r[1]): r[2:] for r in duckdb_views(folder).execute(EXACT_RATERS).fetchall()}
    found = {(r[0], r[1]): r[2:] for r in history_jobs.approx_raters_by_month(spark, folder).collect()}
    assert set(found) == set(exact)
    for column in range(3):
        off = [abs(found[k][column] - exact[k][column]) - (0.05 * exact[k][column] + 1) for k in exact]
        assert sum(x > 0 for x in off) <= 0.01 * len(off)
        assert all(1 <= found[k][column] <= 1.2 * exact[k][column] + 2 for k in exact)


def test_large_audiences_and_any_period(spark):
    day = F.date_add(F.lit("2021-01-30").cast("date"), (F.col("id") % 4).cast("int")).cast("timestamp")
    rows = spark.range(200_000).select(F.lit("b").alias("business_id"), (F.col("id") % 50_000).cast("string").alias("user_id"), day.alias("rated_at"))
    sketches = audience.daily_sketches(rows.unionByName(rows)).cache()
    assert sketches.count() == 4
    (r,) = audience.raters_between(sketches, dt.date(2021, 1, 31), dt.date(2021, 2, 1)).collect()
    assert r.approx_raters == pytest.approx(25_000, rel=0.05)
    january, february = sorted(audience.raters_by_month(sketches).collect(), key=lambda r: r.month)
    assert january.approx_year == january.approx_month == pytest.approx(25_000, rel=0.05)
    assert february.approx_total == pytest.approx(50_000, rel=0.05)

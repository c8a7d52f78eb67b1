"""Jobs about the ratings over time: past states, features without later knowledge, audiences.

Each job takes a SparkSession, the folder holding the tables and optionally the
folder for its outputs, by default a fresh one under the checkpoint location.
The reference SQL of a job states the same result in the most direct way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starling.operators import audience, history
from starling.plans.jobs import load_reviews
from starling.session import scratch_path


def rating_history(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the table from which the training ratings of any past moment can be restored."""
    out_dir = out_dir or scratch_path(spark, "rating-history")
    history.rating_history(load_reviews(spark, folder)).write.parquet(out_dir)
    return spark.read.parquet(out_dir)


def rating_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each rating with what was known of its user and business when it was given."""
    return history.rating_features(load_reviews(spark, folder))


def approx_raters_by_month(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Estimated raters of each business by month, from sketches per day that are written to ``out_dir``."""
    out_dir = out_dir or scratch_path(spark, "rater-sketches")
    audience.daily_sketches(load_reviews(spark, folder)).write.parquet(out_dir)
    return audience.raters_by_month(spark.read.parquet(out_dir))


RATING_HISTORY_SQL = """
WITH good AS (SELECT * FROM reviews WHERE stars IS NOT NULL AND NOT isnan(stars) AND stars BETWEEN 1 AND 5),
moments AS (SELECT DISTINCT user_id, business_id, loaded_at AS moment FROM good),
states AS (
  SELECT user_id, business_id, moment, stars, rated_at
  FROM moments JOIN good USING (user_id, business_id)
  WHERE loaded_at <= moment
  QUALIFY row_number() OVER (
    PARTITION BY user_id, business_id, moment ORDER BY rated_at DESC, loaded_at DESC, review_id DESC) = 1),
began AS (
  SELECT * FROM states
  WINDOW pair AS (PARTITION BY user_id, business_id ORDER BY moment)
  QUALIFY lag(moment) OVER pair IS NULL OR lag(stars) OVER pair <> stars OR lag(rated_at) OVER pair <> rated_at)
SELECT user_id, business_id, stars, rated_at, moment AS valid_from,
       lead(moment) OVER (PARTITION BY user_id, business_id ORDER BY moment) AS valid_to
FROM began"""

RATING_FEATURES_SQL = """
WITH first AS (SELECT DISTINCT ON (review_id) * FROM reviews ORDER BY review_id, loaded_at),
good AS (SELECT * FROM first WHERE stars IS NOT NULL AND NOT isnan(stars) AND stars BETWEEN 1 AND 5),
by_user AS (
  SELECT g.review_id, count(*) AS n, avg(p.stars) AS mean
  FROM good g JOIN good p ON p.user_id = g.user_id AND p.loaded_at < g.rated_at AND p.review_id <> g.review_id
  GROUP BY g.review_id),
by_business AS (
  SELECT g.review_id, count(*) AS n, avg(p.stars) AS mean
  FROM good g JOIN good p ON p.business_id = g.business_id AND p.loaded_at < g.rated_at AND p.review_id <> g.review_id
  GROUP BY g.review_id)
SELECT g.review_id, user_id, business_id, stars, coalesce(u.n, 0) AS user_n, u.mean AS user_mean,
       coalesce(b.n, 0) AS business_n, b.mean AS business_mean
FROM good g LEFT JOIN by_user u USING (review_id) LEFT JOIN by_business b USING (review_id)"""

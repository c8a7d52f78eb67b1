"""The rating relations every other job starts from.

IDs are opaque, case-sensitive strings and are compared exactly; nothing here
trims or folds case, so an ID with export damage stays a different ID.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.functions.columns import valid_stars

USER = "user_id"
BUSINESS = "business_id"
PAIR = [USER, BUSINESS]


def train_ratings(reviews: DataFrame) -> DataFrame:
    """One valid rating per (user, business): the newest one wins.

    Newest means latest rated_at, then latest loaded_at, then greatest
    review_id. max() over a struct compares field by field, so this is one
    aggregate with map-side partial aggregation; the key includes the user, so
    a hot business does not concentrate in one task.
    """
    newest = F.max(F.struct("rated_at", "loaded_at", "review_id", "stars")).alias("_w")
    return (
        reviews.where(valid_stars("stars"))
        .groupBy(USER, BUSINESS)
        .agg(newest)
        .select(USER, BUSINESS, F.col("_w.stars").alias("stars"), F.col("_w.rated_at").alias("rated_at"))
    )


def dedupe_ratings(ratings: DataFrame, order_cols: list[str] | None = None) -> DataFrame:
    """One rating per (user, business): the last by ``order_cols``, else the highest.

    Without an order the highest rating wins, so the result never depends on
    the order rows happen to arrive in.
    """
    key = [F.col(c) for c in (order_cols or [])] + [F.col("stars")]
    last = F.max(F.struct(*key)).alias("_w")
    return ratings.groupBy(USER, BUSINESS).agg(last).select(USER, BUSINESS, F.col("_w.stars").alias("stars"))


def interactions(reviews: DataFrame) -> DataFrame:
    """Who rated what, whatever the stars: distinct (user_id, business_id)."""
    return reviews.select(USER, BUSINESS).distinct()


def valid_rating_rows(reviews: DataFrame) -> DataFrame:
    """Every row with a valid rating, copies and re-ratings kept."""
    return reviews.where(valid_stars("stars")).select(USER, BUSINESS, "stars")


def targets(holdout: DataFrame) -> DataFrame:
    """Distinct target pairs with their label (NULL when unlabelled).

    A pair never carries two labels, so any row of a pair gives the label.
    """
    return holdout.groupBy(USER, BUSINESS).agg(F.max("stars").alias("stars"))


def labelled_targets(holdout: DataFrame) -> DataFrame:
    """Distinct target pairs whose label is present."""
    return targets(holdout).where(F.col("stars").isNotNull())


def distinct_users(reviews: DataFrame) -> DataFrame:
    """Each user with their row count and number of distinct businesses."""
    return reviews.groupBy(USER).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct(BUSINESS).alias("n_businesses")
    )


def distinct_businesses(reviews: DataFrame) -> DataFrame:
    """Each business with its row count and number of distinct raters.

    The distinct count is planned as a two-level aggregate (first by business
    and user), so the hot business's raters are de-duplicated in parallel.
    """
    return reviews.groupBy(BUSINESS).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct(USER).alias("n_raters")
    )


def count_ids(reviews: DataFrame) -> DataFrame:
    """Rows, distinct users, distinct businesses and distinct pairs, one row."""
    pairs = interactions(reviews)
    per_pair = pairs.agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count_distinct(USER).alias("n_users"),
        F.count_distinct(BUSINESS).alias("n_businesses"),
    )
    rows = reviews.agg(F.count(F.lit(1)).alias("n_rows"))
    return rows.crossJoin(per_pair).select("n_rows", "n_users", "n_businesses", "n_pairs")


def means(train: DataFrame, key: str) -> DataFrame:
    """Count and mean of train stars per key (a user or a business)."""
    return train.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.avg("stars").alias("mean"))


def user_means(train: DataFrame) -> DataFrame:
    return means(train, USER)


def centred_ratings(train: DataFrame) -> DataFrame:
    """Each rating with deviation, its distance from the user's mean."""
    means = train.groupBy(USER).agg(F.avg("stars").alias("_mean"))
    # Sorted buckets merge as they are; a broadcast would gather the means of all users.
    rated = train.join(means.hint("merge"), USER)
    return rated.select(*PAIR, "stars", (F.col("stars") - F.col("_mean")).alias("deviation"))


def business_means(train: DataFrame) -> DataFrame:
    return means(train, BUSINESS)


def rater_counts(pairs: DataFrame) -> DataFrame:
    """Distinct raters per business from distinct (user, business) pairs."""
    return pairs.groupBy(BUSINESS).agg(F.count(F.lit(1)).alias("n_raters"))


def business_rater_sets(pairs: DataFrame) -> DataFrame:
    """Each business with its sorted rater list: the similarity search's 0/1 matrix."""
    return pairs.groupBy(BUSINESS).agg(
        F.sort_array(F.collect_set(USER)).alias("users")
    ).withColumn("n_raters", F.size("users").cast("bigint"))


def rating_profiles(train: DataFrame, by: str) -> DataFrame:
    """Each user's (or business's) train ratings as a map to stars."""
    other = BUSINESS if by == USER else USER
    return train.groupBy(by).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(other), F.col("stars")))).alias("ratings")
    )


def seen(train: DataFrame, key: str) -> DataFrame:
    """The distinct IDs of one side of train."""
    return train.select(key).distinct()

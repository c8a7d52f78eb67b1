"""Ratings as they stood at any past moment, and what was known before each of them.

Two times count: ``rated_at``, when a rating was given, and ``loaded_at``, when it
became known here. Whatever is computed for a moment uses only rows loaded by then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.functions.columns import valid_stars
from starling.operators.ratings import BUSINESS, PAIR, USER
from starling.session import materialize


def rating_history(reviews: DataFrame) -> DataFrame:
    """Each period in which a rating was its pair's current one.

    Returns user_id, business_id, stars, rated_at, valid_from and valid_to (null for
    a period that still lasts). A load that leaves stars and rated_at as they were
    begins no period. Rows of one load count once before the window, so repeated
    copies of a pair do not pile up in a task.
    """
    rating = F.struct("rated_at", "loaded_at", "review_id", "stars")
    loads = reviews.where(valid_stars()).groupBy(*PAIR, "loaded_at").agg(F.max(rating).alias("_newest"))
    by_load = Window.partitionBy(*PAIR).orderBy("loaded_at")
    so_far = by_load.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    current = loads.withColumn("_newest", F.max("_newest").over(so_far)).select(
        *PAIR, "loaded_at", F.struct("_newest.stars", "_newest.rated_at").alias("_current")
    )
    began = current.withColumn("_before", F.lag("_current").over(by_load)).where(
        ~F.col("_before").eqNullSafe(F.col("_current"))
    )
    return began.select(
        *PAIR,
        "_current.stars",
        "_current.rated_at",
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(by_load).alias("valid_to"),
    )


def ratings_at(history: DataFrame, moment) -> DataFrame:
    """The training ratings as they stood at ``moment``, a timestamp column or value."""
    at = F.lit(moment)
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(
        *PAIR, "stars", "rated_at"
    )


def with_past(reviews: DataFrame, key: str, name: str) -> DataFrame:
    """Add ``<name>_n`` and ``<name>_mean``: the other reviews of the same ``key`` loaded before each was given.

    Every review counts from its loaded_at and asks at its rated_at. All these
    events are sorted by key and time over the whole cluster, and totals run
    within each range; a key that began in an earlier range brings its total along.
    So one key may hold any share of the rows. ``review_id`` must be unique.
    """
    asks = F.struct(F.col("rated_at").alias("_at"), F.lit(0).alias("_loaded"))
    loads = F.struct(F.col("loaded_at").alias("_at"), F.lit(1).alias("_loaded"))
    order = ["_at", "_loaded", "review_id"]
    events = reviews.select("*", F.inline(F.array(asks, loads)))
    placed = materialize(events.repartitionByRange(key, *order).withColumn("_range", F.spark_partition_id()))

    count, total = F.sum("_loaded"), F.sum(F.col("_loaded") * F.col("stars"))
    earlier = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy(key, "_range").agg(count.alias("_n"), total.alias("_sum"))
    # Only the first key of a range can have begun in an earlier one: at most a row for each range.
    carried = ranges.select(
        key, "_range", F.sum("_n").over(earlier).alias("_n_carried"), F.sum("_sum").over(earlier).alias("_sum_carried")
    ).where("_n_carried is not null")

    here = Window.partitionBy("_range", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = placed.withColumn("_n", count.over(here)).withColumn("_sum", total.over(here)).where("_loaded = 0")
    found = running.join(F.broadcast(carried), [key, "_range"], "left")
    # A review loaded before its own time must not count for itself.
    own = (F.col("loaded_at") < F.col("rated_at")).cast("int")
    n = F.col("_n") + F.coalesce("_n_carried", F.lit(0)) - own
    stars = F.col("_sum") + F.coalesce("_sum_carried", F.lit(0.0)) - own * F.col("stars")
    return found.select(*[F.col(c) for c in reviews.columns], n.alias(f"{name}_n"), F.when(n > 0, stars / n).alias(f"{name}_mean"))


def rating_features(reviews: DataFrame) -> DataFrame:
    """Each valid review with the number and mean of earlier ratings by its user and of its business.

    A review_id counts by its first load; later copies and reloads change nothing.
    """
    first = F.min(F.struct("loaded_at", *PAIR, "stars", "rated_at")).alias("_first")
    valid = reviews.groupBy("review_id").agg(first).select("review_id", "_first.*").where(valid_stars())
    known = with_past(with_past(valid, USER, "user"), BUSINESS, "business")
    return known.select("review_id", *PAIR, "stars", "user_n", "user_mean", "business_n", "business_mean")

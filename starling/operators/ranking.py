"""How well ranked lists of businesses find the ones that users went on to rate.

A list is judged by recall (the share of wanted pairs in it) and by mean
reciprocal rank (how early the first wanted business comes).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.operators.ids import dense_rank_by
from starling.operators.ratings import BUSINESS, PAIR, USER


def wanted_pairs(holdout: DataFrame, train: DataFrame, rated: DataFrame) -> DataFrame:
    """Distinct held-out pairs that are not in ``rated``, of users with a training rating."""
    new = holdout.select(*PAIR).distinct().join(rated, PAIR, "left_anti")
    return new.join(train.select(USER).distinct(), USER)


def popularity_ranks(wanted: DataFrame, train: DataFrame, rated: DataFrame) -> DataFrame:
    """(user_id, business_id, rank) of wanted pairs when businesses are ranked by their training ratings.

    A user's list leaves out what they have rated. So a business's rank is its place
    among all businesses less the number of better placed ones that the user has
    rated, and no list needs to be built. Businesses without ratings have no rank.
    """
    counts = train.groupBy(BUSINESS).agg((-F.count(F.lit(1))).alias("_order"))
    places = dense_rank_by(counts, ["_order", BUSINESS], "place").select(BUSINESS, "place")
    own = rated.select(*PAIR).join(wanted.select(USER).distinct(), USER)
    marked = wanted.select(*PAIR, F.lit(0).alias("_rated")).unionByName(own.select(*PAIR, F.lit(1).alias("_rated")))
    placed = marked.join(places, BUSINESS)
    # A user has at most one row for each business.
    better = Window.partitionBy(USER).orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = placed.withColumn("rank", F.col("place") - F.sum("_rated").over(better))
    return ranked.where("_rated = 0").select(*PAIR, "rank")


def score_lists(wanted: DataFrame, ranks: dict[str, DataFrame], k: int) -> DataFrame:
    """One row: users, pairs, and ``<name>_recall`` and ``<name>_mrr`` of each method's first ``k``.

    ``ranks`` gives the ranks (user_id, business_id, rank) of each method; wanted pairs
    without a rank aren't in its lists. Without wanted pairs the scores are null.
    """
    found = wanted.select(*PAIR)
    for name, ranked in ranks.items():
        found = found.join(ranked.where(F.col("rank") <= k).select(*PAIR, F.col("rank").alias(name)), PAIR, "left")

    def per_user(names: Sequence[str]):
        for name in names:
            yield F.count(name).alias(f"{name}_hits")
            yield F.coalesce(1 / F.min(name), F.lit(0.0)).alias(f"{name}_first")

    users = found.groupBy(USER).agg(F.count(F.lit(1)).alias("n"), *per_user(list(ranks)))
    pairs = F.coalesce(F.sum("n"), F.lit(0))
    scores = [
        column
        for name in ranks
        for column in (
            F.try_divide(F.sum(f"{name}_hits").cast("double"), F.sum("n")).alias(f"{name}_recall"),
            F.avg(f"{name}_first").alias(f"{name}_mrr"),
        )
    ]
    return users.agg(F.count(F.lit(1)).alias("users"), pairs.alias("pairs"), *scores)

"""Correlation sums of business pairs, kept up to date from changed ratings alone.

The Pearson weight of two businesses follows from a count and five sums over the
users who rated both. A table of these sums need not be built again when ratings
arrive: only users whose ratings changed contribute, with the products of their new
ratings added and those of their replaced ratings subtracted. Whole and half stars
add up exactly, so the table equals one built from scratch after any order of
batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from starling.functions.columns import weight_from_pair_sums
from starling.operators.joins import split_join
from starling.operators.neighbors import B1, B2
from starling.operators.ratings import BUSINESS, PAIR, USER
from starling.session import materialize

SUMS = ["support", "_sx", "_sy", "_sxx", "_syy", "_sxy"]

# Tasks over which the pairs of one business are dealt.
PAIR_BLOCKS = 16


def by_pair(rows: DataFrame) -> GroupedData:
    """Rows grouped by business pair (and its block).

    They go to tasks by their first business and a block of the second: neighbouring
    rows then repeat the first, which compresses well, and few pairs have more than
    one row that could be added up before.
    """
    block = F.pmod(F.xxhash64(B2), F.lit(PAIR_BLOCKS)).cast("int")
    return rows.withColumn("_block", block).repartition(B1, "_block").groupBy(B1, "_block", B2)


def _products(x: Column, y: Column) -> list[Column]:
    """What one user adds to the sums of a pair; nothing if either rating is missing."""
    both = x.isNotNull() & y.isNotNull()
    terms = [F.lit(1), x, y, x * x, y * y, x * y]
    return [F.when(both, t).otherwise(F.lit(0)).cast("long" if n == "support" else "double") for n, t in zip(SUMS, terms)]


def rating_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """(user, business, old, new) of every rating of either table; null where it is missing."""
    old = before.select(*PAIR, F.col("stars").alias("old"))
    return old.join(after.select(*PAIR, F.col("stars").alias("new")), PAIR, "full_outer")


def _is_changed() -> Column:
    return ~F.col("old").eqNullSafe(F.col("new"))


def of_changed_users(ratings: DataFrame) -> DataFrame:
    """The rows of ``rating_changes`` for users with a changed rating; no others change a sum."""
    return ratings.join(ratings.where(_is_changed()).select(USER).distinct(), USER)


def sum_changes(ratings: DataFrame) -> DataFrame:
    """What changed ratings add to the sums of each pair (business_id_1 <= business_id_2).

    ``ratings`` holds old and new stars of every rating, as ``rating_changes``
    returns them. Pairs are formed only around ratings that changed.
    """

    def side(business: str, suffix: str) -> DataFrame:
        stars = [F.col(c).alias(f"{c}{suffix}") for c in ("old", "new")]
        return ratings.select(USER, F.col(BUSINESS).alias(business), *stars, _is_changed().alias(f"changed{suffix}"))

    once = (F.col(B1) <= F.col(B2)) & (F.col("changed_1") | F.col("changed_2"))
    met = split_join(side(B1, "_1"), side(B2, "_2"), USER, once)
    added = _products(F.col("new_1"), F.col("new_2"))
    removed = _products(F.col("old_1"), F.col("old_2"))
    sent = met.select(B1, B2, "old_1", "old_2", "new_1", "new_2")
    sums = by_pair(sent).agg(*[F.sum(a - r).alias(n) for n, a, r in zip(SUMS, added, removed)])
    return sums.select(B1, B2, *SUMS)


def build_pair_sums(ratings: DataFrame) -> DataFrame:
    """The sums of every pair of businesses with a common rater, each business with itself included."""
    return sum_changes(ratings.select(*PAIR, F.lit(None).cast("double").alias("old"), F.col("stars").alias("new")))


def update_pair_sums(sums: DataFrame, before: DataFrame, after: DataFrame, min_support: int = 1) -> DataFrame:
    """The sums for the ratings ``after``, from those for the ratings ``before``.

    With ``min_support``, only those of pairs with as many common raters. Most pairs
    have very few, so most of the old sums are then neither read nor sent.
    """
    # Written once: both sides of the join and the search for very active users read it.
    changes = sum_changes(materialize(of_changed_users(rating_changes(before, after))))
    if min_support > 1:
        changes = materialize(changes.where(F.col(B1) != F.col(B2)))
        sums = sums_within_reach(sums.where(F.col(B1) != F.col(B2)), changes, min_support)
    merged = by_pair(sums.select(B1, B2, *SUMS).unionByName(changes)).agg(*[F.sum(n).alias(n) for n in SUMS])
    if min_support > 1:
        merged = merged.select(B1, B2, *SUMS).unionByName(own_sums(after))
    return merged.where(F.col("support") >= min_support).select(B1, B2, *SUMS)


def sums_within_reach(sums: DataFrame, changes: DataFrame, min_support: int) -> DataFrame:
    """The sums of pairs that can have ``min_support`` common raters after ``changes``.

    A pair has them already, or lacks no more than any such pair gained. The bound is
    one number, so files and pages without a pair above it are skipped.
    """
    enough = sums.where(F.col("support") >= min_support).select(B1, B2)
    gained = changes.join(enough, [B1, B2], "left_anti").agg(F.max("support")).first()[0] or 0
    return sums.where(F.col("support") >= min_support - max(gained, 0))


def own_sums(ratings: DataFrame) -> DataFrame:
    """The sums of each business with itself."""
    stars = F.col("stars")
    sums = ratings.groupBy(BUSINESS).agg(*[F.sum(p).alias(n) for n, p in zip(SUMS, _products(stars, stars))])
    return sums.select(F.col(BUSINESS).alias(B1), F.col(BUSINESS).alias(B2), *SUMS)


def neighbour_weights(sums: DataFrame, min_support: int) -> DataFrame:
    """Directed weights (_i, _j, _w) of the pairs with enough common raters, (i, i) included."""
    weighed = sums.where(F.col("support") >= min_support).select(B1, B2, weight_from_pair_sums().alias("_w"))
    there = F.struct(F.col(B1).alias("_i"), F.col(B2).alias("_j"))
    back = F.struct(F.col(B2).alias("_i"), F.col(B1).alias("_j"))
    # Both directions come from one row: a union would compute the sums twice.
    ways = F.when(F.col(B1) == F.col(B2), F.array(there)).otherwise(F.array(there, back))
    return weighed.select(F.explode(ways).alias("_way"), "_w").select("_way._i", "_way._j", "_w")

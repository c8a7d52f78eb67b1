"""The best unrated businesses for every user, from a factor model.

A user's best few among some leading businesses, those that suit the average user,
give a score that every recommendation must reach. With these scores known, users
and businesses are cut into blocks of fixed size and each task compares one block of
users with one block of businesses. Businesses that no user of a group of similar ones can
score so high are left out first, then a fast product in single precision leaves out the
pairs that are clearly below, and only the few others are scored exactly and sorted.
The best over all blocks are the answer.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from starling.operators.ids import encode_ids, id_dictionary
from starling.operators.ratings import BUSINESS, USER
from starling.session import materialize

BLOCK_ROWS = 32_768
# One of so many rows of a block: the number of leading businesses.
LEADING_SHARE = 16
# Users and businesses compared at once within a task, which bounds its score matrix.
USERS_AT_ONCE = 256
ITEMS_AT_ONCE = 4096
# Similar users whose factors are bounded together to leave businesses out.
USERS_ALIKE = 128
MAX_TASKS = 2000


def _factors(rows: pd.DataFrame) -> np.ndarray:
    return np.stack(rows["features"].to_numpy()).astype("float64")


def _scores(users: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Dot products, summed factor by factor, so equal factors give equal scores and ties are exact."""
    return sum(users[:, f, None] * items[None, :, f] for f in range(users.shape[1]))


def _sides(rows: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame, np.ndarray, np.ndarray]:
    """Users and businesses in the order of their numbers, and the places of both in each rated pair."""
    users = rows[rows["business_idx"].isna()].sort_values("user_idx")
    items = rows[rows["user_idx"].isna()].sort_values("business_idx")
    rated = rows[rows["user_idx"].notna() & rows["business_idx"].notna()]
    places = [np.searchsorted(side[c].to_numpy("int64"), rated[c].to_numpy("int64")) for side, c in ((users, "user_idx"), (items, "business_idx"))]
    return users, items, *places


def least_scores(k: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """A function from users, leading businesses and rated pairs to each user's k-th best score, if there are k."""

    def least(rows: pd.DataFrame) -> pd.DataFrame:
        users, items, rated_user, rated_item = _sides(rows)
        found = np.full(len(users), -np.inf)
        if len(users) and len(items) >= k:
            left, right = _factors(users), _factors(items)
            for start in range(0, len(users), USERS_AT_ONCE):
                scores = _scores(left[start : start + USERS_AT_ONCE], right)
                here = (rated_user >= start) & (rated_user < start + len(scores))
                scores[rated_user[here] - start, rated_item[here]] = -np.inf
                found[start : start + USERS_AT_ONCE] = np.partition(scores, -k, axis=1)[:, -k]
        return pd.DataFrame({"user_idx": users["user_idx"].to_numpy("int64"), "least": found})

    return least


def alike(rows: np.ndarray, size: int) -> list[np.ndarray]:
    """The places of all rows in parts of at most ``size`` with similar values: halved along the widest column again and again."""
    parts, done = [np.arange(len(rows))], []
    while parts:
        part = parts.pop()
        if len(part) <= size:
            done.append(part)
            continue
        values = rows[part]
        half = size * max(1, round(len(part) / size / 2))
        order = np.argpartition(values[:, np.argmax(np.ptp(values, axis=0))], half)
        parts += [part[order[half:]], part[order[:half]]]
    return done


def within_reach(users: np.ndarray, signed: np.ndarray, rounding: float) -> np.ndarray:
    """The places of all items with which some user may have a score of 1, from the range of the users' factors.

    ``signed`` has the positive and then the negative factors of the items, 0 elsewhere.
    """
    highest = signed @ np.concatenate([users.max(axis=0), users.min(axis=0)])
    return np.flatnonzero(highest >= 1 - rounding * (1 + np.abs(users).max()))


def best_in_block(k: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """A function from one block pair (factors of both sides, rated pairs) to its k best per user.

    Only scores from the user's ``least`` upwards count. Similar users are compared
    together, with the businesses that may reach the least score of one of them.
    """

    def best(rows: pd.DataFrame) -> pd.DataFrame:
        users, items, rated_user, rated_item = _sides(rows)
        if not len(users) or not len(items):
            return pd.DataFrame({"user_idx": [], "business_idx": [], "score": []})
        user_ids, item_ids = users["user_idx"].to_numpy("int64"), items["business_idx"].to_numpy("int64")
        left, right, least = _factors(users), _factors(items), users["least"].to_numpy("float64")
        # Divided by the user's least score, if that is above 0, factors that reach it give 1.
        bounded, free = np.flatnonzero(least > 0), np.flatnonzero(~(least > 0))
        scaled, signed = left[bounded] / least[bounded, None], np.hstack([np.maximum(right, 0), np.minimum(right, 0)])
        rounding = 1e-12 * np.abs(right).sum(axis=1).max()
        parts = [(bounded[p], within_reach(scaled[p], signed, rounding)) for p in alike(scaled, USERS_ALIKE) if len(p)]
        parts += [(free[start : start + USERS_AT_ONCE], np.arange(len(items))) for start in range(0, len(free), USERS_AT_ONCE)]
        # Single precision is off by far less than this share of the two lengths.
        margin = 1e-5 * np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1).max()
        rough_left, rough_right = left.astype("float32"), right.astype("float32").T
        rough_least = np.nextafter((least - margin).astype("float32"), np.float32(-np.inf))
        rated = np.sort(rated_user * len(items) + rated_item)
        found = []
        for part, near in parts:
            hits = [(part[:0], near[:0])]
            for first_item in range(0, len(near), ITEMS_AT_ONCE):
                some = near[first_item : first_item + ITEMS_AT_ONCE]
                rough = rough_left[part] @ rough_right[:, some]
                u, i = np.divmod(np.flatnonzero(rough >= rough_least[part, None]), len(some))
                hits.append((part[u], some[i]))
            u, i = (np.concatenate(c) for c in zip(*hits))
            score = sum(left[u, f] * right[i, f] for f in range(left.shape[1]))
            pair = u * len(items) + i
            place = np.minimum(np.searchsorted(rated, pair), max(0, len(rated) - 1))
            new = (score >= least[u]) & (rated[place] != pair if len(rated) else True)
            u, i, score = u[new], i[new], score[new]
            order = np.lexsort((i, -score, u))
            u, i, score = u[order], i[order], score[order]
            first = np.arange(len(u)) - np.searchsorted(u, u) < k
            found.append((user_ids[u[first]], item_ids[i[first]], score[first]))
        return pd.DataFrame({c: np.concatenate(v) for c, v in zip(("user_idx", "business_idx", "score"), zip(*found))})

    return best


def leading_businesses(users: DataFrame, businesses: DataFrame, n: int) -> DataFrame:
    """The ``n`` businesses with the highest scores for a user with average factors."""
    place = F.posexplode("features").alias("place", "value")
    mean = [r[0] for r in users.select(place).groupBy("place").agg(F.avg("value").alias("mean")).orderBy("place").select("mean").collect()]
    score = sum((F.col("features")[f] * F.lit(m) for f, m in enumerate(mean)), F.lit(0.0))
    return materialize(businesses.orderBy(score.desc(), "business_idx").limit(n))


def _apart(rows: DataFrame, keys: list[str], groups: int) -> GroupedData:
    """Rows grouped by ``keys``, in tasks of their own: their size doesn't show how long comparing them takes."""
    return rows.repartition(min(2 * groups, MAX_TASKS), *keys).groupBy(*keys)


def recommend(factors: DataFrame, rated: DataFrame, k: int = 10, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(user_id, rank, business_id, score): each user's ``k`` best businesses without a row in ``rated``.

    ``factors`` has side ('user' or 'business'), id and features. Scores are dot
    products; ties go to the lower business ID. A user with fewer unrated
    businesses gets them all.
    """
    sides = [factors.where(F.col("side") == s).select(F.col("id").alias(c), "features") for s, c in (("user", USER), ("business", BUSINESS))]
    user_dict, business_dict = id_dictionary(sides[0], USER), id_dictionary(sides[1], BUSINESS)
    # IDs are numbered densely from 1, so no block has more than block_rows of a side.
    user_blocks, business_blocks = (max(1, -(-d.count() // block_rows)) for d in (user_dict, business_dict))

    def block(idx: str):
        return F.floor((F.col(idx) - 1) / F.lit(block_rows)).cast("int")

    def every(blocks: int):
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    none = F.lit(None)
    users = materialize(sides[0].join(user_dict, USER).select(F.col("idx").alias("user_idx"), "features"))
    businesses = materialize(sides[1].join(business_dict, BUSINESS).select(F.col("idx").alias("business_idx"), "features"))
    known = materialize(encode_ids(rated.select(USER, BUSINESS).distinct(), user_dict, business_dict))

    leading = leading_businesses(users, businesses, max(k, block_rows // LEADING_SHARE))
    compared = (
        users.withColumn("_ub", block("user_idx"))
        .unionByName(leading.withColumn("_ub", every(user_blocks)), allowMissingColumns=True)
        .unionByName(
            known.join(leading.select("business_idx"), "business_idx").withColumn("_ub", block("user_idx")), allowMissingColumns=True
        )
    )
    least = _apart(compared, ["_ub"], user_blocks).applyInPandas(least_scores(k), "user_idx int, least double")

    placed = users.join(least, "user_idx").select(
        block("user_idx").alias("_ub"), every(business_blocks).alias("_bb"),
        "user_idx", none.cast("int").alias("business_idx"), "features", "least",
    )
    offered = businesses.select(
        every(user_blocks).alias("_ub"), block("business_idx").alias("_bb"),
        none.cast("int").alias("user_idx"), "business_idx", "features", none.cast("double").alias("least"),
    )
    taken = known.select(
        block("user_idx").alias("_ub"), block("business_idx").alias("_bb"),
        "user_idx", "business_idx", none.cast("array<float>").alias("features"), none.cast("double").alias("least"),
    )
    met = placed.unionByName(offered).unionByName(taken)
    best = _apart(met, ["_ub", "_bb"], user_blocks * business_blocks).applyInPandas(
        best_in_block(k), "user_idx int, business_idx int, score double"
    )
    order = Window.partitionBy("user_idx").orderBy(F.desc("score"), "business_idx")
    top = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    named = top.join(user_dict.withColumnRenamed("idx", "user_idx"), "user_idx")
    named = named.join(business_dict.withColumnRenamed("idx", "business_idx"), "business_idx")
    return named.select(USER, "rank", BUSINESS, "score")

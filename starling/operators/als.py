"""Model-based prediction by alternating least squares (pyspark.ml ALS).

IDs are numbered densely over training and target data (ALS needs
collision-free 32-bit IDs); the model is fitted on every valid rating row,
copies and re-ratings included. Targets with an unseen user or business get
3.0, filled before clamping so that no NaN can reach the clamp.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.functions.columns import DEFAULT_RATING, clamp
from starling.operators.ids import encode_ids
from starling.operators.ratings import BUSINESS, PAIR, USER
from starling.session import materialize


# Beyond this many factor blocks per side, per-block overhead outweighs parallelism.
MAX_BLOCKS = 1000
# An iteration sends each factor to every block that needs it, so blocks are as large as a task can well hold.
ROWS_PER_BLOCK = 4_000_000


@dataclass(frozen=True)
class AlsParams:
    rank: int = 5
    max_iter: int = 10
    reg_param: float = 0.1
    seed: int = 42
    # Factor blocks per side; None sizes them from the number of ratings (10 to MAX_BLOCKS).
    blocks: int | None = None


@dataclass
class FittedAls:
    model: ALSModel
    user_dict: DataFrame
    business_dict: DataFrame


def fit_als(
    rating_rows: DataFrame,
    user_dict: DataFrame,
    business_dict: DataFrame,
    params: AlsParams = AlsParams(),
) -> FittedAls:
    """Fit explicit-feedback ALS without bias terms or non-negativity."""
    # Written once: fitting reads its input more than once.
    encoded = materialize(encode_ids(rating_rows.select(USER, BUSINESS, "stars"), user_dict, business_dict))
    return FittedAls(fit_encoded(encoded, params, params.blocks or factor_blocks(encoded.count())), user_dict, business_dict)


def factor_blocks(n_ratings: int) -> int:
    """Factor blocks per side for so many ratings, however many files they lie in."""
    return min(MAX_BLOCKS, max(10, math.ceil(n_ratings / ROWS_PER_BLOCK)))


def fit_encoded(encoded: DataFrame, params: AlsParams, blocks: int) -> ALSModel:
    """Fit the model on rows of (user_idx, business_idx, stars)."""
    als = ALS(
        numUserBlocks=blocks,
        numItemBlocks=blocks,
        rank=params.rank,
        maxIter=params.max_iter,
        regParam=params.reg_param,
        userCol="user_idx",
        itemCol="business_idx",
        ratingCol="stars",
        implicitPrefs=False,
        nonnegative=False,
        coldStartStrategy="drop",
        seed=params.seed,
    )
    return als.fit(encoded)


def als_factors(fitted: FittedAls) -> DataFrame:
    """(side, id, features) for every user and business the model learned."""
    users = fitted.model.userFactors.join(
        fitted.user_dict.select(F.col("idx").alias("id"), F.col(USER).alias("_sid")), "id"
    ).select(F.lit("user").alias("side"), F.col("_sid").alias("id"), "features")
    items = fitted.model.itemFactors.join(
        fitted.business_dict.select(F.col("idx").alias("id"), F.col(BUSINESS).alias("_sid")), "id"
    ).select(F.lit("business").alias("side"), F.col("_sid").alias("id"), "features")
    return users.unionByName(items)


def _dot(a: str, b: str) -> F.Column:
    products = F.zip_with(F.col(a), F.col(b), lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda acc, v: acc + v)


def als_warm_scores(fitted: FittedAls, target_pairs: DataFrame) -> DataFrame:
    """Dot product of learned factors for targets whose both sides were learned."""
    factors = als_factors(fitted)
    uf = factors.where(F.col("side") == "user").select(F.col("id").alias(USER), F.col("features").alias("_uf"))
    bf = factors.where(F.col("side") == "business").select(
        F.col("id").alias(BUSINESS), F.col("features").alias("_bf")
    )
    t = target_pairs.select(*PAIR).distinct()
    return t.join(uf, USER).join(bf, BUSINESS).select(*PAIR, _dot("_uf", "_bf").alias("score"))


def fill_cold_start(scores: DataFrame, target_pairs: DataFrame, default: float = DEFAULT_RATING) -> DataFrame:
    """Every distinct target with its score, or ``default`` where none (or NaN) exists.

    Filling happens before any clamp, so a NaN can never be clamped to 5.
    """
    t = target_pairs.select(*PAIR).distinct()
    joined = t.join(scores.select(*PAIR, "score"), PAIR, "left")
    cold = F.col("score").isNull() | F.isnan("score")
    return joined.select(
        *PAIR,
        F.when(cold, F.lit(default)).otherwise(F.col("score")).alias("prediction"),
        F.when(cold, F.lit("default")).otherwise(F.lit("model")).alias("source"),
    )


def clamp_predictions(predictions: DataFrame, lo: float = 1.0, hi: float = 5.0) -> DataFrame:
    """Clamp the prediction column to [lo, hi]."""
    return predictions.withColumn("prediction", clamp(F.col("prediction"), lo, hi))


def predict_from_scores(scores: DataFrame, target_pairs: DataFrame) -> DataFrame:
    """Every distinct target: a clamped score ('model') or 3.0 ('default')."""
    return clamp_predictions(fill_cold_start(scores, target_pairs))


def cross_validate(
    train: DataFrame,
    user_dict: DataFrame,
    business_dict: DataFrame,
    settings: Sequence[AlsParams],
    folds: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Cross-validated error of each setting: rank, reg, n, rmse and best.

    A row's part follows from a hash of its pair, so all settings share the parts.
    Each part is predicted by a model fitted on the others: 3.0 for a user or
    business absent there, else the score clamped to the star range. The lowest
    error is best; ties go to the smaller rank, then the stronger regularisation.
    Only one count and one error sum per fit reach the driver.
    """
    part = F.pmod(F.xxhash64(F.lit(seed), USER, BUSINESS), F.lit(folds)).alias("_part")
    rows = materialize(encode_ids(train.select(*PAIR, "stars", part), user_dict, business_dict))
    blocks = factor_blocks(rows.count())
    results = []
    for params in settings:
        n, total = 0, 0.0
        for k in range(folds):
            model = fit_encoded(rows.where(F.col("_part") != k), params, params.blocks or blocks)
            users = model.userFactors.select(F.col("id").alias("user_idx"), F.col("features").alias("_uf"))
            items = model.itemFactors.select(F.col("id").alias("business_idx"), F.col("features").alias("_bf"))
            held = rows.where(F.col("_part") == k).join(users, "user_idx", "left")
            held = held.join(items, "business_idx", "left")
            # Filled first: clamping a missing score would give the lowest rating.
            prediction = clamp(F.coalesce(_dot("_uf", "_bf"), F.lit(DEFAULT_RATING)))
            sums = held.agg(F.count(F.lit(1)), F.sum(F.pow(F.col("stars") - prediction, 2))).first()
            n, total = n + sums[0], total + (sums[1] or 0.0)
        results.append((params.rank, params.reg_param, n, math.sqrt(total / n) if n else None))
    best = min(results, key=lambda r: (r[3] is None, r[3], r[0], -r[1]))
    return train.sparkSession.createDataFrame(
        [(*r, r is best) for r in results], "rank int, reg double, n long, rmse double, best boolean"
    )

"""Bootstrap intervals for the hold-out errors of prediction methods and their differences.

Every target gets a Poisson-distributed weight in each replicate, drawn from a hash
of its IDs. No rows are resampled or moved: one aggregate gives all replicates. As
all methods share a target's weights, their differences are paired.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.operators.evaluate import attach_labels
from starling.operators.ratings import PAIR

# Weights above this have a probability below 1e-13.
MAX_WEIGHT = 15


def poisson_weight(*key: Column) -> Column:
    """A Poisson(1) number that depends on ``key`` alone."""
    uniform = F.shiftrightunsigned(F.xxhash64(*key), 11) / F.lit(float(1 << 53))
    below = [sum(math.exp(-1) / math.factorial(i) for i in range(k + 1)) for k in range(MAX_WEIGHT)]
    return F.aggregate(
        F.array(*map(F.lit, below)), F.lit(0), lambda n, share: n + (uniform >= share).cast("int")
    )


def rmse_intervals(
    methods: Mapping[str, DataFrame], holdout: DataFrame, replicates: int = 400, confidence: float = 0.95
) -> DataFrame:
    """Error of each method, and of each method less another, with a confidence interval.

    Returns method, versus (null for the error itself), n, value, low and high over
    the labelled targets that all methods predict. Without any there are no rows.
    """
    if not 0 < confidence < 1 or replicates < 1:
        raise ValueError("confidence must lie between 0 and 1, and replicates be positive")
    names = list(methods)
    errors: DataFrame | None = None
    for i, name in enumerate(names):
        error = F.pow(F.col("stars") - F.col("prediction"), 2).alias(f"e{i}")
        own = attach_labels(methods[name].select(*PAIR, "prediction"), holdout).select(*PAIR, error)
        errors = own if errors is None else errors.join(own, PAIR)
    # Replicate 0 weighs every target once: the plain errors.
    drawn = errors.withColumn("replicate", F.explode(F.sequence(F.lit(0), F.lit(replicates))))
    weight = F.when(F.col("replicate") == 0, 1).otherwise(poisson_weight(*map(F.col, PAIR), F.col("replicate")))
    sums = (
        drawn.withColumn("w", weight)
        .where("w > 0")
        .groupBy("replicate")
        .agg(F.sum("w").alias("n"), *[F.sqrt(F.sum(F.col("w") * F.col(f"e{i}")) / F.sum("w")).alias(f"e{i}") for i in range(len(names))])
    )

    def entry(name: str, versus: str | None, value: Column) -> Column:
        return F.struct(F.lit(name).alias("method"), F.lit(versus).cast("string").alias("versus"), value.alias("value"))

    entries = [entry(name, None, F.col(f"e{i}")) for i, name in enumerate(names)]
    entries += [
        entry(names[i], names[j], F.col(f"e{i}") - F.col(f"e{j}")) for i, j in combinations(range(len(names)), 2)
    ]
    plain, tail = F.col("replicate") == 0, (1 - confidence) / 2
    resampled = F.when(~plain, F.col("e.value"))
    return (
        sums.select("replicate", "n", F.explode(F.array(*entries)).alias("e"))
        .groupBy("e.method", "e.versus")
        .agg(
            F.max(F.when(plain, F.col("n"))).alias("n"),
            F.max(F.when(plain, F.col("e.value"))).alias("value"),
            F.percentile(resampled, F.lit(tail)).alias("low"),
            F.percentile(resampled, F.lit(1 - tail)).alias("high"),
        )
    )

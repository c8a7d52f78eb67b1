"""Error intervals on made-up predictions with known errors."""

import math
import random

import pytest
from pyspark.sql import functions as F

from starling.operators.intervals import poisson_weight, rmse_intervals

PREDICTED = "user_id string, business_id string, prediction double"


def test_weights_are_poisson(spark):
    counts = spark.range(200_000).groupBy(poisson_weight(F.col("id"), F.lit(3)).alias("w")).count().collect()
    shares = {r["w"]: r["count"] / 200_000 for r in counts}
    for k in range(5):
        assert shares[k] == pytest.approx(math.exp(-1) / math.factorial(k), abs=0.005)


def test_intervals_match_theory(spark):
    rng, n = random.Random(8), 4_000
    errors = [(rng.gauss(0, 1), rng.gauss(0, 1)) for _ in range(n)]
    holdout = spark.createDataFrame([(f"u{i}", "b", 3.0) for i in range(n)], "user_id string, business_id string, stars double")
    # The second method errs like the first but for a small part, so their difference is known far better than either.
    first = [(f"u{i}", "b", 3 + a) for i, (a, _) in enumerate(errors)]
    second = [(f"u{i}", "b", 3 + 1.1 * a + 0.05 * b) for i, (a, b) in enumerate(errors)]
    methods = {"x": spark.createDataFrame(first, PREDICTED), "y": spark.createDataFrame(second, PREDICTED)}
    found = {(r["method"], r["versus"]): r for r in rmse_intervals(methods, holdout).collect()}
    assert set(found) == {("x", None), ("y", None), ("x", "y")}
    alone, apart = found["x", None], found["x", "y"]
    assert alone["n"] == n and alone["value"] == pytest.approx(math.sqrt(sum(a * a for a, _ in errors) / n))
    # The root mean square of n normal errors has a standard error of 1 / sqrt(2 n).
    assert alone["high"] - alone["low"] == pytest.approx(2 * 1.96 / math.sqrt(2 * n), rel=0.25)
    assert apart["low"] < apart["value"] < apart["high"] < 0
    assert apart["high"] - apart["low"] < (alone["high"] - alone["low"]) / 3
    assert rmse_intervals(methods, holdout.limit(0)).count() == 0

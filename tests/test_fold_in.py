"""Folding users into a fitted model equals the step by which the model learned them."""

import random

import pytest
from pyspark.sql import functions as F

from starling.operators import als as A
from starling.operators.fold_in import fold_in_users


def test_known_users_get_their_learned_factors(spark):
    rng = random.Random(3)
    rated = [(u, b, float(rng.randint(1, 5))) for u in range(40) for b in range(25) if rng.random() < 0.4]
    encoded = spark.createDataFrame(rated, "user_idx int, business_idx int, stars double")
    params = A.AlsParams(rank=4, max_iter=3)
    model = A.fit_encoded(encoded, params, 2)
    # The fit ends with the users' step, taken with the final business factors.
    named = encoded.select(F.col("user_idx").cast("string").alias("user_id"), F.col("business_idx").cast("string").alias("business_id"), "stars")
    unknown = spark.createDataFrame([("0", "none", 5.0), ("new", "none", 1.0)], named.schema)
    factors = model.itemFactors.select(F.col("id").cast("string").alias("business_id"), "features")
    found = {r["user_id"]: r for r in fold_in_users(named.unionAll(unknown), factors, params.rank, params.reg_param).collect()}
    learned = {str(r["id"]): r["features"] for r in model.userFactors.collect()}
    assert set(found) == set(learned)
    for user, features in learned.items():
        assert found[user]["features"] == pytest.approx(features, abs=1e-4)
        assert found[user]["n_ratings"] == sum(str(u) == user for u, _, _ in rated)
    assert fold_in_users(named.limit(0), factors, params.rank, params.reg_param).count() == 0

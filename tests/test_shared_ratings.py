"""Jobs that compare prediction methods prepare the training ratings once."""

import os

import pytest

from starling.operators import neighbors as N
from starling.plans import jobs


@pytest.mark.parametrize("name", ["rmse_by_source", "compare_models"])
def test_methods_share_the_training_ratings(spark, data_root, monkeypatch, name):
    made = []
    real = jobs.load_train
    monkeypatch.setattr(jobs, "load_train", lambda *given: made.append(given) or real(*given))
    getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    assert len(made) == 1


def test_item_neighbours_are_found_by_number(spark, monkeypatch):
    rows = [("u", "a", 4.0), ("u", "b", 2.0), ("v", "a", 5.0), ("v", "b", 1.0), ("w", "a", 3.0)]
    train = spark.createDataFrame(rows, "user_id string, business_id string, stars double")
    types = []
    real = N.item_neighbour_weights
    monkeypatch.setattr(N, "item_neighbour_weights", lambda t, *rest: types.extend(dict(t.dtypes).values()) or real(t, *rest))
    found = N.item_cf_scores(train, train.where("user_id = 'w'").selectExpr("user_id", "'b' AS business_id"), 2)
    # w rated a alone, whose ratings run opposite to those of b.
    assert [tuple(r) for r in found.collect()] == [("w", "b", 1, -3.0, 1.0)]
    assert types == ["int", "int", "double"]

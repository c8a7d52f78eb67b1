"""Factors for new users from a fitted model, without fitting it again.

With the business factors fixed, a user's factors are the solution of a small
regularised least-squares problem over their own ratings: the step that alternating
least squares takes for each user. The sums of the problem are ordinary
aggregates, so a user with very many ratings combines before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.operators.ratings import BUSINESS, USER


def _solve(rank: int, reg_param: float):
    rows, columns = np.triu_indices(rank)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.column("n_ratings").to_numpy()
            sums = batch.column("sums").flatten().to_numpy().reshape(len(n), -1)
            left = np.zeros((len(n), rank, rank))
            left[:, rows, columns] = left[:, columns, rows] = sums[:, rank:]
            left += (reg_param * n)[:, None, None] * np.eye(rank)
            found = np.linalg.solve(left, sums[:, :rank, None])[:, :, 0]
            features = pa.array(list(found.astype(np.float32)), pa.list_(pa.float32()))
            yield pa.record_batch([batch.column(USER), batch.column("n_ratings"), features], [USER, "n_ratings", "features"])

    return run


def fold_in_users(ratings: DataFrame, business_factors: DataFrame, rank: int, reg_param: float) -> DataFrame:
    """(user_id, n_ratings, features) of every user with a rating of a known business.

    ``business_factors`` has business_id and features, an array of ``rank`` numbers.
    ``reg_param`` must be positive; as in the fit, it counts once per rating.
    Ratings of other businesses are left out, and so are users without any left.
    """
    if reg_param <= 0:
        raise ValueError(f"reg_param must be positive, got {reg_param}")
    known = ratings.select(USER, BUSINESS, "stars").join(business_factors.select(BUSINESS, "features"), BUSINESS)
    x = [F.get("features", i).cast("double") for i in range(rank)]
    sums = [F.sum(v * F.col("stars")) for v in x] + [F.sum(x[i] * x[j]) for i in range(rank) for j in range(i, rank)]
    problem = known.groupBy(USER).agg(F.count(F.lit(1)).alias("n_ratings"), F.array(*sums).alias("sums"))
    return problem.mapInArrow(_solve(rank, reg_param), f"{USER} string, n_ratings long, features array<float>")

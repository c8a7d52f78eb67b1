"""Hold-out error of predictions: RMSE overall, by rule and for trivial baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.functions.columns import DEFAULT_RATING
from starling.operators.ratings import BUSINESS, PAIR, USER, labelled_targets


def attach_labels(predictions: DataFrame, holdout: DataFrame) -> DataFrame:
    """Pair each labelled target (once, however often it repeats) with its prediction."""
    return labelled_targets(holdout).join(predictions, PAIR, "inner")


def _error_aggs() -> list:
    err2 = F.pow(F.col("stars") - F.col("prediction"), 2)
    return [F.count(F.lit(1)).alias("n"), F.avg(err2).alias("mse")]


def rmse(predictions: DataFrame, holdout: DataFrame) -> DataFrame:
    """One row: n labelled targets, mse and rmse (NULL when n = 0)."""
    agg = attach_labels(predictions, holdout).agg(*_error_aggs())
    return agg.select("n", "mse", F.sqrt("mse").alias("rmse"))


def baseline_rmse(train: DataFrame, holdout: DataFrame) -> DataFrame:
    """Error of the constant 3.0, the business mean and the user mean."""
    labelled = labelled_targets(holdout)
    bm = train.groupBy(BUSINESS).agg(F.avg("stars").alias("_bm"))
    um = train.groupBy(USER).agg(F.avg("stars").alias("_um"))
    scored = labelled.join(bm, BUSINESS, "left").join(um, USER, "left")
    methods = F.array(
        F.struct(F.lit("constant").alias("method"), F.lit(DEFAULT_RATING).alias("prediction")),
        F.struct(
            F.lit("business_mean").alias("method"),
            F.coalesce(F.col("_bm"), F.lit(DEFAULT_RATING)).alias("prediction"),
        ),
        F.struct(
            F.lit("user_mean").alias("method"),
            F.coalesce(F.col("_um"), F.lit(DEFAULT_RATING)).alias("prediction"),
        ),
    )
    long = scored.select("stars", F.explode(methods).alias("_m")).select("stars", "_m.method", "_m.prediction")
    per_method = long.groupBy("method").agg(*_error_aggs())
    names = labelled.sparkSession.createDataFrame(
        [("constant",), ("business_mean",), ("user_mean",)], "method string"
    )
    out = names.join(per_method, "method", "left")
    return out.select(
        "method",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        "mse",
        F.sqrt("mse").alias("rmse"),
    )


def rmse_by_source(methods: dict[str, DataFrame], holdout: DataFrame) -> DataFrame:
    """Error per method and per rule ('model', 'mean', 'default') that produced it."""
    labelled = labelled_targets(holdout)
    parts = [
        pred.select(*PAIR, "prediction", "source").withColumn("method", F.lit(name))
        for name, pred in methods.items()
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    scored = labelled.join(union, PAIR)
    agg = scored.groupBy("method", "source").agg(*_error_aggs())
    return agg.select("method", "source", "n", F.sqrt("mse").alias("rmse"))

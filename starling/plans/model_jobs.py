"""Jobs around the prediction methods: raw files in, daily refresh, tuning, recommendations, backtests.

Each job takes a SparkSession, the folder holding the tables and optionally the
folder for its outputs, by default a fresh one under the checkpoint location.
"""

from __future__ import annotations

import logging
from functools import reduce
from itertools import combinations
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions.columns import DEFAULT_RATING, utc_day, valid_stars
from starling.operators import als as A
from starling.operators import evaluate as E
from starling.operators import ids as I
from starling.operators import intervals
from starling.operators import neighbors as N
from starling.operators import pair_sums as P
from starling.operators import ranking
from starling.operators import ratings as R
from starling.operators.fold_in import fold_in_users as solve_users
from starling.operators.recommend import recommend
from starling.plans import jobs
from starling.session import materialize, scratch_path
from starling.sources import csv_files as C
from starling.sources import rating_files as L
from starling.sources import versioned as V
from starling.sources.tables import read_table

log = logging.getLogger(__name__)

# Settings that tuning compares.
TUNING_GRID = [A.AlsParams(rank=rank, reg_param=reg) for rank in (5, 10) for reg in (0.1, 0.3, 1.0)]


def predict_from_rating_files(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """All three methods' predictions from raw training and target lines, side by side."""
    train_lines, target_lines = read_table(spark, folder, "train_lines"), read_table(spark, folder, "target_lines")
    return predict_from_lines(train_lines, target_lines, out_dir or scratch_path(spark, "from-rating-files"))


def predict_from_lines(train_lines: DataFrame, target_lines: DataFrame, out_dir: str) -> DataFrame:
    """Predict every pair named in ``target_lines`` from the ratings in ``train_lines``.

    The latest good line of a pair gives its rating. A target needs only its two
    IDs; its stars, if any, serve to score the predictions. Under ``out_dir`` lie
    the unusable lines with a reason (``quarantine``), one CSV folder for each
    method and the errors (``rmse``).
    """
    classified = {}
    for name, lines in (("train", train_lines), ("targets", target_lines)):
        classified[name] = materialize(L.classify_lines(L.without_carriage_returns(lines)))
        bad = classified[name].where(F.col("reason").isNotNull()).select(*L.LINE_KEY, "line", "reason")
        bad.write.parquet(f"{out_dir}/quarantine/{name}")
    good = F.col("reason").isNull()
    train = materialize(L.newest_ratings(classified["train"].where(good)).select(*R.PAIR, "stars"))
    named = classified["targets"].where((F.col(R.USER) != "") & (F.col(R.BUSINESS) != ""))
    label = F.max(F.when(good, F.struct(*L.LINE_KEY, "stars"))).alias("_w")
    targets = materialize(named.groupBy(*R.PAIR).agg(label).select(*R.PAIR, "_w.stars"))

    pairs = targets.select(*R.PAIR)
    fitted = A.fit_als(train, I.user_dictionary(train, pairs), I.business_dictionary(train, pairs))
    methods = {
        "als": A.predict_from_scores(A.als_warm_scores(fitted, pairs), pairs),
        "user_cf": N.predict_user_cf(train, pairs),
        "item_cf": N.predict_item_cf(train, pairs),
    }
    found = targets
    for method, rows in methods.items():
        predictions = materialize(rows)
        C.write_predictions_csv(predictions, f"{out_dir}/{method}")
        score = materialize(E.rmse(predictions, targets).withColumn("method", F.lit(method)))
        score.write.mode("append").parquet(f"{out_dir}/rmse")
        log.info("%s: RMSE %s, predictions in %s/%s", method, score.first()["rmse"], out_dir, method)
        found = found.join(predictions.select(*R.PAIR, F.col("prediction").alias(method)), R.PAIR)
    return found


def refresh_predictions(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Merge arrived rating files into the ratings and predict every target anew.

    Returns the item-based predictions before and after the merge. Under
    ``out_dir`` lie the merged ``ratings``, the ``quarantine`` of bad lines, the
    new predictions as CSV in a folder of their own under ``predictions``, and the correlation sums of the loaded ratings. The
    next run over the same folder updates these sums from the ratings that changed.
    """
    out_dir = out_dir or scratch_path(spark, "refresh")
    train, targets = jobs.load_train(spark, folder), materialize(jobs.load_targets(spark, folder))
    jobs.merge_review_lines(jobs.load_review_lines(spark, folder), train, out_dir)
    merged = V.read_latest(spark, f"{out_dir}/ratings").select(*R.PAIR, "stars")
    sums = current_pair_sums(train, f"{out_dir}/pair-sums")
    new_sums = P.update_pair_sums(sums, train, merged, N.ITEM_MIN_SUPPORT)
    new = materialize(predict_from_sums(merged, targets, new_sums))
    C.write_predictions_csv(new, f"{out_dir}/predictions/{uuid4().hex}")
    old = predict_from_sums(train, targets, sums).select(
        *R.PAIR, F.col("prediction").alias("old_prediction"), F.col("source").alias("old_source")
    )
    return old.join(new, R.PAIR)


def predict_from_sums(ratings: DataFrame, targets: DataFrame, sums: DataFrame) -> DataFrame:
    """Item-based predictions with the weights that correlation sums of all business pairs give."""
    weights = P.neighbour_weights(sums, N.ITEM_MIN_SUPPORT)
    return N.predict_item_cf(ratings, targets, weights=materialize(weights))


def current_pair_sums(ratings: DataFrame, state_dir: str) -> DataFrame:
    """Correlation sums of ``ratings``, brought up to date from those kept in ``state_dir``.

    A version of the state holds the sums and the ratings they were made from.
    """
    spark = ratings.sparkSession
    stars = ratings.select(*R.PAIR, "stars")
    is_rating = F.col("stars").isNotNull()

    def updated(state: DataFrame | None) -> DataFrame:
        if state is None:
            sums = P.build_pair_sums(stars)
        else:
            sums = P.update_pair_sums(state.where(~is_rating), state.where(is_rating).select(*R.PAIR, "stars"), stars)
        return sums.unionByName(stars, allowMissingColumns=True)

    V.update_table(spark, state_dir, updated)
    return V.read_latest(spark, state_dir).where(~is_rating)


def tune_als(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validated error of each factor model setting on the training ratings."""
    train = jobs.load_train(spark, folder)
    dictionaries = [I.id_dictionary(train, c) for c in R.PAIR]
    return A.cross_validate(train, *dictionaries, TUNING_GRID)


def recommend_businesses(spark: SparkSession, folder: str, out_dir: str | None = None, k: int = 10) -> DataFrame:
    """The ``k`` best unrated businesses for every user; the factors used are written to ``out_dir``."""
    out_dir = out_dir or scratch_path(spark, "recommendation-factors")
    rows = R.valid_rating_rows(jobs.load_reviews(spark, folder))
    fitted = A.fit_als(rows, *[I.id_dictionary(rows, c) for c in R.PAIR])
    A.als_factors(fitted).write.parquet(out_dir)
    return recommend(spark.read.parquet(out_dir), jobs.load_interactions(spark, folder), k)


def fold_in_users(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Factors of every user with a newly arrived rating, from the model of the loaded ratings.

    They follow from all of a user's ratings, incoming ones merged in, so new users
    and changed tastes count before the next fit. Only ratings of businesses that the
    model knows count, and a user needs an incoming one among them. Under ``out_dir`` lie the
    ``business_factors`` used and the ``quarantine`` of bad lines.
    """
    out_dir = out_dir or scratch_path(spark, "fold-in")
    lines = materialize(L.classify_lines(jobs.load_review_lines(spark, folder)))
    is_good = F.col("reason").isNull()
    lines.where(~is_good).select(*L.LINE_KEY, "line", "reason").write.parquet(f"{out_dir}/quarantine")
    factors = A.als_factors(jobs.fit_als(spark, folder)).where(F.col("side") == "business")
    factors.select(F.col("id").alias(R.BUSINESS), "features").write.parquet(f"{out_dir}/business_factors")
    learned = spark.read.parquet(f"{out_dir}/business_factors")

    incoming = lines.where(is_good).drop("reason", "line").join(learned.select(R.BUSINESS), R.BUSINESS)
    users = incoming.select(R.USER).distinct()
    no_place = [F.lit(None).cast(incoming.schema[c].dataType).alias(c) for c in L.LINE_KEY]
    loaded = jobs.load_train(spark, folder).join(users, R.USER).select(*R.PAIR, "stars", *no_place)
    params = A.AlsParams()
    found = solve_users(L.merge_incoming_ratings(loaded, incoming), learned, params.rank, params.reg_param)
    return found.select(R.USER, F.col("n_ratings").alias("n"), F.col("features").cast("array<double>").alias("features"))


def model_difference_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Differences between the hold-out errors of the three methods, with 95 % intervals."""
    names = ["als", "item_cf", "user_cf"]
    train = jobs.load_train(spark, folder)
    methods = {name: materialize(jobs.PREDICTORS[name](spark, folder, train)) for name in names}
    found = intervals.rmse_intervals(methods, jobs.load_holdout(spark, folder)).select(
        F.col("method").alias("method_1"), F.col("versus").alias("method_2"), "n", F.col("value").alias("difference"), "low", "high"
    )
    pairs = spark.createDataFrame(list(combinations(names, 2)), "method_1 string, method_2 string")
    # Without labelled targets there is nothing to compare, but each pair keeps its row.
    return pairs.join(found, ["method_1", "method_2"], "left").fillna(0, ["n"])


def evaluate_recommendations(spark: SparkSession, folder: str, out_dir: str | None = None, k: int = 10) -> DataFrame:
    """How often ``k`` recommendations per user hold a held-out business, against the most popular ones.

    Under ``out_dir`` lie the ``recommendations`` that are scored and their ``factors``.
    """
    out_dir = out_dir or scratch_path(spark, "evaluated-recommendations")
    recommend_businesses(spark, folder, f"{out_dir}/factors", k).write.parquet(f"{out_dir}/recommendations")
    train, rated = jobs.load_train(spark, folder), jobs.load_interactions(spark, folder)
    wanted = materialize(ranking.wanted_pairs(jobs.load_holdout(spark, folder), train, rated))
    ranks = {
        "als": spark.read.parquet(f"{out_dir}/recommendations"),
        "popular": ranking.popularity_ranks(wanted, train, rated),
    }
    return ranking.score_lists(wanted, ranks, k)


def backtest_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Errors of the prediction methods for each year's ratings, from what was loaded before that year."""
    return backtest(jobs.load_reviews(spark, folder))


def backtest(reviews: DataFrame) -> DataFrame:
    """One row for each year with valid ratings, as ``backtest_year`` gives it."""
    years = sorted(r[0] for r in reviews.where(valid_stars()).select(F.year(utc_day("rated_at"))).distinct().collect())
    schema = "year int, n long, cold long, mean_rmse double, item_cf_rmse double, als_rmse double"
    none = reviews.sparkSession.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, [backtest_year(reviews, y) for y in years], none)


def backtest_year(reviews: DataFrame, year: int) -> DataFrame:
    """One row: the errors over the ratings given in ``year`` of models that know only earlier loads."""
    known = reviews.where(utc_day("loaded_at") < F.make_date(F.lit(year), F.lit(1), F.lit(1)))
    train = materialize(R.train_ratings(known))
    targets = materialize(R.train_ratings(reviews.where(F.year(utc_day("rated_at")) == year)).select(*R.PAIR, "stars"))
    pairs = targets.select(*R.PAIR)
    scores = pairs.withColumn("score", F.lit(None).cast("double")).limit(0)
    if not train.isEmpty():
        fitted = A.fit_als(R.valid_rating_rows(known), I.user_dictionary(train, pairs), I.business_dictionary(train, pairs))
        scores = A.als_warm_scores(fitted, pairs)
    means = R.business_means(train).select(R.BUSINESS, F.col("mean").alias("_mean"))
    scored = targets.join(means, R.BUSINESS, "left")
    scored = scored.join(train.select(R.USER).distinct().withColumn("_known", F.lit(True)), R.USER, "left")
    for name, found in (("item_cf", N.predict_item_cf(train, pairs)), ("als", A.predict_from_scores(scores, pairs))):
        scored = scored.join(found.select(*R.PAIR, F.col("prediction").alias(name)), R.PAIR)
    scored = scored.withColumn("mean", F.coalesce("_mean", F.lit(DEFAULT_RATING)))
    errors = [F.sqrt(F.avg(F.pow(F.col("stars") - F.col(m), 2))).alias(f"{m}_rmse") for m in ("mean", "item_cf", "als")]
    cold = F.count_if(F.col("_mean").isNull() | F.col("_known").isNull()).alias("cold")
    return materialize(scored.agg(F.lit(year).alias("year"), F.count(F.lit(1)).alias("n"), cold, *errors))

"""End-to-end jobs over the platform's tables.

Each job takes a SparkSession and the folder holding the tables (reviews,
holdout, review_lines, businesses, minhash_family) and returns a DataFrame.
Jobs that also write files take the output folder as an argument; when it is
omitted they write under a fresh folder of the shared checkpoint location.
"""

from __future__ import annotations

import logging
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators import als as A
from starling.operators import evaluate as E
from starling.operators import ids as I
from starling.operators import neighbors as N
from starling.operators import quality as Q
from starling.operators import rater_bitmaps as B
from starling.operators import ratings as R
from starling.operators import similarity as S
from starling.session import materialize, scratch_path
from starling.sources import bucketed
from starling.sources import csv_files as C
from starling.sources import rating_files as L
from starling.sources import versioned as V
from starling.sources.tables import read_table

log = logging.getLogger(__name__)

SIMILARITY_THRESHOLD = 0.5
LSH_BANDS = 50

# Prediction methods, by the case numbers of the prediction entry point.
CASES = {1: "als", 2: "user_cf", 3: "item_cf"}


# ---------------------------------------------------------------- inputs


def load_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "reviews")


def load_train(spark: SparkSession, folder: str, materialized: bool = True) -> DataFrame:
    """The clean training relation; materialised once for jobs that read it repeatedly."""
    t = R.train_ratings(load_reviews(spark, folder))
    return materialize(t) if materialized else t


def load_holdout(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "holdout")


def load_targets(spark: SparkSession, folder: str) -> DataFrame:
    return R.targets(load_holdout(spark, folder)).select(*R.PAIR)


def load_interactions(spark: SparkSession, folder: str, materialized: bool = True) -> DataFrame:
    """Distinct (user, business) pairs; materialised once for jobs that read them repeatedly."""
    pairs = R.interactions(load_reviews(spark, folder))
    return materialize(pairs) if materialized else pairs


def load_review_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "review_lines")


# ---------------------------------------------------------------- ratings


def train_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Write the deduplicated ratings table under the shared folder and return it."""
    table_dir = scratch_path(spark, "train-ratings")
    write_train_ratings(spark, folder, table_dir)
    return V.read_latest(spark, table_dir)


def write_train_ratings(spark: SparkSession, folder: str, table_dir: str) -> int:
    """Write the deduplicated ratings as the next version of a ratings table."""
    return V.append_version(load_train(spark, folder, materialized=False), table_dir)


def interactions(spark: SparkSession, folder: str) -> DataFrame:
    return load_interactions(spark, folder, materialized=False)


def distinct_users(spark: SparkSession, folder: str) -> DataFrame:
    return R.distinct_users(load_reviews(spark, folder))


def distinct_businesses(spark: SparkSession, folder: str) -> DataFrame:
    return R.distinct_businesses(load_reviews(spark, folder))


def count_ids(spark: SparkSession, folder: str) -> DataFrame:
    return R.count_ids(load_reviews(spark, folder))


def user_means(spark: SparkSession, folder: str) -> DataFrame:
    return R.user_means(load_train(spark, folder, materialized=False))


def business_means(spark: SparkSession, folder: str) -> DataFrame:
    return R.business_means(load_train(spark, folder, materialized=False))


def centred_ratings(spark: SparkSession, folder: str, table: str | None = None, buckets: int | None = None) -> DataFrame:
    """Each rating with its distance from the user's mean, from a ratings table bucketed by user.

    The table gets a fresh name by default and as many buckets as the session has
    shuffle partitions. Means and join both follow its buckets.
    """
    name = table or f"ratings_by_user_{uuid4().hex}"
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = load_train(spark, folder, materialized=False).select(*R.PAIR, "stars")
    return R.centred_ratings(bucketed.write_bucketed(rows, name, scratch_path(spark, name), R.USER, buckets))


def business_rater_sets(spark: SparkSession, folder: str) -> DataFrame:
    return R.business_rater_sets(load_interactions(spark, folder, materialized=False))


def user_rating_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return R.rating_profiles(load_train(spark, folder, materialized=False), R.USER)


def business_rating_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return R.rating_profiles(load_train(spark, folder, materialized=False), R.BUSINESS)


# ---------------------------------------------------------------- dictionaries


def user_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return I.user_dictionary(load_train(spark, folder), load_targets(spark, folder))


def business_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return I.business_dictionary(load_train(spark, folder), load_targets(spark, folder))


def encode_ratings(spark: SparkSession, folder: str) -> DataFrame:
    t = load_train(spark, folder)
    tp = load_targets(spark, folder)
    return I.encode_ids(
        t.select(*R.PAIR, "stars"), I.user_dictionary(t, tp), I.business_dictionary(t, tp)
    )


def decode_ids(spark: SparkSession, folder: str) -> DataFrame:
    t = load_train(spark, folder)
    tp = load_targets(spark, folder)
    ud, bd = I.user_dictionary(t, tp), I.business_dictionary(t, tp)
    return I.decode_ids(I.encode_ids(t.select(*R.PAIR, "stars"), ud, bd), ud, bd)


# ---------------------------------------------------------------- raw files


def parse_review_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ratings and the quarantine table under the shared folder; return the ratings."""
    ratings_dir = scratch_path(spark, "review-lines-ratings")
    write_review_lines(load_review_lines(spark, folder), ratings_dir, scratch_path(spark, "review-lines-quarantine"))
    return spark.read.parquet(ratings_dir)


def quarantine_review_lines(spark: SparkSession, folder: str) -> DataFrame:
    return L.quarantine_review_lines(load_review_lines(spark, folder))


def drop_header_rows(spark: SparkSession, folder: str) -> DataFrame:
    return L.drop_header_rows(load_review_lines(spark, folder))


def write_review_lines(lines: DataFrame, ratings_dir: str, quarantine_dir: str) -> None:
    """Write good lines to a ratings table and bad ones, with reasons, to a quarantine table."""
    classified = L.classify_lines(lines).cache()
    try:
        good = classified.where(F.col("reason").isNull()).select(*L.LINE_KEY, "user_id", "business_id", "stars")
        bad = classified.where(F.col("reason").isNotNull()).select(*L.LINE_KEY, "line", "reason")
        good.write.mode("errorifexists").parquet(ratings_dir)
        bad.write.mode("errorifexists").parquet(quarantine_dir)
    finally:
        classified.unpersist()


def merge_incoming_ratings(spark: SparkSession, folder: str, table_dir: str | None = None) -> DataFrame:
    """Upsert incoming lines into a ratings table and return the result.

    The table at ``table_dir`` starts from the loaded ratings. Each merge adds a
    version to it and to the quarantine table beside it, which holds bad lines.
    """
    table_dir = table_dir or scratch_path(spark, "ratings-table")
    merge_review_lines(load_review_lines(spark, folder), load_train(spark, folder, materialized=False), table_dir)
    origin = F.when(F.col("file_name").isNull(), "reviews").otherwise("incoming").alias("origin")
    return V.read_latest(spark, f"{table_dir}/ratings").select(*R.PAIR, "stars", origin)


def merge_review_lines(lines: DataFrame, loaded: DataFrame, table_dir: str) -> None:
    """Merge rating lines into the tables ``ratings`` and ``quarantine`` under ``table_dir``.

    ``loaded`` holds the ratings to start from when there is no table yet.
    """
    spark = lines.sparkSession
    classified = materialize(L.classify_lines(lines))
    bad = classified.where(F.col("reason").isNotNull()).select(*L.LINE_KEY, "line", "reason")
    V.update_table(
        spark, f"{table_dir}/quarantine", lambda known: (bad.unionByName(known) if known else bad).distinct()
    )
    no_place = [F.lit(None).cast(classified.schema[c].dataType).alias(c) for c in ("file_name", "line_no")]
    good = classified.where(F.col("reason").isNull())

    def merged(ratings: DataFrame | None) -> DataFrame:
        return L.merge_incoming_ratings(ratings or loaded.select(*R.PAIR, "stars", *no_place), good)

    V.update_table(spark, f"{table_dir}/ratings", merged)


# ---------------------------------------------------------------- data checks


def validate_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return Q.validate_reviews(load_reviews(spark, folder), read_table(spark, folder, "businesses"))


def unknown_business_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return Q.unknown_business_reviews(load_reviews(spark, folder), read_table(spark, folder, "businesses"))


def validate_holdout(spark: SparkSession, folder: str) -> DataFrame:
    return Q.validate_holdout(load_train(spark, folder), load_holdout(spark, folder))


def cold_start_targets(spark: SparkSession, folder: str) -> DataFrame:
    return Q.cold_start_targets(load_train(spark, folder), load_targets(spark, folder))


def leaked_targets(spark: SparkSession, folder: str) -> DataFrame:
    return Q.leaked_targets(load_train(spark, folder), load_holdout(spark, folder))


# ---------------------------------------------------------------- similarity


def _family(spark: SparkSession, folder: str) -> list[tuple[int, int]]:
    return S.hash_family(read_table(spark, folder, "minhash_family"))


def minhash_signatures(spark: SparkSession, folder: str) -> DataFrame:
    return S.minhash_signatures(load_interactions(spark, folder), _family(spark, folder))


def lsh_bands(spark: SparkSession, folder: str) -> DataFrame:
    fam = _family(spark, folder)
    S.check_banding(len(fam), LSH_BANDS)
    # Written once: the joins and counts on bands read the signatures several times.
    return S.lsh_bands(materialize(S.minhash_signatures(load_interactions(spark, folder), fam)), LSH_BANDS)


def lsh_buckets(spark: SparkSession, folder: str) -> DataFrame:
    return S.lsh_buckets(lsh_bands(spark, folder))


def lsh_candidate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return S.lsh_candidate_pairs(lsh_bands(spark, folder))


def candidate_jaccard(spark: SparkSession, folder: str) -> DataFrame:
    candidates, pairs, names = numbered_candidates(spark, folder)
    return S.with_names(S.candidate_jaccard(candidates, pairs), names)


def numbered_candidates(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The pairs of ``lsh_candidate_pairs`` and the interactions by number, and the business of each number."""
    pairs, names = S.numbered(load_interactions(spark, folder))
    fam = _family(spark, folder)
    S.check_banding(len(fam), LSH_BANDS)
    bands = S.lsh_bands(materialize(S.minhash_signatures(pairs, fam)), LSH_BANDS)
    return S.lsh_candidate_pairs(bands), pairs, names


def candidate_bitmap_jaccard(spark: SparkSession, folder: str) -> DataFrame:
    """Exact Jaccard similarity of every LSH candidate pair, from bitmaps of the rater sets."""
    candidates, pairs, names = numbered_candidates(spark, folder)
    return S.with_names(B.bitmap_jaccard(candidates, pairs), names)


def find_similar_businesses(spark: SparkSession, folder: str) -> DataFrame:
    """Similar pairs by MinHash banding, without writing them."""
    pairs, names = S.numbered(load_interactions(spark, folder))
    found = S.similar_businesses_lsh(pairs, _family(spark, folder), SIMILARITY_THRESHOLD, LSH_BANDS)
    return S.with_names(found, names)


def similar_businesses_lsh(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The similarity job: find the similar pairs, write them as CSV, return them sorted."""
    return write_similar_businesses(find_similar_businesses(spark, folder), out_dir)


def write_similar_businesses(found: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Write similar pairs as CSV; return them sorted by both IDs."""
    found = materialize(found)
    C.write_similar_pairs_csv(found, out_dir or scratch_path(found.sparkSession, "similar-pairs-csv"))
    return S.sort_pairs(found)


def similar_businesses_from_files(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The similarity job over raw rating lines: who rated what, whatever the stars say."""
    pairs, names = S.numbered(materialize(L.line_pairs(read_table(spark, folder, "train_lines"))))
    found = S.similar_businesses_lsh(pairs, _family(spark, folder), SIMILARITY_THRESHOLD, LSH_BANDS)
    return write_similar_businesses(S.with_names(found, names), out_dir)


def score_similar_pairs_file(spark: SparkSession, folder: str, truth_path: str) -> DataFrame:
    """Precision and recall of the similarity job against the pairs of a CSV file."""
    return S.pair_precision_recall(find_similar_businesses(spark, folder), C.read_similar_pairs(spark, truth_path))


def similar_businesses_exact(spark: SparkSession, folder: str) -> DataFrame:
    pairs, names = S.numbered(load_interactions(spark, folder))
    return S.with_names(S.similar_businesses_exact(pairs, SIMILARITY_THRESHOLD), names)


def business_pair_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return S.business_pair_overlap(load_interactions(spark, folder))


def lsh_precision_recall(spark: SparkSession, folder: str) -> DataFrame:
    return S.pair_precision_recall(find_similar_businesses(spark, folder), similar_businesses_exact(spark, folder))


def approx_similar_businesses(spark: SparkSession, folder: str) -> DataFrame:
    return S.approx_similar_businesses(load_interactions(spark, folder), SIMILARITY_THRESHOLD)


def similar_business_groups(spark: SparkSession, folder: str) -> DataFrame:
    return S.similar_business_groups(similar_businesses_exact(spark, folder))


def approx_business_raters(spark: SparkSession, folder: str) -> DataFrame:
    return S.approx_business_raters(load_reviews(spark, folder))


def similar_businesses_unseeded(spark: SparkSession, folder: str) -> DataFrame:
    """The similarity job rerun as a one-off: fresh random coefficients, user-count
    modulus and an arbitrary user numbering (a fresh hash order), all drawn anew
    on each run. Verification is exact, so every reported pair is right; which
    pairs are found varies from run to run.
    """
    pairs, names = S.numbered(load_interactions(spark, folder))
    salt = S.random_coefficients(1)[0][0]
    hashed = pairs.select(R.USER).distinct().withColumn("_h", F.xxhash64(F.lit(salt), F.col(R.USER)))
    numbering = I.dense_rank_by(hashed, ["_h", R.USER], "x")
    found = S.similar_businesses_lsh(
        pairs, S.random_coefficients(100), SIMILARITY_THRESHOLD, LSH_BANDS, numbering, numbering.count()
    )
    return S.with_names(found, names)


def export_similar_pairs_csv(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or scratch_path(spark, "similar-pairs-csv")
    return C.write_similar_pairs_csv(materialize(find_similar_businesses(spark, folder)), out_dir)


# ---------------------------------------------------------------- neighbourhood CF


def business_coratings(spark: SparkSession, folder: str) -> DataFrame:
    return N.business_coratings(load_train(spark, folder))


def user_coratings(spark: SparkSession, folder: str) -> DataFrame:
    return N.user_coratings(load_train(spark, folder), load_targets(spark, folder))


def business_pearson_weights(spark: SparkSession, folder: str) -> DataFrame:
    return N.business_pearson_weights(load_train(spark, folder))


def user_pearson_weights(spark: SparkSession, folder: str) -> DataFrame:
    return N.needed_user_weights(load_train(spark, folder), load_targets(spark, folder))


def user_cf_scores(spark: SparkSession, folder: str) -> DataFrame:
    return N.user_cf_scores(load_train(spark, folder), load_targets(spark, folder))


def item_cf_scores(spark: SparkSession, folder: str) -> DataFrame:
    return N.item_cf_scores(load_train(spark, folder), load_targets(spark, folder))


def user_cf_predictions(spark: SparkSession, folder: str, train: DataFrame | None = None) -> DataFrame:
    """User-based predictions; ``train`` brings the training relation along, if there is one already."""
    return N.predict_user_cf(train or load_train(spark, folder), load_targets(spark, folder))


def item_cf_predictions(spark: SparkSession, folder: str, train: DataFrame | None = None) -> DataFrame:
    return N.predict_item_cf(train or load_train(spark, folder), load_targets(spark, folder))


def export_predictions_csv(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or scratch_path(spark, "predictions-csv")
    return C.write_predictions_csv(user_cf_predictions(spark, folder), out_dir)


# ---------------------------------------------------------------- ALS


def fit_als(spark: SparkSession, folder: str, train: DataFrame | None = None) -> A.FittedAls:
    t = train or load_train(spark, folder)
    tp = load_targets(spark, folder)
    rows = R.valid_rating_rows(load_reviews(spark, folder))
    return A.fit_als(rows, I.user_dictionary(t, tp), I.business_dictionary(t, tp))


def als_factors(spark: SparkSession, folder: str) -> DataFrame:
    return A.als_factors(fit_als(spark, folder))


def als_warm_scores(spark: SparkSession, folder: str) -> DataFrame:
    return A.als_warm_scores(fit_als(spark, folder), load_targets(spark, folder))


def als_predictions(spark: SparkSession, folder: str, train: DataFrame | None = None) -> DataFrame:
    tp = load_targets(spark, folder)
    return A.predict_from_scores(A.als_warm_scores(fit_als(spark, folder, train), tp), tp)


def bias_baseline_clamped(spark: SparkSession, folder: str) -> DataFrame:
    """Fill and clamp, shown on stand-in scores mean(u) + mean(i) - global mean."""
    t = load_train(spark, folder)
    tp = load_targets(spark, folder)
    g = t.agg(F.avg("stars").alias("_g"))
    um = R.user_means(t).select(R.USER, F.col("mean").alias("_mu"))
    bm = R.business_means(t).select(R.BUSINESS, F.col("mean").alias("_mb"))
    scores = tp.join(um, R.USER).join(bm, R.BUSINESS).crossJoin(g).select(
        *R.PAIR, (F.col("_mu") + F.col("_mb") - F.col("_g")).alias("score")
    )
    return A.predict_from_scores(scores, tp)


# ---------------------------------------------------------------- evaluation


PREDICTORS = {
    "als": als_predictions,
    "user_cf": user_cf_predictions,
    "item_cf": item_cf_predictions,
}


def predict_and_score(
    spark: SparkSession, folder: str, method: str, out_dir: str | None = None
) -> tuple[DataFrame, float | None]:
    """Predict every target, write the predictions as CSV and report the hold-out RMSE."""
    predictions = materialize(PREDICTORS[method](spark, folder))
    out_dir = out_dir or scratch_path(spark, f"predictions-{method}")
    C.write_predictions_csv(predictions, out_dir)
    score = E.rmse(predictions, load_holdout(spark, folder)).first()["rmse"]
    log.info("%s: RMSE %s, predictions in %s", method, score, out_dir)
    return predictions, score


def predict_als(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    return predict_and_score(spark, folder, "als", out_dir)[0]


def predict_user_cf(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    return predict_and_score(spark, folder, "user_cf", out_dir)[0]


def predict_item_cf(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    return predict_and_score(spark, folder, "item_cf", out_dir)[0]


def baseline_rmse(spark: SparkSession, folder: str) -> DataFrame:
    return E.baseline_rmse(load_train(spark, folder), load_holdout(spark, folder))


def rmse_user_cf(spark: SparkSession, folder: str) -> DataFrame:
    return E.rmse(user_cf_predictions(spark, folder), load_holdout(spark, folder))


def rmse_item_cf(spark: SparkSession, folder: str) -> DataFrame:
    return E.rmse(item_cf_predictions(spark, folder), load_holdout(spark, folder))


def rmse_als(spark: SparkSession, folder: str) -> DataFrame:
    return E.rmse(als_predictions(spark, folder), load_holdout(spark, folder))


def rmse_by_source(spark: SparkSession, folder: str) -> DataFrame:
    train = load_train(spark, folder)
    return E.rmse_by_source(
        {"user_cf": user_cf_predictions(spark, folder, train), "item_cf": item_cf_predictions(spark, folder, train)},
        load_holdout(spark, folder),
    )


def compare_models(
    spark: SparkSession, folder: str, methods: tuple[str, ...] = ("als", "user_cf", "item_cf")
) -> DataFrame:
    """Hold-out RMSE of each method, side by side, on the same rows and targets."""
    unknown = [m for m in methods if m not in PREDICTORS]
    if unknown:
        raise ValueError(f"unknown method(s) {unknown}; choose from {sorted(PREDICTORS)}")
    h, train = load_holdout(spark, folder), load_train(spark, folder)
    rows = [
        E.rmse(PREDICTORS[m](spark, folder, train), h).select(F.lit(m).alias("method"), "n", "rmse") for m in methods
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def check_case(case: int) -> str:
    """The method of a case number; other values fail before any data is read."""
    if case not in CASES:
        valid = ", ".join(f"{k} ({v})" for k, v in sorted(CASES.items()))
        raise ValueError(f"unknown case {case!r}; valid cases are {valid}")
    return CASES[case]


def run_case(
    spark: SparkSession, folder: str, case: int, out_dir: str | None = None
) -> tuple[DataFrame, float | None]:
    """Predict every target with the method of ``case``, write the CSV, report RMSE.

    The case number is checked before any data is read. Returns the
    predictions and the method's hold-out RMSE.
    """
    return predict_and_score(spark, folder, check_case(case), out_dir)


def predict_by_case(spark: SparkSession, folder: str, case: int = 2, out_dir: str | None = None) -> DataFrame:
    """The prediction entry point: case 1 ALS, 2 user-based CF, 3 item-based CF."""
    return run_case(spark, folder, case, out_dir)[0]

"""Data checks on loaded ratings and on target files, and target triage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.functions.columns import STAR_MAX, STAR_MIN
from starling.operators.joins import lookup_join
from starling.operators.ratings import BUSINESS, PAIR, USER, targets

REVIEW_RULES = [
    "null_stars",
    "stars_out_of_range",
    "half_star",
    "duplicate_row",
    "reloaded_review",
    "rerated_pair",
    "unknown_business",
    "late_row",
]

HOLDOUT_RULES = [
    "null_label",
    "duplicate_row",
    "unseen_user",
    "unseen_business",
    "in_train",
    "label_out_of_range",
]

LATE_AFTER_DAYS = 7


def _rule_rows(counts: DataFrame, rules: list[str]) -> DataFrame:
    """Turn a one-row table with one column per rule into (rule, n) rows."""
    stack = F.explode(
        F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("n")) for r in rules])
    )
    return counts.select(stack.alias("_r")).select("_r.rule", F.coalesce("_r.n", F.lit(0)).alias("n"))


def unknown_business_reviews(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Business IDs of reviews missing from the directory, with row and user counts."""
    counted = reviews.groupBy(BUSINESS).agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(USER).alias("n_users"))
    return counted.join(businesses.select(BUSINESS), BUSINESS, "left_anti")


def validate_reviews(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Rows breaking each data rule of the loaded ratings; all eight rules listed."""
    s = F.col("stars")
    in_range = s.isNotNull() & (s >= STAR_MIN) & (s <= STAR_MAX)
    # Elapsed time, not calendar days, which change length with the session's clock.
    late = F.unix_micros("loaded_at") - F.unix_micros("rated_at") > LATE_AFTER_DAYS * 86_400_000_000
    known = businesses.select(BUSINESS).distinct().withColumn("_known", F.lit(True))
    flagged = lookup_join(reviews, known, BUSINESS, "review_id", "left")
    per_row = flagged.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(s.isNull()).alias("null_stars"),
        F.count_if(s.isNotNull() & ~((s >= STAR_MIN) & (s <= STAR_MAX))).alias("stars_out_of_range"),
        F.count_if(in_range & (s != F.floor(s))).alias("half_star"),
        F.count_if(F.col("_known").isNull()).alias("unknown_business"),
        F.count_if(late).alias("late_row"),
    )
    # Rows equal in (review_id, loaded_at) are copies of each other, so distinct rows
    # are counted on those two columns instead of shuffling whole rows with their text.
    distinct_rows = reviews.select("review_id", "loaded_at").distinct().agg(F.count(F.lit(1)).alias("_distinct"))
    review_ids = reviews.select("review_id").distinct().agg(F.count(F.lit(1)).alias("_ids"))
    pairs = reviews.select(*PAIR).distinct().agg(F.count(F.lit(1)).alias("_pairs"))
    counts = (
        per_row.crossJoin(distinct_rows)
        .crossJoin(review_ids)
        .crossJoin(pairs)
        .withColumn("duplicate_row", F.col("_rows") - F.col("_distinct"))
        .withColumn("reloaded_review", F.col("_distinct") - F.col("_ids"))
        .withColumn("rerated_pair", F.col("_ids") - F.col("_pairs"))
    )
    return _rule_rows(counts, REVIEW_RULES)


def cold_start_targets(train: DataFrame, target_pairs: DataFrame) -> DataFrame:
    """Targets with an unseen user, business or both."""
    t = target_pairs.select(*PAIR).distinct()
    su = train.select(USER).distinct().withColumn("_su", F.lit(True))
    sb = train.select(BUSINESS).distinct().withColumn("_sb", F.lit(True))
    j = t.join(su, USER, "left").join(sb, BUSINESS, "left")
    unseen = (
        F.when(F.col("_su").isNull() & F.col("_sb").isNull(), F.lit("both"))
        .when(F.col("_su").isNull(), F.lit("user"))
        .when(F.col("_sb").isNull(), F.lit("business"))
    )
    return j.select(*PAIR, unseen.alias("unseen")).where(F.col("unseen").isNotNull())


def leaked_targets(train: DataFrame, holdout: DataFrame) -> DataFrame:
    """Targets whose pair also has a training rating, with both values."""
    t = targets(holdout).withColumnRenamed("stars", "label")
    return t.join(train.select(*PAIR, F.col("stars").alias("train_stars")), PAIR).select(
        *PAIR, "train_stars", "label"
    )


def validate_holdout(train: DataFrame, holdout: DataFrame) -> DataFrame:
    """Counts of the six target-file rules; all six listed."""
    t = targets(holdout)
    su = train.select(USER).distinct().withColumn("_su", F.lit(True))
    sb = train.select(BUSINESS).distinct().withColumn("_sb", F.lit(True))
    tp = train.select(*PAIR).withColumn("_tp", F.lit(True))
    j = t.join(su, USER, "left").join(sb, BUSINESS, "left").join(tp, PAIR, "left")
    s = F.col("stars")
    per_pair = j.agg(
        F.count_if(s.isNull()).alias("null_label"),
        F.count_if(F.col("_su").isNull()).alias("unseen_user"),
        F.count_if(F.col("_sb").isNull()).alias("unseen_business"),
        F.count_if(F.col("_tp").isNotNull()).alias("in_train"),
        F.count_if(s.isNotNull() & ((s < STAR_MIN) | (s > STAR_MAX))).alias("label_out_of_range"),
    )
    # Rows equal in (user_id, business_id) are copies, so distinct rows are distinct pairs.
    dup = holdout.agg(F.count(F.lit(1)).alias("_rows")).crossJoin(
        holdout.select(*PAIR).distinct().agg(F.count(F.lit(1)).alias("_distinct"))
    )
    counts = per_pair.crossJoin(dup).withColumn("duplicate_row", F.col("_rows") - F.col("_distinct"))
    return _rule_rows(counts, HOLDOUT_RULES)

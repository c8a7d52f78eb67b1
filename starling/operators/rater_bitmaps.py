"""Rater sets as bitmaps, for exact overlaps of many business pairs.

Users are numbered with the most active first. A business's raters then become
64-bit words: word w holds the users 64 * w to 64 * w + 63. Active users, who make
up most ratings, share the first words, so a popular business has far fewer words
than raters; a business with scattered raters never has more. Two sets meet word
by word, and the common raters are the bits left by a bitwise and.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.operators.ids import dense_rank_by
from starling.operators.joins import split_join
from starling.operators.ratings import BUSINESS, USER
from starling.operators.similarity import B1, B2, PAIR_KEY, with_sizes
from starling.session import materialize


def rater_words(pairs_ui: DataFrame) -> DataFrame:
    """(business_id, word, bits) of the distinct (user_id, business_id) rows."""
    activity = pairs_ui.groupBy(USER).agg((-F.count(F.lit(1))).alias("_rank"))
    numbers = dense_rank_by(activity, ["_rank", USER], "_x").select(USER, "_x")
    bit = F.expr("shiftleft(1L, CAST(_x % 64 AS INT))")
    return (
        pairs_ui.select(USER, BUSINESS).join(numbers, USER)
        .groupBy(BUSINESS, F.floor(F.col("_x") / 64).cast("int").alias("word"))
        .agg(F.bit_or(bit).alias("bits"))
    )


def bitmap_jaccard(candidates: DataFrame, pairs_ui: DataFrame) -> DataFrame:
    """common and similarity of each (business_id_1, business_id_2); 0 without a common rater.

    The words of the business with fewer of them are looked up among the other's.
    Pairs may repeat; each gives one row. Both businesses need at least one rater.
    """
    candidates = materialize(candidates.select(*PAIR_KEY).distinct())
    words = materialize(rater_words(pairs_ui))
    sizes = materialize(
        words.groupBy(BUSINESS).agg(F.sum(F.bit_count("bits")).alias("n_raters"), F.count(F.lit(1)).alias("_words"))
    )
    sized = with_sizes(candidates, sizes)
    lengths = sizes.select(BUSINESS, "_words")
    for own, name in ((B1, "_w1"), (B2, "_w2")):
        sized = sized.join(lengths.withColumnsRenamed({BUSINESS: own, "_words": name}), own)
    first = F.col("_w1") <= F.col("_w2")
    probe = sized.select(
        *PAIR_KEY,
        F.when(first, F.col(B1)).otherwise(F.col(B2)).alias("_s"),
        F.when(first, F.col(B2)).otherwise(F.col(B1)).alias("_o"),
    )
    small = split_join(words.withColumnsRenamed({BUSINESS: "_s", "bits": "_sb"}), probe, "_s")
    # (business, word) is unique in words, so no key of this join is hot on both sides.
    met = small.join(words.withColumnsRenamed({BUSINESS: "_o", "bits": "_ob"}), ["_o", "word"])
    both = F.bit_count(F.col("_sb").bitwiseAND(F.col("_ob")))
    common = met.groupBy(*PAIR_KEY).agg(F.sum(both).alias("_c"))
    found = sized.join(common, PAIR_KEY, "left").withColumn("common", F.coalesce("_c", F.lit(0)).cast("long"))
    union = (F.col("n_1") + F.col("n_2") - F.col("common")).cast("double")
    return found.select(*PAIR_KEY, "common", (F.col("common") / union).alias("similarity"))

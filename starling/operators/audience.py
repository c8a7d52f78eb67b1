"""Distinct raters over time, from sketches kept per business and day.

A sketch estimates how many different users it has seen, and sketches of several days
unite into that of the whole period. Once they are written, no question about a
period needs the ratings again, and new days only add rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.functions.columns import utc_day
from starling.operators.ratings import BUSINESS, USER

# Binary logarithm of a sketch's registers: a standard error of about 1.2 %, in at most 8 KB.
PRECISION = 13


def daily_sketches(reviews: DataFrame, precision: int = PRECISION) -> DataFrame:
    """(business_id, day, raters): a sketch of the users who rated a business on a UTC day."""
    # Hashed first, as a sketch would leave out an empty ID.
    raters = F.hll_sketch_agg(F.xxhash64(USER), precision).alias("raters")
    return reviews.groupBy(BUSINESS, utc_day("rated_at").alias("day")).agg(raters)


def raters_between(sketches: DataFrame, first_day, last_day) -> DataFrame:
    """(business_id, approx_raters) over any period, both days included."""
    period = sketches.where(F.col("day").between(F.lit(first_day), F.lit(last_day)))
    return period.groupBy(BUSINESS).agg(F.hll_sketch_estimate(F.hll_union_agg("raters")).alias("approx_raters"))


def raters_by_month(sketches: DataFrame) -> DataFrame:
    """Estimated raters in each month with a rating, in the twelve months to its end, and since the first rating.

    The windows hold one row per month of a business, however many ratings it has.
    """
    months = sketches.groupBy(BUSINESS, F.trunc("day", "month").alias("month")).agg(F.hll_union_agg("raters").alias("raters"))
    numbered = months.withColumn("_month", F.year("month") * 12 + F.month("month"))
    by_month = Window.partitionBy(BUSINESS).orderBy("_month")
    year = F.hll_union_agg("raters").over(by_month.rangeBetween(-11, Window.currentRow))
    total = F.hll_union_agg("raters").over(by_month.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return numbered.withColumn("_year", year).withColumn("_total", total).select(
        BUSINESS,
        "month",
        F.hll_sketch_estimate("raters").alias("approx_month"),
        F.hll_sketch_estimate("_year").alias("approx_year"),
        F.hll_sketch_estimate("_total").alias("approx_total"),
    )

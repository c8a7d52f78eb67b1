"""Raw comma-separated rating files: header removal, parsing and quarantine.

Files arrive as lines (file_name, line_no, line). A line is cut at every comma
with no quoting, so quotes and spaces stay part of a field. Blank lines and
header lines are skipped; every other line either parses into a rating or is
set aside with the first reason it fails. Each (file_name, line_no) counts
once, however often it was delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.functions.columns import DECIMAL_PATTERN, STAR_MAX, STAR_MIN
from starling.session import materialize

LINE_KEY = ["file_name", "line_no"]

# The field names of the rating file header.
HEADER_USER = "user_id"
HEADER_BUSINESS = "business_id"

REASONS = ["too_few_fields", "empty_id", "bad_stars", "stars_out_of_range"]

LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)


def read_rating_files(spark: SparkSession, path: str) -> DataFrame:
    """Read raw rating files as (file_name, line_no, line).

    Large files are read in splits by many tasks. A line's number is its position
    in its split plus the lines of the file's earlier splits. The lines are
    written once to the checkpoint folder, so both steps see the same splits.
    """
    split_key = ["file_name", "_start"]
    lines = materialize(
        spark.read.text(path, lineSep="\n").select(
            F.input_file_name().alias("file_name"),
            F.input_file_block_start().alias("_start"),
            F.monotonically_increasing_id().alias("_id"),
            F.col("value").alias("line"),
        )
    )
    splits = lines.groupBy(*split_key).agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file_name").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(*split_key, "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    line_no = F.col("_before") + F.col("_id") - F.col("_first") + 1
    return lines.join(offsets, split_key).select("file_name", line_no.alias("line_no"), "line")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no): a line delivered twice counts once."""
    return lines.dropDuplicates(LINE_KEY)


def without_carriage_returns(lines: DataFrame) -> DataFrame:
    """The lines without the carriage return that some files end every line with."""
    return lines.withColumn("line", F.regexp_replace("line", r"\r\z", ""))


def _fields(line: F.Column) -> F.Column:
    return F.split(line, ",", -1)


def is_blank(line: F.Column) -> F.Column:
    return F.regexp_like(line, F.lit(r"\A\s*\z"))


def is_header(line: F.Column) -> F.Column:
    """Field 1 is exactly 'user_id' or field 2 is exactly 'business_id'."""
    f = _fields(line)
    first = F.coalesce(F.get(f, 0) == F.lit(HEADER_USER), F.lit(False))
    second = F.coalesce(F.get(f, 1) == F.lit(HEADER_BUSINESS), F.lit(False))
    return first | second


def drop_header_rows(lines: DataFrame) -> DataFrame:
    """Every distinct line that is not a header, unchanged; blank lines stay."""
    return distinct_lines(lines).where(~is_header(F.col("line"))).select(*LINE_KEY, "line")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Distinct, non-blank, non-header lines with parsed fields and a reason.

    reason is NULL for a good line; otherwise the first failing rule.
    """
    f = _fields(F.col("line"))
    star_text = F.regexp_replace(F.get(f, 2), r"\A[ \t\r]+|[ \t\r]+\z", "")
    is_number = F.coalesce(F.regexp_like(star_text, F.lit(DECIMAL_PATTERN)), F.lit(False))
    value = F.when(is_number, star_text.try_cast("double"))
    reason = (
        F.when(F.size(f) < 3, F.lit("too_few_fields"))
        .when((F.get(f, 0) == "") | (F.get(f, 1) == ""), F.lit("empty_id"))
        .when(~is_number, F.lit("bad_stars"))
        .when((value < STAR_MIN) | (value > STAR_MAX), F.lit("stars_out_of_range"))
    )
    kept = distinct_lines(lines).where(~is_blank(F.col("line")) & ~is_header(F.col("line")))
    return kept.select(
        *LINE_KEY,
        "line",
        F.get(f, 0).alias("user_id"),
        F.get(f, 1).alias("business_id"),
        value.alias("stars"),
        reason.alias("reason"),
    )


def parse_review_lines(lines: DataFrame) -> DataFrame:
    """Good lines as typed ratings (file_name, line_no, user_id, business_id, stars)."""
    c = classify_lines(lines)
    return c.where(F.col("reason").isNull()).select(*LINE_KEY, "user_id", "business_id", "stars")


def quarantine_review_lines(lines: DataFrame) -> DataFrame:
    """Bad lines as received, each with the first reason it fails."""
    c = classify_lines(lines)
    return c.where(F.col("reason").isNotNull()).select(*LINE_KEY, "line", "reason")


def read_ratings(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Ratings (user_id, business_id, stars) from comma-separated files at ``path``.

    Header and blank lines are skipped wherever they occur and fields after the
    third are ignored. With ``strict`` a bad line fails the read, naming the file
    and line; otherwise bad lines are left out (see quarantine_review_lines).
    """
    c = classify_lines(read_rating_files(spark, path))
    if strict:
        fail = F.raise_error(
            F.concat(F.lit("bad rating line "), F.col("file_name"), F.lit(":"), F.col("line_no").cast("string"),
                     F.lit(" ("), F.col("reason"), F.lit(")"))
        )
        # A filter, as a query that only counts would leave out a failing column.
        c = c.where(F.when(F.col("reason").isNull(), F.lit(True)).otherwise(fail.cast("boolean")))
        return c.select("user_id", "business_id", "stars")
    return c.where(F.col("reason").isNull()).select("user_id", "business_id", "stars")


def read_interactions(spark: SparkSession, path: str) -> DataFrame:
    """Who rated what from rating files (see line_pairs)."""
    return line_pairs(read_rating_files(spark, path))


def line_pairs(lines: DataFrame) -> DataFrame:
    """Distinct (user_id, business_id): the first two fields of every line that has both.

    Headers and blank lines are skipped; the stars may be missing or wrong.
    """
    lines = without_carriage_returns(lines)
    f = _fields(F.col("line"))
    pairs = lines.where(~is_blank(F.col("line")) & ~is_header(F.col("line"))).select(
        F.get(f, 0).alias("user_id"), F.get(f, 1).alias("business_id")
    )
    return pairs.where((F.col("user_id") != "") & (F.col("business_id") != "")).distinct()


def newest_ratings(rows: DataFrame) -> DataFrame:
    """The rating per (user_id, business_id) from the latest file, then the latest line."""
    newest = F.max(F.struct("file_name", "line_no", "stars")).alias("_w")
    found = rows.groupBy("user_id", "business_id").agg(newest)
    return found.select("user_id", "business_id", "_w.stars", "_w.file_name", "_w.line_no")


def merge_incoming_ratings(base: DataFrame, parsed: DataFrame) -> DataFrame:
    """The newest rating per (user_id, business_id): later file, then later line.

    Both sides have user_id, business_id, stars, file_name and line_no, the last
    two being null for ratings that came from no file, which are the oldest. As
    each row keeps its place, files may be merged again and in any order.
    """
    columns = ["user_id", "business_id", "stars", "file_name", "line_no"]
    return newest_ratings(base.select(*columns).unionByName(parsed.select(*columns)))

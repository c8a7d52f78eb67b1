"""Column expressions shared by the operators.

Everything here builds JVM-side expressions, so the plans that use them stay
inside whole-stage code generation; nothing evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The star scale of the review platform.
STAR_MIN = 1.0
STAR_MAX = 5.0

# Prediction used when nothing is known about a target.
DEFAULT_RATING = 3.0

# Tolerance of the neighbourhood predictors' range and zero tests; it keeps a
# raw score of 5.000000000000001 (pure rounding) from being treated as out of
# range.
RANGE_TOLERANCE = 1e-9

# A plain decimal number: optional sign, digits, optional point and digits. \z is the
# very end of the text; $ would also match before a last line separator such as U+0085.
DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def valid_stars(stars: Column | str = "stars") -> Column:
    """True when a rating is present and on the 1 to 5 scale."""
    c = F.col(stars) if isinstance(stars, str) else stars
    return c.isNotNull() & ~F.isnan(c) & (c >= F.lit(STAR_MIN)) & (c <= F.lit(STAR_MAX))


def utc_day(timestamp: str) -> Column:
    """Calendar day in UTC, whatever time zone the session has."""
    days = F.floor(F.unix_micros(F.col(timestamp)) / F.lit(86_400_000_000)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def clamp(value: Column, lo: float = STAR_MIN, hi: float = STAR_MAX) -> Column:
    """Clamp a score to [lo, hi]."""
    return F.least(F.lit(hi), F.greatest(F.lit(lo), value))


def pearson_from_sums(
    n: Column, sx: Column, sy: Column, sxx: Column, syy: Column, sxy: Column
) -> Column:
    """Pearson correlation from one-pass sums; 0 when either side is constant.

    Equal to centring x and y on their means over the co-rated rows and taking
    sum(dx*dy) / sqrt(sum(dx^2) * sum(dy^2)). Spark's corr() cannot be used:
    it fails or returns NULL on a constant vector, where the weight must be 0.
    A variance that is tiny relative to n * sum(x^2) is rounding noise and is
    treated as zero. The result is bounded to [-1, 1].
    """
    n = n.cast("double")
    vx = n * sxx - sx * sx
    vy = n * syy - sy * sy
    cov = n * sxy - sx * sy
    tiny_x = vx <= F.lit(1e-12) * n * sxx
    tiny_y = vy <= F.lit(1e-12) * n * syy
    raw = cov / F.sqrt(vx * vy)
    return F.when(tiny_x | tiny_y, F.lit(0.0)).otherwise(
        F.least(F.lit(1.0), F.greatest(F.lit(-1.0), raw))
    )


def pair_sums(x: str = "x", y: str = "y") -> list[Column]:
    """The count and five sums that pearson_from_sums needs, as aggregates."""
    return [
        F.count(F.lit(1)).alias("support"),
        F.sum(x).alias("_sx"),
        F.sum(y).alias("_sy"),
        F.sum(F.col(x) * F.col(x)).alias("_sxx"),
        F.sum(F.col(y) * F.col(y)).alias("_syy"),
        F.sum(F.col(x) * F.col(y)).alias("_sxy"),
    ]


def weight_from_pair_sums() -> Column:
    """Pearson weight over the columns produced by pair_sums()."""
    return pearson_from_sums(
        F.col("support"), F.col("_sx"), F.col("_sy"), F.col("_sxx"), F.col("_syy"), F.col("_sxy")
    )


def shortest_double_text(value: Column) -> Column:
    """The shortest decimal text that reads back as the same double.

    Tries 15, 16 and 17 significant digits and keeps the first that round-trips;
    a value with a shorter exact form comes out short (0.5, 1.0), because a
    15-digit rounding of it only adds trailing zeros, which are stripped. Values
    between 1e-3 and 1e7 come out as plain decimals. NULL stays NULL.
    """

    def at(p: int) -> Column:
        txt = F.format_string(f"%.{p}g", value)
        # Plain notation only: drop trailing zeros after the point, keep one digit.
        plain = F.regexp_replace(txt, r"(\.[0-9]*?)0+$", "$1")
        return F.regexp_replace(plain, r"\.$", ".0")

    def round_trips(txt: Column) -> Column:
        return txt.cast("double") == value

    t15, t16, t17 = at(15), at(16), at(17)
    plain_range = (F.abs(value) >= F.lit(1e-3)) & (F.abs(value) < F.lit(1e7))
    chosen = (
        F.when(round_trips(t15), t15).when(round_trips(t16), t16).otherwise(t17)
    )
    return F.when(value.isNull(), F.lit(None).cast("string")).when(
        plain_range | (value == F.lit(0.0)), F.when(value == F.lit(0.0), F.lit("0.0")).otherwise(chosen)
    ).otherwise(value.cast("string"))

"""Readers of the platform's tables, with explicit schemas.

Every reader takes the folder that holds the tables; a table named NAME is the
Parquet data at ``<folder>/NAME.parquet``. Explicit schemas avoid schema
inference and keep column pruning and filter pushdown at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REVIEWS_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("stars", T.DoubleType()),
        T.StructField("rated_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("text", T.StringType()),
    ]
)

HOLDOUT_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("stars", T.DoubleType()),
    ]
)

REVIEW_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

BUSINESSES_SCHEMA = T.StructType(
    [
        T.StructField("business_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("categories", T.ArrayType(T.StringType())),
        T.StructField("is_open", T.BooleanType()),
        T.StructField(
            "attributes",
            T.StructType(
                [
                    T.StructField("price_range", T.IntegerType()),
                    T.StructField("takes_reservations", T.BooleanType()),
                    T.StructField("wifi", T.StringType()),
                ]
            ),
        ),
        T.StructField("listed_at", T.TimestampType()),
    ]
)

MINHASH_FAMILY_SCHEMA = T.StructType(
    [
        T.StructField("k", T.IntegerType()),
        T.StructField("a", T.LongType()),
        T.StructField("b", T.LongType()),
    ]
)

SCHEMAS = {
    "reviews": REVIEWS_SCHEMA,
    "holdout": HOLDOUT_SCHEMA,
    "review_lines": REVIEW_LINES_SCHEMA,
    "train_lines": REVIEW_LINES_SCHEMA,
    "target_lines": REVIEW_LINES_SCHEMA,
    "businesses": BUSINESSES_SCHEMA,
    "minhash_family": MINHASH_FAMILY_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of the platform with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))

"""Dense integer numbering of string IDs, for factor models and hash families.

A global row_number() over an unpartitioned window runs in one task, and a
driver-side label index holds every ID in the driver. Instead the IDs are range
partitioned and sorted within partitions; each row's position inside its
partition plus the sizes of the partitions before it gives its global rank.
The partition sizes form a table with one row per partition, the only data
that is broadcast. The numbered table is checkpointed into the shared
checkpoint folder, so every later use sees the same numbers even after an
executor is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.operators.ratings import BUSINESS, USER
from starling.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def dense_rank_by(
    df: DataFrame, order_cols: Sequence[str], idx_col: str = "idx", num_partitions: int | None = None
) -> DataFrame:
    """Number the distinct rows of ``df[order_cols]`` 1..n in ascending order.

    Strings order by code point (Spark compares their UTF-8 bytes). The result
    is checkpointed; its numbers are stable for the life of the DataFrame.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    cols = list(order_cols)
    distinct = df.select(*cols).distinct()
    # Without an explicit count, adaptive execution may merge adjacent ranges of
    # a small input; merged ranges stay contiguous, so the order is kept.
    spread = (
        distinct.repartitionByRange(num_partitions, *cols)
        if num_partitions
        else distinct.repartitionByRange(*cols)
    )
    ranked = (
        spread
        .sortWithinPartitions(*cols)
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright("_pos", _LOCAL_BITS)
    local = F.col("_pos").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    sizes = ranked.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, safe for an unpartitioned window and a broadcast.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return ranked.join(F.broadcast(offsets), part == F.col("_part")).select(
        *cols, (F.col("_offset") + local + F.lit(1)).alias(idx_col)
    )


def id_dictionary(ids: DataFrame, id_col: str, idx_col: str = "idx") -> DataFrame:
    """Dense 1-based INT numbers for distinct IDs, in code-point order."""
    ranked = dense_rank_by(ids.select(id_col), [id_col], idx_col)
    return ranked.select(id_col, F.col(idx_col).cast("int").alias(idx_col))


def id_universe(train: DataFrame, target_pairs: DataFrame, col: str) -> DataFrame:
    """The IDs of one side of train and targets, without repeats."""
    return train.select(col).unionByName(target_pairs.select(col)).distinct()


def user_dictionary(train: DataFrame, target_pairs: DataFrame) -> DataFrame:
    return id_dictionary(id_universe(train, target_pairs, USER), USER)


def business_dictionary(train: DataFrame, target_pairs: DataFrame) -> DataFrame:
    return id_dictionary(id_universe(train, target_pairs, BUSINESS), BUSINESS)


def encode_ids(df: DataFrame, user_dict: DataFrame, business_dict: DataFrame) -> DataFrame:
    """Replace user_id and business_id by user_idx and business_idx."""
    u = user_dict.select(F.col(USER), F.col("idx").alias("user_idx"))
    b = business_dict.select(F.col(BUSINESS), F.col("idx").alias("business_idx"))
    rest = [c for c in df.columns if c not in (USER, BUSINESS)]
    known = df.join(u, USER)
    return known.join(b, BUSINESS).select("user_idx", "business_idx", *rest)


def decode_ids(df: DataFrame, user_dict: DataFrame, business_dict: DataFrame) -> DataFrame:
    """Map user_idx and business_idx back to their string IDs."""
    u = user_dict.select(F.col(USER), F.col("idx").alias("user_idx"))
    b = business_dict.select(F.col(BUSINESS), F.col("idx").alias("business_idx"))
    rest = [c for c in df.columns if c not in ("user_idx", "business_idx")]
    known = df.join(u, "user_idx")
    return known.join(b, "business_idx").select(USER, BUSINESS, *rest)

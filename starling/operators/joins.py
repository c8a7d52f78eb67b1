"""Equi-joins that stay balanced when one key holds a large share of the rows.

Self-joins on a user (to pair up the businesses a user rated) produce the
square of that user's row count in the task that owns the key. So the rows of a
hot key are dealt into blocks on both sides, and every block of one side meets
every block of the other in a task of its own. A task then holds about
``hot_rows`` rows of a hot key from each side, however large the key is and
whichever side it is large on. Other keys are one block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.session import materialize

DEFAULT_HOT_ROWS = 10_000
# Hot keys are sent to every executor up to this many, and joined in blocks beyond.
MAX_BROADCAST_KEYS = 100_000


def hot_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], hot_rows: int) -> DataFrame:
    """Keys on both sides with more than ``hot_rows`` rows on one, and the blocks of each side."""
    here, there = F.lit(1).cast("long"), F.lit(0).cast("long")
    rows = left.select(*keys, here.alias("_left"), there.alias("_right")).unionAll(
        right.select(*keys, there.alias("_left"), here.alias("_right"))
    )
    sizes = rows.groupBy(*keys).agg(F.sum("_left").alias("_left"), F.sum("_right").alias("_right"))
    hot = sizes.where((F.greatest("_left", "_right") > hot_rows) & (F.least("_left", "_right") > 0))
    return hot.select(*keys, *[F.ceil(F.col(c) / hot_rows).cast("int").alias(c) for c in ("_left", "_right")])


def split_join(
    left: DataFrame,
    right: DataFrame,
    key: str | Sequence[str],
    condition: Column | None = None,
    hot_rows: int | None = None,
) -> DataFrame:
    """Inner join on ``key`` (plus an optional residual ``condition``).

    Columns other than the key must not clash between the two sides. Hot keys
    are split as described in the module notes; without any, this is a plain join. Rows are dealt into blocks by a
    hash of all their columns, so a repeated task deals them alike.
    """
    keys = [key] if isinstance(key, str) else list(key)
    hot = materialize(hot_keys(left, right, keys, hot_rows or DEFAULT_HOT_ROWS))
    n_hot = hot.count()
    if n_hot == 0:
        joined = left.join(right, keys)
        return joined if condition is None else joined.where(condition)
    few = n_hot <= MAX_BROADCAST_KEYS

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in its block, once for each block of the other side."""
        found = rows.join(F.broadcast(hot), keys, "left") if few else lookup_join(rows, hot, keys, rows.columns, "left")
        block = F.pmod(F.xxhash64(*rows.columns), F.coalesce(own, F.lit(1))).cast("int")
        copies = F.sequence(F.lit(0), F.coalesce(other, F.lit(1)) - 1)
        return found.select(*rows.columns, block.alias(f"{own}_block"), F.explode(copies).alias(f"{other}_block"))

    blocks = ["_left_block", "_right_block"]
    joined = dealt(left, "_left", "_right").join(dealt(right, "_right", "_left"), keys + blocks, "inner").drop(*blocks)
    return joined if condition is None else joined.where(condition)


def lookup_join(
    rows: DataFrame, values: DataFrame, key: str | Sequence[str], spread_by: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Attach to every row the one row that ``values`` holds for its ``key``.

    A key may hold any share of ``rows``: its rows are dealt over as many blocks
    as the session has shuffle partitions, by a hash of ``spread_by``. Each value
    first meets one row per (key, block), then the rows of a block meet their own
    copy, so no task receives more of a key than one block. The plan is the same
    for every size and distribution. ``values`` must be unique in ``key``.
    """
    keys = [key] if isinstance(key, str) else list(key)
    spread = [spread_by] if isinstance(spread_by, str) else spread_by
    blocks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.withColumn("_block", F.pmod(F.xxhash64(*spread), F.lit(blocks)).cast("int"))
    copies = dealt.select(*keys, "_block").distinct().join(values, keys, "inner")
    return dealt.join(copies, [*keys, "_block"], how).drop("_block")

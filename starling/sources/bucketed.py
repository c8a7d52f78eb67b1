"""Tables stored in buckets of one key, so that work by this key needs no shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_bucketed(rows: DataFrame, table: str, path: str, key: str, buckets: int) -> DataFrame:
    """Write ``rows`` as the catalog table ``table`` at ``path``, in ``buckets`` files by hash of ``key``.

    Joins and aggregates by ``key`` read it without a shuffle. All rows of a key
    share one file and later one task, so use it only where their number is
    bounded: a user has at most one current rating per business. An existing
    table of this name is an error.
    """
    (
        rows.repartition(buckets, key)
        .write.option("path", path)
        .bucketBy(buckets, key)
        .sortBy(key)
        .saveAsTable(table, format="parquet", mode="errorifexists")
    )
    return rows.sparkSession.table(table)

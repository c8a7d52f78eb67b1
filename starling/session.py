"""Session settings and the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed join partitions; UTC
# keeps day boundaries of rating times stable across clusters.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


# Settings that must be given when the session is built: checkpoint files of
# DataFrames that are no longer referenced are removed by Spark's cleaner, so
# the shared checkpoint folder does not grow with every job.
RECOMMENDED_STATIC_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def recommended_builder(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Add every recommended setting, static and runtime, to a session builder."""
    for key, value in {**RECOMMENDED_STATIC_CONF, **RECOMMENDED_CONF}.items():
        builder = builder.config(key, value)
    return builder


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    """Set the runtime settings of RECOMMENDED_CONF on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    It comes from the running SparkContext, or from the session setting
    spark.checkpoint.dir. There is deliberately no fallback to a machine-local
    folder: on a cluster such a folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir to a folder shared by the cluster"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` once as Parquet into the shared checkpoint folder and read it from there.

    Used for relations that a job reads many times (the de-duplicated ratings,
    the interactions): later uses scan only the columns they need of the compact
    copy, Spark plans joins by its true size, and it survives executor loss.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

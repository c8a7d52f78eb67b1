"""Tables updated by replacing whole versions.

Each write puts its rows into a data folder of its own and then publishes them
under the next version number. A version is a small file that names the data
folder; it appears at once and only if no other writer took the number first. A
writer that comes second builds its rows again on top of the other's version, so
no update is lost. Readers take the highest version; a write that dies early
changes nothing, and no file is rewritten under a reader.
"""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F


def _current(spark: SparkSession, table_dir: str) -> Row | None:
    """Number and data folder of the current version."""
    number = F.regexp_extract(F.col("_metadata.file_name"), r"\d+", 0).cast("long")
    try:
        versions = spark.read.text(f"{table_dir}/versions")
        return versions.select(number.alias("version"), "value").orderBy(F.desc("version")).first()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _publish(spark: SparkSession, table_dir: str, version: int, data: str) -> bool:
    """Name ``data`` as the rows of a version; false if the version is taken.

    The file system moves a finished file to a name only if that name is free,
    which shared file systems such as HDFS do in one step.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    hadoop = jvm.org.apache.hadoop.fs
    folder = hadoop.Path(f"{table_dir}/versions")
    draft, final = hadoop.Path(folder, f"_{data}"), hadoop.Path(folder, f"{version:012d}.txt")
    files = folder.getFileSystem(conf)
    out = files.create(draft, False)
    out.write(bytearray(data.encode()))
    out.close()
    context = hadoop.FileContext.getFileContext(files.getUri(), conf)
    keep = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    try:
        context.rename(files.makeQualified(draft), files.makeQualified(final), keep)
    except Py4JJavaError as e:
        if "FileAlreadyExistsException" not in e.java_exception.getClass().getName():
            raise
        files.delete(draft, False)
        return False
    return True


def latest_version(spark: SparkSession, table_dir: str) -> int:
    """Highest version of the table, 0 when it has none yet."""
    found = _current(spark, table_dir)
    return found["version"] if found else 0


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The rows of the current version, or None for a table with no version."""
    found = _current(spark, table_dir)
    return spark.read.parquet(f"{table_dir}/data/{found['value']}") if found else None


def update_table(spark: SparkSession, table_dir: str, build: Callable[[DataFrame | None], DataFrame]) -> int:
    """Publish ``build(current rows)`` as the next version; return its number.

    If another writer publishes in the meantime, the rows are built again from
    that writer's version.
    """
    while True:
        found = _current(spark, table_dir)
        rows = spark.read.parquet(f"{table_dir}/data/{found['value']}") if found else None
        version, data = (found["version"] if found else 0) + 1, uuid4().hex
        build(rows).write.parquet(f"{table_dir}/data/{data}")
        if _publish(spark, table_dir, version, data):
            return version


def append_version(df: DataFrame, table_dir: str) -> int:
    """Write ``df`` as the next version of the table, whatever it held; return its number."""
    return update_table(df.sparkSession, table_dir, lambda _: df)

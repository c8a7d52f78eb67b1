"""From raw documents to packed training sequences.

Each stage is a function (spark, docs, folder) -> DataFrame. Its result is
written as Parquet and read again as the documents of the next stage. All stages
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starling.llm.common import documents, saved, tokenizer_path
from starling.llm.exact_dedup import drop_copies
from starling.llm.packing import pack_documents
from starling.llm.personal_data import redact_documents
from starling.llm.quality_rules import keep_good
from starling.llm.simhash_dedup import drop_near_copies


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return keep_good(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-identical texts."""
    return drop_near_copies(docs)


def personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind."""
    return redact_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality", quality),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("personal_data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), f"corpus-{name}")
    return docs

"""The operators applied to the ``documents`` of a folder of tables.

Each query takes (spark, folder) and runs its operator over the whole table with
production settings. Digests of long results are derived here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.common import documents, tokenizer_path
from starling.llm.exact_dedup import exact_groups
from starling.llm.language_id import identify, train_dictionaries
from starling.llm.license_scan import scan_licenses
from starling.llm.packing import pack_documents
from starling.llm.personal_data import KINDS, find_personal_data
from starling.llm.quality_rules import BASE, judge
from starling.llm.repeated_text import remove_repeats
from starling.llm.segment_sampling import sample_segmentations
from starling.llm.simhash_dedup import near_groups
from starling.llm.source_mixing import mix_sources
from starling.llm.toxicity import learn_lexicon, score_toxicity


def _fold(doc_id: str, folds: int) -> Column:
    """Fold of a document: the CRC-32 of its number written as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Which licence notices each document carries, and where."""
    return scan_licenses(documents(spark, folder))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind the verdict."""
    return judge(documents(spark, folder)).select("doc.doc_id", *BASE, "base_failed", "kept")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; one fifth of the labels is held out of the fit."""
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(_fold("doc_id", 5) != 0)
    return score_toxicity(docs, learn_lexicon(docs, labels)).select(
        "doc_id",
        F.coalesce(_fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-identical documents by SimHash."""
    return near_groups(documents(spark, folder)).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts, and the one that stays."""
    return exact_groups(documents(spark, folder)).drop("row")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; one quarter of the documents is held out of the fit."""
    docs = documents(spark, folder)
    held_out = F.coalesce(_fold("doc_id", 4) == 2, F.lit(False))
    known = docs.where(~held_out).select("text", "lang")
    return identify(docs, train_dictionaries(known)).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data; counts and digest cover those written plainly."""
    def count(kind: str) -> Column:
        return F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long")

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return find_personal_data(documents(spark, folder)).select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listed("plain"), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )


def repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document once passages of earlier documents are cut."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return remove_repeats(documents(spark, folder)).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), "kept_sha256"
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenized document lies in the training sequences."""
    return pack_documents(documents(spark, folder), tokenizer_path("byte_bpe_50k.tiktoken")).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct sampled segmentations of each document, with digests of their ids and decoded texts."""
    model = tokenizer_path("piece_bpe_32k.model")
    return sample_segmentations(documents(spark, folder), model, decoded=True).select(
        "doc_id",
        "sample",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
        F.crc32("text").alias("text_crc32"),
        "log_prob",
        "log_inclusion",
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document enter a mix of the sources by weight."""
    return mix_sources(documents(spark, folder)).select(
        "doc.doc_id",
        "size",
        F.col("source_size").cast("long").alias("source_size"),
        "target",
        (F.col("copies") * F.col("size")).cast("long").alias("taken"),
    )

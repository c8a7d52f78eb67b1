"""Language identification by compression.

A text is compressed once per language, with a raw-content zstandard dictionary
of that language's own text. The language whose dictionary saves most names it.
Only letters are compared. Long texts are cut into blocks, so the dictionary
counts for all of the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Training text for one language: a bounded sample of its documents, in the
# order of a hash, a stretch of each, and the bytes of them that the dictionary holds.
SAMPLE_DOCS = 400
DOC_CHARS = 2_000
DICTIONARY_BYTES = 60_000
SHARES = 64
BLOCK_BYTES = 4_096
LEVEL = 5
WORD = re.compile(r"[^\W\d_]+")
# Least share of the compressed size that the winner must save against the second.
MIN_MARGIN = 0.02


def letters(text: str) -> str:
    """The text's words in lower case; capitals, digits and signs say little about a language."""
    return " ".join(WORD.findall(text.lower()))


def train_dictionaries(
    labelled: DataFrame, sample_docs: int = SAMPLE_DOCS, dictionary_bytes: int = DICTIONARY_BYTES
) -> dict[str, bytes]:
    """One raw-content dictionary per language of (``text``, ``lang``) rows.

    Rows without text or language are passed over. ``sample_docs`` bounds what is
    read of each language into the dictionary; the order is that of a text hash.
    """
    texts = labelled.where(F.col("lang").isNotNull() & (F.trim("text") != ""))
    key = F.xxhash64("text")
    # A stretch from anywhere in the text, as its beginning may be a title or a menu.
    start = F.pmod(key, F.greatest(F.length("text") - DOC_CHARS + 1, F.lit(1))).cast("int") + 1
    stretches = texts.select("lang", key.alias("key"), F.substring("text", start, F.lit(DOC_CHARS)).alias("text"))

    def least(rows: DataFrame, *group: str) -> DataFrame:
        by_key = Window.partitionBy("lang", *group).orderBy("key", "text")
        return rows.withColumn("place", F.row_number().over(by_key)).where(F.col("place") <= sample_docs)

    # First within the shares of a language, so none is ordered in one task.
    shares = least(stretches.withColumn("share", F.pmod(F.hash("key"), F.lit(SHARES))), "share").drop("share")
    rows = least(shares).groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "text"))).alias("sample")).collect()
    return {r["lang"]: "\n".join(letters(s["text"]) for s in r["sample"]).encode()[:dictionary_bytes] for r in rows}


def _classify(dictionaries: dict[str, bytes], min_margin: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs = sorted(dictionaries)
        compressors = []
        for lang in langs:
            raw = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            raw.precompute_compress(level=LEVEL)
            compressors.append(
                zstandard.ZstdCompressor(dict_data=raw, write_checksum=False, write_content_size=False, write_dict_id=False)
            )

        def judge(text: str | None) -> tuple[str, float, bool]:
            if not langs or not text or not any(map(str.isalpha, text)):
                return "und", 0.0, False
            data = letters(text).encode()
            blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
            sizes = np.array([sum(len(c.compress(b)) for b in blocks) for c in compressors], float)
            best = int(sizes.argmin())
            second = np.delete(sizes, best).min() if len(langs) > 1 else 2 * sizes[best]
            margin = 1 - sizes[best] / second
            # A margin at the least accepted one scores one half.
            return langs[best], float(margin / (margin + min_margin)), bool(margin >= min_margin)

        for batch in batches:
            found = [judge(t.as_py()) for t in batch.column("text")]
            columns = list(zip(*found)) or [()] * 3
            types = (pa.string(), pa.float64(), pa.bool_())
            yield pa.record_batch(
                [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types))],
                ["doc_id", "lang_pred", "score", "accepted"],
            )

    return run


def identify(docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN) -> DataFrame:
    """The language of every document's whole text.

    Needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    input row: doc_id, lang_pred (a key of ``dictionaries``, or ``und`` for a
    null text and one without a letter), score (0 to 1) and accepted, which is
    false where the margin between the two smallest sizes is below
    ``min_margin``. Equal sizes go to the language first in the alphabet.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _classify(dictionaries, min_margin), "doc_id long, lang_pred string, score double, accepted boolean"
    )

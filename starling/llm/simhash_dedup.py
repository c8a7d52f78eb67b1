"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

A fingerprint's four 16-bit words are counted for set bits. The counts name the
tile: two fingerprints whose counts differ by more than the radius in sum differ
in more bits than the radius, so those tile pairs are skipped without a look.
The remaining pairs of tiles are compared in full with exclusive-or and bit
counts in numpy. Each comparison reports a spanning forest of the links it sees,
not every pair, so a large group of near copies stays linear in its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.llm.common import saved
from starling.operators.joins import lookup_join
from starling.operators.similarity import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
TILE_ROWS = 4096
WORDS = 4  # parts of a fingerprint whose bits are counted


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the word shingles; a text without words has fingerprint 0.

    A-Z is lower-cased, words end at space, tab and line breaks, and a bit is set
    when it is set in over half of the shingles' XXH64 values.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if n > 1 else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 16):
        part = hashes[i : i + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def _fingerprints(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter(
                (fingerprint(t.as_py(), shingle_words) for t in batch.column("text")), np.uint64, batch.num_rows
            )
            columns = [batch.column("doc_id"), batch.column("text_hash"), pa.array(found.view(np.int64))]
            yield pa.record_batch(columns, ["doc_id", "text_hash", "fp"])

    return run


def _links(radius: int):
    """For pairs of tiles, links that connect what is within ``radius`` bits across the two."""

    def forest(a: np.ndarray, b: np.ndarray) -> Iterator[tuple[int, int]]:
        nodes = np.union1d(a, b)
        at_a, at_b = np.searchsorted(nodes, a), np.searchsorted(nodes, b)
        group = np.arange(len(nodes))
        for start in range(0, len(a), 256):
            near = np.bitwise_count(a[start : start + 256, None] ^ b[None, :]) <= radius
            for i in np.flatnonzero(near.any(axis=1)):
                met = np.unique(np.append(group[at_b[near[i]]], group[at_a[start + i]]))
                if len(met) > 1:
                    group[np.isin(group, met)] = met[0]
                    yield from ((nodes[met[0]], nodes[m]) for m in met[1:])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for a, b in zip(batch.column("left"), batch.column("right")):
                found += forest(np.asarray(a.values).view(np.uint64), np.asarray(b.values).view(np.uint64))
            pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["fp_1", "fp_2"])

    return run


def _tile(fp: Column) -> Column:
    """Number of the tile: the bit counts of the 16-bit words, as digits to base 32."""
    counts = [F.bit_count(F.shiftrightunsigned(fp, 16 * i).bitwiseAND(0xFFFF)) for i in range(WORDS)]
    return sum((c.cast("int") * 32**i for i, c in enumerate(counts)), F.lit(0))


def _steps(radius: int) -> list[int]:
    """From a tile to those it must be compared with, each pair of tiles from one side only."""
    offsets = [o for o in product(range(-radius, radius + 1), repeat=WORDS) if sum(map(abs, o)) <= radius]
    return sorted(x for x in (sum(d * 32**i for i, d in enumerate(o)) for o in offsets) if x >= 0)


def near_links(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (fp_1, fp_2) that connect all distinct fingerprints within ``max_distance`` bits."""
    tiles = fingerprints.withColumn("tile", _tile(F.col("fp")))
    # 17 ** 4 tiles exist, so this table has at most 83,521 rows at any size.
    blocks = tiles.groupBy("tile").agg(F.ceil(F.count(F.lit(1)) / TILE_ROWS).alias("blocks"))
    packed = saved(
        tiles.join(F.broadcast(blocks), "tile")
        .withColumn("block", F.pmod(F.xxhash64("fp"), "blocks"))
        .groupBy("tile", "block")
        .agg(F.collect_list("fp").alias("fps")),
        "simhash-tiles",
    )
    steps = F.explode(F.array(*[F.lit(s) for s in _steps(max_distance)]))
    left = packed.select(F.col("tile").alias("own"), F.col("block").alias("own_block"), F.col("fps").alias("left"), steps.alias("step"))
    pairs = (
        left.withColumn("tile", F.col("own") + F.col("step"))
        .join(packed.withColumnRenamed("fps", "right"), "tile")
        .where((F.col("step") > 0) | (F.col("own_block") <= F.col("block")))
        .select("left", "right")
    )
    return pairs.mapInArrow(_links(max_distance), "fp_1 long, fp_2 long").distinct()


def near_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Documents linked, directly or through others, by fingerprints ``max_distance`` or fewer bits apart.

    Needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    input row: doc_id, fp (the fingerprint as a signed long), component_id, the
    smallest doc_id of the group, and text_hash, which tells rows of one doc_id apart. Texts without words, null ones included,
    have fingerprint 0 and are linked like any other. Repeated rows give repeated
    results; a null doc_id is grouped but never names a group that has another.
    """
    rows = saved(
        docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
            _fingerprints(shingle_words), "doc_id long, text_hash long, fp long"
        ),
        "simhash-fingerprints",
    )
    distinct = saved(rows.groupBy("fp").agg(F.min("doc_id").alias("first")), "simhash-distinct")
    links = saved(near_links(distinct.select("fp"), max_distance), "simhash-links")
    labels = connected_components(links, "fp_1", "fp_2").withColumnRenamed("v", "fp")
    joined = lookup_join(distinct, labels, "fp", "fp", "left").withColumn("label", F.coalesce("label", "fp"))
    least = joined.groupBy("label").agg(F.min("first").alias("component_id"))
    named = lookup_join(joined.select("fp", "label"), least, "label", "fp").select("fp", "component_id")
    return lookup_join(rows, named, "fp", "doc_id").select("doc_id", "fp", "component_id", "text_hash")


def drop_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The documents with one text of each group, that of the smallest doc_id.

    Rows that share a doc_id are judged by their own texts. Rows without a doc_id
    stay, and rows equal in doc_id and text stay or go together.
    """
    groups = near_groups(docs, shingle_words, max_distance)
    first = groups.where(F.col("doc_id") == F.col("component_id")).groupBy("component_id").agg(F.min("text_hash").alias("first"))
    stays = F.col("component_id").isNotNull() | docs["doc_id"].isNull()
    same = (docs["doc_id"] == F.col("component_id")) & (F.xxhash64(docs["text"]) == F.col("first"))
    return docs.join(first, same, "left").where(stays).select(*[docs[c] for c in docs.columns])

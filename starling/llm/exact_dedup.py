"""Exact deduplication through an extendible-hash index on shared files.

Every text is normalised (A-Z in lower case) and hashed. Within an Arrow batch,
equal texts are folded into one leader, so a text that fills a third of the
corpus sends one row per batch. Leaders are written to the shared folder with
their bytes. A directory over the leading hash bits is doubled until no bucket
exceeds its capacity or the bits run out. An owner task then reads whole buckets
in hash order, chains the texts that share a hash and compares their bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.common import saved

# The directory has 2 ** DIRECTORY_BITS entries at most, whatever the corpus.
DIRECTORY_BITS = 16
BUCKET_BYTES = 32_000_000

FOLDED = "row long, doc_id long, text_sha256 string, leader long, copies long, best long, best_row long, hash long, body binary"
OWNED = "leader long, keep_id long, keep_row long, group_size long"


def _rank(doc_id: int | None, row: int) -> tuple:
    """Order in which copies are preferred: a known doc_id, the larger one, the later row."""
    return doc_id is not None, doc_id or 0, row


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, ids = batch.column("row").to_pylist(), batch.column("doc_id").to_pylist()
        groups: dict[bytes, list[int]] = {}
        for i, text in enumerate(batch.column("text")):
            groups.setdefault((text.as_py() or "").encode().lower(), []).append(i)
        out = []
        for body, members in groups.items():
            sha, lead = hashlib.sha256(body).hexdigest(), rows[members[0]]
            best = max(members, key=lambda i: _rank(ids[i], rows[i]))
            key = xxhash.xxh64_intdigest(body) - (1 << 63)
            out.append((lead, ids[members[0]], sha, lead, len(members), ids[best], rows[best], key, body))
            out += [(rows[i], ids[i], sha, lead, None, None, None, None, None) for i in members[1:]]
        types = [pa.int64(), pa.int64(), pa.string(), *[pa.int64()] * 5, pa.binary()]
        names = [x.split()[0] for x in FOLDED.split(", ")]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), types)] if out else [pa.array([], t) for t in types], names)


def directory(weights: dict[int, int], capacity: int, bits: int = DIRECTORY_BITS) -> np.ndarray:
    """Bucket of every hash prefix of ``bits`` bits.

    The directory starts with one bucket and is doubled while a bucket weighs
    more than ``capacity``; a doubling splits the overfull buckets at their next
    bit and leaves the others shared by several entries.
    """
    full = np.zeros(1 << bits, np.int64)
    full[list(weights)] = list(weights.values())
    buckets = np.zeros(1, np.int64)
    for depth in range(bits):
        load = np.bincount(buckets, full.reshape(1 << depth, -1).sum(axis=1))
        over = load[buckets] > capacity
        if not over.any():
            break
        halves = np.repeat(buckets * 2, 2)
        halves[1::2] += over
        buckets = np.unique(halves, return_inverse=True)[1]
    return np.repeat(buckets, len(full) // len(buckets))


def _own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leaders in order of hash: chain those of one hash, and compare bytes along the chain."""
    chain: dict[bytes, list[tuple]] = {}
    current, out = None, []

    def close() -> None:
        for members in chain.values():
            keep_id, keep_row = max(((b, r) for _, b, r, _ in members), key=lambda x: _rank(*x))
            size = sum(n for *_, n in members)
            out.extend((leader, keep_id, keep_row, size) for leader, *_ in members)
        chain.clear()

    def flush() -> pa.RecordBatch:
        cols = list(zip(*out)) or [()] * 4
        out.clear()
        return pa.record_batch([pa.array(c, pa.int64()) for c in cols], ["leader", "keep_id", "keep_row", "group_size"])

    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("hash", "leader", "best", "best_row", "copies")]
        bodies = batch.column("body")
        for i, (key, *member) in enumerate(zip(*columns)):
            if key != current:
                close()
                current = key
            chain.setdefault(bodies[i].as_py(), []).append(tuple(member))
        yield flush()
    close()
    yield flush()


def exact_groups(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Group documents whose texts are equal but for the case of A-Z.

    Needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    input row: doc_id, keep_id (largest doc_id of the group), group_size, kept
    (true for exactly one row of each group), text_sha256 and row, a number of
    the input row. A null text is empty, so all empty texts are copies. Of
    repeated doc_ids one row is kept; a null doc_id gives way to any other. An
    empty table gives an empty result.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    index = saved(rows.mapInArrow(_fold, FOLDED), "exact-index")
    leaders = index.where(F.col("body").isNotNull()).drop("row", "doc_id", "text_sha256")
    prefix = F.shiftrightunsigned("hash", 64 - DIRECTORY_BITS).cast("int")
    weights = leaders.groupBy(prefix.alias("prefix")).agg(F.sum(F.length("body") + 64).alias("bytes"))
    buckets = directory({r["prefix"]: r["bytes"] for r in weights.collect()}, bucket_bytes)
    table = docs.sparkSession.createDataFrame(
        pa.table({"prefix": np.arange(len(buckets), dtype=np.int32), "bucket": buckets})
    )
    owned = (
        leaders.withColumn("prefix", prefix)
        .join(F.broadcast(table), "prefix")
        .repartition("bucket")
        .sortWithinPartitions("hash")
        .drop("prefix", "bucket")
        .mapInArrow(_own, OWNED)
    )
    return index.select("row", "doc_id", "text_sha256", "leader").join(owned, "leader").select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256", "row"
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents with one row of each group of equal texts, the one with the largest doc_id.

    Repeated doc_ids, missing ones and wholly repeated rows are no exception: exactly
    one row of each text stays.
    """
    own = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    kept = saved(
        exact_groups(docs).where(own).groupBy("text_sha256").agg(F.first("keep_id").alias("keep_id"), F.count(F.lit(1)).alias("rows")),
        "exact-kept",
    )
    sha = F.sha2(F.translate(F.coalesce("text", F.lit("")), ascii_uppercase, ascii_lowercase), 256)
    same = docs["doc_id"].eqNullSafe(F.col("keep_id")) & (sha == F.col("text_sha256"))
    single = docs.join(kept.where("rows = 1"), same, "left_semi")
    repeated = kept.where("rows > 1")
    if repeated.isEmpty():
        return single
    rows = docs.join(repeated, same, "left_semi").withColumn("_sha", sha)
    return single.unionByName(rows.dropDuplicates(["_sha"]).drop("_sha"))

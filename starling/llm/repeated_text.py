"""Removal of passages that an earlier document already holds, byte by byte.

Windows of ``min_bytes`` are grouped by hashes, in steps that compare more and
more of them; no suffixes are sorted. What stands in one group after the last
step is a repeated window. Windows that are alone in their group leave early.

First step: of the 25-byte strings in each window, the one with the least hash
is its anchor, a minimizer. Equal windows have equal anchors, and neighbouring
windows mostly share one, so a thirteenth of the positions stands for all of them. Second
step: the stretch of text over which an anchor leads. Equal stretches repeat as
a whole. Where equal anchors lead over different stretches, at the edges of
repeated passages, longer strings and last the windows themselves decide.

Before a shuffle, positions of one slice of text are grouped on the spot and one
speaks for its group, so a passage found in a third of the corpus costs one
record per slice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.llm.common import saved, slices

MIN_BYTES = 50
SLICE_BYTES = 2_000_000
LAST = (1 << 63) - 1
POSITION = np.uint64((1 << 32) - 1)

DECISIONS = "row long, place long, start long, count int, covered boolean"


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    out = (a * np.uint64(0x9E3779B97F4A7C15)) ^ b
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out


def _hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from each position on, by doubling and one overlap."""
    table = np.random.default_rng(50).integers(0, 1 << 64, 256, np.uint64)
    out, width = table[data], 1
    while 2 * width <= size:
        out, width = _mix(out[:-width], out[width:]), 2 * width
    return _mix(out[: len(out) - (size - width)], out[size - width :]) if size > width else out


def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    width = 1
    while 2 * width <= size:
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    return np.minimum(values[: len(values) - (size - width)], values[size - width :]) if size > width else values


class _Slice:
    """The texts of a record batch in one byte array, with each text's first and last byte."""

    def __init__(self, texts: list[str | None]) -> None:
        parts = [(t or "").encode() for t in texts]
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        self.data = np.frombuffer(b"".join(parts), np.uint8)
        self.ends = np.cumsum(lengths)
        self.starts = self.ends - lengths


def _stretches(text: _Slice, size: int) -> tuple[np.ndarray, ...]:
    """Anchors of a slice: hash, hash of the stretch, text, first window and number of windows."""
    gram = size // 2
    empty = (np.zeros(0, np.uint64), np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)
    if len(text.data) < size:
        return empty
    grams = _hashes(text.data, gram)
    order = (grams & ~POSITION) | np.arange(len(grams), dtype=np.uint64)
    anchors = (_sliding_min(order, size - gram + 1) & POSITION).astype(np.int64)
    edge = np.zeros(len(anchors) + 1, np.int32)
    long = text.ends - text.starts >= size
    np.add.at(edge, text.starts[long], 1)
    np.add.at(edge, text.ends[long] - size + 1, -1)
    windows = np.flatnonzero(np.cumsum(edge[:-1]))
    if not len(windows):
        return empty
    anchors = anchors[windows]
    heads = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
    counts = np.diff(np.append(heads, len(anchors)))
    first, anchor = windows[heads], anchors[heads]
    # An anchor leads over half a window at most, so its first and last window cover the stretch.
    whole = _hashes(text.data, size)
    stretch = _mix(_mix(whole[first], whole[first + counts - 1]), ((anchor - first) * 4096 + counts).astype(np.uint64))
    return grams[anchor], stretch, np.searchsorted(text.ends, first, "right"), first, counts


def _runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the group of each row, rows being sorted by ``columns``; first row of each group."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.cumsum(new) - 1, np.flatnonzero(new)


# What a speaker says, and the bytes sent of it. The bucket and 72 bits of hashes tell stretches apart.
FIELDS = [
    ("key", np.uint64, 4),
    ("stretch", np.uint64, 5),
    ("place", np.int64, 8),
    ("row", np.int64, 8),
    ("start", np.int64, 8),
    ("count", np.int16, 2),
    ("mixed", np.bool_, 1),
]


def _pack(columns: list[np.ndarray]) -> bytes:
    """Columns one after another, numbers of texts and positions as differences, compressed."""
    raw = [np.diff(c, prepend=c.dtype.type(0)) if name in ("place", "row", "start") else c for (name, *_), c in zip(FIELDS, columns)]
    # Planes of bytes: the high bytes of small differences are runs of zeros.
    planes = [c.view(np.uint8).reshape(len(c), -1).T[:sent].tobytes() for (*_, sent), c in zip(FIELDS, raw)]
    return len(columns[0]).to_bytes(4, "little") + zstandard.ZstdCompressor(level=1).compress(b"".join(planes))


def _unpack(blob: bytes) -> list[np.ndarray]:
    n, data, at, out = int.from_bytes(blob[:4], "little"), zstandard.ZstdDecompressor().decompress(blob[4:]), 0, []
    for name, kind, sent in FIELDS:
        full = np.zeros((n, np.dtype(kind).itemsize), np.uint8)
        full[:, :sent] = np.frombuffer(data, np.uint8, n * sent, at).reshape(sent, n).T
        c = full.view(kind).ravel()
        out.append(np.cumsum(c, dtype=np.int64) if name in ("place", "row", "start") else c)
        at += n * sent
    return out


def _decided(row, place, start, count, covered) -> dict[str, pa.Array]:
    return {
        "row": pa.array(row, pa.int64()),
        "place": pa.array(place, pa.int64()),
        "start": pa.array(start, pa.int64()),
        "count": pa.array(count, pa.int32()),
        "covered": pa.array(covered, pa.bool_()),
    }


def _first_steps(size: int, buckets: int):
    """Anchors grouped within each slice: decisions made on the spot, and packed speakers by bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SLICE_BYTES):
            text = _Slice(batch.column("text").to_pylist())
            rows, places = (np.asarray(batch.column(c)) for c in ("row", "place"))
            key, stretch, doc, first, count = _stretches(text, size)
            start, place, row = first - text.starts[doc], places[doc], rows[doc]
            order = np.lexsort((place, stretch, key))
            key, stretch, place, row, start, count = (c[order] for c in (key, stretch, place, row, start, count))
            by_key, key_heads = _runs(key) if len(key) else (key, key)
            by_stretch, heads = _runs(key, stretch) if len(key) else (key, key)
            covered = place > place[heads][by_stretch] if len(key) else np.zeros(0, bool)
            # Groups of an anchor with several stretches: their earliest rows go to the last step.
            mixed = (np.bincount(by_key[heads]) > 1)[by_key] if len(key) else covered
            here = covered | mixed
            notice = np.zeros(len(key), bool)
            notice[key_heads] = True
            speaks = np.where(mixed, notice, ~covered)
            local = _decided(row[here], place[here], start[here], count[here], covered[here])
            anywhere = pa.array((_mix(row.view(np.uint64), start.astype(np.uint64))[here] % np.uint64(buckets)).astype(np.int32))
            yield pa.record_batch({"bucket": anywhere, "blob": pa.nulls(len(anywhere), pa.binary()), **local})
            picked = np.flatnonzero(speaks)
            bucket = (key[picked] >> np.uint64(32)) % np.uint64(buckets)
            picked = picked[np.lexsort((start[picked], row[picked], place[picked], bucket))]
            bucket = (key[picked] >> np.uint64(32)) % np.uint64(buckets)
            values, at = np.unique(bucket, return_index=True)
            blobs = [
                _pack([c[part] for c in (key, stretch, place, row, start, count.astype(np.int16), mixed)])
                for part in np.split(picked, at[1:])
                if len(part)
            ]
            none = _decided(*[[None] * len(blobs)] * 5)
            yield pa.record_batch({"bucket": pa.array(values.astype(np.int32)), "blob": pa.array(blobs, pa.binary()), **none})

    return run


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Speakers of a bucket, all slices together: which stretches an earlier text has, and which need the last step."""

    def decide(blobs: list[bytes]) -> pa.RecordBatch:
        key, stretch, place, row, start, count, mixed = (np.concatenate(c) for c in zip(*map(_unpack, blobs)))
        order = np.lexsort((place, stretch, key))
        key, stretch, place, row, start, count, mixed = (c[order] for c in (key, stretch, place, row, start, count, mixed))
        by_key, _ = _runs(key)
        by_stretch, heads = _runs(key, stretch)
        covered = place > place[heads][by_stretch]
        many = (np.bincount(by_key[heads]) > 1) | (np.bincount(by_key, mixed) > 0)
        # Rows that were mixed in their slice are on their way to the last step already.
        told = ~mixed & (covered | many[by_key])
        return pa.record_batch(_decided(row[told], place[told], start[told], count[told], covered[told]))

    current, blobs = None, []
    for batch in batches:
        done = pc.is_null(batch.column("blob"))
        yield batch.filter(done).drop_columns(["bucket", "blob"])
        batch = batch.filter(pc.invert(done))
        for bucket, blob in zip(batch.column("bucket").to_pylist(), batch.column("blob").to_pylist()):
            if bucket != current and blobs:
                yield decide(blobs)
                blobs = []
            current = bucket
            blobs.append(blob)
    if blobs:
        yield decide(blobs)


def _next_step(size: int, gram: int):
    """Windows at the edges of repeats, by the least hash of the ``gram``-byte strings in each.

    Rows are runs of windows that share such a string. ``told`` marks what the
    slice alone decides: with whole windows, that an earlier text has one; with
    shorter strings, that another text has the string, so its windows stay.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SLICE_BYTES):
            batch = batch.filter(pc.is_valid(batch.column("edges")))
            if not batch.num_rows:
                continue
            text = _Slice(batch.column("text").to_pylist())
            edges = batch.column("edges")
            doc = np.repeat(np.arange(batch.num_rows), np.diff(np.asarray(edges.offsets)))
            flat = edges.flatten()
            start, count = np.asarray(flat.field("start")), np.asarray(flat.field("count")).astype(np.int64)
            within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            doc, start = np.repeat(doc, count), np.repeat(start, count) + within
            order = np.lexsort((start, doc))
            doc, start = doc[order], start[order]
            key, anchor = _hashes(text.data, gram), text.starts[doc] + start
            if gram < size:
                ranked = (key & ~POSITION) | np.arange(len(key), dtype=np.uint64)
                anchor = (_sliding_min(ranked, size - gram + 1)[anchor] & POSITION).astype(np.int64)
            _, heads = _runs(anchor, start - np.arange(len(start)))
            count = np.diff(np.append(heads, len(start)))
            key, doc, start = key[anchor[heads]], doc[heads], start[heads]
            place, row = np.asarray(batch.column("place"))[doc], np.asarray(batch.column("row"))[doc]
            order = np.lexsort((start, row, place, key))
            key, place, row, start, count = (c[order] for c in (key, place, row, start, count))
            group, heads = _runs(key)
            later = place > place[heads][group]
            told = later if gram == size else (np.bincount(group, later) > 0)[group]
            # What is decided needs no meeting but for one speaker; a key of its own keeps the rest out.
            alone = told.copy()
            alone[heads] = False
            key = np.where(alone, _mix(row.view(np.uint64), start.astype(np.uint64)), key)
            yield pa.record_batch(
                [pa.array(c) for c in (key.view(np.int64), place, row, start, count.astype(np.int32), told)],
                ["key", "place", "row", "start", "count", "told"],
            )

    return run


def _remove(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, spans in zip(*(batch.column(c) for c in ("doc_id", "text", "spans"))):
                data = (text.as_py() or "").encode()
                merged: list[list[int]] = []
                if spans.is_valid:
                    start = np.asarray(spans.values.field("start"))
                    end = start + np.asarray(spans.values.field("count")) + size - 1
                    order = np.argsort(start)
                    for a, b in zip(start[order].tolist(), end[order].tolist()):
                        if merged and a <= merged[-1][1]:
                            merged[-1][1] = max(merged[-1][1], b)
                        else:
                            merged.append([a, b])
                cuts = [0, *(x for span in merged for x in span), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(cuts[::2], cuts[1::2]))
                out.append((doc_id.as_py(), len(data), merged, kept, hashlib.sha256(kept).hexdigest()))
            types = (pa.int64(), pa.int64(), pa.list_(pa.list_(pa.int64())), pa.binary(), pa.string())
            yield pa.record_batch(
                [pa.array(c, t) for c, t in zip(list(zip(*out)) or [()] * 5, types)],
                ["doc_id", "n_bytes", "removed", "kept", "kept_sha256"],
            )

    return run


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Cut from each document every byte of a ``min_bytes`` string that also starts in an earlier one.

    Earlier means a smaller doc_id; a null doc_id comes last. Texts are compared
    as UTF-8 bytes and judged as they came in; a match never crosses documents.
    Needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    input row: doc_id, n_bytes, removed (merged spans, end exclusive), kept (the
    remaining bytes) and kept_sha256. A null text is empty. Rows with equal
    doc_ids don't cut each other.
    """
    if not 2 <= min_bytes <= 4096:
        raise ValueError("min_bytes must lie between 2 and 4096")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.xxhash64("doc_id", "text").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    place = F.coalesce("doc_id", F.lit(LAST)).alias("place")
    grouped = texts.select("row", place, "text").mapInArrow(
        _first_steps(min_bytes, parts), f"bucket int, blob binary, {DECISIONS}"
    )
    met = grouped.repartition(parts, "bucket").sortWithinPartitions("bucket").mapInArrow(_meet, DECISIONS)
    decided = saved(met, "repeats-decided")
    span, same_key = F.struct("start", "count"), Window.partitionBy("key")

    def grouped_by_next(left: DataFrame, gram: int) -> DataFrame:
        """Windows still in the sort, with the places of the first text and of any other in their group."""
        edges = left.groupBy("row").agg(F.collect_set(span).alias("edges"))
        found = texts.join(edges, "row", "left").select("row", place, "text", "edges").mapInArrow(
            _next_step(min_bytes, gram), "key long, place long, row long, start long, count int, told boolean"
        )
        return found.select(
            "*", F.min("place").over(same_key).alias("first"), (F.max("place").over(same_key)).alias("last"),
            F.max("told").over(same_key).alias("shared"),
        )

    longer = grouped_by_next(decided.where(~F.col("covered")), (3 * min_bytes + 3) // 4)
    whole = grouped_by_next(longer.where(F.col("shared") | (F.col("first") < F.col("last"))), min_bytes)
    repeated = whole.where(F.col("told") | (F.col("first") < F.col("place"))).select("row", "start", "count")
    spans = (
        decided.where("covered").select("row", "start", "count").unionByName(repeated)
        .groupBy("row").agg(F.collect_list(span).alias("spans"))
    )
    return texts.join(spans, "row", "left").select("doc_id", "text", "spans").mapInArrow(
        _remove(min_bytes), "doc_id long, n_bytes long, removed array<array<long>>, kept binary, kept_sha256 string"
    )

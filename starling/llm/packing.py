"""Token sequences packed by online best-fit with a bounded number of open bins.

Each task tokenizes its documents and places the pieces as they come: into the
open sequence with the least free space that still fits. A bitset keyed by free
space finds it in a few steps. When too many sequences are open, the fullest
closes. What is still open when a task ends is packed once more, together with
the remains of other tasks, so many small partitions cost no fill.
"""

from __future__ import annotations

from base64 import b64decode
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.common import saved, slices

SEQUENCE_TOKENS = 1024
END_ID = 2
# Tokens that the vocabulary has beside its ranks.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
OPEN_BINS = 256
# Tokens of unfinished sequences that one task packs again.
REPACK_TOKENS = 8_000_000
CACHED_WORDS = 300_000
# How the vocabulary's texts were split into words before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long, open boolean"
NAMES = [x.split()[0] for x in PIECES.split(", ")]
TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.bool_()]


class Encoder:
    """Token ids of texts as little-endian 32-bit numbers, by a byte-level BPE given as ranks.

    The tokenizer never joins text across a single space between two words, so
    words are encoded once and remembered. Texts with white space in a row are
    encoded whole. The text of a special token gives its single id.
    """

    def __init__(self, ranks: bytes) -> None:
        entries = (line.split() for line in ranks.splitlines() if line)
        self.encoding = tiktoken.Encoding(
            "ranks",
            pat_str=PATTERN,
            mergeable_ranks={b64decode(t): int(i) for t, i in entries},
            special_tokens=SPECIAL_TOKENS,
        )
        self.known: dict[str, bytes] = {}  # ids of a word after a space

    def _ids(self, text: str) -> bytes:
        return np.array(self.encoding.encode(text, allowed_special="all"), "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        heads, words = [], []
        for text in texts:
            # White space in a row or at an end leaves fewer words than these signs separate.
            single = len(text.split()) == 1 + text.count(" ") + text.count("\n")
            head, *rest = text.split(" ") if single else [text]
            heads.append(self._ids(head))
            words.append(rest)
        used = set().union(*words)
        if len(self.known) > CACHED_WORDS:
            self.known = {w: self.known[w] for w in used if w in self.known}
        for word in used.difference(self.known):
            self.known[word] = self._ids(" " + word)
        return [h + b"".join(map(self.known.__getitem__, ws)) for h, ws in zip(heads, words)]


@lru_cache(maxsize=1)
def _encoder(ranks: bytes) -> Encoder:
    """One encoder for all tasks of a Python worker, so that it keeps the words it knows."""
    return Encoder(ranks)


class Packer:
    """Open sequences by free space, with a bitset of the free spaces that occur."""

    def __init__(self, capacity: int, open_bins: int, first_id: int) -> None:
        self.capacity, self.limit, self.next_id = capacity, open_bins, first_id
        self.by_free: dict[int, list[tuple[int, list[tuple]]]] = defaultdict(list)
        self.free_bits = self.count = 0

    def _take(self, free: int) -> tuple[int, list[tuple]]:
        found = self.by_free[free].pop()
        self.count -= 1
        if not self.by_free[free]:
            self.free_bits &= ~(1 << free)
        return found

    def add(self, length: int, piece: tuple) -> Iterator[tuple]:
        """Place a piece; yields the pieces of sequences that close, each with sequence and offset."""
        fitting = self.free_bits >> length << length
        if fitting:
            free = (fitting & -fitting).bit_length() - 1
            number, pieces = self._take(free)
        else:
            if self.count >= self.limit:
                yield from self._take((self.free_bits & -self.free_bits).bit_length() - 1)[1]
            free, number, pieces = self.capacity, self.next_id, []
            self.next_id += 1
        pieces.append((*piece, number, self.capacity - free))
        free -= length
        if free:
            self.by_free[free].append((number, pieces))
            self.free_bits |= 1 << free
            self.count += 1
        else:
            yield from pieces

    def rest(self) -> Iterator[tuple]:
        while self.count:
            yield from self._take((self.free_bits & -self.free_bits).bit_length() - 1)[1]


def _batch(placed: list[tuple], still_open: bool) -> pa.RecordBatch:
    columns = list(zip(*(p + (still_open,) for p in placed))) or [()] * len(NAMES)
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, TYPES)], NAMES)


def cut(ids: bytes, capacity: int) -> Iterator[tuple[int, int, bytes]]:
    """Number, start and ids of each piece: whole sequences, but for the first of a long document."""
    total = len(ids) // 4
    ends = range((total - 1) % capacity + 1, total + 1, capacity)
    for k, end in enumerate(ends):
        start = 0 if k == 0 else end - capacity
        yield k, start, ids[4 * start : 4 * end]


def _tokenize_and_pack(ranks: bytes, capacity: int, end_id: int, open_bins: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, last = _encoder(ranks), np.array([end_id], "<u4").tobytes()
        packer = Packer(capacity, open_bins, TaskContext.get().partitionId() << 40)
        for batch in slices(batches):
            placed = []
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(texts)):
                for k, start, part in cut(ids + last, capacity):
                    placed += packer.add(len(part) // 4, (doc_id, k, start, len(part) // 4, part))
            yield _batch(placed, False)
        yield _batch(list(packer.rest()), True)

    return run


def _pack_again(capacity: int, open_bins: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Negative numbers keep these sequences apart from the first pass.
        packer = Packer(capacity, open_bins, -((TaskContext.get().partitionId() + 1) << 40))
        for batch in batches:
            placed = []
            for piece in zip(*(batch.column(c).to_pylist() for c in NAMES[:5])):
                placed += packer.add(piece[3], piece)
            yield _batch(placed, False)
        yield _batch(list(packer.rest()), False)

    return run


def pack_documents(
    docs: DataFrame,
    ranks_file: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    open_bins: int = OPEN_BINS,
) -> DataFrame:
    """Tokenize all documents and pack them into sequences of at most ``sequence_tokens``.

    Needs ``doc_id`` and ``text``; other columns are ignored. A document is its
    token ids and ``end_id``; a null text is empty and has ``end_id`` alone. Only
    a document longer than a sequence is cut. Returns one row per piece: doc_id,
    piece (from 0), start (ids of the document before it), length, ids (unsigned
    32-bit little-endian), sequence_id and offset in the sequence. Repeated rows
    are packed each. ``ranks_file`` holds a byte-level BPE vocabulary, a base64 token
    and its rank per line; it is read here and travels with the tasks.
    """
    ranks = Path(ranks_file).read_bytes()
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    packed = saved(rows.mapInArrow(_tokenize_and_pack(ranks, sequence_tokens, end_id, open_bins), PIECES), "packing")
    remains = packed.where("open")
    tokens = remains.agg(F.sum("length")).first()[0] or 0
    again = (
        remains.repartition(1 + tokens // REPACK_TOKENS, F.xxhash64("doc_id", "piece"))
        .sortWithinPartitions(F.desc("length"))
        .mapInArrow(_pack_again(sequence_tokens, open_bins), PIECES)
    )
    return packed.where(~F.col("open")).unionByName(again).drop("open")

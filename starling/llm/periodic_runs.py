"""Periodic runs: stretches of words that repeat a short pattern over and over.

Inside a run of period q every group of g consecutive words comes back q words
later. For periods from g/2 to g, the groups that are the least, by hash, of some
window of groups also come back at that distance: equal ones next to each other
seed a run, which is then extended word by word. One scale after the other, g
doubles, so few positions are ever compared. Periods too short for groups are
found by comparing the whole text with itself at each lag.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.common import slices

MIN_PERIODS = 4
MIN_WORDS = 6
# Longest period that is found by direct comparison at every lag.
SCANNED_PERIOD = 8
RUNS = "array<struct<start:long,length:long,period:long>>"
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in one array, and the number of words of each text.

    Words end at space, tab and line breaks. These are single bytes in UTF-8 and
    part of no other character, so words are cut from the bytes of all texts at once.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = raw[ends[0] : ends[-1]]
    ends = ends - ends[0]
    inside = (raw != 32) & ((raw < 9) | (raw > 13))
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    borders = ends[1:-1][ends[1:-1] < len(raw)]
    first[borders] = inside[borders]
    starts = np.flatnonzero(first)
    letters = np.concatenate([[0], np.cumsum(inside)])
    offsets = np.append(letters[starts], letters[-1]).astype(np.int64)
    words = pa.Array.from_buffers(
        pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(raw[inside])]
    )
    return words, np.diff(np.searchsorted(starts, ends))


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring hashes."""
    x = (a ^ (b * np.uint64(0x9E3779B97F4A7C15) + np.uint64(0x7F4A7C15))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(31))


def _least_of_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Positions that hold the least hash of some window of ``width`` positions."""
    bits = np.uint64(len(hashes).bit_length())
    # Hash above position: of equal hashes the leftmost wins, in every repeat alike.
    least = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
    reach = 1
    while reach < width and len(least) > 1:
        step = min(reach, width - reach, len(least) - 1)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    found = least & ((np.uint64(1) << bits) - np.uint64(1))
    return found[np.append(True, found[1:] != found[:-1])].astype(np.int64)


def _agreement(a: np.ndarray, b: np.ndarray) -> int:
    """Number of leading positions in which two arrays agree."""
    done, step = 0, 64
    while done < len(a):
        other = a[done : done + step] != b[done : done + step]
        if other.any():
            return done + int(other.argmax())
        done, step = done + step, step * 4
    return len(a)


def _scanned(ids: np.ndarray, period: int) -> Iterator[tuple[int, int, int]]:
    """Runs of one period, from a comparison of the words with those ``period`` further on."""
    breaks = np.flatnonzero(ids[:-period] != ids[period:])
    edges = np.concatenate([[-1], breaks, [max(len(ids) - period, 0)]])
    long = np.flatnonzero(np.diff(edges) - 1 + period >= max(MIN_WORDS, MIN_PERIODS * period))
    yield from ((int(edges[i]) + 1, int(edges[i + 1]) + period, period) for i in long)


def _seeded(ids: np.ndarray, hashes: np.ndarray, group: int) -> Iterator[tuple[int, int, int]]:
    """Runs with periods above half of ``group`` and up to it, from equal minimizers."""
    chosen = _least_of_windows(hashes, group // 2 + 1)
    order = np.argsort(hashes[chosen], kind="stable")
    at, key = chosen[order], hashes[chosen][order]
    lag = np.diff(at)
    seeds = np.flatnonzero((key[1:] == key[:-1]) & (lag > group // 2) & (lag <= group))
    seeds = seeds[np.lexsort((at[seeds], lag[seeds]))]
    last, end = 0, 0
    for start, period in zip(at[seeds].tolist(), lag[seeds].tolist()):
        if period == last and start < end:
            continue  # lies in the stretch found before
        left = _agreement(ids[:start][::-1], ids[period : start + period][::-1])
        right = _agreement(ids[start:-period], ids[start + period :])
        last, end = period, start + right
        if left + right >= (MIN_PERIODS - 1) * period:
            yield start - left, start + right + period, period


def find_runs(words: pa.Array, counts: np.ndarray) -> list[tuple[int, int, int, int]]:
    """(text, start, length, period) of every run in texts of ``counts`` words, by text, start and period.

    A run keeps its smallest period q over at least 4 q words and 6 words, and no
    neighbouring word extends it. Words are compared as such; only the hashes of
    word groups could clash, which can hide a run with a chance below 1 in 10 ** 7
    per slice of texts.
    """
    # A word of its own between texts keeps runs inside them.
    codes = words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    text = np.repeat(np.arange(len(counts)), counts)
    ids = np.empty(len(codes) + len(counts), np.int64)
    ids[np.arange(len(codes)) + text] = codes
    ends = np.cumsum(counts + 1) - 1
    ids[ends] = -1 - np.arange(len(counts))
    place = np.arange(len(ids))

    found: dict[tuple[int, int], int] = {}

    def note(runs: Iterator[tuple[int, int, int]]) -> None:
        for start, end, period in runs:
            span = int(place[start]), int(place[start]) + end - start
            found[span] = min(period, found.get(span, period))

    for period in range(1, min(SCANNED_PERIOD, len(ids) - 1) + 1):
        note(_scanned(ids, period))
    hashes, group, sizes = _mixed(ids.astype(np.uint64), ids.astype(np.uint64)), 1, counts + 1
    while True:
        # Only texts with room for the least run of the next scale go on.
        room = sizes > MIN_PERIODS * (max(group, SCANNED_PERIOD) + 1)
        if not room.any():
            break
        stays = np.repeat(room, sizes)
        ids, place, hashes, sizes = ids[stays], place[stays], hashes[stays], sizes[room]
        # Groups at the end of a text run on into the next one and match nothing.
        hashes = _mixed(hashes, np.roll(hashes, -group))
        group *= 2
        if group > SCANNED_PERIOD:
            note(_seeded(ids, hashes, group))
    spans = np.array([(a, b, q) for (a, b), q in found.items()], np.int64).reshape(-1, 3)
    spans = spans[np.lexsort((spans[:, 2], spans[:, 0]))]
    owner = np.searchsorted(ends, spans[:, 0])
    starts = spans[:, 0] - (ends - counts)[owner]
    return list(zip(owner.tolist(), starts.tolist(), (spans[:, 1] - spans[:, 0]).tolist(), spans[:, 2].tolist()))


def collapse(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Number of words, runs and collapsed text of each text of a batch."""
    words, counts = split_words(batch.column("text"))
    runs = find_runs(words, counts)
    before = np.concatenate([[0], np.cumsum(counts)])
    depth = np.zeros(len(words) + 1, np.int64)
    per_text: list[list[dict]] = [[] for _ in counts]
    for text, start, length, period in runs:
        per_text[text].append({"start": start, "length": length, "period": period})
        depth[before[text] + start + period] += 1
        depth[before[text] + start + length] -= 1
    kept = np.cumsum(depth[:-1]) == 0
    offsets = np.concatenate([[0], np.cumsum(kept)])[before]
    lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), words.filter(pa.array(kept)).cast(pa.string()))
    return pa.record_batch(
        [
            batch.column("doc_id"),
            pa.array(counts, pa.int64()),
            pa.array(per_text, pa.list_(RUN)),
            pc.binary_join(lists, " "),
        ],
        ["doc_id", "n_words", "runs", "collapsed"],
    )


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Every periodic run of every whole text, and the text with each run cut to its first period.

    Needs ``doc_id`` and ``text``; other columns are ignored. One row per input
    row: doc_id, n_words, runs (start and length in words, and period, by start)
    and collapsed, the kept words joined by one space. A null text is empty and has
    no run. Repeated rows give repeated results, an empty table an empty one.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    return docs.mapInArrow(
        lambda batches: map(collapse, slices(batches)), f"doc_id long, n_words long, runs {RUNS}, collapsed string"
    )

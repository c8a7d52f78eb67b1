"""Sampled SentencePiece segmentations without replacement, and decoding.

All ways to cut a text into vocabulary pieces form a lattice. Each piece weighs
by its merge rank, much as word frequencies follow their rank, which makes every
segmentation a probability. Gumbel top-k draws k distinct ones: each carries its
log-probability plus Gumbel noise, and the k largest are the sample. They are
found best first, as A* would: the noise of a set of segmentations is known from
the set's total mass, which the lattice's backward sums give exactly, so only the
sets that hold the next largest value are opened.

No piece crosses the start of a word. A word's lattice is therefore built once
and kept, and all words of a slice of text draw their pieces together in numpy.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.common import slices

SAMPLES = 2
SEED = 17
# Below 1 the sample stays near the most likely segmentation, above 1 it spreads.
TEMPERATURE = 0.5
MARK = "▁"
UNIT = re.compile(f"{MARK}+[^{MARK}]*")
SLICE_BYTES = 500_000
CACHED_EDGES = 1_500_000

SAMPLED = "doc_id long, sample int, ids binary, log_prob double, log_inclusion double"


class Lattice:
    """Lattices of the words met so far, in common arrays.

    A node is a place in a word; its edges lie together, longest first, as those are mostly the likeliest. A byte
    fallback for a character without a piece of its own is a piece with several ids.
    """

    def __init__(self, model: bytes, temperature: float) -> None:
        known = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = known.get_piece_size()
        self.temperature = temperature
        self.bytes = {int(known.id_to_piece(i)[3:5], 16): i for i in range(size) if known.is_byte(i)}
        pieces = {
            i: known.id_to_piece(i)
            for i in range(size)
            if not (known.is_byte(i) or known.is_control(i) or known.is_unknown(i) or known.is_unused(i))
        }
        self.longest = max(map(len, pieces.values()))
        self.weight = -np.log(np.arange(size) + 1.0) / temperature
        self.ids, self.ids_at = np.arange(size, dtype=np.uint32), np.arange(size + 1)
        self.fallback: dict[int, int] = {}
        hashes = np.zeros(len(pieces), np.uint64)
        codes = np.frombuffer("".join(pieces.values()).encode("utf-32-le"), "<u4").astype(np.uint64)
        lengths = np.fromiter(map(len, pieces.values()), np.int64, len(pieces))
        starts = np.cumsum(lengths) - lengths
        for k in range(self.longest):
            longer = np.flatnonzero(lengths > k)
            hashes[longer] = self._extend(hashes[longer], codes[starts[longer] + k])
        order = np.argsort(hashes)
        self.hashes, self.numbers = hashes[order], np.fromiter(pieces, np.int64)[order]
        # Most strings are no piece; a small table tells before a search has to.
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[hashes >> np.uint64(44)] = True
        self.clear()

    @staticmethod
    def _extend(hashes: np.ndarray, codes: np.ndarray) -> np.ndarray:
        out = (hashes ^ codes) * np.uint64(0x9E3779B97F4A7C15)
        return out ^ (out >> np.uint64(29))

    def clear(self) -> None:
        self.first: dict[str, int] = {}  # first node of each word
        self.edges_at = np.zeros(1, np.int64)  # first edge of each node, and the end
        self.piece = np.zeros(0, np.int64)
        self.log_share = np.zeros(0)
        self.reach = np.zeros(0)  # share of the node's edges up to this one
        self.target = np.zeros(0, np.int64)  # next node, or -1 at the end of a word

    def _spell(self, code: int) -> int:
        """Piece that spells a character in bytes."""
        if code not in self.fallback:
            ids = [self.bytes[b] for b in chr(code).encode()]
            self.fallback[code] = len(self.weight)
            self.weight = np.append(self.weight, -len(ids) * math.log(len(self.numbers)) / self.temperature)
            self.ids = np.append(self.ids, np.array(ids, np.uint32))
            self.ids_at = np.append(self.ids_at, len(self.ids))
        return self.fallback[code]

    def add(self, words: set[str]) -> None:
        if not words:
            return
        named = sorted(words)
        codes = np.frombuffer("".join(named).encode("utf-32-le"), "<u4").astype(np.uint64)
        lengths = np.fromiter(map(len, named), np.int64, len(named))
        starts = np.cumsum(lengths) - lengths
        base, n = len(self.edges_at) - 1, len(codes)
        self.first.update(zip(named, (starts + base).tolist()))
        left = np.repeat(starts + lengths, lengths) - np.arange(n)  # characters to the end of the word
        found, at, hashes = [], np.arange(n), np.zeros(n, np.uint64)
        for size in range(1, self.longest + 1):
            inside = left[at] >= size
            at = at[inside]
            hashes = self._extend(hashes[inside], codes[at + size - 1])
            some = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
            place = np.minimum(np.searchsorted(self.hashes, hashes[some]), len(self.hashes) - 1)
            hit = self.hashes[place] == hashes[some]
            nodes, pieces = at[some[hit]], self.numbers[place[hit]]
            if size == 1:
                covered = np.zeros(n, bool)
                covered[nodes] = True
                bare = np.flatnonzero(~covered)
                spelled = {c: self._spell(c) for c in np.unique(codes[bare]).tolist()}
                nodes = np.append(nodes, bare)
                pieces = np.append(pieces, np.array([spelled[c] for c in codes[bare].tolist()], np.int64))
            found.append((nodes, pieces, np.full(len(nodes), size)))
        node, piece, size = (np.concatenate(c) for c in zip(*reversed(found)))
        order = np.argsort(node, kind="stable")
        node, piece, size = node[order], piece[order], size[order]
        # Backward sums, from the last character of all words to the first.
        height = left[node]
        if lengths.max() < 1 << 16:
            height = height.astype(np.uint16)  # 16 bits are sorted in linear time
        order = np.argsort(height, kind="stable")
        mass, summands, owners, sizes = np.zeros(n + 1), self.weight[piece[order]], node[order], size[order]
        levels = np.flatnonzero(np.diff(height[order], prepend=0))
        for lo, hi in zip(levels, np.append(levels[1:], len(node))):
            own, step = owners[lo:hi], sizes[lo:hi]
            total = summands[lo:hi] + np.where(step == left[own], 0.0, mass[own + step])
            heads = np.flatnonzero(np.diff(own, prepend=-1))
            top = np.maximum.reduceat(total, heads)
            counts = np.diff(np.append(heads, hi - lo))
            summed = top + np.log(np.add.reduceat(np.exp(total - np.repeat(top, counts)), heads))
            mass[own[heads]] = summed
            summands[lo:hi] = total - np.repeat(summed, counts)
        share = np.empty(len(node))
        share[order] = summands
        heads = np.flatnonzero(np.diff(node, prepend=-1))
        summed = np.cumsum(np.exp(share))
        counts = np.diff(np.append(heads, len(node)))
        reach = summed - np.repeat(np.append(0.0, summed[heads[1:] - 1]), counts)
        reach[np.append(heads[1:], len(node)) - 1] = 2.0  # whatever is drawn, the last edge takes it
        self.edges_at = np.append(self.edges_at, np.append(heads[1:], len(node)) + len(self.piece))
        self.target = np.append(self.target, np.where(size == left[node], -1, node + size + base))
        self.piece, self.log_share = np.append(self.piece, piece), np.append(self.log_share, share)
        self.reach = np.append(self.reach, reach)

    def draw(self, nodes: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """One edge of each node, by its probability."""
        edges = self.edges_at[nodes]
        behind = np.flatnonzero(self.reach[edges] <= chance)
        while len(behind):
            edges[behind] += 1
            behind = behind[self.reach[edges[behind]] <= chance[behind]]
        return edges

    def gather(self, edges: np.ndarray) -> np.ndarray:
        """Token ids along a path."""
        pieces = self.piece[edges]
        sizes = self.ids_at[pieces + 1] - self.ids_at[pieces]
        ends = np.cumsum(sizes)
        return self.ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.ids_at[pieces] - ends + sizes, sizes)]


@lru_cache(maxsize=1)
def _lattice(model: bytes, temperature: float) -> Lattice:
    """One lattice store for all tasks of a Python worker."""
    return Lattice(model, temperature)


def _noise(key: np.ndarray, *counters: np.ndarray | int) -> np.ndarray:
    """Uniform numbers in (0, 1) fixed by a row's key and counters."""
    x = np.asarray(key, np.uint64)
    for c in counters:
        x = x ^ np.asarray(c).astype(np.uint64)
        x *= np.uint64(0x9E3779B97F4A7C15)
        x ^= x >> np.uint64(31)
        x *= np.uint64(0xBF58476D1CE4E5B9)
        x ^= x >> np.uint64(29)
    x >>= np.uint64(23)
    chance = x.astype(float)
    chance += 0.5
    chance /= 1 << 41
    return chance


def _draw(lattice: Lattice, nodes: np.ndarray, keys: np.ndarray, places: np.ndarray, sample: int) -> tuple[np.ndarray, np.ndarray]:
    """A random path through the lattice of each word: all edges in order, and their number per word."""
    active, steps = np.arange(len(nodes)), []
    counts = np.zeros(len(nodes), np.int64)
    while len(active):
        pick = lattice.draw(nodes, _noise(keys[active], sample, places[active], counts[active]))
        steps.append((active, pick))
        counts[active] += 1
        nodes = lattice.target[pick]
        active, nodes = active[nodes >= 0], nodes[nodes >= 0]
    starts = np.cumsum(counts) - counts
    edges = np.empty(counts.sum(), np.int64)
    for k, (at, pick) in enumerate(steps):
        edges[starts[at] + k] = pick
    return edges, counts


def _held_back(log_mass: np.ndarray, bound: float, noise: np.ndarray) -> np.ndarray:
    """Largest noisy value of sets with the given masses, known to lie below ``bound``."""
    return -np.logaddexp(-bound, np.log(-np.log(noise)) - log_mass)


def _without(share: np.ndarray) -> np.ndarray:
    """Log of one minus a probability given by its log."""
    with np.errstate(divide="ignore"):
        return np.where(share > -1e-12, -np.inf, np.log(-np.expm1(np.minimum(share, 0))))


class _Search:
    """Best-first search in one text: sets of unseen segmentations that leave a seen one at some edge."""

    def __init__(self, lattice: Lattice, key: int) -> None:
        self.lattice, self.key = lattice, np.array([key], np.uint64)
        self.kept = 0  # edges at the start of the next path whose alternatives are held by earlier ones
        self.paths: list[np.ndarray] = []
        self.sets: list[np.ndarray] = []  # per path, the largest value of the set behind each edge
        self.used: dict[tuple[int, int], list[int]] = {}
        self.found: list[float] = []
        # Edges before each word of a path, to find where a word ends.
        self.bounds: list[np.ndarray] = []

    def turn(self) -> tuple[np.ndarray, float, np.ndarray, int]:
        """How the next path begins: its edges, their value, the bounds of their words, and the number of words.

        The value is minus infinity if the text has no further segmentation.
        """
        if not self.paths:
            return np.zeros(0, np.int64), float(-np.log(-np.log(_noise(self.key, 1)[0]))), np.zeros(1, np.int64), 0
        value, path, at = self.best()
        if value == -math.inf:
            return np.zeros(0, np.int64), value, np.zeros(1, np.int64), 1 << 62
        word = int(np.searchsorted(self.bounds[path], at, "right"))
        head = np.append(self.paths[path][:at], self.leave(path, at, value)).astype(np.int64)
        self.kept = at + 1
        return head, value, np.append(self.bounds[path][:word], len(head)), word

    def add(self, head: np.ndarray, fresh: np.ndarray, value: float, bounds: np.ndarray, ends: np.ndarray) -> None:
        """A new path, begun by ``turn`` and followed by freshly drawn words that end at ``ends``."""
        path = np.append(head, fresh)
        share = self.lattice.log_share[path]
        total = np.cumsum(share)
        rest = _held_back(total - share + _without(share), value, _noise(self.key, len(self.paths), np.arange(len(path)), 7))
        rest[: self.kept] = -np.inf
        self.found.append(float(total[-1]) if len(path) else 0.0)
        self.paths.append(path)
        self.sets.append(rest)
        self.bounds.append(np.append(bounds, len(head) + ends))

    def best(self) -> tuple[float, int, int]:
        tops = [(float(s[i]), p, int(i)) for p, s in enumerate(self.sets) if len(s) for i in [s.argmax()]]
        return max(tops, default=(-math.inf, 0, 0))

    def leave(self, path: int, at: int, value: float) -> list[int]:
        """Edges up to the end of the word, from the best set: another edge at ``at``, then free choice."""
        lattice, edge = self.lattice, int(self.paths[path][at])
        seen = self.used.setdefault((path, at), [edge])
        node = int(np.searchsorted(lattice.edges_at, edge, "right")) - 1
        first, last = int(lattice.edges_at[node]), int(lattice.edges_at[node + 1])
        free = [e for e in range(first, last) if e not in seen]
        weights = np.exp(lattice.log_share[free])
        r = _noise(self.key, len(self.paths), at, 3)[0] * weights.sum()
        out = [free[min(int(np.searchsorted(np.cumsum(weights), r)), len(free) - 1)]]
        seen.append(out[0])
        left = weights.sum() - math.exp(lattice.log_share[out[0]])
        before = lattice.log_share[self.paths[path][:at]].sum()
        again = _noise(self.key, len(self.paths), at, 5)
        rest = len(free) > 1 and left > 0
        self.sets[path][at] = _held_back(np.array([before + math.log(left)]), value, again)[0] if rest else -math.inf
        while (node := int(lattice.target[out[-1]])) >= 0:
            out.append(int(lattice.draw(np.array([node]), _noise(self.key, len(self.paths), at, len(out) + 9))[0]))
        return out


def _sample(model: bytes, samples: int, seed: int, temperature: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = _lattice(model, temperature)
        for batch in slices(batches, limit=SLICE_BYTES):
            ids = batch.column("doc_id").to_pylist()
            texts = [t or "" for t in batch.column("text").to_pylist()]
            words = [UNIT.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
            if len(lattice.piece) > CACHED_EDGES:
                lattice.clear()
            every = list(chain.from_iterable(words))
            lattice.add(set(every) - lattice.first.keys())
            lengths = np.fromiter(map(len, words), np.int64, len(words))
            nodes = np.fromiter(map(lattice.first.__getitem__, every), np.int64, len(every))
            row_keys = np.fromiter((xxhash.xxh64_intdigest(f"{i}", seed) for i in ids), np.uint64, len(ids))
            keys = np.repeat(row_keys, lengths)
            word_starts = np.cumsum(lengths) - lengths
            places = np.arange(len(nodes)) - np.repeat(word_starts, lengths)
            searches = [_Search(lattice, int(key)) for key in row_keys]
            for sample in range(samples):
                # First where each text leaves its earlier segmentations, then only the words that follow.
                turns = [search.turn() for search in searches]
                open_words = places >= np.repeat(np.array([t[-1] for t in turns], np.int64), lengths)
                edges, counts = _draw(lattice, nodes[open_words], keys[open_words], places[open_words], sample)
                words_at = np.append(0, np.cumsum(open_words))[np.append(word_starts, len(nodes))]
                ends = np.append(0, np.cumsum(counts))
                for search, (head, value, bounds, _), lo, hi in zip(searches, turns, words_at, words_at[1:]):
                    if value > -math.inf:
                        search.add(head, edges[ends[lo] : ends[hi]], value, bounds, ends[lo + 1 : hi + 1] - ends[lo])
            out = []
            for doc_id, search in zip(ids, searches):
                limit = search.best()[0]
                for k, (path, log_prob) in enumerate(zip(search.paths, search.found)):
                    x = log_prob - limit  # the sample is in when its noise exceeds the best value left out
                    inside = 0.0 if x > 30 else x if x < -30 else math.log(-math.expm1(-math.exp(x)))
                    out.append((doc_id, k, lattice.gather(path).astype("<u4").tobytes(), log_prob, inside))
            types = (pa.int64(), pa.int32(), pa.binary(), pa.float64(), pa.float64())
            yield pa.record_batch(
                [pa.array(c, t) for c, t in zip(list(zip(*out)) or [()] * 5, types)],
                ["doc_id", "sample", "ids", "log_prob", "log_inclusion"],
            )

    return run


def _decode(model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        spelled = [
            bytes([int(processor.id_to_piece(i)[3:5], 16)]) if processor.is_byte(i) else processor.id_to_piece(i).replace(MARK, " ").encode()
            for i in range(processor.get_piece_size())
        ]
        letters = np.frombuffer(b"".join(spelled), np.uint8)
        sizes = np.fromiter(map(len, spelled), np.int64, len(spelled))
        starts = np.cumsum(sizes) - sizes
        for batch in batches:
            texts = []
            for value in batch.column("ids"):
                ids = np.frombuffer(value.as_buffer() or b"", "<u4")
                ends = np.cumsum(sizes[ids])
                # Bytes of all pieces, copied by their offsets.
                at = np.arange(ends[-1] if len(ids) else 0) + np.repeat(starts[ids] - ends + sizes[ids], sizes[ids])
                texts.append(letters[at].tobytes().decode()[1:])
            yield batch.append_column("text", pa.array(texts, pa.string()))

    return run


def sample_segmentations(
    docs: DataFrame,
    model_file: str,
    samples: int = SAMPLES,
    seed: int = SEED,
    temperature: float = TEMPERATURE,
    decoded: bool = False,
) -> DataFrame:
    """``samples`` distinct random segmentations of every whole text, by descending noisy probability.

    Needs ``doc_id`` and ``text``; other columns are ignored. Returns per input
    row and sample: doc_id, sample (from 0), ids (unsigned 32-bit little-endian),
    log_prob and log_inclusion, the logarithm of the probability that a sample of
    this size has the segmentation, given the best value left out. The noise is
    fixed by ``seed`` and doc_id, so repeated rows give repeated samples. A text
    with fewer segmentations gives all of them; a null or empty text has one,
    without ids. ``model_file`` is read by the caller and travels with the tasks.
    With ``decoded`` the rows also have ``text``, as ``decode_ids`` gives it, from
    the same Python worker.
    """
    model = Path(model_file).read_bytes()
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    sample = _sample(model, samples, seed, temperature)
    if not decoded:
        return rows.mapInArrow(sample, SAMPLED)
    decode = _decode(model)
    return rows.mapInArrow(lambda batches: decode(sample(batches)), f"{SAMPLED}, text string")


def decode_ids(samples: DataFrame, model_file: str) -> DataFrame:
    """The rows with ``text``, which their ``ids`` spell."""
    fields = ", ".join(f"`{c}` {t}" for c, t in samples.dtypes)
    return samples.mapInArrow(_decode(Path(model_file).read_bytes()), f"{fields}, text string")

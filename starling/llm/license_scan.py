"""Licence notices found by MinHash over overlapping windows of text.

Each notice is cut into word shingles. Windows somewhat longer slide over every
text by a quarter of their own length, so a copy of the notice lies whole in
one of them. MinHash values of a window, one per band, retrieve the notices that
share one; with the least Jaccard similarity that a verified notice can have in
its window, BANDS bands miss it with a probability below one in a million. What
is retrieved counts only if the window holds enough of the notice's shingles.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from starling.llm.common import slices

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
BANDS = 48
SLICE_BYTES = 1_000_000
WORD = re.compile(r"\w+")

# Notices by which texts name their licence, keyed by a short identifier.
NOTICES = {
    "MIT": "under the MIT License",
    "MIT-text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software"
    ),
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "reserved": "All rights reserved.",
    # Of the headers of source files, the part that tells licences and versions apart.
    **{
        f"{key}-header": (
            f"under the terms of the GNU {name} as published by the Free Software Foundation, "
            f"either version {version} of the License"
        )
        for key, name, version in (
            ("GPL-2.0", "General Public License", "2"),
            ("GPL-3.0", "General Public License", "3"),
            ("LGPL-2.1", "Lesser General Public License", "2.1"),
            ("LGPL-3.0", "Lesser General Public License", "3"),
            ("AGPL-3.0", "Affero General Public License", "3"),
        )
    },
    "GPL-2.0-only-header": (
        "under the terms of the GNU General Public License version 2 as published by the Free Software Foundation"
    ),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "EPL-1.0": "are made available under the terms of the Eclipse Public License v1.0",
    "EPL-2.0": "made available under the terms of the Eclipse Public License 2.0",
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software"
    ),
    # Names of licences with their versions, as sentences of any wording give them.
    "Apache-2.0-name": "Apache License 2.0",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
    "GPL-2.0-name": "GNU General Public License v2",
    "GPL-3.0-name": "GNU General Public License v3",
    "LGPL-2.1-name": "GNU Lesser General Public License v2",
    "LGPL-3.0-name": "GNU Lesser General Public License v3",
    "AGPL-3.0-name": "GNU Affero General Public License v3",
    "MPL-2.0-name": "Mozilla Public License 2.0",
    **{
        f"CC-{terms}-{version}": f"CC {terms} {version}"
        for terms in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
        for version in ("2.0", "3.0", "4.0")
        if (terms, version) not in (("BY", "4.0"), ("BY-SA", "4.0"))
    },
    "CC-BY-4.0-name": "CC BY 4.0",
    "CC-BY-SA-4.0-name": "CC BY-SA 4.0",
    # Tags of source files.
    **{
        f"{key}-tag": f"SPDX-License-Identifier: {key}"
        for key in (
            "MIT", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0",
            "AGPL-3.0", "MPL-2.0", "ISC", "EPL-2.0", "CC0-1.0", "Unlicense",
        )
    },
    # Full texts, by how they begin.
    "GPL-2.0-text": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "GPL-3.0-text": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June",
    "LGPL-2.1-text": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "LGPL-3.0-text": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June",
    "AGPL-3.0-text": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "Apache-2.0-text": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "MPL-2.0-text": "Mozilla Public License Version 2.0 1. Definitions",
    "EPL-1.0-text": 'THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE ("AGREEMENT")',
    "EPL-2.0-text": "Eclipse Public License - v 2.0 THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE",
    "CC0-1.0-text": "Creative Commons Legal Code CC0 1.0 Universal",
}


class _Numbers(dict):
    """64-bit hash of each word, remembered for a bounded number of words."""

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def _shingles(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of n words."""
    out = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for k in range(n):
        out = (out ^ words[k : k + len(out)]) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(k + 1)
        out ^= out >> np.uint64(29)
    return out


def _spread(shingles: np.ndarray, seed: np.uint64) -> np.ndarray:
    """The shingles under the hash function of one band."""
    mixed = (shingles ^ seed) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def _window_size(shingles: int) -> int:
    """Shingles in a window: a power of two, so that three quarters of it hold the notice."""
    return 1 if shingles == 1 else max(4, 1 << (4 * shingles // 3 - 1).bit_length())


def _retrieve(shingles: np.ndarray, notices: dict[str, np.ndarray], seeds: np.ndarray) -> dict[str, np.ndarray]:
    """For each notice, the first shingles of the windows with which it shares the MinHash of a band."""
    by_size: dict[int, list[str]] = {}
    for name, notice in notices.items():
        by_size.setdefault(_window_size(len(notice)), []).append(name)
    # One shingle has no need of a hash function: the window is the notice or not.
    found = {name: np.flatnonzero(shingles == notices[name][0]) for name in by_size.pop(1, [])}
    if not by_size:
        return found
    widest = max(by_size) // 4
    padded = np.append(shingles, np.arange(-len(shingles) % widest, dtype=np.uint64))
    hits = {name: np.zeros(len(padded) * 4 // size, bool) for size, names in by_size.items() for name in names}
    for seed in seeds:
        # Least value of each quarter of a window, widened step by step; a window is four in a row.
        quarter, width = _spread(padded, seed), 1
        while width <= widest:
            if 4 * width in by_size:
                half = np.minimum(quarter, np.append(quarter[1:], quarter[-1:]))
                window = np.minimum(half, np.append(half[2:], half[-2:]))
                for name in by_size[4 * width]:
                    hits[name] |= window[: len(hits[name])] == _spread(notices[name], seed).min()
            if width < widest:
                quarter = np.minimum(quarter[::2], quarter[1::2])
            width *= 2
    sizes = {name: size for size, names in by_size.items() for name in names}
    return found | {name: np.flatnonzero(hit) * (sizes[name] // 4) for name, hit in hits.items()}


def _scan(notices: Mapping[str, str], shingle_words: int, min_containment: float, bands: int):
    seeds = np.random.default_rng(7).integers(1, 1 << 63, bands, np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = _Numbers()

        def hashed(text: str) -> np.ndarray:
            words = WORD.findall(text.lower())
            return np.fromiter(map(numbers.__getitem__, words), np.uint64, len(words))

        # Notices whose shingles have as many words are searched together.
        plans: dict[int, dict[str, np.ndarray]] = {}
        for name, notice in notices.items():
            words = hashed(notice)
            n = min(shingle_words, len(words))
            if n:
                shingles = np.unique(_shingles(words, n))
                plans.setdefault(n, {})[name] = shingles

        for batch in slices(batches, limit=SLICE_BYTES):
            texts = [(t.as_py() or "") for t in batch.column("text")]
            per_doc = [hashed(t) for t in texts]
            lengths = np.array([len(w) for w in per_doc])
            starts = np.cumsum(lengths) - lengths
            words = np.concatenate(per_doc) if per_doc else np.zeros(0, np.uint64)
            doc_of = np.repeat(np.arange(len(texts)), lengths)
            found: dict[tuple[int, str], list[tuple[int, float]]] = {}
            for n, members in plans.items():
                shingles = _shingles(words, n)
                if not len(shingles):
                    continue
                inside = doc_of[: len(shingles)] == doc_of[n - 1 :]
                # Runs across two documents get values that no notice has.
                shingles = np.where(inside, shingles, np.arange(len(shingles), dtype=np.uint64))
                for name, windows in _retrieve(shingles, members, seeds).items():
                    wanted = members[name]
                    size = _window_size(len(wanted))
                    for w in windows:
                        at = np.flatnonzero(np.isin(shingles[w : w + size], wanted)) + w
                        for doc in np.unique(doc_of[at]):
                            own = at[doc_of[at] == doc]
                            share = len(np.unique(shingles[own])) / len(wanted)
                            if share >= min_containment:
                                found.setdefault((int(doc), name), []).append((int(own[0]), float(share)))
            ids, out = batch.column("doc_id").to_pylist(), []
            for (doc, name), places in sorted(found.items()):
                last = None
                for at, share in sorted(places):
                    if last is None or at > last:  # the same copy seen from the next window
                        out.append((ids[doc], name, at - int(starts[doc]), share))
                        last = at + len(WORD.findall(notices[name])) - 1
            types = (pa.int64(), pa.string(), pa.int64(), pa.float64())
            columns = list(zip(*out)) or [()] * 4
            yield pa.record_batch(
                [pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "license", "first_word", "containment"]
            )

    return run


def scan_licenses(
    docs: DataFrame,
    notices: Mapping[str, str] = NOTICES,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
    bands: int = BANDS,
) -> DataFrame:
    """Every licence notice in every whole text.

    Needs ``doc_id`` and ``text``; other columns are ignored. Returns a row per
    notice found: doc_id, license, first_word (its place, in words from 0) and
    containment (share of the notice's shingles present). Case and punctuation
    don't count. A notice shorter than a shingle is one shingle. Texts without a
    notice, null and empty ones give no row; repeated rows give repeated results.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _scan(notices, shingle_words, min_containment, bands),
        "doc_id long, license string, first_word long, containment double",
    )

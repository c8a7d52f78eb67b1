"""Operators without one right answer: held-out accuracy, exact round trips and invariants."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starling.llm.language_id import identify, train_dictionaries
from starling.llm.license_scan import NOTICES, scan_licenses
from starling.llm.packing import pack_documents
from starling.llm.segment_sampling import Lattice, decode_ids, sample_segmentations
from starling.llm.toxicity import Lexicon, fold_words, learn_lexicon, score_toxicity

BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_packing_round_trip(table, prose):
    rows = [*prose, (500, "word " * 3000), (501, "a  b \n c\n\nd <|endoftext|>"), (502, "a <|endoftext|> b<|endoftext|>c d")]
    tokenizer = Tokenizer.from_file(BPE)
    pieces = pack_documents(table(rows), RANKS, sequence_tokens=256, open_bins=8).collect()
    ids, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(pieces, key=lambda r: r.piece):
        assert r.start == len(ids[r.doc_id]) and len(r.ids) == 4 * r.length
        ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        sequences[r.sequence_id].append((r.offset, r.length))
    assert ids == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in rows}
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) < 1.1 * sum(r.length for r in pieces) / 256 + 1


def test_samples_decode_and_differ(table, prose):
    samples = decode_ids(sample_segmentations(table(prose), PIECES, samples=4), PIECES).collect()
    texts, seen = {i: t or "" for i, t in prose}, defaultdict(set)
    for r in samples:
        assert r.text == texts[r.doc_id]
        assert r.ids not in seen[r.doc_id]
        assert r.log_inclusion <= 0
        seen[r.doc_id].add(r.ids)
    assert all(len(seen[i]) == (4 if len(t) > 8 else len(seen[i])) for i, t in texts.items())


def test_sample_frequencies_follow_inclusion(table):
    """Over many rows of one short text, segmentations come as often as their weights say."""
    rows = sample_segmentations(table([(i, "then") for i in range(4000)]), PIECES, samples=1, temperature=3.0)
    counts = {r.ids: (r["count"] / 4000, np.exp(r.log_prob)) for r in rows.groupBy("ids", "log_prob").count().collect()}
    assert len(counts) > 3
    assert all(abs(share - p) < 0.04 for share, p in counts.values())


def test_lattice_counts_every_path():
    lattice = Lattice(open(PIECES, "rb").read(), 1.0)
    lattice.add({"▁then"})
    mass = defaultdict(float, {lattice.first["▁then"]: 1.0})
    for node in range(len(lattice.edges_at) - 1):
        for e in range(lattice.edges_at[node], lattice.edges_at[node + 1]):
            mass[lattice.target[e]] += mass[node] * np.exp(lattice.log_share[e])
    assert mass[-1] == pytest.approx(1.0)


def test_license_notices(table):
    rng = random.Random(3)
    filler = [" ".join(rng.choices(["alpha", "beta", "gamma", "delta", "rights"], k=rng.randint(0, 90))) for _ in range(60)]
    names = list(NOTICES)
    rows = [(i, f"{f}\n{NOTICES[names[i % len(names)]].upper()}\n{f}") for i, f in enumerate(filler)]
    found = {(r.doc_id, r.license) for r in scan_licenses(table([*rows, (99, None), (98, "alpha")])).collect()}
    assert found == {(i, names[i % len(names)]) for i in range(len(rows))}


def test_standard_license_headers(table):
    gnu = (
        "# This {} is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {} as"
        " published by\n# the Free Software Foundation, either version {} of the License, or\n# (at your option) any"
        " later version.\n#\n# This program is distributed in the hope that it will be useful,\n# but WITHOUT ANY WARRANTY"
    )
    texts = {
        "GPL-2.0-header": gnu.format("program", "General Public License", "2"),
        "GPL-3.0-header": gnu.format("program", "General Public License", "3"),
        "LGPL-2.1-header": gnu.format("library", "Lesser General Public\n# License", "2.1"),
        "LGPL-3.0-header": gnu.format("library", "Lesser General Public License", "3"),
        "AGPL-3.0-header": gnu.format("program", "Affero General Public License", "3"),
        "MPL-2.0": "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of"
        " the MPL was not distributed with this\n * file, You can obtain one at https://mozilla.org/MPL/2.0/. */",
        "EPL-2.0": "* This program and the accompanying materials are\n * made available under the terms of the Eclipse Public"
        " License 2.0\n * which is available at https://www.eclipse.org/legal/epl-2.0/",
        "ISC": "Permission to use, copy, modify, and distribute this software for any\npurpose with or without fee is hereby"
        " granted, provided that the above\ncopyright notice and this permission notice appear in all copies.",
        "Unlicense": "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy,"
        " modify, publish, use, compile, sell, or\ndistribute this software, either in source code form or as a binary",
        "GPL-3.0-text": "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\n Copyright (C) 2007 Free Software Foundation",
        "LGPL-3.0-text": "GNU LESSER GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\n Copyright (C) 2007 Free Software",
    }
    rows = [(i, f"{text}\nimport os\n" + "x = 1\n" * i) for i, text in enumerate(texts.values())]
    found = sorted((r.doc_id, r.license) for r in scan_licenses(table(rows)).collect())
    assert found == list(enumerate(texts))


def test_sentences_that_name_a_license(table):
    texts = {
        "MIT": "This project is licensed under the MIT License.",
        "Apache-2.0-tag": "# SPDX-License-Identifier: Apache-2.0",
        "MIT-tag": "// SPDX-License-Identifier: MIT",
        "BSD-3-Clause": "The tool is released under the BSD 3-Clause License, see LICENSE.",
        "GPL-3.0-name": "licensed under the GNU General Public License v3.0",
        "CC-BY-SA-3.0": "Photos are licensed under CC BY-SA 3.0",
        "Apache-2.0-name": "You may use it under Apache License 2.0 terms.",
    }
    plain = ["The MIT campus needs a license for parking.", "Apache 2.0 was a web server.", "Public license plates, v3"]
    rows = list(enumerate([*texts.values(), *plain]))
    found = sorted((r.doc_id, r.license) for r in scan_licenses(table(rows)).collect())
    assert found == list(enumerate(texts))


def test_language_held_out(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify(docs.where(held_out), train_dictionaries(docs.where(~held_out)))
    right = found.join(docs.select("doc_id", "lang"), "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.95


def test_language_of_odd_texts(table):
    rows = identify(table([(1, None), (2, "12 34 !"), (3, "hello")]), {"en": b"hello world", "fr": b"bonjour"})
    assert {r.doc_id: r.lang_pred for r in rows.collect()} == {1: "und", 2: "und", 3: "en"}


def test_toxicity_held_out(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").where("toxic is not null")
    def fold(doc_id: int) -> int:
        return zlib.crc32(str(doc_id).encode()) % 5

    lexicon = learn_lexicon(docs, labels.where(F.crc32(F.col("doc_id").cast("string")) % 5 != 0))
    scored = score_toxicity(docs, lexicon).join(labels, "doc_id").collect()
    held = [(r.toxic, r.score >= 0.5) for r in scored if fold(r.doc_id) == 0]
    hits = sum(a and b for a, b in held)
    assert hits / sum(b for _, b in held) > 0.95 and hits / sum(a for a, _ in held) > 0.8


def test_folding_and_exceptions(table):
    lexicon = Lexicon({"clown": 3.0, "idiot": 3.0}, ("clown fish",), (-4.0, 2.0, 2.0))
    texts = ["you cl0wn", "id!ot!!", "іdiоt", "a clown fish swims", "clowns", None, ""]
    rows = {r.doc_id: r.score > 0.5 for r in score_toxicity(table(enumerate(texts)), lexicon).collect()}
    assert [rows[i] for i in range(7)] == [True, True, True, False, False, False, False]


def test_numbers_are_no_words(table):
    assert fold_words("455 1d10t 4 55") == ["idiot"]
    # An exception that overlaps another, and many of both.
    lexicon = Lexicon({"clown": 3.0}, ("clown fish", "fish clown fish"), (-4.0, 2.0, 2.0))
    texts = ["fish clown fish", "clown fish clown", "clown fish " * 20_000, "clown fish " * 20_000 + "clown " * 500]
    rows = {r.doc_id: r.score > 0.5 for r in score_toxicity(table(enumerate(texts)), lexicon).collect()}
    assert [rows[i] for i in range(4)] == [False, True, False, True]

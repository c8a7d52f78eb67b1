"""Targets of sources against plain resharing, and the sampled copies against their targets."""

import random

import pytest
from pyspark.sql import functions as F

from starling.llm.source_mixing import mix_sources, source_targets


def plain_targets(sizes: dict[str | None, int], weights, share, most) -> dict[str | None, float]:
    names = sorted(sizes, key=lambda n: (n is None, (n or "").encode()))
    weight = {n: weights[i % len(weights)] for i, n in enumerate(names)}
    target, open_names, left = {}, set(names), share * sum(sizes.values())
    while open_names:
        unit = left / sum(weight[n] for n in open_names)
        over = {n for n in open_names if weight[n] * unit >= most * sizes[n]}
        if not over:
            return target | {n: weight[n] * unit for n in open_names}
        target |= {n: float(most * sizes[n]) for n in over}
        left -= sum(target[n] for n in over)
        open_names -= over
    return target


@pytest.mark.parametrize("share", [0.3, 1.5, 5.0])
def test_targets(spark, share):
    rng = random.Random(4)
    sizes = {f"s{i}é": rng.choice([0, 10, 200, 5000]) for i in range(23)} | {None: 70}
    rows = [(n is None, n or "", s) for n, s in sizes.items()]
    sources = spark.createDataFrame(rows, "no_source boolean, source_name string, source_size long")
    got = {None if r.no_source else r.source_name: r.target for r in source_targets(sources, share=share).collect()}
    assert got == pytest.approx(plain_targets(sizes, (5, 2, 1), share, 2))


def mixture(spark, seed=42):
    rng = random.Random(9)
    # The first source holds most documents; the null source has a few.
    names = ["a"] * 3000 + ["b"] * 600 + ["c"] * 500 + ["d"] * 400 + [None] * 40
    rows = [(i, "w " * rng.choice([0, 1, 5, 20, 90]), n, "x") for i, n in enumerate(names)] + [(0, None, "a", "x")] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    return docs, mix_sources(docs, ["doc_id", "source"], seed=seed)


def test_copies_meet_their_targets(spark):
    docs, mixed = mixture(spark)
    rows = mixed.select("doc.*", "size", "target", "copies").collect()
    assert len(rows) == docs.count()
    assert sorted(map(tuple, rows), key=repr) == sorted(
        map(tuple, mixture(spark)[1].select("doc.*", "size", "target", "copies").collect()), key=repr
    )
    assert {r.copies for r in rows} <= {0, 1, 2}
    for source in ("a", "b", "c", "d", None):
        own = [r for r in rows if r.source == source]
        # The closing document leaves at most half of the longest one open.
        assert abs(sum(r.copies * r.size for r in own) - own[0].target) <= 45
        # Copies differ by one at most within a source.
        assert max(r.copies for r in own if r.size) - min(r.copies for r in own) <= 1


def test_long_documents_are_drawn_more_often(spark):
    rows = [(i, "w " * (2000 if i % 2 else 20), "a" if i < 4000 else "b") for i in range(4400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    drawn = mix_sources(docs, weights=(1, 9), share=0.4).where("doc.doc_id < 4000")
    shares = dict(map(tuple, drawn.groupBy("size").agg(F.avg("copies")).collect()))
    # Preferences are 1 + 2000 / 2500 and 1 + 20 / 520.
    assert 1.5 < shares[2000] / shares[20] < 2.0


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix_sources(docs).count() == 0
    one = spark.createDataFrame([(1, None, None)], "doc_id long, text string, source string")
    assert [tuple(r) for r in mix_sources(one).select("size", "copies").collect()] == [(0, 0)]

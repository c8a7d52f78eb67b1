"""Similarity search meets raters by number and returns the original business IDs."""

import os
import random

import pytest

from starling.operators import rater_bitmaps as B
from starling.operators import similarity as S
from starling.plans import jobs

JOBS = [
    ("candidate_jaccard", S, "overlaps"),
    ("candidate_bitmap_jaccard", B, "with_sizes"),
    ("find_similar_businesses", S, "overlaps"),
    ("similar_businesses_from_files", S, "overlaps"),
    ("similar_businesses_exact", S, "overlaps"),
    ("similar_businesses_unseeded", S, "overlaps"),
]


@pytest.mark.parametrize("name,module,step", JOBS)
def test_sets_are_compared_by_number(spark, data_root, monkeypatch, name, module, step):
    types = []
    real = getattr(module, step)
    monkeypatch.setattr(module, step, lambda pairs, other: types.extend(dict(pairs.dtypes).values()) or real(pairs, other))
    found = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    assert types and "string" not in types
    assert dict(found.dtypes)["business_id_1"] == dict(found.dtypes)["business_id_2"] == "string"


def test_exact_search_with_users_numbered_by_rarity(spark):
    rng = random.Random(8)
    rows = {(f"u{rng.randint(1, 60)}", f"b{b}") for b in range(25) for _ in range(rng.choice([2, 4, 40]))}
    rows |= {(f"u{u}", b) for u in range(9) for b in ("same1", "same2")}
    pairs = spark.createDataFrame(sorted(rows), "user_id string, business_id string")
    users = S.users_by_rarity(pairs)
    by_number, names = S.numbered(pairs, users)
    found = S.with_names(S.similar_businesses_exact(by_number, 0.4, 16, n_users=users.count()), names)
    want = {tuple(r) for r in S.similar_businesses_exact(pairs, 0.4, 16).collect()}
    assert {tuple(r) for r in found.collect()} == want and len(want) > 3
    # The numbers are the order of the prefixes, so users are not counted and ranked again.
    plan = S.prefix_tokens(by_number, 0.4, 16, users.count())._jdf.queryExecution().optimizedPlan().toString()
    assert "_pos" not in plan and "_f" not in plan

"""Overlaps from bitmaps against Python sets."""

import random

from starling.operators import rater_bitmaps as B


def test_bitmaps_give_the_overlaps_of_sets(spark):
    rng = random.Random(4)
    # More than one word of users, the highest bit of a word included, and a business without common raters.
    raters = {f"b{i}": set(rng.sample(range(300), rng.choice([1, 5, 120, 290]))) for i in range(12)} | {"alone": {999}}
    pairs_ui = spark.createDataFrame([(f"u{u}", b) for b, us in raters.items() for u in us], "user_id string, business_id string")
    names = sorted(raters)
    pairs = [(a, b) for a in names for b in names if a < b]
    wanted = {
        (a, b): (len(raters[a] & raters[b]), len(raters[a] & raters[b]) / len(raters[a] | raters[b])) for a, b in pairs
    }
    found = B.bitmap_jaccard(spark.createDataFrame(pairs + pairs[:3], "business_id_1 string, business_id_2 string"), pairs_ui)
    assert sorted((r[0], r[1], r[2], round(r[3], 12)) for r in found.collect()) == [
        (*p, c, round(s, 12)) for p, (c, s) in sorted(wanted.items())
    ]
    assert B.rater_words(pairs_ui).count() * 5 < pairs_ui.count()

"""Scores of recommendation lists, against lists built in full."""

import os
import random

import pytest

from starling.operators import ranking
from starling.plans import jobs, model_jobs

PAIRS = "user_id string, business_id string"


def score(wanted, lists):
    """Recall and mean reciprocal rank of full lists, pair by pair."""
    users = {u for u, _ in wanted}
    hits = sum(b in lists.get(u, []) for u, b in wanted)
    first = [min((i for i, b in enumerate(lists.get(u, []), 1) if (u, b) in wanted), default=None) for u in users]
    return hits / len(wanted), sum(1 / i for i in first if i) / len(users)


def popular_lists(users, train, rated, k):
    counts = {}
    for _, b in train:
        counts[b] = counts.get(b, 0) + 1
    order = sorted(counts, key=lambda b: (-counts[b], b))
    return {u: [b for b in order if (u, b) not in rated][:k] for u in users}


def test_popular_lists_equal_full_lists(spark):
    rng = random.Random(2)
    rated = {(f"u{rng.randrange(12)}", f"b{min(rng.randrange(30), rng.randrange(30)):02}") for _ in range(150)}
    train = {p for p in sorted(rated) if rng.random() < 0.8}
    holdout = [(f"u{rng.randrange(14)}", f"b{rng.randrange(33):02}") for _ in range(80)] + [("stranger", "b01")]
    tables = [spark.createDataFrame(sorted(rows) * 2, PAIRS) for rows in (holdout, rated)]
    train_rows = spark.createDataFrame(sorted(train), PAIRS)
    wanted = ranking.wanted_pairs(tables[0], train_rows, tables[1].distinct())
    want = {(u, b) for u, b in holdout if (u, b) not in rated and any(u == v for v, _ in train)}
    assert sorted(map(tuple, wanted.collect())) == sorted(want)
    for k in (1, 4, 50):
        ranks = ranking.popularity_ranks(wanted, train_rows, tables[1].distinct())
        found = ranking.score_lists(wanted, {"popular": ranks}, k).first()
        recall, mrr = score(want, popular_lists({u for u, _ in want}, train, rated, k))
        assert (found.users, found.pairs) == (len({u for u, _ in want}), len(want))
        assert (found.popular_recall, found.popular_mrr) == (pytest.approx(recall), pytest.approx(mrr))
    nothing = ranking.score_lists(wanted.limit(0), {"popular": ranks}, 4).first()
    assert tuple(nothing) == (0, 0, None, None)


def test_scores_follow_from_the_written_lists(spark, data_root, tmp_path):
    folder, out = os.path.join(data_root, "sf0.01"), str(tmp_path / "out")
    found = model_jobs.evaluate_recommendations(spark, folder, out).first()
    assert list(found.asDict()) == ["users", "pairs", "als_recall", "als_mrr", "popular_recall", "popular_mrr"]
    train = {(r.user_id, r.business_id) for r in jobs.load_train(spark, folder).collect()}
    rated = {tuple(r) for r in jobs.load_interactions(spark, folder).collect()}
    known = {u for u, _ in train}
    held = jobs.load_holdout(spark, folder).select("user_id", "business_id").collect()
    wanted = {(u, b) for u, b in held if u in known and (u, b) not in rated}
    lists = {}
    for r in spark.read.parquet(f"{out}/recommendations").orderBy("user_id", "rank").collect():
        lists.setdefault(r.user_id, []).append(r.business_id)
    assert (found.als_recall, found.als_mrr) == pytest.approx(score(wanted, lists))
    popular = popular_lists({u for u, _ in wanted}, train, rated, 10)
    assert (found.popular_recall, found.popular_mrr) == pytest.approx(score(wanted, popular))

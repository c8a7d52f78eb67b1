"""One block of users against one block of businesses."""

import numpy as np
import pandas as pd

from starling.operators import recommend
from starling.operators.recommend import best_in_block


def test_a_block_returns_only_scores_that_can_be_among_the_best():
    nothing = [np.nan, np.nan]
    users = pd.DataFrame({"user_idx": [1, 2], "business_idx": nothing, "features": [np.array([1.0, 0.0])] * 2, "least": [3.0, -np.inf]})
    scores = [2.0, 3.0, 4.0, 5.0]
    items = pd.DataFrame({"user_idx": [np.nan] * 4, "business_idx": [1, 2, 3, 4], "features": [np.array([s, 1.0]) for s in scores]})
    rated = pd.DataFrame({"user_idx": [1], "business_idx": [4], "features": [None]})
    found = best_in_block(3)(pd.concat([users, items, rated]))
    assert found.values.tolist() == [[1, 3, 4.0], [1, 2, 3.0], [2, 4, 5.0], [2, 3, 4.0], [2, 2, 3.0]]


def test_groups_of_similar_users_leave_out_most_businesses_but_none_of_the_best(monkeypatch):
    draw = np.random.default_rng(5)
    left, right = draw.normal(1, 0.3, (700, 4)), draw.normal(1, 0.3, (3000, 4))
    scores = left @ right.T
    rated = np.argmax(scores, axis=1)
    scores[np.arange(700), rated] = -np.inf
    # Some users have no least score yet.
    least = np.where(np.arange(700) % 50 == 0, -np.inf, np.sort(scores, axis=1)[:, -10] - 1e-9)
    users = pd.DataFrame({"user_idx": np.arange(700), "business_idx": np.nan, "features": list(left), "least": least})
    items = pd.DataFrame({"user_idx": np.nan, "business_idx": np.arange(3000), "features": list(right)})
    known = pd.DataFrame({"user_idx": np.arange(700), "business_idx": rated, "features": None})
    compared = []
    monkeypatch.setattr(recommend, "USERS_ALIKE", 32)
    real = recommend.within_reach
    monkeypatch.setattr(recommend, "within_reach", lambda u, i, r: compared.append(len(u) * len(near := real(u, i, r))) or near)
    found = best_in_block(10)(pd.concat([users, items, known])).sort_values(["user_idx", "score"], ascending=[True, False])
    assert found["business_idx"].to_numpy("int64").reshape(700, 10).tolist() == np.argsort(-scores, axis=1)[:, :10].tolist()
    assert sum(compared) < 700 * 3000 / 2

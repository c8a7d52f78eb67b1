"""Jobs give the same rows when hot keys are split across sub-keys.

The threshold for a hot key is lowered so that the hot business and the most
active users of the test tables take the split path.
"""

import os

import pytest
from compare import diff, duckdb_views

from starling.operators import joins as J
from starling.plans import jobs
from starling.plans.oracle_sql import ORACLES

SPLIT_JOBS = [
    "business_pair_overlap",
    "business_coratings",
    "business_pearson_weights",
    "similar_businesses_exact",
    "candidate_jaccard",
    "user_cf_scores",
    "item_cf_scores",
    "predict_user_cf",
]


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("hot_rows,sent", [(20, 1000), (20, 1)])
@pytest.mark.parametrize("name", SPLIT_JOBS)
def test_split_paths_match_reference_sql(spark, folder, monkeypatch, name, hot_rows, sent):
    monkeypatch.setattr(J, "DEFAULT_HOT_ROWS", hot_rows)
    monkeypatch.setattr(J, "MAX_BROADCAST_KEYS", sent)
    problem = diff(getattr(jobs, name)(spark, folder), duckdb_views(folder), ORACLES[name])
    assert problem is None, f"{name}: {problem}"

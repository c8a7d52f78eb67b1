"""Physical plans: pruning and pushdown reach the scan; no Python rows, no all-pairs products."""

import os
import re

import pytest

from starling.plans import jobs

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_interactions_reads_two_columns(spark, folder):
    plan = _plan(jobs.interactions(spark, folder))
    assert "ReadSchema: struct<user_id:string,business_id:string>" in plan


def test_train_pushes_the_star_filter(spark, folder):
    plan = _plan(jobs.load_train(spark, folder, materialized=False))
    assert "PushedFilters: [IsNotNull(stars)" in plan
    assert "text" not in plan.split("ReadSchema:")[1].split("\n")[0]


@pytest.mark.parametrize(
    "name",
    [
        "user_cf_predictions",
        "item_cf_predictions",
        "similar_businesses_exact",
        "find_similar_businesses",
        "business_pair_overlap",
        "approx_similar_businesses",
        "candidate_jaccard",
    ],
)
def test_no_python_rows_or_products(spark, folder, name):
    plan = _plan(getattr(jobs, name)(spark, folder))
    for bad in FORBIDDEN:
        assert bad not in plan, f"{name} plans {bad}"


def test_signatures_combine_map_side(spark, folder):
    plan = _plan(jobs.minhash_signatures(spark, folder))
    assert "partial_min" in plan


def test_dictionary_window_only_spans_partition_sizes(spark, folder):
    plan = jobs.user_dictionary(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows, "expected the running sum of partition sizes"
    assert all("_part" in line and "_n" in line for line in windows)


def test_bucketed_ratings_are_not_shuffled(spark, folder):
    plan = _plan(jobs.centred_ratings(spark, folder))
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_pair_overlap_forms_the_pairs_once(spark, folder):
    plan = jobs.business_pair_overlap(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"business_id_1#\d+ < business_id_2#\d+", plan)) == 1

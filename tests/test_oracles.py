"""Every job with reference SQL returns the same rows as that SQL run in DuckDB."""

import os

import pytest
from compare import diff, duckdb_views

from starling.plans import jobs
from starling.plans.oracle_sql import ORACLES

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path


@pytest.fixture(scope="module")
def con(folder):
    return duckdb_views(folder)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_reference_sql(spark, folder, con, name):
    result = getattr(jobs, name)(spark, folder)
    problem = diff(result, con, ORACLES[name])
    assert problem is None, f"{name}: {problem}"

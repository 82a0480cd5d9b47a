"""Every job with a DuckDB statement returns that statement's rows, on the smallest
tables and on the odd tables (nulls, repeated rows and keys)."""

import os

import pytest

from compare import compare
from dayledger import jobs
from dayledger.oracle_sql import ORACLES

FOLDERS = ("sf0.001", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_oracle(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    job = getattr(jobs, f"{name}_job")
    ok, message = compare(job(spark, path), path, ORACLES[name])
    assert ok, message

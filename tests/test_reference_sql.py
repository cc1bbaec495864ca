"""Every job with reference SQL returns exactly the rows of that SQL, on two table sets."""

import os

import pytest

from grantlens.plans import jobs
from grantlens.plans.reference_sql import reference_sql
from tests.helpers import assert_same_rows, duck_rows


def _job(name):
    return getattr(jobs, f"run_{name}")


SETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("name", sorted(reference_sql()))
@pytest.mark.parametrize("table_set", SETS)
def test_job_matches_reference_sql(spark, data_dir, name, table_set):
    base = os.path.join(data_dir, table_set)
    if not os.path.isdir(base):
        base = os.path.join(os.path.dirname(data_dir), table_set)
    if not os.path.isdir(base):
        pytest.skip(f"no table set {table_set}")
    sql = reference_sql()[name]
    assert_same_rows(_job(name)(spark, base).collect(), duck_rows(base, sql))

"""Every job with reference SQL returns the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import os

import pytest

from jobsift.plans import jobs
from jobsift.plans.reference_sql import REFERENCE_SQL
from tests.compare import diff, duck, odd_dir, rows_of_spark, rows_of_sql


def _tables(data_dir: str, name: str) -> str:
    path = odd_dir(data_dir) if name == "odd" else os.path.join(data_dir, name)
    if not path or not os.path.isdir(path):
        pytest.skip(f"no tables at {path}")
    return path


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, data_dir, tables, name):
    where = _tables(data_dir, tables)
    got = getattr(jobs, name)(spark, where)
    con = duck(where)
    want = rows_of_sql(con, REFERENCE_SQL[name])
    have = rows_of_spark(got)
    assert have == want, f"{name} on {tables}: {len(have)} vs {len(want)} rows\n{diff(have, want)}"

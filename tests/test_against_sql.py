"""Every job that has reference SQL must return the same rows as DuckDB."""

from __future__ import annotations

import os

import pytest

from gridstat.plans import jobs
from tests.oracle import close, duck, names, normalized, sql_for


@pytest.mark.parametrize("name", names())
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, name, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} data")
    df = getattr(jobs, name)(spark, path)
    got = normalized(df.collect())
    want = normalized(duck(path).execute(sql_for(name)).fetchall())
    assert len(got) == len(want), f"{name}: {len(got)} rows, SQL has {len(want)}"
    assert close(got, want), f"{name}: first differences {[r for r in got if r not in want][:3]}"

"""Every job that has reference SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

import os

import pytest

from tests.oracle import diff
from weftlog.plans import chat, enrichment, payments, players, quality, rows, settlements, skew, stats

MODULES = [chat, enrichment, payments, players, quality, rows, settlements, skew, stats]


def _cases():
    for m in MODULES:
        for name in dir(m):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = name[: -len("_SQL")].lower()
                if hasattr(m, job):
                    yield pytest.param(getattr(m, job), getattr(m, name), id=job)


SIZES = ["sf0.01", "odd"]


@pytest.mark.parametrize("size", SIZES)
@pytest.mark.parametrize("job,sql", list(_cases()))
def test_matches_reference_sql(spark, data_root, size, job, sql):
    data_dir = os.path.join(data_root, size)
    problem = diff(job(spark, data_dir), sql, data_dir)
    assert problem is None, problem

"""Every job with an SQL statement of its result returns the same rows as DuckDB on it."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import cohortcast.jobs as jobs_pkg
from tests.helpers import assert_same_rows, duck


def _pairs():
    out = []
    for mod in pkgutil.iter_modules(jobs_pkg.__path__):
        if mod.name.startswith("_"):
            continue
        m = importlib.import_module(f"cohortcast.jobs.{mod.name}")
        for name in dir(m):
            if name.endswith("_SQL"):
                job = getattr(m, name[: -len("_SQL")].lower() + "_job", None)
                if job is not None:
                    out.append(pytest.param(job, getattr(m, name), id=name[:-4].lower()))
    return out


@pytest.mark.parametrize("job,sql", _pairs())
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql_statement(spark, data_root, folder, job, sql):
    tables = f"{data_root}/{folder}"
    expected = duck(tables).execute(sql).fetchall()
    assert_same_rows(job(spark, tables), expected)

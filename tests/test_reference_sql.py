"""Every job that has reference SQL returns the same rows as the SQL (DuckDB)."""

from __future__ import annotations

import os

import pytest

from clausewise.plans import classify, pipeline, retrieval
from clausewise.plans.sql import available, reference_sql
from compare import compare, duck

JOB_MODULES = [pipeline, retrieval, classify]


def job(name):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, data_root, folder, name):
    tables = os.path.join(data_root, folder)
    compare(job(name)(spark, tables), duck(tables), reference_sql(name))

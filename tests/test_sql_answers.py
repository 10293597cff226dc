"""Every job that has a SQL statement of its answer matches DuckDB on that SQL."""

from __future__ import annotations

import importlib

import pytest

from tests.conftest import assert_same, data_dir, duck

MODULES = ["clicks", "offsets", "cells", "documents", "feeds", "text", "survey", "models"]


def _cases():
    cases = []
    for name in MODULES:
        module = importlib.import_module(f"feedlane.plans.{name}")
        for attr in sorted(dir(module)):
            job = attr[: -len("_SQL")].lower()
            if attr.endswith("_SQL") and callable(getattr(module, job, None)):
                cases.append(pytest.param(module, job, attr, id=f"{name}.{job}"))
    return cases


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(("module", "job", "sql"), _cases())
def test_job_matches_sql(spark, folder, module, job, sql):
    path = data_dir(folder)
    assert_same(getattr(module, job)(spark, path), duck(path), getattr(module, sql))

"""Tests that each job with a DuckDB reference query returns the same rows as that query."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

from holdfast import plans, streaming
from tests.helpers import assert_same_rows, query_duckdb


def _find_jobs_with_sql():
    """Yield each job ``name`` with its reference query ``NAME`` from the sibling ``_sql`` module."""
    for package in (plans, streaming):
        modules = {
            m.name
            for m in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
        }
        for module in sorted(name for name in modules if f"{name}_sql" in modules):
            statements = vars(importlib.import_module(f"{module}_sql"))
            for name, job in vars(importlib.import_module(module)).items():
                is_job = (
                    not name.startswith("_")
                    and getattr(job, "__module__", None) == module
                )
                if (
                    is_job
                    and name.upper() in statements
                    and "data_dir" in job.__annotations__
                ):
                    yield pytest.param(job, statements[name.upper()], id=name)


JOBS = list(_find_jobs_with_sql())


@pytest.mark.parametrize("job, statement", JOBS)
def test_job_matches_sql_on_typical_data(spark, data_dir, job, statement):
    expected = query_duckdb(data_dir, statement)
    assert expected
    assert_same_rows(job(spark, data_dir), expected)


@pytest.mark.parametrize("job, statement", JOBS)
def test_job_matches_sql_on_edge_cases_with_skew_handling(
    spark, awkward_dir, small_tasks, job, statement
):
    expected = query_duckdb(awkward_dir, statement)
    assert expected
    assert_same_rows(job(spark, awkward_dir), expected)

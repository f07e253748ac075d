"""Each job equals its reference SQL, run by DuckDB over the same tables."""

import importlib

import pytest

from tests.compare import duckdb_rows, normalized, spark_rows
from zonewise.plans.sql import reference_sql

PLAN_MODULES = ["zone_queries", "request_queries", "cache_queries", "episode_queries", "metric_queries", "archive_queries"]


def job(name):
    for m in PLAN_MODULES:
        mod = importlib.import_module(f"zonewise.plans.{m}")
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(reference_sql()))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, name, scale):
    import os
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    cols, want = duckdb_rows(base, reference_sql()[name])
    gcols, got = spark_rows(job(name)(spark, base))
    assert gcols == cols
    assert len(got) == len(want)
    assert normalized(got) == normalized(want)

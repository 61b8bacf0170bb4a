"""Every job with reference SQL equals that SQL run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from churnscope.plans import history_jobs, model_jobs, quality_jobs, reports, state_jobs
from churnscope.streaming import jobs as streaming_jobs
from churnscope.plans.reference_sql import reference_sql, reference_sql_names
from compare import assert_rows_equal
from conftest import tables_dir

JOB_MODULES = (reports, quality_jobs, model_jobs, state_jobs, history_jobs)

# SQL that states the result of a job with another name.
STATED_BY = {
    "loaded_rows_per_batch": state_jobs.incremental_batch_load,
    "segment_counts": streaming_jobs.stream_segment_counts,
}


def job(name):
    if name in STATED_BY:
        return STATED_BY[name]
    for module in JOB_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


NAMES = reference_sql_names()


def test_every_reference_sql_has_a_job():
    for name in NAMES:
        job(name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, duck, name, folder):
    path = tables_dir(folder)
    sql = reference_sql(name)
    cols, expected = duck(path, sql)
    df = job(name)(spark, path)
    assert df.columns == cols
    ordered = "ORDER BY" in sql.upper().rsplit(")", 1)[-1]
    assert_rows_equal([tuple(r) for r in df.collect()], expected, ordered=ordered)

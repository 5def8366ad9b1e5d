"""Check that each job with expected SQL returns the same result as that SQL in DuckDB."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from tests.examples import SCHEMAS, make_dirty_tables, write_exports
from tests.support import (
    force_large_input_plans,
    assert_same_table,
    data_folder,
    run_sql,
)
from vetferry.catalog import jobs
from vetferry.expected import load_expected_sql, has_expected_sql

JOBS = {name: job for name, job in jobs().items() if has_expected_sql(job)}


@pytest.fixture(scope="module", params=["delivered", "awkward_and_large", "empty"])
def results(request, spark, tmp_path_factory):
    """Return the export directory and a future for each selected job. Jobs run concurrently to save time."""
    if request.param == "delivered":
        export_dir = data_folder("sf0.001")
    elif request.param == "empty":
        export_dir = write_exports(
            tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS, [])
        )
    else:
        export_dir = write_exports(
            tmp_path_factory.mktemp("awkward"), make_dirty_tables(seed=1), files=2
        )
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    selected_jobs = [case["name"] for case in cases if case["results"] == request.param]

    plan_context = (
        force_large_input_plans(spark, 20)
        if request.param == "awkward_and_large"
        else nullcontext()
    )
    with plan_context, ThreadPoolExecutor(4) as pool:
        futures = {
            name: pool.submit(lambda job: job(spark, export_dir).toArrow(), JOBS[name])
            for name in selected_jobs
        }
    return export_dir, futures


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_expected_sql(results, name):
    export_dir, futures = results
    assert_same_table(
        futures[name].result(), run_sql(export_dir, load_expected_sql(JOBS[name]))
    )

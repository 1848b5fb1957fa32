"""Compare every job that has reference SQL against DuckDB, and run all jobs on empty tables."""

from __future__ import annotations

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pytest

from tallygate.catalog import discover_jobs
from tallygate.errors import EmptyInputError
from tests.support import CLUSTER_LIKE_SETTINGS, assert_matches_sql

JOBS = discover_jobs()
JOBS_REQUIRING_ROWS = {"input_row_counts", "reconcile_run_report"}


def get_expected_sql(name: str) -> str | None:
    """Return the job's reference SQL, if any: the constant named after the job in its sibling ``sql`` module."""
    module = JOBS[name].__module__.removesuffix("queries") + "sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


EXPECTED_SQL = {name: sql for name in JOBS if (sql := get_expected_sql(name))}
CASES = [*product(EXPECTED_SQL, ["sample", "awkward"]), *product(JOBS, ["empty"])]


def check(spark, data_dir: str, name: str, tables: str) -> None:
    if tables == "empty" and name in JOBS_REQUIRING_ROWS:
        with pytest.raises(EmptyInputError, match="barcodes"):
            JOBS[name](spark, data_dir)
    elif name in EXPECTED_SQL:
        assert_matches_sql(JOBS[name](spark, data_dir), EXPECTED_SQL[name], data_dir)
    else:
        assert JOBS[name](spark, data_dir).collect() == []


@pytest.fixture(scope="module")
def checks(request, spark, small_dir, awkward_dir, empty_dir):
    """Run the selected cases concurrently, since a single case leaves most cores idle, and yield their futures.

    The edge-case tables use a session configured to exercise every hot-key code path.
    """
    cluster_like_spark = spark.newSession()
    for key, value in CLUSTER_LIKE_SETTINGS.items():
        cluster_like_spark.conf.set(key, value)
    inputs = {
        "sample": (spark, small_dir),
        "awkward": (cluster_like_spark, awkward_dir),
        "empty": (spark, empty_dir),
    }
    selected = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(
                check, *inputs[case["tables"]], **case
            )
            for case in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_job_produces_expected_result(checks, name, tables):
    checks[name, tables].result()

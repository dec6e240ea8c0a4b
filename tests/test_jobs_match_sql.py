"""Compare each job that has a reference SQL query against that query on messy input data."""

import sys
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from hubweave import cli
from tests.support import assert_matches_sql, assert_scalable, before_each_write


def stated_sql(job) -> str | None:
    """Return the SQL constant named after the job in its sibling `sql` module, if any."""
    module = f"{sys.modules[job.__module__].__package__}.sql"
    return (
        getattr(import_module(module), job.__name__.upper(), None)
        if find_spec(module)
        else None
    )


@pytest.fixture(scope="module")
def results(spark, messy_dir, request):
    """Run the selected jobs concurrently; one job on this small dataset leaves most cores idle."""
    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.function is test_job_matches_its_sql
    ]
    with before_each_write(assert_scalable), ThreadPoolExecutor(max_workers=3) as pool:
        yield {job: pool.submit(job, spark, messy_dir) for job in selected_jobs}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "job", list(filter(stated_sql, cli.jobs())), ids=lambda job: job.__name__
)
def test_job_matches_its_sql(results, messy_dir, job):
    assert_matches_sql(results[job].result(), messy_dir, stated_sql(job))


def test_only_jobs_with_dedicated_tests_lack_reference_sql():
    assert {job.__name__ for job in cli.jobs() if not stated_sql(job)} == {
        "hub_load_keep_going",
        "stream_new_domains",
        "similar_company_names",
        "approx_distinct_per_tenant",
        "approx_name_overlap",
        "approx_price_quantiles",
        "approx_heavy_keys",
        "approx_known_domain_screen",
        "learn_account_closure",
        "learn_customer_channel",
        "learn_customer_linkage",
    }

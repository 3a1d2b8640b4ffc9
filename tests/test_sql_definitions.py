"""Tests that every query with an exact result matches its reference SQL definition."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from callsheet.plans import queries as plans
from callsheet.quality import queries as quality
from callsheet.reports import queries as reports
from callsheet.sources import queries as sources
from callsheet.sql_definitions import has_sql_definition, load_sql_definition
from callsheet.streaming import queries as streaming
from callsheet.sync import queries as sync
from tests.builders import LARGE_SCALE_SETTINGS
from tests.comparison import assert_matches_sql

QUERIES = {
    name: query
    for module in (sources, plans, quality, sync, reports, streaming)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and has_sql_definition(name)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample, awkward):
    """Run the selected comparisons in a thread pool, since a single one leaves most cores idle."""
    large_scale_session = spark.newSession()
    for setting in LARGE_SCALE_SETTINGS.items():
        large_scale_session.conf.set(*setting)
    setups = {"sample": (spark, sample), "awkward": (large_scale_session, awkward)}

    def compare(name, tables):
        session, input_dir = setups[tables]
        assert_matches_sql(
            QUERIES[name](session, input_dir), load_sql_definition(name), input_dir
        )

    pool = ThreadPoolExecutor(max_workers=4)
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    yield {
        item.name: pool.submit(compare, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_definition(request, comparisons, name, tables):
    comparisons[request.node.name].result()

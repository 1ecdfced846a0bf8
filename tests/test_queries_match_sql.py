"""Check that each named query matches its reference SQL, where one is defined."""

import importlib
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from holdback.plans.catalog import discover_queries
from tests.odd_tables import write_empty_tables, write_edge_case_tables
from tests.support import assert_matches_sql, data_dir

QUERIES = discover_queries()
REFERENCE_SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (
        sql := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}

# Use thresholds low enough that tiny tables have hot keys and are prefiltered or shuffled instead of broadcast.
LARGE_DATA_CONF = {
    "spark.holdback.hotKeyRows": 3,
    "spark.holdback.maxBroadcastBytes": 1_200,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}
SIZE_DEPENDENT_QUERIES = (
    "scoring_table",
    "account_snapshot_merge",
    "repeated_payment_ids",
    "metrics_by_company_type",
    "refunds_by_risk_in_force",
    "incremental_feature_upsert",
    "collateral_book_upsert",
    "stream_vendor_features",
    "stream_daily_refunds_by_type",
    "stream_collateral_updates",
    "stream_score_outcomes",
)


@pytest.fixture(scope="module", params=["warehouse", "odd rows", "no rows"])
def folder(request, tmp_path_factory):
    if request.param == "warehouse":
        return data_dir("sf0.001")
    if request.param == "no rows":
        return write_empty_tables(tmp_path_factory.mktemp("empty"))
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@contextmanager
def compared_side_by_side(request, spark, folder):
    """Run the selected tests' comparisons concurrently, since one query on tiny tables leaves most cores idle."""

    def compare_with_sql(name):
        assert_matches_sql(QUERIES[name](spark, folder), REFERENCE_SQL[name], folder)

    selected_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    pool = ThreadPoolExecutor(4)
    try:
        yield {name: pool.submit(compare_with_sql, name) for name in query_names}
    finally:
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def comparisons(request, spark, folder):
    with compared_side_by_side(request, spark, folder) as futures:
        yield futures


@pytest.fixture(scope="module")
def comparisons_as_if_large(request, spark, tmp_path_factory):
    session = spark.newSession()
    for key, value in LARGE_DATA_CONF.items():
        session.conf.set(key, str(value))
    with compared_side_by_side(
        request, session, write_edge_case_tables(tmp_path_factory.mktemp("odd"))
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_large_data_plan_matches_reference_sql(comparisons_as_if_large, name):
    comparisons_as_if_large[name].result()


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())

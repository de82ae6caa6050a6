"""Check that each query with a SQL spec matches the result of running that spec in DuckDB."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.catalog import get_queries
from tallyhouse.specs import spec_files
from tests.support import LARGE_DATA_CONF, assert_matches_spec, executed_plan

# The customer mart comparison excludes the run timestamp.
SPECS = {name: name for name in get_queries() if name in spec_files()} | {
    "customer_metrics": "buyer_metrics"
}

# Spark session config overrides for each dataset fixture.
SHOPS = {
    "sample_shop": {},
    "messy_shop": LARGE_DATA_CONF | {"spark.sql.session.timeZone": "Asia/Kathmandu"},
    "empty_shop": {},
}


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Run the selected cases concurrently, since single-threaded planning dominates small queries."""

    def run_query(name: str, shop: str, data_dir: str):
        session = spark.newSession()
        for key, value in SHOPS[shop].items():
            session.conf.set(key, str(value))
        result_df = get_queries()[name](session, data_dir).drop("last_updated")
        return result_df, result_df.toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [(params["name"], params["shop"]) for params in selected_params]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        case: pool.submit(run_query, *case, request.getfixturevalue(case[1]))
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SPECS)
@pytest.mark.parametrize("shop", SHOPS)
def test_query_matches_sql_spec(request, outcomes, name, shop):
    result_df, rows = outcomes[name, shop].result()
    assert_matches_spec(rows, SPECS[name], request.getfixturevalue(shop))
    plan = executed_plan(result_df)
    assert "Physical Plan" in plan
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
        if node in plan
    ]

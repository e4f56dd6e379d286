"""Test every plan on edge-case, typical and empty tables, against DuckDB reference SQL where available."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from stationflow.plans.registry import all_plans
from tests.support import assert_matches_sql, get_reference_sql

PLANS = all_plans()
REFERENCE_QUERIES = {
    name: sql for name, plan in PLANS.items() if (sql := get_reference_sql(plan))
}


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the plans for this module's selected tests concurrently, since a single plan leaves most cores idle."""

    def run_plan(name, data_dir):
        return PLANS[name](spark, data_dir).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [(params["name"], params["tables"]) for params in selected_params]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            (name, tables): pool.submit(run_plan, name, request.getfixturevalue(tables))
            for name, tables in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
@pytest.mark.parametrize("tables", ["odd_dir", "tiny_dir"])
def test_plan_matches_reference_sql(request, results, tables, name):
    assert_matches_sql(
        results[name, tables].result(),
        request.getfixturevalue(tables),
        REFERENCE_QUERIES[name],
    )


@pytest.mark.parametrize("name", PLANS)
@pytest.mark.parametrize("tables", ["empty_dir"])
def test_plan_returns_no_rows_for_empty_tables(results, tables, name):
    assert results[name, tables].result().num_rows == 0

"""Check that every plan with a DuckDB reference query matches its result on datasets with added edge case rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from curbside.plans.catalog import all_plans
from tests.odd_rows import copy_with_edge_case_rows
from tests.support import assert_matches_sql, get_reference_sql

EXACT_PLANS = {
    name: plan for name, plan in all_plans().items() if get_reference_sql(plan)
}
MAX_CONCURRENT_PLANS = 4


@pytest.fixture(scope="module")
def data_dir(data_root, tmp_path_factory):
    return copy_with_edge_case_rows(
        data_root / "sf0.01", tmp_path_factory.mktemp("datasets")
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Run the selected comparisons concurrently, since a single plan leaves most cores idle on these small datasets."""

    def compare_with_reference(plan_name: str) -> None:
        plan = EXACT_PLANS[plan_name]
        assert_matches_sql(
            plan(spark, str(data_dir)), get_reference_sql(plan), data_dir
        )

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_PLANS)
    yield {name: pool.submit(compare_with_reference, name) for name in selected_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_PLANS)
def test_plan_matches_reference_sql(comparisons, name):
    comparisons[name].result()

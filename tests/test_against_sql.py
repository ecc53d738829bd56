"""Compare every exact-result query with its DuckDB reference SQL on three datasets."""

from unittest.mock import patch

import pytest

from ovenroute.queries import all_queries, expected_sql
from ovenroute.sources.scratch import Workspace
from ovenroute.sources.stored import StoredTable
from tests.comparing import assert_matches_sql, nulls_first
from tests.together import start_concurrent_checks

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if expected_sql(name)]
DATASETS = ["sample_dir", "awkward_dir", "empty_dir"]

SORT_KEYS = {
    "customer_avg_distance": ["customer_id"],
    "customer_product_mix": ["customer_id", "pizza_name"],
    "delivery_report": ["customer_id"],
    "delivery_speed": ["runner_id", "order_id"],
    "order_prep_time": ["order_id"],
    "prep_time_by_size": ["num_pizzas"],
    "runner_pickup_time": ["runner_id"],
    "standard_ingredients": ["pizza_name"],
    "volume_by_hour": ["order_hour"],
    "volume_by_weekday": ["order_day"],
    "weekly_signups": ["week_start"],
}
FORBIDDEN_PLAN_NODES = ("CartesianProduct", "NestedLoopJoin", "EvalPython", "InPandas")


def check_plan(df) -> None:
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not [node for node in FORBIDDEN_PLAN_NODES if node in plan]


def with_plan_check(write):
    """Wrap a write method with a plan check, since a job's result only reads back what it wrote."""

    def wrapper(self, df):
        check_plan(df)
        return write(self, df)

    return wrapper


def check(spark, name: str, data_dir: str) -> None:
    result_df = QUERIES[name](spark, data_dir)
    check_plan(result_df)
    rows = assert_matches_sql(result_df, name, data_dir)
    keys = [
        nulls_first(row[column] for column in SORT_KEYS.get(name, [])) for row in rows
    ]
    assert keys == sorted(keys)


@pytest.fixture(scope="module")
def outcome(request, spark):
    data_dirs = {dataset: request.getfixturevalue(dataset) for dataset in DATASETS}
    with (
        patch.object(StoredTable, "_write", with_plan_check(StoredTable._write)),
        patch.object(Workspace, "store", with_plan_check(Workspace.store)),
    ):
        yield from start_concurrent_checks(
            request, lambda name, dataset: check(spark, name, data_dirs[dataset])
        )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("dataset", DATASETS)
def test_query_matches_reference_sql(outcome, name, dataset):
    outcome(name=name, dataset=dataset)

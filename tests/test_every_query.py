"""Check the invariants that apply to every query in the catalog."""

import re
from collections import defaultdict
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from casario.catalog import get_all_queries, get_crosscheck_sql
from casario.operators.sequences import SLICE_ROWS_CONFIG_KEY
from tests.support import append_rows, override_spark_conf

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if get_crosscheck_sql(name)]

# Matches Cartesian and nested loop joins, row-at-a-time Python UDFs and single-partition windows.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
    r"|Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition"
)

# Row counts of the queries that return a fixed set of rows even on empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "cleaning_job": 20,
    "column_profile": 34,
    "full_run": 11,
    "investment_concentration": 1,
    "null_key_audit": 15,
    "orphan_audit": 3,
    "quality_log": 20,
    "sql_reports_job": 5,
}


class QueryResult(NamedTuple):
    """A query's rows and the physical plans of its result and of every DataFrame it wrote."""

    rows: pa.Table
    plans: list[str]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_selected_queries(
    request, spark, data_dir: str
) -> dict[str, Future[QueryResult]]:
    """Concurrently run the queries of all selected tests that use the calling fixture.

    On small tables, runtime is dominated by the overhead of many tiny jobs, so this saves minutes.
    """
    plans = defaultdict(list)
    original_init = DataFrameWriter.__init__

    def capture_write_plan(writer: DataFrameWriter, df: DataFrame) -> None:
        plans[spark.sparkContext.getLocalProperty("query")].append(
            get_executed_plan(df)
        )
        original_init(writer, df)

    def run_query(name: str) -> QueryResult:
        spark.sparkContext.setLocalProperty("query", name)
        result = QUERIES[name](spark, data_dir)
        plans[name].append(get_executed_plan(result))
        return QueryResult(result.toArrow(), plans[name])

    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    query_names = [test.callspec.params["name"] for test in tests]
    with mock.patch.object(
        DataFrameWriter, "__init__", capture_write_plan
    ), ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(run_query, name) for name in dict.fromkeys(query_names)
        }


@pytest.fixture(scope="module")
def on_realistic_tables(request, spark, sample_dir):
    return run_selected_queries(request, spark, sample_dir)


@pytest.fixture(scope="module")
def on_untidy_tables(request, spark, untidy_dir):
    """Run with broadcast joins disabled and groups sliced, to exercise large-table code paths."""
    with override_spark_conf(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": "-1", SLICE_ROWS_CONFIG_KEY: "7"},
    ):
        return run_selected_queries(request, spark, untidy_dir)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, tmp_path_factory):
    return run_selected_queries(
        request, spark, append_rows(tmp_path_factory.mktemp("empty"))
    )


@pytest.mark.parametrize("name", QUERIES)
def test_runs_on_empty_tables(on_empty_tables, name):
    assert on_empty_tables[name].result().rows.num_rows == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )


@pytest.mark.parametrize("name", QUERIES)
def test_plans_have_no_unscalable_operators(on_realistic_tables, name):
    for plan in on_realistic_tables[name].result().plans:
        assert not UNSCALABLE_PLAN_PATTERN.search(plan)


@pytest.mark.parametrize(
    "name, expected",
    [
        ("top_municipalities", "TakeOrderedAndProject(limit=10"),
        (
            "top_municipalities",
            "ReadSchema: struct<id_municipio:bigint,valor_total:decimal(18,2)>",
        ),
        ("payments_by_stage", "EqualTo(status_pagamento,Pago)"),
        ("monthly_disbursement", "EqualTo(status_pagamento,Pago)"),
        ("project_risk", "PushedFilters: [In(situacao"),
    ],
)
def test_filters_columns_and_limits_are_pushed_down(spark, sample_dir, name, expected):
    assert expected in get_executed_plan(QUERIES[name](spark, sample_dir))

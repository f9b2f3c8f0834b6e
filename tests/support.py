"""Helpers for building small test tables and comparing results."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from casario.catalog import get_crosscheck_sql, shared_terms
from casario.schema import MONEY, SCHEMAS, get_column_types

FEED_START = datetime(2026, 5, 1, tzinfo=timezone.utc)


def feed_timestamp(hours: float) -> datetime:
    """Return the timestamp `hours` hours after the start of the change feeds."""
    return FEED_START + timedelta(hours=hours)


def make_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema.

    Omitted columns are null, and money columns accept any numeric type.
    """
    money_columns = {
        name for name, dtype in get_column_types(table).items() if dtype == MONEY
    }

    def coerce_value(name, value):
        return (
            Decimal(str(value))
            if name in money_columns and value is not None
            else value
        )

    assert all(row.keys() <= set(SCHEMAS[table].names) for row in rows)
    rows = [
        {name: coerce_value(name, value) for name, value in row.items()} for row in rows
    ]
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table]))


def make_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame from the rows with the named table's schema."""
    return spark.createDataFrame(make_arrow_table(table, rows), SCHEMAS[table])


def append_rows(folder: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each given table. Other missing tables are created empty."""
    for table in SCHEMAS:
        table_dir = folder / f"{table}.parquet"
        if table in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
            pq.write_table(
                make_arrow_table(table, tables.get(table, [])), table_dir / file_name
            )
    return str(folder)


def read_rows(data_dir: str, table: str) -> list[dict]:
    """Read all rows of an input table without Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(table)
    return connection


def query_duckdb(data_dir: str, query: str) -> list[tuple]:
    """Return the rows of a DuckDB query, which may use the definitions in ``shared_terms.sql``."""
    return connect_duckdb(data_dir).sql(shared_terms() + query).fetchall()


def collect_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, preserving row order."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def assert_same_rows(
    actual: DataFrame | list[tuple], expected: DataFrame | list[tuple]
) -> None:
    """Assert that the rows match, including duplicates, ignoring order and float rounding."""
    actual, expected = (
        sorted(rows if isinstance(rows, list) else collect_tuples(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    result: DataFrame | pa.Table, query_name: str, data_dir: str
) -> None:
    """Assert that the result's columns, types and rows match the query's cross-check SQL."""
    expected = (
        connect_duckdb(data_dir).sql(get_crosscheck_sql(query_name)).to_arrow_table()
    )
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert_same_rows(collect_tuples(actual), collect_tuples(expected))


def reference_connected_components(memberships: Iterable[tuple]) -> dict[int, set[int]]:
    """Map each node to its connected component, linking nodes that share a non-null value."""
    components, first_node_by_value = {}, {}
    for node, value in memberships:
        current = components.setdefault(node, {node})
        other = (
            current
            if value is None
            else components[first_node_by_value.setdefault(value, node)]
        )
        if other is not current:
            smaller, larger = sorted((current, other), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_rows(spark, action) -> int:
    """Run the action and count the rows read from files or caches across all its stages."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    first_job_id = context.dagScheduler().numTotalJobs()
    action()
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        tracker.getJobInfo, range(first_job_id, context.dagScheduler().numTotalJobs())
    )
    stages = {stage for job in jobs for stage in job.stageIds}
    tracked_stages = filter(tracker.getStageInfo, stages)
    return sum(
        context.statusStore().lastStageAttempt(stage).inputRecords()
        for stage in tracked_stages
    )


@contextmanager
def override_spark_conf(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def get_type_name(field: pa.Field) -> str:
        if pa.types.is_timestamp(field.type):
            return "timestamp"
        if pa.types.is_list(field.type):
            return f"list of {field.type.value_type}"
        return str(field.type)

    return [(field.name, get_type_name(field)) for field in table.schema]


def _sort_key(row: tuple) -> list:
    """Return a sort key that rounds floats, so rounding errors do not affect row order."""

    def value_key(value):
        if isinstance(value, float):
            value = float(f"{value:.9g}")
        return (0,) if value is None else (1, value)

    return [value_key(value) for value in row]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted

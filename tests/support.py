"""Helpers for comparing results."""

import importlib
import math
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa

from curbside.sources.datasets import ALL_DATASETS


def get_reference_sql(plan) -> str | None:
    """Return the reference DuckDB query for a plan, or None if it has none."""
    return getattr(
        importlib.import_module(f"{plan.__module__}_sql"), plan.__name__.upper(), None
    )


def run_sql(query: str, data_dir) -> pa.Table:
    """Run a DuckDB query against the datasets in ``data_dir``."""
    with duckdb.connect() as connection:
        for dataset in ALL_DATASETS:
            path = Path(data_dir) / f"{dataset.name}.parquet"
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {dataset.name} AS SELECT * FROM read_parquet('{file_pattern}')"
                )
        return connection.sql(query).to_arrow_table()


def collect_sorted_rows(result) -> list[tuple]:
    """Collect a DataFrame or Arrow table as sorted tuples, with nulls first and timestamps as naive UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = [
        column.cast(_strip_timezone(column.type)).to_pylist()
        for column in table.columns
    ]
    return sort_rows(zip(*columns, strict=True))


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_matches_sql(df, query: str, data_dir) -> None:
    """Assert that column names, types and rows match a DuckDB query, within floating-point tolerance."""
    actual = df.toArrow()
    expected = run_sql(query, data_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert actual_row == expected_row or all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


@contextmanager
def sql_settings(spark, settings: dict[str, str]):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_executed_plan(df) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df) -> int:
    """Execute a DataFrame and return the total number of shuffle records written."""
    df.collect()
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            nodes.append(node.plan())
        elif node_type == "ShuffleExchangeExec":
            total += node.metrics().apply("shuffleRecordsWritten").value()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return total


def parse_timestamp(text: str) -> datetime:
    """Parse an ISO timestamp without an offset as naive UTC, matching :func:`collect_sorted_rows`."""
    return datetime.fromisoformat(text)


def _strip_timezone(arrow_type: pa.DataType) -> pa.DataType:
    return pa.timestamp("us") if pa.types.is_timestamp(arrow_type) else arrow_type


def _get_column_types(table: pa.Table) -> list[tuple]:
    return [(field.name, _strip_timezone(field.type)) for field in table.schema]


def _close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted

"""Helpers for comparing Spark results with independently computed expected rows."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).to_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows of a result as tuples, preserving order."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def texts(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect columns (all by default) as sorted string tuples for comparison with literals."""
    selected_df = df.select(*columns or df.columns)
    rows = [
        tuple(None if value is None else str(value) for value in row)
        for row in collect_tuples(selected_df)
    ]
    return sorted(rows, key=lambda row: [value or "" for value in row])


def records(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dictionaries."""
    return run_duckdb(data_dir, f"FROM {table_name}").to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def collect_operator_metric(
    df: DataFrame, operator_prefix: str, metric: str
) -> list[int]:
    """Execute a query and return ``metric`` for each operator with the given name prefix."""
    df = df.select("*")
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    values = []
    while stack:
        node = stack.pop()
        name, children = node.nodeName(), node.children()
        if name.startswith(operator_prefix):
            values.append(node.metrics().apply(metric).value())
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        stack += map(children.apply, range(children.size()))
    return values


def assert_rows(actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match, ignoring order and allowing a small floating-point tolerance."""
    actual_rows = sorted(
        collect_tuples(actual) if isinstance(actual, DataFrame) else actual,
        key=_sort_key,
    )
    expected_rows = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the column names, types and rows match the DuckDB query result."""
    actual = df.toArrow()
    expected = run_duckdb(data_dir, sql)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_rows(collect_tuples(actual), collect_tuples(expected))


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        value for value in row if isinstance(value, float) and not math.isnan(value)
    ]


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b

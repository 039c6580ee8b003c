"""Helpers for comparing results with each other and with their reference SQL."""

import math
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from saleclock.catalog import get_reference_sql
from saleclock.sources.schemas import PARQUET_TABLES


def records(result: DataFrame | pa.Table) -> list[dict]:
    """Return the rows as dictionaries with timezone-aware timestamps."""
    return _as_arrow(result).to_pylist()


def rows_by_key(result: DataFrame | pa.Table, *key_cols: str) -> dict:
    """Index the rows by key, asserting that the key is unique."""
    rows = records(result)
    indexed = {
        tuple(r[k] for k in key_cols) if len(key_cols) > 1 else r[key_cols[0]]: r
        for r in rows
    }
    assert len(indexed) == len(rows), f"{key_cols} is not unique"
    return indexed


def sorted_tuples(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples with nulls first, optionally selecting only `columns`."""
    table = _as_arrow(result)
    table = table.select(columns) if columns else table
    is_float = [pa.types.is_floating(field.type) for field in table.schema]
    column_order = sorted(range(table.num_columns), key=is_float.__getitem__)

    def sort_key(value):
        return value is not None, repr(value) if isinstance(value, list) else value

    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [sort_key(row[i]) for i in column_order])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats to nine digits."""
    actual = _as_arrow(actual)
    expected = _as_arrow(expected)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    columns = actual.column_names
    for actual_row, expected_row in zip(sorted_tuples(actual), sorted_tuples(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, columns, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query over the tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in PARQUET_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def run_reference_query(name: str, data_dir: str) -> pa.Table:
    return run_sql(get_reference_sql(name), data_dir)


def physical_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def executed_plan(df: DataFrame) -> str:
    """Run the query and return the final adaptive query execution (AQE) plan."""
    df.collect()
    return physical_plan(df).split("== Initial Plan ==")[0]


def count_scanned_rows(df: DataFrame) -> int:
    """Run a shuffle-free query and return the number of rows read by its file scan."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).split("[")[0].split("<")[0])
        for field in table.schema
    ]


def _is_close(column: str, got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        # Tiny p-values must also meet a relative tolerance, loosened because distribution tails
        # amplify rounding error.
        if column.startswith("p_") and not math.isclose(
            got, wanted, rel_tol=1e-6, abs_tol=1e-300
        ):
            return False
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted

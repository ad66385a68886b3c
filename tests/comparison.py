"""Helpers for comparing Spark results with expected results from DuckDB or plain Python."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(statement: str, tables_dir: str | Path) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | pd.DataFrame
) -> None:
    """Assert that schemas and rows match, ignoring row order. Float tolerance is 1e-9; null and NaN are distinct."""
    actual = _as_arrow(actual)
    if isinstance(expected, pd.DataFrame):
        assert list(expected.columns) == actual.column_names
        expected = pa.Table.from_pandas(
            expected, _normalize_schema(actual), preserve_index=False
        )
    actual = _sort_table(actual)
    expected = _sort_table(_as_arrow(expected))
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                equal_nan=True,
            )
            matches &= (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        else:
            matches = np.array(
                actual_col.equals(expected_col)
                or [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ]
            )
        if not matches.all():
            row = int(matches.argmin())
            raise AssertionError(
                f"{name}: {actual[row:row + 1].to_pylist()} != {expected[row:row + 1].to_pylist()}"
            )


def physical_plan(df: DataFrame) -> str:
    """Return the formatted ``explain`` output. Avoids capturing stdout, which is not thread-safe."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sort_nulls_first(map(tuple, df.collect()))


def sort_nulls_first(rows) -> list[tuple]:
    """Sort tuples with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _as_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _normalize_schema(table: pa.Table) -> pa.Schema:
    utc = pa.timestamp("us", "UTC")
    return pa.schema(
        {
            field.name: utc if pa.types.is_timestamp(field.type) else field.type
            for field in table.schema
        }
    )


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first so that rounding errors do not misalign the rows."""
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.cast(_normalize_schema(table)).sort_by(
        [(field.name, "ascending") for field in fields]
    )

"""Helpers for comparing Spark results with DuckDB queries, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as conn:
        # Parquet statistics exclude NaN, so DuckDB may wrongly infer that a column has no NaNs.
        conn.sql("SET disabled_optimizers = 'statistics_propagation'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return conn.sql(query).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types, nulls and values match, with a tolerance for floats."""
    actual = _to_sorted_table(actual)
    expected = _to_sorted_table(expected)
    assert _columns(actual) == _columns(expected)
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls of {name} differ"
            arrays = (
                column.drop_null().to_numpy() for column in (actual_col, expected_col)
            )
            np.testing.assert_allclose(
                *arrays, 1e-9, 1e-7, equal_nan=False, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), f"{name} differs"


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    assert_same_rows(df, run_sql(query, data_dir))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])

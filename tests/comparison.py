"""Helpers for comparing a DataFrame with a DuckDB query over the same files."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from querytrail.schema import TABLE_SCHEMAS
from tests.builders import as_dicts


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                source = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {name} AS FROM read_parquet('{source}')")
        return pa.table(conn.sql(sql))


def _normalize_type(arrow_type: pa.DataType) -> pa.DataType:
    if pa.types.is_timestamp(arrow_type):
        return pa.timestamp("us")
    is_string = pa.types.is_large_string(arrow_type) or pa.types.is_string_view(
        arrow_type
    )
    return pa.string() if is_string else arrow_type


def _sorted_rows(table: pa.Table) -> tuple[pa.Schema, list[tuple]]:
    # Sort by float columns last so that rounding errors cannot reorder otherwise distinct rows.
    fields = sorted(
        table.schema, key=lambda field: (pa.types.is_floating(field.type), field.name)
    )
    schema = pa.schema([(field.name, _normalize_type(field.type)) for field in fields])
    table = table.select(schema.names).cast(schema)
    table = table.sort_by([(name, "ascending") for name in schema.names])
    return schema, [tuple(row.values()) for row in as_dicts(table)]


def _same_value(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_matches_sql(
    result_df: DataFrame, sql: str, data_dir: str, may_be_empty: bool = False
) -> None:
    """Assert that column names, order and types match the query, as do the rows in any order."""
    expected_table = run_sql(sql, data_dir)
    assert result_df.columns == expected_table.column_names, expected_table.column_names
    schema, rows = _sorted_rows(result_df.toArrow())
    expected_schema, expected_rows = _sorted_rows(expected_table)
    assert set(schema) == set(expected_schema), set(schema) ^ set(expected_schema)
    assert expected_rows or may_be_empty, "the input does not exercise the query"
    assert len(rows) == len(
        expected_rows
    ), f"{len(rows)} rows instead of {len(expected_rows)}"
    for row, expected in zip(rows, expected_rows):
        if row != expected:
            differences = {
                name: (left, right)
                for name, left, right in zip(schema.names, row, expected)
                if not _same_value(left, right)
            }
            assert not differences, f"{differences} in {row}"

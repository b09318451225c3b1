"""Compare a Spark result with a DuckDB query on column names, types and the multiset of rows."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {file.stem} AS FROM '{file}'")
    return connection


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``result_df`` matches the DuckDB query result, ignoring row order and floating-point rounding."""
    with connect(data_dir) as connection:
        expected = connection.sql(query).to_arrow_table()
    actual = result_df.toArrow()
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows

    sort_columns = sorted(
        actual.column_names,
        key=lambda name: pa.types.is_floating(actual.schema.field(name).type),
    )
    sort_order = [(name, "ascending") for name in sort_columns]
    actual, expected = actual.sort_by(sort_order), expected.sort_by(sort_order)
    for name in sort_columns:
        if not actual[name].equals(expected[name]):
            for index, (got, wanted) in enumerate(
                zip(actual[name].to_pylist(), expected[name].to_pylist())
            ):
                assert _values_match(
                    got, wanted
                ), f"{name} is {got!r}, not {wanted!r}, in {actual.slice(index, 1).to_pylist()}"


def _column_types(table: pa.Table) -> dict[str, pa.DataType]:
    return {field.name: field.type for field in table.schema}


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-13) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted

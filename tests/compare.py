"""Compare query results with expected results as Arrow tables, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tests.brute_force import table
from waveframe.queries.sql import build_query_sql


def run_sql(query, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(build_query_sql(query)))


def assert_matches_sql(actual, query, data_dir, tolerance=1e-8):
    """Assert that the rows, column order and column types match the DuckDB result."""
    expected = run_sql(query, data_dir)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected, tolerance)


def assert_matches_parts(actual, parts, tolerance=1e-8):
    expected = table(parts)
    if expected.empty:
        assert actual.num_rows == 0
        return
    assert sorted(actual.column_names) == sorted(expected.columns)
    columns = {
        field.name: pa.array(expected[field.name].tolist(), field.type)
        for field in actual.schema
    }
    assert_same_rows(actual, pa.table(columns), tolerance)


def assert_same_rows(actual, expected, tolerance=1e-8):
    assert actual.num_rows == expected.num_rows
    non_float_columns = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    actual, expected = (
        rows.sort_by([(name, "ascending") for name in non_float_columns])
        for rows in (actual, expected)
    )
    for name in non_float_columns:
        if not actual[name].equals(expected[name]):
            row_idx = next(
                i
                for i, pair in enumerate(zip(actual[name], expected[name]))
                if pair[0] != pair[1]
            )
            raise AssertionError(
                f"{name}: {actual.slice(row_idx, 1).to_pylist()} != {expected.slice(row_idx, 1).to_pylist()}"
            )
    for name in set(actual.column_names) - set(non_float_columns):
        assert pc.is_null(actual[name]).equals(
            pc.is_null(expected[name])
        ), f"{name}: nulls differ"
        np.testing.assert_allclose(
            actual[name], expected[name], rtol=1e-13, atol=tolerance, err_msg=name
        )

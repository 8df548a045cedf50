"""Helpers to compare Spark and DuckDB results by column, within floating-point tolerance."""

from __future__ import annotations

import duckdb
import numpy as np
import pyarrow as pa

from seqframe.sources.tables import SCHEMAS


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(conn.sql(query))


def fetch_rows(query: str, data_dir: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(query, data_dir).to_pylist()]


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not (pa.types.is_floating(field.type) or pa.types.is_nested(field.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_values(
            actual[name].combine_chunks(), expected[name].combine_chunks(), name
        )


def _assert_same_values(actual: pa.Array, expected: pa.Array, name: str) -> None:
    assert actual.is_null().equals(expected.is_null()), f"nulls of {name} differ"
    if pa.types.is_list(actual.type):
        assert actual.value_lengths().equals(
            expected.value_lengths()
        ), f"lengths of {name} differ"
        _assert_same_values(actual.flatten(), expected.flatten(), name)
        return
    assert actual.type == expected.type, f"{name} is {actual.type}, not {expected.type}"
    if pa.types.is_floating(actual.type):
        values = actual.drop_null(), expected.drop_null()
        np.testing.assert_allclose(*values, rtol=1e-9, atol=1e-10, err_msg=name)
    else:
        assert actual.equals(expected), f"values of {name} differ"

"""Helpers for building small test tables and comparing results."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

NAN, INF = math.nan, math.inf


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def write_table(data_dir: Path, name: str, schema: str, rows: Iterable[tuple]) -> str:
    """Write rows to ``<data_dir>/<name>.parquet`` and return the directory path."""
    pq.write_table(make_arrow_table(schema, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_records(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples, sorted in ascending order with nulls first."""
    records = (df.select(*columns) if columns else df).toArrow().to_pylist()
    return in_order(tuple(record.values()) for record in records)


def in_order(tuples: Iterable[tuple]) -> list[tuple]:
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    assert_same_table(df.toArrow(), run_sql(data_dir, sql))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables are equal, ignoring row order and comparing floats with a relative tolerance of 1e-9."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    expected = pa.table(
        {field.name: expected[field.name].cast(field.type) for field in actual.schema}
    )
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(scalar_fields, key=lambda f: pa.types.is_floating(f.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_values(name, actual[name], expected[name])


def _assert_same_values(
    name: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> None:
    if pa.types.is_list(actual.type):
        _assert_same_values(
            f"length of {name}",
            pc.list_value_length(actual),
            pc.list_value_length(expected),
        )
        _assert_same_values(name, pc.list_flatten(actual), pc.list_flatten(expected))
    elif pa.types.is_floating(actual.type):
        _assert_same_values(f"nulls of {name}", actual.is_null(), expected.is_null())
        np.testing.assert_allclose(
            actual.to_numpy(), expected.to_numpy(), rtol=1e-9, atol=1e-10, err_msg=name
        )
    elif not actual.equals(expected):
        mismatches = [
            pair
            for pair in zip(actual.to_pylist(), expected.to_pylist())
            if pair[0] != pair[1]
        ]
        raise AssertionError(
            f"{name} differs in {len(mismatches)} rows (actual, expected): {mismatches[:3]}"
        )


def make_ad_log_line(
    event_type: str = "win",
    ad_id: str = "a",
    time: str = "2017-03-14 05:01:00",
    idea: str = "7",
) -> str:
    """Build a synthetic tab-separated ad log line."""
    return "\t".join([time, "10.0.0.1", event_type, ad_id, idea, 'App/1 "beta'])

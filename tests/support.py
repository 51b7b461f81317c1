"""Helpers for building small tables and comparing results, ignoring row order and with a 1e-9 float tolerance."""

import io
import math
import re
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
    "array<struct<mid:bigint,score:double>>": pa.list_(
        pa.struct({"mid": pa.int64(), "score": pa.float64()})
    ),
}


def make_arrow_table(rows, schema: str) -> pa.Table:
    """Build an Arrow table from tuples and a Spark DDL schema string."""
    arrow_schema = pa.schema(
        (name, ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(", "))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Build a DataFrame from tuples and a DDL schema string."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_vector_df(spark: SparkSession, vectors: dict, key: str = "mid") -> DataFrame:
    """Build a ``key, features`` DataFrame from a mapping of id to vector."""
    rows = [(vector_id, list(vector)) for vector_id, vector in vectors.items()]
    return make_df(spark, rows, f"{key} bigint, features array<double>")


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Temporarily override session config, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def record_tile_input_sizes(monkeypatch, module) -> list[list[int]]:
    """Patch ``module.map_tiles`` to record the row count of each input on every call."""
    sizes, original = [], module.map_tiles

    def spy_map_tiles(input_dfs, *args):
        sizes.append([df.count() for df in input_dfs])
        return original(input_dfs, *args)

    monkeypatch.setattr(module, "map_tiles", spy_map_tiles)
    return sizes


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def plain(value):
    """Recursively convert rows, structs and lists to tuples."""
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(plain, value)) if isinstance(value, (list, tuple)) else value


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows of a DataFrame as plain tuples."""
    return [plain(row) for row in df.collect()]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert equal rows in any order, including duplicates. Each side may be a DataFrame or an iterable of tuples."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(plain, rows),
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(sql: str, data_dir) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in an in-process DuckDB over the Parquet tables in ``data_dir`` and return its columns and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if re.search(rf"\b{path.stem}\b", sql):
                connection.sql(
                    f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
                )
        relation = connection.sql(sql)
        return relation.columns, relation.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir) -> int:
    """Assert that the columns and rows of ``df`` match DuckDB's result for ``sql``, and return the row count."""
    columns, expected = run_sql(sql, data_dir)
    assert df.columns == columns
    assert_same_rows(df, expected)
    return len(expected)


def _row_sort_key(row):
    """Sort by exactly compared columns first, so floating-point error cannot pair up the wrong rows."""
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, tuple))
    ]
    return exact_values, [value for value in row if isinstance(value, float)], repr(row)


def _is_close(actual, expected, tolerance) -> bool:
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected

"""Helpers for comparing results and building small test tables."""

import math
from datetime import datetime
from operator import itemgetter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from worthline.sources.tables import EXPORT_TABLES, LOG_TABLES

DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}

parse_ts = datetime.fromisoformat


def write_parquet(path, rows, ddl):
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def collect_by_key(df, *keys):
    """Collect a DataFrame into a dict of rows, indexed by a unique single or composite key."""
    rows = df.collect()
    rows_by_key = {itemgetter(*keys)(row): row for row in rows}
    assert len(rows_by_key) == len(rows), f"{keys} is not a key"
    return rows_by_key


def connect(data_dir, tables=(*LOG_TABLES, *EXPORT_TABLES)):
    connection = duckdb.connect()
    for table in tables:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection


def _sort_key(row):
    exact_key = [
        (0,) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]
    return exact_key, [round(value, 6) for value in row if isinstance(value, float)]


def _is_close(left, right):
    if isinstance(left, float) and isinstance(right, (float, int)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that the rows match within floating-point tolerance, ignoring order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df, connection, sql):
    """Assert that a DataFrame has the same column names, types and rows as a DuckDB query."""
    expected = connection.sql(sql)
    types = [
        DUCKDB_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, types)), df.dtypes
    assert_same_rows(df.collect(), expected.fetchall())

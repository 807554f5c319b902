"""Helpers for comparing DataFrames with expected rows and DuckDB query results."""

from collections.abc import Iterable, Iterator
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ranktide.sources.tables import create_literal_df

RELATIVE_TOLERANCE = 1e-9

# Differences between nearly equal ranks carry the rounding error of the ranks themselves.
ABSOLUTE_TOLERANCE = 1e-15


def _sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    return _sort_nulls_first(
        map(tuple, (df.select(*columns) if columns else df).collect())
    )


def arrow_to_sorted_rows(table: pa.Table) -> list[tuple]:
    """Return an Arrow table's rows as sorted tuples, nulls first."""
    return _sort_nulls_first(
        zip(*(column.to_pylist() for column in table), strict=True)
    )


def create_edges_df(spark: SparkSession, pairs: Iterable[tuple]) -> DataFrame:
    """Create an edge DataFrame from literal ``(src, dst)`` pairs."""
    return create_literal_df(spark, "src bigint, dst bigint", pairs)


def by_id(df: DataFrame, column: str) -> dict:
    """Collect a column into a dict keyed by ``id``, asserting that IDs are unique."""
    rows = collect_sorted_rows(df, "id", column)
    assert len(rows) == len(dict(rows))
    return dict(rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the column names of each shuffle exchange in a DataFrame's physical plan."""

    def walk(node) -> Iterator[set[str]]:
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.executedPlan()
        if node.nodeName() == "Exchange":
            yield set(node.schema().fieldNames())
        for index in range(node.children().size()):
            yield from walk(node.children().apply(index))

    return list(walk(df._jdf.queryExecution().executedPlan()))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{table_path}')"
            )
        return connection.sql(sql).to_arrow_table()


def _normalize_table(table: pa.Table) -> pa.Table:
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table
    ]
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return pa.table(columns, table.column_names).sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and comparing floats within the tolerances."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        if pa.types.is_floating(actual[name].type):
            np.testing.assert_allclose(
                actual[name],
                expected[name],
                RELATIVE_TOLERANCE,
                ABSOLUTE_TOLERANCE,
                err_msg=name,
            )
        else:
            assert actual[name].equals(expected[name]), name

"""Schemas and readers for the Parquet tables in a data directory."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ranktide.plans.sizing import read_in_small_tasks

SCHEMAS = {
    "link_edges": "src bigint, dst bigint",
    "weighted_links": "src bigint, dst bigint, weight double",
    "adjacency_lines": "line_id bigint, file_name string, line_text string",
    "stored_ranks": "id bigint, rank_value double",
    "rank_tuple_lines": "line_id bigint, run_date date, line_text string",
    "state_snapshots": "id bigint, iteration int, inflow double, links array<bigint>",
    "snapshot_shards": (
        "shard_id bigint, iteration int, vertex_count bigint, dangling_mass double, committed_at timestamp"
    ),
    "link_changes": (
        "change_id bigint, src bigint, dst bigint, change_kind string, changed_at timestamp, received_at timestamp"
    ),
    "page_catalog": "id bigint, host_name string, url_path string",
    "topic_pages": "id bigint, topic string",
    "spam_labels": "id bigint, is_spam boolean",
}
_LINK_TABLES = ("link_edges", "weighted_links")


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path in ``data_dir``, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from ``data_dir``, using its declared schema if it has one."""
    path = get_table_path(data_dir, table_name)
    if table_name in _LINK_TABLES:
        return read_in_small_tasks(
            spark,
            lambda session: session.read.schema(SCHEMAS[table_name]).parquet(path),
        )
    reader = (
        spark.read.schema(SCHEMAS[table_name]) if table_name in SCHEMAS else spark.read
    )
    return reader.parquet(path)


def read_stored_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored rank vector as ``(id, rank)``."""
    return read_table(spark, data_dir, "stored_ranks").withColumnRenamed(
        "rank_value", "rank"
    )


def create_literal_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a small DataFrame, such as a run's counters, via Arrow so that reading it needs no Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(row_dicts, arrow_schema), schema)

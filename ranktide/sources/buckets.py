"""Parquet directories bucketed by key, so that a join on that key shuffles only the other side.

Spark supports bucketing only for catalog tables, so the directory is temporarily registered as an external
table while it is written or its scan is planned.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class BucketSpec(NamedTuple):
    """The key columns and bucket count for hash bucketing."""

    keys: Sequence[str]
    count: int

    def write(self, frame: DataFrame, path: str, **options: str) -> None:
        """Write one file per bucket. ``frame`` must already be partitioned to match this spec."""
        with _temp_table_name(frame.sparkSession) as table_name:
            frame.write.bucketBy(self.count, *self.keys).saveAsTable(
                table_name, "parquet", path=path, **options
            )

    def read(self, spark: SparkSession, path: str, schema: str) -> DataFrame:
        """Read the output of ``write``, preserving its bucketing."""
        bucket_clause = (
            f"CLUSTERED BY ({', '.join(self.keys)}) INTO {self.count} BUCKETS"
        )
        with _temp_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema}) USING parquet {bucket_clause} LOCATION {{path}}",
                path=path,
            )
            return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"ranktide_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")

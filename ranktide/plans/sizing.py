"""Task sizing that keeps the rows per task bounded as a link table grows.

Spark sizes tasks by bytes. A link takes about 6 bytes on disk, but about 100 in a hash table or sort buffer.
With the default settings, a task that groups or joins links grows with the table until it spills gigabytes.
"""

import math
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession

from ranktide.plans.scratch import MaterializedTable, keep
from ranktide.session import (
    GRAPH_SETTINGS,
    move_to_session,
    get_shuffle_partitions,
    clone_session,
)

TASK_ROWS_SETTING = "spark.ranktide.taskRows"
DEFAULT_TASK_ROWS = 1_000_000

_STORED_ROW_BYTES = 6
_SHUFFLED_ROW_BYTES = 16


def _get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def compute_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks needed for ``row_count`` rows at the configured rows per task."""
    return math.ceil(row_count / _get_rows_per_task(spark))


def estimate_read_tasks(frame: DataFrame) -> int:
    """Estimate the task count from the size of the files that ``frame`` reads. Does not trigger a Spark job."""
    leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    tables = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    )
    unknown_size = (
        frame.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    sizes = (table.relation().sizeInBytes() for table in tables)
    return compute_task_count(
        frame.sparkSession,
        sum(size for size in sizes if size != unknown_size) // _STORED_ROW_BYTES,
    )


def _create_sized_session(spark: SparkSession, task_count: int) -> SparkSession:
    if task_count <= 1:
        return spark
    conf = spark._jsparkSession.sessionState().conf()
    rows_per_task = _get_rows_per_task(spark)
    settings = {
        "spark.sql.files.maxPartitionBytes": min(
            conf.filesMaxPartitionBytes(), rows_per_task * _STORED_ROW_BYTES
        ),
        "spark.sql.files.openCostInBytes": min(
            conf.filesOpenCostInBytes(), rows_per_task * _STORED_ROW_BYTES // 32
        ),
        "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
        "spark.sql.shuffle.partitions": max(get_shuffle_partitions(spark), task_count),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": max(
            conf.numShufflePartitions(), task_count
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": rows_per_task
        * _SHUFFLED_ROW_BYTES,
    }
    return clone_session(
        spark, GRAPH_SETTINGS | {key: str(value) for key, value in settings.items()}
    )


def read_in_small_tasks(
    spark: SparkSession, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Return the result of ``read_fn``, read with small input splits.

    The split size comes from the session that reads the files, regardless of which session runs the job.
    """
    frame = read_fn(spark)
    sized_session = _create_sized_session(spark, estimate_read_tasks(frame))
    return (
        frame
        if sized_session is spark
        else move_to_session(read_fn(sized_session), spark)
    )


def with_small_tasks(frame: DataFrame) -> DataFrame:
    """Move ``frame`` to a session whose shuffle partition count is scaled to the input size."""
    return move_to_session(
        frame, _create_sized_session(frame.sparkSession, estimate_read_tasks(frame))
    )


def materialize_in_small_tasks(frame: DataFrame, **totals: Column) -> MaterializedTable:
    """Materialize ``frame`` like ``keep``, with tasks sized for grouping, joining or sorting links.

    The result is read back with small input splits.
    """
    materialized = keep(with_small_tasks(frame), **totals)
    return replace(
        materialized, frame=move_to_session(materialized.frame, frame.sparkSession)
    )

"""Graph iteration with one shuffle per step.

Links are partitioned by source once, and the vertex state is co-partitioned by id. Joining them
needs no shuffle, so only each step's pre-aggregated messages cross the network.
"""

import math
from collections.abc import Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ranktide.plans.scratch import MaterializedTable, checkpoint
from ranktide.plans.skew import HotKeys
from ranktide.session import (
    GRAPH_SETTINGS,
    SHUFFLE_CLEANUP_SETTINGS,
    move_to_session,
    clone_session,
)

PARTITION_ROWS_SETTING = "spark.ranktide.partitionRows"
DEFAULT_PARTITION_ROWS = 16_000_000
_MIN_PARTITION_ROWS = 50_000

_LOOP_SETTINGS = {
    **GRAPH_SETTINGS,
    **SHUFFLE_CLEANUP_SETTINGS,
    # Checkpoints lose their partitioning under adaptive execution, and their size estimates are unreliable.
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "false",
    # Broadcasting the values of hot sources may block until a whole step completes.
    "spark.sql.broadcastTimeout": "-1",
    # Every step is replanned, so minimize planning overhead.
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.lightweightPlanChangeValidation": "false",
    "spark.sql.ui.explainMode": "simple",
}


def choose_partition_count(spark: SparkSession, rows: int) -> int:
    """Choose one partition per core, fewer for small inputs, or several per core if needed to fit in memory."""
    cores = spark.sparkContext.defaultParallelism
    max_partition_rows = int(
        spark.conf.get(PARTITION_ROWS_SETTING, str(DEFAULT_PARTITION_ROWS))
    )
    partitions_per_core = math.ceil(rows / (cores * max_partition_rows))
    return max(
        2, min(cores * partitions_per_core, math.ceil(rows / _MIN_PARTITION_ROWS))
    )


class Loop:
    """Manage the partitioning, caches and checkpoints of an iterative computation over about ``rows`` rows.

    Queries run in a cloned session, so the caller's settings never change. Use it as a context manager
    to unpersist its caches on exit; DataFrames returned by ``result`` remain readable afterwards.
    """

    def __init__(
        self, spark: SparkSession, rows: int, partitions: int | None = None
    ) -> None:
        """If the links are already partitioned, pass their partition count as ``partitions`` to avoid a shuffle."""
        self.partitions = partitions or choose_partition_count(spark, rows)
        self._caller = spark
        self._session = clone_session(
            spark,
            _LOOP_SETTINGS | {"spark.sql.shuffle.partitions": str(self.partitions)},
        )
        self._pinned: list[DataFrame] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.close()

    def close(self) -> None:
        """Unpersist the cached DataFrames."""
        for frame in self._pinned:
            frame.unpersist()

    def partition(self, frame: DataFrame, *keys: str) -> DataFrame:
        """Move ``frame`` to the loop's session and repartition it by ``keys``, or round-robin if there are none."""
        return move_to_session(frame, self._session).repartition(self.partitions, *keys)

    def pin(self, frame: DataFrame, *keys: str) -> DataFrame:
        """Partition and cache an input that every step reads. Spark recomputes lost partitions from lineage."""
        partitioned = self.partition(frame, *keys)
        self._pinned.append(
            (partitioned.sortWithinPartitions(*keys) if keys else partitioned).persist()
        )
        return self._pinned[-1]

    def cut(
        self,
        frame: DataFrame,
        *,
        replaces: MaterializedTable | None = None,
        drop: Sequence[str] = (),
        **totals: Column,
    ) -> MaterializedTable:
        """Checkpoint a step's state to shared storage, then delete the state that it ``replaces``.

        ``totals`` are aggregates over ``frame``. Columns in ``drop`` are available to them but are not stored.
        """
        checkpointed = checkpoint(frame, drop, **totals)
        if replaces is not None:
            replaces.release()
        return checkpointed

    def result(self, frame: DataFrame) -> DataFrame:
        """Move ``frame`` back to the caller's session. It must read only materialized data."""
        return move_to_session(frame, self._caller)

    def _number_of(self, column: Column | str) -> Column:
        return F.pmod(F.hash(column), F.lit(self.partitions))

    def _one_key_per_partition(self) -> list[int]:
        """Find one key that hashes to each partition. Consecutive keys would leave a third of the partitions empty."""
        candidates = self._session.range(0, 64 * self.partitions, 1, 1).selectExpr(
            "int(id) AS key"
        )
        return sorted(
            key
            for _, key in candidates.groupBy(self._number_of("key"))
            .agg(F.min("key"))
            .collect()
        )


def gather(messages: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate ``messages`` by target vertex, returning one row per ``id``."""
    return messages.groupBy(F.col("dst").alias("id")).agg(*aggregates)


def attach(state: DataFrame, aggregated_messages: DataFrame) -> DataFrame:
    """Left join aggregated messages to the vertex state. Both sides are already partitioned by id."""
    return state.join(aggregated_messages.hint("shuffle_hash"), "id", "left")


class Fanout:
    """Links partitioned by ``src`` and cached once, so that every step can join vertex values to them.

    To avoid skew, links from hot sources are distributed evenly across all partitions instead, and
    the few hot source values are broadcast.
    """

    def __init__(self, loop: Loop, links: DataFrame, hot_sources: HotKeys) -> None:
        regular_links, hot_links = hot_sources.split(links, ["src"])
        self._hot_sources = hot_sources
        self._ordinary_links = loop.pin(regular_links, "src")
        self._hot_links = loop.pin(hot_links) if hot_sources else None

    def send(self, vertices: DataFrame) -> DataFrame:
        """Inner join the links to ``vertices`` on ``src == id``, adding the source vertex's columns."""
        sources = vertices.withColumnRenamed("id", "src")
        messages = self._ordinary_links.join(sources.hint("shuffle_hash"), "src")
        if self._hot_links is None:
            return messages
        _, hot_sources = self._hot_sources.split(sources, ["src"])
        return messages.unionByName(
            self._hot_links.join(F.broadcast(hot_sources), "src")
        )

"""Materialize intermediate results to shared storage, so that they survive executor loss.

Only paths created by this module are ever deleted: on release, when their ``scratch_scope`` exits, or at
the latest when the application exits.
"""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from ranktide.functions.columns import alias_columns
from ranktide.plans.filesystem import get_checkpoint_path, get_filesystem_and_path
from ranktide.session import (
    GRAPH_SETTINGS,
    SHUFFLE_CLEANUP_SETTINGS,
    move_to_session,
    clone_session,
)

# Parent of all scratch directories created by this process.
_OWN_FOLDER = f"ranktide-{uuid.uuid4().hex}"

_scoped_paths: ContextVar[list[str] | None] = ContextVar("made_in_scope", default=None)


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="ranktide-", ignore_cleanup_errors=True)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, made ready for checkpoints.

    Only a local master falls back to a temporary folder. On a cluster no executor could read such
    a folder, so a missing setting is an error there.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or _get_local_temp_dir().name)
    return configured_dir or sc.getCheckpointDir()


def _add_to_scope(path: str) -> str:
    if (tracked_paths := _scoped_paths.get()) is not None:
        tracked_paths.append(path)
    return path


def _delete(spark: SparkSession, path: str) -> None:
    filesystem, hadoop_path = get_filesystem_and_path(spark, path)
    filesystem.delete(hadoop_path, True)
    filesystem.cancelDeleteOnExit(hadoop_path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories and checkpoints that this thread created inside the block.

    Results read from scratch tables lazily, so write or collect them before the block ends.
    """
    tracked_paths: list[str] = []
    token = _scoped_paths.set(tracked_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in tracked_paths:
            _delete(spark, path)


def get_process_dir(spark: SparkSession) -> str:
    """Create and return this process's subdirectory of the shared directory. It is deleted on application exit."""
    process_dir = f"{get_shared_dir(spark).rstrip('/')}/{_OWN_FOLDER}"
    filesystem, hadoop_path = get_filesystem_and_path(spark, process_dir)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
    return process_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a new, unique path inside the shared directory."""
    return _add_to_scope(f"{get_process_dir(spark)}/{uuid.uuid4().hex}")


def with_totals(
    frame: DataFrame, **totals: Column
) -> tuple[DataFrame, Callable[[], dict[str, Any]]]:
    """Attach ``totals`` as observed metrics, computed during the DataFrame's next action.

    Call the returned function after that action. Write the DataFrame without another shuffle: Spark
    counts a retried task exactly once only in a job's final stage.
    """
    if not totals:
        return frame, dict
    observation = Observation()
    return frame.observe(observation, *alias_columns(totals)), lambda: observation.get


@dataclass(frozen=True)
class MaterializedTable:
    """A DataFrame that this run wrote to the shared directory, with the totals observed during the write."""

    frame: DataFrame
    totals: dict[str, Any]
    _path: str

    def release(self) -> None:
        """Delete the underlying files. ``frame`` must not be read afterwards."""
        _delete(self.frame.sparkSession, self._path)


def keep(frame: DataFrame, **totals: Column) -> MaterializedTable:
    """Materialize ``frame`` to a scratch table, truncating its lineage and giving it accurate size statistics."""
    return _store(frame, new_scratch_path(frame.sparkSession), **totals)


def _store(frame: DataFrame, path: str, /, **totals: Column) -> MaterializedTable:
    observed, get_totals = with_totals(frame, **totals)
    observed.write.option("parquet.enable.dictionary", "false").parquet(path)
    return MaterializedTable(
        frame.sparkSession.read.schema(frame.schema).parquet(path), get_totals(), path
    )


def materialize_with_scratch_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> MaterializedTable:
    """Materialize the result of ``compute``, then delete the intermediate scratch tables that it created."""
    path = new_scratch_path(spark)
    with scratch_scope(spark):
        return _store(compute(), path)


def materialize_with_shuffle_cleanup(
    frame: DataFrame, **totals: Column
) -> MaterializedTable:
    """Materialize ``frame``, then delete its shuffle files. Use instead of ``keep`` for large shuffles."""
    spark = frame.sparkSession
    materialized = keep(
        move_to_session(
            frame, clone_session(spark, GRAPH_SETTINGS | SHUFFLE_CLEANUP_SETTINGS)
        ),
        **totals,
    )
    return replace(materialized, frame=move_to_session(materialized.frame, spark))


def checkpoint(
    frame: DataFrame, drop: Sequence[str] = (), **totals: Column
) -> MaterializedTable:
    """Materialize ``frame`` as a reliable checkpoint, which unlike ``keep`` can preserve its partitioning.

    Columns in ``drop`` are available to ``totals`` but are not stored.
    """
    spark = frame.sparkSession
    get_shared_dir(spark)
    observed, get_totals = with_totals(frame, **totals)
    checkpointed = (observed.drop(*drop) if drop else observed).checkpoint()
    path = _add_to_scope(get_checkpoint_path(checkpointed))
    filesystem, hadoop_path = get_filesystem_and_path(spark, path)
    filesystem.deleteOnExit(hadoop_path)
    return MaterializedTable(checkpointed, get_totals(), path)

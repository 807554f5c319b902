"""PageRank jobs that read and write adjacency text, checkpointing every iteration so runs can be resumed."""

import hashlib
import logging
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranktide.functions.damping import DAMPING, check_damping, uniform_share
from ranktide.jobs.saved_run import IterationReport, CheckpointedRun, StateCheck
from ranktide.operators.graph import Graph
from ranktide.operators.link_lists import (
    build_adjacency,
    add_missing_targets,
    merge_slices,
    slice_records,
)
from ranktide.operators.ranking import check_iterations
from ranktide.operators.steps import apply_damping
from ranktide.plans.loop import choose_partition_count
from ranktide.plans.scratch import keep, scratch_scope
from ranktide.sources.adjacency import read_adjacency, write_adjacency
from ranktide.sources.commit_log import CommittedState, get_last_committed_state
from ranktide.sources.snapshots import Snapshots
from ranktide.sources.tables import read_table, get_table_path
from ranktide.sources.text import ListingSummary, RankTotals, summarize_files

logger = logging.getLogger(__name__)

# Approximate input bytes per link, used to choose a partition count before the links can be counted.
_LINK_BYTES = 8


class RunReport(NamedTuple):
    """Run summary: output totals, the number of checkpointed iterations reused, and a report per computed one."""

    totals: RankTotals
    reused: int
    iterations: list[IterationReport]


def rank_adjacency_files(
    spark: SparkSession,
    iterations: int,
    source: str,
    intermediate: str,
    output: str,
    *,
    vertex_count: int | None = None,
    damping: float = DAMPING,
    strict: bool = False,
    self_contained: bool = False,
    check_state: StateCheck | None = None,
) -> RunReport:
    """Run PageRank on the adjacency text in ``source`` and publish the result in the same format.

    The input supplies the initial ranks, so the output can seed the next run. Iterations are checkpointed
    under ``intermediate``. Links are saved there once, or with every iteration if ``self_contained`` is set.
    Invalid lines are written to ``<intermediate>/quarantine``; in ``strict`` mode they fail the job.
    Rerunning with the same files and arguments resumes after the last checkpoint.
    ``vertex_count`` overrides the computed vertex count ``N``.
    """
    check_iterations(iterations)
    listing = summarize_files(spark, source)
    snapshots = _snapshots_for(
        spark, listing, intermediate, vertex_count, damping, strict
    )
    with scratch_scope(spark):
        slices = _stored(
            snapshots,
            lambda: _read_slices(spark, source, intermediate, strict),
            listing,
            self_contained,
        )
        all_slices = add_missing_targets(slices, snapshots.link_partitions())
        with CheckpointedRun(
            all_slices, snapshots, range(iterations), damping, vertex_count
        ) as run:
            reports = run.iterate(check_state)
            return RunReport(
                _publish(merge_slices(run.slices(), "rank"), output),
                run.reused,
                reports,
            )


def propagate_files(
    spark: SparkSession,
    source: str,
    intermediate: str,
    *,
    damping: float = DAMPING,
    strict: bool = False,
) -> Snapshots:
    """Checkpoint only iteration 0 of ``rank_adjacency_files``: the links, undamped inflow and dangling mass."""
    snapshots = _snapshots_for(
        spark, summarize_files(spark, source), intermediate, None, damping, strict
    )
    with scratch_scope(spark):
        slices = keep(_read_slices(spark, source, intermediate, strict)).frame
        with CheckpointedRun(
            add_missing_targets(slices), snapshots, range(1), damping
        ) as run:
            run.iterate()
    return snapshots


def record_history(
    graph: Graph, iterations: int, intermediate: str, damping: float = DAMPING
) -> Snapshots:
    """Run PageRank from uniform initial ranks and checkpoint every iteration together with the links."""
    check_iterations(iterations)
    snapshots = Snapshots(graph.spark, intermediate, _run_fingerprint(uuid.uuid4()))
    with scratch_scope(graph.spark):
        slices = keep(build_adjacency(graph)).frame.withColumn(
            "rank", F.lit(uniform_share(graph.vertex_count))
        )
        with CheckpointedRun(slices, snapshots, range(iterations), damping) as run:
            run.iterate()
    return snapshots


def extend_run(
    spark: SparkSession, iterations: int, state: str, output: str
) -> RunReport:
    """Extend the latest run in the ``state`` directory to the given total number of ``iterations``.

    The original input is not needed: the last complete snapshot supplies the ranks, damping factor and vertex count.
    """
    check_iterations(iterations)
    snapshots = Snapshots.of_latest_run(spark, state)
    last = max(
        (iteration for iteration in snapshots.complete() if iteration < iterations),
        default=None,
    )
    if last is None:
        raise FileNotFoundError(
            f"None of the first {iterations} iterations is complete in {state}"
        )
    settings = snapshots.read(last).select("damping", "vertex_count").first() or (
        DAMPING,
        None,
    )
    with CheckpointedRun(
        snapshots.read_with_links(last), snapshots, range(last, iterations), *settings
    ) as run:
        reports = run.iterate()
        return RunReport(
            _publish(merge_slices(run.slices(), "rank"), output), last + 1, reports
        )


def finalize_state(
    spark: SparkSession, state: str, output: str, damping: float = DAMPING
) -> RankTotals:
    """Publish the ranks derived from the last complete iteration in the ``state`` directory.

    The directory contains either numbered snapshots, which store their own damping factor, or the
    ``state_snapshots`` and ``snapshot_shards`` tables of a sharded run.
    """
    snapshots = Snapshots.of_latest_run(spark, state)
    if completed_iterations := snapshots.complete():
        return _publish(snapshots.records(max(completed_iterations)), output)
    committed = _read_committed(spark, state)
    with scratch_scope(spark):
        materialized = keep(committed.records, count=F.count("*"))
        return _publish(
            apply_damping(
                materialized.frame,
                materialized.totals["count"],
                committed.dangling_mass,
                damping,
            ),
            output,
        )


def resume_sharded_run(
    spark: SparkSession,
    iterations: int,
    state: str,
    intermediate: str,
    output: str,
    *,
    damping: float = DAMPING,
    self_contained: bool = False,
) -> RunReport:
    """Resume a sharded run up to the given total number of ``iterations``, leaving ``state`` unmodified."""
    check_iterations(iterations)
    committed = _read_committed(spark, state)
    reused_count = 0 if committed.iteration is None else committed.iteration + 1
    remaining = range(reused_count, iterations) if reused_count else range(0)
    listing = summarize_files(spark, get_table_path(state, "state_snapshots"))
    snapshots = Snapshots(
        spark, intermediate, _run_fingerprint(listing.digest, reused_count, damping)
    )

    def build_ranked_slices() -> DataFrame:
        records = add_missing_targets(keep(committed.records).frame)
        return slice_records(
            apply_damping(
                records, records.count(), committed.dangling_mass, damping
            ).drop("inflow")
        )

    with scratch_scope(spark):
        slices = _stored(snapshots, build_ranked_slices, listing, self_contained)
        with CheckpointedRun(slices, snapshots, remaining, damping) as run:
            reports = run.iterate()
            return RunReport(
                _publish(merge_slices(run.slices(), "rank"), output),
                reused_count,
                reports,
            )


def _run_fingerprint(*inputs: object) -> str:
    return hashlib.sha256(repr(inputs).encode()).hexdigest()[:16]


def _snapshots_for(
    spark: SparkSession,
    source: ListingSummary,
    intermediate: str,
    vertex_count: int | None,
    damping: float,
    strict: bool,
) -> Snapshots:
    """Return the run's snapshots, fingerprinted by input and settings so only a matching run resumes from them."""
    check_damping(damping)
    if vertex_count is not None and vertex_count < 1:
        raise ValueError(f"vertex_count must be at least 1, not {vertex_count}")
    return Snapshots(
        spark,
        intermediate,
        _run_fingerprint(source.digest, vertex_count, damping, strict),
    )


def _stored(
    snapshots: Snapshots,
    make_slices: Callable[[], DataFrame],
    source: ListingSummary,
    self_contained: bool,
) -> DataFrame:
    """Materialize the run's initial slices. They are reused on restart unless the run is self-contained."""
    if self_contained:
        return keep(make_slices()).frame
    if snapshots.links() is None:
        snapshots.save_links(
            make_slices(),
            choose_partition_count(snapshots.spark, source.size // _LINK_BYTES),
        )
    return snapshots.links()


def _read_slices(
    spark: SparkSession, source: str, intermediate: str, strict: bool
) -> DataFrame:
    return slice_records(
        read_adjacency(spark, source, f"{intermediate}/quarantine", strict)
    )


def _read_committed(spark: SparkSession, state: str) -> CommittedState:
    committed = get_last_committed_state(
        read_table(spark, state, "state_snapshots"),
        read_table(spark, state, "snapshot_shards"),
    )
    if committed.iteration is None:
        logger.warning("No iteration in %s is complete", state)
    return committed


def _publish(records: DataFrame, output: str) -> RankTotals:
    totals = write_adjacency(records, output)
    logger.info(
        "Total rank of the %d vertices in %s: %r",
        totals.vertices,
        totals.path,
        totals.total_rank,
    )
    return totals

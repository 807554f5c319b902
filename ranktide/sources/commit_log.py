"""Read and audit the state table and commit log of a sharded run.

The state table has ``(id, iteration, inflow, links)`` rows, which retried writes may duplicate. The commit log
has one row per iteration and shard, with ``committed_at`` set once the shard has finished.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranktide.functions.columns import sum_if, sum_or_zero
from ranktide.functions.lines import SENTINEL


class CommittedState(NamedTuple):
    """One iteration's ``(id, inflow, links)`` records and dangling mass. Empty if ``iteration`` is None."""

    iteration: int | None
    dangling_mass: float
    records: DataFrame


def get_last_committed_state(state: DataFrame, commit_log: DataFrame) -> CommittedState:
    """Return the deduplicated state of the latest iteration whose shards have all committed."""
    last_committed = (
        commit_log.groupBy("iteration")
        .agg(
            F.every(F.isnotnull("committed_at")).alias("finished"),
            sum_or_zero("dangling_mass").alias("mass"),
        )
        .filter("finished")
        .orderBy(F.desc("iteration"))
        .first()
    )
    iteration, dangling_mass = (
        (last_committed.iteration, last_committed.mass)
        if last_committed
        else (None, 0.0)
    )
    records = (
        state.filter(
            (F.col("iteration") == F.lit(iteration)) & (F.col("id") != SENTINEL)
        )
        .dropDuplicates(["id"])
        .select(
            "id",
            "inflow",
            F.filter("links", lambda link: link != SENTINEL).alias("links"),
        )
    )
    return CommittedState(iteration, dangling_mass, records)


def audit_snapshots(state: DataFrame, commit_log: DataFrame) -> DataFrame:
    """Reconcile the commit log with the stored state and flag which iterations are safe to resume from."""
    is_committed = F.isnotnull("committed_at")
    log_totals = commit_log.groupBy("iteration").agg(
        F.count("*").alias("shards"),
        F.count_if(is_committed).alias("committed_shards"),
        sum_if(is_committed, "vertex_count").alias("expected_vertices"),
        sum_if(is_committed, "dangling_mass").alias("dangling_mass"),
    )
    state_totals = (
        state.groupBy("iteration", "id")
        .agg(F.count("*").alias("copies"), F.max("inflow").alias("inflow"))
        .groupBy("iteration")
        .agg(
            F.sum("copies").alias("stored_rows"),
            F.count("*").alias("vertices"),
            F.sum("inflow").alias("inflow"),
        )
    )
    count_columns = [
        "shards",
        "committed_shards",
        "expected_vertices",
        "stored_rows",
        "vertices",
    ]
    return (
        log_totals.join(state_totals, "iteration", "full")
        .fillna(0, count_columns)
        .select(
            "iteration",
            *count_columns,
            (F.zeroifnull("inflow") + F.zeroifnull("dangling_mass")).alias(
                "total_mass"
            ),
            F.expr(
                "shards > 0 AND committed_shards = shards AND vertices = expected_vertices"
            ).alias("usable"),
        )
    )

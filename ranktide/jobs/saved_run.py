"""Checkpointed power iteration: each iteration starts from the snapshot saved by the previous one."""

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranktide.functions.columns import max_or_zero, step_literal, sum_if, sum_or_zero
from ranktide.functions.damping import uniform_share
from ranktide.operators.ranking import RankSpec, advance
from ranktide.plans.loop import Fanout, Loop
from ranktide.plans.skew import find_hot_keys_from_counts
from ranktide.sources.snapshots import Snapshots
from ranktide.sources.tables import create_literal_df

logger = logging.getLogger(__name__)

# Validation hook, called with the iteration number and state before saving. Raising aborts the run.
StateCheck = Callable[[int, DataFrame], None]


class IterationReport(NamedTuple):
    """Metrics for one iteration. Dangling mass is measured on its input, rank statistics on its output."""

    iteration: int
    vertices: int
    contributions: int
    dangling_mass: float
    min_rank: float | None
    max_rank: float | None
    total_rank: float
    l1_change: float


def build_report_table(
    spark: SparkSession, reports: Sequence[IterationReport]
) -> DataFrame:
    """Build a DataFrame of run metrics with one row per iteration."""
    schema = (
        "iteration int, vertices bigint, contributions bigint, dangling_mass double, "
        "min_rank double, max_rank double, total_rank double, l1_change double"
    )
    return create_literal_df(spark, schema, reports)


class CheckpointedRun:
    """Runs ``iterations`` over stored, ranked adjacency list ``slices``. Use as a context manager.

    Resumes after the leading iterations already saved in ``snapshots``; ``reused`` is their count.
    ``vertex_count`` overrides the computed ``N``.
    """

    def __init__(
        self,
        slices: DataFrame,
        snapshots: Snapshots,
        iterations: range,
        damping: float,
        vertex_count: int | None = None,
    ) -> None:
        completed = snapshots.complete()
        self.reused = next(
            (i for i, iteration in enumerate(iterations) if iteration not in completed),
            len(iterations),
        )
        self._remaining = iterations[self.reused :]
        self._snapshots = snapshots
        self._self_contained = snapshots.links() is None
        self._vertices = _ranked_vertices(
            snapshots.read(iterations[self.reused - 1]) if self.reused else slices
        )
        actual_vertex_count, link_count, max_out_degree, self._dangling_mass = (
            self._vertices.agg(
                F.count("*"),
                sum_or_zero("out_degree"),
                max_or_zero("out_degree"),
                sum_if(F.col("out_degree") == 0, "rank"),
            ).first()
        )
        self._surfer = RankSpec(
            F.lit(uniform_share(vertex_count or actual_vertex_count)), damping=damping
        )
        self._run_figures = {
            "vertex_count": F.lit(vertex_count or actual_vertex_count).cast("bigint"),
            "damping": F.lit(float(damping)),
        }
        self._loop = Loop(
            snapshots.spark,
            actual_vertex_count + link_count,
            snapshots.link_partitions(),
        )
        hot_sources = find_hot_keys_from_counts(
            self._vertices, ["id"], "out_degree", max_out_degree
        )
        self._fanout = Fanout(
            self._loop, slices.selectExpr("id AS src", "part", "links"), hot_sources
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._loop.close()

    def iterate(self, check_state: StateCheck | None = None) -> list[IterationReport]:
        """Run and checkpoint the remaining iterations. Each is a single Spark job that also collects its metrics."""
        is_vertex = F.col("part") == 0
        metric_exprs = {
            "vertices": F.count_if(is_vertex),
            "contributions": sum_if(is_vertex, "out_degree"),
            "min_rank": F.min("rank"),
            "max_rank": F.max("rank"),
            "total_rank": sum_if(is_vertex, "rank"),
            "l1_change": sum_or_zero(
                F.when(is_vertex, F.abs(F.col("rank") - F.col("rank_before")))
            ),
            "next_mass": sum_if(F.col("out_degree") == 0, "rank"),
        }
        reports = []
        for iteration in self._remaining:
            state = self._next_state(iteration)
            if check_state:
                check_state(iteration, state)
            metrics = self._snapshots.save(iteration, state, **metric_exprs)
            next_mass = metrics.pop("next_mass")
            reports.append(
                IterationReport(iteration, dangling_mass=self._dangling_mass, **metrics)
            )
            logger.info("Saved %s", reports[-1])
            self._vertices, self._dangling_mass = (
                _ranked_vertices(self._snapshots.read(iteration)),
                next_mass,
            )
        self._remaining = range(0)
        return reports

    def slices(self) -> DataFrame:
        """Return the adjacency list slices with the current ranks. Read them inside the ``with`` block."""
        return self._with_links(self._loop.partition(self._vertices, "id"))

    def _with_links(self, vertices: DataFrame) -> DataFrame:
        return self._fanout.send(vertices).withColumnRenamed("src", "id")

    def _next_state(self, iteration: int) -> DataFrame:
        vertices = self._loop.partition(self._vertices, "id")
        updated = advance(self._fanout, vertices, {self._surfer: self._dangling_mass})
        state = (
            self._with_links(updated)
            if self._self_contained
            else updated.withColumn("part", F.lit(0))
        )
        metadata_cols = {
            "iteration": step_literal(iteration),
            "dangling_mass": step_literal(self._dangling_mass),
        }
        return state.withColumnRenamed("rank_inflow", "inflow").withColumns(
            metadata_cols | self._run_figures
        )


def _ranked_vertices(slices: DataFrame) -> DataFrame:
    return slices.filter("part = 0").select("id", "out_degree", "rank")

"""Jobs that run PageRank on an edge table from uniform initial ranks and publish ``(id,rank)`` text."""

import logging

from pyspark.sql import DataFrame, SparkSession

from ranktide.functions.damping import DAMPING, base_rank
from ranktide.operators.graph import Graph
from ranktide.operators.ranking import PowerIteration, check_iterations
from ranktide.operators.steps import add_sentinel
from ranktide.plans.scratch import scratch_scope
from ranktide.sources.chains import chain_edges
from ranktide.sources.rank_tuples import write_rank_tuples
from ranktide.sources.text import RankTotals

logger = logging.getLogger(__name__)


def publish_edge_ranks(
    edges: DataFrame,
    iterations: int,
    output: str,
    *,
    vertices: DataFrame | None = None,
    weight: str | None = None,
    damping: float = DAMPING,
    strict: bool = False,
    emit_sentinel: bool = False,
) -> RankTotals:
    """Compute and publish ranks for all vertices in ``edges`` and ``vertices``, superseding any earlier output.

    ``weight`` names the edge weight column used to distribute a page's rank across its out-links. An invalid
    weight is treated as 0, or fails the job if ``strict`` is set. ``emit_sentinel`` adds a line for id 0, ranked
    as if every dangling vertex linked to it. That value is not a real rank and is excluded from the total.
    """
    check_iterations(iterations)
    with scratch_scope(edges.sparkSession):
        graph = (
            Graph.weighted(edges, weight, vertices, strict=strict)
            if weight
            else Graph.from_edges(edges, vertices)
        )
        ranks, sentinel_rank = _rank_with_sentinel(graph, iterations, damping)
        if emit_sentinel and graph.vertex_count:
            ranks = add_sentinel(ranks, sentinel_rank)
        totals = write_rank_tuples(ranks, output)
    logger.info(
        "Total rank of the %d vertices in %s: %r",
        totals.vertices,
        totals.path,
        totals.total_rank,
    )
    return totals


def _rank_with_sentinel(
    graph: Graph, iterations: int, damping: float
) -> tuple[DataFrame, float]:
    """Return ``(id, rank)`` rows and the rank the sentinel would have given the last iteration's dangling mass."""
    sentinel_rank = 0.0
    with graph.loop() as loop:
        power_iteration = PowerIteration.plain(loop, graph, damping)
        for _ in range(iterations):
            dangling_mass = power_iteration.dangling_mass()
            sentinel_rank = (
                base_rank(graph.vertex_count, dangling_mass, damping)
                + damping * dangling_mass
            )
            power_iteration.step()
        return loop.result(power_iteration.state.select("id", "rank")), sentinel_rank


def publish_chain_ranks(
    spark: SparkSession, k: int, iterations: int, output: str
) -> RankTotals:
    """Generate the graph of ``k`` chains and publish its ranks, including the sentinel line."""
    return publish_edge_ranks(
        chain_edges(spark, k), iterations, output, emit_sentinel=True
    )

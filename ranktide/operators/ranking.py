"""PageRank by power iteration. All fixed-iteration runs share the same loop implementation.

Each iteration updates all ranks synchronously::

    inflow(v) = sum over links u -> v of rank(u) / out_degree(u)
    D         = sum of the ranks of vertices without out-links
    rank(v)   = jump(v) * (1 - damping + damping * D) + damping * inflow(v)

In standard PageRank, the teleport probability ``jump`` is ``1/N`` for each of the ``N`` vertices.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any, Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranktide.functions.columns import step_literal, sum_if, sum_or_zero
from ranktide.functions.damping import (
    DAMPING,
    check_damping,
    damped_rank,
    uniform_share,
    teleport_mass,
)
from ranktide.operators.graph import Graph
from ranktide.plans.blocks import Block, BlockLoop, figure
from ranktide.plans.loop import Fanout, Loop, attach, gather
from ranktide.plans.scratch import keep
from ranktide.sources.tables import create_literal_df

# Each rank spec adds a column to the state and the messages, so long lists of specs are batched into several passes.
SURFERS_PER_PASS = 16


class RankSpec:
    """Specification of a score vector stored in column ``name``. Multiple specs share each pass over the links.

    ``jump`` is a vertex's teleport probability, and also its initial score unless ``start`` is given. Each link
    contributes its source's score times the link column ``weight``, divided by the vertex column ``out_weight``.
    """

    def __init__(
        self,
        jump: Column,
        name: str = "rank",
        *,
        start: Column | None = None,
        damping: float = DAMPING,
        weight: str | None = None,
        out_weight: str = "out_degree",
    ) -> None:
        check_damping(damping)
        self.name = name
        self._jump = jump
        self._damping = damping
        self._inflow = F.zeroifnull(f"{name}_received")
        contribution = F.col(f"{name}_share")
        self.start = (jump if start is None else start).alias(name)
        self.share = F.try_divide(name, out_weight).alias(f"{name}_share")
        self.received = F.sum(
            contribution * F.col(weight) if weight else contribution
        ).alias(f"{name}_received")
        self.before = F.col(name).alias(f"{name}_before")
        self.inflow = self._inflow.alias(f"{name}_inflow")
        self.dangling_mass = sum_if(F.col(out_weight) == 0, name)

    def next_score(self, dangling_mass: float) -> Column:
        """Return the updated score expression, given the ``dangling_mass`` at the start of the iteration."""
        teleport_total = step_literal(teleport_mass(dangling_mass, self._damping))
        return damped_rank(
            self._inflow, self._jump, teleport_total, self._damping
        ).alias(self.name)


def uniform_rank_spec(
    graph: Graph,
    damping: float = DAMPING,
    name: str = "rank",
    start: Column | None = None,
) -> RankSpec:
    """Create a rank spec with a uniform teleport distribution over the graph's vertices."""
    return RankSpec(
        F.lit(uniform_share(graph.vertex_count)),
        name,
        start=start,
        damping=damping,
        weight=graph.weight,
    )


def check_iterations(iterations: int) -> None:
    """Raise ``ValueError`` unless ``iterations`` is a non-negative integer."""
    if not isinstance(iterations, int) or iterations < 0:
        raise ValueError(
            f"iterations must be a whole number of 0 or more, not {iterations}"
        )


def advance(
    fanout: Fanout, state: DataFrame, dangling_masses: Mapping[RankSpec, float]
) -> DataFrame:
    """Apply one iteration to ``state``, adding ``x_before`` and ``x_inflow`` for each score column ``x``.

    The rows of ``fanout`` must hold their targets in a ``dst`` column or a ``links`` array.
    """
    specs = list(dangling_masses)
    messages = fanout.send(state.select("id", *(spec.share for spec in specs)))
    if "links" in messages.columns:
        messages = messages.withColumn("dst", F.explode("links"))
    return attach(state, gather(messages, *(spec.received for spec in specs))).select(
        *_other_columns(state, specs),
        *(column for spec in specs for column in (spec.before, spec.inflow)),
        *(spec.next_score(mass) for spec, mass in dangling_masses.items()),
    )


def _other_columns(vertices: DataFrame, specs: Sequence[RankSpec]) -> list[str]:
    score_cols = {spec.name for spec in specs}
    return [name for name in vertices.columns if name not in score_cols]


class PowerIteration:
    """Power iteration state for one or more rank specs on a graph, advanced one iteration at a time.

    Each iteration is one Spark job with one shuffle, which also sums the dangling mass for the next iteration.
    ``vertices`` is the graph's vertex table plus any additional columns the specs require.
    """

    def __init__(
        self, loop: Loop, graph: Graph, vertices: DataFrame, specs: Sequence[RankSpec]
    ) -> None:
        self._loop = loop
        self._fanout = Fanout(loop, graph.links, graph.hot_sources)
        self._surfers = specs
        self._masses = {f"{spec.name}_dangling": spec.dangling_mass for spec in specs}
        initial_state = vertices.select(
            *_other_columns(vertices, specs), *(spec.start for spec in specs)
        )
        self._state = loop.cut(loop.partition(initial_state, "id"), **self._masses)

    @classmethod
    def plain(cls, loop: Loop, graph: Graph, damping: float = DAMPING) -> Self:
        """Create a standard PageRank iteration with ``rank`` initialized to ``1/N``."""
        return cls(
            loop,
            graph,
            graph.vertices.drop("in_degree"),
            [uniform_rank_spec(graph, damping)],
        )

    @property
    def state(self) -> DataFrame:
        """The vertex columns and current scores. Only valid until the next step."""
        return self._state.frame

    def dangling_mass(self, name: str = "rank") -> float:
        """Return the total score of the dangling vertices at the start of the next iteration."""
        return self._state.totals[f"{name}_dangling"]

    def step(
        self, update: Mapping[str, Column] | None = None, /, **metrics: Column
    ) -> dict[str, Any]:
        """Run one iteration and return the values of ``metrics``, aggregated over the output of ``advance``.

        ``update`` maps other vertex columns to expressions over that same output.
        """
        dangling_masses = {
            spec: self.dangling_mass(spec.name) for spec in self._surfers
        }
        next_state = advance(self._fanout, self.state, dangling_masses)
        if update:
            next_state = next_state.withColumns(dict(update))
        temp_cols = [
            f"{spec.name}_{suffix}"
            for spec in self._surfers
            for suffix in ("before", "inflow")
        ]
        self._state = self._loop.cut(
            next_state, replaces=self._state, drop=temp_cols, **self._masses, **metrics
        )
        return {name: self._state.totals[name] for name in metrics}


def run_power_iteration(
    graph: Graph,
    specs: Sequence[RankSpec],
    iterations: int,
    vertices: DataFrame | None = None,
) -> DataFrame:
    """Return the vertices with one score column per spec. Pass ``vertices`` if the specs need additional columns."""
    check_iterations(iterations)
    with graph.loop() as loop:
        solver = PowerIteration(
            loop, graph, graph.vertices if vertices is None else vertices, specs
        )
        for _ in range(iterations):
            solver.step()
        return loop.result(solver.state)


def rank(graph: Graph, iterations: int, damping: float = DAMPING) -> DataFrame:
    """Return ``(id, out_degree, in_degree, rank)`` after a fixed number of PageRank iterations from ``1/N``."""
    return run_power_iteration(graph, [uniform_rank_spec(graph, damping)], iterations)


def rank_from(
    graph: Graph, ranks: DataFrame, iterations: int, damping: float = DAMPING
) -> DataFrame:
    """Warm-start PageRank from an earlier graph's ``(id, rank)`` and return ``(id, start_rank, rank)``.

    Vertices missing from ``ranks`` start at ``1/N``, and the initial ranks are normalized to sum to 1.
    """
    raw_rank = F.coalesce("rank", F.lit(uniform_share(graph.vertex_count))).alias(
        "start_rank"
    )
    unnormalized = keep(
        graph.vertices.join(ranks, "id", "left").select("id", "out_degree", raw_rank),
        total=sum_or_zero("start_rank"),
    )
    initial_state = unnormalized.frame.withColumn(
        "start_rank", F.col("start_rank") / unnormalized.totals["total"]
    )
    ranked = run_power_iteration(
        graph,
        [uniform_rank_spec(graph, damping, start=F.col("start_rank"))],
        iterations,
        initial_state,
    )
    unnormalized.release()
    return ranked.drop("out_degree")


def _rank_change() -> Column:
    return F.abs(F.col("rank") - F.col("rank_before"))


def rank_until_settled(
    graph: Graph, tolerance: float = 1e-5, damping: float = DAMPING
) -> tuple[DataFrame, int]:
    """Run PageRank until the L1 change is below ``tolerance``, and return ``(id, rank)`` and the iteration count.

    Each iteration's change is at most ``damping`` times the previous one, which guarantees convergence. This can
    take dozens of iterations, enough to amortize the cost of partitioning the graph into blocks.
    """
    if tolerance <= 0 or damping >= 1:
        raise ValueError(
            "Ranks settle only with a tolerance above 0 and a damping below 1"
        )
    jump = uniform_share(graph.vertex_count)
    metrics = {name: sum_or_zero(figure(name)) for name in ("dangling_mass", "change")}
    with BlockLoop(graph, sums_only=True) as loop:
        state = loop.cut(
            loop.advance(
                graph.vertices.select("id"), partial(_init_uniform_ranks, jump)
            ),
            **metrics,
        )
        iterations = 0
        while not iterations or state.totals["change"] >= tolerance:
            step = partial(
                _update_ranks,
                jump,
                teleport_mass(state.totals["dangling_mass"], damping),
                damping,
            )
            state = loop.cut(loop.advance(state.frame, step), replaces=state, **metrics)
            iterations += 1
        schema = f"id {loop.id_type}, rank double"
        ranks = keep(
            loop.rows(
                state.frame,
                lambda block: {"id": block["ids"], "rank": block["rank"]},
                schema,
            )
        )
        state.release()
        return loop.result(ranks.frame), iterations


def _send_contributions(block: Block, ranks: np.ndarray) -> None:
    degrees = block["out_degree"].astype(np.float64)
    block.keep("rank", ranks)
    block.report(dangling_mass=ranks[degrees == 0].sum())
    block.spread(np.divide(ranks, degrees, out=np.zeros(len(ranks)), where=degrees > 0))


def _init_uniform_ranks(jump: float, block: Block) -> None:
    _send_contributions(block, np.full(len(block["ids"]), jump))


def _update_ranks(jump: float, jumping: float, damping: float, block: Block) -> None:
    ranks = jump * jumping + damping * block.inflow()
    block.report(change=np.abs(ranks - block["rank"]).sum())
    _send_contributions(block, ranks)


def trace_iterations(
    graph: Graph, iterations: int, damping: float = DAMPING
) -> DataFrame:
    """Return one row per iteration with its input dangling mass, output rank statistics and convergence metrics."""
    check_iterations(iterations)
    metrics = {
        "total_rank": F.sum("rank"),
        "max_rank": F.max("rank"),
        "l1_change": F.sum(_rank_change()),
        "max_change": F.max(_rank_change()),
    }
    with graph.loop() as loop:
        solver = PowerIteration.plain(loop, graph, damping)
        rows = [
            (iteration, solver.dangling_mass(), *solver.step(**metrics).values())
            for iteration in range(iterations if graph.vertex_count else 0)
        ]
    return create_literal_df(
        graph.spark,
        "iteration int, dangling_mass double, total_rank double, max_rank double, l1_change double, max_change double",
        rows,
    )

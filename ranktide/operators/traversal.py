"""Frontier-based graph traversals that run to convergence. Only vertices that just changed send messages.

Most of a web graph is reached within a few hops, and the rest may take hundreds. A traversal therefore prunes
settled vertices as it goes, and adds shortcut links to skip long chains.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranktide.functions.columns import alias_columns
from ranktide.operators.graph import Graph
from ranktide.operators.shortcuts import with_bridges, with_doubled_links
from ranktide.plans.loop import Fanout, Loop, attach, gather
from ranktide.plans.scratch import keep
from ranktide.plans.skew import HotKeys, find_hot_keys

# A frontier of up to this many vertices takes two hops per checkpoint. A larger one takes one, because
# the first hop may be computed more than once.
SMALL_FRONT = 20_000

# Pruning fewer vertices than this is not worth the cost of repartitioning the remaining links.
MIN_LEFT_BEHIND = 200_000

# A traversal that is still active after this many hops is probably following long chains.
HOPS_BEFORE_SHORTCUTS = 24


@dataclass(frozen=True, eq=False)
class TraversalStep:
    """The message aggregation and state update for one hop of a traversal.

    The links of ``active`` vertices, joined to their source's state and filtered by ``sends``, are
    aggregated per target into ``arrivals``. ``update`` computes the changed state columns from a vertex's
    current state and those aggregates, which are null if it received no messages. A link's ``length`` is 1,
    except for links that ``add_shortcuts`` adds when the traversal is slow to converge.

    A vertex is ``settled`` if no later hop along non-shortcut links can change it. The traversal stops early
    when the aggregate ``done`` over the other vertices is true.
    """

    arrivals: Mapping[str, Column]
    update: Mapping[str, Column]
    active: Column = field(default_factory=lambda: F.col("active"))
    sends: Column = field(default_factory=lambda: F.lit(True))
    settled: Column = field(default_factory=lambda: F.lit(False))
    done: Column = field(default_factory=lambda: F.lit(False))
    add_shortcuts: Callable[[DataFrame], DataFrame] | None = with_bridges

    def hop(self, fanout: Fanout, state: DataFrame) -> DataFrame:
        """Return the vertex state after one hop."""
        aggregates, updated_columns = self._named_columns
        messages = fanout.send(state.filter(self.active)).filter(self.sends)
        unchanged_columns = [name for name in state.columns if name not in self.update]
        return attach(state, gather(messages, *aggregates)).select(
            *unchanged_columns, *updated_columns
        )

    @cached_property
    def _named_columns(self) -> tuple[list[Column], list[Column]]:
        return alias_columns(self.arrivals), alias_columns(self.update)


def spread(
    graph: Graph, start: DataFrame, wave: TraversalStep, hops: float = math.inf
) -> DataFrame:
    """Return the state of the vertices in ``start`` once none is active, or after at least ``hops`` hops."""
    links = graph.links.withColumn("length", F.lit(1))
    return _travel(
        links,
        graph.hot_sources,
        graph.vertex_count + graph.link_count,
        start,
        wave,
        hops,
    )


def _travel(
    links: DataFrame,
    hot_sources: HotKeys,
    rows: int,
    start: DataFrame,
    wave: TraversalStep,
    hops: float,
) -> DataFrame:
    """Run the traversal, recursing on the unfinished vertices once pruning or adding shortcuts is worthwhile."""
    is_finished = wave.settled & ~wave.active
    metric_exprs = {
        "size": F.count("*"),
        "front": F.count_if(wave.active),
        "finished": F.count_if(is_finished),
    }
    with Loop(start.sparkSession, rows) as loop:
        fanout = Fanout(loop, links, hot_sources)
        state, hop_count = (
            loop.cut(loop.partition(start, "id"), done=wave.done, **metric_exprs),
            0,
        )
        while True:
            metrics = state.totals
            if not metrics["front"] or metrics["done"] or hop_count >= hops:
                return loop.result(state.frame)
            needs_shortcuts = wave.add_shortcuts and hop_count >= HOPS_BEFORE_SHORTCUTS
            if needs_shortcuts or metrics["finished"] >= max(
                MIN_LEFT_BEHIND, metrics["size"] / 2
            ):
                break
            next_state = state.frame
            for _ in range(2 if metrics["front"] <= SMALL_FRONT else 1):
                next_state, hop_count = wave.hop(fanout, next_state), hop_count + 1
            state = loop.cut(next_state, replaces=state, done=wave.done, **metric_exprs)
        unfinished = state.frame.filter(~is_finished)
        remaining_links = keep(fanout.send(unfinished.select("id")), count=F.count("*"))
    links = loop.result(remaining_links.frame)
    rows = remaining_links.totals["count"] + metrics["size"] - metrics["finished"]
    if needs_shortcuts:
        links = wave.add_shortcuts(links)
        wave = replace(wave, add_shortcuts=None, settled=F.lit(False))
        hot_sources = find_hot_keys(links, ["src"])
    remaining_state = _travel(
        links, hot_sources, rows, loop.result(unfinished), wave, hops - hop_count
    )
    remaining_links.release()
    return loop.result(state.frame.filter(is_finished)).unionByName(remaining_state)


def compute_shortest_distances(graph: Graph, sources: DataFrame) -> DataFrame:
    """Return ``(id, hops, nearest_id)``: the distance from the nearest source and its id, the smallest on ties.

    Both are null for unreachable vertices.
    """
    candidate = F.col("offer")
    is_reached = F.isnotnull("hops")
    is_improvement = candidate.isNotNull() & (
        ~is_reached | (candidate < F.struct("hops", "nearest_id"))
    )
    relaxation_step = TraversalStep(
        arrivals={
            "offer": F.min(
                F.struct((F.col("hops") + F.col("length")).alias("hops"), "nearest_id")
            )
        },
        update={
            "hops": F.least("hops", "offer.hops"),
            "nearest_id": F.when(is_improvement, candidate["nearest_id"]).otherwise(
                F.col("nearest_id")
            ),
            "active": is_improvement,
        },
        settled=is_reached,
    )
    is_source = F.isnotnull("nearest_id")
    initial_state = graph.vertices.join(
        sources.selectExpr("id", "id AS nearest_id").distinct(), "id", "left"
    ).select(
        "id",
        F.when(is_source, 0).alias("hops"),
        "nearest_id",
        is_source.alias("active"),
    )
    return spread(graph, initial_state, relaxation_step).select(
        "id", "hops", "nearest_id"
    )


def compute_dead_end_layers(graph: Graph) -> DataFrame:
    """Return ``(id, layer)`` for vertices that reach no cycle; ``layer`` is the longest path to a dangling vertex."""
    # A message received over a shortcut resolves all of the vertex's remaining out-links.
    remaining_degree = F.col("waiting")
    removed_count = F.when(F.col("longest") > 1, remaining_degree).otherwise(
        F.zeroifnull("peeled")
    )
    peeling_step = TraversalStep(
        arrivals={
            "peeled": F.count("*"),
            "longest": F.max("length"),
            "deepest": F.max(F.expr("layer + length")),
        },
        update={
            "waiting": remaining_degree - removed_count,
            "layer": F.greatest("layer", "deepest"),
            "active": remaining_degree.between(1, removed_count),
        },
        settled=remaining_degree <= 0,
        add_shortcuts=with_doubled_links,
    )
    initial_state = graph.vertices.selectExpr(
        "id", "out_degree AS waiting", "0 AS layer", "out_degree = 0 AS active"
    )
    return (
        spread(graph.reversed(), initial_state, peeling_step)
        .filter(remaining_degree <= 0)
        .select("id", "layer")
    )

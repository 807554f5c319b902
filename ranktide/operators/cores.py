"""K-core decomposition by iteratively tightening upper bounds (Montresor, De Pellegrini and Miorandi, 2013).

A vertex's bound starts at its degree and decreases to the largest ``k`` such that ``k`` neighbours have a bound of
at least ``k``. All values of ``k`` converge together. A bound can only drop through levels that another bound has
just dropped through, so the active range narrows with each iteration, reducing message size and computation.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranktide.functions.columns import sum_or_zero
from ranktide.operators.components import weak_components
from ranktide.operators.graph import PAIR, Graph
from ranktide.plans.blocks import Block, BlockLoop, figure, downcast_counts
from ranktide.plans.scratch import keep, materialize_with_scratch_cleanup
from ranktide.plans.skew import GroupTotals

# If bounds are still decreasing after this many more iterations, and the update count has barely dropped in
# recent ones, the updates are probably propagating along chains at one vertex per iteration.
STEPS_BETWEEN_CASCADES = 24
_STEPS_TO_HALVE = 12


class _BoundRange(NamedTuple):
    """The active range: only bounds in ``(floor, ceiling]`` can still decrease, and never below ``floor``."""

    floor: int
    ceiling: int


def core_numbers(graph: Graph) -> DataFrame:
    """Return ``(id, core_number)`` for an undirected graph: the largest ``k`` whose ``k``-core contains the vertex."""
    totals = {
        "falling": sum_or_zero(figure("falling")),
        "floor": F.min(figure("floor")),
        "ceiling": F.max(figure("ceiling")),
    }
    # A k-core has more than k vertices with at least k links each, so k is at most sqrt(link_count).
    levels = _BoundRange(0, math.isqrt(graph.link_count))
    with BlockLoop(graph) as loop:
        state = loop.cut(
            loop.advance(graph.vertices.select("id"), partial(_start, levels))
        )
        update_counts, cascade_interval = [], STEPS_BETWEEN_CASCADES
        while True:
            state = loop.cut(
                loop.advance(state.frame, partial(_lower_bounds, levels)),
                replaces=state,
                **totals,
            )
            if not state.totals["falling"]:
                break
            levels = _BoundRange(
                int(state.totals["floor"]), int(state.totals["ceiling"])
            )
            update_counts.append(state.totals["falling"])
            if len(update_counts) >= cascade_interval and 2 * update_counts[-1] > max(
                update_counts[-_STEPS_TO_HALVE:]
            ):
                schema = f"id {loop.id_type}, announced bigint, fallen boolean"
                tight = keep(
                    loop.rows(state.frame, partial(_tight_vertices, levels), schema)
                )
                limits = materialize_with_scratch_cleanup(
                    graph.spark, partial(_cascade, graph, loop.result(tight.frame))
                )
                state_with_limits = state.frame.union(
                    loop.advance(limits.frame, _store_limits)
                )
                state = loop.cut(
                    loop.advance(state_with_limits, partial(_apply_limits, levels)),
                    replaces=state,
                )
                was_effective = (
                    limits.frame.count() > STEPS_BETWEEN_CASCADES * update_counts[-1]
                )
                update_counts, cascade_interval = [], (
                    STEPS_BETWEEN_CASCADES if was_effective else 4 * cascade_interval
                )
                tight.release()
                limits.release()
        result = keep(
            loop.rows(
                state.frame, _core_number_columns, f"id {loop.id_type}, core_number int"
            )
        )
        state.release()
        return loop.result(result.frame)


def _start(levels: _BoundRange, block: Block) -> None:
    _send_bounds(levels, block, np.minimum(block["out_degree"], levels.ceiling))


def _core_number_columns(block: Block) -> dict[str, np.ndarray]:
    return {"id": block["ids"], "core_number": block["bound"]}


def _send_bounds(levels: _BoundRange, block: Block, bounds: np.ndarray) -> None:
    """Send each vertex's bound to its neighbours. Hubs receive only a histogram of their neighbours' bounds."""
    block.keep("bound", downcast_counts(bounds))
    clipped_bounds = downcast_counts(np.clip(bounds, *levels))
    block.send_copies("heard", clipped_bounds)
    sizes = block["funnel_sizes"]
    stride = levels.ceiling + 1
    bins, counts = np.unique(
        np.repeat(np.arange(len(sizes)) * stride, sizes)
        + clipped_bounds[block["funnel_rim"]],
        return_counts=True,
    )
    hub_idx = bins // stride
    split_sizes = np.diff(
        np.searchsorted(hub_idx, np.cumsum(block["funnel_sizes_shares"])), prepend=0
    )
    for name, values in (
        ("hub", block["funnel_hubs"][hub_idx]),
        ("hub_level", bins % stride),
        ("hub_count", counts),
    ):
        block.send(name, values, split_sizes)


def _count_support(
    levels: _BoundRange, block: Block, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the active vertices, their supporting neighbour counts, and how much each bound decreases."""
    is_active = (bounds > levels.floor) & (bounds <= levels.ceiling)
    # Each active vertex has a histogram of neighbour bounds: one bin per level, from its own bound to floor + 1.
    num_bins = np.where(is_active, bounds - levels.floor, 0)
    offsets = np.cumsum(num_bins) - num_bins

    def assign_bins(
        vertices: np.ndarray, neighbour_bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        valid_idx = np.flatnonzero(neighbour_bounds > levels.floor)
        valid_idx = valid_idx[is_active[vertices[valid_idx]]]
        receivers = vertices[valid_idx]
        return (
            offsets[receivers]
            + np.maximum(bounds[receivers] - neighbour_bounds[valid_idx], 0),
            valid_idx,
        )

    non_hub_bins, _ = assign_bins(
        block["fan_rim"], np.repeat(block["heard"], block["fan_sizes"])
    )
    hub_bins, valid_idx = assign_bins(block.positions(block["hub"]), block["hub_level"])
    counts = np.bincount(non_hub_bins, minlength=num_bins.sum())
    np.add.at(counts, hub_bins, block["hub_count"][valid_idx])
    vertices = np.flatnonzero(is_active)
    starts = offsets[vertices]
    lengths = num_bins[vertices]
    cumulative_support = np.cumsum(counts)
    cumulative_support -= np.repeat(
        cumulative_support[starts] - counts[starts], lengths
    )
    required_support = np.repeat(bounds[vertices] + starts, lengths) - np.arange(
        len(counts)
    )
    return (
        vertices,
        counts[starts],
        np.add.reduceat(cumulative_support < required_support, starts, dtype=np.int64),
    )


def _lower_bounds(levels: _BoundRange, block: Block) -> None:
    bounds = block["bound"].astype(np.int64)
    vertices, _, decrements = _count_support(levels, block, bounds)
    updated = vertices[decrements > 0]
    decrements = decrements[decrements > 0]
    if len(updated):
        block.report(
            falling=len(updated),
            floor=(bounds[updated] - decrements).min(),
            ceiling=bounds[updated].max(),
        )
    bounds[updated] -= decrements
    _send_bounds(levels, block, bounds)


def _tight_vertices(levels: _BoundRange, block: Block) -> dict[str, np.ndarray]:
    bounds = block["bound"].astype(np.int64)
    vertices, support, decrements = _count_support(levels, block, bounds)
    is_tight = support <= bounds[vertices]
    tight = vertices[is_tight]
    return {
        "id": block["ids"][tight],
        "announced": bounds[tight],
        "fallen": decrements[is_tight] > 0,
    }


def _store_limits(block: Block) -> None:
    block.keep("doomed", block.positions(block["id"]))
    block.keep("limit", block["limit"])


def _apply_limits(levels: _BoundRange, block: Block) -> None:
    bounds = block["bound"].astype(np.int64)
    bounds[block["doomed"]] = block["limit"]
    _send_bounds(levels, block, bounds)


def _cascade(graph: Graph, tight: DataFrame) -> DataFrame:
    """Return ``(id, limit)`` for vertices whose bound is guaranteed to decrease in later iterations.

    A ``tight`` vertex has no excess support, so its bound decreases as soon as a neighbour's equal bound does. One
    decrease therefore cascades through an entire connected component of tight vertices with the same bound.
    """
    links = graph.at_both_ends(graph.links.filter("src < dst"), tight).filter(
        "src_announced = dst_announced"
    )
    members = keep(
        weak_components(Graph.from_links(keep(links.select(*PAIR)).frame)).join(
            tight, "id"
        )
    ).frame
    components = GroupTotals(
        members, ["component_id"], "members", F.bool_or("fallen").alias("doomed")
    )
    return (
        components.attach(members)
        .filter("doomed")
        .selectExpr("id", "announced - 1 AS limit")
    )

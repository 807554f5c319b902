"""Weakly and strongly connected components, rank traps and bow-tie decomposition.

Both component algorithms run in phases on a shrinking graph. The first phase propagates from a single
high-degree pivot, which removes the giant component of a web graph in about one pass over its
links. In later phases every vertex propagates a hashed label. ``xxhash64`` is a bijection on 64-bit
values, so labels never collide.
"""

import itertools
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranktide.functions.columns import sum_or_zero
from ranktide.operators.graph import PAIR, Graph
from ranktide.operators.traversal import TraversalStep, spread
from ranktide.plans.scratch import keep
from ranktide.plans.skew import GroupTotals, find_hot_keys, skew_aware_join

_HOPS_PER_CONTRACTION = 4


def _hashed_label(phase: int) -> Column:
    return F.xxhash64(F.lit(phase), "id")


def _is_label_lowered(label_col: str, candidate_col: str) -> Column:
    return ~F.least(label_col, candidate_col).eqNullSafe(F.col(label_col))


def _min_label_wave() -> TraversalStep:
    """Build a traversal step in which each vertex keeps the minimum ``label`` it has seen."""
    return TraversalStep(
        arrivals={"offered": F.min("label")},
        update={
            "label": F.least("label", "offered"),
            "active": _is_label_lowered("label", "offered"),
        },
    )


def _bidirectional_min_label_wave() -> TraversalStep:
    """Build a step that tracks the minimum label of ancestors (``upstream``) and descendants (``downstream``)."""
    forward = F.col("forward")
    return TraversalStep(
        active=F.col("new_upstream") | F.col("new_downstream"),
        sends=F.when(forward, F.col("new_upstream")).otherwise(F.col("new_downstream")),
        arrivals={
            "above": F.min(F.when(forward, F.col("upstream"))),
            "below": F.min(F.when(~forward, F.col("downstream"))),
        },
        update={
            "upstream": F.least("upstream", "above"),
            "downstream": F.least("downstream", "below"),
            "new_upstream": _is_label_lowered("upstream", "above"),
            "new_downstream": _is_label_lowered("downstream", "below"),
        },
    )


def _propagate_bidirectional(
    graph: Graph, label: Column, step: TraversalStep
) -> DataFrame:
    """Propagate each non-null ``label`` in both directions and return ``(id, upstream, downstream)``."""
    initial_state = graph.vertices.select(
        "id",
        label.alias("upstream"),
        label.alias("downstream"),
        label.isNotNull().alias("new_upstream"),
        label.isNotNull().alias("new_downstream"),
    )
    return spread(graph.two_way(), initial_state, step).select(
        "id", "upstream", "downstream"
    )


def _propagate_from_pivot(
    graph: Graph, pivot: int | None, *, component_only: bool
) -> DataFrame:
    """Propagate from ``pivot`` in both directions, optionally stopping once its strong component is known."""
    from_pivot = F.isnotnull("upstream")
    to_pivot = F.isnotnull("downstream")
    step = replace(_bidirectional_min_label_wave(), settled=from_pivot & to_pivot)
    if component_only:
        # The component is the intersection of the forward and backward reachable sets. It is complete once one
        # traversal has finished and the other's frontier has left the set that the first one visited.
        forward = F.col("new_upstream")
        backward = F.col("new_downstream")
        done = (F.count_if(backward | (forward & to_pivot)) == 0) | (
            F.count_if(forward | (backward & from_pivot)) == 0
        )
        step = replace(step, done=done)
    return _propagate_bidirectional(
        graph, F.when(F.col("id") == F.lit(pivot), F.col("id")), step
    )


def _select_pivot(graph: Graph) -> int | None:
    """Return the vertex most likely to be in the giant component, or ``None`` if the graph is empty."""
    degree_product = F.col("out_degree").cast("double") * F.col("in_degree")
    top_vertex = graph.vertices.orderBy(degree_product.desc(), "id").first()
    return top_vertex.id if top_vertex else None


def _assign_component_ids(members: DataFrame) -> DataFrame:
    """Map ``(id, phase, label)`` rows to a component id (the minimum vertex id) and component size."""
    members = keep(members).frame
    components = GroupTotals(
        members, ["phase", "label"], "component_size", F.min("id").alias("component_id")
    )
    return components.attach(members).select("id", "component_id", "component_size")


def weak_components(graph: Graph) -> DataFrame:
    """Return ``(id, component_id, component_size)`` for the connected components, ignoring link direction.

    Each phase contracts vertices that share a label after a few hops. Paths shrink by a constant factor
    per phase, so the number of phases is logarithmic in the length of the longest path.
    """
    return _assign_component_ids(_merge_neighbourhoods(graph, phase=0))


def _merge_neighbourhoods(graph: Graph, phase: int) -> DataFrame:
    """Contract the graph recursively into ``(id, phase, label)``, with one ``(phase, label)`` per weak component."""
    own_label = _hashed_label(phase)
    is_source = F.lit(True) if phase else F.col("id") == F.lit(_select_pivot(graph))
    initial_state = graph.vertices.select(
        "id", F.when(is_source, own_label).alias("label"), is_source.alias("active")
    )
    propagated = spread(
        graph.two_way(), initial_state, _min_label_wave(), _HOPS_PER_CONTRACTION
    )
    labels = keep(
        propagated.withColumn("label", F.coalesce("label", own_label)),
        front=F.count_if("active"),
    )
    phase_labels = labels.frame.select("id", F.lit(phase).alias("phase"), "label")
    if phase and not labels.totals["front"]:
        return phase_labels
    contracted_links = keep(
        graph.at_both_ends(graph.links, labels.frame.select("id", "label"))
        .filter("src_label <> dst_label")
        .selectExpr(
            "least(src_label, dst_label) AS src",
            "greatest(src_label, dst_label) AS dst",
        )
        .distinct(),
        count=F.count("*"),
    )
    if not contracted_links.totals["count"]:
        return phase_labels
    final_labels = keep(
        _merge_neighbourhoods(Graph.from_links(contracted_links.frame), phase + 1)
    ).frame
    contracted_links.release()
    hot_keys = find_hot_keys(labels.frame, ["label"], graph.vertex_count)
    return skew_aware_join(
        phase_labels,
        final_labels.toDF("label", "last_phase", "last_label"),
        ["label"],
        hot_keys,
        "left",
    ).select(
        "id",
        F.coalesce("last_phase", "phase").alias("phase"),
        F.coalesce("last_label", "label").alias("label"),
    )


def strong_components(graph: Graph) -> DataFrame:
    """Return ``(id, component_id, component_size)`` for the strongly connected components.

    A vertex with equal upstream and downstream labels is in the component of that label's source. All members of
    a component share both labels, so links whose endpoints' labels differ are dropped before the next phase.
    """
    is_assigned = F.coalesce(F.col("upstream") == F.col("downstream"), F.lit(False))
    assignments, subgraph = [], graph
    for phase in itertools.count():
        if phase:
            label = F.when(
                F.expr("out_degree > 0 AND in_degree > 0"), _hashed_label(phase)
            )
            labels = keep(
                _propagate_bidirectional(
                    subgraph, label, _bidirectional_min_label_wave()
                )
            ).frame
            may_be_internal = F.expr(
                "src_upstream = dst_upstream AND src_downstream = dst_downstream"
            )
        else:
            labels = keep(
                _propagate_from_pivot(
                    subgraph, _select_pivot(subgraph), component_only=True
                )
            ).frame
            # This traversal stopped early, so its labels cannot be used to separate the other components.
            may_be_internal = F.col("src") != F.col("dst")
        assignments.append(
            labels.filter(is_assigned).select(
                "id", F.lit(phase).alias("phase"), "upstream"
            )
        )
        remaining_links = subgraph.at_both_ends(
            subgraph.links, labels.filter(~is_assigned)
        ).filter(may_be_internal)
        links = keep(remaining_links.select(*PAIR), count=F.count("*"))
        if not links.totals["count"]:
            break
        subgraph = Graph.from_links(links.frame)
    # A vertex left unassigned by every phase is not on a cycle, so it forms a singleton component.
    members = graph.vertices.join(
        reduce(DataFrame.union, assignments), "id", "left"
    ).select(
        "id",
        F.coalesce("phase", F.lit(-1)).alias("phase"),
        F.coalesce("upstream", "id").alias("label"),
    )
    return _assign_component_ids(members)


def find_traps(graph: Graph, ranks: DataFrame) -> DataFrame:
    """Find strong components with an internal link and no outgoing links, and sum ``ranks`` for each."""
    components = keep(
        strong_components(graph).selectExpr("id", "component_id AS trap_id")
    ).frame
    endpoints = graph.at_both_ends(graph.links, components).selectExpr(
        "src_trap_id = dst_trap_id AS inside",
        "stack(2, src_trap_id, true, dst_trap_id, false) AS (trap_id, sends)",
    )
    is_internal = F.col("inside")
    is_source = F.col("sends")
    link_counts = endpoints.groupBy("trap_id").agg(
        F.count_if(is_internal & is_source).alias("inner_links"),
        F.count_if(~is_internal & ~is_source).alias("entering_links"),
        F.count_if(~is_internal & is_source).alias("leaving_links"),
    )
    component_totals = (
        components.join(ranks, "id", "left")
        .groupBy("trap_id")
        .agg(F.count("*").alias("vertices"), sum_or_zero("rank").alias("held_rank"))
    )
    traps = component_totals.join(
        link_counts.filter("inner_links > 0 AND leaving_links = 0"), "trap_id"
    )
    return traps.select(
        "trap_id", "vertices", "inner_links", "entering_links", "held_rank"
    )


def bow_tie(graph: Graph) -> DataFrame:
    """Return the bow-tie decomposition ``(id, region)`` around the largest strong component (Broder et al., 2000).

    The regions are ``core``, ``in`` (can reach the core), ``out`` (reachable from the core), ``attached``
    (only weakly connected to the core) and ``apart`` (disconnected from the core).
    """
    regions, sizes = _regions_around(graph, _select_pivot(graph))
    # Every other strong component lies within one region, so a core larger than each other region is the largest.
    if graph.vertex_count and sizes.pop("core") <= max(sizes.values()):
        largest = (
            strong_components(graph)
            .orderBy(F.desc("component_size"), "component_id")
            .first()
        )
        regions, _ = _regions_around(graph, largest.component_id)
    peripheral_links = keep(
        graph.at_both_ends(graph.links, regions)
        .filter("'apart' IN (src_region, dst_region)")
        .select(*PAIR)
    )
    subgraph = Graph.from_links(peripheral_links.frame)
    is_apart = F.col("region") == "apart"
    initial_state = regions.join(subgraph.vertices, "id", "left_semi").select(
        "id", F.when(~is_apart, 0).alias("label"), (~is_apart).alias("active")
    )
    labels = spread(
        subgraph.two_way(),
        initial_state,
        replace(_min_label_wave(), settled=F.isnotnull("label")),
    )
    peripheral_links.release()
    region = F.when(is_apart & F.isnotnull("label"), "attached").otherwise(
        F.col("region")
    )
    return regions.join(labels, "id", "left").select("id", region.alias("region"))


def _regions_around(
    graph: Graph, pivot: int | None
) -> tuple[DataFrame, dict[str, int]]:
    """Return ``(id, region)`` and region sizes around ``pivot``'s component, counting ``attached`` as ``apart``."""
    from_pivot = F.isnotnull("upstream")
    to_pivot = F.isnotnull("downstream")
    region = (
        F.when(from_pivot & to_pivot, "core")
        .when(to_pivot, "in")
        .when(from_pivot, "out")
        .otherwise("apart")
    )
    regions = keep(
        _propagate_from_pivot(graph, pivot, component_only=False).select(
            "id", region.alias("region")
        ),
        **{
            name: F.count_if(F.col("region") == name)
            for name in ("core", "in", "out", "apart")
        },
    )
    return regions.frame, dict(regions.totals)

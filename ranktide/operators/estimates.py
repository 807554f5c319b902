"""Monte Carlo PageRank estimates and HyperLogLog supporter counts.

A random walk ends where the surfer would teleport, and a vertex's fraction of all visits estimates its rank
(Avrachenkov, Litvak, Nemirovsky and Osipova, 2007). Walkers at a vertex are aggregated into one row and
distributed evenly over its links from a random offset. This systematic sampling is unbiased and has lower
variance than independent draws. Walks are never truncated. All random values are hashed from the seed, so
they are deterministic across reruns and task retries.
"""

import itertools
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranktide.functions.columns import step_literal, sum_or_zero, uniform
from ranktide.functions.damping import DAMPING
from ranktide.operators.graph import PAIR, Graph
from ranktide.plans.loop import Fanout, Loop, gather
from ranktide.plans.ordering import with_row_number
from ranktide.plans.scratch import MaterializedTable, keep
from ranktide.plans.sizing import materialize_in_small_tasks, compute_task_count
from ranktide.plans.sketches import SketchLoop
from ranktide.plans.skew import HotKeys, find_hot_keys, skew_aware_join

# Maximum number of walkers that fit in one task's hash table.
_HASHED_WALKERS = 500_000


def _check_walk_damping(damping: float) -> None:
    if not 0 < damping < 1:
        raise ValueError(f"Walks need a damping above 0 and below 1, not {damping}")


def rank_by_walks(
    graph: Graph, walks_per_vertex: int = 12, seed: int = 0, damping: float = DAMPING
) -> DataFrame:
    """Estimate converged PageRank as ``(id, rank_estimate)``, using random walks from every vertex.

    Each step stores only the vertices that have walkers. Visits are aggregated whenever the pending row count
    exceeds twice the vertex count, so the long tail of steps with few walkers never touches the other vertices.
    """
    _check_walk_damping(damping)
    with_degrees = graph.at_source(
        graph.links.select(*PAIR), graph.vertices.select("id", "out_degree")
    )
    numbered_links = materialize_in_small_tasks(
        with_row_number(with_degrees, ["src"], ["dst"], graph.hot_sources)
    )

    def count_walkers_up_to(position: Column) -> Column:
        return F.floor(
            damping * F.col("walkers") / F.col("out_degree") * position
            + F.col("offset")
        )

    allocation = (
        count_walkers_up_to(F.col("position"))
        - count_walkers_up_to(F.col("position") - 1)
    ).alias("walkers")
    totals = {"rows": F.count("*"), "visits": sum_or_zero("walkers")}
    initial_state = graph.vertices.select(
        "id", F.lit(walks_per_vertex).cast("bigint").alias("walkers")
    )
    with graph.loop() as loop:
        fanout = Fanout(loop, numbered_links.frame, graph.hot_sources)
        steps = [loop.cut(loop.partition(initial_state, "id"), **totals)]
        for step in itertools.count():
            walkers = steps[-1].frame.withColumn(
                "offset", uniform(seed, step_literal(step), "id")
            )
            messages = (
                fanout.send(walkers).select("dst", allocation).filter("walkers > 0")
            )
            visits = loop.cut(
                gather(messages, F.sum("walkers").alias("walkers")), **totals
            )
            if (
                not visits.totals["rows"]
                or sum(table.totals["rows"] for table in steps[1:])
                > 2 * graph.vertex_count
            ):
                steps = [_sum_visits(loop, steps, **totals)]
            if not visits.totals["rows"]:
                break
            steps.append(visits)
    numbered_links.release()
    visits.release()
    estimate = F.col("walkers") / steps[0].totals["visits"]
    return loop.result(steps[0].frame.select("id", estimate.alias("rank_estimate")))


def _sum_visits(
    loop: Loop, steps: list[MaterializedTable], **totals: Column
) -> MaterializedTable:
    """Sum walker counts per vertex across ``steps`` and release the input tables."""
    visits = reduce(DataFrame.union, (step.frame for step in steps))
    visit_counts = loop.cut(
        visits.groupBy("id").agg(F.sum("walkers").alias("walkers")), **totals
    )
    for step in steps:
        step.release()
    return visit_counts


def personalized_ranks(
    graph: Graph,
    starts: DataFrame,
    min_score: float = 0.01,
    walks_per_start: int = 400,
    seed: int = 0,
    damping: float = DAMPING,
) -> DataFrame:
    """Estimate personalized PageRank per start vertex as ``(start_id, id, score_estimate)``, down to ``min_score``.

    A start vertex's row count per step is bounded by its walker count, regardless of the degree of any hubs visited.
    """
    _check_walk_damping(damping)
    origins = keep(
        graph.vertices.join(starts.select("id").distinct(), "id").select(
            F.col("id").alias("start_id"),
            "id",
            "out_degree",
            F.lit(walks_per_start).cast("bigint").alias("walkers"),
        ),
        count=F.count("*"),
    )
    with_dst_degree = graph.at_target(
        graph.links, graph.vertices.select("id", "out_degree")
    )
    links = materialize_in_small_tasks(
        with_row_number(with_dst_degree, ["src"], ["dst"], graph.hot_sources)
    )
    join_keys = ["src", "position"]
    start_count = origins.totals["count"]
    walker_sum = F.sum("walkers").alias("walkers")
    active_rows = F.count_if(F.col("out_degree") > 0)
    # Size partitions by total visits rather than walkers per step, since the final aggregation covers all steps.
    expected_visits = int(start_count * walks_per_start / (1 - damping))
    with Loop(graph.spark, graph.link_count + 2 * expected_visits) as loop:
        pinned = loop.pin(links.frame, *join_keys)
        steps = [
            loop.cut(
                loop.partition(origins.frame, "start_id"),
                moving=active_rows,
                walkers=sum_or_zero("walkers"),
            )
        ]
        for step in itertools.count():
            sampled = _choose_links(steps[-1].frame, damping, seed, step)
            # Each start samples a link at most once, so skew only matters if starts outnumber a partition's rows.
            may_be_skewed = start_count * loop.partitions > steps[-1].totals["moving"]
            max_rows_per_key = min(start_count, steps[-1].totals["moving"])
            hot_keys = (
                find_hot_keys(sampled, join_keys, at_most=max_rows_per_key)
                if may_be_skewed
                else HotKeys()
            )
            # With few walkers, use a hash join to stream the links in batches instead of merging them row by row.
            use_hash_join = (
                steps[-1].totals["walkers"] <= _HASHED_WALKERS * loop.partitions
            )
            joined = skew_aware_join(
                sampled.hint("shuffle_hash") if use_hash_join else sampled,
                pinned,
                join_keys,
                hot_keys,
            )
            grouped = loop.partition(joined, "start_id").groupBy(
                "start_id", F.col("dst").alias("id"), "out_degree"
            )
            steps.append(
                loop.cut(
                    grouped.agg(walker_sum),
                    moving=active_rows,
                    walkers=sum_or_zero("walkers"),
                )
            )
            if not steps[-1].totals["moving"]:
                break
    # Every step is partitioned by start_id, so aggregating the visits needs no shuffle.
    visits = reduce(DataFrame.union, (step.frame for step in steps))
    totals = visits.groupBy("start_id").agg(F.sum("walkers").alias("total"))
    scores = keep(
        visits.groupBy("start_id", "id")
        .agg(walker_sum)
        .filter(
            (F.col("walkers") / walks_per_start >= min_score)
            | (F.col("id") == F.col("start_id"))
        )
        .join(totals.hint("shuffle_hash"), "start_id")
        .selectExpr("start_id", "id", "walkers / total AS score_estimate")
        .filter(
            (F.col("score_estimate") >= min_score) | (F.col("id") == F.col("start_id"))
        )
    )
    for table in (origins, links, *steps):
        table.release()
    return loop.result(scores.frame)


def _choose_links(
    walkers: DataFrame, damping: float, seed: int, step: int
) -> DataFrame:
    """Assign the continuing walkers to outgoing links and return ``(start_id, src, position, walkers)``.

    Emits one row per link, or one row per walker if there are more links than walkers.
    """
    hash_keys = [step_literal(step), "start_id", "id"]
    active_walkers = walkers.select(
        "start_id",
        F.col("id").alias("src"),
        "out_degree",
        F.floor(damping * F.col("walkers") + uniform(2 * seed, *hash_keys)).alias(
            "moving"
        ),
        uniform(2 * seed + 1, *hash_keys).alias("shift"),
    )
    return (
        active_walkers.withColumn("parties", F.least("moving", "out_degree"))
        .filter("parties > 0")
        .selectExpr("*", "explode(sequence(0L, parties - 1)) AS party")
        .selectExpr(
            "start_id",
            "src",
            "floor((party + shift) * out_degree / parties) + 1 AS position",
            "floor((party + 1) * moving / parties + shift) - floor(party * moving / parties + shift) AS walkers",
        )
    )


def estimate_supporters(
    graph: Graph, max_hops: int = 3, sketch_bits: int = 9
) -> DataFrame:
    """Estimate ``(id, hops, supporters)``: how many other vertices reach each vertex within 1 to ``max_hops`` hops.

    Expects a simple graph. Each vertex keeps a HyperLogLog sketch of itself and its supporters, and merges its
    in-neighbours' sketches once per hop (Boldi, Rosa and Vigna, 2011). Nine bits give a standard error of about 5%.
    One-hop counts are exact.

    Above a few dozen supporters, estimates vary within that error depending on sketch merge order, and therefore on
    partitioning. If the links span multiple tasks, they are split into blocks that exchange compressed sketches.
    """
    use_blocks = max_hops > 1 and compute_task_count(graph.spark, graph.link_count) > 1
    counts = (_count_in_blocks if use_blocks else _count_by_joins)(
        graph, max_hops, sketch_bits
    )
    counts_by_hop = counts.select(
        "id", F.posexplode("supporters").alias("hops", "supporters")
    )
    return counts_by_hop.withColumn("hops", F.col("hops") + 1)


def _count_by_joins(graph: Graph, max_hops: int, sketch_bits: int) -> DataFrame:
    links = graph.links.select(*PAIR).union(graph.vertices.select("id", "id"))
    sketches = keep(
        gather(links, F.hll_sketch_agg("src", sketch_bits).alias("sketch"))
    ).frame
    counts = graph.vertices.select("id", F.array("in_degree").alias("supporters"))
    for hops in range(2, max_hops + 1):
        sketches = gather(
            graph.at_source(links, sketches), F.hll_union_agg("sketch").alias("sketch")
        )
        if hops < max_hops:
            sketches = keep(sketches).frame
        counts = _with_next_hop(counts, sketches, ["id"])
    return counts


def _count_in_blocks(graph: Graph, max_hops: int, sketch_bits: int) -> DataFrame:
    with SketchLoop(graph, sketch_bits) as loop:
        states = [loop.cut(loop.first())]
        counts = loop.vertices.select(
            "block", "id", F.array("in_degree").alias("supporters")
        )
        for hops in range(2, max_hops + 1):
            sketches = loop.advance(states[-1].frame)
            if hops < max_hops:
                states.append(loop.cut(sketches))
                sketches = states[-1].frame
            counts = _with_next_hop(counts, sketches, ["block", "id"])
        result = keep(counts.drop("block"))
    for state in states:
        state.release()
    return loop.result(result.frame)


def _with_next_hop(counts: DataFrame, sketches: DataFrame, on: list[str]) -> DataFrame:
    """Append each vertex's sketch cardinality estimate, excluding the vertex itself, to ``supporters``."""
    estimates = sketches.select(
        *on, (F.hll_sketch_estimate("sketch") - 1).alias("estimate")
    )
    monotonic_counts = F.array_append(
        "supporters", F.greatest("estimate", F.array_max("supporters"))
    )
    return counts.join(estimates, on).select(*on, monotonic_counts.alias("supporters"))

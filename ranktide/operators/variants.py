"""PageRank variants (damping sweep, personalized PageRank, vertex removal) and HITS scores."""

import itertools
from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranktide.functions.columns import step_literal, sum_or_zero
from ranktide.functions.damping import DAMPING, check_damping, uniform_share
from ranktide.operators.graph import Graph
from ranktide.operators.lanes import ScoreVector, compute_score_vectors
from ranktide.operators.ranking import (
    SURFERS_PER_PASS,
    PowerIteration,
    RankSpec,
    check_iterations,
    uniform_rank_spec,
    run_power_iteration,
)
from ranktide.plans.blocks import Block, BlockLoop, figure
from ranktide.plans.scratch import keep
from ranktide.sources.tables import create_literal_df


def _unpivot_scores(
    scores: DataFrame,
    columns: dict[object, Column | str],
    label_col: str,
    score_col: str,
) -> DataFrame:
    """Unpivot to ``(label_col, id, score_col)`` rows. ``columns`` maps each label to its score column."""
    stack_args = [
        arg for label, column in columns.items() for arg in (F.lit(label), column)
    ]
    return scores.select(
        "id", F.stack(F.lit(len(columns)), *stack_args).alias(label_col, score_col)
    ).select(label_col, "id", score_col)


def _teleport_probability(is_seed: Column, seed_count: int) -> Column:
    """Return a uniform teleport probability for seed vertices, and 0 for all others."""
    return F.when(is_seed, uniform_share(seed_count)).otherwise(0.0)


def sweep_damping(graph: Graph, percents: Sequence[int], iterations: int) -> DataFrame:
    """Compute ``(damping_percent, id, rank)`` for several damping factors from a single undamped run.

    If the undamped scores are ``x(t)``, the ranks under damping ``d`` after ``T`` iterations are exactly
    ``d**T * x(T)`` plus ``(1 - d) * d**t * x(t)`` for every earlier ``t`` (Boldi, Santini and Vigna, 2005).
    """
    check_iterations(iterations)
    dampings = {f"rank_{percent}": percent / 100 for percent in percents}
    for damping in dampings.values():
        check_damping(damping)
    vertices = graph.vertices.drop("in_degree").withColumns(
        dict.fromkeys(dampings, F.lit(0.0))
    )
    with graph.loop() as loop:
        solver = PowerIteration(
            loop, graph, vertices, [uniform_rank_spec(graph, 1.0, "undamped")]
        )
        for step in range(iterations):
            weights = {
                name: step_literal((1 - damping) * damping**step)
                for name, damping in dampings.items()
            }
            solver.step(
                {
                    name: F.col(name) + weight * F.col("undamped_before")
                    for name, weight in weights.items()
                }
            )
        ranks = {
            percent: F.col(f"rank_{percent}")
            + (percent / 100) ** iterations * F.col("undamped")
            for percent in percents
        }
        return _unpivot_scores(
            loop.result(solver.state), ranks, "damping_percent", "rank"
        )


def rank_by_topic(
    graph: Graph, topic_pages: DataFrame, iterations: int, damping: float = DAMPING
) -> DataFrame:
    """Compute topic-sensitive PageRank as ``(topic, id, score)``, seeded by each topic's pages (Haveliwala, 2002)."""
    seeds = keep(
        topic_pages.select("id", "topic")
        .distinct()
        .join(graph.vertices.select("id"), "id")
    )
    seed_counts = seeds.frame.groupBy("topic").count().toLocalIterator()
    batch_scores = [
        _rank_topics(graph, seeds.frame, dict(batch), iterations, damping)
        for batch in itertools.batched(seed_counts, SURFERS_PER_PASS)
    ]
    seeds.release()
    if not batch_scores:
        return create_literal_df(graph.spark, "topic string, id bigint, score double")
    return reduce(DataFrame.union, batch_scores)


def _rank_topics(
    graph: Graph,
    seeds: DataFrame,
    seed_counts: dict[str, int],
    iterations: int,
    damping: float,
) -> DataFrame:
    # Encode each vertex's topic membership as a bitmask, with one bit per topic in this batch.
    topic_bits = {topic: 1 << index for index, topic in enumerate(seed_counts)}
    bit_lookup = F.map_from_arrays(
        F.lit(list(topic_bits)), F.lit(list(topic_bits.values()))
    )
    memberships = seeds.groupBy("id").agg(
        F.bit_or(F.try_element_at(bit_lookup, F.col("topic"))).alias("topics")
    )
    score_cols = {topic: f"score_{bit}" for topic, bit in topic_bits.items()}
    teleport_cols = [
        _teleport_probability(
            F.col("topics").bitwiseAND(bit) > 0, seed_counts[topic]
        ).alias(score_cols[topic])
        for topic, bit in topic_bits.items()
    ]
    vertices = graph.vertices.join(memberships, "id", "left").select(
        "id", *teleport_cols
    )
    with BlockLoop(graph, sums_only=True, width=max(2, len(score_cols) // 3)) as loop:
        scores = compute_score_vectors(
            loop,
            vertices,
            [ScoreVector(name) for name in score_cols.values()],
            iterations,
            damping,
        )
    return _unpivot_scores(scores, score_cols, "topic", "score")


def rank_with_trust(
    graph: Graph, spam_labels: DataFrame, iterations: int, damping: float = DAMPING
) -> DataFrame:
    """Compute PageRank alongside TrustRank seeded by pages labelled non-spam (Gyöngyi et al., 2004)."""
    is_clean = ~F.col("is_spam")
    labelled = keep(
        graph.vertices.drop("in_degree").join(spam_labels, "id", "left"),
        clean=F.count_if(is_clean),
    )
    trust_spec = RankSpec(
        _teleport_probability(is_clean, labelled.totals["clean"]),
        "trust",
        damping=damping,
        weight=graph.weight,
    )
    scores = run_power_iteration(
        graph,
        [uniform_rank_spec(graph, damping), trust_spec],
        iterations,
        labelled.frame,
    )
    labelled.release()
    return scores.select(
        "id", "rank", "trust", F.try_divide("trust", "rank").alias("trust_ratio")
    )


def propagate_distrust(
    graph: Graph, spam_labels: DataFrame, iterations: int, damping: float = DAMPING
) -> DataFrame:
    """Propagate distrust over the reversed graph, from known spam to the pages that link to it."""
    reversed_graph = graph.reversed()
    is_spam = F.col("is_spam")
    labelled = keep(
        reversed_graph.vertices.drop("in_degree").join(spam_labels, "id", "left"),
        spam=F.count_if(is_spam),
    )
    distrust_spec = RankSpec(
        _teleport_probability(is_spam, labelled.totals["spam"]),
        "distrust",
        damping=damping,
        weight=graph.weight,
    )
    scores = run_power_iteration(
        reversed_graph, [distrust_spec], iterations, labelled.frame
    )
    labelled.release()
    return scores.select("id", "distrust", "is_spam")


def compute_removal_impact(
    graph: Graph, removed: DataFrame, iterations: int, damping: float = DAMPING
) -> DataFrame:
    """Compute each vertex's rank before and after dropping the ``removed`` ids and their links.

    Both graphs are ranked in one loop. In the pruned graph a removed vertex has zero teleport probability
    and zero incoming link weight, so it never has any rank to propagate.
    """
    removal_flags = removed.select("id").distinct().withColumn("gone", F.lit(True))
    is_retained = F.isnull("gone")
    retained_weight = F.when(
        is_retained, F.col(graph.weight) if graph.weight else 1
    ).otherwise(0)
    links = keep(
        graph.at_target(graph.links, removal_flags, "left")
        .withColumn("kept", retained_weight)
        .drop("gone")
    )
    retained_degrees = links.frame.groupBy(F.col("src").alias("id")).agg(
        F.sum("kept").alias("kept")
    )
    vertices = keep(
        graph.vertices.join(retained_degrees, "id", "left")
        .join(removal_flags, "id", "left")
        .select("id", "out_degree", F.zeroifnull("kept").alias("kept_degree"), "gone"),
        staying=F.count_if(is_retained),
    )
    teleport = _teleport_probability(is_retained, vertices.totals["staying"])
    pruned_spec = RankSpec(
        teleport, "cleaned", damping=damping, weight="kept", out_weight="kept_degree"
    )
    specs = [uniform_rank_spec(graph, damping), pruned_spec]
    scores = run_power_iteration(
        replace(graph, links=links.frame), specs, iterations, vertices.frame
    )
    links.release()
    vertices.release()
    return scores.select(
        "id",
        F.col("rank").alias("rank_before"),
        F.when(is_retained, F.col("cleaned")).alias("rank_after"),
    )


def compute_hits_scores(graph: Graph, iterations: int) -> DataFrame:
    """Compute HITS ``(id, hub, authority)`` for a simple graph (Kleinberg, 1999). Each score column sums to 1."""
    if iterations < 1:
        raise ValueError(f"iterations must be at least 1, not {iterations}")
    total = sum_or_zero(figure("total"))
    with BlockLoop(replace(graph, weight=None), sums_only=True) as loop:
        state = loop.cut(
            loop.advance(graph.vertices.select("id"), _init_hubs), total=total
        )
        for remaining in reversed(range(iterations)):
            step = partial(_update_authorities, state.totals["total"], not remaining)
            state = loop.cut(
                loop.advance(state.frame, step), replaces=state, total=total
            )
            step = partial(_update_hubs, state.totals["total"], not remaining)
            state = loop.cut(
                loop.advance(state.frame, step), replaces=state, total=total
            )
        schema = f"id {loop.id_type}, hub double, authority double"
        scores = keep(
            loop.rows(
                state.frame,
                partial(_finalize_hits_scores, state.totals["total"]),
                schema,
            )
        )
        state.release()
        return loop.result(scores.frame)


def _normalize(scores: np.ndarray, total: float) -> np.ndarray:
    return scores / total if total else scores


def _init_hubs(block: Block) -> None:
    hubs = np.ones(len(block["ids"]))
    block.report(total=hubs.sum())
    block.spread(hubs)


def _update_authorities(hub_total: float, is_last: bool, block: Block) -> None:
    authorities = _normalize(block.inflow(), hub_total)
    block.report(total=authorities.sum())
    block.spread(authorities, backwards=True)
    if is_last:
        block.keep("authority", authorities)


def _update_hubs(authority_total: float, is_last: bool, block: Block) -> None:
    hubs = _normalize(block.inflow(backwards=True), authority_total)
    block.report(total=hubs.sum())
    if is_last:
        block.keep("hub", hubs)
        block.keep("authority", _normalize(block["authority"], authority_total))
    else:
        block.spread(hubs)


def _finalize_hits_scores(hub_total: float, block: Block) -> dict[str, np.ndarray]:
    return {
        "id": block["ids"],
        "hub": _normalize(block["hub"], hub_total),
        "authority": block["authority"],
    }

"""Link prediction: suggest the links that a page is likely to add.

The model combines two signals: target popularity and reciprocity (linking back to a page that links in).
The reciprocation probability is learned from which existing links are reciprocated. All other targets are
scored by popularity alone, so the only candidates that need scoring are the page's in-neighbours and the
most popular pages that it does not yet link to.
"""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranktide.functions.lines import empty_links
from ranktide.models.linear import fit_logistic_regression
from ranktide.operators.graph import PAIR, Graph
from ranktide.plans.ordering import with_running_totals, top_n_per_group
from ranktide.plans.scratch import keep
from ranktide.plans.sizing import with_small_tasks, materialize_in_small_tasks
from ranktide.plans.skew import BLOCK_ROWS, find_hot_keys, skew_aware_join

logger = logging.getLogger(__name__)


class Suggestions(NamedTuple):
    """``(src, place, dst, score)`` suggestions from the model and from a popularity-only baseline."""

    model: DataFrame
    baseline: DataFrame

    def count_hits(self, changes: DataFrame) -> tuple[int, int]:
        """Count the model and baseline suggestions that appear as additions in a later change feed."""
        added = changes.filter("change_kind = 'add'").select(*PAIR).distinct()
        model_hits, baseline_hits = (
            with_small_tasks(pairs.join(added, PAIR, "left_semi")).count()
            for pairs in self
        )
        logger.info(
            "Suggested links that were added: %d, against %d for the baseline",
            model_hits,
            baseline_hits,
        )
        return model_hits, baseline_hits


def suggest_links(graph: Graph, count: int = 10) -> Suggestions:
    """Return the ``count`` most likely new targets for each vertex with out-links in a simple graph."""
    popularity_score = F.col("dst_in_degree") / (graph.link_count + 1)
    missing_links = _missing_popular_targets(graph, count)
    popular = materialize_in_small_tasks(
        missing_links.select(*PAIR, popularity_score.alias("score"))
    ).frame
    backlinks = graph.reversed().links.join(
        graph.links.withColumn("answered", F.lit(True)), PAIR, "left"
    )
    examples = materialize_in_small_tasks(
        graph.reversed().at_both_ends(backlinks.fillna(False), graph.vertices)
    )
    reciprocity_score = fit_logistic_regression(
        examples.frame, _leave_one_out_features(), F.col("answered")
    )
    unreciprocated = examples.frame.filter(
        "NOT answered AND src_out_degree > 0"
    ).select(
        *PAIR,
        (popularity_score + (1 - popularity_score) * reciprocity_score).alias("score")
    )
    # A pair can appear in both candidate sets, so the top ``2 * count`` is enough to leave ``count`` after deduplication.
    candidates = (
        _top_suggestions(popular.union(unreciprocated), 2 * count)
        .groupBy(*PAIR)
        .agg(F.max("score").alias("score"))
    )
    model_suggestions = materialize_in_small_tasks(
        _top_suggestions(candidates, count)
    ).frame
    examples.release()
    return Suggestions(model_suggestions, _top_suggestions(popular, count))


def _leave_one_out_features() -> list[Column]:
    """Build degree features for both endpoints, excluding the reciprocal link being predicted.

    Log-scale bucketing collapses all links into a few thousand weighted examples.
    """
    label = F.col("answered").cast("int")
    degrees = [
        F.col("src_out_degree") - label,
        "src_in_degree",
        "dst_out_degree",
        F.col("dst_in_degree") - label,
    ]
    return [F.floor(3 * F.log1p(degree)) for degree in degrees]


def _top_suggestions(candidates: DataFrame, count: int) -> DataFrame:
    return top_n_per_group(candidates, ["src"], [F.desc("score"), "dst"], count).select(
        "src", "place", "dst", "score"
    )


def _missing_popular_targets(graph: Graph, count: int) -> DataFrame:
    """Return at least the ``count`` most popular new targets for each vertex with out-links, if that many exist.

    These are always among the top ``out_degree + count + 1`` vertices by in-degree. That range is searched
    in blocks, so the work for a hub is distributed across many tasks.
    """
    position = F.col("standing")
    block_start = F.col("first")
    depth = F.col("depth")
    in_degrees = graph.vertices.select("id", "in_degree")
    ranking = keep(
        with_running_totals(
            in_degrees, [], [F.desc("in_degree"), "id"], standing=F.lit(1)
        )
    ).frame
    search_depths = graph.vertices.filter("out_degree > 0").select(
        "id", (F.col("out_degree") + count + 1).alias("depth")
    )
    excluded_pairs = graph.links.select(*PAIR).union(graph.vertices.select("id", "id"))
    excluded_positions = (
        graph.at_target(graph.at_source(excluded_pairs, search_depths), ranking)
        .filter(position <= depth)
        .groupBy(
            F.col("src").alias("id"),
            (position - (position - 1) % BLOCK_ROWS).alias("first"),
        )
        .agg(F.collect_list(position).alias("taken"))
    )
    block_positions = F.sequence(
        block_start, F.least(block_start + BLOCK_ROWS - 1, depth)
    )
    candidate_positions = F.slice(
        F.array_except(block_positions, F.coalesce("taken", empty_links())), 1, count
    )
    candidates = materialize_in_small_tasks(
        search_depths.withColumn(
            "first", F.explode(F.sequence(F.lit(1), depth, F.lit(BLOCK_ROWS)))
        )
        .join(excluded_positions, ["id", "first"], "left")
        .select(
            F.col("id").alias("src"), F.explode(candidate_positions).alias("standing")
        )
    ).frame
    targets = skew_aware_join(
        candidates,
        ranking,
        ["standing"],
        find_hot_keys(candidates, ["standing"], at_most=graph.vertex_count),
    )
    return targets.selectExpr("src", "id AS dst", "in_degree AS dst_in_degree")

"""Link spam classification based on a page's links, rank and site."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranktide.functions.columns import sum_if
from ranktide.models.linear import fit_logistic_regression, is_held_out
from ranktide.operators.graph import Graph
from ranktide.operators.ranking import rank
from ranktide.plans.ordering import with_running_totals
from ranktide.plans.scratch import keep
from ranktide.plans.skew import GroupTotals

logger = logging.getLogger(__name__)

_RANK_ITERATIONS = 3

# Features summed over a page's out-neighbours as ``out_<feature>``, and its in-neighbours as ``in_<feature>``.
_NEIGHBOUR_FEATURES = ("spam", "judged", "popularity", "width")


class SpamScores(NamedTuple):
    """``(id, held_out, spam_score)`` rows, with the ROC AUC if the held-out set contains both classes."""

    scores: DataFrame
    held_out_auc: float | None


def score_spam(graph: Graph, sites: DataFrame, labels: DataFrame) -> SpamScores:
    """Fit a logistic regression on the training split of the ``(id, is_spam)`` labels, and score every vertex."""
    known_labels = labels.filter("is_spam IS NOT NULL")
    pages, spam_prior = _build_page_stats(
        graph, sites, known_labels.filter(~is_held_out())
    )
    features = _features(graph.vertex_count, spam_prior)
    score = fit_logistic_regression(
        pages.filter("judged = 1"), features, F.col("spam") == 1
    )
    scores = pages.select(
        "id", is_held_out().alias("held_out"), score.alias("spam_score")
    )
    auc = _area_under_curve(scores.filter("held_out").join(known_labels, "id"))
    logger.info("Area under the ROC curve on held-out verdicts: %s", auc)
    return SpamScores(scores, auc)


def _area_under_curve(predictions: DataFrame) -> float | None:
    """Compute ROC AUC: the probability that a spam page scores above a clean one, with ties counted as 0.5."""
    spam = F.col("spam").cast("double")
    clean = F.col("clean")
    counts_by_score = predictions.groupBy("spam_score").agg(
        F.count_if("is_spam").alias("spam"),
        F.count_if(~F.col("is_spam")).alias("clean"),
    )
    cumulative_counts = with_running_totals(
        counts_by_score, [], ["spam_score"], clean_so_far=clean
    )
    concordant_pairs = F.sum(spam * (F.col("clean_so_far") - clean / 2))
    return cumulative_counts.agg(
        F.try_divide(concordant_pairs, F.sum(spam) * F.sum(clean))
    ).first()[0]


def _features(vertex_count: int, spam_prior: float) -> list[Column]:
    """Build feature columns from the page stats, excluding each page's own label to avoid leakage."""

    def smooth_spam_rate(spam_count: Column, label_count: Column) -> Column:
        return (spam_count + spam_prior) / (label_count + 1)

    features = [
        F.ln(F.col("rank") * vertex_count),
        F.ln("site_pages"),
        smooth_spam_rate(
            F.col("site_spam") - F.col("spam"), F.col("site_judged") - F.col("judged")
        ),
    ]
    for direction in ("out", "in"):
        degree = F.greatest(f"{direction}_degree", F.lit(1))
        features += [
            F.log1p(f"{direction}_degree"),
            smooth_spam_rate(F.col(f"{direction}_spam"), F.col(f"{direction}_judged")),
            *(
                F.col(f"{direction}_{feature}") / degree
                for feature in ("same_site", "popularity", "width")
            ),
        ]
    return features


def _build_page_stats(
    graph: Graph, sites: DataFrame, training_labels: DataFrame
) -> tuple[DataFrame, float]:
    """Return site and neighbour aggregates per vertex, and the smoothed spam rate of the training labels."""
    pages = keep(
        rank(graph, _RANK_ITERATIONS)
        .join(sites, "id", "left")
        .join(training_labels, "id", "left")
        .select(
            "id",
            "out_degree",
            "in_degree",
            "rank",
            # Treat a page with a null site as a single-page site.
            F.nvl2("site", F.xxhash64("site"), F.xxhash64("id")).alias("site"),
            F.col("is_spam").eqNullSafe(True).cast("int").alias("spam"),
            F.isnotnull("is_spam").cast("int").alias("judged"),
        ),
        spam_share=(F.count_if(F.col("spam") == 1) + 1)
        / (F.count_if(F.col("judged") == 1) + 2),
    )
    site_totals = GroupTotals(
        pages.frame,
        ["site"],
        "site_pages",
        F.sum("spam").alias("site_spam"),
        F.sum("judged").alias("site_judged"),
    )
    page_stats = keep(
        site_totals.attach(pages.frame).join(
            _neighbour_totals(graph, pages.frame), "id", "left"
        )
    )
    pages.release()
    site_totals.release()
    return page_stats.frame.fillna(0), pages.totals["spam_share"]


def _neighbour_totals(graph: Graph, pages: DataFrame) -> DataFrame:
    page_features = pages.select(
        "id",
        "site",
        "spam",
        "judged",
        F.log1p("in_degree").alias("popularity"),
        F.log1p("out_degree").alias("width"),
    )
    dst_cols, src_cols = (
        [f"{endpoint}_{feature}" for feature in _NEIGHBOUR_FEATURES]
        for endpoint in ("dst", "src")
    )
    stacked_endpoints = F.stack(
        F.lit(2), "src", F.lit("out"), *dst_cols, "dst", F.lit("in"), *src_cols
    )
    neighbours = graph.at_both_ends(
        graph.links.filter("src <> dst"), page_features
    ).select(
        (F.col("src_site") == F.col("dst_site")).cast("int").alias("same_site"),
        stacked_endpoints.alias("id", "side", *_NEIGHBOUR_FEATURES),
    )
    sums = [
        sum_if(F.col("side") == direction, feature).alias(f"{direction}_{feature}")
        for direction in ("out", "in")
        for feature in (*_NEIGHBOUR_FEATURES, "same_site")
    ]
    return neighbours.groupBy("id").agg(*sums)

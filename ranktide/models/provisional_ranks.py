"""Estimate a page's rank from local link features, so that new pages can be ranked before the next full run."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranktide.functions.damping import uniform_share
from ranktide.models.linear import fit_linear_regression, is_held_out
from ranktide.operators.graph import Graph
from ranktide.plans.loop import gather
from ranktide.plans.scratch import keep

logger = logging.getLogger(__name__)

# Approximate rank that a page receives through teleportation, relative to the typical rank.
_TELEPORT_INFLOW = 0.3


class ProvisionalRanks(NamedTuple):
    """``(id, held_out, rank_estimate)`` rows, with the held-out errors of the model and a mean baseline.

    Errors are the RMSE of the natural log of the rank, or None if there is nothing to evaluate.
    """

    estimates: DataFrame
    error: float | None
    baseline_error: float | None


def estimate_ranks(graph: Graph, ranks: DataFrame) -> ProvisionalRanks:
    """Fit a regression on the log of the stored ranks in the training set, and predict every vertex's rank."""
    held_out = is_held_out().alias("held_out")
    log_rank = F.col("log_rank")
    log_ranks = ranks.filter("rank > 0").select("id", F.ln("rank").alias("log_rank"))
    vertices = keep(
        graph.vertices.join(log_ranks.filter(~is_held_out()), "id", "left"),
        mean=F.avg(log_rank),
    )
    mean_log_rank = vertices.totals["mean"]
    if mean_log_rank is None:
        uniform_rank = F.lit(uniform_share(graph.vertex_count)).alias("rank_estimate")
        return ProvisionalRanks(
            graph.vertices.select("id", held_out, uniform_rank), None, None
        )
    pages = keep(_with_inflow(graph, vertices.frame, mean_log_rank)).frame
    vertices.release()
    features = [
        F.log1p("in_degree"),
        F.log1p("out_degree"),
        (F.col("out_degree") == 0).cast("int"),
        F.ln(_TELEPORT_INFLOW + F.zeroifnull("even_inflow")),
        F.ln(_TELEPORT_INFLOW + F.zeroifnull("known_inflow")),
    ]
    log_estimate = fit_linear_regression(
        pages.filter(log_rank.isNotNull()), features, log_rank
    )
    estimates = pages.select("id", held_out, F.exp(log_estimate).alias("rank_estimate"))
    rmse_exprs = [
        F.sqrt(F.avg((prediction - log_rank) ** 2))
        for prediction in (F.ln("rank_estimate"), mean_log_rank)
    ]
    error, baseline_error = (
        estimates.filter("held_out").join(log_ranks, "id").agg(*rmse_exprs).first()
    )
    logger.info(
        "Held-out error of the log rank: %s, against %s for the mean",
        error,
        baseline_error,
    )
    return ProvisionalRanks(estimates, error, baseline_error)


def _with_inflow(graph: Graph, vertices: DataFrame, mean_log_rank: float) -> DataFrame:
    """Add each vertex's rank inflow assuming uniform ranks (``even_inflow``) and known ranks (``known_inflow``)."""
    # Treat the rank as unknown on self-links, so that a page's own rank does not leak into its features.
    is_known = F.isnotnull("log_rank") & (F.col("src") != F.col("dst"))
    relative_rank = F.when(
        is_known, F.exp(F.col("log_rank") - mean_log_rank)
    ).otherwise(1.0)
    inflow = gather(
        graph.at_source(graph.links, vertices),
        F.sum(1 / F.col("out_degree")).alias("even_inflow"),
        F.sum(relative_rank / F.col("out_degree")).alias("known_inflow"),
    )
    return vertices.join(inflow, "id", "left")

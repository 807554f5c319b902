"""Site-level aggregations of pages. A page's site is its host name, trimmed of spaces and lowercased."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranktide.functions.columns import sum_if
from ranktide.functions.damping import DAMPING, uniform_share
from ranktide.functions.lines import SENTINEL
from ranktide.operators.graph import Graph, count_pairs
from ranktide.operators.lanes import ScoreVector, compute_score_vectors
from ranktide.plans.blocks import Block, BlockLoop
from ranktide.plans.loop import gather
from ranktide.plans.ordering import top_n_per_group
from ranktide.plans.scratch import keep
from ranktide.plans.skew import GroupTotals, skew_aware_join

# 2**13 registers give a standard error near 1%. Smaller sets are stored sparsely.
_SKETCH_BITS = 13


def get_page_sites(catalog: DataFrame) -> DataFrame:
    """Return ``(id, site)`` for catalog pages with a non-empty site."""
    sites = catalog.select("id", F.lower(F.trim("host_name")).alias("site"))
    return sites.filter((F.col("id") != SENTINEL) & (F.col("site") != ""))


def get_top_pages_per_site(
    ranks: DataFrame, sites: DataFrame, count: int = 3
) -> DataFrame:
    """Return each site's ``count`` highest-ranked pages, with their share of the site's total rank."""
    pages = keep(ranks.join(sites, "id")).frame
    return (
        top_n_per_group(pages, ["site"], [F.desc("rank"), "id"], count)
        .join(pages.groupBy("site").agg(F.sum("rank").alias("total")), "site")
        .select(
            "site",
            "place",
            "id",
            "rank",
            F.try_divide("rank", "total").alias("site_share"),
        )
    )


def compute_site_flows(
    graph: Graph, ranked_vertices: DataFrame, sites: DataFrame
) -> DataFrame:
    """Compute total rank and internal, outbound and inbound flow per site. Pages without a site go under ``''``."""
    pages = keep(
        ranked_vertices.select("id", "rank", "out_degree")
        .join(sites, "id", "left")
        .fillna("", ["site"])
    ).frame
    site_totals = pages.groupBy("site").agg(
        F.count("*").alias("vertices"),
        F.sum("rank").alias("total_rank"),
        sum_if(F.col("out_degree") == 0, "rank").alias("dangling_rank"),
    )
    page_shares = pages.select(
        "id", "site", F.try_divide("rank", "out_degree").alias("share")
    )
    endpoints = graph.at_both_ends(graph.links, page_shares).selectExpr(
        "src_share",
        "src_site = dst_site AS inside",
        "stack(2, src_site, true, dst_site, false) AS (site, sends)",
    )
    is_internal = F.col("inside")
    is_source = F.col("sends")
    flows = endpoints.groupBy("site").agg(
        sum_if(is_internal & is_source, "src_share").alias("internal_flow"),
        sum_if(~is_internal & is_source, "src_share").alias("outbound_flow"),
        sum_if(~is_internal & ~is_source, "src_share").alias("inbound_flow"),
    )
    return site_totals.join(flows, "site", "left").fillna(
        0.0, ["internal_flow", "outbound_flow", "inbound_flow"]
    )


def build_site_graph(graph: Graph, sites: DataFrame) -> Graph:
    """Build a graph of sites, weighting each edge by the number of page links between two different sites."""
    sites = keep(sites).frame
    cross_site_links = graph.at_both_ends(graph.links, sites).filter(
        "src_site <> dst_site"
    )
    links = keep(
        count_pairs(cross_site_links.selectExpr("src_site AS src", "dst_site AS dst"))
    ).frame
    return Graph.from_links(links, sites.selectExpr("site AS id"), weight="copies")


def rank_across_sites(
    graph: Graph,
    sites: DataFrame,
    iterations: int,
    inside_weight: float = 0.25,
    damping: float = DAMPING,
) -> DataFrame:
    """Return ``(id, rank, cross_site_rank)``, where the latter weights same-site links by ``inside_weight``.

    Both ranks share one block layout. Weights are computed within the blocks to avoid joining links to site names.
    """
    lanes = [
        ScoreVector("rank", weighted=False),
        ScoreVector("cross_site_rank", "out_weight"),
    ]
    with BlockLoop(replace(graph, weight=None), sums_only=True) as loop:
        site_messages = loop.advance(_assign_site_ids(graph, sites), _send_sites)
        loop.hold(loop.advance(site_messages, partial(_weigh_links, inside_weight)))
        weight_messages = loop.advance(graph.vertices.select("id"), _send_weights_back)
        initial_state = loop.advance(
            weight_messages,
            partial(_init_lanes, lanes, uniform_share(graph.vertex_count)),
        )
        return compute_score_vectors(loop, initial_state, lanes, iterations, damping)


def _assign_site_ids(graph: Graph, sites: DataFrame) -> DataFrame:
    """Return ``(id, site)`` for every vertex, where ``site`` is a numeric id, or 0 if the vertex has no site."""
    sites = keep(sites).frame
    page_counts = GroupTotals(sites, ["site"], "pages")
    site_ids = keep(
        page_counts.frame.select(
            "site", (F.monotonically_increasing_id() + 1).alias("number")
        )
    ).frame
    pages = (
        skew_aware_join(sites, site_ids, ["site"], page_counts.hot)
        .groupBy("id")
        .agg(F.min("number").alias("number"))
    )
    return graph.vertices.join(pages, "id", "left").select(
        "id", F.zeroifnull("number").alias("site")
    )


def _send_sites(block: Block) -> None:
    block.keep("site", block["site"])
    for kind in ("fan", "funnel"):
        block.send_copies(f"{kind}_site", block["site"], kind)


def _weigh_links(inside_weight: float, block: Block) -> None:
    for kind in ("fan", "funnel"):
        local_site_ids = block["site"][block[f"{kind}_rim"]]
        link_counts = block[f"{kind}_copies"]
        is_internal = (local_site_ids != 0) & (
            local_site_ids == np.repeat(block[f"{kind}_site"], block[f"{kind}_sizes"])
        )
        block.keep(
            f"{kind}_weights",
            np.where(is_internal, inside_weight, 1.0)
            * (link_counts if len(link_counts) else 1),
        )


def _send_weights_back(block: Block) -> None:
    block.spread(np.ones(len(block["ids"])), backwards=True)


def _init_lanes(lanes: Sequence[ScoreVector], jump: float, block: Block) -> None:
    block.keep("out_weight", block.inflow(backwards=True))
    for vector in lanes:
        block.keep(vector.name, np.full(len(block["ids"]), jump))


def estimate_linking_sites(graph: Graph, sites: DataFrame) -> DataFrame:
    """Estimate distinct external linking sites per page with HyperLogLog, omitting pages that have none."""
    sites = keep(sites).frame
    external_links = graph.at_both_ends(graph.links, sites, "left").filter(
        "src_site IS NOT NULL AND NOT src_site <=> dst_site"
    )
    return gather(
        external_links,
        F.hll_sketch_estimate(F.hll_sketch_agg("src_site", _SKETCH_BITS)).alias(
            "linking_sites"
        ),
    )

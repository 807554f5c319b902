"""The steps of one iteration as separate operators, for sparse rank vectors and for looking inside a run.

A sparse vector ``(id, rank)`` leaves out the vertices that nothing links to, and may hold a row for the
sentinel. "Ranked vertices" are a graph's vertex rows with a ``rank`` column.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranktide.functions.columns import sum_if, sum_or_zero
from ranktide.functions.damping import (
    DAMPING,
    base_rank,
    damped_rank,
    uniform_share,
    teleport_mass,
)
from ranktide.functions.lines import SENTINEL
from ranktide.operators.graph import Graph, count_pairs
from ranktide.plans.loop import gather
from ranktide.plans.ordering import top_n_per_group
from ranktide.plans.sizing import materialize_in_small_tasks


class CompletedRanks(NamedTuple):
    """Ranked vertices, and the rank that the dangling ones among them hold."""

    vertices: DataFrame
    dangling_mass: float


def drop_sentinel(ranks: DataFrame) -> DataFrame:
    """The rows of real vertices."""
    return ranks.filter(F.col("id") != SENTINEL)


def add_sentinel(ranks: DataFrame, rank: float = 0.0, **others: object) -> DataFrame:
    """Append the sentinel's row. ``others`` gives its values in any further columns."""
    row = ranks.sparkSession.range(SENTINEL, SENTINEL + 1, numPartitions=1).withColumn(
        "rank", F.lit(float(rank))
    )
    return ranks.unionByName(
        row.select("*", *(F.lit(value).alias(name) for name, value in others.items()))
    )


def total_rank(ranks: DataFrame) -> DataFrame:
    """One row with the summed rank of the real vertices, which is 1 when no rank was lost."""
    return drop_sentinel(ranks).agg(sum_or_zero("rank").alias("total_rank"))


def init_uniform_ranks(graph: Graph) -> DataFrame:
    """Ranked vertices that all start at ``1/N``."""
    return graph.vertices.withColumn("rank", F.lit(uniform_share(graph.vertex_count)))


def attach_ranks(graph: Graph, ranks: DataFrame, default: float) -> DataFrame:
    """Ranked vertices from a sparse vector. ``stored`` is false where a vertex took the ``default``."""
    return graph.vertices.join(ranks.select("id", "rank"), "id", "left").withColumns(
        {"rank": F.coalesce("rank", F.lit(default)), "stored": F.isnotnull("rank")}
    )


def filter_dangling_vertices(vertices: DataFrame) -> DataFrame:
    """The vertex rows without out-links."""
    return vertices.filter("out_degree = 0")


def filter_no_inlink_vertices(vertices: DataFrame) -> DataFrame:
    """The vertex rows that no contribution can reach."""
    return vertices.filter("in_degree = 0")


def dangling_mass(ranked: DataFrame) -> DataFrame:
    """One row with the summed rank of the ranked vertices that have no out-links."""
    return filter_dangling_vertices(ranked).agg(
        sum_or_zero("rank").alias("dangling_mass")
    )


def complete_ranks(
    graph: Graph, ranks: DataFrame, damping: float = DAMPING
) -> CompletedRanks:
    """Ranked vertices from a sparse vector, the missing ones at the rank of a vertex without in-links."""
    dangling = filter_dangling_vertices(graph.vertices).join(ranks, "id", "left")
    stored_mass, missing = dangling.agg(
        sum_or_zero("rank"), F.count_if(F.isnull("rank"))
    ).first()
    default = base_rank(graph.vertex_count, stored_mass, damping)
    return CompletedRanks(
        attach_ranks(graph, ranks, default), stored_mass + missing * default
    )


def edge_contributions(graph: Graph, ranked: DataFrame) -> DataFrame:
    """``(src, dst, contribution)``: the rank that each link row of the graph carries."""
    shares = ranked.filter("out_degree > 0").selectExpr(
        "id", "rank / out_degree AS share"
    )
    contribution = (
        F.col("share") * F.col(graph.weight) if graph.weight else F.col("share")
    )
    return graph.at_source(graph.links, shares).select(
        "src", "dst", contribution.alias("contribution")
    )


def compute_pair_contributions(graph: Graph, ranked: DataFrame) -> DataFrame:
    """``(src, dst, copies, contribution)``: each linked pair's number of links, and what one of them carries."""
    # Counting after the join reuses its partitioning by source.
    return count_pairs(edge_contributions(graph, ranked)).select(
        "src", "dst", "copies", "contribution"
    )


def sum_inflow(contributions: DataFrame) -> DataFrame:
    """``(id, inflow)``: the summed contributions of each vertex that received any."""
    return gather(contributions, F.sum("contribution").alias("inflow"))


def attach_inflow(vertices: DataFrame, inflow: DataFrame) -> DataFrame:
    """Every vertex with its ``inflow``, which is 0 if it received nothing."""
    return vertices.join(inflow, "id", "left").withColumn(
        "inflow", F.zeroifnull("inflow")
    )


def apply_damping(
    inflow: DataFrame, vertex_count: int, mass: float, damping: float = DAMPING
) -> DataFrame:
    """Add the ``rank`` that follows from ``inflow`` and the dangling ``mass``."""
    rank = damped_rank(
        F.col("inflow"),
        uniform_share(vertex_count),
        teleport_mass(mass, damping),
        damping,
    )
    return inflow.withColumn("rank", rank)


def advance_sparse_ranks(
    graph: Graph, ranks: DataFrame, damping: float = DAMPING
) -> DataFrame:
    """``(id, inflow, rank)`` one iteration after a sparse vector, again only for vertices with in-links."""
    ranked, mass = complete_ranks(graph, ranks, damping)
    return apply_damping(
        sum_inflow(edge_contributions(graph, ranked)), graph.vertex_count, mass, damping
    )


def get_top_sources(graph: Graph, ranks: DataFrame, count: int = 3) -> DataFrame:
    """For each page, the ``count`` sources with a stored rank that send it the most, and their share."""
    senders = graph.vertices.join(ranks, "id").select("id", "rank", "out_degree")
    amounts = materialize_in_small_tasks(
        count_pairs(graph.at_source(graph.links, senders)).selectExpr(
            "dst AS id", "src AS source_id", "rank * copies / out_degree AS amount"
        )
    )
    inflow = amounts.frame.groupBy("id").agg(F.sum("amount").alias("inflow"))
    leaders = materialize_in_small_tasks(
        top_n_per_group(amounts.frame, ["id"], [F.desc("amount"), "source_id"], count)
        .join(inflow, "id")
        .select(
            "id",
            "place",
            "source_id",
            "amount",
            F.try_divide("amount", "inflow").alias("inflow_share"),
        )
    )
    amounts.release()
    return leaders.frame


def compute_mass_balance(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """One row that says where a stored vector's mass lies on an edge table.

    ``sentinel_share`` is what each vertex would get back if rows to the sentinel carried rank like links
    and the sentinel shared it out. Stale or missing markers make it differ from ``dangling_mass / N``.
    """
    ends = edges.withColumn("is_marker", F.col("dst") == SENTINEL).selectExpr(
        "stack(2, src, is_marker, dst, NULL) AS (id, is_marker)"
    )
    is_marker = F.col("is_marker")
    links = F.col("links")
    markers = F.col("markers")
    vertices = (
        drop_sentinel(ends)
        .groupBy("id")
        .agg(
            F.count_if(~is_marker).alias("links"),
            F.count_if(is_marker).alias("markers"),
        )
    )
    to_sentinel = F.try_divide(F.col("rank") * markers, links + markers)
    return vertices.join(drop_sentinel(ranks), "id", "full").agg(
        F.count(links).alias("vertices"),
        F.count_if(links.isNotNull() & F.isnotnull("rank")).alias("ranked_vertices"),
        F.count_if(links.isNull()).alias("stale_ids"),
        sum_or_zero("rank").alias("total_rank"),
        sum_if(links.isNull(), "rank").alias("stale_rank"),
        sum_if(links == 0, "rank").alias("dangling_mass"),
        F.try_divide(sum_or_zero(to_sentinel), F.count(links)).alias("sentinel_share"),
    )

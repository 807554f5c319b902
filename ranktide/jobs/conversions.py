"""Jobs that convert a graph between adjacency text, typed tables and indexes."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranktide.functions.columns import sum_or_zero
from ranktide.functions.damping import uniform_share
from ranktide.functions.lines import SENTINEL, adjacency_links, adjacency_rank
from ranktide.operators.graph import Graph, count_pairs, real_links
from ranktide.operators.link_lists import (
    build_adjacency,
    distinct_lists,
    merge_slices,
    records_to_edges,
)
from ranktide.plans.ordering import with_running_totals
from ranktide.plans.scratch import keep, scratch_scope
from ranktide.plans.skew import GroupTotals
from ranktide.sources.adjacency import (
    read_adjacency,
    validate_adjacency,
    write_adjacency,
)
from ranktide.sources.chains import chain_records
from ranktide.sources.text import RankTotals, write_lines
from ranktide.sources.versions import VersionedFolder

logger = logging.getLogger(__name__)


def export_chains(spark: SparkSession, k: int, rank: float, output: str) -> RankTotals:
    """Publish the graph of ``k`` chains as adjacency text in which every vertex has the given rank."""
    return write_adjacency(chain_records(spark, k, rank), output)


def export_adjacency(edges: DataFrame, output: str) -> RankTotals:
    """Publish an edge table as adjacency text with uniform ranks and sorted adjacency lists."""
    with scratch_scope(edges.sparkSession):
        graph = Graph.from_edges(edges)
        records = merge_slices(keep(build_adjacency(graph)).frame)
        totals = write_adjacency(
            records.withColumn("rank", F.lit(uniform_share(graph.vertex_count))), output
        )
    logger.info("Wrote %d vertices to %s", totals.vertices, totals.path)
    return totals


def import_adjacency(
    spark: SparkSession, source: str, output: str, strict: bool = False
) -> DataFrame:
    """Load adjacency text into the ``records``, ``edges`` and ``quarantine`` tables, and return the edges."""
    with scratch_scope(spark):
        records = read_adjacency(spark, source, f"{output}/quarantine", strict)
        stored_records = VersionedFolder(spark, f"{output}/records").replace(records)
    return VersionedFolder(spark, f"{output}/edges").replace(
        records_to_edges(stored_records)
    )


def validate_adjacency_files(lines: DataFrame, passed: str, held: str) -> DataFrame:
    """Validate ``(file_name, line_text)`` rows and return per-file statistics and validation status.

    Files that pass strict validation are written to ``passed``; the rest are quarantined in full under ``held``.
    An id conflict fails every file involved.
    """
    text = F.col("line_text")
    is_conflict = F.col("reason") == "conflicting_id"
    is_well_formed = F.isnull("reason") | is_conflict
    line_stats = validate_adjacency(lines).lines.select(
        "file_name",
        "reason",
        F.when(is_well_formed, F.size(adjacency_links(text))).alias("links"),
        F.when(is_well_formed, adjacency_rank(text)).alias("rank"),
    )
    file_stats = GroupTotals(
        line_stats,
        ["file_name"],
        "line_count",
        F.count_if(~is_well_formed).alias("malformed"),
        F.count_if(is_conflict).alias("conflicting"),
        F.count_if(F.col("links") == 0).alias("dangling"),
        sum_or_zero("links").alias("link_count"),
        sum_or_zero("rank").alias("rank_sum"),
        (F.count("reason") == 0).alias("passed"),
    )
    lines_with_status = file_stats.attach(lines)
    write_lines(lines_with_status.filter("NOT passed"), held, ["file_name"])
    write_lines(lines_with_status.filter("passed"), passed, ["file_name"])
    return file_stats.frame


def build_backlink_index(
    edges: DataFrame, output: str, chunk_size: int = 1000
) -> DataFrame:
    """Publish and return each page's distinct backlink sources, sorted, with up to ``chunk_size`` per row."""
    with scratch_scope(edges.sparkSession):
        chunks = distinct_lists(
            real_links(edges).selectExpr("dst AS src", "src AS dst"), chunk_size
        )
        return VersionedFolder(edges.sparkSession, output).replace(
            chunks.selectExpr(
                "id",
                "part AS chunk_no",
                "size(links) AS source_count",
                "links AS sources",
            )
        )


def renumber_graph(edges: DataFrame, output: str) -> DataFrame:
    """Renumber the vertices 1 to N in id order, publish the ``mapping`` and ``edges`` tables, and return the edges.

    The result has one row per distinct ``(src, dst)`` pair, plus one sentinel edge per dangling vertex.
    """
    spark = edges.sparkSession
    with scratch_scope(spark):
        graph = Graph.from_edges(edges)
        numbered = with_running_totals(
            graph.vertices.select("id", "out_degree"), [], ["id"], new_id=F.lit(1)
        )
        mapping = VersionedFolder(spark, f"{output}/mapping").replace(numbered)
        links = graph.at_both_ends(
            graph.links, mapping.select("id", "new_id")
        ).selectExpr("src", "dst", "src_new_id AS new_src", "dst_new_id AS new_dst")
        sentinel_edges = mapping.filter("out_degree = 0").select(
            "id", F.lit(SENTINEL), "new_id", F.lit(SENTINEL), F.lit(1)
        )
        return VersionedFolder(spark, f"{output}/edges").replace(
            count_pairs(links).union(sentinel_edges)
        )

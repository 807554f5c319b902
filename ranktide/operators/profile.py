"""Edge table profiling: degree statistics, data quality, skew and diffs between crawls."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ranktide.functions.columns import max_or_zero, sum_if, sum_or_zero
from ranktide.functions.lines import SENTINEL
from ranktide.operators.graph import (
    PAIR,
    degrees,
    edge_ends,
    is_link,
    count_pairs,
    real_links,
)
from ranktide.plans.sizing import materialize_in_small_tasks


def vertex_degrees(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Compute each vertex's degree and distinct neighbour count in both directions, and classify it by degree."""
    degree_counts = degrees(
        count_pairs(edge_ends(edges)),
        vertices.filter(F.col("id") != SENTINEL),
        weight="copies",
    )
    no_out_links = F.col("out_degree") == 0
    no_in_links = F.col("in_degree") == 0
    vertex_kind = (
        F.when(no_out_links & no_in_links, "isolated")
        .when(no_out_links, "dangling")
        .when(no_in_links, "no_inlink")
        .otherwise("inner")
    )
    materialized = materialize_in_small_tasks(degree_counts).frame
    renamed = materialized.withColumnsRenamed(
        {"out_rows": "distinct_targets", "in_rows": "distinct_sources"}
    )
    return renamed.withColumn("vertex_kind", vertex_kind)


def profile_edges(edges: DataFrame) -> DataFrame:
    """Compute one row of size, data quality and skew metrics in a single scan, aggregating by pair, then vertex."""
    src = F.col("src")
    dst = F.col("dst")
    forward_count = F.col("up")
    reverse_count = F.col("down")
    is_valid_link = (src != SENTINEL) & (dst != SENTINEL)
    pair_stats = (
        edges.groupBy(F.least(*PAIR).alias("low"), F.greatest(*PAIR).alias("high"))
        .agg(
            F.count("*").alias("input_rows"),
            F.count_if(~is_link()).alias("null_rows"),
            F.count_if(is_valid_link & (src <= dst)).alias("up"),
            F.count_if(is_valid_link & (src > dst)).alias("down"),
        )
        .select(
            "*",
            ((forward_count > 0).cast("int") + (reverse_count > 0).cast("int")).alias(
                "distinct_links"
            ),
            F.when(F.col("low") == F.col("high"), forward_count).alias("self_links"),
            ((forward_count > 0) & (reverse_count > 0))
            .cast("int")
            .alias("mutual_pairs"),
        )
    )
    # Attribute pair-level metrics to the lower endpoint to avoid double counting.
    pair_metric_cols = [
        "input_rows",
        "null_rows",
        "distinct_links",
        "self_links",
        "mutual_pairs",
    ]
    vertex_stats = (
        pair_stats.selectExpr(
            "*",
            "stack(2, low, up, down, true, high, down, up, false) AS (id, sent, received, is_low)",
        )
        .groupBy("id")
        .agg(
            F.sum("sent").alias("sent"),
            F.sum("received").alias("received"),
            *(sum_if(F.col("is_low"), name).alias(name) for name in pair_metric_cols),
        )
    )
    is_vertex = F.col("id") != SENTINEL
    no_out_links = F.col("sent") == 0
    no_in_links = F.col("received") == 0
    return vertex_stats.agg(
        sum_or_zero("input_rows").alias("input_rows"),
        sum_or_zero("null_rows").alias("null_rows"),
        sum_or_zero(F.col("input_rows") - F.col("null_rows") - F.col("sent")).alias(
            "sentinel_rows"
        ),
        F.count_if(is_vertex).alias("vertices"),
        sum_or_zero("sent").alias("link_count"),
        sum_or_zero("distinct_links").alias("distinct_links"),
        sum_or_zero("self_links").alias("self_links"),
        sum_or_zero("mutual_pairs").alias("mutual_pairs"),
        F.count_if(is_vertex & no_out_links).alias("dangling"),
        F.count_if(is_vertex & no_in_links).alias("no_inlink"),
        F.count_if(is_vertex & no_out_links & no_in_links).alias("isolated"),
        max_or_zero("sent").alias("max_out_degree"),
        max_or_zero("received").alias("max_in_degree"),
    )


def degree_distribution(edges: DataFrame) -> DataFrame:
    """Return the vertex count for each in-degree and out-degree, and the fraction with at least that degree.

    The window partitions are small: ``E`` links allow at most ``sqrt(2E) + 1`` distinct degrees.
    """
    direction_window = Window.partitionBy("direction")
    cumulative_count = F.sum("vertices").over(
        direction_window.orderBy(F.desc("degree"))
    )
    return (
        degrees(edge_ends(edges))
        .selectExpr(
            "stack(2, 'in', in_degree, 'out', out_degree) AS (direction, degree)"
        )
        .groupBy("direction", "degree")
        .agg(F.count("*").alias("vertices"))
        .withColumn(
            "share_at_least",
            cumulative_count / F.sum("vertices").over(direction_window),
        )
    )


def find_heavy_hitters(edges: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Find targets with at least a ``min_support`` fraction of all links, without shuffling per-vertex counts.

    A frequent-items sketch yields at most ``2 / min_support`` candidates with no false negatives. A second
    scan counts only those candidates, so the results are exact.
    """
    links = real_links(edges)
    candidates = links.freqItems(["dst"], min_support / 2).select(
        F.explode("dst_freqItems").alias("id")
    )
    return (
        links.join(F.broadcast(candidates), F.col("dst") == F.col("id"), "left")
        .groupBy("id")
        .agg(F.count("*").alias("in_links_estimate"))
        .withColumn(
            "total_links", F.sum("in_links_estimate").over(Window.partitionBy())
        )
        .filter(
            F.isnotnull("id")
            & (F.col("in_links_estimate") / F.col("total_links") >= min_support)
        )
    )


def diff_links(old_links: DataFrame, new_links: DataFrame) -> DataFrame:
    """Return the pairs whose link count differs between two graphs, labelled added, removed or recounted."""
    combined = old_links.select(*PAIR, F.lit(True).alias("old")).union(
        new_links.select(*PAIR, F.lit(False))
    )
    change_type = F.when(F.col("old_copies") == 0, "added").when(
        F.col("new_copies") == 0, "removed"
    )
    return (
        combined.groupBy(*PAIR)
        .agg(
            F.count_if("old").alias("old_copies"),
            F.count_if(~F.col("old")).alias("new_copies"),
        )
        .filter("old_copies <> new_copies")
        .withColumn("difference", change_type.otherwise("recounted"))
    )

"""Exact neighbourhood similarity: co-citation, near-duplicate link lists and triangle counts.

A self-join on shared neighbours would be quadratic in a hub's degree. Each operator here instead orders
vertices by degree, generates candidate pairs from low-degree neighbours, and uses high-degree neighbours
only for lookups. Nothing is capped or sampled.
"""

import itertools
import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranktide.functions.columns import sum_if
from ranktide.functions.lines import SENTINEL, empty_links
from ranktide.operators.graph import PAIR, Graph, real_links
from ranktide.plans.loop import gather, choose_partition_count
from ranktide.plans.ordering import with_row_number, top_n_per_group
from ranktide.plans.scratch import keep
from ranktide.plans.sizing import materialize_in_small_tasks, compute_task_count
from ranktide.plans.skew import (
    GroupTotals,
    blocked_join,
    find_hot_keys,
    skew_aware_join,
)

# Above this out-degree a source is "wide": a lookup per candidate pair is cheaper than a self-join on its links.
WIDE_SOURCE_LINKS = 128

# If a target's wide sources have more subsets than this, joining on individual sources is cheaper.
MAX_SUBSETS = 256


def cocited_pairs(
    graph: Graph, min_common: int = 5, wide: int = WIDE_SOURCE_LINKS
) -> DataFrame:
    """Return the pairs in a simple graph with at least ``min_common`` common sources, and their Jaccard index.

    Each target excludes up to ``min_common - 1`` of its highest-degree wide sources from candidate generation.
    A qualifying pair still matches on a source that neither excluded; excluded sources are counted afterwards.

    A target with only a few additional wide sources defers those too. Two such targets are joined on subsets of
    ``min_common`` wide sources rather than on individual ones, so they match that way only if they qualify.
    """
    max_excluded = min_common - 1
    citing_sources = graph.vertices.filter("out_degree > 1").select("id", "out_degree")
    targets = keep(
        _cited_targets(
            graph, citing_sources.filter(F.col("out_degree") > wide), min_common
        )
    ).frame
    matches = _find_candidates_by_source(graph, citing_sources, targets).unionByName(
        _find_candidates_by_subset(graph, targets, min_common)
    )
    candidates = keep(
        matches.groupBy("id_a", "id_b")
        .agg(F.sum("counted").alias("counted"), F.max("uncounted").alias("uncounted"))
        .filter(F.col("counted") + F.col("uncounted") >= min_common),
        count=F.count("*"),
    )
    enriched = candidates.frame
    for side in "ab":
        join_keys = [f"id_{side}"]
        details = targets.toDF(*(f"{name}_{side}" for name in targets.columns))
        enriched = skew_aware_join(
            enriched,
            details,
            join_keys,
            find_hot_keys(candidates.frame, join_keys, candidates.totals["count"]),
        )
    common = F.col("common_sources")
    return (
        _add_common_source_counts(graph, keep(enriched).frame, max_excluded)
        .filter(common >= min_common)
        .select(
            "id_a",
            "id_b",
            common,
            (common / (F.col("sources_a") + F.col("sources_b") - common)).alias(
                "jaccard"
            ),
        )
    )


def _max_deferred_sources(min_common: int) -> int:
    """Return the largest wide-source count with at most ``MAX_SUBSETS`` subsets of size ``min_common``."""
    return next(
        count
        for count in itertools.count(min_common)
        if math.comb(count + 1, min_common) > MAX_SUBSETS
    )


def _cited_targets(graph: Graph, wide_sources: DataFrame, min_common: int) -> DataFrame:
    """Return ``(id, sources, aside, deferred)``, with excluded and deferred wide sources by descending out-degree."""
    max_sources = _max_deferred_sources(min_common)
    top_sources = top_n_per_group(
        graph.at_source(graph.links, wide_sources),
        ["dst"],
        [F.desc("out_degree"), "src"],
        max_sources + 1,
    )
    source_lists = gather(
        top_sources,
        F.sort_array(F.collect_list(F.struct("place", "src")))["src"].alias("widest"),
    )
    sources = F.coalesce("widest", empty_links())
    deferred = F.when(
        F.size(sources) <= max_sources, F.slice(sources, min_common, max_sources)
    ).otherwise(empty_links())
    targets = graph.vertices.filter(F.col("in_degree") >= min_common).selectExpr(
        "id", "in_degree AS sources"
    )
    return targets.join(source_lists, "id", "left").select(
        "id",
        "sources",
        F.slice(sources, 1, min_common - 1).alias("aside"),
        deferred.alias("deferred"),
    )


def _find_candidates_by_source(
    graph: Graph, citing_sources: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return ``(id_a, id_b, counted, uncounted)`` per common source that neither excluded and at most one deferred."""
    eligible_links = graph.at_target(graph.links, targets).filter(
        "NOT array_contains(aside, src)"
    )
    flagged_links = eligible_links.selectExpr(
        *PAIR,
        "size(aside) + size(deferred) AS spare",
        "array_contains(deferred, src) AS waits",
    )
    join_input = keep(
        graph.at_source(flagged_links, citing_sources),
        pairs=sum_if(~F.col("waits"), "out_degree"),
    )
    probe_links = join_input.frame.filter("NOT waits").selectExpr(
        "src", "dst AS other", "spare AS other_spare"
    )
    matches = blocked_join(
        join_input.frame,
        probe_links,
        "src",
        choose_partition_count(graph.spark, join_input.totals["pairs"] // 2),
    )
    # Sources are excluded and deferred in one global order, so one side lists all of a pair's uncounted sources.
    # A side whose list is not full has no other wide sources, so the shorter list gives the upper bound.
    return matches.filter("waits OR dst < other").selectExpr(
        "least(dst, other) AS id_a",
        "greatest(dst, other) AS id_b",
        "1 AS counted",
        "least(spare, other_spare) AS uncounted",
    )


def _find_candidates_by_subset(
    graph: Graph, targets: DataFrame, min_common: int
) -> DataFrame:
    """Return ``(id_a, id_b, counted, uncounted)`` for targets sharing ``min_common`` excluded or deferred sources."""
    index_subsets = itertools.combinations(
        range(_max_deferred_sources(min_common)), min_common
    )
    index_arrays_sql = ", ".join(
        f"array({', '.join(map(str, indices))})" for indices in index_subsets
    )
    subsets = keep(
        targets.filter("size(deferred) > 0")
        .selectExpr("id", "concat(aside, deferred) AS held")
        .selectExpr(
            "*",
            f"explode(filter(array({index_arrays_sql}), places -> array_max(places) < size(held))) AS places",
        )
        .selectExpr(
            "xxhash64(transform(places, place -> held[place])) AS subset", "id"
        ),
        count=F.count("*"),
    )
    join_sides = (subsets.frame.toDF("subset", f"id_{side}") for side in "ab")
    matches = blocked_join(
        *join_sides,
        on="subset",
        partitions=choose_partition_count(graph.spark, subsets.totals["count"]),
    )
    return matches.filter("id_a < id_b").selectExpr(
        "id_a", "id_b", "0 AS counted", f"{min_common} AS uncounted"
    )


def _add_common_source_counts(
    graph: Graph, candidates: DataFrame, max_excluded: int
) -> DataFrame:
    """Add ``common_sources``. A source excluded by just one target can cite the other only if its list is full."""
    unpivot_expr = (
        "stack(2, id_a, aside_a, aside_b, id_b, aside_b, aside_a) AS (dst, own, others)"
    )
    links_to_check = keep(
        candidates.selectExpr("id_a", "id_b", unpivot_expr)
        .filter(F.size("own") == max_excluded)
        .select(
            "id_a",
            "id_b",
            "dst",
            F.explode(F.array_except("others", "own")).alias("src"),
        ),
        count=F.count("*"),
    )
    hot_keys = find_hot_keys(links_to_check.frame, PAIR, links_to_check.totals["count"])
    verified_counts = (
        skew_aware_join(links_to_check.frame, graph.links, PAIR, hot_keys)
        .groupBy("id_a", "id_b")
        .count()
    )
    overlap_sizes = (
        F.size(F.array_intersect(f"{column}_a", f"{column}_b"))
        for column in ("aside", "deferred")
    )
    common = F.col("counted") + sum(overlap_sizes) + F.zeroifnull("count")
    return candidates.join(verified_counts, ["id_a", "id_b"], "left").withColumn(
        "common_sources", common
    )


def _meets_ratio_threshold(part: str, min_ratio: Fraction, total: Column) -> Column:
    """Check ``part / total >= min_ratio``, cross-multiplying to avoid rounding."""
    return F.col(part) * min_ratio.denominator >= total * min_ratio.numerator


def find_similar_link_lists(
    graph: Graph, threshold: Fraction = Fraction(4, 5), min_targets: int = 8
) -> DataFrame:
    """Return all pairs in a simple graph whose target sets have a Jaccard index of at least ``threshold``.

    Identical lists are deduplicated before comparison and expanded back into page pairs at the end.
    """
    duplicates = find_identical_link_lists(
        graph.links, min_targets, sentinel=None
    ).select("id", "group_id")
    eligible_pages = graph.vertices.filter(F.col("out_degree") >= min_targets).join(
        duplicates, "id", "left"
    )
    members = keep(
        eligible_pages.selectExpr(
            "id", "out_degree AS targets", "coalesce(group_id, id) AS leader"
        )
    ).frame
    distinct_lists = members.filter("id = leader").select("id", "targets")
    self_pairs = (
        members.filter("id <> leader")
        .selectExpr("leader", "leader", "targets", "1D")
        .distinct()
    )
    pairs = (
        _find_similar_distinct_lists(graph, distinct_lists, threshold)
        .union(self_pairs)
        .selectExpr("*", "id_a = id_b AS within")
    )
    for id_column in ("id_a", "id_b"):
        group_members = members.selectExpr("leader", f"id AS {id_column}")
        materialized_pairs = materialize_in_small_tasks(
            pairs.withColumnRenamed(id_column, "leader")
        ).frame
        pairs = blocked_join(
            group_members,
            materialized_pairs,
            "leader",
            choose_partition_count(graph.spark, graph.link_count),
        ).drop("leader")
    return pairs.filter("NOT within OR id_a < id_b").selectExpr(
        "least(id_a, id_b) AS id_a",
        "greatest(id_a, id_b) AS id_b",
        "common_targets",
        "jaccard",
    )


def _find_similar_distinct_lists(
    graph: Graph, lists: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find similar pairs among ``lists``, a table of ``(id, targets)``, using prefix filtering.

    With targets sorted by ascending in-degree, two similar lists must share an entry in their prefixes
    (Xiao, Wang, Lin and Yu, 2008). Candidate pairs are then verified against their full lists.
    """
    links = graph.at_source(
        graph.at_target(graph.links, graph.vertices.select("id", "in_degree")), lists
    )
    entries = materialize_in_small_tasks(
        with_row_number(links, ["src"], ["in_degree", "dst"], graph.hot_sources)
        .filter("in_degree > 1")
        .selectExpr("dst", "src", "targets", "targets - position + 1 AS remaining")
    ).frame

    def get_prefix_entries(side: str, min_ratio: Fraction) -> DataFrame:
        """Return the entries with at least ``min_ratio`` of their list remaining, counting the entry itself."""
        prefix = entries.filter(
            _meets_ratio_threshold("remaining", min_ratio, F.col("targets"))
        )
        return prefix.toDF("dst", side, f"{side}_targets", f"{side}_remaining")

    # Two lists meet the threshold when their overlap is at least this fraction of their combined length.
    min_overlap_ratio = threshold / (1 + threshold)
    total_length = F.col("longer_targets") + F.col("shorter_targets")
    pair_columns = ["shorter", "shorter_targets", "longer", "longer_targets"]
    partitions = max(
        choose_partition_count(graph.spark, graph.link_count),
        compute_task_count(graph.spark, graph.link_count),
    )
    longer = get_prefix_entries("longer", threshold)
    shorter = get_prefix_entries("shorter", 2 * min_overlap_ratio)
    candidates = (
        blocked_join(longer, shorter, on="dst", partitions=partitions)
        .filter("(shorter_targets, shorter) < (longer_targets, longer)")
        .filter(
            _meets_ratio_threshold("longer_remaining", min_overlap_ratio, total_length)
            & _meets_ratio_threshold(
                "shorter_remaining", min_overlap_ratio, total_length
            )
        )
        .select(*pair_columns)
        .distinct()
    )
    common = F.col("common_targets")
    return (
        blocked_join(
            entries.selectExpr("src AS shorter", "dst"),
            candidates,
            on="shorter",
            partitions=partitions,
        )
        .join(entries.selectExpr("src AS longer", "dst"), ["longer", "dst"])
        .groupBy(*pair_columns)
        .agg(F.count("*").alias("common_targets"))
        .filter(
            _meets_ratio_threshold("common_targets", min_overlap_ratio, total_length)
        )
        .select(
            F.least("shorter", "longer").alias("id_a"),
            F.greatest("shorter", "longer").alias("id_b"),
            common,
            (common / (total_length - common)).alias("jaccard"),
        )
    )


def find_identical_link_lists(
    edges: DataFrame, min_targets: int = 8, sentinel: int | None = SENTINEL
) -> DataFrame:
    """Return ``(id, group_id, group_size, targets)`` for pages with duplicate target sets, ignoring self-links.

    ``group_id`` is the group's smallest id. Sets are compared by size and a 128-bit digest that is partially
    aggregated before the shuffle, so long lists and large groups are never collected or self-joined.
    """
    digest = [
        F.bit_xor(F.xxhash64(F.lit(salt), "dst")).alias(f"digest_{salt}")
        for salt in range(2)
    ]
    links = real_links(edges, sentinel).filter("src <> dst").distinct()
    lists = links.groupBy(F.col("src").alias("id")).agg(
        F.count("*").alias("targets"), *digest
    )
    lists = materialize_in_small_tasks(
        lists.filter(F.col("targets") >= min_targets)
    ).frame
    groups = GroupTotals(
        lists, lists.drop("id").columns, "group_size", F.min("id").alias("group_id")
    )
    return (
        groups.attach(lists)
        .filter("group_size > 1")
        .select("id", "group_id", "group_size", "targets")
    )


def compute_clustering_metrics(graph: Graph) -> DataFrame:
    """Compute neighbours, mutual neighbours, triangles and clustering coefficient per vertex of an undirected graph.

    Each edge is oriented towards its higher-degree endpoint, which bounds out-degree by ``sqrt(2E)``.
    Each triangle is then found once, by intersecting two adjacency lists (Schank and Wagner, 2005).
    """
    with_degrees = graph.at_both_ends(
        graph.links.filter("src < dst"), graph.vertices.select("id", "out_degree")
    )
    oriented_edges = with_degrees.selectExpr(
        "if(src_out_degree <= dst_out_degree, src, dst) AS id",
        "if(src_out_degree <= dst_out_degree, dst, src) AS top",
    )
    adjacency = keep(
        oriented_edges.repartition("id")
        .groupBy("id")
        .agg(F.collect_list("top").alias("above"))
    ).frame
    wedges = adjacency.filter(F.size("above") > 1).selectExpr(
        "id AS src", "above AS own", "explode(above) AS dst"
    )
    # A hot vertex only points to vertices of equal or higher degree, so the broadcast lists are short too.
    triangles = graph.at_target(wedges, adjacency).select(
        *PAIR, F.explode(F.array_intersect("own", "above")).alias("top")
    )
    triangle_vertices = triangles.select(
        F.explode(F.array(*PAIR, "top")).alias("id"), F.lit(True).alias("is_corner")
    )
    mutual_links = graph.links.filter("mutual").select(
        F.col("src").alias("id"), F.lit(False).alias("is_corner")
    )
    counts = (
        triangle_vertices.unionByName(mutual_links)
        .groupBy("id")
        .agg(
            F.count_if(~F.col("is_corner")).alias("mutual_neighbours"),
            F.count_if("is_corner").alias("triangles"),
        )
    )
    neighbours = F.col("neighbours")
    return (
        graph.vertices.selectExpr("id", "out_degree AS neighbours")
        .join(counts, "id", "left")
        .fillna(0)
        .withColumn(
            "clustering", F.try_divide("triangles", neighbours / 2 * (neighbours - 1))
        )
    )

"""Conversions between links, adjacency records with a full ``links`` array, and slices of those arrays.

Processing uses slices, ``(id, part, out_degree, links)``, to bound row size for high-degree vertices. Every vertex
has a slice 0, which is empty for dangling vertices. Slices are merged only when a text line needs the full list.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranktide.functions.columns import max_or_zero, sum_or_zero
from ranktide.functions.lines import SENTINEL, empty_links
from ranktide.operators.graph import Graph
from ranktide.plans.ordering import with_row_number
from ranktide.plans.scratch import keep
from ranktide.plans.skew import HotKeys, find_hot_keys_from_counts, skew_aware_join

SLICE_LINKS = 4096


def _single_slice_lists(links: DataFrame) -> DataFrame:
    """Return ``(src, part, links)`` with sorted targets, for sources known to fit in one slice."""
    # Partial aggregation would not reduce the shuffle size, so repartition the raw rows first.
    adjacency = (
        links.repartition("src")
        .groupBy("src")
        .agg(F.sort_array(F.collect_list("dst")).alias("links"))
    )
    return adjacency.withColumn("part", F.lit(0))


def _multi_slice_lists(
    links: DataFrame, hot_sources: HotKeys, slice_size: int
) -> DataFrame:
    """Return ``(src, part, links)`` with sorted targets in slices of ``slice_size``, for sources of any degree."""
    slice_index = (
        F.floor((F.col("position") - 1) / slice_size).cast("int").alias("part")
    )
    numbered = with_row_number(links, ["src"], ["dst"], hot_sources)
    return numbered.groupBy("src", slice_index).agg(
        F.sort_array(F.collect_list("dst")).alias("links")
    )


def build_adjacency(graph: Graph) -> DataFrame:
    """Build adjacency list slices for every vertex, with targets in ascending order and duplicates preserved."""
    hubs = keep(
        graph.vertices.filter(F.col("out_degree") > SLICE_LINKS).select(
            "id", "out_degree"
        ),
        count=F.count("*"),
    )
    non_hub_links = (
        graph.at_source(graph.links, hubs.frame, "left_anti")
        if hubs.totals["count"]
        else graph.links
    )
    slices = _single_slice_lists(non_hub_links).withColumn(
        "out_degree", F.size("links").cast("bigint")
    )
    if hubs.totals["count"]:
        hub_slices = _multi_slice_lists(
            graph.at_source(graph.links, hubs.frame, "left_semi"),
            graph.hot_sources,
            SLICE_LINKS,
        )
        slices = slices.unionByName(graph.at_source(keep(hub_slices).frame, hubs.frame))
    dangling = graph.vertices.filter("out_degree = 0").select(
        "id", F.lit(0).alias("part"), "out_degree", empty_links().alias("links")
    )
    return dangling.unionByName(slices.withColumnRenamed("src", "id"))


def distinct_lists(links: DataFrame, slice_size: int) -> DataFrame:
    """Return ``(id, part, links)`` with each source's sorted, deduplicated targets in slices of ``slice_size``."""
    hubs = keep(
        links.groupBy("src").count().filter(F.col("count") > slice_size),
        widest=max_or_zero("count"),
    )
    hot_keys = find_hot_keys_from_counts(
        hubs.frame, ["src"], "count", hubs.totals["widest"]
    )
    non_hub_slices = _single_slice_lists(
        skew_aware_join(links, hubs.frame, ["src"], hot_keys, "left_anti")
    )
    hub_slices = _multi_slice_lists(
        keep(
            skew_aware_join(
                links, hubs.frame, ["src"], hot_keys, "left_semi"
            ).distinct()
        ).frame,
        hot_keys,
        slice_size,
    )
    return hub_slices.unionByName(
        non_hub_slices.withColumn("links", F.array_distinct("links"))
    ).withColumnRenamed("src", "id")


def slice_records(records: DataFrame) -> DataFrame:
    """Split adjacency records into slices, preserving link order. Other columns are repeated on each slice."""
    other_cols = records.drop("links").columns
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("links"), F.lit(1)), F.lit(SLICE_LINKS)
    )
    slices = F.transform(starts, lambda start: F.slice("links", start, SLICE_LINKS))
    # Drop the full array before exploding so that it is not copied to every slice.
    sliced = records.select(
        *other_cols,
        F.size("links").cast("bigint").alias("out_degree"),
        slices.alias("slices")
    )
    return sliced.select(
        *other_cols, "out_degree", F.posexplode("slices").alias("part", "links")
    )


def concat_slices() -> Column:
    """Return an aggregate expression that concatenates a vertex's slices in order."""
    return F.flatten(F.sort_array(F.collect_list(F.struct("part", "links")))["links"])


def merge_slices(slices: DataFrame, *vertex_cols: str) -> DataFrame:
    """Merge slices into ``(id, *vertex_cols, links)`` records. Only multi-slice lists are shuffled."""
    is_single_slice = F.col("out_degree") <= SLICE_LINKS
    merged = (
        slices.filter(~is_single_slice)
        .groupBy("id", *vertex_cols)
        .agg(concat_slices().alias("links"))
    )
    return (
        slices.filter(is_single_slice)
        .select("id", *vertex_cols, "links")
        .unionByName(merged)
    )


def records_to_edges(records: DataFrame) -> DataFrame:
    """Explode records into ``(src, link_no, dst, src_rank)`` in link order. Dangling records link to the sentinel."""
    return records.select(
        "id", "rank", F.posexplode_outer("links").alias("index", "dst")
    ).select(
        F.col("id").alias("src"),
        (F.zeroifnull("index") + 1).alias("link_no"),
        F.coalesce("dst", F.lit(SENTINEL)).alias("dst"),
        F.col("rank").alias("src_rank"),
    )


def add_missing_targets(
    records: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Add a zero-filled dangling record for each link target that has no record, so no rank is lost.

    ``records`` may also be slices. It is read three times, so it should be materialized. If it is already
    partitioned by id into ``num_partitions`` partitions, the result has the same partitioning.
    """
    targets = records.select(F.explode("links").alias("id")).distinct()
    missing_targets = keep(targets.join(records, "id", "left_anti")).frame
    zero_cols = [F.lit(0).alias(name) for name in records.drop("id", "links").columns]
    dangling = missing_targets.select("id", empty_links().alias("links"), *zero_cols)
    return records.unionByName(
        dangling.repartition(num_partitions, "id") if num_partitions else dangling
    )


def undeclared_targets(records: DataFrame) -> DataFrame:
    """Return the in-link count, distinct source count and incoming rank of each target that has no record."""
    contributions = records.select(
        F.try_divide("rank", F.size("links")).alias("share"),
        F.sort_array("links").alias("links"),
    )
    # After sorting, only a link's last duplicate differs from the next, so distinct sources need no extra shuffle.
    links_with_next = F.arrays_zip("links", F.slice("links", 2, F.size("links")))
    return (
        contributions.select("share", F.inline(links_with_next).alias("id", "next"))
        .groupBy("id")
        .agg(
            F.count("*").alias("in_links"),
            F.count_if(~F.equal_null("id", "next")).alias("distinct_sources"),
            F.sum("share").alias("inflow"),
        )
        .join(records, "id", "left_anti")
    )


def dangling_records(records: DataFrame) -> DataFrame:
    """Return the rank, in-link count and fraction of the dangling mass for each record with no out-links."""
    dangling = keep(
        records.filter(F.size("links") == 0).select("id", "rank"),
        mass=sum_or_zero("rank"),
    )
    in_link_counts = (
        records.select(F.explode("links").alias("id")).groupBy("id").count()
    )
    return dangling.frame.join(in_link_counts, "id", "left").select(
        "id",
        "rank",
        F.zeroifnull("count").alias("in_links"),
        F.try_divide("rank", F.lit(dangling.totals["mass"])).alias("mass_share"),
    )

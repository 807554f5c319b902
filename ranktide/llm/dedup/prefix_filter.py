"""Exact prefix filtering to generate candidate pairs in large buckets without an all-pairs comparison.

With each set's shingles sorted by ascending frequency, two similar sets must share a shingle in both
prefixes, followed by enough remaining shingles (Xiao et al., 2008). Common boilerplate sorts into the
suffix, so documents that share nothing else are never paired.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranktide.functions.columns import max_or_zero
from ranktide.plans.scratch import keep, materialize_with_shuffle_cleanup
from ranktide.plans.skew import (
    GroupTotals,
    blocked_join,
    find_hot_keys_from_counts,
    skew_aware_join,
)
from ranktide.session import get_shuffle_partitions


def filter_duplicate_keys(rows: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Return the rows whose ``key`` occurs more than once, with the key's ``frequency`` and ``aggregates`` added."""
    key_counts = rows.groupBy(key).agg(F.count("*").alias("frequency"), *aggregates)
    duplicates = materialize_with_shuffle_cleanup(
        key_counts.filter("frequency > 1"), largest=max_or_zero("frequency")
    )
    return skew_aware_join(
        rows,
        duplicates.frame,
        [key],
        find_hot_keys_from_counts(
            duplicates.frame, [key], "frequency", duplicates.totals["largest"]
        ),
    )


def find_candidate_pairs(shingle_sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return all candidate ``(node, other)`` pairs with different roots from ``(node, root, shingles)`` rows."""
    prefixes = materialize_with_shuffle_cleanup(
        _prefix_shingles(shingle_sets, threshold_pct)
    ).frame
    size = F.col("size")
    # Positional filter: if this is the first shared shingle, any larger partner set cannot reach the threshold.
    prefixes = prefixes.withColumn(
        "largest_partner",
        F.expr(f"{100 + threshold_pct} * remaining DIV {threshold_pct} - size"),
    )
    # Every pair has at least one set outside the shared shingle's most common root, so only those sets need to probe.
    main_root = F.mode("root", deterministic=True).alias("main_root")
    shingle_stats = GroupTotals(
        prefixes, ["shingle"], "holders", main_root, F.min(size).alias("least_size")
    )
    probes = keep(
        shingle_stats.attach(prefixes).filter(
            "root <> main_root AND least_size <= largest_partner"
        )
    ).frame
    size_limits = keep(
        probes.groupBy("shingle").agg(F.max("largest_partner").alias("largest_sought"))
    ).frame
    candidates = skew_aware_join(
        prefixes, size_limits, ["shingle"], shingle_stats.hot
    ).filter(size <= F.col("largest_sought"))
    keyed_probes = probes.select(
        "shingle", F.struct("node", "root", size, "largest_partner").alias("searcher")
    )
    joined = blocked_join(
        candidates,
        keyed_probes,
        "shingle",
        get_shuffle_partitions(shingle_sets.sparkSession),
    )
    return (
        joined.filter(
            "root <> searcher.root AND size <= searcher.largest_partner AND searcher.size <= largest_partner"
        )
        .selectExpr(
            "greatest(node, searcher.node) AS node",
            "least(node, searcher.node) AS other",
        )
        .distinct()
    )


def _prefix_shingles(shingle_sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return ``(shingle, node, root, size, remaining)`` for prefix shingles: those that can be a set's first match.

    Shingles unique to one set sort first and are omitted. ``remaining`` counts a shingle and those after it.
    """
    exploded_shingles = shingle_sets.select(
        "node", F.explode("shingles").alias("shingle")
    )
    sorted_by_frequency = F.sort_array(
        F.collect_list(F.struct("frequency", "shingle"))
    )["shingle"]
    shared_shingles = (
        filter_duplicate_keys(exploded_shingles, "shingle")
        .groupBy("node")
        .agg(sorted_by_frequency.alias("shared"))
    )
    sets_with_size = shared_shingles.join(
        shingle_sets.select(
            "node", "root", F.size("shingles").cast("bigint").alias("size")
        ),
        "node",
    )
    min_overlap = F.expr(f"({threshold_pct} * size + 99) DIV 100")
    prefix = F.slice(
        "shared",
        1,
        F.greatest(F.size("shared") - min_overlap + 1, F.lit(0)).cast("int"),
    )
    return sets_with_size.select(
        "node",
        "root",
        "size",
        F.size("shared").alias("n_shared"),
        F.posexplode(prefix).alias("position", "shingle"),
    ).selectExpr(
        "shingle", "node", "root", "size", "bigint(n_shared - position) AS remaining"
    )

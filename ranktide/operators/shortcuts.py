"""Shortcut links that let a traversal cross long chains in a logarithmic number of hops.

Each shortcut represents an existing path and has that path's ``length``, so it speeds up propagation without
changing the result.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranktide.functions.columns import step_literal
from ranktide.operators.graph import PAIR
from ranktide.plans.ordering import top_n_per_group
from ranktide.plans.scratch import keep
from ranktide.plans.skew import find_hot_keys, skew_aware_join

# The maximum number of predecessors for a chain candidate, and the maximum number of links to and from other
# candidates for it to be contracted.
_CHAIN_SOURCES = 4
_BRIDGED_LINKS = 8

# Vertices with more targets than this are skipped to keep the adjacency lists small.
_CHAIN_TARGETS = 1024

_VOTES_TYPE = "array<struct<src: bigint, dst: bigint, length: int, votes: int>>"


def with_doubled_links(links: DataFrame) -> DataFrame:
    """Add shortcuts along last-reached predecessors, for traversals that wait for all of a vertex's predecessors.

    Pointer doubling gives each vertex a link from its ancestors 2, 4, 8, ... steps up that predecessor chain.
    """
    level = keep(_last_sources(links), count=F.count("*"))
    link_dfs = [links]
    length = 1
    # A chain twice as long can exist only if the current level has more than ``length`` links.
    while level.totals["count"] > length:
        ancestors = level.frame.toDF("origin", "src")
        doubled = skew_aware_join(
            level.frame,
            ancestors,
            ["src"],
            find_hot_keys(level.frame, ["src"], level.totals["count"]),
        )
        level = keep(
            doubled.filter("origin <> dst").selectExpr("origin AS src", "dst"),
            count=F.count("*"),
        )
        length *= 2
        link_dfs.append(level.frame.withColumn("length", F.lit(length)))
    return reduce(DataFrame.unionByName, link_dfs)


def _last_sources(links: DataFrame) -> DataFrame:
    """Return ``(src, dst)`` where ``src`` is the only predecessor or depends on all others, as in a ladder graph."""
    capped_links = top_n_per_group(
        links.select(*PAIR).distinct(), ["dst"], ["src"], _CHAIN_SOURCES + 1
    )
    source_lists = capped_links.groupBy("dst").agg(
        F.collect_list("src").alias("sources")
    )
    candidates = keep(
        source_lists.filter(F.size("sources") <= _CHAIN_SOURCES), count=F.count("*")
    )
    exploded = candidates.frame.withColumn("src", F.explode("sources"))
    hot_keys = find_hot_keys(exploded, ["src"], candidates.totals["count"])
    uncovered_sources = F.array_except(
        F.array_remove("sources", F.col("src")), F.coalesce("awaited", F.array())
    )
    last_sources = skew_aware_join(
        exploded, candidates.frame.toDF("src", "awaited"), ["src"], hot_keys, "left"
    ).filter(F.size(uncovered_sources) == 0)
    return (
        last_sources.filter("src <> dst")
        .groupBy("dst")
        .agg(F.min("src").alias("src"))
        .select(*PAIR)
    )


def with_bridges(links: DataFrame) -> DataFrame:
    """Add a contraction hierarchy (Geisberger et al., 2008) over chains, for traversals that propagate minima.

    Each level contracts an independent set of about a third of a chain's vertices, replacing them with shortcuts.
    This also works for bidirectional chains, such as previous/next page links. Links with different values in any
    additional columns are treated as separate graphs.
    """
    group_cols = links.drop(*PAIR, "length").columns
    level = keep(_chain_links(links, group_cols), count=F.count("*"))
    link_dfs = [links]
    for level_index in range(3 * level.totals["count"].bit_length()):
        level = keep(
            _contract_chains(level.frame, group_cols, level_index),
            bridges=F.count_if("is_bridge"),
        )
        if not level.totals["bridges"]:
            break
        link_dfs.append(level.frame.filter("is_bridge").drop("is_bridge"))
    return reduce(DataFrame.unionByName, link_dfs)


def _links_by_endpoint(links: DataFrame, group_cols: list[str]) -> DataFrame:
    """Emit one row per link endpoint, keyed by ``id``, with the opposite endpoint in ``other``."""
    return links.selectExpr(
        "stack(2, src, dst, true, dst, src, false) AS (id, other, outgoing)",
        "length",
        *group_cols
    )


def _chain_links(links: DataFrame, group_cols: list[str]) -> DataFrame:
    """Return the distinct links whose endpoints are both chain candidates."""
    distinct_links = keep(links.filter("src <> dst").distinct(), count=F.count("*"))
    in_degree = F.count_if(~F.col("outgoing"))
    out_degree = F.count_if("outgoing")
    on_chain = (
        in_degree.between(1, _CHAIN_SOURCES) & out_degree.between(1, _CHAIN_TARGETS)
    ).alias("on_chain")
    candidates = keep(
        _links_by_endpoint(distinct_links.frame, group_cols)
        .groupBy("id", *group_cols)
        .agg(on_chain)
        .filter("on_chain")
    ).frame
    chain_links = distinct_links.frame
    for endpoint in PAIR:
        hot_keys = find_hot_keys(
            distinct_links.frame,
            [endpoint, *group_cols],
            distinct_links.totals["count"],
        )
        chain_links = skew_aware_join(
            chain_links,
            candidates.withColumnRenamed("id", endpoint),
            [endpoint, *group_cols],
            hot_keys,
            "left_semi",
        )
    return chain_links


def _contract_chains(
    links: DataFrame, group_cols: list[str], level_index: int
) -> DataFrame:
    """Build the next level by contracting each low-degree vertex whose hash is lower than all its neighbours'."""

    def hash_vertex(vertex_col: str) -> Column:
        return F.xxhash64(step_literal(level_index), vertex_col)

    link = F.struct("other", "length")
    outgoing = F.col("outgoing")
    is_dense = F.count("*") > _BRIDGED_LINKS
    vertices = (
        _links_by_endpoint(links, group_cols)
        .groupBy("id", *group_cols)
        .agg(
            F.collect_list(F.when(~outgoing, link)).alias("ins"),
            F.collect_list(F.when(outgoing, link)).alias("outs"),
            (~is_dense & (hash_vertex("id") < F.min(hash_vertex("other")))).alias(
                "bridged"
            ),
            is_dense.alias("dense"),
        )
    )
    # A link is retained only with a vote from each endpoint. Shortcuts are emitted with both votes.
    shortcuts = "flatten(transform(ins, i -> transform(outs, o -> (i.other, o.other, i.length + o.length, 2))))"
    in_links, out_links = (
        "transform(ins, i -> (i.other, id, i.length, 1))",
        "transform(outs, o -> (id, o.other, o.length, 1))",
    )
    shortcuts, in_links, out_links = (
        F.expr(sql_expr).cast(_VOTES_TYPE)
        for sql_expr in (shortcuts, in_links, out_links)
    )
    return (
        vertices.filter("NOT dense")
        .select(
            F.inline(
                F.when(F.col("bridged"), shortcuts).otherwise(
                    F.concat(in_links, out_links)
                )
            ),
            *group_cols
        )
        .groupBy(*PAIR, *group_cols)
        .agg(
            F.min("length").alias("length"),
            (F.max("votes") == 2).alias("is_bridge"),
            F.sum("votes").alias("votes"),
        )
        .filter("votes >= 2 AND src <> dst")
        .drop("votes")
    )

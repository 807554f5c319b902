"""Directed multigraph representation shared by the graph operators."""

import math
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ranktide.functions.columns import max_or_zero, sum_or_zero
from ranktide.functions.lines import SENTINEL
from ranktide.plans.loop import Loop
from ranktide.plans.scratch import keep
from ranktide.plans.sizing import materialize_in_small_tasks, compute_task_count
from ranktide.plans.skew import HotKeys, find_hot_keys_from_counts, skew_aware_join
from ranktide.session import get_shuffle_partitions

PAIR = ["src", "dst"]


def is_link() -> Column:
    """Return a predicate for rows with two non-null endpoints, as opposed to rows that only declare a vertex."""
    return F.isnotnull("src") & F.isnotnull("dst")


def edge_ends(
    edges: DataFrame, sentinel: int | None = SENTINEL, *extra_cols: Column | str
) -> DataFrame:
    """Select ``(src, dst, *extra_cols)``, casting the endpoints to bigint and replacing the sentinel with null."""
    endpoints = {name: F.col(name).cast("bigint") for name in PAIR}
    if sentinel is not None:
        endpoints = {
            name: F.when(endpoint != sentinel, endpoint)
            for name, endpoint in endpoints.items()
        }
    return edges.withColumns(endpoints).select(*PAIR, *extra_cols)


def real_links(edges: DataFrame, sentinel: int | None = SENTINEL) -> DataFrame:
    """Return the edges with no null or sentinel endpoint, including duplicates and self-loops."""
    is_valid_link = (
        is_link()
        if sentinel is None
        else (F.col("src") != sentinel) & (F.col("dst") != sentinel)
    )
    return edge_ends(edges.filter(is_valid_link), sentinel=None)


def _without_sentinel(
    vertices: DataFrame | None, sentinel: int | None
) -> DataFrame | None:
    return (
        vertices
        if vertices is None or sentinel is None
        else vertices.filter(F.col("id") != sentinel)
    )


def count_pairs(links: DataFrame) -> DataFrame:
    """Deduplicate ``links`` and add each row's occurrence count as ``copies``."""
    return links.groupBy(*links.columns).agg(F.count("*").alias("copies"))


def degrees(
    edges: DataFrame, vertices: DataFrame | None = None, weight: str | None = None
) -> DataFrame:
    """Compute ``(id, out_degree, in_degree)`` for every id in ``edges`` or ``vertices`` in one aggregation.

    With a ``weight`` column, the degrees are sums of weights, and ``out_rows`` and ``in_rows`` hold the row counts.
    """
    # ``outgoing`` is null for rows that only declare a vertex.
    endpoints = edges.withColumn("linked", F.when(is_link(), True)).selectExpr(
        "*", "stack(2, src, linked, dst, NOT linked) AS (id, outgoing)"
    )
    if vertices is not None:
        endpoints = endpoints.unionByName(
            vertices.select("id"), allowMissingColumns=True
        )
    directions = {"out": F.col("outgoing"), "in": ~F.col("outgoing")}
    measures = (
        {"degree": F.col(weight), "rows": F.lit(1)} if weight else {"degree": F.lit(1)}
    )
    agg_exprs = [
        F.sum(F.when(condition, measure).otherwise(0)).alias(f"{direction}_{name}")
        for name, measure in measures.items()
        for direction, condition in directions.items()
    ]
    return endpoints.filter("id IS NOT NULL").groupBy("id").agg(*agg_exprs)


@dataclass(frozen=True)
class Graph:
    """A graph's links and vertices, with the counts and hot keys used to plan downstream steps.

    ``links`` has ``link_count`` rows of ``src``, ``dst`` and any additional columns. ``weight`` names the
    link weight column; if it is None, every link has weight 1. ``vertices`` is a materialized DataFrame
    of ``(id, out_degree, in_degree)``.
    """

    links: DataFrame
    weight: str | None
    vertices: DataFrame
    vertex_count: int
    link_count: int
    hot_sources: HotKeys
    hot_targets: HotKeys

    @classmethod
    def from_edges(
        cls,
        edges: DataFrame,
        vertices: DataFrame | None = None,
        sentinel: int | None = SENTINEL,
    ) -> Self:
        """Build a multigraph from an edge table, preserving duplicate links and self-loops.

        Every id in either column or in ``vertices`` is a vertex, except null and the sentinel. Pass
        ``sentinel=None`` when 0 is a valid id.
        """
        graph = cls.from_links(
            edge_ends(edges, sentinel), _without_sentinel(vertices, sentinel)
        )
        # Select the same links using a predicate that can be pushed down to the scan.
        return replace(graph, links=real_links(edges, sentinel))

    @classmethod
    def weighted(
        cls,
        edges: DataFrame,
        weight: str,
        vertices: DataFrame | None = None,
        sentinel: int | None = SENTINEL,
        strict: bool = False,
    ) -> Self:
        """Build a graph whose vertices distribute rank in proportion to a ``weight`` column, such as clicks.

        Null, negative and non-finite weights are treated as 0, or fail the job if ``strict`` is set. A vertex
        whose outgoing weights are all 0 is dangling.
        """
        raw_weight = F.col(weight).cast("double")
        is_valid = ~is_link() | ((raw_weight >= 0) & (raw_weight < math.inf))
        on_invalid = (
            F.raise_error("Link weights must be finite and not negative")
            if strict
            else 0.0
        )
        validated_weight = F.when(is_valid, raw_weight).otherwise(on_invalid)
        links = edge_ends(edges, sentinel, weight).withColumn(weight, validated_weight)
        graph = cls.from_links(links, _without_sentinel(vertices, sentinel), weight)
        if graph.vertices.filter(
            "out_degree > 0 AND out_degree NOT BETWEEN 1e-150 AND 1e150"
        ).isEmpty():
            return graph
        # Dividing a rank by an extreme total could overflow or underflow, so normalize by each source's max weight.
        max_weights = keep(
            graph.links.groupBy(F.col("src").alias("id")).agg(
                F.max(weight).alias("heaviest")
            )
        ).frame
        normalized_weight = F.zeroifnull(F.try_divide(weight, "heaviest")).alias(weight)
        links = keep(
            graph.at_source(graph.links, max_weights).select(*PAIR, normalized_weight)
        ).frame
        return cls.from_links(links, graph.vertices, weight)

    @classmethod
    def simple(cls, edges: DataFrame, sentinel: int | None = SENTINEL) -> Self:
        """Build a simple graph, dropping duplicate links and self-loops but preserving all vertices."""
        links = edge_ends(edges, sentinel).withColumn("dst", F.nullif("dst", "src"))
        return cls.from_links(materialize_in_small_tasks(links.distinct()).frame)

    @classmethod
    def undirected(cls, edges: DataFrame, sentinel: int | None = SENTINEL) -> Self:
        """Build a symmetric simple graph on the same vertices; ``mutual`` flags links reciprocated in the input."""
        pairs = materialize_in_small_tasks(
            edge_ends(edges, sentinel)
            .selectExpr(
                "least(src, dst) AS src",
                "if(src <> dst, greatest(src, dst), NULL) AS dst",
                "src < dst AS up",
            )
            .groupBy(*PAIR)
            .agg((F.min("up") != F.max("up")).alias("mutual"))
        )
        symmetric_graph = cls.from_links(pairs.frame).two_way()
        return replace(symmetric_graph, links=symmetric_graph.links.drop("forward"))

    @classmethod
    def from_links(
        cls,
        links: DataFrame,
        vertices: DataFrame | None = None,
        weight: str | None = None,
    ) -> Self:
        """Build a graph from ``(src, dst)`` rows of any id type. A row with a null endpoint only declares a vertex.

        ``links`` is read more than once, so materialize it first if it is expensive to compute.
        """
        out_count_col, in_count_col = (
            ("out_rows", "in_rows") if weight else ("out_degree", "in_degree")
        )
        degree_table = materialize_in_small_tasks(
            degrees(links, vertices, weight),
            vertex_count=F.count("*"),
            link_count=sum_or_zero(out_count_col),
            most_out=max_or_zero(out_count_col),
            most_in=max_or_zero(in_count_col),
        )
        return cls(
            links=links.filter(is_link()),
            weight=weight,
            vertices=degree_table.frame.select("id", "out_degree", "in_degree"),
            vertex_count=degree_table.totals["vertex_count"],
            link_count=degree_table.totals["link_count"],
            hot_sources=find_hot_keys_from_counts(
                degree_table.frame,
                ["id"],
                out_count_col,
                degree_table.totals["most_out"],
            ),
            hot_targets=find_hot_keys_from_counts(
                degree_table.frame, ["id"], in_count_col, degree_table.totals["most_in"]
            ),
        )

    @property
    def spark(self) -> SparkSession:
        """The session that the graph belongs to."""
        return self.vertices.sparkSession

    def loop(self) -> Loop:
        """Create a loop sized for this graph, scaling the link count by the width of the link rows."""
        return Loop(
            self.spark,
            self.vertex_count
            + self.link_count * (len(self.links.columns) // len(PAIR)),
        )

    def reversed(self) -> Self:
        """Return the graph with every link reversed."""
        return replace(
            self,
            links=self.links.withColumns({"src": F.col("dst"), "dst": F.col("src")}),
            vertices=self.vertices.withColumns(
                {"out_degree": F.col("in_degree"), "in_degree": F.col("out_degree")}
            ),
            hot_sources=self.hot_targets,
            hot_targets=self.hot_sources,
        )

    def two_way(self) -> Self:
        """Return the graph with every link in both directions; ``forward`` marks the original direction."""
        both_directions = F.expr(
            "stack(2, src, dst, true, dst, src, false) AS (src, dst, forward)"
        )
        degree = F.col("out_degree") + F.col("in_degree")
        return replace(
            self,
            links=self.links.select(both_directions, *self.links.drop(*PAIR).columns),
            vertices=self.vertices.withColumns(
                {"out_degree": degree, "in_degree": degree}
            ),
            link_count=2 * self.link_count,
            hot_sources=self.hot_sources | self.hot_targets,
            hot_targets=self.hot_sources | self.hot_targets,
        )

    def at_source(
        self, links: DataFrame, vertex_attrs: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join links of this graph to ``vertex_attrs`` (one row per ``id``) on ``src``."""
        return skew_aware_join(
            links, self._keyed_by(vertex_attrs, "src"), ["src"], self.hot_sources, how
        )

    def at_target(
        self, links: DataFrame, vertex_attrs: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join links of this graph to ``vertex_attrs`` (one row per ``id``) on ``dst``."""
        return skew_aware_join(
            links, self._keyed_by(vertex_attrs, "dst"), ["dst"], self.hot_targets, how
        )

    def _keyed_by(self, vertex_attrs: DataFrame, join_key: str) -> DataFrame:
        """Rename ``id`` to ``join_key``. The join inherits this partitioning, so repartition to keep tasks small."""
        keyed = vertex_attrs.withColumnRenamed("id", join_key)
        num_tasks = compute_task_count(self.spark, self.link_count)
        if num_tasks <= min(
            self.spark.sparkContext.defaultParallelism,
            get_shuffle_partitions(self.spark),
        ):
            return keyed
        return keyed.repartition(
            max(num_tasks, get_shuffle_partitions(self.spark)), join_key
        )

    def at_both_ends(
        self, links: DataFrame, vertex_attrs: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join each column ``x`` of ``vertex_attrs`` to links of this graph as ``src_x`` and ``dst_x``."""

        def prefix_columns(prefix: str) -> DataFrame:
            return vertex_attrs.toDF(
                *(
                    name if name == "id" else f"{prefix}_{name}"
                    for name in vertex_attrs.columns
                )
            )

        return self.at_target(
            self.at_source(links, prefix_columns("src"), how),
            prefix_columns("dst"),
            how,
        )

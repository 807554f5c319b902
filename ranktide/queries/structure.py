"""Graph structure queries: connected components, depths, neighbourhood similarity and communities.

Duplicate edges and self-loops do not affect reachability, so the traversals use the edge table
as is and avoid the shuffle needed to remove them.
"""

from pyspark.sql import DataFrame, SparkSession

from ranktide.operators import components, cores, similarity, traversal
from ranktide.operators.communities import find_communities
from ranktide.operators.graph import Graph
from ranktide.queries.inputs import load_link_graph, load_simple_graph
from ranktide.queries.sql_parts import SIMPLE_GRAPH, build_statement
from ranktide.sources.tables import read_stored_ranks, read_table


def weak_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weakly connected components, which identify subgraphs disconnected from the main graph."""
    return components.weak_components(load_link_graph(spark, data_dir))


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components: groups of mutually reachable pages within which rank circulates."""
    return components.strong_components(load_link_graph(spark, data_dir))


def rank_traps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rank sinks (groups of pages that receive rank but have no links leaving the group) and their total rank."""
    return components.find_traps(
        load_link_graph(spark, data_dir), read_stored_ranks(spark, data_dir)
    )


def bow_tie_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by bow-tie region: core, in, out, tendril or disconnected."""
    return components.bow_tie(load_link_graph(spark, data_dir))


def dead_end_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages that lead only to dead ends, layered by the round of dangling-page pruning that removes them."""
    return traversal.compute_dead_end_layers(load_link_graph(spark, data_dir))


def click_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's shortest-path distance from the nearest editor-curated topic page."""
    return traversal.compute_shortest_distances(
        load_link_graph(spark, data_dir), read_table(spark, data_dir, "topic_pages")
    )


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's k-core number, a measure that links from peripheral pages cannot inflate."""
    return cores.core_numbers(
        Graph.undirected(read_table(spark, data_dir, "link_edges"))
    )


def cocited_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of pages co-cited by at least five other pages."""
    return similarity.cocited_pairs(load_simple_graph(spark, data_dir), min_common=5)


COCITED_PAGES_SQL = build_statement(
    SIMPLE_GRAPH,
    "cited AS (SELECT src, dst, in_degree FROM links JOIN degrees ON id = dst)",
    """SELECT a.dst AS id_a, b.dst AS id_b, count(*) AS common_sources,
              count(*) / (a.in_degree + b.in_degree - count(*)) AS jaccard
       FROM cited a JOIN cited b ON a.src = b.src AND a.dst < b.dst
       GROUP BY a.dst, b.dst, a.in_degree, b.in_degree HAVING count(*) >= 5""",
)


def similar_link_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find page pairs with near-duplicate out-links, such as mirrors and templates that inflate their targets' rank."""
    return similarity.find_similar_link_lists(load_simple_graph(spark, data_dir))


SIMILAR_LINK_LISTS_SQL = build_statement(
    SIMPLE_GRAPH,
    "listed AS (SELECT src, dst, out_degree FROM links JOIN degrees ON id = src WHERE out_degree >= 8)",
    """SELECT a.src AS id_a, b.src AS id_b, count(*) AS common_targets,
              count(*) / (a.out_degree + b.out_degree - count(*)) AS jaccard
       FROM listed a JOIN listed b ON a.dst = b.dst AND a.src < b.src
       GROUP BY a.src, b.src, a.out_degree, b.out_degree HAVING jaccard >= 0.8e0""",
)


def mirror_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pages with identical sets of eight or more out-links, returning one row per page rather than per pair."""
    return similarity.find_identical_link_lists(
        read_table(spark, data_dir, "link_edges"), min_targets=8
    )


MIRROR_GROUPS_SQL = build_statement(
    SIMPLE_GRAPH,
    "lists AS (SELECT src AS id, list(dst ORDER BY dst) AS listed FROM links GROUP BY src HAVING count(*) >= 8)",
    """SELECT id, min(id) OVER alike AS group_id, count(*) OVER alike AS group_size, len(listed) AS targets
       FROM lists WINDOW alike AS (PARTITION BY listed) QUALIFY group_size > 1""",
)


def link_farm_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's reciprocal link count and local clustering coefficient as link farm indicators."""
    return similarity.compute_clustering_metrics(
        Graph.undirected(read_table(spark, data_dir, "link_edges"))
    )


LINK_FARM_SIGNALS_SQL = build_statement(
    SIMPLE_GRAPH,
    """edges AS MATERIALIZED (
        SELECT least(src, dst) AS low, greatest(src, dst) AS high, count(*) = 2 AS mutual FROM links GROUP BY ALL)""",
    "ends AS (SELECT unnest([low, high]) AS vertex, mutual FROM edges)",
    """corners AS (
        SELECT unnest([a.low, a.high, b.high]) AS vertex
        FROM edges a JOIN edges b ON a.high = b.low JOIN edges c ON c.low = a.low AND c.high = b.high)""",
    """SELECT *, 2 * triangles / nullif(neighbours * (neighbours - 1), 0) AS clustering
       FROM (SELECT id, (SELECT count(*) FROM ends WHERE vertex = id) AS neighbours,
                    (SELECT count(*) FROM ends WHERE vertex = id AND mutual) AS mutual_neighbours,
                    (SELECT count(*) FROM corners WHERE vertex = id) AS triangles
             FROM vertices)""",
)


def link_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of densely interlinked pages using only the link structure."""
    return find_communities(
        Graph.undirected(read_table(spark, data_dir, "link_edges"))
    ).members

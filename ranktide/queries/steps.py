"""The individual steps of a PageRank iteration, run on the edge table and the stored sparse rank vector."""

from pyspark.sql import DataFrame, SparkSession

from ranktide.operators import link_lists, steps
from ranktide.operators.graph import Graph, degrees, edge_ends
from ranktide.queries.inputs import load_link_graph, with_links_as_text
from ranktide.queries.sql_parts import GRAPH, build_power_iteration, build_statement
from ranktide.sources.tables import read_stored_ranks, read_table

_COMPLETED_RANKS = f"""{GRAPH},
completed AS MATERIALIZED (
    SELECT *, coalesce(
        rank_value, (0.15e0 + 0.85e0 * coalesce(sum(rank_value) FILTER (out_degree = 0) OVER (), 0)) / count(*) OVER ()
    ) AS rank
    FROM degrees LEFT JOIN stored_ranks USING (id))"""

_NEXT_RANKS = f"""{_COMPLETED_RANKS},
{build_power_iteration(1, "SELECT 0, id, 0.85e0, 1 / count(*) OVER (), rank FROM completed")}"""


def _load_completed_ranks(
    spark: SparkSession, data_dir: str
) -> tuple[Graph, steps.CompletedRanks]:
    graph = load_link_graph(spark, data_dir)
    return graph, steps.complete_ranks(graph, read_stored_ranks(spark, data_dir))


def build_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each page's adjacency list in ascending order, splitting long lists to bound the row size for hubs."""
    return with_links_as_text(
        link_lists.build_adjacency(load_link_graph(spark, data_dir))
    )


BUILD_ADJACENCY_SQL = build_statement(
    GRAPH,
    f"""SELECT id, part, out_degree, coalesce(string_agg(dst::VARCHAR, ',' ORDER BY dst), '0') AS links
        FROM (SELECT *,
                     ((row_number() OVER (PARTITION BY id ORDER BY dst) - 1) // {link_lists.SLICE_LINKS})::INT AS part
              FROM degrees LEFT JOIN links ON src = id)
        GROUP BY ALL""",
)


def out_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's out-degree, counting duplicate edges."""
    return degrees(edge_ends(read_table(spark, data_dir, "link_edges"))).select(
        "id", "out_degree"
    )


OUT_DEGREE_SQL = build_statement(GRAPH, "SELECT id, out_degree FROM degrees")


def no_inlink_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages with no in-links, which a sparse rank vector omits."""
    vertices = degrees(edge_ends(read_table(spark, data_dir, "link_edges")))
    return steps.filter_no_inlink_vertices(vertices).select("id", "out_degree")


NO_INLINK_VERTICES_SQL = build_statement(
    GRAPH, "SELECT id, out_degree FROM degrees WHERE id NOT IN (SELECT dst FROM links)"
)


def uniform_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial rank vector, with ``1/N`` for every page."""
    return steps.init_uniform_ranks(load_link_graph(spark, data_dir)).select(
        "id", "rank"
    )


UNIFORM_RANKS_SQL = build_statement(
    GRAPH, "SELECT id, 1 / count(*) OVER () AS rank FROM vertices"
)


def add_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a zero-rank sentinel row to the uniform initial vector, for tools that accumulate dangling mass there."""
    return steps.add_sentinel(uniform_ranks(spark, data_dir))


ADD_SENTINEL_SQL = f"{UNIFORM_RANKS_SQL} UNION ALL SELECT 0, 0"


def drop_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored ranks without the sentinel row, whose value is not a rank."""
    return steps.drop_sentinel(read_stored_ranks(spark, data_dir))


DROP_SENTINEL_SQL = "SELECT id, rank_value AS rank FROM stored_ranks WHERE id <> 0"


def total_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the stored ranks, to check that the run that produced them conserved rank mass."""
    return steps.total_rank(read_stored_ranks(spark, data_dir))


TOTAL_RANK_SQL = (
    "SELECT coalesce(sum(rank_value), 0) AS total_rank FROM stored_ranks WHERE id <> 0"
)


def attach_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each page's degrees with its stored rank, defaulting missing ranks to 0."""
    return steps.attach_ranks(
        load_link_graph(spark, data_dir), read_stored_ranks(spark, data_dir), 0.0
    )


ATTACH_RANKS_SQL = build_statement(
    _COMPLETED_RANKS,
    """SELECT id, out_degree, in_degree, coalesce(rank_value, 0) AS rank, rank_value IS NOT NULL AS stored
       FROM completed""",
)


def complete_sparse_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Densify the stored vector over the current graph, tag each rank's origin, and reset the sentinel to 0."""
    _, completed = _load_completed_ranks(spark, data_dir)
    origin_expr = "CASE WHEN stored THEN 'stored' WHEN in_degree = 0 THEN 'no_inlink' ELSE 'new' END AS origin"
    return steps.add_sentinel(
        completed.vertices.selectExpr("id", "rank", origin_expr), origin="sentinel"
    )


COMPLETE_SPARSE_RANKS_SQL = build_statement(
    _COMPLETED_RANKS,
    """SELECT id, rank, if(rank_value IS NOT NULL, 'stored', if(in_degree = 0, 'no_inlink', 'new')) AS origin
       FROM completed UNION ALL SELECT 0, 0, 'sentinel'""",
)


def dangling_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the ranks of pages with no out-links in the densified rank vector."""
    _, completed = _load_completed_ranks(spark, data_dir)
    return steps.dangling_mass(completed.vertices)


DANGLING_MASS_SQL = build_statement(
    _COMPLETED_RANKS,
    "SELECT coalesce(sum(rank), 0) AS dangling_mass FROM completed WHERE out_degree = 0",
)


def edge_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-edge contribution of each distinct ``(src, dst)`` pair from the densified rank vector."""
    graph, completed = _load_completed_ranks(spark, data_dir)
    return steps.compute_pair_contributions(graph, completed.vertices)


EDGE_CONTRIBUTIONS_SQL = build_statement(
    _COMPLETED_RANKS,
    """SELECT src, dst, count(*) AS copies, any_value(rank / out_degree) AS contribution
       FROM links JOIN completed ON src = id GROUP BY ALL""",
)


def inflow_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the contributions (source rank divided by out-degree) per destination page, starting from uniform ranks."""
    graph = load_link_graph(spark, data_dir)
    return steps.sum_inflow(
        steps.edge_contributions(graph, steps.init_uniform_ranks(graph))
    )


INFLOW_SUM_SQL = build_statement(
    GRAPH,
    """SELECT dst AS id, sum(1 / (SELECT count(*) FROM vertices) / out_degree) AS inflow
       FROM links JOIN degrees ON src = degrees.id GROUP BY dst""",
)


def attach_inflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the densified rank vector with the inflow it produces, defaulting to 0 for pages with no in-links."""
    graph, (ranked, _) = _load_completed_ranks(spark, data_dir)
    return steps.attach_inflow(
        ranked.select("id", "rank"),
        steps.sum_inflow(steps.edge_contributions(graph, ranked)),
    )


ATTACH_INFLOW_SQL = build_statement(
    _NEXT_RANKS, "SELECT id, rank_before AS rank, inflow FROM ranked"
)


def damped_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every page's rank after one iteration from the densified rank vector."""
    graph, (ranked, mass) = _load_completed_ranks(spark, data_dir)
    inflow = steps.attach_inflow(
        graph.vertices.select("id"),
        steps.sum_inflow(steps.edge_contributions(graph, ranked)),
    )
    return steps.apply_damping(inflow, graph.vertex_count, mass)


DAMPED_UPDATE_SQL = build_statement(_NEXT_RANKS, "SELECT id, inflow, rank FROM ranked")


def sparse_rank_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance the stored sparse vector by one iteration, returning only pages with in-links."""
    return steps.advance_sparse_ranks(
        load_link_graph(spark, data_dir), read_stored_ranks(spark, data_dir)
    )


SPARSE_RANK_ROUND_SQL = build_statement(
    _NEXT_RANKS,
    "SELECT id, inflow, rank FROM ranked WHERE id IN (SELECT dst FROM links)",
)


def base_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the teleport-only rank of pages with no in-links, which the next sparse vector omits."""
    graph, completed = _load_completed_ranks(spark, data_dir)
    zero_inflow = steps.filter_no_inlink_vertices(graph.vertices).selectExpr(
        "id", "0D AS inflow"
    )
    return steps.apply_damping(
        zero_inflow, graph.vertex_count, completed.dangling_mass
    ).drop("inflow")


BASE_RANK_SQL = build_statement(
    _NEXT_RANKS, "SELECT id, rank FROM ranked WHERE id NOT IN (SELECT dst FROM links)"
)


def top_rank_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's top three source pages by rank contribution."""
    return steps.get_top_sources(
        load_link_graph(spark, data_dir), read_stored_ranks(spark, data_dir)
    )


TOP_RANK_SOURCES_SQL = build_statement(
    _COMPLETED_RANKS,
    """amounts AS (
        SELECT dst, src, rank_value * count(*) / out_degree AS amount FROM links JOIN completed ON src = id
        WHERE rank_value IS NOT NULL GROUP BY dst, src, rank_value, out_degree)""",
    """SELECT dst AS id, (row_number() OVER (PARTITION BY dst ORDER BY amount DESC, src))::INT AS place,
              src AS source_id, amount, amount / nullif(sum(amount) OVER (PARTITION BY dst), 0) AS inflow_share
       FROM amounts QUALIFY place <= 3""",
)


def rank_mass_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the stored rank mass: the total, the dangling mass, the mass on stale IDs and the sentinel share."""
    return steps.compute_mass_balance(
        read_table(spark, data_dir, "link_edges"), read_stored_ranks(spark, data_dir)
    )


SENTINEL_MASS_SQL = build_statement(
    GRAPH,
    """SELECT coalesce(sum(rank_value / sent), 0) / nullif((SELECT count(*) FROM vertices), 0) AS sentinel_share
       FROM (SELECT *, count(dst) OVER (PARTITION BY src) AS sent FROM link_edges) JOIN stored_ranks ON id = src
       WHERE dst = 0 AND src <> 0""",
)

RANK_MASS_BALANCE_SQL = build_statement(
    GRAPH,
    f"""SELECT count(out_degree) AS vertices, count(out_degree + rank_value) AS ranked_vertices,
               count(*) - count(out_degree) AS stale_ids, coalesce(sum(rank_value), 0) AS total_rank,
               coalesce(sum(rank_value) FILTER (out_degree IS NULL), 0) AS stale_rank,
               coalesce(sum(rank_value) FILTER (out_degree = 0), 0) AS dangling_mass,
               ({SENTINEL_MASS_SQL}) AS sentinel_share
        FROM degrees FULL JOIN stored_ranks USING (id) WHERE id <> 0""",
)


def sentinel_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rank that flows to the sentinel along dangling marker edges, divided by the page count."""
    return rank_mass_balance(spark, data_dir).select("sentinel_share")

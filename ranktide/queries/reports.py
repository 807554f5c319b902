"""Rank reports: top pages, site-level metrics, overall standings and comparisons of published runs."""

from pyspark.sql import DataFrame, SparkSession

from ranktide.operators import standings
from ranktide.operators.ranking import rank
from ranktide.operators.sites import (
    rank_across_sites,
    compute_site_flows,
    build_site_graph,
    get_top_pages_per_site,
)
from ranktide.operators.steps import drop_sentinel
from ranktide.plans.scratch import keep
from ranktide.queries.inputs import FULL_RUN_ITERATIONS, load_link_graph, sites
from ranktide.queries.sql_parts import (
    UNIFORM_START,
    GRAPH,
    RUNS,
    SITES,
    build_power_iteration,
    build_statement,
)
from ranktide.sources.rank_tuples import parse_rank_tuples
from ranktide.sources.tables import read_stored_ranks, read_table


def top_ranked_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank on the full graph and return the top 100 pages with their host names and URL paths."""
    ranked = rank(load_link_graph(spark, data_dir), FULL_RUN_ITERATIONS)
    top_pages = standings.get_top_pages(
        ranked, read_table(spark, data_dir, "page_catalog"), 100
    )
    return top_pages.select("id", "place", "rank", "in_degree", "host_name", "url_path")


TOP_RANKED_PAGES_SQL = build_statement(
    GRAPH,
    build_power_iteration(FULL_RUN_ITERATIONS, UNIFORM_START),
    """SELECT id, (row_number() OVER (ORDER BY rank DESC, id))::INT AS place, rank, in_degree, host_name, url_path
       FROM ranked JOIN degrees USING (id) LEFT JOIN page_catalog USING (id) QUALIFY place <= 100""",
)


def site_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three pages per site by stored rank, with their share of the site's total rank."""
    return get_top_pages_per_site(
        read_stored_ranks(spark, data_dir), sites(spark, data_dir)
    )


SITE_TOP_PAGES_SQL = build_statement(
    SITES,
    """SELECT site, (row_number() OVER (PARTITION BY site ORDER BY rank_value DESC, id))::INT AS place, id,
              rank_value AS rank, rank_value / nullif(sum(rank_value) OVER (PARTITION BY site), 0) AS site_share
       FROM stored_ranks JOIN sites USING (id) QUALIFY place <= 3""",
)


def site_rank_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank and return each site's total rank and its internal, outbound and inbound rank flow."""
    graph = load_link_graph(spark, data_dir)
    return compute_site_flows(
        graph, rank(graph, FULL_RUN_ITERATIONS), sites(spark, data_dir)
    )


SITE_RANK_FLOW_SQL = build_statement(
    GRAPH,
    SITES,
    build_power_iteration(FULL_RUN_ITERATIONS, UNIFORM_START),
    """placed AS MATERIALIZED (
        SELECT id, coalesce(site, '') AS site, rank, degree FROM ranked LEFT JOIN sites USING (id))""",
    """flows AS MATERIALIZED (
        SELECT a.site AS sender, b.site AS receiver, a.rank / a.degree AS flow
        FROM links JOIN placed a ON a.id = src JOIN placed b ON b.id = dst)""",
    """SELECT *,
              (SELECT coalesce(sum(flow), 0) FROM flows WHERE sender = site AND sender = receiver) AS internal_flow,
              (SELECT coalesce(sum(flow), 0) FROM flows WHERE sender = site AND sender <> receiver) AS outbound_flow,
              (SELECT coalesce(sum(flow), 0) FROM flows WHERE receiver = site AND sender <> receiver) AS inbound_flow
       FROM (SELECT site, count(*) AS vertices, sum(rank) AS total_rank,
                    sum(if(degree IS NULL, rank, 0)) AS dangling_rank
             FROM placed GROUP BY site)""",
)


def site_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank on the site graph, weighting each edge by the number of page links between its two sites."""
    ranked = rank(
        build_site_graph(load_link_graph(spark, data_dir), sites(spark, data_dir)),
        FULL_RUN_ITERATIONS,
    )
    return ranked.selectExpr(
        "id AS site", "in_degree AS in_weight", "out_degree AS out_weight", "rank"
    )


SITE_GRAPH_RANK_SQL = build_statement(
    SITES,
    "vertices AS (SELECT DISTINCT site AS id FROM sites)",
    """links AS MATERIALIZED (
        SELECT a.site AS src, b.site AS dst FROM link_edges e JOIN sites a ON a.id = e.src JOIN sites b ON b.id = e.dst
        WHERE a.site <> b.site)""",
    build_power_iteration(FULL_RUN_ITERATIONS, UNIFORM_START),
    """SELECT id AS site, (SELECT count(*) FROM links WHERE dst = id) AS in_weight,
              coalesce(degree, 0) AS out_weight, rank
       FROM ranked""",
)


def cross_site_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare standard PageRank with a variant that weights intra-site links at 0.25, to detect self-promotion."""
    return rank_across_sites(
        load_link_graph(spark, data_dir),
        sites(spark, data_dir),
        FULL_RUN_ITERATIONS,
        inside_weight=0.25,
    )


CROSS_SITE_RANK_SQL = build_statement(
    GRAPH,
    SITES,
    build_power_iteration(
        FULL_RUN_ITERATIONS,
        "SELECT unnest([0, 1]), id, 0.85e0, 1 / count(*) OVER (), 1 / count(*) OVER () FROM vertices",
        """SELECT unnest(if(a.site = b.site, [0, 1], [0, 1, 1, 1, 1])) AS lane, src, dst
           FROM links LEFT JOIN sites a ON a.id = src LEFT JOIN sites b ON b.id = dst""",
    ),
    """SELECT id, max(rank) FILTER (lane = 0) AS rank, max(rank) FILTER (lane = 1) AS cross_site_rank
       FROM ranked GROUP BY id""",
)


def rank_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's overall position, percentile and cumulative share of rank mass, by stored rank."""
    return standings.compute_standings(
        drop_sentinel(read_stored_ranks(spark, data_dir))
    )


RANK_STANDINGS_SQL = """
    SELECT id, rank_value AS rank, rank() OVER (ORDER BY rank_value DESC) AS place,
           100 * cume_dist() OVER (ORDER BY rank_value) AS percentile,
           sum(rank_value) OVER (ORDER BY rank_value DESC) / nullif(sum(rank_value) OVER (), 0) AS mass_at_or_above
    FROM stored_ranks WHERE id <> 0"""


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_rank_tuples(
        read_table(spark, data_dir, "rank_tuple_lines"), "run_date"
    ).ranks.drop("line_count")


def rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report position changes between the two latest published runs, including added and removed pages."""
    return standings.compute_rank_changes(keep(_runs(spark, data_dir)).frame)


RANK_MOVERS_SQL = build_statement(
    RUNS,
    """placed AS (
        SELECT *, rank() OVER (PARTITION BY run_date ORDER BY rank DESC) AS place,
               dense_rank() OVER (ORDER BY run_date DESC) AS age
        FROM runs WHERE (SELECT count(DISTINCT run_date) FROM runs) > 1)""",
    """SELECT id, a.rank AS old_rank, b.rank AS new_rank, a.place AS old_place, b.place AS new_place,
              CASE WHEN a.place IS NULL THEN 'new' WHEN b.place IS NULL THEN 'gone' WHEN b.place < a.place THEN 'up'
                   WHEN b.place > a.place THEN 'down' ELSE 'same' END AS movement
       FROM (SELECT * FROM placed WHERE age = 2) a FULL JOIN (SELECT * FROM placed WHERE age = 1) b USING (id)""",
)


def run_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of published runs by L1 distance, Spearman correlation and top-100 overlap."""
    return standings.compare_runs(keep(_runs(spark, data_dir)).frame)


RUN_AGREEMENT_SQL = build_statement(
    RUNS,
    "placed AS (SELECT *, row_number() OVER (PARTITION BY run_date ORDER BY rank DESC, id) AS place FROM runs)",
    "dates AS (SELECT DISTINCT run_date FROM runs)",
    """members AS (
        SELECT DISTINCT a.run_date AS earlier_run, b.run_date AS later_run, id
        FROM dates a JOIN dates b ON a.run_date < b.run_date JOIN runs r ON r.run_date IN (a.run_date, b.run_date))""",
    """sides AS (
        SELECT earlier_run, later_run, a.rank AS x, b.rank AS y, x + y IS NOT NULL AS common,
               a.place <= 100 AND b.place <= 100 AS leads
        FROM members m LEFT JOIN placed a ON a.run_date = earlier_run AND a.id = m.id
                       LEFT JOIN placed b ON b.run_date = later_run AND b.id = m.id)""",
    """positions AS (
        SELECT *, rank() OVER by_x + count(*) OVER by_x AS x_position,
                  rank() OVER by_y + count(*) OVER by_y AS y_position
        FROM sides WINDOW by_x AS (PARTITION BY earlier_run, later_run, common ORDER BY x),
                          by_y AS (PARTITION BY earlier_run, later_run, common ORDER BY y))""",
    """SELECT earlier_run, later_run, count(*) FILTER (common) AS common_ids,
              sum(abs(coalesce(x, 0) - coalesce(y, 0))) AS l1_distance,
              nullif(corr(x_position, y_position) FILTER (common), 'nan'::DOUBLE) AS spearman,
              (count(*) FILTER (leads))::INT AS top_overlap
       FROM positions GROUP BY earlier_run, later_run""",
)


def approx_rank_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rank quantiles for each published run, from the median to the 99.9th percentile."""
    return standings.estimate_rank_quantiles(
        _runs(spark, data_dir), (500, 750, 900, 990, 999)
    )

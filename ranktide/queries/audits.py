"""Audits of a run's inputs: graph size, data quality, skew and snapshot completeness."""

from pyspark.sql import DataFrame, SparkSession

from ranktide.operators import profile
from ranktide.operators.graph import real_links
from ranktide.queries.inputs import load_crawl_records
from ranktide.queries.sql_parts import GRAPH, RECORD_GRAPH, build_statement
from ranktide.sources.commit_log import audit_snapshots
from ranktide.sources.tables import read_table


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's in-degree and out-degree, flagging pages that are dangling, isolated or have no in-links."""
    edges = read_table(spark, data_dir, "link_edges")
    catalog = read_table(spark, data_dir, "page_catalog")
    return profile.vertex_degrees(edges, catalog)


VERTEX_DEGREES_SQL = build_statement(
    GRAPH,
    """counted AS (
        SELECT id, (SELECT count(*) FROM links WHERE src = id) AS out_degree,
               (SELECT count(*) FROM links WHERE dst = id) AS in_degree,
               (SELECT count(DISTINCT dst) FROM links WHERE src = id) AS distinct_targets,
               (SELECT count(DISTINCT src) FROM links WHERE dst = id) AS distinct_sources
        FROM (SELECT id FROM vertices UNION SELECT id FROM page_catalog WHERE id <> 0))""",
    """SELECT *, if(out_degree = 0, if(in_degree = 0, 'isolated', 'dangling'), if(in_degree = 0, 'no_inlink', 'inner'))
           AS vertex_kind
       FROM counted""",
)


def graph_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of summary statistics for checking the edge table before a run."""
    return profile.profile_edges(read_table(spark, data_dir, "link_edges"))


GRAPH_PROFILE_SQL = build_statement(
    GRAPH,
    """SELECT (SELECT count(*) FROM link_edges) AS input_rows,
              (SELECT count(*) FROM link_edges WHERE src IS NULL OR dst IS NULL) AS null_rows,
              (SELECT count(src = dst) FROM link_edges WHERE src = 0 OR dst = 0) AS sentinel_rows,
              count(*) AS vertices,
              (SELECT count(*) FROM links) AS link_count,
              (SELECT count(DISTINCT (src, dst)) FROM links) AS distinct_links,
              (SELECT count(*) FROM links WHERE src = dst) AS self_links,
              (SELECT count(*) FROM (SELECT * FROM links INTERSECT SELECT dst, src FROM links) WHERE src < dst)
                  AS mutual_pairs,
              count(*) FILTER (out_degree = 0) AS dangling,
              count(*) FILTER (in_degree = 0) AS no_inlink,
              count(*) FILTER (out_degree + in_degree = 0) AS isolated,
              coalesce(max(out_degree), 0) AS max_out_degree,
              coalesce(max(in_degree), 0) AS max_in_degree
       FROM degrees""",
)


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full in-degree and out-degree distributions, which show how heavy the tails are."""
    return profile.degree_distribution(read_table(spark, data_dir, "link_edges"))


DEGREE_DISTRIBUTION_SQL = build_statement(
    GRAPH,
    """SELECT direction, degree, count(*) AS vertices,
              sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC) / (SELECT count(*) FROM degrees)
                  AS share_at_least
       FROM (SELECT unnest(['in', 'out']) AS direction, unnest([in_degree, out_degree]) AS degree FROM degrees)
       GROUP BY direction, degree""",
)


def heavy_link_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages that receive at least 0.1% of all links. These are the hot keys in every iteration."""
    return profile.find_heavy_hitters(read_table(spark, data_dir, "link_edges"))


HEAVY_LINK_TARGETS_SQL = build_statement(
    GRAPH,
    """SELECT dst AS id, count(*) AS in_links_estimate, (sum(count(*)) OVER ())::BIGINT AS total_links
       FROM links GROUP BY dst QUALIFY 1000 * in_links_estimate >= total_links""",
)


def crawl_link_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``(src, dst)`` pairs whose link counts differ between the older crawl and the current edge table."""
    old_links = load_crawl_records(spark, data_dir).selectExpr(
        "id AS src", "explode(links) AS dst"
    )
    return profile.diff_links(
        old_links, real_links(read_table(spark, data_dir, "link_edges"))
    )


CRAWL_LINK_DIFF_SQL = build_statement(
    RECORD_GRAPH,
    """SELECT src, dst, coalesce(earlier, 0) AS old_copies, coalesce(later, 0) AS new_copies,
              if(earlier IS NULL, 'added', if(later IS NULL, 'removed', 'recounted')) AS difference
       FROM (SELECT src, dst, count(*) AS earlier FROM links GROUP BY ALL) a
       FULL JOIN (SELECT src, dst, count(*) AS later FROM link_edges WHERE src <> 0 AND dst <> 0 GROUP BY ALL) b
       USING (src, dst) WHERE earlier IS DISTINCT FROM later""",
)


def snapshot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check an interrupted run's snapshots against its commit log to find the iterations it can safely resume from."""
    snapshots = read_table(spark, data_dir, "state_snapshots")
    shards = read_table(spark, data_dir, "snapshot_shards")
    return audit_snapshots(snapshots, shards)


SNAPSHOT_AUDIT_SQL = build_statement(
    "done AS (SELECT * FROM snapshot_shards WHERE committed_at IS NOT NULL)",
    "once AS (SELECT DISTINCT iteration, id, inflow FROM state_snapshots)",
    """figures AS (
        SELECT i AS iteration,
               (SELECT count(*) FROM snapshot_shards s WHERE s.iteration = i) AS shards,
               (SELECT count(*) FROM done s WHERE s.iteration = i) AS committed_shards,
               (SELECT coalesce(sum(vertex_count), 0)::BIGINT FROM done s WHERE s.iteration = i) AS expected_vertices,
               (SELECT count(*) FROM state_snapshots s WHERE s.iteration = i) AS stored_rows,
               (SELECT count(*) FROM once s WHERE s.iteration = i) AS vertices,
               (SELECT coalesce(sum(inflow), 0) FROM once s WHERE s.iteration = i)
                   + (SELECT coalesce(sum(dangling_mass), 0) FROM done s WHERE s.iteration = i) AS total_mass
        FROM (SELECT iteration AS i FROM snapshot_shards UNION SELECT iteration FROM state_snapshots))""",
    "SELECT *, shards > 0 AND shards = committed_shards AND vertices = expected_vertices AS usable FROM figures",
)

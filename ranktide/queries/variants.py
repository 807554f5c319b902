"""Ranking variants over the edge table: convergence runs, sensitivity analyses, personalized PageRank and HITS."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranktide.operators import ranking, variants
from ranktide.queries.inputs import (
    FULL_RUN_ITERATIONS,
    load_link_graph,
    load_simple_graph,
)
from ranktide.queries.sql_parts import (
    UNIFORM_START,
    GRAPH,
    SIMPLE_GRAPH,
    build_power_iteration,
    build_statement,
)
from ranktide.sources.tables import read_table


def _build_personalized_rank_sql(
    seed_query: str, link_columns: str = "src, dst"
) -> str:
    """Build PageRank SQL for each ``lane`` of a ``(lane, id, chosen)`` query, teleporting to the chosen vertices."""
    teleport_weight = "coalesce(chosen::INT / nullif(sum(chosen::INT) OVER (PARTITION BY lane), 0), 0)"
    return (
        f"lanes (lane, id, chosen) AS MATERIALIZED ({seed_query}),\n"
        + build_power_iteration(
            FULL_RUN_ITERATIONS,
            f"SELECT lane, id, 0.85e0, {teleport_weight}, {teleport_weight} FROM lanes",
            f"SELECT lane, {link_columns} FROM links JOIN lanes ON id = links.src",
        )
    )


def convergence_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rank change, dangling mass and total rank per iteration, to tune iterations and check conservation."""
    return ranking.trace_iterations(
        load_link_graph(spark, data_dir), FULL_RUN_ITERATIONS
    )


CONVERGENCE_TRACE_SQL = build_statement(
    GRAPH,
    build_power_iteration(FULL_RUN_ITERATIONS, UNIFORM_START),
    """SELECT iteration, max(dangling_mass) AS dangling_mass, sum(rank) AS total_rank, max(rank) AS max_rank,
              sum(abs(rank - rank_before)) AS l1_change, max(abs(rank - rank_before)) AS max_change
       FROM steps GROUP BY iteration""",
)


def rank_to_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank until the L1 change drops below 1e-5, and return the ranks with the iteration count."""
    ranks, iterations = ranking.rank_until_settled(
        load_link_graph(spark, data_dir), tolerance=1e-5
    )
    return ranks.withColumn("rounds", F.lit(iterations))


def damping_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranks for four damping factors to show which pages are sensitive to damping."""
    return variants.sweep_damping(
        load_link_graph(spark, data_dir), (50, 70, 85, 95), FULL_RUN_ITERATIONS
    )


DAMPING_SWEEP_SQL = build_statement(
    GRAPH,
    build_power_iteration(
        FULL_RUN_ITERATIONS,
        """SELECT lane, id, lane / 100, share, share
           FROM (SELECT unnest([50, 70, 85, 95]) AS lane, id, 1 / count(*) OVER () AS share FROM vertices)""",
        "SELECT unnest([50, 70, 85, 95]) AS lane, src, dst FROM links",
    ),
    "SELECT lane AS damping_percent, id, rank FROM ranked",
)


def topic_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute topic-sensitive PageRank for every page, using each topic's curated pages as the teleport set."""
    return variants.rank_by_topic(
        load_link_graph(spark, data_dir),
        read_table(spark, data_dir, "topic_pages"),
        FULL_RUN_ITERATIONS,
    )


TOPIC_RANKS_SQL = build_statement(
    GRAPH,
    "listed AS (SELECT DISTINCT topic, id, true AS chosen FROM topic_pages SEMI JOIN vertices USING (id))",
    _build_personalized_rank_sql("""SELECT topic, id, chosen
           FROM (SELECT unnest((SELECT list(DISTINCT topic) FROM listed)) AS topic, id FROM vertices)
           LEFT JOIN listed USING (topic, id)"""),
    "SELECT lane AS topic, id, rank AS score FROM ranked",
)


def trust_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TrustRank alongside PageRank to identify pages whose rank comes from untrusted links."""
    return variants.rank_with_trust(
        load_link_graph(spark, data_dir),
        read_table(spark, data_dir, "spam_labels"),
        FULL_RUN_ITERATIONS,
    )


TRUST_RANKS_SQL = build_statement(
    GRAPH,
    _build_personalized_rank_sql(
        "SELECT unnest([0, 1]), id, unnest([true, NOT is_spam]) FROM vertices LEFT JOIN spam_labels USING (id)"
    ),
    """SELECT id, a.rank, b.rank AS trust, b.rank / a.rank AS trust_ratio
       FROM ranked a JOIN ranked b USING (id) WHERE a.lane = 0 AND b.lane = 1""",
)


def distrust_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate distrust from known spam along reversed edges to identify the pages that promote it."""
    return variants.propagate_distrust(
        load_link_graph(spark, data_dir),
        read_table(spark, data_dir, "spam_labels"),
        FULL_RUN_ITERATIONS,
    )


DISTRUST_RANKS_SQL = build_statement(
    GRAPH,
    _build_personalized_rank_sql(
        "SELECT 0, id, is_spam FROM vertices LEFT JOIN spam_labels USING (id)",
        "links.dst AS src, links.src AS dst",
    ),
    "SELECT id, rank AS distrust, is_spam FROM ranked LEFT JOIN spam_labels USING (id)",
)


def spam_removal_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each page's rank before and after removing the pages labeled as spam."""
    spam_pages = read_table(spark, data_dir, "spam_labels").filter("is_spam")
    return variants.compute_removal_impact(
        load_link_graph(spark, data_dir), spam_pages, FULL_RUN_ITERATIONS
    )


SPAM_REMOVAL_IMPACT_SQL = build_statement(
    GRAPH,
    """lanes AS (
        SELECT 0 AS lane, id FROM vertices
        UNION ALL SELECT 1, id FROM vertices WHERE id NOT IN (SELECT id FROM spam_labels WHERE is_spam))""",
    build_power_iteration(
        FULL_RUN_ITERATIONS,
        "SELECT lane, id, 0.85e0, 1 / count(*) OVER w, 1 / count(*) OVER w FROM lanes WINDOW w AS (PARTITION BY lane)",
        "SELECT a.lane, src, dst FROM links JOIN lanes a ON a.id = src JOIN lanes b ON b.id = dst AND a.lane = b.lane",
    ),
    """SELECT id, max(rank) FILTER (lane = 0) AS rank_before, max(rank) FILTER (lane = 1) AS rank_after
       FROM ranked GROUP BY id""",
)


def hubs_and_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute HITS hub and authority scores as a complement to PageRank."""
    return variants.compute_hits_scores(
        load_simple_graph(spark, data_dir), FULL_RUN_ITERATIONS
    )


HUBS_AND_AUTHORITIES_SQL = build_statement(
    SIMPLE_GRAPH,
    "hubs0 AS (SELECT id, 1e0 AS hub FROM vertices)",
    *(
        f"""authorities{i} AS MATERIALIZED (
                SELECT dst AS id, sum(hub) / sum(sum(hub)) OVER () AS authority
                FROM links JOIN hubs{i - 1} h ON src = h.id GROUP BY dst),
            hubs{i} AS MATERIALIZED (
                SELECT src AS id, sum(authority) / sum(sum(authority)) OVER () AS hub
                FROM links JOIN authorities{i} a ON dst = a.id GROUP BY src)"""
        for i in range(1, FULL_RUN_ITERATIONS + 1)
    ),
    f"""SELECT id, coalesce(hub, 0) AS hub, coalesce(authority, 0) AS authority
        FROM vertices LEFT JOIN hubs{FULL_RUN_ITERATIONS} USING (id) LEFT JOIN authorities{FULL_RUN_ITERATIONS} USING (id)""",
)

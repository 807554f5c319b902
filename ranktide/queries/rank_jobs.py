"""PageRank jobs run on the tables in a data directory. Each query reads back and returns its job's output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranktide.jobs import conversions, edge_ranking, file_ranking
from ranktide.jobs.saved_run import build_report_table
from ranktide.operators.graph import Graph
from ranktide.operators.link_lists import merge_slices
from ranktide.operators.ranking import rank
from ranktide.operators.sequences import successor_links
from ranktide.plans.scratch import keep, new_scratch_path
from ranktide.queries.inputs import (
    FULL_RUN_ITERATIONS,
    SHORT_RUN_ITERATIONS,
    get_chain_count,
    unpack_crawl_files,
    load_link_graph,
    with_links_as_text,
)
from ranktide.queries.sql_parts import (
    CHAINS,
    UNIFORM_START,
    WARM_START,
    GRAPH,
    RECORD_GRAPH,
    RECORD_LINKS,
    build_power_iteration,
    build_statement,
)
from ranktide.sources.adjacency import read_written_adjacency
from ranktide.sources.rank_tuples import read_written_tuples
from ranktide.sources.snapshots import Snapshots
from ranktide.sources.tables import read_table


def chain_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank a chain graph sized to the page catalog and publish ``(id,rank)`` text, including the sentinel row."""
    output_path = new_scratch_path(spark)
    edge_ranking.publish_chain_ranks(
        spark, get_chain_count(spark, data_dir), SHORT_RUN_ITERATIONS, output_path
    )
    return read_written_tuples(spark, output_path)


CHAIN_RANK_JOB_SQL = build_statement(
    CHAINS,
    build_power_iteration(SHORT_RUN_ITERATIONS, UNIFORM_START),
    """SELECT id, rank FROM ranked UNION ALL
       SELECT DISTINCT 0, 0.15e0 * jump + 0.85e0 * (dangling_mass + dangling_mass * jump) FROM ranked""",
)


def _write_chain_files(spark: SparkSession, data_dir: str) -> str:
    k = get_chain_count(spark, data_dir)
    output_path = new_scratch_path(spark)
    conversions.export_chains(spark, k, 1 / max(k * k, 1), output_path)
    return output_path


def chain_adjacency_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a chain graph sized to the page catalog as adjacency text with uniform ranks."""
    return with_links_as_text(
        read_written_adjacency(spark, _write_chain_files(spark, data_dir))
    )


CHAIN_ADJACENCY_EXPORT_SQL = build_statement(
    CHAINS,
    "SELECT id, 1 / (k * k) AS rank, if(id % k = 0, 0, id + 1)::VARCHAR AS links FROM vertices",
)


def chain_file_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a chain graph to adjacency files, run PageRank on them, and return per-iteration metrics."""
    run = file_ranking.rank_adjacency_files(
        spark,
        FULL_RUN_ITERATIONS,
        _write_chain_files(spark, data_dir),
        new_scratch_path(spark),
        new_scratch_path(spark),
    )
    return (
        build_report_table(spark, run.iterations)
        .filter("vertices > 0")
        .drop("l1_change")
    )


CHAIN_FILE_RANK_JOB_SQL = build_statement(
    CHAINS,
    build_power_iteration(FULL_RUN_ITERATIONS, UNIFORM_START),
    """SELECT iteration, count(*) AS vertices, count(degree) AS contributions, max(dangling_mass) AS dangling_mass,
              min(rank) AS min_rank, max(rank) AS max_rank, sum(rank) AS total_rank
       FROM steps GROUP BY iteration""",
)


def edge_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every page in the edge table or the catalog, and publish ``(id,rank)`` text."""
    output_path = new_scratch_path(spark)
    catalog = read_table(spark, data_dir, "page_catalog")
    edge_ranking.publish_edge_ranks(
        read_table(spark, data_dir, "link_edges"),
        FULL_RUN_ITERATIONS,
        output_path,
        vertices=catalog,
    )
    return read_written_tuples(spark, output_path)


EDGE_RANK_JOB_SQL = build_statement(
    """vertices AS (
        SELECT * FROM (SELECT unnest([src, dst]) AS id FROM link_edges UNION SELECT id FROM page_catalog)
        WHERE id <> 0)""",
    "links AS (SELECT src, dst FROM link_edges WHERE src <> 0 AND dst <> 0)",
    build_power_iteration(FULL_RUN_ITERATIONS, UNIFORM_START),
    "SELECT id, rank FROM ranked",
)


def weighted_edge_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank with edges weighted by click count, and publish ``(id,rank)`` text."""
    links = read_table(spark, data_dir, "weighted_links")
    published = edge_ranking.publish_edge_ranks(
        links, FULL_RUN_ITERATIONS, new_scratch_path(spark), weight="weight"
    )
    return read_written_tuples(spark, published.path)


def ordered_parts_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank parts on a graph linking consecutive low-quantity line items in each order. IDs are part keys plus 1."""
    line_items = (
        read_table(spark, data_dir, "lineitem")
        .filter("l_quantity <= 12 AND l_partkey IS NOT NULL")
        .selectExpr(
            "l_orderkey AS sequence", "l_linenumber AS step", "l_partkey + 1 AS id"
        )
    )
    parts = read_table(spark, data_dir, "part").selectExpr("p_partkey + 1 AS id")
    graph = Graph.from_edges(
        keep(successor_links(line_items)).frame, parts, sentinel=None
    )
    return rank(graph, SHORT_RUN_ITERATIONS).select("id", "rank")


ORDERED_PARTS_RANK_SQL = build_statement(
    """links AS (
        SELECT l_partkey + 1 AS src,
               lead(l_partkey + 1) OVER (PARTITION BY l_orderkey ORDER BY l_linenumber NULLS LAST, l_partkey) AS dst
        FROM lineitem WHERE l_quantity <= 12 AND l_partkey IS NOT NULL QUALIFY dst IS NOT NULL)""",
    "vertices AS (SELECT p_partkey + 1 AS id FROM part UNION SELECT unnest([src, dst]) FROM links)",
    build_power_iteration(SHORT_RUN_ITERATIONS, UNIFORM_START),
    "SELECT id, rank FROM ranked",
)


def adjacency_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank on the crawl's adjacency files, warm-starting from their ranks, and write adjacency text."""
    output_path = new_scratch_path(spark)
    file_ranking.rank_adjacency_files(
        spark,
        FULL_RUN_ITERATIONS,
        unpack_crawl_files(spark, data_dir),
        new_scratch_path(spark),
        output_path,
    )
    return with_links_as_text(read_written_adjacency(spark, output_path))


ADJACENCY_RANK_JOB_SQL = build_statement(
    RECORD_GRAPH,
    build_power_iteration(FULL_RUN_ITERATIONS, WARM_START),
    "SELECT id, ranked.rank, array_to_string(targets, ',') AS links FROM ranked JOIN vertices USING (id)",
)


def propagation_round_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate the crawl's ranks for one iteration, and save the undamped state with its dangling mass."""
    snapshots = file_ranking.propagate_files(
        spark, unpack_crawl_files(spark, data_dir), new_scratch_path(spark)
    )
    state = merge_slices(snapshots.read(0), "inflow", "dangling_mass")
    return with_links_as_text(state.select("id", "inflow", "links", "dangling_mass"))


PROPAGATION_ROUND_JOB_SQL = build_statement(
    RECORD_GRAPH,
    build_power_iteration(1, WARM_START),
    "SELECT id, inflow, array_to_string(targets, ',') AS links, dangling_mass FROM ranked JOIN vertices USING (id)",
)


def finalize_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate the crawl's ranks in one job, then finalize the saved state as adjacency text in another."""
    state_path = new_scratch_path(spark)
    output_path = new_scratch_path(spark)
    file_ranking.propagate_files(spark, unpack_crawl_files(spark, data_dir), state_path)
    file_ranking.finalize_state(spark, state_path, output_path)
    return with_links_as_text(read_written_adjacency(spark, output_path))


FINALIZE_RANKS_SQL = build_statement(
    RECORD_GRAPH,
    build_power_iteration(1, WARM_START),
    "SELECT id, ranked.rank, array_to_string(targets, ',') AS links FROM ranked JOIN vertices USING (id)",
)


def snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the first iterations over the edge table, and return each page's rank history."""
    return file_ranking.record_history(
        load_link_graph(spark, data_dir), SHORT_RUN_ITERATIONS, new_scratch_path(spark)
    ).history()


SNAPSHOT_HISTORY_SQL = build_statement(
    GRAPH,
    build_power_iteration(SHORT_RUN_ITERATIONS, UNIFORM_START),
    "SELECT iteration, id, inflow, dangling_mass, rank FROM steps",
)


def iteration_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank on the crawl files, then load each page's rank history using only the state directory."""
    state_path = new_scratch_path(spark)
    file_ranking.rank_adjacency_files(
        spark,
        SHORT_RUN_ITERATIONS,
        unpack_crawl_files(spark, data_dir),
        state_path,
        new_scratch_path(spark),
    )
    return Snapshots.of_latest_run(spark, state_path).history()


ITERATION_SNAPSHOTS_SQL = build_statement(
    RECORD_GRAPH,
    build_power_iteration(SHORT_RUN_ITERATIONS, WARM_START),
    "SELECT iteration, id, inflow, dangling_mass, rank FROM steps",
)

_COMMITTED_STATE = """finished AS (
    SELECT iteration, coalesce(sum(dangling_mass), 0) AS mass FROM snapshot_shards
    GROUP BY iteration HAVING count(committed_at) = count(*) ORDER BY iteration DESC LIMIT 1),
records AS MATERIALIZED (
    SELECT DISTINCT id, inflow, [link FOR link IN links IF link <> 0] AS targets
    FROM state_snapshots JOIN finished USING (iteration))"""

_RANK_FROM_STATE_EXPR = "0.15e0 / count(*) OVER () + 0.85e0 * (inflow + (SELECT mass FROM finished) / count(*) OVER ())"


def state_finalize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranks from the interrupted run's last fully committed iteration, and write them as adjacency text."""
    output_path = new_scratch_path(spark)
    file_ranking.finalize_state(spark, data_dir, output_path)
    return with_links_as_text(read_written_adjacency(spark, output_path))


STATE_FINALIZE_JOB_SQL = build_statement(
    _COMMITTED_STATE,
    f"""SELECT id, {_RANK_FROM_STATE_EXPR} AS rank, if(len(targets) = 0, '0', array_to_string(targets, ',')) AS links
        FROM records""",
)


def stopped_run_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the interrupted run from its last fully committed iteration and run it to completion."""
    output_path = new_scratch_path(spark)
    run = file_ranking.resume_sharded_run(
        spark, FULL_RUN_ITERATIONS, data_dir, new_scratch_path(spark), output_path
    )
    return read_written_adjacency(spark, output_path).select(
        "id", "rank", F.lit(run.reused - 1).alias("resumed_from")
    )


STOPPED_RUN_RESUME_SQL = build_statement(
    _COMMITTED_STATE,
    RECORD_LINKS,
    f"""vertices AS (SELECT id, {_RANK_FROM_STATE_EXPR} AS rank FROM (
        SELECT id, inflow FROM records UNION SELECT dst, 0 FROM links WHERE dst NOT IN (SELECT id FROM records)))""",
    build_power_iteration(FULL_RUN_ITERATIONS - 1, WARM_START),
    f"""SELECT id, rank, finished.iteration AS resumed_from
        FROM (SELECT 0 AS done, id, rank FROM step0 UNION ALL SELECT iteration + 1, id, rank FROM steps)
        JOIN finished ON done = greatest({FULL_RUN_ITERATIONS - 1} - finished.iteration, 0)""",
)

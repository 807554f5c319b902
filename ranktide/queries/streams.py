"""Streaming jobs, backfilled from the archived tables in several batches with a restart after each."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranktide.plans.scratch import new_scratch_path
from ranktide.queries.inputs import SHORT_RUN_ITERATIONS, with_links_as_text
from ranktide.queries.sql_parts import (
    ADJACENCY_LINES,
    CHANGED_GRAPH,
    VALID_CHANGES,
    build_power_iteration,
    build_statement,
)
from ranktide.sources.tables import read_table
from ranktide.streaming.activity import HourlyChurn, InlinkBursts
from ranktide.streaming.adjacency import AdjacencyIngest, VertexInflow
from ranktide.streaming.job import FileStreamJob
from ranktide.streaming.live_graph import LiveDegrees, RankRefresh


def _run_on_adjacency_lines(job: FileStreamJob, data_dir: str) -> DataFrame:
    job.backfill(
        read_table(job.spark, data_dir, "adjacency_lines"), arrival=F.col("line_id")
    )
    return job.result()


def _run_on_link_changes(job: FileStreamJob, data_dir: str) -> DataFrame:
    job.backfill(
        read_table(job.spark, data_dir, "link_changes"),
        arrival=F.unix_seconds("received_at"),
    )
    return job.result()


def stream_adjacency_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid record for each vertex after ingesting all adjacency lines."""
    job = AdjacencyIngest(spark, new_scratch_path(spark), new_scratch_path(spark))
    return with_links_as_text(_run_on_adjacency_lines(job, data_dir))


STREAM_ADJACENCY_INGEST_SQL = build_statement(
    ADJACENCY_LINES,
    """SELECT id, rank, array_to_string(targets, ',') AS links, line_id FROM lines WHERE fault IS NULL
       QUALIFY line_id = max(line_id) OVER (PARTITION BY id)""",
)


def stream_vertex_inflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative rank inflow of each vertex and the sentinel after ingesting all adjacency files."""
    return _run_on_adjacency_lines(
        VertexInflow(spark, new_scratch_path(spark), new_scratch_path(spark)), data_dir
    )


STREAM_VERTEX_INFLOW_SQL = build_statement(
    ADJACENCY_LINES,
    """SELECT dst AS id, count(*) AS contributions, sum(share) AS inflow
       FROM (SELECT unnest(targets) AS dst, rank / len(targets) AS share FROM lines WHERE fault IS NULL)
       GROUP BY dst""",
)


def stream_live_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current degrees of pages affected by the change feed, and whether they became dangling."""
    job = LiveDegrees(spark, new_scratch_path(spark), new_scratch_path(spark))
    job.store.create(read_table(spark, data_dir, "link_edges"))
    return _run_on_link_changes(job, data_dir)


STREAM_LIVE_DEGREES_SQL = build_statement(
    CHANGED_GRAPH,
    """SELECT *, out_degree = 0 AND id IN (SELECT src FROM links) AS became_dangling
       FROM (SELECT id, (SELECT count(*) FROM changed_links WHERE src = id) AS out_degree,
                    (SELECT count(*) FROM changed_links WHERE dst = id) AS in_degree
             FROM (SELECT DISTINCT unnest([src, dst]) AS id FROM changes))""",
)


def stream_rank_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranks published after the last micro-batch of the change feed."""
    job = RankRefresh(
        spark, new_scratch_path(spark), new_scratch_path(spark), SHORT_RUN_ITERATIONS
    )
    job.store.create(read_table(spark, data_dir, "link_edges"))
    return _run_on_link_changes(job, data_dir)


STREAM_RANK_REFRESH_SQL = build_statement(
    CHANGED_GRAPH,
    build_power_iteration(
        SHORT_RUN_ITERATIONS,
        "SELECT 0, id, 0.85e0, 1 / count(*) OVER (), 1 / count(*) OVER () FROM changed_vertices",
        "FROM changed_links",
    ),
    "SELECT id, rank FROM ranked",
)


def stream_hourly_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count link additions and removals per hour, as an indicator of rank staleness."""
    return _run_on_link_changes(
        HourlyChurn(spark, new_scratch_path(spark), new_scratch_path(spark)), data_dir
    )


STREAM_HOURLY_CHURN_SQL = build_statement(
    VALID_CHANGES,
    """SELECT date_trunc('hour', make_timestamp(epoch_us(changed_at))) AS hour_start,
              count(*) FILTER (change_kind = 'add') AS adds, count(*) FILTER (change_kind = 'remove') AS removes,
              count(DISTINCT src) AS changed_sources
       FROM changes WHERE epoch_us(received_at) - epoch_us(changed_at) <= 86400000000 GROUP BY ALL""",
)


def stream_inlink_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag pages that gained links from at least ten distinct sources in a one-hour window, a sign of link spam."""
    return _run_on_link_changes(
        InlinkBursts(spark, new_scratch_path(spark), new_scratch_path(spark)), data_dir
    )


STREAM_INLINK_BURSTS_SQL = build_statement(
    VALID_CHANGES,
    """adds AS (
        SELECT src, dst, time_bucket(INTERVAL 30 MINUTES, make_timestamp(epoch_us(changed_at))) AS half_hour
        FROM changes WHERE change_kind = 'add' AND src <> dst)""",
    """SELECT dst AS id, window_start, count(DISTINCT src) AS distinct_sources
       FROM (SELECT src, dst, unnest([half_hour, half_hour - INTERVAL 30 MINUTES]) AS window_start FROM adds)
       GROUP BY ALL HAVING distinct_sources >= 10""",
)

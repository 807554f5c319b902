"""Batch updates of the graph and its ranks from the link change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranktide.jobs.link_history import LinkHistory
from ranktide.jobs.link_updates import LinkStore, refresh_ranks
from ranktide.operators.changes import (
    deciding_changes,
    inflow_changes,
    split_changes,
    starting_pairs,
    weekly_ranks,
)
from ranktide.plans.ordering import split_into_batches
from ranktide.plans.scratch import new_scratch_path
from ranktide.queries.inputs import SHORT_RUN_ITERATIONS
from ranktide.queries.sql_parts import (
    CHANGED_GRAPH,
    GRAPH,
    VALID_CHANGES,
    build_power_iteration,
    build_statement,
)
from ranktide.sources.tables import read_stored_ranks, read_table


def link_changes_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the edge table and merge the change feed into it in two batches, ordered by arrival time."""
    store = LinkStore(spark, new_scratch_path(spark))
    store.create(read_table(spark, data_dir, "link_edges"))
    batches = split_into_batches(
        read_table(spark, data_dir, "link_changes"), F.unix_seconds("received_at"), 2
    )
    for batch_index, batch in enumerate(batches):
        store.merge(batch, f"batch-{batch_index}")
    return store.links()


LINK_CHANGES_MERGE_SQL = build_statement(
    CHANGED_GRAPH,
    "SELECT src, dst, count(*) AS copies, change_id AS last_change_id FROM changed_links GROUP BY ALL",
)


def link_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each link's validity periods from the edge table and two change batches, ordered by arrival time."""
    history = LinkHistory(spark, new_scratch_path(spark))
    history.create(read_table(spark, data_dir, "link_edges"))
    batches = split_into_batches(
        read_table(spark, data_dir, "link_changes"), F.unix_seconds("received_at"), 2
    )
    for batch_index, batch in enumerate(batches):
        history.apply(batch, f"batch-{batch_index}")
    return history.periods()


LINK_HISTORY_JOB_SQL = build_statement(
    GRAPH,
    VALID_CHANGES,
    """states AS (
        SELECT src, dst, changed_at, arg_max(change_kind, change_id) = 'add' AS linked FROM changes GROUP BY ALL
        UNION ALL BY NAME SELECT DISTINCT src, dst, true AS linked FROM links)""",
    """turns AS (
        SELECT * FROM states
        QUALIFY linked <> lag(linked, 1, false) OVER (PARTITION BY src, dst ORDER BY changed_at NULLS FIRST))""",
    """SELECT src, dst, (count_if(linked) OVER pair)::INTEGER AS period_no,
              changed_at AS valid_from, lead(changed_at) OVER pair AS valid_to
       FROM turns WINDOW pair AS (PARTITION BY src, dst ORDER BY changed_at NULLS FIRST) QUALIFY linked""",
)


def rerank_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed and recompute ranks with a warm start from the stored rank vector."""
    edges = read_table(spark, data_dir, "link_edges")
    changes = read_table(spark, data_dir, "link_changes")
    return refresh_ranks(
        edges,
        changes,
        read_stored_ranks(spark, data_dir),
        SHORT_RUN_ITERATIONS,
        new_scratch_path(spark),
    )


RERANK_AFTER_CHANGES_SQL = build_statement(
    CHANGED_GRAPH,
    """known AS (
        SELECT id, 1 / count(*) OVER () AS share, coalesce(rank_value, share) AS rank
        FROM changed_vertices LEFT JOIN stored_ranks USING (id))""",
    build_power_iteration(
        SHORT_RUN_ITERATIONS,
        "SELECT 0, id, 0.85e0, share, rank / sum(rank) OVER () FROM known",
        "FROM changed_links",
    ),
    "SELECT id, step0.rank AS start_rank, ranked.rank FROM step0 JOIN ranked USING (id)",
)


def inflow_change_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each page's inflow change to links the feed adds, removes or reweights, using the stored ranks."""
    valid_changes, _ = split_changes(read_table(spark, data_dir, "link_changes"))
    initial_pairs = starting_pairs(read_table(spark, data_dir, "link_edges"))
    return inflow_changes(
        initial_pairs,
        deciding_changes(valid_changes),
        read_stored_ranks(spark, data_dir),
    )


INFLOW_CHANGE_CAUSES_SQL = build_statement(
    CHANGED_GRAPH,
    """counted AS (
        SELECT src, dst, count_if(is_old) AS old, count_if(NOT is_old) AS new
        FROM (SELECT src, dst, true AS is_old FROM links UNION ALL SELECT src, dst, false FROM changed_links)
        GROUP BY ALL)""",
    """gains AS (
        SELECT dst, old, new,
               rank_value * (new / greatest(sum(new) OVER w, 1) - old / greatest(sum(old) OVER w, 1)) AS gain
        FROM counted JOIN stored_ranks ON id = src
        WINDOW w AS (PARTITION BY src) QUALIFY bool_or(old <> new) OVER w)""",
    """SELECT dst AS id, sum(if(old = 0, gain, 0)) AS from_added, sum(if(new = 0, gain, 0)) AS from_removed,
              sum(if(old > 0 AND new > 0, gain, 0)) AS from_shifted
       FROM gains GROUP BY dst""",
)


def weekly_rank_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a rank time series per page by ranking the graph as of the end of each week in the change feed."""
    valid_changes, _ = split_changes(read_table(spark, data_dir, "link_changes"))
    return weekly_ranks(
        read_table(spark, data_dir, "link_edges"), valid_changes, SHORT_RUN_ITERATIONS
    )


WEEKLY_RANK_SERIES_SQL = build_statement(
    GRAPH,
    VALID_CHANGES,
    "dated AS (SELECT *, date_trunc('week', make_timestamp(epoch_us(changed_at)))::DATE AS monday FROM changes)",
    "weeks AS (SELECT list(DISTINCT monday) AS mondays FROM dated)",
    """decisions AS (
        SELECT * FROM (SELECT unnest((SELECT mondays FROM weeks)) AS lane, * FROM dated) WHERE monday <= lane
        QUALIFY row_number() OVER (PARTITION BY lane, src, dst ORDER BY changed_at DESC, change_id DESC) = 1)""",
    """weekly_links AS MATERIALIZED (
        SELECT * FROM (SELECT unnest((SELECT mondays FROM weeks)) AS lane, src, dst FROM links)
        ANTI JOIN decisions USING (lane, src, dst)
        UNION ALL SELECT lane, src, dst FROM decisions WHERE change_kind = 'add')""",
    """weekly_vertices AS (
        SELECT unnest((SELECT mondays FROM weeks)) AS lane, id FROM vertices
        UNION SELECT lane, unnest([src, dst]) FROM weekly_links)""",
    build_power_iteration(
        SHORT_RUN_ITERATIONS,
        """SELECT lane, id, 0.85e0, 1 / count(*) OVER w, 1 / count(*) OVER w
           FROM weekly_vertices WINDOW w AS (PARTITION BY lane)""",
        "FROM weekly_links",
    ),
    "SELECT lane AS week_start, id, rank FROM ranked",
)

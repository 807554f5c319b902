"""Process a link change feed: ``add`` sets a pair's link count to 1, and ``remove`` sets it to 0.

For each pair, the latest change by event time takes effect, regardless of arrival order.
"""

import itertools
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranktide.functions.columns import sum_if
from ranktide.functions.damping import DAMPING, uniform_share
from ranktide.functions.lines import SENTINEL
from ranktide.operators.graph import PAIR, Graph, edge_ends, is_link, count_pairs
from ranktide.operators.ranking import SURFERS_PER_PASS, RankSpec, run_power_iteration
from ranktide.plans.loop import gather
from ranktide.plans.scratch import keep
from ranktide.plans.sizing import materialize_in_small_tasks
from ranktide.plans.skew import GroupTotals, skew_aware_join
from ranktide.sources.tables import create_literal_df

DECISION_SCHEMA = (
    "src bigint, dst bigint, changed_at timestamp, change_id bigint, change_kind string"
)

_SECONDS_PER_DAY = 86_400


def change_error() -> Column:
    """Return a change's validation error, or null if it is valid."""
    return (
        F.when(~is_link(), "missing_end")
        .when((F.col("src") == SENTINEL) | (F.col("dst") == SENTINEL), "sentinel_end")
        .when(F.isnull("changed_at"), "missing_time")
        .when(
            F.isnull("change_kind") | ~F.col("change_kind").isin("add", "remove"),
            "unknown_kind",
        )
    )


def change_sort_key() -> Column:
    """Return a struct that sorts each change after the changes it supersedes for the same pair."""
    return F.struct("changed_at", "change_id", "change_kind")


def split_changes(
    changes: DataFrame, error_expr: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split changes into valid rows and rejected rows with a ``reason``. ``error_expr`` replaces the default check."""
    validated = changes.withColumn(
        "reason", change_error() if error_expr is None else error_expr
    )
    return validated.filter("reason IS NULL").drop("reason"), validated.filter(
        "reason IS NOT NULL"
    )


def deciding_changes(valid_changes: DataFrame) -> DataFrame:
    """Return the latest change per pair, breaking ties by highest id. Input order and duplicates have no effect."""
    return (
        valid_changes.groupBy(*PAIR)
        .agg(F.max(change_sort_key()).alias("latest"))
        .select(*PAIR, "latest.*")
    )


def starting_pairs(edges: DataFrame) -> DataFrame:
    """Aggregate edges into ``(src, dst, copies)``, including vertex-only rows that have a null endpoint."""
    return count_pairs(edge_ends(edges))


def apply_changes(pairs: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply the latest change per pair and return ``(src, dst, copies, last_change_id)``.

    A changed pair's existing row is retained with 0 copies, because its endpoints remain vertices.
    """
    copies = F.when(F.isnull("change_id"), F.col("copies")).otherwise(0).alias("copies")
    existing = pairs.join(latest_changes, PAIR, "left").select(
        *PAIR, copies, "change_id"
    )
    added = latest_changes.filter("change_kind = 'add'").select(
        *PAIR, F.lit(1).alias("copies"), "change_id"
    )
    return existing.unionByName(added).withColumnRenamed("change_id", "last_change_id")


def build_updated_graph(pairs: DataFrame, latest_changes: DataFrame) -> Graph:
    """Build the graph after the latest changes, with all existing vertices plus the endpoints of added links."""
    links = materialize_in_small_tasks(
        apply_changes(pairs, latest_changes).drop("last_change_id")
    )
    return Graph.from_links(links.frame, weight="copies")


def inflow_changes(
    pairs: DataFrame, latest_changes: DataFrame, ranks: DataFrame
) -> DataFrame:
    """Compute the change in each page's rank inflow for the given ``(id, rank)``, broken down by cause.

    ``from_added`` and ``from_removed`` come from the page's added and removed in-links. ``from_shifted`` comes
    from retained in-links whose sources now distribute their rank differently. Pages whose sources are all
    unchanged are omitted.
    """
    before = F.col("before")
    after = F.col("after")
    kind = F.col("change_kind")
    links = keep(
        pairs.filter(is_link())
        .join(latest_changes, PAIR, "full")
        .withColumn("before", F.zeroifnull("copies"))
        .select(
            *PAIR,
            before,
            F.when(kind == "add", 1)
            .when(kind == "remove", 0)
            .otherwise(before)
            .alias("after"),
        )
    ).frame
    source_totals = GroupTotals(
        links,
        ["src"],
        "pairs",
        F.sum(before).alias("out_before"),
        F.sum(after).alias("out_after"),
        F.bool_or(before != after).alias("changed"),
    )
    changed_sources = source_totals.frame.filter("changed").join(
        ranks.selectExpr("id AS src", "rank"), "src"
    )
    share_delta = F.zeroifnull(F.try_divide(after, "out_after")) - F.zeroifnull(
        F.try_divide(before, "out_before")
    )
    affected_links = skew_aware_join(
        links.filter(before + after > 0), changed_sources, ["src"], source_totals.hot
    )
    return gather(
        affected_links.withColumn("gain", F.col("rank") * share_delta),
        sum_if(before == 0, "gain").alias("from_added"),
        sum_if(after == 0, "gain").alias("from_removed"),
        sum_if((before > 0) & (after > 0), "gain").alias("from_shifted"),
    )


def _utc_week_start() -> Column:
    """Return the Monday that starts a change's UTC week, regardless of the session time zone."""
    day = F.date_from_unix_date(
        F.floor(F.unix_seconds("changed_at") / _SECONDS_PER_DAY).cast("int")
    )
    return F.date_sub(day, F.weekday(day))


def weekly_ranks(
    edges: DataFrame,
    valid_changes: DataFrame,
    iterations: int,
    damping: float = DAMPING,
) -> DataFrame:
    """Return ``(week_start, id, rank)`` for the graph as of the end of each UTC week that has a change.

    Weeks are ranked in batches, with one link weight column per week on a graph of all historical pairs.
    """
    dated_changes = valid_changes.withColumn("monday", _utc_week_start())
    week_starts = sorted(
        row.monday for row in dated_changes.select("monday").distinct().collect()
    )
    batch_ranks = [
        _rank_weeks(
            _copies_by_week(starting_pairs(edges), dated_changes, week_batch),
            week_batch,
            iterations,
            damping,
        )
        for week_batch in itertools.batched(week_starts, SURFERS_PER_PASS)
    ]
    if not batch_ranks:
        return create_literal_df(
            edges.sparkSession, "week_start date, id bigint, rank double"
        )
    return reduce(DataFrame.union, batch_ranks)


def _copies_by_week(
    pairs: DataFrame, dated_changes: DataFrame, week_starts: Sequence[date]
) -> DataFrame:
    """Return each pair's ``copies_<week>`` counts, which are null in weeks when the pair contributes no vertices."""
    latest_kinds, copies_cols = [], []
    for week, week_start in enumerate(week_starts):
        latest = F.max(F.when(F.col("monday") <= week_start, change_sort_key()))
        latest_kinds.append(latest["change_kind"].alias(f"kind_{week}"))
        kind = F.col(f"kind_{week}")
        after = (
            F.when(kind == "add", 1)
            .when(kind == "remove", F.col("copies") * 0)
            .otherwise(F.col("copies"))
        )
        copies_cols.append(after.alias(f"copies_{week}"))
    return pairs.join(
        dated_changes.groupBy(*PAIR).agg(*latest_kinds), PAIR, "full"
    ).select(*PAIR, *copies_cols)


def _rank_weeks(
    weekly_copies: DataFrame,
    week_starts: Sequence[date],
    iterations: int,
    damping: float,
) -> DataFrame:
    weeks = range(len(week_starts))
    links = materialize_in_small_tasks(weekly_copies)
    endpoints = links.frame.withColumn("linked", is_link().cast("int")).selectExpr(
        "*", "stack(2, src, linked, dst, 0) AS (id, sends)"
    )
    # A vertex's out-degree stays null in weeks when no pair references it.
    out_degrees = [
        F.sum(F.col("sends") * F.col(f"copies_{week}")).alias(f"out_{week}")
        for week in weeks
    ]
    vertices = materialize_in_small_tasks(
        endpoints.filter("id IS NOT NULL").groupBy("id").agg(*out_degrees),
        **{f"count_{week}": F.count(f"out_{week}") for week in weeks},
    )
    specs, stack_args = [], []
    for week, week_start in enumerate(week_starts):
        exists = F.isnotnull(f"out_{week}")
        teleport = F.when(
            exists, uniform_share(vertices.totals[f"count_{week}"])
        ).otherwise(0.0)
        specs.append(
            RankSpec(
                teleport,
                f"rank_{week}",
                damping=damping,
                weight=f"copies_{week}",
                out_weight=f"out_{week}",
            )
        )
        stack_args += [F.lit(week_start), F.when(exists, F.col(f"rank_{week}"))]
    ranks = run_power_iteration(
        Graph.from_links(links.frame), specs, iterations, vertices.frame
    )
    links.release()
    vertices.release()
    ranks_by_week = ranks.select(
        "id", F.stack(F.lit(len(week_starts)), *stack_args).alias("week_start", "rank")
    )
    return ranks_by_week.filter("rank IS NOT NULL").select("week_start", "id", "rank")

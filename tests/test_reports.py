"""Tests reports against hand-computed results for ties, nulls and empty cases."""

from datetime import UTC, date, datetime

import pytest

from ranktide import Graph
from ranktide.operators import (
    changes,
    link_lists,
    similarity,
    sites,
    standings,
    traversal,
)
from ranktide.sources.tables import create_literal_df
from tests.comparing import create_edges_df, collect_sorted_rows

RANKS_SCHEMA = "id bigint, rank double"
FIRST, SECOND, THIRD = (date(2025, 1, day) for day in (1, 2, 3))


def create_runs_df(spark, *runs):
    rows = [
        (run_date, *entry)
        for run_date, run in zip((FIRST, SECOND, THIRD), runs, strict=False)
        for entry in run.items()
    ]
    return create_literal_df(spark, f"run_date date, {RANKS_SCHEMA}", rows)


@pytest.mark.parametrize("ids", [1630, 2726])
def test_spearman_is_null_for_constant_ranks(spark, ids):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    constant_ranks = dict.fromkeys(range(1, ids + 1), 0.5)
    varied_ranks = {page: page / ids for page in range(1, ids + 1)}
    comparison_df = standings.compare_runs(
        create_runs_df(session, constant_ranks, varied_ranks, constant_ranks)
    )
    assert (
        collect_sorted_rows(comparison_df, "common_ids", "spearman")
        == [(ids, None)] * 3
    )


def test_spearman_averages_tied_positions_and_requires_two_common_ids(spark):
    runs_df = create_runs_df(
        spark, {1: 3.0, 2: 2.0, 3: 1.0, 4: 1.0}, {1: 5.0, 2: 1.0, 3: 1.0}, {4: 2.0}
    )
    assert collect_sorted_rows(standings.compare_runs(runs_df, top=3)) == [
        (FIRST, SECOND, 3, 4.0, pytest.approx(3**0.5 / 2), 3),
        (FIRST, THIRD, 1, 7.0, None, 0),
        (SECOND, THIRD, 0, 9.0, None, 0),
    ]


def test_tied_ranks_share_position_and_zero_total_gives_null_share(spark):
    ranks_df = create_literal_df(
        spark, RANKS_SCHEMA, [(1, 3.0), (2, 2.0), (3, 2.0), (4, 1.0)]
    )
    assert [
        row[2:] for row in collect_sorted_rows(standings.compute_standings(ranks_df))
    ] == [
        (1, 100, 3 / 8),
        (2, 75, 7 / 8),
        (2, 75, 7 / 8),
        (4, 25, 1),
    ]
    assert collect_sorted_rows(
        standings.compute_standings(create_literal_df(spark, RANKS_SCHEMA, [(1, 0.0)]))
    ) == [(1, 0, 1, 100, None)]


def test_rank_changes_handle_ties_and_require_two_runs(spark):
    old_ranks = {1: 3.0, 2: 2.0, 3: 2.0, 4: 1.0}
    new_ranks = {1: 7.0, 2: 7.0, 3: 1.0, 5: 4.0}
    assert collect_sorted_rows(
        standings.compute_rank_changes(create_runs_df(spark, old_ranks, new_ranks)),
        "id",
        "old_place",
        "new_place",
        "movement",
    ) == [
        (1, 1, 1, "same"),
        (2, 2, 1, "up"),
        (3, 2, 4, "down"),
        (4, 4, None, "gone"),
        (5, None, 3, "new"),
    ]
    assert standings.compute_rank_changes(create_runs_df(spark, old_ranks)).isEmpty()


def test_top_pages_per_site_ignore_case_and_whitespace_and_break_ties_by_id(spark):
    hosts = [
        (1, "a.example"),
        (2, " A.Example "),
        (3, "A.EXAMPLE"),
        (4, None),
        (5, " "),
        (6, "z.example"),
    ]
    page_sites_df = sites.get_page_sites(
        create_literal_df(spark, "id bigint, host_name string", hosts)
    )
    ranks_df = create_literal_df(
        spark,
        RANKS_SCHEMA,
        [(1, 1.0), (2, 1.0), (3, 2.0), (4, 9.0), (5, 9.0), (6, 0.0), (7, 9.0)],
    )
    assert collect_sorted_rows(
        sites.get_top_pages_per_site(ranks_df, page_sites_df, count=2)
    ) == [
        ("a.example", 1, 3, 2, 0.5),
        ("a.example", 2, 1, 1, 0.25),
        ("z.example", 1, 6, 0, None),
    ]


def test_dangling_records_exclude_self_loops_and_zero_total_gives_null_share(spark):
    records_df = create_literal_df(
        spark,
        f"{RANKS_SCHEMA}, links array<bigint>",
        [(1, 1.0, [2, 2, 9]), (2, 0.0, []), (3, 1.0, [3])],
    )
    assert collect_sorted_rows(link_lists.dangling_records(records_df)) == [
        (2, 0, 2, None)
    ]


def test_clustering_coefficient_requires_two_neighbours(spark):
    graph = Graph.undirected(
        create_edges_df(spark, [(1, 2), (2, 1), (2, 3), (3, 1), (3, 4), (3, 4), (5, 5)])
    )
    assert collect_sorted_rows(similarity.compute_clustering_metrics(graph)) == [
        (1, 2, 1, 1, 1),
        (2, 2, 1, 1, 1),
        (3, 3, 0, 1, 1 / 3),
        (4, 1, 0, 0, None),
        (5, 0, 0, 0, None),
    ]


def test_shortest_distances_break_ties_by_lowest_seed_id_and_are_null_if_unreachable(
    spark,
):
    graph = Graph.from_edges(create_edges_df(spark, [(2, 3), (1, 3), (4, 3)]))
    seeds = [(2,), (1,), (1,), (99,)]
    distances_df = traversal.compute_shortest_distances(
        graph, create_literal_df(spark, "id bigint", seeds)
    )
    assert collect_sorted_rows(distances_df) == [
        (1, 0, 1),
        (2, 0, 2),
        (3, 1, 1),
        (4, None, None),
    ]


def test_latest_change_breaks_timestamp_ties_by_highest_change_id(spark):
    noon, later = (datetime(2025, 3, 3, hour, tzinfo=UTC) for hour in (12, 13))
    rows = [
        (1, 2, noon, 8, "add"),
        (1, 2, noon, 9, "remove"),
        (2, 1, later, 1, "add"),
        (2, 1, noon, 7, "remove"),
    ]
    latest_df = changes.deciding_changes(
        create_literal_df(spark, changes.DECISION_SCHEMA, rows)
    )
    assert collect_sorted_rows(latest_df, "src", "change_id") == [(1, 9), (2, 1)]

"""Tests for the audit, conversion and update queries against hand-computed results on a small web graph."""

from datetime import UTC, datetime

import pytest

from ranktide.cli import all_queries
from ranktide.sources.tables import SCHEMAS, create_literal_df, get_table_path
from tests.comparing import arrow_to_sorted_rows

# Sorts after the other ids numerically, but not lexicographically.
LARGE_ID = 2**40
T1, T2, T3, T4, T5, T6 = (
    datetime(2025, 3, 3, hour, tzinfo=UTC) for hour in range(1, 7)
)

# All rows are synthetic test data, including the corrupt ones.
INPUT_TABLES = {
    "link_edges": [
        (1, 2),
        (1, 2),
        (2, 1),
        (2, 3),
        (4, 4),
        (LARGE_ID, 3),
        (1, 0),
        (3, 0),
        (0, 6),
        (5, None),
        (None, None),
    ],
    "page_catalog": [(0, None, None), (1, "a.example", "/"), (8, None, None)],
    "stored_ranks": [
        (0, 9.0),
        (1, 0.375),
        (2, 0.25),
        (3, 0.125),
        (LARGE_ID, 0.125),
        (99, 0.5),
    ],
    "adjacency_lines": [
        (1, "a", "1,0.5,2,3,3,9"),
        (2, "a", "2,0.25,0"),
        (3, "a", "2,0.25,0"),
        (4, "b", "3,0.125,1"),
        (5, "B", "+3,0.125,1"),
        (6, "c", "9,NaN,1"),
        (7, "c", "4,0.125,4"),
    ],
    "state_snapshots": [
        (1, 0, 0.25, [2]),
        (1, 0, 0.25, [2]),
        (2, 0, 0.5, []),
        (1, 1, 0.5, [2]),
        (1, 2, 0.5, [2]),
    ],
    "snapshot_shards": [
        (1, 0, 2, 0.25, T1),
        (2, 1, 1, 0.125, T2),
        (3, 1, None, None, None),
        (4, 3, 5, 0.5, None),
    ],
    "link_changes": [
        (1, 1, 2, "add", T1, T1),
        (2, 2, 1, "remove", T3, T3),
        (3, 2, 1, "add", T2, T5),
        (4, 2, 3, "remove", T1, T6),
        (5, 2, 3, "add", T4, T4),
        (6, 5, 6, "add", T2, T2),
        (7, 5, 6, "remove", T2, T3),
        (8, 4, 4, "REMOVE", T1, T1),
        (9, 4, 4, "remove", None, T1),
        (10, 6, 0, "add", T1, T1),
        (11, 6, 5, "remove", T1, T1),
    ],
}

EXPECTED_RESULTS = {
    "graph_profile": [(11, 2, 3, 7, 6, 5, 1, 1, 3, 3, 2, 2, 2)],
    "vertex_degrees": [
        (1, 2, 1, 1, 1, "inner"),
        (2, 2, 2, 2, 1, "inner"),
        (3, 0, 2, 0, 2, "dangling"),
        (4, 1, 1, 1, 1, "inner"),
        *((page, 0, 0, 0, 0, "isolated") for page in (5, 6, 8)),
        (LARGE_ID, 1, 0, 1, 0, "no_inlink"),
    ],
    "degree_distribution": [
        (direction, degree, vertex_count, pytest.approx(cumulative_count / 7))
        for direction in ("in", "out")
        for degree, vertex_count, cumulative_count in [(0, 3, 7), (1, 2, 4), (2, 2, 2)]
    ],
    "dense_renumbering": [
        (1, 2, 1, 2, 2),
        (2, 1, 2, 1, 1),
        (2, 3, 2, 3, 1),
        (3, 0, 3, 0, 1),
        (4, 4, 4, 4, 1),
        (5, 0, 5, 0, 1),
        (6, 0, 6, 0, 1),
        (LARGE_ID, 3, 7, 3, 1),
    ],
    "backlink_index": [
        (1, 0, 1, "2"),
        (2, 0, 1, "1"),
        (3, 0, 2, f"2,{LARGE_ID}"),
        (4, 0, 1, "4"),
    ],
    "rank_mass_balance": [
        (7, 4, 1, 1.375, 0.5, 0.125, pytest.approx((0.375 / 3 + 0.125) / 7))
    ],
    "edge_contributions": [
        (1, 2, 2, 0.1875),
        (2, 1, 1, 0.125),
        (2, 3, 1, 0.125),
        (4, 4, 1, pytest.approx((0.15 + 0.85 * 0.125) / 7)),
        (LARGE_ID, 3, 1, 0.125),
    ],
    "top_rank_sources": [
        (1, 1, 2, 0.125, 1),
        (2, 1, 1, 0.375, 1),
        (3, 1, 2, 0.125, 0.5),
        (3, 2, LARGE_ID, 0.125, 0.5),
    ],
    "undeclared_targets": [(3, 2, 1, 0.25), (9, 1, 1, 0.125)],
    "crawl_link_diff": [
        (1, 2, 1, 2, "recounted"),
        (1, 3, 2, 0, "removed"),
        (1, 9, 1, 0, "removed"),
        (2, 1, 0, 1, "added"),
        (2, 3, 0, 1, "added"),
        (LARGE_ID, 3, 0, 1, "added"),
    ],
    "adjacency_file_gate": [
        ("B", 1, 0, 1, 0, 1, 0.125, False),
        ("a", 3, 0, 0, 2, 4, 1.0, True),
        ("b", 1, 0, 1, 0, 1, 0.125, False),
        ("c", 2, 1, 0, 0, 1, 0.125, False),
    ],
    "snapshot_audit": [
        (0, 1, 1, 2, 3, 2, 1.0, True),
        (1, 2, 1, 1, 1, 1, 0.625, False),
        (2, 0, 0, 0, 1, 1, 0.5, False),
        (3, 1, 0, 0, 0, 0, 0, False),
    ],
    "link_changes_merge": [
        (1, 2, 1, 1),
        (2, 3, 1, 5),
        (4, 4, 1, None),
        (LARGE_ID, 3, 1, None),
    ],
    "link_history_job": [
        (1, 2, 1, None, None),
        (2, 1, 1, None, T3),
        (2, 3, 1, None, T1),
        (2, 3, 2, T4, None),
        (4, 4, 1, None, None),
        (LARGE_ID, 3, 1, None, None),
    ],
}


@pytest.fixture(scope="module")
def example_dir(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("example"))
    for name, rows in INPUT_TABLES.items():
        create_literal_df(spark, SCHEMAS[name], rows).coalesce(2).write.parquet(
            get_table_path(data_dir, name)
        )
    return data_dir


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_matches_hand_computed_result(spark, example_dir, name):
    assert (
        arrow_to_sorted_rows(all_queries()[name](spark, example_dir).toArrow())
        == EXPECTED_RESULTS[name]
    )

"""Tests for the PageRank recurrence: known values, edge cases and invariants."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ranktide import (
    Graph,
    chain_edges,
    publish_edge_ranks,
    rank,
    rank_from,
    rank_until_settled,
)
from ranktide.jobs.edge_ranking import publish_chain_ranks
from ranktide.operators import variants
from ranktide.operators.ranking import trace_iterations
from ranktide.sources.rank_tuples import read_written_tuples
from ranktide.sources.tables import create_literal_df
from tests.brute_force import SmallGraph
from tests.comparing import by_id, create_edges_df, collect_sorted_rows

# Expected values for 100 chains after 1, 2 and 3 iterations: the sentinel's value, then the ranks by position
# from the head of a chain. The last rank applies to all remaining positions.
CHAIN_RANKS = {
    1: (0.00851585, 1.585e-5, 1.0085e-4),
    2: (0.008588107225, 1.5857225e-5, 2.9329725e-5, 1.01579725e-4),
    3: (
        0.0086501400526625,
        1.58634276625e-5,
        2.93420689125e-5,
        4.07936939125e-5,
        1.022061939125e-4,
    ),
}

# Expected dangling mass for 1,000 chains at the start of each of ten iterations, in units of 1e-9.
CHAIN_DANGLING_MASS = [
    *(1000000.00, 1000850.00, 1001573.22, 1002188.58, 1002712.15),
    *(1003157.63, 1003536.67, 1003859.18, 1004133.58, 1004367.06),
]


@pytest.mark.parametrize("iterations", CHAIN_RANKS)
def test_chain_ranks_depend_on_position(spark, tmp_path, iterations):
    summary = publish_chain_ranks(spark, 100, iterations, str(tmp_path))
    sentinel, *ranks = CHAIN_RANKS[iterations]
    expected = {0: sentinel} | {
        vertex: ranks[min((vertex - 1) % 100, iterations)]
        for vertex in range(1, 10_001)
    }
    assert by_id(read_written_tuples(spark, str(tmp_path)), "rank") == pytest.approx(
        expected, rel=1e-12, abs=0
    )
    assert summary == (
        10_000,
        pytest.approx(1, abs=1e-12),
        f"{tmp_path}/version-000000",
    )


def test_dangling_mass_on_million_vertex_graph(spark):
    trace = collect_sorted_rows(
        trace_iterations(Graph.from_edges(chain_edges(spark, 1000)), 10)
    )
    assert [row[1] * 1e9 for row in trace] == pytest.approx(
        CHAIN_DANGLING_MASS, abs=0.01
    )
    assert [row[2] for row in trace] == pytest.approx([1] * 10, abs=1e-9)


def test_duplicate_edges_and_self_loops_each_contribute_rank(spark):
    edges_df = create_edges_df(
        spark, [(1, 2), (1, 2), (1, 3), (2, 2), (2, 4), (3, 1), (4, 0), (5, 1), (5, 4)]
    )
    expected = {1: 319 / 1000, 2: 787 / 3000, 3: 181 / 1500, 4: 117 / 500, 5: 8 / 125}
    assert by_id(rank(Graph.from_edges(edges_df), 1), "rank") == pytest.approx(expected)


def test_cycle_graph_converges_in_one_iteration(spark):
    ranks_df, iterations = rank_until_settled(
        Graph.from_edges(create_edges_df(spark, [(1, 2), (2, 3), (3, 1)]))
    )
    assert iterations == 1
    assert by_id(ranks_df, "rank") == pytest.approx(dict.fromkeys([1, 2, 3], 1 / 3))


def test_zero_is_valid_id_when_sentinel_is_disabled(spark):
    graph = Graph.from_edges(
        create_literal_df(spark, "src int, dst int", [(0, 1)]), sentinel=None
    )
    assert by_id(rank(graph, 1), "rank") == pytest.approx({0: 0.2875, 1: 0.7125})


def test_zero_iterations_publish_initial_ranks_and_rerun_replaces_them(spark, tmp_path):
    edges_df = create_edges_df(spark, [(1, 2)])
    output_dir = str(tmp_path)
    publish_edge_ranks(
        edges_df,
        0,
        output_dir,
        vertices=create_literal_df(spark, "id bigint", [(0,), (3,), (4,), (None,)]),
    )
    assert by_id(read_written_tuples(spark, output_dir), "rank") == dict.fromkeys(
        [1, 2, 3, 4], 0.25
    )
    publish_edge_ranks(edges_df, 1, output_dir, damping=0.5)
    assert by_id(read_written_tuples(spark, output_dir), "rank") == {1: 0.375, 2: 0.625}


@pytest.mark.parametrize(
    ("k", "iterations"), [(-1, 1), (None, 1), (3, -1), (3, None), (3, 1.5)]
)
def test_invalid_arguments_raise_without_publishing(spark, tmp_path, k, iterations):
    with pytest.raises(ValueError, match="whole number"):
        publish_chain_ranks(spark, k, iterations, str(tmp_path))
    assert not list(tmp_path.iterdir())


WEIGHTED_EDGES_SCHEMA = "src bigint, dst bigint, clicks double"


def test_weights_match_duplicate_edges_and_zero_weight_sources_are_dangling(spark):
    rows = [
        (1, 2, 0.5),
        (1, 3, 0.25),
        (2, 1, 7.0),
        (2, 3, 0.0),
        (3, 1, 0.0),
        (4, 0, None),
        (None, 5, -1.0),
    ]
    reference = SmallGraph([(1, 2), (1, 2), (1, 3), (2, 1), (4, 0), (5, 0)])
    ranks_df = rank(
        Graph.weighted(create_literal_df(spark, WEIGHTED_EDGES_SCHEMA, rows), "clicks"),
        3,
    )
    assert by_id(ranks_df, "rank") == pytest.approx(
        reference.by_id(reference.rank_history(3)[-1])
    )


def test_ranks_are_invariant_to_per_source_weight_scaling(spark):
    rows = [(1, 2, 1.6e308), (1, 3, 0.8e308), (2, 1, 5e-324), (4, 0, 1.0)]
    reference = SmallGraph([(1, 2), (1, 2), (1, 3), (2, 1), (4, 0)])
    ranks_df = rank(
        Graph.weighted(create_literal_df(spark, WEIGHTED_EDGES_SCHEMA, rows), "clicks"),
        2,
    )
    assert by_id(ranks_df, "rank") == pytest.approx(
        reference.by_id(reference.rank_history(2)[-1])
    )


@pytest.mark.parametrize("weight", [None, -1.0, float("nan"), float("inf")])
def test_invalid_weight_drops_edge_or_raises_in_strict_mode(spark, tmp_path, weight):
    edges_df = create_literal_df(
        spark, WEIGHTED_EDGES_SCHEMA, [(1, 2, 1.0), (2, 1, weight)]
    )
    with pytest.raises(Exception, match="must be finite and not negative"):
        publish_edge_ranks(edges_df, 1, str(tmp_path), weight="clicks", strict=True)
    assert not list(tmp_path.iterdir())
    assert by_id(rank(Graph.weighted(edges_df, "clicks"), 1), "rank") == pytest.approx(
        {1: 0.2875, 2: 0.7125}
    )


def test_damping_must_be_a_probability(spark):
    with pytest.raises(ValueError, match="damping"):
        rank(Graph.from_edges(create_edges_df(spark, [(1, 2)])), 1, damping=1.5)


def test_topic_scores_are_independent_across_passes(spark):
    graph = Graph.from_edges(create_edges_df(spark, [(1, 2), (2, 1)]))
    topic_rows = [(1 + i % 2, f"{i:02d}") for i in range(variants.SURFERS_PER_PASS + 3)]
    scores = collect_sorted_rows(
        variants.rank_by_topic(
            graph, create_literal_df(spark, "id bigint, topic string", topic_rows), 1
        )
    )
    assert scores == [
        (topic, vertex, pytest.approx(0.15 if vertex == page else 0.85))
        for page, topic in topic_rows
        for vertex in (1, 2)
    ]


ENDPOINT_STRATEGY = st.none() | st.integers(-2, 9)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    pairs=st.lists(
        st.tuples(ENDPOINT_STRATEGY, ENDPOINT_STRATEGY), min_size=12, max_size=40
    ),
    damping=st.floats(0, 1),
)
def test_resumed_run_matches_uninterrupted_reference_run(spark, pairs, damping):
    reference = SmallGraph(pairs)
    graph = Graph.from_edges(create_edges_df(spark, pairs))
    resumed_df = rank_from(
        graph, rank(graph, 1, damping).select("id", "rank"), 2, damping
    )
    assert by_id(resumed_df, "rank") == pytest.approx(
        reference.by_id(reference.rank_history(3, damping)[-1])
    )

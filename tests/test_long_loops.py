"""Tests that iterative algorithms give exact results with small checkpoints and messages."""

import random
from itertools import combinations

import numpy as np
import pytest

from ranktide import Graph
from ranktide.models.embeddings import embed_vertices
from ranktide.operators import communities, estimates, ranking, sites, variants
from ranktide.operators.cores import core_numbers
from ranktide.operators.ranking import rank_until_settled
from ranktide.plans import blocks
from ranktide.plans.loop import Loop, gather
from ranktide.sources.tables import create_literal_df
from tests.brute_force import SmallGraph
from tests.comparing import by_id, create_edges_df, collect_sorted_rows

NUM_PAGES = 400


@pytest.fixture(scope="module")
def web():
    """Return random edges plus a clique, high in-degree and out-degree hubs, and a heavily duplicated edge."""
    rng = random.Random(7)
    random_edges = [
        (page, rng.randint(1, NUM_PAGES))
        for page in range(1, NUM_PAGES + 1)
        for _ in range(rng.randint(1, 3))
    ]
    hub_edges = [
        *((page, 1) for page in range(3, 300)),
        *((2, page) for page in range(200, NUM_PAGES + 20)),
    ]
    return [*random_edges, *hub_edges, *combinations(range(1, 13), 2), *[(2, 1)] * 300]


@pytest.fixture
def stored_rows(monkeypatch):
    """Record the row count of every loop checkpoint."""
    row_counts, original_cut = [], Loop.cut

    def cut_and_count(loop, df, **options):
        checkpoint = original_cut(loop, df, **options)
        row_counts.append(checkpoint.frame.count())
        return checkpoint

    monkeypatch.setattr(Loop, "cut", cut_and_count)
    return row_counts


def test_core_numbers_on_skewed_graph_use_compact_checkpoints(
    skewed_spark, web, stored_rows
):
    actual = by_id(
        core_numbers(Graph.undirected(create_edges_df(skewed_spark, web))),
        "core_number",
    )
    assert actual == SmallGraph(web).core_numbers() and max(stored_rows) < NUM_PAGES / 4


def test_communities_shuffle_only_hub_votes_as_rows_without_changing_results(
    spark, skewed_spark, web, monkeypatch
):
    gather_calls = []
    monkeypatch.setattr(
        communities, "gather", lambda *args: gather_calls.append(1) or gather(*args)
    )
    baseline = communities.find_communities(
        Graph.undirected(create_edges_df(spark, web)), min_gain=0.9
    )
    assert not gather_calls
    skewed = communities.find_communities(
        Graph.undirected(create_edges_df(skewed_spark, web)), min_gain=0.9
    )
    assert gather_calls and collect_sorted_rows(skewed.members) == collect_sorted_rows(
        baseline.members
    )
    assert (
        skewed.modularity == pytest.approx(baseline.modularity)
        and baseline.modularity > 0
    )


def test_embeddings_move_towards_neighbours_and_use_compact_checkpoints(
    skewed_spark, web, stored_rows
):
    graph = Graph.undirected(create_edges_df(skewed_spark, web))
    initial, actual = (
        by_id(embed_vertices(graph, dimensions=3, iterations=count), "embedding")
        for count in (0, 1)
    )
    degrees = by_id(graph.vertices, "out_degree")
    neighbour_sums = {page: np.zeros(3) for page in initial}
    for src, dst in collect_sorted_rows(graph.links, "src", "dst"):
        neighbour_sums[dst] += np.array(initial[src]) / np.sqrt(1 + degrees[src])
    for page, vector in actual.items():
        updated = 0.5 * np.array(initial[page]) + neighbour_sums[page] / np.linalg.norm(
            neighbour_sums[page]
        )
        assert list(vector) == pytest.approx(
            list(updated / np.linalg.norm(updated)), abs=1e-6
        )
    assert actual.keys() == degrees.keys() and max(stored_rows) < NUM_PAGES / 4


@pytest.mark.parametrize("weighted", [False, True])
def test_pagerank_converges_with_compact_checkpoints(
    skewed_spark, web, stored_rows, weighted
):
    edges_df = create_edges_df(skewed_spark, web).selectExpr(
        "string(src) AS src", "string(dst) AS dst", "dst % 3 AS clicks"
    )
    ranks_df, iterations = rank_until_settled(
        Graph.from_links(edges_df, weight="clicks" if weighted else None), 0.05
    )
    num_vertices = max(map(max, web))
    transition_matrix = np.zeros((num_vertices, num_vertices))
    for src, dst in web:
        transition_matrix[src - 1, dst - 1] += dst % 3 if weighted else 1
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    rank_history = [np.full(num_vertices, 1 / num_vertices)]
    while (
        len(rank_history) < 2
        or np.abs(rank_history[-1] - rank_history[-2]).sum() >= 0.05
    ):
        rank_history.append(
            0.15 / num_vertices + 0.85 * rank_history[-1] @ transition_matrix
        )
    assert by_id(ranks_df, "rank") == pytest.approx(
        {str(page): rank for page, rank in enumerate(rank_history[-1], 1)}
    )
    assert iterations == len(rank_history) - 1 and max(stored_rows) < NUM_PAGES / 4


def test_late_random_walk_steps_checkpoint_only_active_vertices(
    spark, web, stored_rows
):
    graph = Graph.from_edges(create_edges_df(spark, web))
    actual = by_id(estimates.rank_by_walks(graph, damping=0.3), "rank_estimate")
    assert len(actual) == graph.vertex_count and sum(actual.values()) == pytest.approx(
        1
    )
    assert sum(0 < row_count < NUM_PAGES / 4 for row_count in stored_rows) >= 2


def test_personalized_pagerank_sizes_partitions_for_total_visits(spark, monkeypatch):
    row_counts = []
    monkeypatch.setattr(
        estimates,
        "Loop",
        lambda session, rows: row_counts.append(rows) or Loop(session, rows),
    )
    result_df = estimates.personalized_ranks(
        Graph.from_edges(create_edges_df(spark, [(1, 2)])), spark.range(1, 2)
    )
    assert by_id(result_df, "score_estimate") == pytest.approx(
        {1: 400 / 740, 2: 340 / 740}
    )
    assert row_counts[0] >= 400 / 0.15


def test_hits_scores_use_compact_checkpoints(skewed_spark, web, stored_rows):
    actual = collect_sorted_rows(
        variants.compute_hits_scores(
            Graph.simple(create_edges_df(skewed_spark, web)), 2
        )
    )
    adjacency_matrix = np.zeros((max(map(max, web)),) * 2)
    for src, dst in web:
        adjacency_matrix[src - 1, dst - 1] = src != dst
    authorities = adjacency_matrix.T @ adjacency_matrix @ adjacency_matrix.sum(axis=0)
    hubs = adjacency_matrix @ authorities
    assert np.array(actual)[:, 1:] == pytest.approx(
        np.c_[hubs / hubs.sum(), authorities / authorities.sum()]
    )
    assert max(stored_rows) < NUM_PAGES / 4


def test_damping_sweep_sends_one_value_per_message(spark, web, monkeypatch):
    graph = Graph.from_edges(create_edges_df(spark, web))
    agg_counts = []
    monkeypatch.setattr(
        ranking,
        "gather",
        lambda df, *aggs: agg_counts.append(len(aggs)) or gather(df, *aggs),
    )
    sweep_df = variants.sweep_damping(graph, (0, 85, 100), 2)
    assert agg_counts == [1, 1]
    for percent in (0, 85, 100):
        expected = by_id(ranking.rank(graph, 2, percent / 100), "rank")
        assert by_id(
            sweep_df.filter(f"damping_percent = {percent}"), "rank"
        ) == pytest.approx(expected, rel=1e-12)


def compute_reference_scores(edges, weights, teleport_probs, iterations):
    """Compute reference PageRank scores keyed by page ID, assuming pages are numbered from 1."""
    weight_matrix = np.zeros((len(teleport_probs), len(teleport_probs)))
    np.add.at(weight_matrix, tuple(np.array(edges).T - 1), weights)
    weight_matrix[weight_matrix.sum(axis=1) == 0] = teleport_probs
    scores = teleport_probs
    for _ in range(iterations):
        scores = 0.15 * teleport_probs + 0.85 * scores @ (
            weight_matrix / weight_matrix.sum(axis=1, keepdims=True)
        )
    return dict(enumerate(scores, 1))


@pytest.mark.parametrize("iterations", [0, 5])
def test_topic_scores_use_compact_checkpoints(
    skewed_spark, web, stored_rows, iterations
):
    topics = {"hubs": [1, 2], "fringe": [350]}
    topic_rows = [
        (page, topic) for topic, pages in topics.items() for page in 2 * pages
    ]
    topic_pages_df = create_literal_df(
        skewed_spark, "id bigint, topic string", topic_rows
    )
    result_df = variants.rank_by_topic(
        Graph.from_edges(create_edges_df(skewed_spark, web)), topic_pages_df, iterations
    )
    for topic, pages in topics.items():
        teleport_probs = np.isin(np.arange(max(map(max, web))) + 1, pages) / len(pages)
        expected = pytest.approx(
            compute_reference_scores(web, 1, teleport_probs, iterations),
            rel=1e-12,
            abs=0,
        )
        assert by_id(result_df.filter(result_df.topic == topic), "score") == expected
    assert max(stored_rows) < NUM_PAGES / 4


@pytest.mark.parametrize("kind", [np.float32, np.float64])
@pytest.mark.parametrize("filled", [0, 0.5, 1])
def test_float_messages_are_compressed_losslessly(kind, filled):
    scores, draws = np.random.default_rng(5).random((2, 50_000))
    values = np.append(
        scores * (draws < filled), [np.nan, -0.0, np.inf] if filled else []
    ).astype(kind)
    block = blocks.Block([0], 0)
    block.keep("scores", values)
    messages = blocks._build_message_table(block.parcels)
    assert (
        blocks.Block([0], 0, messages)["scores"].tobytes() == values.tobytes()
        and messages.nbytes < 0.9 * values.nbytes
    )


def test_standard_and_cross_site_ranks_share_blocks_and_count_duplicate_edges(
    skewed_spark, web, stored_rows
):
    site_by_page = {page: f"site {page // 50}" for page in range(1, 350)}
    page_sites_df = create_literal_df(
        skewed_spark, "id bigint, site string", site_by_page.items()
    )
    result_df = sites.rank_across_sites(
        Graph.from_edges(create_edges_df(skewed_spark, web)), page_sites_df, 5
    )
    weights = [
        (
            0.25
            if src in site_by_page and site_by_page[src] == site_by_page.get(dst)
            else 1
        )
        for src, dst in web
    ]
    teleport_probs = np.full(max(map(max, web)), 1 / max(map(max, web)))
    assert by_id(result_df, "rank") == pytest.approx(
        compute_reference_scores(web, 1, teleport_probs, 5), rel=1e-12
    )
    assert by_id(result_df, "cross_site_rank") == pytest.approx(
        compute_reference_scores(web, weights, teleport_probs, 5), rel=1e-12
    )
    assert max(stored_rows) < NUM_PAGES / 4

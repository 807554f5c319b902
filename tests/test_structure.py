"""Tests for the graph structure operators on topologies that the sample tables do not cover."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ranktide import Graph
from ranktide.models.embeddings import embed_vertices
from ranktide.operators import communities, components, cores, similarity, traversal
from ranktide.operators.communities import find_communities
from ranktide.plans import scratch
from ranktide.queries import structure
from ranktide.sources.tables import create_literal_df
from tests import expectations
from tests.brute_force import SmallGraph, compute_distances
from tests.comparing import by_id, create_edges_df, collect_sorted_rows
from tests.expectations import InMemoryTables, compute_auc


def test_long_path_is_one_weak_component(spark):
    path = random.Random(1).sample(range(1, 2001), 2000)
    components_df = components.weak_components(
        Graph.from_edges(create_edges_df(spark, [*pairwise(path), (5000, None)]))
    )
    assert collect_sorted_rows(components_df) == [
        (vertex, 1, 2000) for vertex in range(1, 2001)
    ] + [(5000, 5000, 1)]


def test_chained_cycles_are_separate_strong_components(spark):
    cycles = [
        pair
        for first in range(1, 25, 3)
        for pair in pairwise([first, first + 1, first + 2, first, first + 3])
    ]
    components_df = components.strong_components(
        Graph.from_edges(create_edges_df(spark, cycles))
    )
    assert collect_sorted_rows(components_df) == SmallGraph(cycles).component_rows(
        strong=True
    )


def test_bow_tie_core_is_largest_component_even_without_highest_degree_vertex(spark):
    star = [(leaf, 50) for leaf in range(51, 56)] + [
        (50, leaf) for leaf in range(56, 61)
    ]
    edges = [*star, (7, 8), (8, 7), (3, 4), (4, 3), (2, 3), (4, 56), (70, 71)]
    regions = by_id(
        components.bow_tie(Graph.from_edges(create_edges_df(spark, edges))), "region"
    )
    assert regions == SmallGraph(edges).regions()
    assert [regions[vertex] for vertex in (3, 2, 56, 50, 7)] == [
        "core",
        "in",
        "out",
        "attached",
        "apart",
    ]


# Long chains that branch and rejoin, with duplicate links, and a long cycle with an inbound and an outbound tail.
DEEP_EDGES = [
    *pairwise(range(1, 1501)),
    *pairwise([100, *range(2000, 2300), 900]),
    *pairwise([2100, *range(3000, 3400), 1400]),
    *pairwise([*range(4000, 4500), 4100]),
    *pairwise([4300, *range(5000, 5100)]),
    *pairwise(range(700, 720)),
]


def test_distances_use_shortest_of_multiple_long_paths(spark):
    reference = SmallGraph(DEEP_EDGES)
    seeds = (1, 3010, 4000)
    distances_by_seed = {
        seed: compute_distances(reference.targets, seed) for seed in seeds
    }
    graph = Graph.from_edges(create_edges_df(spark, DEEP_EDGES))
    assert collect_sorted_rows(
        traversal.compute_shortest_distances(
            graph, create_literal_df(spark, "id bigint", zip(seeds))
        )
    ) == [
        (
            page,
            *min(
                (hops[page], seed)
                for seed, hops in distances_by_seed.items()
                if page in hops
            ),
        )
        for page in reference.ids
    ]


def test_dead_end_layers_use_longest_of_multiple_long_paths(spark):
    layers_df = traversal.compute_dead_end_layers(
        Graph.from_edges(create_edges_df(spark, DEEP_EDGES))
    )
    assert by_id(layers_df, "layer") == SmallGraph(DEEP_EDGES).layers()


def test_long_cycle_is_one_strong_component(spark):
    edges = [*pairwise([*range(1, 600), 3]), (300, 700)]
    components_df = components.strong_components(
        Graph.from_edges(create_edges_df(spark, edges))
    )
    assert collect_sorted_rows(components_df) == SmallGraph(edges).component_rows(
        strong=True
    )


ARCHIVE = random.Random(5).sample(range(1, 5001), 5000)


@pytest.fixture
def archive(spark):
    """Return a bidirectional chain of pages, plus one entry page that links to its start."""
    return Graph.from_edges(
        create_edges_df(
            spark, [*pairwise(ARCHIVE), *pairwise(ARCHIVE[::-1]), (9000, ARCHIVE[0])]
        )
    )


@pytest.fixture
def steps(monkeypatch):
    """Record one entry per materialization (scratch table or checkpoint)."""
    calls, with_totals = [], scratch.with_totals
    monkeypatch.setattr(
        scratch,
        "with_totals",
        lambda df, **totals: calls.append(1) or with_totals(df, **totals),
    )
    return calls


def test_distances_on_bidirectional_chain_converge_in_few_steps(spark, archive, steps):
    distances = by_id(
        traversal.compute_shortest_distances(
            archive, create_literal_df(spark, "id bigint", [(9000,)])
        ),
        "hops",
    )
    assert (
        distances == {page: hops for hops, page in enumerate([9000, *ARCHIVE])}
        and len(steps) < 70
    )


def test_bidirectional_chain_is_one_strong_component_and_spider_trap(
    spark, archive, steps
):
    traps_df = components.find_traps(
        archive, create_literal_df(spark, "id bigint, rank double", [(7, 0.5)])
    )
    assert (
        collect_sorted_rows(traps_df) == [(1, 5000, 9998, 1, 0.5)] and len(steps) < 80
    )


def test_bidirectional_chain_is_bow_tie_core(archive, steps):
    assert by_id(components.bow_tie(archive), "region") == dict.fromkeys(
        ARCHIVE, "core"
    ) | {9000: "in"}
    assert len(steps) < 80


def test_dead_end_layers_converge_in_few_steps_and_exclude_vertices_reaching_a_cycle(
    spark, steps
):
    edges = [
        *pairwise(ARCHIVE),
        *zip(ARCHIVE, ARCHIVE[2:], strict=False),
        (ARCHIVE[99], 9000),
        (9000, 9000),
    ]
    layers = by_id(
        traversal.compute_dead_end_layers(
            Graph.from_edges(create_edges_df(spark, edges))
        ),
        "layer",
    )
    assert (
        layers == {page: layer for layer, page in enumerate(ARCHIVE[:99:-1])}
        and len(steps) < 45
    )


def test_core_numbers_distinguish_long_path_from_long_cycle_in_few_steps(spark, steps):
    edges = [*combinations(range(9000, 9006), 2), *pairwise([9000, *ARCHIVE[:3000]])]
    edges += pairwise([9001, *ARCHIVE[3000:], 9002])
    actual = by_id(
        cores.core_numbers(Graph.undirected(create_edges_df(spark, edges))),
        "core_number",
    )
    assert actual == SmallGraph(edges).core_numbers() and len(steps) < 90


@pytest.mark.parametrize(
    "query", ["click_depths", "dead_end_layers", "bow_tie_regions"]
)
def test_pruning_converged_vertices_preserves_results(
    spark, tmp_path, monkeypatch, query
):
    rng = random.Random(4)
    core_edges = [(rng.randrange(1, 300), rng.randrange(1, 300)) for _ in range(1500)]
    leaf_edges = (
        [(rng.randrange(1, 300), leaf) for leaf in range(1000, 1500)]
        if query == "dead_end_layers"
        else []
    )
    chain_edges = [
        *pairwise([1, *range(400, 412)]),
        *pairwise([*range(500, 512), 2]),
        *pairwise([3, *range(600, 612), 4]),
    ]
    sources, targets = zip(*core_edges, *leaf_edges, *chain_edges, strict=True)
    pq.write_table(
        pa.table({"src": sources, "dst": targets}), tmp_path / "link_edges.parquet"
    )
    pq.write_table(
        pa.table({"id": [5, 9], "topic": ["a", "b"]}), tmp_path / "topic_pages.parquet"
    )
    traversal_calls = []
    original_traversal = traversal._travel
    monkeypatch.setattr(traversal, "MIN_LEFT_BEHIND", 100)
    monkeypatch.setattr(
        traversal,
        "_travel",
        lambda *args: traversal_calls.append(args) or original_traversal(*args),
    )
    result_df = getattr(structure, query)(spark, str(tmp_path))
    getattr(expectations, query)(
        collect_sorted_rows(result_df), InMemoryTables(str(tmp_path))
    )
    assert len(traversal_calls) > (2 if query == "bow_tie_regions" else 1)


def make_dense_graph():
    rng = random.Random(2)
    return SmallGraph(
        (src, dst)
        for src in range(1, 41)
        for dst in range(1, 41)
        if rng.random() < src / 60
    )


def compute_pairwise_overlaps(sets):
    return [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    ]


def test_cocitation_is_exact_when_high_degree_sources_exceed_pruning_limit(
    skewed_spark,
):
    reference = make_dense_graph()
    pairs_df = similarity.cocited_pairs(
        Graph.simple(create_edges_df(skewed_spark, reference.links)),
        min_common=6,
        wide=12,
    )
    assert collect_sorted_rows(pairs_df) == [
        (a, b, overlap, overlap / union_size)
        for a, b, overlap, union_size in compute_pairwise_overlaps(reference.sources)
        if overlap >= 6
    ]


def test_cocitation_scales_linearly_when_targets_have_few_of_many_high_degree_sources(
    spark, monkeypatch
):
    join_row_counts = []
    blocked_join = similarity.blocked_join

    def blocked_join_spy(*args, **kwargs):
        joined_df = blocked_join(*args, **kwargs)
        join_row_counts[-1] += joined_df.count()
        return joined_df

    monkeypatch.setattr(similarity, "blocked_join", blocked_join_spy)
    for size in (5000, 10_000):
        rng, targets_by_subset = random.Random(size), defaultdict(list)
        sources = {
            dst: set(rng.sample(range(1, 101), 6)) for dst in range(1000, 1000 + size)
        }
        for dst in sources:
            for subset in combinations(sorted(sources[dst]), 5):
                targets_by_subset[subset].append(dst)
        join_row_counts.append(0)
        pairs_df = similarity.cocited_pairs(
            Graph.simple(
                create_edges_df(spark, [(s, d) for d in sources for s in sources[d]])
            )
        )
        assert collect_sorted_rows(
            pairs_df, "id_a", "id_b", "common_sources"
        ) == sorted(
            {
                (a, b, len(sources[a] & sources[b]))
                for targets in targets_by_subset.values()
                for a, b in combinations(targets, 2)
            }
        )
    assert join_row_counts[0] < 31_000 and join_row_counts[1] < 2.1 * join_row_counts[0]


def test_similar_link_lists_are_exact_with_low_threshold_and_duplicates(skewed_spark):
    links = make_dense_graph().links
    reference = SmallGraph(
        links
        + [
            (src + offset, dst)
            for src, dst in links
            if src > 36
            for offset in (100, 200)
        ]
    )
    pairs_df = similarity.find_similar_link_lists(
        Graph.simple(create_edges_df(skewed_spark, reference.links)),
        Fraction(1, 2),
        min_targets=1,
    )
    assert collect_sorted_rows(pairs_df) == [
        (a, b, overlap, overlap / union_size)
        for a, b, overlap, union_size in compute_pairwise_overlaps(reference.targets)
        if 2 * overlap >= union_size > 0
    ]


def test_sparsely_connected_cliques_form_separate_communities(spark):
    cliques = [range(first, first + 8) for first in (1, 11, 21, 31)]
    edges = [pair for clique in cliques for pair in combinations(clique, 2)] + [
        (1, 11),
        (12, 21),
        (22, 31),
        (99, 99),
    ]
    result = find_communities(Graph.undirected(create_edges_df(spark, edges)))
    assert collect_sorted_rows(result.members) == [
        (vertex, clique[0], 8) for clique in cliques for vertex in clique
    ] + [(99, 99, 1)]
    assert abs(result.modularity - (112 / 115 - 2 * (57**2 + 58**2) / 230**2)) < 1e-12


def test_sweep_that_lowers_modularity_is_discarded(spark, monkeypatch):
    original_sweep = communities._sweep

    def degraded_sweep(*args):
        labels_df = original_sweep(*args)
        return (
            labels_df.withColumn("label", labels_df["id"] % 2)
            if args[-1] == 3
            else labels_df
        )

    monkeypatch.setattr(communities, "_sweep", degraded_sweep)
    edges = [*combinations(range(1, 7), 2), *combinations(range(11, 17), 2)]
    result = find_communities(Graph.undirected(create_edges_df(spark, edges)))
    assert result.modularity == pytest.approx(0.5) and set(
        by_id(result.members, "community_id").values()
    ) == {1, 11}


def test_embeddings_distinguish_held_out_links_from_random_pairs(spark, data_root):
    links = InMemoryTables(str(data_root / "sf0.01")).graph.links
    pairs = sorted({(min(link), max(link)) for link in links if len(set(link)) > 1})
    random.Random(3).shuffle(pairs)
    embeddings = by_id(
        embed_vertices(Graph.undirected(create_edges_df(spark, pairs[2000:]))),
        "embedding",
    )
    held_out_pairs = [pair for pair in pairs[:2000] if set(pair) <= embeddings.keys()]
    negative_pairs = [(a, b) for (a, _), (_, b) in pairwise(held_out_pairs)]
    scores = [
        [np.dot(embeddings[a], embeddings[b]) for a, b in sample]
        for sample in (held_out_pairs, negative_pairs)
    ]
    assert compute_auc(*scores) > 0.65

"""Expected-result checks for queries with no reference SQL. Each check is named after its query."""

import math
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest

from ranktide.queries.formats import RANK_TUPLE_LOAD_SQL
from ranktide.queries.sql_parts import GRAPH, SITES, build_statement
from tests.brute_force import SmallGraph, compute_distances
from tests.comparing import run_sql, arrow_to_sorted_rows


class InMemoryTables:
    """In-memory access to the Parquet tables in a data directory."""

    def __init__(self, data_dir: str) -> None:
        self.data_dir = data_dir
        self.graph = SmallGraph(self.rows("link_edges"))

    def rows(self, name: str) -> list[tuple]:
        return arrow_to_sorted_rows(pq.read_table(f"{self.data_dir}/{name}.parquet"))

    def select(self, sql: str) -> list[tuple]:
        return arrow_to_sorted_rows(run_sql(sql, self.data_dir))

    def listed_pages(self) -> list[int]:
        return sorted(
            {page for page, _ in self.rows("topic_pages")} & set(self.graph.ids)
        )


def rank_to_convergence(rows, tables):
    history = tables.graph.rank_history(80)
    deltas = [np.abs(after - before).sum() for before, after in pairwise(history)]
    iterations = 1 + next(index for index, delta in enumerate(deltas) if delta < 1e-5)
    assert [(page, count) for page, _, count in rows] == [
        (page, iterations) for page in tables.graph.ids
    ]
    assert [rank for _, rank, _ in rows] == pytest.approx(
        list(history[iterations]), rel=1e-9
    )


def weighted_edge_rank(rows, tables):
    edges = pq.read_table(f"{tables.data_dir}/weighted_links.parquet").to_pylist()
    links = [
        edge
        for edge in edges
        if edge["src"] and edge["dst"] and 0 < (edge["weight"] or 0) < math.inf
    ]
    vertex_rows = [
        (edge[endpoint], None) for edge in edges for endpoint in ("src", "dst")
    ]
    graph = SmallGraph([(link["src"], link["dst"]) for link in links] + vertex_rows)
    ranks = graph.rank_history(10, weights=[link["weight"] for link in links])[-1]
    assert [page for page, _ in rows] == graph.ids
    assert [rank for _, rank in rows] == pytest.approx(list(ranks), rel=1e-9)


def core_numbers(rows, tables):
    assert rows == sorted(tables.graph.core_numbers().items())


def weak_components(rows, tables):
    assert rows == tables.graph.component_rows(strong=False)


def strong_components(rows, tables):
    assert rows == tables.graph.component_rows(strong=True)


def bow_tie_regions(rows, tables):
    assert rows == sorted(tables.graph.regions().items())


def dead_end_layers(rows, tables):
    assert rows == sorted(tables.graph.layers().items())


def rank_traps(rows, tables):
    ranks = dict(tables.rows("stored_ranks"))
    traps = []
    for members in sorted(set(tables.graph.components(strong=True).values()), key=min):
        edge_counts = Counter(
            (src in members, dst in members) for src, dst in tables.graph.links
        )
        if edge_counts[True, True] and not edge_counts[True, False]:
            total_rank = pytest.approx(sum(ranks.get(member, 0) for member in members))
            traps.append(
                (
                    min(members),
                    len(members),
                    edge_counts[True, True],
                    edge_counts[False, True],
                    total_rank,
                )
            )
    assert rows == traps


def click_depths(rows, tables):
    distances = {
        seed: compute_distances(tables.graph.targets, seed)
        for seed in tables.listed_pages()
    }
    assert rows == [
        (
            page,
            *min(
                (
                    (hops[page], seed)
                    for seed, hops in distances.items()
                    if page in hops
                ),
                default=(None, None),
            ),
        )
        for page in tables.graph.ids
    ]


def link_communities(rows, tables):
    graph = tables.graph
    assert [row[0] for row in rows] == graph.ids
    communities = defaultdict(set)
    for page, community, _ in rows:
        communities[community].add(page)
    components = graph.components(strong=False)
    assert all(
        label == min(members) and members <= components[label]
        for label, members in communities.items()
    )
    assert all(size == len(communities[community]) for _, community, size in rows)
    if len(graph.ids) >= 500:
        total_degree = sum(map(len, graph.neighbours.values()))
        modularity = sum(
            sum(len(graph.neighbours[page] & members) for page in members)
            / total_degree
            - (sum(len(graph.neighbours[page]) for page in members) / total_degree) ** 2
            for members in communities.values()
        )
        assert modularity >= 0.3


def walk_rank_estimate(rows, tables):
    assert [page for page, _ in rows] == tables.graph.ids
    estimates = np.array([estimate for _, estimate in rows])
    assert estimates.sum() == pytest.approx(min(len(rows), 1))
    assert np.abs(estimates - tables.graph.rank_history(100)[-1]).sum() <= 0.15


def approx_personal_ranks(rows, tables):
    graph, seeds = tables.graph, tables.listed_pages()
    propagate, expected = graph.flow(), defaultdict(float)
    for seed in seeds:
        visits = mass = np.equal(graph.ids, seed).astype(float)
        for _ in range(60):
            mass = 0.85 * propagate(mass)
            visits = visits + mass
        scores = visits / visits.sum()
        expected |= {
            (seed, graph.ids[index]): scores[index]
            for index in np.flatnonzero(scores > 1e-4)
        }
    actual = {(seed, page): score for seed, page, score in rows}
    assert len(actual) == len(rows)
    assert all((seed, seed) in actual for seed in seeds)
    assert all(score >= 0.01 for score in actual.values())
    assert sum(
        abs(score - expected[pair]) <= 0.01 for pair, score in actual.items()
    ) >= 0.95 * len(actual)
    high_score_pairs = [pair for pair, score in expected.items() if score >= 0.02]
    assert sum(pair in actual for pair in high_score_pairs) >= 0.95 * len(
        high_score_pairs
    )


def approx_linking_sites(rows, tables):
    query = """SELECT dst, count(DISTINCT a.site) FROM links JOIN sites a ON a.id = src LEFT JOIN sites b ON b.id = dst
               WHERE a.site IS DISTINCT FROM b.site GROUP BY dst"""
    expected = dict(tables.select(build_statement(GRAPH, SITES, query)))
    assert [page for page, _ in rows] == sorted(expected)
    assert all(
        count >= 1 and abs(count - expected[page]) <= max(3, 0.25 * expected[page])
        for page, count in rows
    )
    assert sum(
        abs(count - expected[page]) <= max(1, 0.05 * expected[page])
        for page, count in rows
    ) >= 0.99 * len(rows)


def approx_supporters(rows, tables):
    graph = tables.graph
    assert [row[:2] for row in rows] == [
        (page, hops) for page in graph.ids for hops in (1, 2, 3)
    ]
    assert all(
        prev[2] <= curr[2] for prev, curr in pairwise(rows) if prev[0] == curr[0]
    )
    assert all(count == 0 for page, _, count in rows if not graph.sources[page])
    distances = {
        page: compute_distances(graph.sources, page).values()
        for page in graph.ids
        if graph.sources[page]
    }
    within_tolerance = Counter()
    for page, hops, count in rows:
        if page in distances:
            expected = sum(0 < distance <= hops for distance in distances[page])
            within_tolerance[hops] += abs(count - expected) <= max(1, 0.2 * expected)
    assert all(count >= 0.95 * len(distances) for count in within_tolerance.values())


def approx_rank_quantiles(rows, tables):
    runs = defaultdict(list)
    for run_date, _, rank, _ in tables.select(RANK_TUPLE_LOAD_SQL):
        runs[run_date].append(rank)
    per_milles = (500, 750, 900, 990, 999)
    assert [row[:3] for row in rows] == [
        (run, q, len(runs[run])) for run in sorted(runs) for q in per_milles
    ]
    for run, per_mille, count, estimate in rows:
        positions = [
            position
            for position, rank in enumerate(sorted(runs[run]), 1)
            if rank == estimate
        ]
        assert any(
            abs(position - count * per_mille / 1000) <= 1 + 0.0005 * count
            for position in positions
        )


def compute_auc(positives, negatives):
    """Compute ROC AUC: the probability that a positive outscores a negative, with ties counted as half."""
    return (np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2


def spam_page_classifier(rows, tables):
    assert [row[:2] for row in rows] == [
        (page, page % 5 == 0) for page in tables.graph.ids
    ]
    assert all(0 <= score <= 1 for _, _, score in rows)
    labels = dict(tables.rows("spam_labels"))
    spam_scores, clean_scores = (
        [
            score
            for page, held_out, score in rows
            if held_out and labels.get(page) is label
        ]
        for label in (True, False)
    )
    if min(len(spam_scores), len(clean_scores)) >= 30:
        assert compute_auc(spam_scores, clean_scores) >= 0.8


def rank_estimator(rows, tables):
    assert [row[:2] for row in rows] == [
        (page, page % 5 == 0) for page in tables.graph.ids
    ]
    assert all(0 < estimate < math.inf for _, _, estimate in rows)
    ranks = dict(tables.rows("stored_ranks"))
    test_set = np.log(
        [
            (estimate, ranks[page])
            for page, held_out, estimate in rows
            if held_out and page in ranks
        ]
    )
    if len(test_set) >= 100:
        train_mean = np.log(
            [
                ranks[page]
                for page, held_out, _ in rows
                if not held_out and page in ranks
            ]
        ).mean()
        assert np.linalg.norm(test_set[:, 0] - test_set[:, 1]) <= 0.7 * np.linalg.norm(
            train_mean - test_set[:, 1]
        )


def link_suggestions(rows, tables):
    graph = tables.graph
    pages_by_in_degree = sorted(
        graph.ids, key=lambda page: (-len(graph.sources[page]), page)
    )
    baseline = {
        src: [
            dst
            for dst in pages_by_in_degree[: len(targets) + 11]
            if dst != src and dst not in targets
        ][:10]
        for src, targets in sorted(graph.targets.items())
        if targets
    }
    assert [row[:2] for row in rows] == [
        (src, index + 1) for src in baseline for index in range(len(baseline[src]))
    ]
    suggested = {(src, dst) for src, _, dst, _ in rows}
    assert len(suggested) == len(rows)
    assert all(
        dst != src and dst not in graph.targets[src] and dst in graph.neighbours
        for src, dst in suggested
    )
    assert all(
        prev[3] >= curr[3] for prev, curr in pairwise(rows) if prev[0] == curr[0]
    )
    if len(graph.ids) >= 500:
        added = {
            (src, dst)
            for _, src, dst, change_type, *_ in tables.rows("link_changes")
            if change_type == "add"
        }
        assert len(suggested & added) >= 1.5 * sum(
            (src, dst) in added for src in baseline for dst in baseline[src]
        )


def vertex_embeddings(rows, tables):
    assert [page for page, _ in rows] == tables.graph.ids
    assert all(
        len(vector) == 16 and math.hypot(*vector) == pytest.approx(1, abs=1e-5)
        for _, vector in rows
    )

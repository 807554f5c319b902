"""Tests for near-duplicate detection: shingling, tensored LSH keys, prefix filtering and connected components."""

import random
from collections import defaultdict
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ranktide.llm.dedup import prefix_filter
from ranktide.llm.dedup.components import find_component_roots
from ranktide.llm.dedup.near import find_near_duplicates
from ranktide.llm.dedup.prefix_filter import find_candidate_pairs
from ranktide.llm.dedup.shingles import Similarity, TensoredBanding
from ranktide.llm.queries import near_duplicate_groups
from ranktide.sources.tables import create_literal_df
from tests.brute_force import compute_distances
from tests.comparing import create_edges_df, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, ascii_lower, documents, prose, split_words

SHINGLE_SETS_SCHEMA = "node bigint, root bigint, shingles array<bigint>"


def shingles(text):
    tokens = split_words(ascii_lower(text))
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    }


def are_near_duplicates(left, right):
    return not left.isdisjoint(right) and 100 * len(left & right) >= 75 * len(
        left | right
    )


def brute_force_near_dedup(texts):
    sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    neighbours = defaultdict(set)
    for a, b in combinations(sets, 2):
        if 4 * min(len(sets[a]), len(sets[b])) >= 3 * max(
            len(sets[a]), len(sets[b])
        ) and are_near_duplicates(sets[a], sets[b]):
            neighbours[a].add(b)
            neighbours[b].add(a)
    roots = {
        doc_id: min(compute_distances(neighbours, doc_id)) for doc_id in sorted(sets)
    }
    return [
        (doc_id, len(sets[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    ]


def apply_random_edits(text, num_edits, rng):
    tokens = split_words(text)
    for position in rng.sample(range(len(tokens)), num_edits):
        tokens[position] = rng.choice(["", f"edit{rng.random()}"])
    return " ".join(tokens)


@settings(deadline=None)
@given(st.lists(st.text("aAbÉé \n\x0b\x1c ", max_size=40), min_size=1, max_size=6))
def test_shingle_counts_and_similarity_match_python_reference(texts):
    offsets, _ = Similarity().sets(pa.array(texts))
    assert np.diff(offsets).tolist() == [len(shingles(text)) for text in texts]
    variants = [text + " b" for text in texts]
    assert Similarity().linked(pa.array(texts), pa.array(variants)).to_pylist() == [
        are_near_duplicates(shingles(text), shingles(variant))
        for text, variant in zip(texts, variants, strict=True)
    ]


def test_similarity_threshold_is_inclusive():
    seven_words, eight_words, nine_words = (
        " ".join("abcdefghi"[:count]) for count in (7, 8, 9)
    )
    assert Similarity().linked(
        pa.array([seven_words, seven_words]), pa.array([eight_words, nine_words])
    ).to_pylist() == [True, False]


@pytest.mark.parametrize("banding", [TensoredBanding(), TensoredBanding(half_keys=3)])
def test_miss_rate_at_threshold_matches_predicted_probability(banding):
    texts = [
        " ".join(f"p{pair}w{word}" for word in range(count))
        for pair in range(3000)
        for count in (34, 44)
    ]
    keys = (
        banding.sketch(*Similarity().sets(pa.array(texts)))
        .field("half_keys")
        .flatten()
        .to_numpy()
    )
    left_keys, right_keys = keys.reshape(3000, 2, 2, banding.half_keys).swapaxes(0, 1)
    miss_rate = 1 - (left_keys == right_keys).any(axis=2).all(axis=1).mean()
    assert miss_rate == pytest.approx(banding.miss_probability(0.75), rel=0.1, abs=1e-4)


def test_prefix_filter_finds_all_similar_pairs_with_different_roots(skewed_spark):
    rng = random.Random(0)
    sets = [set(rng.sample(range(14), rng.randint(1, 12))) for _ in range(90)]
    for node in range(1, 90, 2):
        sets[node].add(100 + node)
    rows = [
        (node, node % 3 and node, sorted(shingle_set))
        for node, shingle_set in enumerate(sets)
    ]
    candidates_df = find_candidate_pairs(
        create_literal_df(skewed_spark, SHINGLE_SETS_SCHEMA, rows), 75
    )
    similar_pairs = {
        (b, a)
        for a, b in combinations(range(90), 2)
        if (a % 3 or b % 3) and are_near_duplicates(sets[a], sets[b])
    }
    assert similar_pairs and similar_pairs <= set(collect_sorted_rows(candidates_df))


def test_shared_boilerplate_produces_no_candidate_pairs(spark):
    rows = [
        (node, node, [*range(70), *range(1000 * node, 1000 * node + 30)])
        for node in range(1, 300)
    ]
    assert find_candidate_pairs(
        create_literal_df(spark, SHINGLE_SETS_SCHEMA, rows), 75
    ).isEmpty()


def test_borderline_sets_join_only_sets_small_enough_to_match(spark, monkeypatch):
    join_results = []
    blocked_join = prefix_filter.blocked_join
    monkeypatch.setattr(
        prefix_filter,
        "blocked_join",
        lambda *args: join_results.append(blocked_join(*args)) or join_results[0],
    )
    rows = [
        (node, node, [*range(75), *range(1000 * node, 1000 * node + 25 * (node > 0))])
        for node in range(300)
    ]
    candidates_df = find_candidate_pairs(
        create_literal_df(spark, SHINGLE_SETS_SCHEMA, rows), 75
    )
    assert (
        collect_sorted_rows(candidates_df) == [(node, 0) for node in range(1, 300)]
        and join_results[0].count() == 299
    )


def test_component_root_is_min_node_for_long_chains_and_stars(skewed_spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [*pairwise(chain), *((200, leaf) for leaf in range(100, 130)), (300, 300)]
    expected = [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in (*range(101, 130), 200)
    ]
    assert (
        collect_sorted_rows(find_component_roots(create_edges_df(skewed_spark, edges)))
        == expected
    )


def test_skewed_buckets_and_transitive_duplicates_match_brute_force(spark):
    rng = random.Random(1)
    boilerplate = prose("passage", 60)
    revisions = [prose("drift", 150)]
    for _ in range(15):
        revisions.append(apply_random_edits(revisions[-1], 3, rng))
    variants = [
        apply_random_edits(prose("family", 120), rng.randint(1, 5), rng)
        for _ in range(120)
    ]
    prefixed_texts = [
        f"{boilerplate} {prose(seed, rng.randint(4, 40))}" for seed in range(100)
    ]
    all_texts = (
        revisions
        + variants
        + prefixed_texts
        + [apply_random_edits(text, 1, rng) for text in prefixed_texts[:30]]
        + [variants[0]] * 120
    )
    texts = dict(zip(rng.sample(range(10_000), len(all_texts)), all_texts, strict=True))
    assert collect_sorted_rows(
        find_near_duplicates(documents(spark, texts.items())).drop("row_key")
    ) == brute_force_near_dedup(texts)


def test_returns_one_result_per_edge_case_row(skewed_spark):
    rows = [*EDGE_CASE_ROWS, (10, prose(6, 59_000)), (11, prose("null", 41))]
    actual = collect_sorted_rows(
        find_near_duplicates(documents(skewed_spark, rows)).drop("row_key")
    )
    duplicate_to_root = {2: 1, 10: 6, 11: None, 2**63 - 1: -(2**63)}
    expected = [
        (
            row[0],
            len(shingles(row[1])),
            duplicate_to_root.get(row[0], row[0]),
            row[0] not in duplicate_to_root,
        )
        for row in rows
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["no rows", "no words"]
)
def test_empty_input_has_no_near_duplicates(spark, rows):
    assert collect_sorted_rows(
        find_near_duplicates(documents(spark, rows)).drop("row_key")
    ) == brute_force_near_dedup(dict(rows))


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_texts):
    assert collect_sorted_rows(
        near_duplicate_groups(spark, sample_dir)
    ) == brute_force_near_dedup(sample_texts)

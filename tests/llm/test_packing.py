"""Tests for sequence packing: pattern planning, document splitting and piece placement."""

import math
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ranktide.llm.queries import packed_pieces
from ranktide.llm.tokens.packing import split_into_pieces, pack_documents, place_pieces
from ranktide.llm.tokens.packing_plan import SubsetSumIndex, plan_patterns
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents


def count_sequences(length_counts, capacity):
    return sum(pattern.sequences for pattern in plan_patterns(length_counts, capacity))


def assert_no_gaps(placements_df, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        placements_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return list(sequence_lengths.values())


def split_into_chunks(ids, capacity):
    ends = range(len(ids), 0, -capacity)[::-1]
    return [(max(end - capacity, 0), ids[max(end - capacity, 0) : end]) for end in ends]


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=9), st.integers(0, 20))
def test_complement_returns_smallest_matching_subset_or_none(lengths, gap):
    subset_sizes = [
        size
        for size in range(4)
        if any(sum(subset) == gap for subset in combinations(lengths, size))
    ]
    complement = SubsetSumIndex(Counter(lengths), 20).complement(gap)
    if subset_sizes:
        assert (len(complement), sum(complement)) == (subset_sizes[0], gap) and Counter(
            complement
        ) <= Counter(lengths)
    else:
        assert complement is None


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 5) | st.integers(1, 10**12)))
def test_plan_uses_every_piece_exactly_once(length_counts):
    used_counts = Counter()
    for lengths, num_sequences, gap in plan_patterns(length_counts, 30):
        assert num_sequences > 0 and 0 <= gap == 30 - sum(lengths.elements())
        used_counts.update(
            {length: count * num_sequences for length, count in lengths.items()}
        )
    assert used_counts == length_counts


def test_exact_complements_use_fewer_sequences_than_best_fit():
    # Best-fit decreasing would need 11 sequences for this input.
    assert count_sequences({51: 6, 27: 6, 26: 6, 23: 12}, 100) == 9


@pytest.mark.parametrize("pieces", [3000, 10**11])
def test_pattern_count_and_padding_stay_bounded_at_any_scale(pieces):
    weights = np.exp(-((np.log(np.arange(1, 2049)) - 6.3) ** 2)) / np.arange(1, 2049)
    sampled_counts = np.random.default_rng(0).multinomial(
        pieces, weights / weights.sum()
    )
    length_counts = {
        length: count
        for length, count in enumerate(sampled_counts.tolist(), 1)
        if count
    }
    patterns = plan_patterns(length_counts, 2048)
    total_tokens = sum(length * count for length, count in length_counts.items())
    assert (
        len(patterns) < 3 * 2048
        and sum(pattern.sequences for pattern in patterns)
        <= 1.002 * total_tokens / 2048 + 1
    )


def test_rejects_piece_longer_than_capacity():
    with pytest.raises(ValueError, match="between 1 and 8"):
        plan_patterns({9: 1}, 8)


def test_placement_handles_skew_from_duplicate_pieces(skewed_spark):
    pieces_df = skewed_spark.range(3000).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id",
        "0 AS piece",
        "if(id % 3 = 0, 7, id % 20 + 1) AS length",
        "'x' AS offset",
    )
    sequence_lengths = assert_no_gaps(place_pieces(pieces_df, 20), 20)
    assert sum(sequence_lengths) == sum(
        length for (length,) in collect_sorted_rows(pieces_df, "length")
    )


def test_sequences_contain_every_piece_of_edge_case_rows(spark, vocabulary, ids_of):
    piece_counts = Counter()
    for sequence in pack_documents(
        documents(spark, EDGE_CASE_ROWS), vocabulary, capacity=300
    ).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) == sequence.n_tokens <= 300
        piece_counts.update(
            (p.doc_id, p.piece, *ids[p.offset : p.offset + p.length])
            for p in sequence.pieces
        )
    assert piece_counts == Counter(
        (row[0], piece_index, *ids)
        for row in EDGE_CASE_ROWS
        for piece_index, (_, ids) in enumerate(split_into_chunks(ids_of(row[1]), 300))
    )


def test_splits_only_documents_longer_than_capacity(spark, vocabulary):
    docs_df = documents(
        spark, [(num_tokens, " a" * (num_tokens - 1)) for num_tokens in (4, 5, 8)]
    )
    assert collect_sorted_rows(
        split_into_pieces(docs_df, vocabulary, 4).drop("ids")
    ) == [
        (4, 0, 0, 4),
        (5, 0, 0, 1),
        (5, 1, 1, 4),
        (8, 0, 0, 4),
        (8, 1, 4, 4),
    ]


def test_empty_input_produces_no_sequences(spark, vocabulary):
    assert pack_documents(documents(spark), vocabulary).collect() == []


def test_sample_corpus_packs_into_minimum_number_of_sequences(
    spark, sample_dir, sample_texts, ids_of
):
    placements_df = packed_pieces(spark, sample_dir)
    assert collect_sorted_rows(
        placements_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == [
        (doc_id, piece_index, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, text in sorted(sample_texts.items())
        for piece_index, (start, ids) in enumerate(
            split_into_chunks(ids_of(text), 2048)
        )
    ]
    sequence_lengths = assert_no_gaps(placements_df, 2048)
    assert len(sequence_lengths) == math.ceil(sum(sequence_lengths) / 2048)

"""Tests for content-defined chunking and exact deduplication."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ranktide.llm.common.documents import select_documents
from ranktide.llm.dedup.exact import Chunking, find_exact_duplicates
from ranktide.llm.queries import EXACT_DUPLICATE_GROUPS_SQL, exact_duplicate_groups
from tests.comparing import assert_tables_equal, collect_sorted_rows, run_sql
from tests.llm.corpus import EDGE_CASE_ROWS, ascii_lower, documents, prose


def brute_force_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[ascii_lower(text)].append(doc_id)
    for text, ids in groups.items():
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield from (
            (doc_id, keep_id, len(ids), doc_id == keep_id, digest) for doc_id in ids
        )


def collect_chunks(spark, texts, chunking=Chunking()):
    chunked_df = documents(spark, enumerate(texts)).select(
        "doc_id", chunking.chunks(F.col("text"))
    )
    return [chunks for _, chunks in collect_sorted_rows(chunked_df)]


def test_chunking_is_lossless_and_bounds_chunk_length(spark):
    texts = [row[1] or "" for row in EDGE_CASE_ROWS] + ["same. " * 5000]
    for text, chunks in zip(
        texts, collect_chunks(spark, texts, Chunking(max_segments=8)), strict=True
    ):
        assert "".join(chunks) == text and all(
            0 < len(chunk) <= 8 * 256 for chunk in chunks
        )


def test_insertion_changes_only_nearby_chunks(spark):
    before, after = collect_chunks(
        spark, [prose(0, 20_000), "A new opening " + prose(0, 20_000)]
    )
    assert len(before) > 50 and len(set(after) - set(before)) <= 2


@pytest.mark.parametrize(
    "chunking",
    [Chunking(), Chunking(mean_segments=1, hash_bits=1)],
    ids=["plain", "colliding"],
)
def test_edge_case_rows_are_grouped_correctly_despite_hash_collisions(
    skewed_spark, chunking
):
    similar_rows = [
        (20, "a.b.c."),
        (21, "b.a.c."),
        (22, "a.b.c.c."),
        (23, "A.b.C."),
        (24, "a.b.d."),
        (25, "a.b.e."),
    ]
    rows = (
        EDGE_CASE_ROWS
        + similar_rows
        + [(100 + i, "A third of all rows. İ") for i in range(12)]
    )
    actual_df = find_exact_duplicates(documents(skewed_spark, rows), chunking).drop(
        "row_key"
    )
    assert sorted(collect_sorted_rows(actual_df), key=str) == sorted(
        brute_force_exact_dedup(rows), key=str
    )


def test_deduplication_keeps_one_row_per_text_and_preserves_columns(spark):
    docs = documents(
        spark, [*EDGE_CASE_ROWS, (30, "twice"), (30, "twice", "de", "b"), (30, "TWICE")]
    )
    deduped_docs = select_documents(docs, find_exact_duplicates(docs).filter("kept"))
    assert deduped_docs.dtypes == docs.dtypes and set(
        collect_sorted_rows(deduped_docs)
    ) <= set(collect_sorted_rows(docs))
    all_texts, deduped_texts = (
        [ascii_lower(row.text) for row in df.collect()] for df in (docs, deduped_docs)
    )
    assert sorted(deduped_texts) == sorted(set(all_texts))


def test_empty_input_returns_no_groups(spark):
    assert find_exact_duplicates(documents(spark)).collect() == []


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    expected = run_sql(EXACT_DUPLICATE_GROUPS_SQL, sample_dir)
    assert_tables_equal(exact_duplicate_groups(spark, sample_dir).toArrow(), expected)

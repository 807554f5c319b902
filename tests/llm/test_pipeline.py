"""Tests for the corpus pipeline, running each stage on the previous stage's output."""

from itertools import pairwise

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ranktide.plans.scratch import keep
from ranktide.sources.tables import read_table
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, ascii_lower, documents, split_words
from tests.llm.test_near_duplicates import brute_force_near_dedup


def stage_results(spark, docs_df, data_dir):
    results = {"input": docs_df}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = results[name] = keep(stage(spark, docs_df, data_dir)).frame
    for input_df, output_df in pairwise(list(results.values())[:-1]):
        assert output_df.dtypes == input_df.dtypes and set(
            collect_sorted_rows(output_df)
        ) <= set(collect_sorted_rows(input_df))
    return results


def test_every_stage_produces_expected_output_on_sample_corpus(
    spark, sample_dir, ids_of
):
    *stage_dfs, packed_df = stage_results(
        spark, read_table(spark, sample_dir, "documents"), sample_dir
    ).values()
    _, non_toxic, exact_deduped, near_deduped, mixed = (
        dict(collect_sorted_rows(df, "doc_id", "text")) for df in stage_dfs
    )

    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    clean_retained, toxic_retained = (
        [row["doc_id"] in non_toxic for row in labels if row["toxic"] == label]
        for label in (0, 1)
    )
    assert sum(clean_retained) >= 0.99 * len(clean_retained) and sum(
        toxic_retained
    ) <= 0.2 * len(toxic_retained)
    assert exact_deduped.keys() == set(
        {ascii_lower(text): doc_id for doc_id, text in non_toxic.items()}.values()
    )
    assert near_deduped.keys() == {
        doc_id
        for doc_id, *_, is_kept in brute_force_near_dedup(exact_deduped)
        if is_kept
    }
    words_before, words_after = (
        sum(len(split_words(text)) for text in texts.values())
        for texts in (near_deduped, mixed)
    )
    assert corpus_pipeline.MIXED_SHARE <= words_after / words_before < 0.9
    assert dict(collect_sorted_rows(packed_df.groupBy("doc_id").sum("length"))) == {
        doc_id: len(ids_of(text)) for doc_id, text in mixed.items()
    }
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, sample_dir)
    ) == collect_sorted_rows(packed_df)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_every_stage_handles_edge_case_and_empty_input(spark, sample_dir, rows):
    results = stage_results(spark, documents(spark, rows), sample_dir)
    assert set(collect_sorted_rows(results["packing"], "doc_id")) == set(
        collect_sorted_rows(results["mixing"], "doc_id")
    )
    assert results["mixing"].isEmpty() == (not rows)

"""Tests for token rollup totals under inserts, deletes, updates, batch replays and version expiry."""

from collections import defaultdict
from dataclasses import replace

import numpy as np

from ranktide.llm.tokens.rollup import TokenRollup, count_tokens
from ranktide.sources.tables import create_literal_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents


def counts(spark, *rows):
    schema = "source string, n_tokens bigint, n_bytes bigint"
    return create_literal_df(spark, schema, rows).selectExpr(
        "*", "'en' AS lang", "'v1' AS tokenizer_version"
    )


def collect_totals_by_source(rollup):
    return collect_sorted_rows(
        rollup.totals(), "source", "n_docs", "n_tokens", "n_bytes"
    )


def test_incremental_totals_match_full_recount_of_edge_case_rows(
    spark, vocabulary, ids_of, tmp_path
):
    def create_counts_df(rows, tokenizer=vocabulary):
        return count_tokens(documents(spark, rows), tokenizer)

    rollup = TokenRollup(spark, str(tmp_path))
    old_vocabulary = replace(vocabulary, name="older")
    draft_rows = [(row[0], "a draft", "xx", "a") for row in EDGE_CASE_ROWS[:4]]
    deleted_rows = [(50, "gone", "en", "z")]
    rollup.commit(
        "first",
        inserted=create_counts_df(EDGE_CASE_ROWS[8:] + deleted_rows).union(
            create_counts_df(draft_rows, old_vocabulary)
        ),
    )
    rollup.commit(
        "second",
        inserted=create_counts_df(EDGE_CASE_ROWS[4:8]),
        deleted=create_counts_df(deleted_rows),
        revised=(
            create_counts_df(draft_rows, old_vocabulary),
            create_counts_df(EDGE_CASE_ROWS[:4]),
        ),
    )
    expected = defaultdict(lambda: np.zeros(3, int))
    for _, text, lang, source in EDGE_CASE_ROWS:
        expected[source, lang, vocabulary.version] += (
            1,
            len(ids_of(text)) - 1,
            len((text or "").encode()),
        )
    assert set(collect_sorted_rows(rollup.totals())) == {
        (*group_key, *totals) for group_key, totals in expected.items()
    }


def test_commit_is_idempotent_after_old_versions_expire(spark, tmp_path):
    rollup = TokenRollup(spark, str(tmp_path), compact_every=2)
    batch_ids = ["a/b", "compacted", "*", ""]
    assert all(
        rollup.commit(batch_id, inserted=counts(spark, ("s", 10, 40)))
        for batch_id in batch_ids
    )
    for marker in sorted(tmp_path.glob("*/_SUCCESS"))[:3]:
        marker.unlink()
    restarted = TokenRollup(spark, str(tmp_path), compact_every=2)
    assert not any(
        restarted.commit(batch_id, inserted=counts(spark, ("s", 10, 40)))
        for batch_id in batch_ids
    )
    assert collect_totals_by_source(restarted) == [("s", 4, 40, 160)]


def test_incomplete_commit_is_ignored_and_can_be_retried(spark, tmp_path):
    rollup = TokenRollup(spark, str(tmp_path))
    rollup.commit("only", inserted=counts(spark, ("s", 10, 40)))
    next(tmp_path.glob("*/_SUCCESS")).unlink()
    assert collect_totals_by_source(rollup) == []
    assert rollup.commit(
        "only", inserted=counts(spark, ("s", 10, 40), ("s", None, None))
    )
    assert collect_totals_by_source(rollup) == [("s", 2, 10, 40)]


def test_handles_out_of_order_deletes_and_empty_batches(spark, vocabulary, tmp_path):
    rollup = TokenRollup(spark, str(tmp_path))
    assert rollup.commit("nothing") and rollup.commit(
        "empty", inserted=count_tokens(documents(spark), vocabulary)
    )
    rollup.commit("delete", deleted=counts(spark, ("s", 10, 40)))
    assert collect_totals_by_source(rollup) == [("s", -1, -10, -40)]
    rollup.commit("insert", inserted=counts(spark, ("s", 10, 40)))
    assert collect_totals_by_source(rollup) == []

"""Data skew tests where one duplicated row makes up a third of the table. No task should have to read all its copies."""

import pytest
from pyspark.sql import functions as F

from ranktide.llm.common.documents import with_row_key, row_key, select_documents
from ranktide.llm.dedup.near import find_near_duplicates
from ranktide.llm.tokens.store import read_token_index, write_token_store
from ranktide.plans.scratch import keep
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import documents, prose

# All texts are synthetic test data.
REPEATED = prose("repeated", 60)
COPIES = 40
OTHER_ROWS = [
    (0, f"{REPEATED} more"),
    (None, "no id"),
    *((doc_id, prose(doc_id, 20)) for doc_id in range(1, 79)),
]


def crowded_documents(spark):
    duplicate_rows = [(None, REPEATED, "en", f"source {i:02d}") for i in range(COPIES)]
    return keep(documents(spark, duplicate_rows + OTHER_ROWS).repartition(8)).frame


def test_rows_are_deduplicated_deterministically_before_join(spark, skewed_spark):
    assert with_row_key(crowded_documents(skewed_spark)).count() == 1 + len(OTHER_ROWS)
    for docs_df in map(crowded_documents, (spark, skewed_spark)):
        selected_df = select_documents(
            docs_df, docs_df.filter("doc_id IS NULL OR doc_id = 1").select(row_key())
        )
        assert selected_df.dtypes == docs_df.dtypes
        assert collect_sorted_rows(selected_df, "source", "text") == [
            ("a", "no id"),
            ("a", prose(1, 20)),
            ("source 00", REPEATED),
        ]


def test_duplicate_rows_share_one_near_duplicate_group(skewed_spark):
    groups_df = find_near_duplicates(crowded_documents(skewed_spark))
    assert groups_df.count() == COPIES + len(OTHER_ROWS)
    assert collect_sorted_rows(
        groups_df.filter("NOT kept"), "doc_id", "component_id"
    ) == [(0, None)]


def test_token_store_distributes_duplicate_rows_across_shards(
    spark, tmp_path, vocabulary, ids_of
):
    write_token_store(crowded_documents(spark), str(tmp_path), vocabulary)
    index_df = read_token_index(spark, str(tmp_path))
    length = len(ids_of(REPEATED))
    starts, shards = zip(
        *collect_sorted_rows(
            index_df.filter(F.col("n_tokens") == length), "start", "shard"
        ),
        strict=True,
    )
    assert (
        starts == tuple(range(starts[0], starts[0] + COPIES * length, length))
        and len(set(shards)) > 1
    )

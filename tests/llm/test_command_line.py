"""Tests for the training-data operators' CLI."""

import pyarrow as pa
import pyarrow.parquet as pq

from ranktide.llm.__main__ import main
from ranktide.llm.tokens.rollup import TokenRollup
from ranktide.llm.tokens.store import read_token_index
from ranktide.sources.versions import VersionedFolder
from tests.comparing import collect_sorted_rows


def test_jobs_publish_their_results(spark, tmp_path, capsys):
    docs = pa.table(
        {
            "doc_id": [1, 2],
            "text": ["a b", "A b"],
            "lang": ["en"] * 2,
            "source": ["s"] * 2,
        }
    )
    pq.write_table(docs, tmp_path / "documents.parquet")
    for job in (
        "exact-duplicates",
        "pack",
        "store-tokens",
        "count-tokens",
        "count-tokens",
    ):
        main([job, str(tmp_path), f"{tmp_path}/{job}"])
    assert collect_sorted_rows(
        VersionedFolder(spark, f"{tmp_path}/exact-duplicates").read(), "keep_id"
    ) == [(2,), (2,)]
    assert collect_sorted_rows(
        VersionedFolder(spark, f"{tmp_path}/pack").read(), "n_tokens"
    ) == [(6,)]
    assert collect_sorted_rows(
        read_token_index(spark, f"{tmp_path}/store-tokens"), "start"
    ) == [(0,), (3,)]
    assert collect_sorted_rows(
        TokenRollup(spark, f"{tmp_path}/count-tokens").totals(), "n_tokens"
    ) == [(4,)]
    assert "'new_batch': False" in capsys.readouterr().out

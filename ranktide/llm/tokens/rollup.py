"""Incrementally maintained token totals by source, language and tokenizer version."""

import hashlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranktide.llm.common.batches import apply_to_texts
from ranktide.llm.common.documents import text_or_empty
from ranktide.llm.tokens.encoding import Vocabulary
from ranktide.sources.tables import create_literal_df
from ranktide.sources.versions import IncrementalTable

GROUP_COLUMNS = ("source", "lang", "tokenizer_version")
MEASURES = ("n_docs", "n_tokens", "n_bytes")

_SCHEMA = ", ".join(
    [
        *(f"{name} string" for name in GROUP_COLUMNS),
        *(f"{name} bigint" for name in MEASURES),
    ]
)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``(doc_id, source, lang, tokenizer_version, n_tokens, n_bytes)`` per row, including duplicates.

    Texts are never truncated. The end-of-document token is not counted, so a null or empty text has 0 tokens.
    Other nulls pass through, extra columns are ignored, and empty input produces empty output.
    """

    def get_token_counts(texts: pa.Array) -> pa.Array:
        offsets, _ = vocabulary.encode(texts)
        return pa.array(np.diff(offsets))

    return docs.select(
        "doc_id",
        "source",
        "lang",
        F.lit(vocabulary.version).alias("tokenizer_version"),
        apply_to_texts(
            docs.sparkSession, get_token_counts, "bigint", text_or_empty()
        ).alias("n_tokens"),
        F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
    )


def _signed_counts(counts: DataFrame, sign: int) -> DataFrame:
    measures = counts.withColumn("n_docs", F.lit(1))
    return measures.select(
        *GROUP_COLUMNS,
        *((sign * F.zeroifnull(name)).cast("bigint").alias(name) for name in MEASURES),
    )


def _summed(deltas: DataFrame) -> DataFrame:
    """Sum the deltas per group, dropping groups whose measures all net to zero."""
    sums = deltas.groupBy(*GROUP_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in MEASURES)
    )
    return sums.filter(" OR ".join(f"{name} <> 0" for name in MEASURES))


class TokenRollup:
    """Additive totals, stored in ``folder`` as one pre-aggregated signed delta per batch.

    Commits are atomic and idempotent (batch ids are retained permanently), and their cost scales with batch size.
    A null source or language forms its own group. Concurrent writers to the same folder are not supported.
    """

    def __init__(
        self, spark: SparkSession, folder: str, compact_every: int = 32
    ) -> None:
        self._spark = spark
        self._table = IncrementalTable(spark, folder, _SCHEMA, _summed, compact_every)

    def commit(
        self,
        batch_id: str,
        *,
        inserted: DataFrame | None = None,
        deleted: DataFrame | None = None,
        revised: tuple[DataFrame, DataFrame] | None = None,
    ) -> bool:
        """Apply a batch and return whether it was new. Replaying a committed batch id is a no-op.

        All inputs use the ``count_tokens`` output schema; null counts are treated as 0. ``deleted`` holds the
        counts as originally inserted. ``revised`` holds the counts before and after an update to the documents'
        text, source, language or tokenizer. Batches are commutative, so they may arrive in any order.
        """
        before, after = revised or (None, None)
        changes = [(inserted, 1), (deleted, -1), (before, -1), (after, 1)]
        signed_dfs = [
            _signed_counts(counts, sign)
            for counts, sign in changes
            if counts is not None
        ]
        deltas = reduce(
            DataFrame.unionByName, signed_dfs, create_literal_df(self._spark, _SCHEMA)
        )
        return self._table.add(
            deltas, f"batch-{hashlib.sha256(batch_id.encode()).hexdigest()[:32]}"
        )

    def totals(self) -> DataFrame:
        """Return ``(source, lang, tokenizer_version, n_docs, n_tokens, n_bytes)`` for each non-empty group.

        A total can be temporarily negative if a delete arrives before the matching insert.
        """
        return self._table.read()

"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents`` and
``labels`` tables. Every stage except the last only filters rows, preserving their values and all input columns.
All stages treat null text as empty, never truncate text, sort null ids first, and return an empty result for
empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ranktide.llm.common.documents import select_documents
from ranktide.llm.dedup.exact import find_exact_duplicates
from ranktide.llm.dedup.near import find_near_duplicates
from ranktide.llm.filters.toxicity import drop_toxic
from ranktide.llm.queries import (
    piece_placements,
    production_mixture,
    fit_toxicity_model,
)
from ranktide.plans.scratch import materialize_with_scratch_cleanup
from ranktide.sources.tables import read_table

# Fraction of input tokens retained by the mixing stage. It never upsamples, which would undo the deduplication.
MIXED_SHARE = 0.8


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop the documents it predicts to be toxic.

    Duplicate rows get the same prediction. If no document is labelled, nothing is dropped.
    """
    return drop_toxic(docs, fit_toxicity_model(docs, sf_dir))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by exact text, keeping the largest id. Identical rows and empty texts also count as duplicates."""
    return select_documents(docs, find_exact_duplicates(docs).filter("kept"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Identical rows are deduplicated. All documents without words are retained.
    """
    return select_documents(docs, find_near_duplicates(docs).filter("kept"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents to match the target domain, language and source weights.

    A null language or source forms its own group. Identical rows are deduplicated, and documents without words
    are dropped.
    """
    return select_documents(
        docs, production_mixture(docs, MIXED_SHARE, max_epochs=1).selection
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2,048-token sequence.

    An empty text yields only the end-of-sequence token, and duplicate rows are packed separately.
    ``pack_documents`` returns the same sequences with their token ids.
    """
    return piece_placements(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    materialized = None
    for _, stage in STAGES:
        previous = materialized
        materialized = materialize_with_scratch_cleanup(
            spark, partial(stage, spark, docs, sf_dir)
        )
        if previous is not None:
            previous.release()
        docs = materialized.frame
    return docs

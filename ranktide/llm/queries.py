"""Queries that run the operators with production settings on the tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic) and
``pages`` (page_id, url, html). The ``*_SQL`` constants are DuckDB reference queries used by the tests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ranktide.llm.dedup.exact import find_exact_duplicates
from ranktide.llm.dedup.near import find_near_duplicates
from ranktide.llm.extraction.main_text import extract_main_text, train_extractor
from ranktide.llm.filters.host_rules import evaluate_host_rules
from ranktide.llm.filters.quality import score_quality, train_quality_model
from ranktide.llm.filters.toxicity import (
    TOXIC_SCORE,
    ToxicityModel,
    score_toxicity,
    train_toxicity_model,
)
from ranktide.llm.mixing import Level, Mixture, mix
from ranktide.llm.tokens.encoding import Vocabulary
from ranktide.llm.tokens.packing import split_into_pieces, place_pieces
from ranktide.llm.tokens.store import read_token_store, write_token_store
from ranktide.plans.scratch import new_scratch_path
from ranktide.sources.tables import read_table

GOOD_QUALITY_SCORE = 0.3

# Mixture config: the sources in each domain (unlisted sources default to "web"), and the domain and language weights.
DOMAIN_SOURCES = {
    "curated": ("src1", "src2", "src3", "src4"),
    "community": ("src5", "src6", "src7", "src8", "src9"),
}
MIXTURE_LEVELS = (
    Level("domain", {"web": 0.5, "curated": 0.3, "community": 0.2}),
    Level("lang", {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}, default=0.02),
    Level("source"),
)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _in_fold(fold: int, n_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", F.col(label_col).alias("label"))
    )


def _predictions(scored: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    other_cols = scored.drop("doc_id", "score").columns
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, *other_cols
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to a compressed token store, then read back each document's start, token count and checksum."""
    store_path = new_scratch_path(spark)
    write_token_store(_read_documents(spark, data_dir), store_path, Vocabulary.load())
    return read_token_store(spark, store_path).selectExpr(
        "doc_id",
        "start",
        "octet_length(ids) DIV 4 AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out a fifth of the labels for evaluation."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(0, 5)
    model = train_quality_model(
        docs, _training_labels(spark, data_dir, "quality", held_out)
    )
    return _predictions(score_quality(docs, model), held_out, GOOD_QUALITY_SCORE)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication retains the document."""
    return find_near_duplicates(_read_documents(spark, data_dir)).drop("row_key")


def host_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule metrics and host filter result. Documents have no URL, so ``source`` is the host."""
    evaluated = evaluate_host_rules(_read_documents(spark, data_dir), F.col("source"))
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated.select(
        "doc_id",
        *metrics,
        "base_failed",
        "kept",
        "host",
        "host_docs",
        "host_rate",
        "host_kept"
    )


def piece_placements(docs: DataFrame) -> DataFrame:
    """Return the sequence and offset of each document piece, with its token ids replaced by a checksum."""
    pieces = split_into_pieces(docs, Vocabulary.load())
    return place_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the whole corpus into sequences of 2,048 tokens."""
    return piece_placements(_read_documents(spark, data_dir))


EXACT_DUPLICATE_GROUPS_SQL = """
WITH normalised AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM normalised
WINDOW same AS (PARTITION BY text)
"""


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication retains the document."""
    return find_exact_duplicates(_read_documents(spark, data_dir)).drop("row_key")


def production_mixture(
    docs: DataFrame, corpus_share: float, max_epochs: int
) -> Mixture:
    """Mix documents by ``MIXTURE_LEVELS``, counting words as tokens."""
    cases = (
        F.when(F.col("source").isin(*sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    )
    docs_with_domain = docs.select(
        "doc_id",
        "text",
        "lang",
        "source",
        F.coalesce(*cases, F.lit("web")).alias("domain"),
    )
    return mix(
        docs_with_domain,
        MIXTURE_LEVELS,
        corpus_share=corpus_share,
        max_epochs=max_epochs,
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mixture over at most three epochs, returning one row per selected document and epoch."""
    selection = production_mixture(
        _read_documents(spark, data_dir), corpus_share=1.0, max_epochs=3
    ).selection
    level_cols = (
        F.col("leaf")[depth].alias(level.column)
        for depth, level in enumerate(MIXTURE_LEVELS)
    )
    return selection.select("doc_id", *level_cols, "epoch", "n_tokens", "tokens_taken")


def fit_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on ``docs`` and the labels in ``data_dir``, holding out a third for evaluation."""
    return train_toxicity_model(
        docs, _training_labels(docs.sparkSession, data_dir, "toxic", _in_fold(1, 3))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and locate its toxic sentences."""
    docs = _read_documents(spark, data_dir)
    return _predictions(
        score_toxicity(docs, fit_toxicity_model(docs, data_dir)),
        _in_fold(1, 3),
        TOXIC_SCORE,
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using a model trained on the pages whose markup identifies the main content."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, train_extractor(pages)).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )

"""Approximate and model-based queries. Tests check them against error bounds instead of reference SQL."""

from pyspark.sql import DataFrame, SparkSession

from ranktide.models.embeddings import embed_vertices
from ranktide.models.provisional_ranks import estimate_ranks
from ranktide.models.spam import score_spam
from ranktide.models.suggestions import suggest_links
from ranktide.operators.estimates import (
    estimate_supporters,
    personalized_ranks,
    rank_by_walks,
)
from ranktide.operators.graph import Graph
from ranktide.operators.sites import estimate_linking_sites
from ranktide.queries.inputs import load_link_graph, load_simple_graph, sites
from ranktide.sources.tables import read_stored_ranks, read_table


def walk_rank_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each page's converged PageRank from random walks."""
    return rank_by_walks(load_link_graph(spark, data_dir))


def approx_personal_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top pages by approximate personalized PageRank for each curated seed page in ``topic_pages``."""
    return personalized_ranks(
        load_link_graph(spark, data_dir), read_table(spark, data_dir, "topic_pages")
    )


def approx_linking_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct external sites linking to each page, a metric no single site can inflate."""
    return estimate_linking_sites(
        load_link_graph(spark, data_dir), sites(spark, data_dir)
    )


def approx_supporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many pages reach each page within 1, 2 and 3 hops, to distinguish broad support from link farms."""
    return estimate_supporters(load_simple_graph(spark, data_dir), max_hops=3)


def spam_page_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a spam classifier on the labeled pages and score every page."""
    labels = read_table(spark, data_dir, "spam_labels")
    return score_spam(
        load_link_graph(spark, data_dir), sites(spark, data_dir), labels
    ).scores


def rank_estimator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a provisional rank for each page from local link features, using a model trained on the stored ranks."""
    return estimate_ranks(
        load_link_graph(spark, data_dir), read_stored_ranks(spark, data_dir)
    ).estimates


def link_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ten new links for each page with out-links. The change feed is used only to count correct predictions."""
    suggestions = suggest_links(load_simple_graph(spark, data_dir), count=10)
    suggestions.count_hits(read_table(spark, data_dir, "link_changes"))
    return suggestions.model


def vertex_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a low-dimensional graph embedding for each page, for similarity search and downstream models."""
    return embed_vertices(Graph.undirected(read_table(spark, data_dir, "link_edges")))

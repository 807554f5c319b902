"""Shared helpers for loading query inputs from a data directory."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranktide.functions.lines import format_links
from ranktide.operators.graph import Graph
from ranktide.operators.sites import get_page_sites
from ranktide.plans.scratch import keep
from ranktide.sources.adjacency import validate_adjacency
from ranktide.sources.tables import read_table
from ranktide.sources.text import unpack_lines

# A full run is enough to publish ranks; a short run is enough to refresh them or inspect the first iterations.
FULL_RUN_ITERATIONS = 10
SHORT_RUN_ITERATIONS = 3


def load_link_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Load ``link_edges`` as a multigraph."""
    return Graph.from_edges(read_table(spark, data_dir, "link_edges"))


def load_simple_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Load ``link_edges`` as a simple graph, dropping duplicate links and self-links."""
    return Graph.simple(read_table(spark, data_dir, "link_edges"))


def sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``(id, site)`` mapping from ``page_catalog``."""
    return get_page_sites(read_table(spark, data_dir, "page_catalog"))


def get_chain_count(spark: SparkSession, data_dir: str) -> int:
    """Return the largest ``k`` whose chain graph has no more vertices than ``page_catalog`` has rows."""
    return math.isqrt(read_table(spark, data_dir, "page_catalog").count())


def load_crawl_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ``adjacency_lines`` once and return the valid records, materialized in a scratch table."""
    return keep(
        validate_adjacency(read_table(spark, data_dir, "adjacency_lines")).records
    ).frame


def unpack_crawl_files(spark: SparkSession, data_dir: str) -> str:
    """Write ``adjacency_lines`` as text files and return the directory path."""
    return unpack_lines(read_table(spark, data_dir, "adjacency_lines"))


def with_links_as_text(records: DataFrame) -> DataFrame:
    """Serialize the ``links`` column to the adjacency text format."""
    return records.withColumn("links", format_links(F.col("links")))

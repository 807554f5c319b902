"""Queries that generate, validate, load and convert the text formats."""

from pyspark.sql import DataFrame, SparkSession

from ranktide.jobs import conversions
from ranktide.jobs.published_ranks import RankHistory, ServingTable, list_run_folders
from ranktide.operators import link_lists
from ranktide.plans.scratch import new_scratch_path
from ranktide.queries.inputs import (
    get_chain_count,
    unpack_crawl_files,
    load_crawl_records,
    with_links_as_text,
)
from ranktide.queries.sql_parts import (
    ADJACENCY_LINES,
    CHAINS,
    GRAPH,
    RECORD_GRAPH,
    RUNS,
    build_statement,
)
from ranktide.sources import adjacency, chains, rank_tuples
from ranktide.sources.tables import read_stored_ranks, read_table
from ranktide.sources.text import unpack_lines
from ranktide.sources.versions import VersionedFolder


def chain_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the edge table of a chain graph sized to the page catalog."""
    return chains.chain_edges(spark, get_chain_count(spark, data_dir))


CHAIN_EDGES_SQL = build_statement(
    CHAINS, "SELECT id AS src, if(id % k = 0, 0, id + 1) AS dst FROM vertices"
)


def chain_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the adjacency records of a chain graph sized to the page catalog, each with an unscaled rank of 1."""
    return with_links_as_text(
        chains.chain_records(spark, get_chain_count(spark, data_dir), 1.0)
    )


CHAIN_RECORDS_SQL = build_statement(
    CHAINS,
    "SELECT id, 1e0 AS rank, if(id % k = 0, 0, id + 1)::VARCHAR AS links FROM vertices",
)


def validate_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each crawl line and return its rejection reason, or null if it is valid."""
    validation = adjacency.validate_adjacency(
        read_table(spark, data_dir, "adjacency_lines")
    )
    return validation.lines.select("line_id", "file_name", "reason")


VALIDATE_ADJACENCY_SQL = build_statement(
    ADJACENCY_LINES, "SELECT line_id, file_name, reason FROM judged"
)


def adjacency_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid crawl lines and return them with their rejection reasons."""
    quarantine_path = new_scratch_path(spark)
    rejects = adjacency.validate_adjacency(
        read_table(spark, data_dir, "adjacency_lines")
    ).rejects
    adjacency.quarantine_lines(rejects, quarantine_path)
    return VersionedFolder(spark, quarantine_path).read(rejects.schema)


ADJACENCY_REJECTS_SQL = build_statement(
    ADJACENCY_LINES,
    "SELECT line_id, file_name, line_text, reason FROM judged WHERE reason IS NOT NULL",
)


def adjacency_file_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept the crawl files that pass strict validation, quarantine the rest, and return per-file statistics."""
    lines = read_table(spark, data_dir, "adjacency_lines")
    return conversions.validate_adjacency_files(
        lines, passed=new_scratch_path(spark), held=new_scratch_path(spark)
    )


ADJACENCY_FILE_GATE_SQL = build_statement(
    ADJACENCY_LINES,
    """SELECT file_name, count(*) AS line_count, count(fault) AS malformed, count(reason) - count(fault) AS conflicting,
              count(*) FILTER (fault IS NULL AND targets = [0]) AS dangling,
              coalesce(sum(len(targets)) FILTER (fault IS NULL AND targets <> [0]), 0)::BIGINT AS link_count,
              coalesce(sum(rank) FILTER (fault IS NULL), 0) AS rank_sum, count(reason) = 0 AS passed
       FROM judged GROUP BY file_name""",
)


def read_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the crawl's text files into typed records."""
    return with_links_as_text(
        adjacency.read_adjacency(
            spark, unpack_crawl_files(spark, data_dir), new_scratch_path(spark)
        )
    )


READ_ADJACENCY_SQL = build_statement(
    ADJACENCY_LINES,
    "SELECT id, rank, array_to_string(targets, ',') AS links FROM records",
)


def write_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a cleaned copy of the crawl, with a line for every link target, and read it back in strict mode."""
    output_path = new_scratch_path(spark)
    adjacency.write_adjacency(
        link_lists.add_missing_targets(load_crawl_records(spark, data_dir)), output_path
    )
    return with_links_as_text(adjacency.read_adjacency(spark, output_path, strict=True))


WRITE_ADJACENCY_SQL = build_statement(
    RECORD_GRAPH,
    "SELECT id, rank, array_to_string(targets, ',') AS links FROM vertices",
)


def adjacency_to_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the crawl's text files into typed tables, and return the edges in link order."""
    return conversions.import_adjacency(
        spark, unpack_crawl_files(spark, data_dir), new_scratch_path(spark)
    )


ADJACENCY_TO_EDGES_SQL = build_statement(
    ADJACENCY_LINES,
    """SELECT id AS src, generate_subscripts(targets, 1)::INT AS link_no, unnest(targets) AS dst, rank AS src_rank
       FROM records""",
)


def edges_to_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the edge table as adjacency text with uniform ranks, ready for a file-to-file run."""
    output_path = new_scratch_path(spark)
    conversions.export_adjacency(read_table(spark, data_dir, "link_edges"), output_path)
    return with_links_as_text(adjacency.read_written_adjacency(spark, output_path))


EDGES_TO_ADJACENCY_SQL = build_statement(
    GRAPH,
    """SELECT id, 1 / count(*) OVER () AS rank, coalesce(string_agg(dst::VARCHAR, ',' ORDER BY dst), '0') AS links
       FROM vertices LEFT JOIN links ON src = id GROUP BY id""",
)


def dangling_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages marked as dangling in the crawl, each with its share of the rank mass to redistribute."""
    return link_lists.dangling_records(load_crawl_records(spark, data_dir))


DANGLING_VERTICES_SQL = build_statement(
    RECORD_GRAPH,
    """SELECT id, rank, (SELECT count(*) FROM links WHERE dst = id) AS in_links,
              rank / nullif(sum(rank) OVER (), 0) AS mass_share
       FROM records WHERE targets = [0]""",
)


def undeclared_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the link targets that have no crawl record, with their total incoming rank."""
    return link_lists.undeclared_targets(load_crawl_records(spark, data_dir))


UNDECLARED_TARGETS_SQL = build_statement(
    RECORD_GRAPH,
    """SELECT dst AS id, count(*) AS in_links, count(DISTINCT src) AS distinct_sources,
              sum(rank / len(targets)) AS inflow
       FROM links JOIN records ON src = records.id WHERE dst NOT IN (SELECT id FROM records) GROUP BY dst""",
)


def backlink_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store an index of each page's backlinks, with up to 1,000 sources per row."""
    index = conversions.build_backlink_index(
        read_table(spark, data_dir, "link_edges"), new_scratch_path(spark)
    )
    return index.selectExpr(
        "id", "chunk_no", "source_count", "array_join(sources, ',') AS sources"
    )


BACKLINK_INDEX_SQL = build_statement(
    GRAPH,
    """SELECT dst AS id, chunk_no, count(*)::INT AS source_count, string_agg(src::VARCHAR, ',' ORDER BY src) AS sources
       FROM (SELECT *, ((row_number() OVER (PARTITION BY dst ORDER BY src) - 1) // 1000)::INT AS chunk_no
             FROM (SELECT DISTINCT * FROM links))
       GROUP BY ALL""",
)


def dense_renumbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renumber the sparse ids as 1 to N and store the rewritten edge table."""
    return conversions.renumber_graph(
        read_table(spark, data_dir, "link_edges"), new_scratch_path(spark)
    )


DENSE_RENUMBERING_SQL = build_statement(
    GRAPH,
    "numbers AS (SELECT id, row_number() OVER (ORDER BY id) AS new_id FROM vertices)",
    """SELECT s.id AS src, coalesce(links.dst, 0) AS dst, s.new_id AS new_src, coalesce(d.new_id, 0) AS new_dst,
              count(*) AS copies
       FROM numbers s LEFT JOIN links ON links.src = s.id LEFT JOIN numbers d ON links.dst = d.id GROUP BY ALL""",
)


def write_rank_tuples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored rank vector as ``(id,rank)`` text and read it back."""
    output_path = new_scratch_path(spark)
    rank_tuples.write_rank_tuples(read_stored_ranks(spark, data_dir), output_path)
    return rank_tuples.read_written_tuples(spark, output_path)


WRITE_RANK_TUPLES_SQL = "SELECT id, rank_value AS rank FROM stored_ranks"


def _unpack_published_runs(spark: SparkSession, data_dir: str) -> str:
    return unpack_lines(read_table(spark, data_dir, "rank_tuple_lines"), ["run_date"])


def rank_tuple_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each published run's text files into a typed rank history table."""
    history = RankHistory(spark, new_scratch_path(spark))
    for run_date, run_path in list_run_folders(
        spark, _unpack_published_runs(spark, data_dir)
    ).items():
        history.load(run_date, run_path)
    return history.read()


RANK_TUPLE_LOAD_SQL = build_statement(RUNS, "SELECT * FROM runs")


def rank_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the published runs, oldest first, into a table with one current rank per page."""
    table = ServingTable(spark, new_scratch_path(spark))
    for run_date, run_path in list_run_folders(
        spark, _unpack_published_runs(spark, data_dir)
    ).items():
        table.upsert(run_date, run_path)
    return table.read()


RANK_TABLE_UPSERT_SQL = build_statement(
    RUNS,
    """SELECT id, arg_max(rank, run_date) AS rank, list(rank ORDER BY run_date DESC)[2] AS previous_rank,
              min(run_date) AS first_run, max(run_date) AS last_run, count(*)::INT AS run_count,
              max(run_date) < (SELECT max(run_date) FROM runs) AS retired
       FROM runs GROUP BY id""",
)

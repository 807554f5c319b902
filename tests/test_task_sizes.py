"""Tests that task counts for aggregations, joins and sorts scale with link count, regardless of shuffle partitions."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ranktide import Graph
from ranktide.jobs.link_updates import LinkStore
from ranktide.models.suggestions import suggest_links
from ranktide.operators import changes, similarity, steps
from ranktide.operators.profile import vertex_degrees
from ranktide.plans import scratch
from ranktide.plans.sizing import TASK_ROWS_SETTING
from ranktide.sources import versions
from ranktide.sources.tables import create_literal_df, read_table
from ranktide.streaming.live_graph import LiveDegrees

# Minimum number of tasks needed for the links in the `edges` fixture.
NUM_TASKS = 4


@pytest.fixture
def edges(spark, tmp_path):
    """Return random links in a session configured with a single shuffle partition."""
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, "1000")
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    src, dst = np.random.default_rng(1).integers(1, 1000, (2, 8000))
    pq.write_table(
        pa.table({"src": src, "dst": dst}),
        tmp_path / "link_edges.parquet",
        row_group_size=1000,
    )
    return read_table(session, str(tmp_path), "link_edges")


@pytest.fixture
def tasks(monkeypatch):
    """Map each column name to the partition count of the first materialized DataFrame that contains it."""
    partitions_by_column = {}
    with_totals = scratch.with_totals

    def with_totals_spy(df, **totals):
        num_partitions = df.rdd.getNumPartitions()
        for column in df.columns:
            partitions_by_column.setdefault(column, num_partitions)
        return with_totals(df, **totals)

    for module in (scratch, versions):
        monkeypatch.setattr(module, "with_totals", with_totals_spy)
    return partitions_by_column


def test_link_suggestions_use_small_tasks(edges, tasks):
    graph = Graph.simple(edges)
    suggestions_df = suggest_links(graph).model
    assert (
        suggestions_df.sparkSession is edges.sparkSession
        and edges.rdd.getNumPartitions() >= NUM_TASKS
    )
    assert (
        suggestions_df.count() == 10 * graph.vertices.filter("out_degree > 0").count()
    )
    assert (
        min(
            tasks[column]
            for column in ("src", "out_degree", "score", "answered", "place")
        )
        >= NUM_TASKS
    )


def test_vertex_degrees_use_small_tasks(edges, tasks):
    degrees_df = vertex_degrees(edges, edges.sparkSession.range(1, 1100))
    assert tuple(
        degrees_df.selectExpr("count(*)", "sum(out_degree)", "sum(in_degree)").first()
    ) == (1099, 8000, 8000)
    assert tasks["out_degree"] >= NUM_TASKS


def test_bucket_count_scales_with_initial_table_size(edges, tasks, tmp_path):
    store = LinkStore(edges.sparkSession, str(tmp_path / "store"))
    store.create(edges)
    assert (
        store.links().selectExpr("sum(copies)").first()[0] == 8000
        and tasks["copies"] >= NUM_TASKS
    )


def test_graph_updates_use_small_tasks(edges, tasks):
    decisions_df = create_literal_df(
        edges.sparkSession, changes.DECISION_SCHEMA, [(1, 5000, None, 1, "add")]
    )
    graph = changes.build_updated_graph(
        changes.starting_pairs(edges), decisions_df.coalesce(1)
    )
    assert (
        graph.links.selectExpr("sum(copies)").first()[0] == 8001
        and tasks["copies"] >= NUM_TASKS
    )


def test_top_sources_use_small_tasks(edges, tasks):
    graph = Graph.from_edges(edges)
    top_sources_df = steps.get_top_sources(
        graph, steps.init_uniform_ranks(graph).select("id", "rank")
    )
    assert (
        top_sources_df.filter("place = 1").count()
        == edges.select("dst").distinct().count()
    )
    assert min(tasks["amount"], tasks["place"]) >= NUM_TASKS


def test_link_list_hashing_uses_small_tasks(edges, tasks):
    assert (
        similarity.find_identical_link_lists(edges).isEmpty()
        and tasks["digest_0"] >= NUM_TASKS
    )


def test_weekly_graphs_use_small_tasks(edges, tasks):
    change_exprs = (
        "1L AS src",
        "5000L AS dst",
        "timestamp'2025-03-04' AS changed_at",
        "id AS change_id",
    )
    changes_df = edges.sparkSession.range(1).selectExpr(
        *change_exprs, "'add' AS change_kind"
    )
    assert changes.weekly_ranks(edges, changes_df, 1).selectExpr("sum(rank)").first()[
        0
    ] == pytest.approx(1)
    assert min(tasks["copies_0"], tasks["out_0"]) >= NUM_TASKS


def test_joining_links_to_source_ranks_uses_small_tasks(edges):
    graph = Graph.from_edges(edges)
    contributions_df = steps.compute_pair_contributions(
        graph, steps.init_uniform_ranks(graph)
    )
    assert (
        contributions_df.count() == edges.distinct().count()
        and contributions_df.rdd.getNumPartitions() >= NUM_TASKS
    )


def test_link_list_similarity_uses_small_tasks(edges, tasks):
    assert similarity.find_similar_link_lists(Graph.simple(edges)).isEmpty()
    assert min(tasks["remaining"], tasks["common_targets"]) >= 2 * NUM_TASKS


def test_initial_live_degrees_use_small_tasks(edges, tasks, tmp_path):
    job = LiveDegrees(
        edges.sparkSession, str(tmp_path / "feed"), str(tmp_path / "tables")
    )
    job.store.create(edges)
    job.apply_batch(create_literal_df(edges.sparkSession, job.schema), "batch-0")
    assert job.result().isEmpty() and tasks["first_out_degree"] >= NUM_TASKS

"""Tests for incremental tables and streaming jobs under failures, replays and late-arriving data."""

import shutil
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ranktide.jobs.link_history import LinkHistory
from ranktide.jobs.link_updates import LinkStore
from ranktide.queries import streams
from ranktide.queries.inputs import with_links_as_text
from ranktide.queries.updates import LINK_CHANGES_MERGE_SQL
from ranktide.sources.tables import SCHEMAS, create_literal_df, read_table
from ranktide.sources.versions import IncrementalTable, VersionedFolder
from ranktide.streaming.activity import HourlyChurn, InlinkBursts
from ranktide.streaming.adjacency import AdjacencyIngest, VertexInflow
from ranktide.streaming.live_graph import LiveDegrees, RankRefresh
from tests.comparing import (
    assert_tables_equal,
    create_edges_df,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    get_shuffled_columns,
    arrow_to_sorted_rows,
)

JOBS = {
    AdjacencyIngest: ("adjacency_lines", streams.STREAM_ADJACENCY_INGEST_SQL),
    VertexInflow: ("adjacency_lines", streams.STREAM_VERTEX_INFLOW_SQL),
    LiveDegrees: ("link_changes", streams.STREAM_LIVE_DEGREES_SQL),
    RankRefresh: ("link_changes", streams.STREAM_RANK_REFRESH_SQL),
    HourlyChurn: ("link_changes", streams.STREAM_HOURLY_CHURN_SQL),
    InlinkBursts: ("link_changes", streams.STREAM_INLINK_BURSTS_SQL),
}


@pytest.mark.parametrize("job_type", JOBS)
def test_stream_is_exactly_once_after_mid_batch_failure(
    spark, awkward_dir, tmp_path, monkeypatch, job_type
):
    table_name, sql = JOBS[job_type]
    input_df = read_table(spark, awkward_dir, table_name)
    key_hash = F.hash(input_df.columns[0])
    job = job_type(spark, str(tmp_path / "inbox"), str(tmp_path / "job"))
    if hasattr(job, "store"):
        job.store.create(read_table(spark, awkward_dir, "link_edges"))
    job.backfill(input_df.filter(key_hash < 0), key_hash, deliveries=1)

    original_publish = VersionedFolder.publish

    def publish_then_fail(*args, **kwargs):
        original_publish(*args, **kwargs)
        raise OSError("lost the cluster")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost the cluster"
    ):
        patch.setattr(VersionedFolder, "publish", publish_then_fail)
        job.backfill(input_df.filter(key_hash >= 0), key_hash, deliveries=1)

    restarted_job = job_type(spark, job.source, job.folder)
    restarted_job.catch_up()
    result_df = (
        with_links_as_text(restarted_job.result())
        if job_type is AdjacencyIngest
        else restarted_job.result()
    )
    assert_tables_equal(result_df.toArrow(), run_sql(sql, awkward_dir))


def change(change_id, day, kind="add", delay_hours=0):
    """Build a change record for the link from page 100 + change_id to page 1, at noon UTC on a day in March 2025."""
    changed_at = datetime(2025, 3, day, 12, tzinfo=UTC)
    return (
        change_id,
        100 + change_id,
        1,
        kind,
        changed_at,
        changed_at + timedelta(hours=delay_hours),
    )


def process_changes(job, *changes):
    create_literal_df(job.spark, SCHEMAS["link_changes"], changes).coalesce(
        1
    ).write.parquet(job.source, mode="append")
    job.catch_up()


@pytest.mark.parametrize(("horizon", "first_hour"), [(None, 2), ("5 days", 1)])
def test_late_changes_are_counted_unless_watermark_has_closed_window(
    spark, tmp_path, horizon, first_hour
):
    churn = HourlyChurn(
        spark, str(tmp_path / "inbox"), str(tmp_path / "churn"), horizon
    )
    bursts = InlinkBursts(
        spark, churn.source, str(tmp_path / "bursts"), horizon, min_sources=1
    )
    for changes in (
        [change(1, day=3), change(2, day=20)],
        [
            change(2, day=20),
            change(3, day=20, kind="rename"),
            change(4, day=20, kind="remove", delay_hours=25),
        ],
        [change(1, day=3), change(5, day=3)],
    ):
        process_changes(churn, *changes)
        bursts.catch_up()
    assert [row[1:] for row in collect_sorted_rows(churn.result())] == [
        (first_hour, 0, first_hour),
        (1, 0, 1),
    ]
    assert collect_sorted_rows(churn.set_aside.read(), "change_id", "reason") == [
        (3, "unknown_kind"),
        (4, "too_late"),
    ]
    assert [
        source_count for *_, source_count in collect_sorted_rows(bursts.result())
    ] == [first_hour, first_hour, 1, 1]


def test_link_merge_is_order_independent_and_idempotent(spark, awkward_dir, tmp_path):
    changes_df = read_table(spark, awkward_dir, "link_changes")
    store = LinkStore(spark, str(tmp_path))
    store.create(read_table(spark, awkward_dir, "link_edges"))
    after_cutoff = "coalesce(changed_at > TIMESTAMP '2025-03-10 00:00:00Z', false)"
    for label, predicate in (
        ("late", after_cutoff),
        ("early", f"NOT {after_cutoff}"),
        ("early", f"NOT {after_cutoff}"),
    ):
        store.merge(changes_df.filter(predicate), label)
    invalid_count = (
        changes_df.count()
        - changes_df.filter(
            "src <> 0 AND dst <> 0 AND changed_at IS NOT NULL AND change_kind IN ('add', 'remove')"
        ).count()
    )
    assert store.quarantine.read().count() == invalid_count
    store.merge(changes_df, "all-again")
    assert_tables_equal(
        store.links().toArrow(), run_sql(LINK_CHANGES_MERGE_SQL, awkward_dir)
    )


def test_incremental_table_ignores_uncommitted_writes_and_compacts(spark, tmp_path):
    schema = "id bigint, total bigint"
    table = IncrementalTable(
        spark,
        str(tmp_path),
        schema,
        lambda df: df.groupBy("id").sum("total").toDF("id", "total"),
        compact_every=2,
    )
    assert collect_sorted_rows(table.read()) == []
    table.add(create_literal_df(spark, schema, [(1, 100)]), "a")
    next(tmp_path.glob("*/_SUCCESS")).unlink()
    assert collect_sorted_rows(table.read()) == []
    for label in "abcad":
        table.add(create_literal_df(spark, schema, [(1, 1)]), label)
    assert collect_sorted_rows(table.read()) == [(1, 4)]
    assert {
        path.split("/")[-2].split("-")[-1] for path in table.read().inputFiles()
    } == {"compacted", "d"}


def expire_old_versions(root_dir):
    """Simulate a retention policy by deleting each table's versions older than its latest compacted version."""
    for latest_compacted in {
        path.parent: path for path in sorted(root_dir.rglob("version-*-compacted"))
    }.values():
        for version_dir in latest_compacted.parent.glob("version-*"):
            if version_dir.name < latest_compacted.name:
                shutil.rmtree(version_dir)


def test_degrees_and_logs_remain_correct_after_old_versions_expire(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(IncrementalTable.__init__, "__defaults__", (None, 1, ()))

    def restart_job():
        return LiveDegrees(spark, str(tmp_path / "inbox"), str(tmp_path / "job"))

    restart_job().store.create(create_edges_df(spark, [(1, 2), (1, 2), (101, 1)]))
    for change_id, kind in enumerate(["remove", "add", "add"], 1):
        process_changes(
            restart_job(),
            change(change_id, day=3, kind=kind),
            change(10 + change_id, day=3, kind="rename"),
        )
        expire_old_versions(tmp_path)
    assert (
        not list(tmp_path.rglob("version-*-start"))
        and len(list(tmp_path.glob("job/links/quarantine/*"))) == 1
    )
    degrees = collect_sorted_rows(restart_job().result())
    assert degrees == [
        (1, 2, 2, False),
        (101, 0, 0, True),
        (102, 1, 0, False),
        (103, 1, 0, False),
    ]
    assert restart_job().store.quarantine.read().count() == 3


def test_state_store_uses_configured_shuffle_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "11")
    process_changes(
        HourlyChurn(session, str(tmp_path / "inbox"), str(tmp_path)), change(1, day=3)
    )
    assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == 11


def test_micro_batch_does_not_shuffle_initial_edge_table(
    skewed_spark, awkward_dir, tmp_path
):
    job = LiveDegrees(skewed_spark, "", str(tmp_path))
    job.store.create(read_table(skewed_spark, awkward_dir, "link_edges"))
    link_deltas_df = job._links_gained(
        read_table(skewed_spark, awkward_dir, "link_changes")
    )
    assert "Bucketed: true" in get_physical_plan(link_deltas_df) and not any(
        "copies" in columns for columns in get_shuffled_columns(link_deltas_df)
    )
    assert skewed_spark.catalog.listTables() == []


def test_late_changes_correct_history_and_replays_are_idempotent(
    skewed_spark, tmp_path
):
    def noon(day):
        return datetime(2025, 3, day, 12, tzinfo=UTC)

    def apply_changes(label, *changes):
        rows = [
            (change_id, 1, 2, kind, noon(day), noon(30))
            for change_id, kind, day in changes
        ]
        history.apply(
            create_literal_df(skewed_spark, SCHEMAS["link_changes"], rows), label
        )
        return [
            row[2:]
            for row in arrow_to_sorted_rows(
                history.periods().filter("src = 1").toArrow()
            )
        ]

    history = LinkHistory(skewed_spark, str(tmp_path / "it's a history"))
    history.create(create_edges_df(skewed_spark, [(1, 2), (1, 2), (3, 3), (4, 0)]))
    assert apply_changes("first", (1, "remove", 10), (2, "add", 20)) == [
        (1, None, noon(10)),
        (2, noon(20), None),
    ]
    late_changes = [
        (3, "remove", 5),
        (4, "add", 7),
        (5, "add", 10),
        (6, "remove", 25),
        (7, "add", 27),
        (8, "remove", 27),
    ]
    for label in ("late", "late", "again"):
        assert apply_changes(label, *late_changes) == [
            (1, None, noon(5)),
            (2, noon(7), noon(25)),
        ]
    assert [collect_sorted_rows(history.links_at(noon(day))) for day in (5, 7)] == [
        [(3, 3)],
        [(1, 2), (3, 3)],
    ]

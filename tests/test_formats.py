"""Tests for the text formats and their conversion jobs. The malformed lines are synthetic test data."""

import shutil
from datetime import date

import pytest
from pyspark.sql import functions as F

from ranktide import chain_edges, read_adjacency, write_adjacency, write_rank_tuples
from ranktide.functions.lines import adjacency_error
from ranktide.jobs.conversions import (
    export_chains,
    validate_adjacency_files,
    import_adjacency,
    renumber_graph,
)
from ranktide.jobs.published_ranks import RankHistory, ServingTable
from ranktide.operators.link_lists import SLICE_LINKS, merge_slices, slice_records
from ranktide.sources.adjacency import (
    RejectedLinesError,
    quarantine_lines,
    validate_adjacency,
)
from ranktide.sources.tables import create_literal_df
from ranktide.sources.text import read_lines
from ranktide.sources.versions import VersionedFolder
from tests.comparing import create_edges_df, collect_sorted_rows

RECORD_SCHEMA = "id bigint, rank double, links array<bigint>"

LINES_BY_REJECT_REASON = {
    None: [
        "1,1.0E-6,2,3",
        "1,0.5,0",
        "1,0.5,2,",
        "1,0.5, 2",
        "3000000000,0.5,2",
        "+01,.5e1,-2",
        "1,5.,0,,",
    ],
    "too_few_fields": ["1,0.5", "", "1,0.5,,,", None],
    "bad_id": ["x,0.5,2", ",0.5,2", "1.0,x,y", f"{2**63},0.5,2"],
    "bad_rank": ["1,abc,2", "1,NaN,2", "1,1.0E999,2", "1,0.5f,2", "0,,x"],
    "bad_link": [
        "1,0.5,2.0",
        "1,0.5,,2",
        "1,0.5,2, ",
        f"1,0.5,1,{2**63}",
        "1,0.5,0,x",
        "1,0.5,\t2",
    ],
    "misplaced_sentinel": [
        "1,0.5,0,5",
        "1,0.5,5,0",
        "0,0.5,1",
        "1,0.5," + " 7," * 50_000 + "0",
    ],
}


def read_line_texts(spark, path):
    return [
        text
        for (text,) in collect_sorted_rows(read_lines(spark, str(path)), "line_text")
    ]


def test_each_line_gets_first_matching_reject_reason(spark):
    expected = {
        text: reason
        for reason, texts in LINES_BY_REJECT_REASON.items()
        for text in texts
    }
    lines_df = create_literal_df(spark, "text string", [(text,) for text in expected])
    assert (
        dict(
            collect_sorted_rows(lines_df.select("text", adjacency_error(F.col("text"))))
        )
        == expected
    )


def test_generates_and_exports_small_chain_graphs(spark, tmp_path):
    targets = [2, 3, 0, 5, 6, 0, 8, 9, 0]
    assert collect_sorted_rows(chain_edges(spark, 3)) == list(enumerate(targets, 1))
    assert collect_sorted_rows(chain_edges(spark, 1)) == [(1, 0)]
    assert export_chains(spark, 3, 0.25, str(tmp_path)) == (
        9,
        2.25,
        f"{tmp_path}/version-000000",
    )
    assert read_line_texts(spark, tmp_path) == [
        f"{vertex},0.25,{target}" for vertex, target in enumerate(targets, 1)
    ]


def test_adjacency_text_round_trip_is_lossless(spark, tmp_path):
    records = [
        (-(2**63), 5e-324, [9, 2, 9]),
        (1, 0.1 + 0.2, []),
        (2**63 - 1, 1.7e308, [-4]),
    ]
    write_adjacency(create_literal_df(spark, RECORD_SCHEMA, records), str(tmp_path))
    assert collect_sorted_rows(read_adjacency(spark, str(tmp_path))) == records


def test_write_fails_on_vertex_zero_and_publishes_nothing(spark, tmp_path):
    with pytest.raises(Exception, match="cannot hold a vertex with id 0"):
        write_adjacency(
            create_literal_df(spark, RECORD_SCHEMA, [(0, 0.5, [1])]), str(tmp_path)
        )
    with pytest.raises(FileNotFoundError):
        read_lines(spark, str(tmp_path))


def test_rank_tuples_use_scientific_notation_and_totals_exclude_sentinel(
    spark, tmp_path
):
    ranks_df = create_literal_df(
        spark, "id bigint, rank double", [(0, 0.5), (49, 1.0085e-4)]
    )
    totals = write_rank_tuples(ranks_df, str(tmp_path))
    assert read_line_texts(spark, tmp_path) == ["(0,0.5)", "(49,1.0085E-4)"]
    assert totals == (1, 1.0085e-4, f"{tmp_path}/version-000000")


def test_slices_are_bounded_and_preserve_link_order(spark):
    sizes = (0, 1, SLICE_LINKS, SLICE_LINKS + 1, 3 * SLICE_LINKS)
    records = [(size + 1, 0.5, list(range(size, 0, -1))) for size in sizes]
    slices_df = slice_records(create_literal_df(spark, RECORD_SCHEMA, records))
    assert slices_df.selectExpr("count(1)", "max(size(links))").first() == (
        8,
        SLICE_LINKS,
    )
    assert (
        collect_sorted_rows(merge_slices(slices_df.repartition(5), "rank")) == records
    )


def test_invalid_lines_are_quarantined_or_fail_the_read(spark, tmp_path):
    source = tmp_path / "crawl.txt"
    source.write_text("1,0.5,0\n1,0.5,1\n2,0.5,1,3\n2,0.5,1,3\n\n")
    for options in ({}, {"quarantine": str(tmp_path / "strict"), "strict": True}):
        with pytest.raises(
            RejectedLinesError, match="2 conflicting_id.*1 too_few_fields"
        ):
            read_adjacency(spark, str(source), **options)
    assert collect_sorted_rows(import_adjacency(spark, str(source), str(tmp_path))) == [
        (2, 1, 1, 0.5),
        (2, 2, 3, 0.5),
    ]
    assert collect_sorted_rows(
        VersionedFolder(spark, f"{tmp_path}/records").read()
    ) == [(2, 0.5, [1, 3])]
    assert collect_sorted_rows(
        VersionedFolder(spark, f"{tmp_path}/quarantine").read(), "line_text", "reason"
    ) == [
        ("", "too_few_fields"),
        ("1,0.5,0", "conflicting_id"),
        ("1,0.5,1", "conflicting_id"),
    ]
    reject_counts = quarantine_lines(
        validate_adjacency(read_lines(spark, str(source))).rejects,
        f"{tmp_path}/counted",
    )
    assert {reason: count for reason, count in reject_counts.items() if count} == {
        "too_few_fields": 1,
        "conflicting_id": 2,
    }


def test_validation_accepts_or_rejects_whole_files(spark, tmp_path):
    lines = [
        ("a", " 1,0.5,2,"),
        ("a", " 1,0.5,2,"),
        ("b", "2,0.5,1"),
        ("b", "?"),
        ("c", "3,1,1"),
        ("d", "3,1,2"),
    ]
    accepted_dir = str(tmp_path / "passed")
    rejected_dir = str(tmp_path / "held")
    validate_adjacency_files(
        create_literal_df(spark, "file_name string, line_text string", lines),
        accepted_dir,
        rejected_dir,
    )
    assert read_line_texts(spark, accepted_dir) == [" 1,0.5,2,"] * 2
    assert read_line_texts(spark, rejected_dir) == ["2,0.5,1", "3,1,1", "3,1,2", "?"]
    assert collect_sorted_rows(read_adjacency(spark, accepted_dir, strict=True)) == [
        (1, 0.5, [2])
    ]


def test_renumbering_publishes_id_mapping(spark, tmp_path):
    renumber_graph(create_edges_df(spark, [(2**40, -5), (7, 0)]), str(tmp_path))
    mapping_df = VersionedFolder(spark, f"{tmp_path}/mapping").read()
    assert collect_sorted_rows(mapping_df, "id", "new_id") == [
        (-5, 1),
        (7, 2),
        (2**40, 3),
    ]


@pytest.fixture
def run_file(tmp_path_factory):
    def write_run_file(*lines):
        path = tmp_path_factory.mktemp("run") / "part-00000"
        path.write_text("\n".join(lines))
        return str(path)

    return write_run_file


JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))


def test_reloading_run_overwrites_only_that_run(spark, tmp_path, run_file):
    history = RankHistory(spark, str(tmp_path))
    history.load(JANUARY, run_file("(1,0.5)", "(2,0.5)"))
    history.load(FEBRUARY, run_file("(1,0.25)", "(1,"))
    history.load(JANUARY, run_file("(3,1.0)"))
    assert collect_sorted_rows(history.read()) == [
        (JANUARY, 3, 1.0, 1),
        (FEBRUARY, 1, 0.25, 1),
    ]
    quarantine_df = VersionedFolder(
        spark, f"{tmp_path}/quarantine/run_date={FEBRUARY}"
    ).read()
    assert collect_sorted_rows(quarantine_df, "line_text", "reason") == [
        ("(1,", "bad_shape")
    ]


def test_serving_table_upsert_is_idempotent_and_rejects_out_of_order_runs(
    spark, tmp_path, run_file
):
    assert ServingTable(spark, str(tmp_path)).upsert(
        JANUARY, run_file("(1,0.5)", "(2,0.5)")
    )
    (tmp_path / f"version-000001-{MARCH}").mkdir()
    table = ServingTable(spark, str(tmp_path))
    assert table.applied_runs() == [JANUARY]
    assert not table.upsert(JANUARY, run_file("(9,1.0)"))
    assert table.upsert(MARCH, run_file("(1,1.0)"))
    with pytest.raises(ValueError, match="older"):
        table.upsert(FEBRUARY, run_file("(1,0.1)"))
    assert collect_sorted_rows(table.read()) == [
        (1, 1.0, 0.5, JANUARY, MARCH, 2, False),
        (2, 0.5, None, JANUARY, JANUARY, 1, True),
    ]


def test_serving_table_tracks_applied_runs_after_versions_expire(
    spark, tmp_path, run_file
):
    for run_date in (JANUARY, MARCH):
        ServingTable(spark, str(tmp_path)).upsert(run_date, run_file("(1,0.5)"))
    shutil.rmtree(tmp_path / f"version-000000-{JANUARY}")
    table = ServingTable(spark, str(tmp_path))
    assert table.applied_runs() == [JANUARY, MARCH] and not table.upsert(
        JANUARY, run_file("(1,0.5)")
    )

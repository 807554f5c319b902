"""Tests for file-based ranking jobs: initial ranks, snapshots, failures and restarts."""

import pytest

from ranktide import Graph, rank_adjacency_files, read_adjacency
from ranktide.jobs.file_ranking import (
    extend_run,
    finalize_state,
    record_history,
    resume_sharded_run,
)
from ranktide.plans.loop import Loop
from ranktide.sources.adjacency import RejectedLinesError
from ranktide.sources.snapshots import Snapshots
from tests.brute_force import SmallGraph
from tests.comparing import by_id, create_edges_df, get_shuffled_columns

ADJACENCY_LINES = ["1,0.2,2,2,3", "2,0.2,2,4", "3,0.2,1", "4,0.2,0", "5,0.2,4,1"]
REFERENCE_GRAPH = SmallGraph(
    [(1, 2), (1, 2), (1, 3), (2, 2), (2, 4), (3, 1), (5, 4), (5, 1)]
)


def expected_ranks(iterations):
    return pytest.approx(
        REFERENCE_GRAPH.by_id(REFERENCE_GRAPH.rank_history(iterations)[-1]), rel=1e-12
    )


class RankingRun:
    """Test helper that holds the source, state and output paths of a ranking run."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.source, self.state, self.output = (
            base_dir / name for name in ("graph.txt", "state", "output")
        )

    def given(self, *lines):
        self.source.write_text("\n".join(lines))
        return self

    def rank(self, iterations, **options):
        paths = map(str, (self.source, self.state, self.output))
        return rank_adjacency_files(self.spark, iterations, *paths, **options)

    def published(self, column="rank"):
        return by_id(read_adjacency(self.spark, str(self.output)), column)


@pytest.fixture
def run(spark, tmp_path):
    return RankingRun(spark, tmp_path)


def test_reranking_output_matches_single_longer_run(run):
    run.given(*ADJACENCY_LINES).rank(1)
    run.source = run.output
    assert run.rank(2).reused == 0
    assert run.published() == expected_ranks(3)
    assert run.published("links") == {1: [2, 2, 3], 2: [2, 4], 3: [1], 4: [], 5: [4, 1]}


def test_initial_ranks_are_not_normalized(run):
    assert run.given("1,1.0,2", "2,1.0,1").rank(1).totals[:2] == (
        2,
        pytest.approx(1.85),
    )


def test_explicit_vertex_count_overrides_computed_count(run):
    run.given("1,0.5,2", "2,0.5,0").rank(1, vertex_count=10)
    assert run.published() == pytest.approx({1: 0.0575, 2: 0.4825})


def test_zero_iterations_publish_initial_ranks_including_undeclared_targets(run):
    run.given("1,0.7,2").rank(0)
    assert run.published() == {1: 0.7, 2: 0.0}


def test_strict_run_fails_on_conflicting_lines(run):
    with pytest.raises(RejectedLinesError):
        run.given("1,0.5,0", "1,0.5,1").rank(1, strict=True)
    assert not run.output.exists()


@pytest.mark.parametrize("self_contained", [False, True])
def test_failed_run_publishes_nothing_and_resumes_from_last_complete_snapshot(
    run, self_contained
):
    def fail_on_last_iteration(iteration, _):
        if iteration == 3:
            raise OSError("lost the cluster")

    with pytest.raises(OSError, match="lost the cluster"):
        run.given(*ADJACENCY_LINES).rank(
            4, self_contained=self_contained, check_state=fail_on_last_iteration
        )
    assert not run.output.exists()
    next(run.state.glob("2/*/_SUCCESS")).unlink()
    report = run.rank(4, self_contained=self_contained)
    assert (report.reused, [stats.iteration for stats in report.iterations]) == (
        2,
        [2, 3],
    )
    assert run.published() == expected_ranks(4)
    assert Snapshots.of_latest_run(
        run.spark, str(run.state)
    ).history().count() == 4 * len(ADJACENCY_LINES)


def test_snapshots_are_not_reused_when_input_or_damping_changes(run):
    run.given("1,0.5,2", "2,0.5,1").rank(2)
    assert run.rank(1, damping=0.5).reused == 0
    assert run.given(*ADJACENCY_LINES).rank(1).reused == 0
    finalize_state(run.spark, str(run.state), str(run.output))
    assert run.published() == expected_ranks(1)


def test_completed_run_is_republished_without_iterating(run):
    run.given(*ADJACENCY_LINES).rank(2)
    rerun_report = run.rank(2)
    assert (rerun_report.reused, rerun_report.iterations) == (2, [])
    assert run.published() == expected_ranks(2)
    assert len(list(run.state.glob("links/version-*"))) == 1


def test_finalize_fails_on_missing_links_instead_of_publishing_dangling_vertices(run):
    run.given(*ADJACENCY_LINES).rank(1)
    next(run.state.glob("links/*/_SUCCESS")).unlink()
    with pytest.raises(Exception, match="need their folder of links"):
        finalize_state(run.spark, str(run.state), str(run.output))
    assert run.published("links")[1] == [2, 2, 3]


def test_ranking_can_continue_from_single_snapshot(run):
    record_history(
        Graph.from_edges(create_edges_df(run.spark, REFERENCE_GRAPH.links)),
        2,
        str(run.state),
    )
    next(run.state.glob("0/*/_SUCCESS")).unlink()
    finalize_state(run.spark, str(run.state), str(run.source))
    run.rank(1)
    assert run.published() == expected_ranks(3)


def test_resumed_sharded_run_continues_snapshot_numbering_and_is_resumable(
    run, awkward_dir
):
    paths = (awkward_dir, str(run.state), str(run.output))
    assert [
        stats.iteration for stats in resume_sharded_run(run.spark, 8, *paths).iterations
    ] == [7]
    assert [
        stats.iteration for stats in resume_sharded_run(run.spark, 9, *paths).iterations
    ] == [8]
    assert sorted(path.name for path in run.state.iterdir()) == ["7", "8", "links"]
    assert resume_sharded_run(run.spark, 3, *paths).iterations == []


@pytest.mark.parametrize("self_contained", [False, True])
def test_extend_run_resumes_from_last_snapshot_with_original_damping(
    run, self_contained
):
    run.given("1,0.2,2,2,3", "2,0.2,2,4", "3,0.2,1", "5,0.4,4,1").rank(4, damping=0.5)
    full_run_ranks = run.published()
    links = run.published("links")
    run.state = run.state.with_name("shorter")
    run.rank(2, damping=0.5, self_contained=self_contained)
    run.source.unlink()
    report = extend_run(run.spark, 4, str(run.state), str(run.output))
    assert (report.reused, [stats.iteration for stats in report.iterations]) == (
        2,
        [2, 3],
    )
    assert (run.published(), run.published("links")) == (
        pytest.approx(full_run_ranks, rel=1e-12),
        links,
    )


def test_each_run_reports_its_own_output_directory(run):
    paths = [
        run.given(*ADJACENCY_LINES).rank(iterations).totals.path
        for iterations in (0, 1)
    ]
    assert len(set(paths)) == 2 and [
        run.spark.read.text(path).count() for path in paths
    ] == [5, 5]


def test_stored_links_are_not_shuffled_on_loop_entry_or_finalize(
    skewed_spark, tmp_path, monkeypatch
):
    run = RankingRun(skewed_spark, tmp_path)
    original_pin = Loop.pin
    shuffles = []

    def spy_pin(loop, df, *keys):
        shuffles.extend(get_shuffled_columns(loop.partition(df, *keys)))
        return original_pin(loop, df, *keys)

    monkeypatch.setattr(Loop, "pin", spy_pin)
    run.given(*ADJACENCY_LINES[:3], ADJACENCY_LINES[4]).rank(1)
    # Only the undeclared targets are shuffled.
    assert len(shuffles) == 1
    records_df = Snapshots.of_latest_run(run.spark, str(run.state)).records(0)
    assert get_shuffled_columns(records_df) == [{"id", "rank"}]
    assert by_id(records_df, "links") == run.published("links")

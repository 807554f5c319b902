"""Tests for the query plan properties that the operators rely on at scale."""

import itertools
import os
import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from ranktide import Graph, chain_edges, rank
from ranktide.operators.ranking import PowerIteration
from ranktide.plans.loop import (
    PARTITION_ROWS_SETTING,
    Fanout,
    Loop,
    choose_partition_count,
)
from ranktide.plans.ordering import (
    with_row_number,
    with_running_totals,
    with_skew_aware_running_totals,
    top_n_per_group,
)
from ranktide.plans.scratch import keep, new_scratch_path, scratch_scope, get_shared_dir
from ranktide.plans.skew import (
    MAX_HOT_KEYS,
    GroupTotals,
    blocked_join,
    find_hot_keys,
    skew_aware_join,
    with_group_totals,
)
from ranktide.queries.inputs import load_link_graph
from ranktide.sources import adjacency
from ranktide.sources.tables import create_literal_df, read_table
from tests.comparing import get_physical_plan, collect_sorted_rows, get_shuffled_columns

PROJECT_ROOT = Path(__file__).parents[1]


def get_max_partition_fraction(df):
    sizes = [
        size
        for _, size in df.selectExpr("spark_partition_id() AS part")
        .groupBy("part")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def test_each_iteration_shuffles_once_without_plan_growth(spark, monkeypatch):
    graph = Graph.from_edges(chain_edges(spark, 5))
    plans = []
    with graph.loop() as loop:
        power_iteration = PowerIteration.plain(loop, graph)
        original_cut = loop.cut
        monkeypatch.setattr(
            loop,
            "cut",
            lambda df, **options: plans.append(get_physical_plan(df))
            or original_cut(df, **options),
        )
        for _ in range(6):
            power_iteration.step()
    assert {plan.count("ENSURE_REQUIREMENTS") for plan in plans} == {1}
    assert len({plan.count("\n") for plan in plans}) == 1
    assert not any("Python" in plan or "Broadcast" in plan for plan in plans)


def test_rank_cleans_up_intermediate_state(spark):
    graph = Graph.from_edges(chain_edges(spark, 5))
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    original_conf = spark.conf.getAll
    checkpoint_count = len(list(checkpoint_dir.glob("rdd-*")))
    spark.catalog.clearCache()
    ranks_df = rank(graph, 5)
    assert ranks_df.sparkSession is spark and spark.conf.getAll == original_conf
    assert len(list(checkpoint_dir.glob("rdd-*"))) == checkpoint_count + 1
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_shuffle_files_do_not_accumulate_across_iterations(spark, monkeypatch):
    local_dirs = list(
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def get_shuffle_ids():
        filenames = (
            name
            for local_dir in local_dirs
            for *_, files in os.walk(local_dir)
            for name in files
        )
        return {name.split("_")[1] for name in filenames if name.startswith("shuffle_")}

    initial_shuffle_ids = get_shuffle_ids()
    retained_dfs = []
    with Loop(spark, 25) as loop:
        power_iteration = PowerIteration.plain(
            loop, Graph.from_edges(chain_edges(spark, 5))
        )
        # Keep a reference to each iteration's plan so that garbage collection cannot trigger the cleanup.
        df_class = type(power_iteration.state)
        original_checkpoint = df_class.checkpoint
        monkeypatch.setattr(
            df_class,
            "checkpoint",
            lambda df: retained_dfs.append(df) or original_checkpoint(df),
        )
        for _ in range(8):
            power_iteration.step()
        # Shuffle files for the degrees and cached edges remain; the last iteration's are deleted asynchronously.
        assert 1 <= len(get_shuffle_ids() - initial_shuffle_ids) <= 3


def test_power_iteration_recovers_from_loss_of_all_cached_blocks(spark):
    graph = Graph.from_edges(chain_edges(spark, 3))
    with graph.loop() as loop:
        power_iteration = PowerIteration.plain(loop, graph)
        power_iteration.step()
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        power_iteration.step()
        ranks = [
            value
            for _, value in collect_sorted_rows(power_iteration.state, "id", "rank")
        ]
    assert ranks == pytest.approx([0.057067901235, 0.097993827160, 0.178271604938] * 3)


def test_scratch_tables_use_configured_directory(spark, tmp_path):
    get_shared_dir(spark)
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    materialized = keep(session.range(3), rows=F.count("*"))
    assert (
        materialized.totals == {"rows": 3}
        and len(list(tmp_path.glob("ranktide-*/*"))) == 1
    )
    materialized.release()
    assert tmp_path.exists() and not list(tmp_path.glob("*/*"))


def test_application_deletes_only_its_own_scratch_files_on_exit(tmp_path):
    (tmp_path / "theirs.txt").write_text("not ours to delete")
    program = (
        "import sys; from ranktide import Graph, build_session, chain_edges, rank;"
        "spark = build_session(settings={'spark.master': 'local[2]', 'spark.checkpoint.dir': sys.argv[1]});"
        "assert rank(Graph.from_edges(chain_edges(spark, 2)), 0).count() == 4"
    )
    # Capturing output waits for JVM shutdown, because the JVM holds the output pipe open until it exits.
    subprocess.run(
        [sys.executable, "-c", program, tmp_path],
        cwd=PROJECT_ROOT,
        check=True,
        capture_output=True,
        timeout=300,
    )
    assert [path.name for path in tmp_path.rglob("*") if path.is_file()] == [
        "theirs.txt"
    ]


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    graph = Graph.from_edges(chain_edges(spark, 3))
    scratch_dir = Path(urlparse(new_scratch_path(spark)).path).parent
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)

    def list_stored_paths():
        return {*scratch_dir.iterdir(), *checkpoint_dir.iterdir()}

    initial_paths = list_stored_paths()
    with scratch_scope(spark):
        assert keep(rank(graph, 1)).frame.count() == 9
        assert len(list_stored_paths() - initial_paths) == 2
    assert list_stored_paths() == initial_paths


def test_partition_count_rounds_up_to_multiple_of_cores(spark):
    session = spark.newSession()
    cores = max(spark.sparkContext.defaultParallelism, 2)
    session.conf.set(PARTITION_ROWS_SETTING, 10**6)
    row_counts = (0, cores * 10**6, cores * 10**6 + 1)
    assert [choose_partition_count(session, row_count) for row_count in row_counts] == [
        2,
        cores,
        2 * cores,
    ]


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_link_filters_are_pushed_down(spark, awkward_dir):
    assert (
        "PushedFilters: [IsNotNull(src), IsNotNull(dst), Not(EqualTo(src,0))"
        in get_physical_plan(load_link_graph(spark, awkward_dir).links)
    )


@pytest.mark.parametrize(("session", "shuffles"), [("spark", 0), ("skewed_spark", 1)])
def test_dirty_adjacency_text_is_shuffled_at_most_once(
    request, awkward_dir, monkeypatch, session, shuffles
):
    materialized_dfs = []
    monkeypatch.setattr(
        adjacency,
        "keep",
        lambda df, **metrics: materialized_dfs.append(df) or keep(df, **metrics),
    )
    validation_result = adjacency.validate_adjacency(
        read_table(request.getfixturevalue(session), awkward_dir, "adjacency_lines")
    )
    assert (
        sum(
            "line_text" in columns
            for df in materialized_dfs
            for columns in get_shuffled_columns(df)
        )
        == shuffles
    )
    for result_df in validation_result:
        clean_lines_plan, _ = (
            get_physical_plan(result_df).split("Union", 1)[1].split("\n   +- ", 1)
        )
        assert (
            "is_doubtful" in clean_lines_plan
            and "Exchange hash" not in clean_lines_plan.split("\n   :- ")[1]
        )


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark):
    plan = get_physical_plan(
        top_n_per_group(
            spark.range(100).selectExpr("id", "id % 3 AS site"),
            ["site"],
            [F.desc("id")],
            3,
        )
    )
    assert plan.index("Exchange") < plan.index("3, Partial")


@pytest.fixture
def lopsided(skewed_spark):
    """Return a skewed edge DataFrame in which 90% of rows have the same (src, dst) pair."""
    ids_df = skewed_spark.range(0, 3000, 1, 6)
    return ids_df.selectExpr(
        "if(id % 10 = 0, id, 1) AS src", "if(id % 10 = 0, id, 2) AS dst"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_regular_join_and_distributes_hot_key(
    skewed_spark, lopsided, how
):
    lookup_df = skewed_spark.range(1500).selectExpr("id AS src", "-id AS value")
    joined_df = skew_aware_join(
        lopsided, lookup_df, ["src"], find_hot_keys(lopsided, ["src"]), how
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        lopsided.join(lookup_df, "src", how)
    )
    assert get_max_partition_fraction(joined_df) < 0.5


def test_group_totals_attach_to_every_row_without_partition_skew(lopsided):
    totals_df = GroupTotals(
        lopsided, ["src"], "size", F.sum("dst").alias("total")
    ).attach(lopsided)
    assert collect_sorted_rows(totals_df.distinct()) == sorted(
        [(1, 2, 2700, 5400), *((n, n, 1, n) for n in range(0, 3000, 10))]
    )
    assert get_max_partition_fraction(totals_df) < 0.5


def test_fanout_distributes_hub_edges_across_partitions(skewed_spark, lopsided):
    with Loop(skewed_spark, 3000) as loop:
        fanout = Fanout(loop, lopsided, find_hot_keys(lopsided, ["src"]))
        joined_df = fanout.send(loop.partition(skewed_spark.range(3000), "id"))
        assert joined_df.count() == 3000 and get_max_partition_fraction(joined_df) < 0.6


def test_row_number_splits_duplicate_rows_across_partitions(lopsided):
    numbered_df = with_row_number(
        lopsided, ["src"], ["dst"], find_hot_keys(lopsided, ["src"])
    )
    assert collect_sorted_rows(numbered_df.filter("src = 1"), "position") == [
        (position,) for position in range(1, 2701)
    ]
    assert "_range" in get_physical_plan(numbered_df)


def test_hot_key_count_is_bounded(skewed_spark):
    df = skewed_spark.range(10 * (MAX_HOT_KEYS + 50)).selectExpr("id div 10 AS key")
    hot_keys = find_hot_keys(df, ["key"])
    assert len(hot_keys.hashes) == MAX_HOT_KEYS
    assert skew_aware_join(df, df.distinct(), ["key"], hot_keys).count() == df.count()


def test_blocked_join_emits_each_pair_once_across_partitions(spark):
    left_df, right_df = (
        spark.range(2002).selectExpr("id div 2000 AS key", f"id AS {side}")
        for side in "ab"
    )
    pairs_df = blocked_join(
        left_df, right_df.filter("b < 5 OR b = 2000"), "key", partitions=16
    )
    assert collect_sorted_rows(pairs_df, "a", "b") == [
        *itertools.product(range(2000), range(5)),
        (2000, 2000),
        (2001, 2000),
    ]
    assert get_max_partition_fraction(pairs_df) < 0.5


def test_running_totals_continue_across_range_partitions(skewed_spark):
    rows = [
        (group, step)
        for group, size in ((None, 40), (1, 1), (2, 90), (3, 2))
        for step in range(size)
    ]
    steps_df = create_literal_df(skewed_spark, "owner int, step int", rows)
    totals_df = with_running_totals(steps_df, ["owner"], ["step"], total=F.col("step"))
    assert collect_sorted_rows(totals_df) == [
        (group, step, step * (step + 1) // 2) for group, step in rows
    ]


def test_skew_aware_totals_match_window_aggregates(skewed_spark):
    group_sizes = {None: 40, 1: 1, 2: 90, 3: 2}
    rows = [
        (group, step) for group, size in group_sizes.items() for step in range(size)
    ]
    steps_df = create_literal_df(skewed_spark, "owner int, step int", rows)
    hot_keys = find_hot_keys(steps_df, ["owner"])
    running_totals_df = with_skew_aware_running_totals(
        steps_df, ["owner"], ["step"], hot_keys, total=F.col("step")
    )
    result_df = with_group_totals(
        running_totals_df, ["owner"], hot_keys, size=F.count("*")
    )
    assert collect_sorted_rows(result_df) == [
        (group, step, step * (step + 1) // 2, group_sizes[group])
        for group, step in rows
    ]
    assert get_max_partition_fraction(result_df) < 0.5

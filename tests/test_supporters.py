"""Tests that graphs too large for one task yield the same sketches as small graphs while shuffling far less data."""

import random
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ranktide import Graph
from ranktide.operators.estimates import estimate_supporters
from ranktide.plans import scratch
from ranktide.plans.loop import _LOOP_SETTINGS
from ranktide.plans.sizing import TASK_ROWS_SETTING
from ranktide.plans.sketches import SketchLoop, pack, unpack
from ranktide.plans.skew import HOT_KEY_ROWS_SETTING
from ranktide.session import SHUFFLE_CLEANUP_SETTINGS, clone_session
from tests.brute_force import SmallGraph, compute_distances
from tests.comparing import by_id, create_edges_df, collect_sorted_rows


def session_with_task_size(spark, rows_per_task, hot_key_rows=100_000):
    """Return a cloned session that treats tables with more than `rows_per_task` rows as large."""
    settings = {
        TASK_ROWS_SETTING: rows_per_task,
        HOT_KEY_ROWS_SETTING: hot_key_rows,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    return clone_session(spark, {key: str(value) for key, value in settings.items()})


def generate_random_links(num_pages, num_links):
    rng = random.Random(3)
    return [
        (rng.randint(1, num_pages), rng.randint(1, num_pages)) for _ in range(num_links)
    ]


def list_shuffle_files(spark):
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


def test_three_hops_shuffle_few_bytes_per_link(spark, monkeypatch):
    graph = Graph.simple(
        create_edges_df(
            session_with_task_size(spark, 5000), generate_random_links(5000, 35_000)
        )
    )
    # Keep shuffle files on disk by disabling the loop's cleanup and retaining references to the materialized plans.
    retained_dfs = []
    with_totals = scratch.with_totals
    monkeypatch.setattr(
        scratch, "with_totals", lambda df: retained_dfs.append(df) or with_totals(df)
    )
    monkeypatch.setattr(
        "ranktide.plans.loop._LOOP_SETTINGS",
        _LOOP_SETTINGS | dict.fromkeys(SHUFFLE_CLEANUP_SETTINGS, "false"),
    )
    existing_files = list_shuffle_files(spark)
    supporters_df = estimate_supporters(graph)
    assert supporters_df.toArrow().num_rows == 3 * graph.vertex_count
    assert (
        0
        < sum(
            path.stat().st_size for path in list_shuffle_files(spark) - existing_files
        )
        / graph.link_count
        < 130
    )


@pytest.mark.parametrize(
    ("id_type", "max_hops"), [("bigint", 4), ("string", 2), ("int", 1)]
)
def test_blockwise_supporter_counts_are_exact_at_low_cardinality(
    spark, id_type, max_hops
):
    links = [
        *generate_random_links(40, 50),
        *((page, 1) for page in range(2, 30)),
        *((2, page) for page in range(20, 40)),
    ]
    links += [(1, 2), (41, 41)]
    edges_df = create_edges_df(
        session_with_task_size(spark, 30, hot_key_rows=8), links
    ).distinct()
    graph = Graph.from_links(
        edges_df.selectExpr(
            f"{id_type}(src) AS src", f"{id_type}(nullif(dst, src)) AS dst"
        )
    )
    reference = SmallGraph(links)
    expected = [
        (
            page,
            hops,
            sum(
                0 < distance <= hops
                for distance in compute_distances(reference.sources, page).values()
            ),
        )
        for page in reference.ids
        for hops in range(1, max_hops + 1)
    ]
    supporters_df = estimate_supporters(graph, max_hops)
    assert graph.hot_targets and supporters_df.sparkSession is graph.spark
    assert (
        collect_sorted_rows(supporters_df.withColumn("id", F.col("id").cast("bigint")))
        == expected
    )


@pytest.mark.parametrize("hot_key_rows", [1, 100])
def test_handles_blocks_without_links_or_vertices(spark, hot_key_rows):
    graph = Graph.from_edges(
        create_edges_df(
            session_with_task_size(spark, 1, hot_key_rows), [(1, 3), (2, 3)]
        )
    )
    assert collect_sorted_rows(estimate_supporters(graph, 2)) == [
        (1, 1, 0),
        (1, 2, 0),
        (2, 1, 0),
        (2, 2, 0),
        (3, 1, 2),
        (3, 2, 2),
    ]


def test_merged_registers_match_hll_sketch_of_all_supporters(spark):
    links = [*generate_random_links(300, 3000), *((page, 1) for page in range(2, 200))]
    graph = Graph.simple(
        create_edges_df(session_with_task_size(spark, 1000, hot_key_rows=100), links)
    )
    one_hop_df = graph.links.union(graph.vertices.select("id", "id"))
    two_hop_df = one_hop_df.toDF("src", "via").join(one_hop_df.toDF("via", "id"), "via")
    expected = by_id(
        two_hop_df.groupBy("id").agg(F.hll_sketch_agg("src", 6).alias("sketch")),
        "sketch",
    )
    with SketchLoop(graph, 6) as loop:
        actual = by_id(loop.advance(loop.cut(loop.first()).frame), "sketch")
    assert actual.keys() == expected.keys() and min(map(len, expected.values())) > 64
    assert all(sketch[-64:] == expected[page][-64:] for page, sketch in actual.items())


@pytest.mark.parametrize("bits", [4, 9, 12])
def test_pack_compresses_sketches_losslessly(spark, bits):
    members_df = spark.range(200).selectExpr(
        "id", "explode(sequence(0, int(pow(1.045, id * 77 % 200)))) AS member"
    )
    sketch_agg = F.hll_sketch_agg(
        F.when(F.col("member") > 1, F.xxhash64("id", "member")), bits
    )
    sketches = pa.array(
        by_id(
            members_df.groupBy("id").agg(sketch_agg.alias("sketch")), "sketch"
        ).values()
    )
    for batch in (sketches, sketches[5:6], sketches[70:90]):
        assert unpack(pack(batch, bits), bits).equals(batch)
    assert len(pack(sketches, bits)) < 0.5 * sketches.nbytes

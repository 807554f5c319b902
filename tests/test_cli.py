"""Tests for the command-line interface."""

import pytest

from ranktide import read_adjacency
from ranktide.cli import main
from ranktide.jobs.published_ranks import ServingTable
from ranktide.sources.versions import VersionedFolder
from ranktide.streaming.adjacency import VertexInflow
from tests.comparing import by_id


def test_rank_adjacency_and_rank_edges_produce_same_ranks(spark, tmp_path, capsys):
    for command in (
        "export-chains 2 0.25 {0}/graph",
        "rank-adjacency 2 {0}/graph {0}/state {0}/text --strict",
        "import-adjacency {0}/graph {0}/tables",
        "rank-edges {0}/tables/edges 2 {0}/tuples",
        "load-run 2025-01-06 {0}/tuples {0}/runs",
        "stream inflow {0}/graph {0}/live",
    ):
        main(command.format(tmp_path).split())
    ranks_from_edges = by_id(
        ServingTable(spark, f"{tmp_path}/runs/current").read(), "rank"
    )
    assert by_id(read_adjacency(spark, f"{tmp_path}/text"), "rank") == pytest.approx(
        ranks_from_edges
    )
    assert by_id(VertexInflow(spark, "", f"{tmp_path}/live").result(), "inflow") == {
        0: 0.5,
        2: 0.25,
        4: 0.25,
    }
    assert "vertices=4, total_rank=1.0" in capsys.readouterr().out


def test_query_result_is_published_as_table(spark, awkward_dir, tmp_path):
    main(["query", "graph_profile", awkward_dir, str(tmp_path)])
    assert VersionedFolder(spark, str(tmp_path)).read().first().null_rows == 4


@pytest.mark.parametrize(
    "command", ["", "rank-chains 3 1", "rank-chains -3 1 out", "query unknown data out"]
)
def test_rejects_missing_or_invalid_arguments(command):
    with pytest.raises(SystemExit, match="2"):
        main(command.split())

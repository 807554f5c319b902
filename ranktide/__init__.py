"""Link analysis for large directed graphs on Spark DataFrames."""

from ranktide.jobs.edge_ranking import publish_edge_ranks
from ranktide.jobs.file_ranking import rank_adjacency_files
from ranktide.operators.graph import Graph
from ranktide.operators.ranking import rank, rank_from, rank_until_settled
from ranktide.plans.scratch import scratch_scope
from ranktide.session import build_session
from ranktide.sources.adjacency import read_adjacency, write_adjacency
from ranktide.sources.chains import chain_edges, chain_records
from ranktide.sources.rank_tuples import write_rank_tuples

__all__ = [
    "Graph",
    "build_session",
    "chain_edges",
    "chain_records",
    "publish_edge_ranks",
    "rank",
    "rank_adjacency_files",
    "rank_from",
    "rank_until_settled",
    "read_adjacency",
    "scratch_scope",
    "write_adjacency",
    "write_rank_tuples",
]

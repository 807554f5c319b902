"""Command-line interface. Each command runs a job on the given paths and prints its report on completion."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranktide import queries
from ranktide.functions.damping import DAMPING
from ranktide.jobs import conversions, edge_ranking, file_ranking
from ranktide.jobs.published_ranks import RankHistory, ServingTable
from ranktide.plans.scratch import scratch_scope
from ranktide.session import build_session, clone_session
from ranktide.sources.text import RankTotals
from ranktide.sources.versions import VersionedFolder, resolve_current_path
from ranktide.streaming.activity import HourlyChurn, InlinkBursts, WindowedJob
from ranktide.streaming.adjacency import AdjacencyIngest, VertexInflow
from ranktide.streaming.live_graph import LiveDegrees, RankRefresh

_STREAMS = {
    "adjacency": AdjacencyIngest,
    "inflow": VertexInflow,
    "degrees": LiveDegrees,
    "ranks": RankRefresh,
    "churn": HourlyChurn,
    "bursts": InlinkBursts,
}


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions in the ``queries`` package, keyed by name."""
    module_names = {
        module.name for module in pkgutil.iter_modules(queries.__path__)
    } - {"inputs", "sql_parts"}
    modules = [
        importlib.import_module(f"{queries.__name__}.{name}")
        for name in sorted(module_names)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(resolve_current_path(spark, path))


def _current_table_paths(
    spark: SparkSession, output: str, *tables: str
) -> dict[str, str]:
    """Return the current data path of each given table under ``output``."""
    return {table: resolve_current_path(spark, f"{output}/{table}") for table in tables}


def _rank_edges(
    spark: SparkSession,
    edges: str,
    iterations: int,
    output: str,
    vertices: str | None,
    weight: str | None,
    damping: float,
    strict: bool,
) -> RankTotals:
    """Run PageRank on a Parquet edge table from uniform initial ranks and publish (id,rank) text."""
    vertices_df = _table(spark, vertices) if vertices else None
    return edge_ranking.publish_edge_ranks(
        _table(spark, edges),
        iterations,
        output,
        vertices=vertices_df,
        weight=weight,
        damping=damping,
        strict=strict,
    )


def _export_adjacency(spark: SparkSession, edges: str, output: str) -> RankTotals:
    """Write a Parquet edge table as adjacency text with uniform ranks."""
    return conversions.export_adjacency(_table(spark, edges), output)


def _import_adjacency(
    spark: SparkSession, source: str, output: str, strict: bool
) -> dict[str, str]:
    """Load adjacency text into tables of records and edges."""
    conversions.import_adjacency(spark, source, output, strict)
    return _current_table_paths(spark, output, "records", "edges", "quarantine")


def _load_run(
    spark: SparkSession, run_date: date, source: str, output: str
) -> dict[str, str]:
    """Load a published run of (id,rank) text into the rank history and upsert it into the serving table."""
    RankHistory(spark, f"{output}/history").load(run_date, source)
    ServingTable(spark, f"{output}/current").upsert(run_date, source)
    return _current_table_paths(
        spark, output, f"history/run_date={run_date}", "current"
    )


def _stream(
    spark: SparkSession,
    stream: str,
    source: str,
    output: str,
    edges: str | None,
    interval: str | None,
    horizon: str | None,
    partitions: int | None,
) -> None:
    """Run a streaming job on files arriving in a directory."""
    job_cls = _STREAMS[stream]
    if partitions:
        spark = clone_session(spark, {"spark.sql.shuffle.partitions": str(partitions)})
    job = (
        job_cls(spark, source, output, horizon)
        if issubclass(job_cls, WindowedJob)
        else job_cls(spark, source, output)
    )
    if edges and isinstance(job, LiveDegrees | RankRefresh):
        job.store.create(_table(spark, edges))
    job.start(interval).awaitTermination()


def _query(
    spark: SparkSession, query: str, data_dir: str, output: str
) -> dict[str, int | str]:
    """Run a built-in query on a directory of Parquet tables and publish the result as a table."""
    return VersionedFolder(spark, output).publish(
        all_queries()[query](spark, data_dir), rows=F.count("*")
    )


def _whole_number(text: str) -> int:
    if not text.isdecimal():
        raise argparse.ArgumentTypeError(f"{text} is not a whole number of 0 or more")
    return int(text)


_COMMANDS = {
    "rank-chains": (edge_ranking.publish_chain_ranks, "k iterations output"),
    "export-chains": (conversions.export_chains, "k rank output"),
    "rank-edges": (
        _rank_edges,
        "edges iterations output --vertices --weight --damping --strict",
    ),
    "rank-adjacency": (
        file_ranking.rank_adjacency_files,
        "iterations source intermediate output --vertex-count --damping --strict --self-contained",
    ),
    "propagate": (
        file_ranking.propagate_files,
        "source intermediate --damping --strict",
    ),
    "extend": (file_ranking.extend_run, "iterations state output"),
    "finalize": (file_ranking.finalize_state, "state output --damping"),
    "resume": (
        file_ranking.resume_sharded_run,
        "iterations state intermediate output --damping --self-contained",
    ),
    "export-adjacency": (_export_adjacency, "edges output"),
    "import-adjacency": (_import_adjacency, "source output --strict"),
    "load-run": (_load_run, "run_date source output"),
    "stream": (
        _stream,
        "stream source output --edges --interval --horizon --partitions",
    ),
    "query": (_query, "query data_dir output"),
}


def _build_parser() -> argparse.ArgumentParser:
    argument_specs = {
        "k": {
            "type": _whole_number,
            "help": "number of chains, and of vertices in each",
        },
        "iterations": {"type": _whole_number, "help": "number of iterations"},
        "rank": {"type": float, "help": "starting rank of every vertex"},
        "source": {"help": "input file or folder"},
        "edges": {"help": "Parquet table with the columns src and dst"},
        "vertices": {"help": "Parquet table whose id column lists further vertices"},
        "weight": {"help": "column of the edge table that weighs each link"},
        "state": {"help": "folder with the saved iterations of a run"},
        "intermediate": {"help": "folder for the state of every iteration"},
        "output": {"help": "folder to publish to"},
        "damping": {
            "type": float,
            "default": DAMPING,
            "help": "probability of following a link",
        },
        "vertex-count": {
            "type": _whole_number,
            "help": "use this N instead of counting the vertices",
        },
        "strict": {
            "action": "store_true",
            "help": "fail on any unusable line or weight",
        },
        "self-contained": {
            "action": "store_true",
            "help": "save the links with every iteration, not just once",
        },
        "run_date": {
            "type": date.fromisoformat,
            "help": "date of the run, as YYYY-MM-DD",
        },
        "stream": {"choices": _STREAMS},
        "interval": {
            "help": "keep running and look for files this often, such as '1 minute'"
        },
        "horizon": {
            "help": "for churn and bursts: close windows after this long, such as '14 days'"
        },
        "partitions": {
            "type": _whole_number,
            "help": "partitions of the state, which the first run fixes for good",
        },
        "query": {
            "choices": sorted(all_queries()),
            "metavar": "query",
            "help": "one of: %(choices)s",
        },
        "data_dir": {"help": "folder of Parquet tables"},
    }
    parser = argparse.ArgumentParser(
        prog="ranktide", description="Link analysis on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, usage) in _COMMANDS.items():
        summary = inspect.getdoc(job).splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        for argument in usage.split():
            subparser.add_argument(
                argument, **argument_specs[argument.removeprefix("--")]
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job. Any failure exits the process with an error."""
    arguments = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ranktide").setLevel(logging.INFO)
    spark = build_session()
    with scratch_scope(spark):
        report = arguments.pop("job")(spark, **arguments)
    if report is not None:
        print(report)

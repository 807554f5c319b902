"""CLI for the training data operators: ``python -m ranktide.llm <job> <data_dir> <output>``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranktide.llm import queries
from ranktide.llm.tokens.encoding import Vocabulary
from ranktide.llm.tokens.packing import pack_documents
from ranktide.llm.tokens.rollup import TokenRollup, count_tokens
from ranktide.llm.tokens.store import write_token_store
from ranktide.plans.scratch import scratch_scope
from ranktide.session import build_session
from ranktide.sources.tables import read_table
from ranktide.sources.versions import VersionedFolder, resolve_current_path

_REPORTS = {
    "extract": queries.main_texts,
    "quality": queries.quality_scores,
    "hosts": queries.host_verdicts,
    "toxicity": queries.toxicity_scores,
    "exact-duplicates": queries.exact_duplicate_groups,
    "near-duplicates": queries.near_duplicate_groups,
    "mix": queries.mixed_documents,
}


def _publish(result: DataFrame, output_dir: str) -> object:
    return VersionedFolder(result.sparkSession, output_dir).publish(
        result, rows=F.count("*")
    )


def _pack_sequences(
    docs: DataFrame, vocabulary: Vocabulary, arguments: argparse.Namespace
) -> object:
    """Publish the packed training sequences with their token ids."""
    return _publish(pack_documents(docs, vocabulary), arguments.output)


def _store_tokens(
    docs: DataFrame, vocabulary: Vocabulary, arguments: argparse.Namespace
) -> object:
    """Write the corpus as compressed planes of token ids."""
    write_token_store(docs, arguments.output, vocabulary)
    return {
        "index": resolve_current_path(docs.sparkSession, f"{arguments.output}/index")
    }


def _count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, arguments: argparse.Namespace
) -> object:
    """Add the documents to the token totals in the output folder, once per data folder."""
    rollup = TokenRollup(docs.sparkSession, arguments.output)
    is_new_batch = rollup.commit(
        arguments.data_dir, inserted=count_tokens(docs, vocabulary)
    )
    return {
        "new_batch": is_new_batch,
        "all_tokens": rollup.totals().agg(F.sum("n_tokens")).first()[0],
    }


_TOKEN_JOBS = {
    "pack": _pack_sequences,
    "store-tokens": _store_tokens,
    "count-tokens": _count_tokens,
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ranktide.llm", description="Training data on Spark."
    )
    subparsers = parser.add_subparsers(required=True, dest="job", metavar="job")
    for name, job in (_REPORTS | _TOKEN_JOBS).items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(job), description=inspect.getdoc(job)
        )
        subparser.add_argument(
            "data_dir",
            help="folder with the Parquet tables documents, labels and pages",
        )
        subparser.add_argument("output", help="folder to publish to")
        if name in _TOKEN_JOBS:
            subparser.add_argument(
                "--tokenizer",
                help="tokenizer file; by default the byte-level one in $TOKENIZER_DIR",
            )
    return parser


def _run(spark: SparkSession, arguments: argparse.Namespace) -> object:
    if arguments.job in _REPORTS:
        return _publish(
            _REPORTS[arguments.job](spark, arguments.data_dir), arguments.output
        )
    docs = read_table(spark, arguments.data_dir, "documents")
    return _TOKEN_JOBS[arguments.job](
        docs, Vocabulary.load(arguments.tokenizer), arguments
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and print its report."""
    arguments = _build_parser().parse_args(argv)
    spark = build_session()
    with scratch_scope(spark):
        print(_run(spark, arguments))


if __name__ == "__main__":
    main()

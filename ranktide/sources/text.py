"""Read and write directories of UTF-8 text files as DataFrames with one row per line."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ranktide.functions.columns import sum_if, sum_or_zero
from ranktide.functions.lines import SENTINEL
from ranktide.plans.scratch import new_scratch_path, with_totals
from ranktide.sources.versions import VersionedFolder, resolve_current_path


class RankTotals(NamedTuple):
    """The vertex count, total rank and output path of written rank files. Totals exclude the sentinel."""

    vertices: int
    total_rank: float
    path: str


def _load_files(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    return spark.read.load(
        resolve_current_path(spark, path), file_format, recursiveFileLookup=True
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(file_name, line_text)`` from a file, a plain directory, or a versioned directory's latest version."""
    return _load_files(spark, path, "text").selectExpr(
        "_metadata.file_path AS file_name", "value AS line_text"
    )


class ListingSummary(NamedTuple):
    """A ``digest`` that changes when a file is added, removed or rewritten, and the ``size`` of all files in bytes."""

    digest: int
    size: int


def summarize_files(spark: SparkSession, path: str) -> ListingSummary:
    """Compute the metadata digest and total size of the files under ``path`` without opening them."""
    digest = F.zeroifnull(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
    return ListingSummary(
        *_load_files(spark, path, "binaryFile")
        .agg(digest, sum_or_zero("length"))
        .first()
    )


def write_lines(
    lines: DataFrame, output_dir: str, partition_by: Sequence[str] = ()
) -> str:
    """Publish the ``line_text`` column unchanged, partitioned by ``partition_by``, and return the output path."""
    return VersionedFolder(lines.sparkSession, output_dir).publish(
        lines.select("line_text", *partition_by),
        file_format="text",
        partition_by=partition_by,
    )["path"]


def write_rank_lines(
    ranks: DataFrame, line_expr: Column, output_dir: str
) -> RankTotals:
    """Publish rows with ``id`` and ``rank`` as text formatted by ``line_expr``, computing totals during the write."""
    is_vertex = F.col("id") != SENTINEL
    observed_ranks, get_totals = with_totals(
        ranks, vertices=F.count_if(is_vertex), total_rank=sum_if(is_vertex, "rank")
    )
    path = write_lines(observed_ranks.select(line_expr.alias("line_text")), output_dir)
    return RankTotals(**get_totals(), path=path)


def unpack_lines(lines: DataFrame, partition_by: Sequence[str] = ()) -> str:
    """Write lines archived in a table back to text files in a scratch directory, and return its path."""
    scratch_dir = new_scratch_path(lines.sparkSession)
    lines.select("line_text", *partition_by).write.partitionBy(*partition_by).text(
        scratch_dir
    )
    return scratch_dir

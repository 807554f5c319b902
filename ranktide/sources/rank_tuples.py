"""Text format for published ranks: one ``(id,rank)`` line per vertex."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranktide.functions.lines import (
    SENTINEL,
    tuple_error,
    tuple_id,
    format_tuple_line,
    tuple_rank,
)
from ranktide.sources.text import RankTotals, read_lines, write_rank_lines


class ValidatedTuples(NamedTuple):
    """Validation result: the parsed ranks, and the malformed lines with their rejection ``reason``."""

    ranks: DataFrame
    rejects: DataFrame


def _parse(valid_lines: DataFrame, *extra_columns: str) -> DataFrame:
    line_text = F.col("line_text")
    return valid_lines.select(
        *extra_columns,
        tuple_id(line_text).alias("id"),
        tuple_rank(line_text).alias("rank")
    )


def parse_rank_tuples(lines: DataFrame, *run_columns: str) -> ValidatedTuples:
    """Parse a ``line_text`` column into one ``(id, rank, line_count)`` row per run and vertex.

    The sentinel is filtered out. Duplicate ids within a run resolve to their maximum rank.
    """
    validated_lines = lines.withColumn("reason", tuple_error(F.col("line_text")))
    ranks = (
        _parse(validated_lines.filter("reason IS NULL"), *run_columns)
        .filter(F.col("id") != SENTINEL)
        .groupBy(*run_columns, "id")
        .agg(F.max("rank").alias("rank"), F.count("*").alias("line_count"))
    )
    return ValidatedTuples(ranks, validated_lines.filter("reason IS NOT NULL"))


def read_written_tuples(spark: SparkSession, path: str) -> DataFrame:
    """Read ``write_rank_tuples`` output as one ``(id, rank)`` row per line, without validation or a shuffle."""
    return _parse(read_lines(spark, path))


def write_rank_tuples(ranks: DataFrame, output_dir: str) -> RankTotals:
    """Publish ``(id, rank)`` rows as text, one file per partition."""
    return write_rank_lines(
        ranks, format_tuple_line(F.col("id"), F.col("rank")), output_dir
    )

"""Adjacency list text format: one ``id,rank,link[,link...]`` line per vertex.

Each line parses to an ``(id, rank, links)`` record, with empty ``links`` for a dangling vertex.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranktide.functions.columns import max_or_zero
from ranktide.functions.lines import (
    SENTINEL,
    adjacency_error,
    adjacency_id,
    format_adjacency_line,
    adjacency_links,
    adjacency_rank,
)
from ranktide.plans.scratch import keep
from ranktide.plans.skew import (
    fits_broadcast,
    find_hot_keys_from_counts,
    skew_aware_join,
)
from ranktide.sources.text import RankTotals, read_lines, write_rank_lines
from ranktide.sources.versions import VersionedFolder

logger = logging.getLogger(__name__)

REJECT_REASONS = (
    "too_few_fields",
    "bad_id",
    "bad_rank",
    "bad_link",
    "misplaced_sentinel",
    "conflicting_id",
)

# Row size of the flagged id lookup, used to estimate its broadcast size.
_MARK_BYTES = 24


class RejectedLinesError(ValueError):
    """Raised when a strict read encounters invalid lines."""


class ValidatedAdjacency(NamedTuple):
    """Validation result: the valid records, and all input lines with a ``reason`` set on rejected ones."""

    records: DataFrame
    lines: DataFrame

    @property
    def rejects(self) -> DataFrame:
        """The lines that failed validation."""
        return self.lines.filter("reason IS NOT NULL")


def parse_records(valid_lines: DataFrame, *extra_columns: str) -> DataFrame:
    """``(id, rank, links, *others)`` for lines whose ``line_text`` is known to be well-formed."""
    line_text = F.col("line_text")
    return valid_lines.select(
        adjacency_id(line_text).alias("id"),
        adjacency_rank(line_text).alias("rank"),
        adjacency_links(line_text).alias("links"),
        *extra_columns,
    )


def split_malformed(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the input into well-formed lines and malformed lines with a rejection ``reason``."""
    validated_lines = lines.withColumn("reason", adjacency_error(F.col("line_text")))
    return validated_lines.filter("reason IS NULL").drop(
        "reason"
    ), validated_lines.filter("reason IS NOT NULL")


def validate_adjacency(lines: DataFrame) -> ValidatedAdjacency:
    """Validate a DataFrame with a ``line_text`` column. Never raises on invalid data.

    Identical lines are deduplicated. An id with conflicting well-formed lines produces no record, because
    there is no way to tell which line is correct.

    The first pass shuffles only ids, to flag those with a malformed line or multiple lines. Only their lines
    are compared. The remaining text is not shuffled if the flagged ids can be broadcast, and is shuffled once
    otherwise.
    """
    parse_error = adjacency_error(F.col("line_text"))
    # Key lines with an unparseable id by the sentinel, which no valid line uses as its id.
    keyed_lines = lines.withColumn(
        "id", F.coalesce(adjacency_id(F.col("line_text")), F.lit(SENTINEL))
    )
    counts_by_id = keyed_lines.groupBy("id").agg(
        F.count("*").alias("lines"), F.count(parse_error).alias("faults")
    )
    flagged_ids = keep(
        counts_by_id.filter("lines > 1 OR faults > 0"),
        count=F.count("*"),
        most_lines=max_or_zero("lines"),
    )
    null_reason = F.lit(None).cast("string").alias("reason")
    if not flagged_ids.totals["count"]:
        return ValidatedAdjacency(parse_records(lines), lines.select("*", null_reason))

    hot_keys = find_hot_keys_from_counts(
        flagged_ids.frame, ["id"], "lines", flagged_ids.totals["most_lines"]
    )
    flags = flagged_ids.frame.selectExpr("id", "true AS is_doubtful")
    if fits_broadcast(lines.sparkSession, _MARK_BYTES * flagged_ids.totals["count"]):
        lines_with_flags = keyed_lines.join(F.broadcast(flags), "id", "left")
    else:
        lines_with_flags = keep(
            skew_aware_join(keyed_lines, flags, ["id"], hot_keys, "left")
        ).frame
    clean_lines = lines_with_flags.filter("is_doubtful IS NULL")
    flagged_lines = keep(
        lines_with_flags.filter("is_doubtful").withColumn("fault", parse_error)
    ).frame
    deduped_lines = (
        flagged_lines.filter("fault IS NULL")
        .groupBy("id")
        .agg(
            F.min("line_text").alias("line_text"),
            (F.min("line_text") != F.max("line_text")).alias("conflicting"),
        )
    )
    reason = F.coalesce("fault", F.when(F.col("conflicting"), "conflicting_id")).alias(
        "reason"
    )
    validated_lines = skew_aware_join(
        flagged_lines, deduped_lines.drop("line_text"), ["id"], hot_keys, "left"
    ).select(*lines.columns, reason)
    accepted_lines = clean_lines.select("line_text").union(
        deduped_lines.filter("NOT conflicting").select("line_text")
    )
    return ValidatedAdjacency(
        parse_records(accepted_lines),
        clean_lines.select(*lines.columns, null_reason).union(validated_lines),
    )


def quarantine_lines(rejects: DataFrame, quarantine_dir: str) -> dict[str, int]:
    """Publish rejected lines as a table and return the count per rejection reason."""
    count_exprs = {
        reason: F.count_if(F.col("reason") == reason) for reason in REJECT_REASONS
    }
    counts = VersionedFolder(rejects.sparkSession, quarantine_dir).publish(
        rejects, **count_exprs
    )
    logger.info("Quarantined adjacency lines in %s: %s", counts.pop("path"), counts)
    return counts


def read_adjacency(
    spark: SparkSession, path: str, quarantine: str | None = None, strict: bool = False
) -> DataFrame:
    """Read and validate adjacency records from a text file or directory.

    Rejected lines are written to the ``quarantine`` directory. If ``strict`` is set or no quarantine
    directory is given, any rejected line raises ``RejectedLinesError``.
    """
    validation = validate_adjacency(read_lines(spark, path))
    if quarantine is not None:
        quarantine_lines(validation.rejects, quarantine)
    if strict or quarantine is None:
        reject_summary = (
            validation.rejects.groupBy("reason")
            .agg(F.count("*"), F.min("file_name"))
            .collect()
        )
        if reject_summary:
            details = "; ".join(
                f"{count} {reason}, as in {file_name}"
                for reason, count, file_name in sorted(reject_summary)
            )
            raise RejectedLinesError(f"Unusable adjacency lines: {details}")
    return validation.records


def read_written_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """Read ``write_adjacency`` output as one record per line, without validation or a shuffle."""
    return parse_records(read_lines(spark, path))


def write_adjacency(records: DataFrame, output_dir: str) -> RankTotals:
    """Publish records as adjacency text that can be read back as input. Preserves link order."""
    return write_rank_lines(
        records,
        format_adjacency_line(F.col("id"), F.col("rank"), F.col("links")),
        output_dir,
    )

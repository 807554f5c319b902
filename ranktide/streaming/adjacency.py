"""Streaming jobs that process adjacency lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranktide.functions.lines import SENTINEL
from ranktide.sources.adjacency import parse_records, split_malformed
from ranktide.sources.tables import SCHEMAS
from ranktide.sources.versions import IncrementalTable
from ranktide.streaming.job import FileStreamJob


def _get_latest_records(records: DataFrame) -> DataFrame:
    latest_record = F.max_by(F.struct("rank", "links", "line_id"), "line_id")
    return (
        records.groupBy("id")
        .agg(latest_record.alias("newest"))
        .select("id", "newest.*")
    )


def _sum_inflow(shares: DataFrame) -> DataFrame:
    return shares.groupBy("id").agg(
        F.sum("contributions").alias("contributions"), F.sum("inflow").alias("inflow")
    )


class AdjacencyIngest(FileStreamJob):
    """Upserts one record per vertex, keeping the well-formed line with the highest ``line_id``."""

    schema = SCHEMAS["adjacency_lines"]

    def __init__(self, spark: SparkSession, source: str, folder: str) -> None:
        super().__init__(spark, source, folder)
        self.quarantine = IncrementalTable(
            spark, f"{folder}/quarantine", f"{self.schema}, reason string"
        )
        self._records = IncrementalTable(
            spark,
            f"{folder}/records",
            "id bigint, rank double, links array<bigint>, line_id bigint",
            _get_latest_records,
        )

    def apply_batch(self, batch_df: DataFrame, label: str) -> None:
        valid_df, malformed_df = split_malformed(batch_df)
        self.quarantine.add(malformed_df, label)
        self._records.add(parse_records(valid_df, "line_id"), label)

    def result(self) -> DataFrame:
        """``(id, rank, links, line_id)``."""
        return self._records.read()


class VertexInflow(FileStreamJob):
    """Sums rank contributions per vertex from incoming text files. Dangling vertices contribute to the sentinel."""

    file_format = "text"
    schema = "line_text string"

    def __init__(self, spark: SparkSession, source: str, folder: str) -> None:
        super().__init__(spark, source, folder)
        self._sums = IncrementalTable(
            spark,
            f"{folder}/inflow",
            "id bigint, contributions bigint, inflow double",
            _sum_inflow,
        )

    def apply_batch(self, batch_df: DataFrame, label: str) -> None:
        valid_df, _ = split_malformed(batch_df)
        contributions_df = (
            parse_records(valid_df)
            .withColumn("inflow", F.col("rank") / F.greatest(F.size("links"), F.lit(1)))
            .select(
                F.explode_outer("links").alias("id"),
                F.lit(1).alias("contributions"),
                "inflow",
            )
            .fillna(SENTINEL, ["id"])
        )
        self._sums.add(contributions_df, label)

    def result(self) -> DataFrame:
        """Return per-vertex totals as ``(id, contributions, inflow)``."""
        return self._sums.read()

"""Streaming jobs that apply link changes to a stored graph and update its degrees and ranks.

Initialise a job's edge table with ``job.store.create(edges)`` before the first run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranktide.jobs.link_updates import LinkStore
from ranktide.operators.changes import change_sort_key, deciding_changes, split_changes
from ranktide.operators.graph import PAIR, degrees
from ranktide.operators.ranking import rank
from ranktide.plans.sizing import with_small_tasks
from ranktide.sources.tables import SCHEMAS
from ranktide.sources.versions import IncrementalTable, VersionedFolder
from ranktide.streaming.job import FileStreamJob

_DEGREE_METRICS = ("out_degree", "in_degree", "first_out_degree", "batches")


def _sum_degrees(rows: DataFrame) -> DataFrame:
    return rows.groupBy("id").agg(
        *(F.sum(metric).alias(metric) for metric in _DEGREE_METRICS)
    )


class LiveDegrees(FileStreamJob):
    """Maintains each page's in-degree and out-degree by summing per-batch deltas."""

    schema = SCHEMAS["link_changes"]

    def __init__(self, spark: SparkSession, source: str, folder: str) -> None:
        super().__init__(spark, source, folder)
        self.store = LinkStore(spark, f"{folder}/links")
        degree_schema = ", ".join(f"{name} bigint" for name in ("id", *_DEGREE_METRICS))
        self._degrees = IncrementalTable(
            spark, f"{folder}/degrees", degree_schema, _sum_degrees
        )

    def apply_batch(self, batch_df: DataFrame, label: str) -> None:
        initial_df = with_small_tasks(
            degrees(self.store.starting_pairs(), weight="copies")
        )
        self._degrees.add(
            initial_df.selectExpr(
                "*", "out_degree AS first_out_degree", "0L AS batches"
            ),
            "start",
        )
        # Write degrees before merging links: a replayed batch must be compared with the pre-batch link state.
        deltas_df = degrees(self._links_gained(batch_df), weight="gained")
        self._degrees.add(
            deltas_df.selectExpr("*", "0L AS first_out_degree", "1L AS batches"), label
        )
        self.store.merge(batch_df, label)

    def _links_gained(self, batch_df: DataFrame) -> DataFrame:
        """Return link count deltas as ``(src, dst, gained)``. A change older than the stored one has a zero delta."""
        valid_df, _ = split_changes(batch_df)
        incoming_df = deciding_changes(valid_df).select(
            *PAIR, change_sort_key().alias("arriving")
        )
        # The large tables are bucketed on the join key, so only the batch's pairs are shuffled.
        stored_df = self.store.decisions.read(matching=incoming_df)
        initial_df = self.store.starting_pairs().join(
            incoming_df.hint("shuffle_hash"), PAIR, "left_semi"
        )
        count_after = (F.greatest("arriving", "decided")["change_kind"] == "add").cast(
            "bigint"
        )
        count_before = F.coalesce(
            (F.col("decided.change_kind") == "add").cast("bigint"), "copies", F.lit(0)
        )
        return (
            incoming_df.join(
                stored_df.select(*PAIR, change_sort_key().alias("decided")),
                PAIR,
                "left",
            )
            .join(initial_df, PAIR, "left")
            .select(*PAIR, (count_after - count_before).alias("gained"))
        )

    def result(self) -> DataFrame:
        """Return ``(id, out_degree, in_degree, became_dangling)`` for pages referenced by a valid change."""
        affected_df = self._degrees.read().filter("batches > 0")
        return affected_df.selectExpr(
            "id",
            "out_degree",
            "in_degree",
            "first_out_degree > 0 AND out_degree = 0 AS became_dangling",
        )


class RankRefresh(FileStreamJob):
    """Recomputes ranks after every batch and publishes the full table as a new version."""

    schema = SCHEMAS["link_changes"]

    def __init__(
        self, spark: SparkSession, source: str, folder: str, iterations: int = 3
    ) -> None:
        super().__init__(spark, source, folder)
        self.store = LinkStore(spark, f"{folder}/links")
        self.publications = VersionedFolder(spark, f"{folder}/ranks")
        self._iterations = iterations

    def apply_batch(self, batch_df: DataFrame, label: str) -> None:
        self.store.merge(batch_df, label)
        if self.publications.latest(label) is None:
            self.publications.publish(
                rank(self.store.graph(), self._iterations).select("id", "rank"), label
            )

    def result(self) -> DataFrame:
        """Return ``(id, rank)`` from the latest published version."""
        return self.publications.read("id bigint, rank double")

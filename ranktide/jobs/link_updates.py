"""Incremental updates to a stored graph and its ranks from a link change feed."""

from pyspark.sql import DataFrame, SparkSession

from ranktide.functions.damping import DAMPING
from ranktide.operators.changes import (
    DECISION_SCHEMA,
    apply_changes,
    build_updated_graph,
    deciding_changes,
    split_changes,
    starting_pairs,
)
from ranktide.operators.graph import PAIR, Graph, is_link
from ranktide.operators.ranking import rank_from
from ranktide.plans.scratch import scratch_scope
from ranktide.plans.sizing import with_small_tasks, estimate_read_tasks
from ranktide.session import get_state_partitions
from ranktide.sources.buckets import BucketSpec
from ranktide.sources.tables import SCHEMAS
from ranktide.sources.versions import IncrementalTable, VersionedFolder

REJECTED_CHANGE_SCHEMA = f"{SCHEMAS['link_changes']}, reason string"


class LinkStore:
    """A merge-on-read edge table that supports batched inserts, updates and deletes.

    The base table is written once. The latest change for each modified pair is stored separately and joined
    at read time, so write cost scales with the batch size rather than the graph size. Deletes are retained
    as tombstones, which prevents a late-arriving, older ``add`` from restoring a link. The base table and the
    compacted changes are bucketed by ``(src, dst)``, so joins on that key do not shuffle them.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._start = VersionedFolder(spark, f"{path}/start")
        self.decisions = IncrementalTable(
            spark,
            f"{path}/decisions",
            DECISION_SCHEMA,
            deciding_changes,
            lookup_by=PAIR,
        )
        self.quarantine = IncrementalTable(
            spark, f"{path}/quarantine", REJECTED_CHANGE_SCHEMA
        )

    def create(self, edges: DataFrame) -> None:
        """Write the base edge table if it does not exist. The bucket count scales with the table size."""
        if self._start.latest() is None:
            buckets = BucketSpec(
                PAIR,
                max(
                    get_state_partitions(edges.sparkSession), estimate_read_tasks(edges)
                ),
            )
            self._start.publish(
                with_small_tasks(starting_pairs(edges)), buckets=buckets
            )

    def merge(self, changes: DataFrame, label: str) -> None:
        """Merge a batch of changes. Batches may arrive out of order, and replays are idempotent."""
        valid, invalid = split_changes(changes)
        self.quarantine.add(invalid, label)
        self.decisions.add(valid, label)

    def starting_pairs(self) -> DataFrame:
        """Return ``(src, dst, copies)`` from the base table. Rows with a null endpoint only declare a vertex."""
        return self._start.read_version(
            self._start.current_path(), "src bigint, dst bigint, copies bigint"
        )

    def links(self) -> DataFrame:
        """Return ``(src, dst, copies, last_change_id)`` for the currently linked pairs."""
        return apply_changes(
            self.starting_pairs().filter(is_link()), self.decisions.read()
        ).filter("copies > 0")

    def graph(self) -> Graph:
        """Return the current graph with all changes applied."""
        return build_updated_graph(self.starting_pairs(), self.decisions.read())


def refresh_ranks(
    edges: DataFrame,
    changes: DataFrame,
    ranks: DataFrame,
    iterations: int,
    output: str,
    damping: float = DAMPING,
) -> DataFrame:
    """Apply a change feed and rerank the graph, warm-starting from ``ranks`` to converge in fewer iterations.

    Publishes ``quarantine`` and ``ranks`` under ``output`` and returns the new ranks, which seed the next run.
    """
    spark = edges.sparkSession
    valid, invalid = split_changes(changes)
    VersionedFolder(spark, f"{output}/quarantine").publish(invalid)
    with scratch_scope(spark):
        graph = build_updated_graph(starting_pairs(edges), deciding_changes(valid))
        refreshed_ranks = rank_from(
            graph, ranks.select("id", "rank"), iterations, damping
        )
        return VersionedFolder(spark, f"{output}/ranks").replace(refreshed_ranks)

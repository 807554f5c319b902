"""A persisted history of link validity periods (SCD Type 2) that supports point-in-time reads of the graph."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranktide.jobs.link_updates import REJECTED_CHANGE_SCHEMA
from ranktide.operators.changes import DECISION_SCHEMA, change_sort_key, split_changes
from ranktide.operators.graph import PAIR, real_links
from ranktide.plans.ordering import with_row_number
from ranktide.plans.scratch import keep, scratch_scope
from ranktide.plans.skew import find_hot_keys
from ranktide.sources.versions import IncrementalTable

_PERIOD = [*PAIR, "period_no", "valid_from", "valid_to"]
_PERIOD_SCHEMA = "src bigint, dst bigint, period_no int, valid_from timestamp, valid_to timestamp, sign bigint"


class LinkHistory:
    """Tracks the contiguous validity periods of each ``(src, dst)`` pair, correcting them as late changes arrive.

    A change log is stored alongside the periods, with each initial link recorded as an ``add`` with a null
    timestamp. Each batch recomputes periods only for the affected pairs and writes the delta from the stored ones.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._log = IncrementalTable(
            spark,
            f"{path}/changes",
            DECISION_SCHEMA,
            _latest_change_per_timestamp,
            lookup_by=PAIR,
        )
        self._periods = IncrementalTable(
            spark, f"{path}/periods", _PERIOD_SCHEMA, _net_periods, lookup_by=PAIR
        )
        self.quarantine = IncrementalTable(
            spark, f"{path}/quarantine", REJECTED_CHANGE_SCHEMA
        )

    def create(self, edges: DataFrame) -> None:
        """Store the initial links, unless the history is already initialized."""
        with scratch_scope(self._spark):
            links = keep(real_links(edges).distinct()).frame
            null_timestamp = "timestamp(NULL)"
            self._log.start_with(
                links.selectExpr(*PAIR, null_timestamp, "bigint(NULL)", "'add'")
            )
            self._periods.start_with(
                links.selectExpr(*PAIR, "1", null_timestamp, null_timestamp, "1L")
            )

    def apply(self, changes: DataFrame, label: str) -> None:
        """Apply a batch of changes. Batches may arrive out of order, and replays are idempotent under any label."""
        valid, invalid = split_changes(changes)
        self.quarantine.add(invalid, label)
        self._log.add(valid, label)
        if not self._periods.has(label):
            with scratch_scope(self._spark):
                affected_pairs = keep(valid.select(*PAIR).distinct()).frame
                retractions = self._periods.read(matching=affected_pairs).withColumn(
                    "sign", F.lit(-1)
                )
                new_periods = build_link_periods(
                    self._log.read(matching=affected_pairs)
                ).withColumn("sign", F.lit(1))
                self._periods.add(retractions.unionByName(new_periods), label)

    def periods(self) -> DataFrame:
        """Return ``(src, dst, period_no, valid_from, valid_to)`` rows.

        ``valid_from`` is inclusive, ``valid_to`` is exclusive, and null means unbounded.
        """
        return self._periods.read().select(*_PERIOD)

    def links_at(self, as_of: datetime) -> DataFrame:
        """Return ``(src, dst)`` for the links that existed at the given timestamp."""
        is_outside = (F.col("valid_from") > as_of) | (F.col("valid_to") <= as_of)
        return self.periods().filter(~is_outside.eqNullSafe(True)).select(*PAIR)


def build_link_periods(changes: DataFrame) -> DataFrame:
    """Build validity periods from valid changes. Expects at most one change per pair and timestamp."""
    materialized = keep(changes, count=F.count("*"))
    hot_keys = find_hot_keys(materialized.frame, PAIR, materialized.totals["count"])
    numbered = with_row_number(materialized.frame, PAIR, ["changed_at"], hot_keys)
    is_add = F.col("change_kind") == "add"
    after_add = numbered.filter(is_add).selectExpr(
        *PAIR, "position + 1 AS position", "true AS was_linked"
    )
    transitions = numbered.join(after_add, [*PAIR, "position"], "left").filter(
        is_add == F.isnull("was_linked")
    )
    return (
        with_row_number(transitions.drop("position"), PAIR, ["changed_at"], hot_keys)
        .groupBy(*PAIR, F.expr("int((position + 1) DIV 2) AS period_no"))
        .agg(
            F.max(F.when(is_add, F.col("changed_at"))).alias("valid_from"),
            F.max(F.when(~is_add, F.col("changed_at"))).alias("valid_to"),
        )
    )


def _latest_change_per_timestamp(changes: DataFrame) -> DataFrame:
    latest_changes = changes.groupBy(*PAIR, "changed_at").agg(
        F.max(change_sort_key()).alias("last")
    )
    return latest_changes.select(*PAIR, "last.*")


def _net_periods(periods: DataFrame) -> DataFrame:
    return (
        periods.groupBy(*_PERIOD).agg(F.sum("sign").alias("sign")).filter("sign <> 0")
    )

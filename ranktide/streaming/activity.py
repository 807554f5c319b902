"""Streaming jobs that compute exact counts of link changes over event-time windows.

Deduplication state is held in Spark's state store, so the cost of a batch depends on its size, not on
how late its changes arrive.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ranktide.jobs.link_updates import REJECTED_CHANGE_SCHEMA
from ranktide.operators.changes import change_error, split_changes
from ranktide.plans.scratch import keep
from ranktide.session import get_state_partitions, clone_session
from ranktide.sources.tables import SCHEMAS
from ranktide.sources.versions import IncrementalTable
from ranktide.streaming.job import FileStreamJob

_MICROSECONDS_PER_HOUR = 3600 * 10**6

# The state has one row per counted change, so use RocksDB to keep it on disk instead of on the executor heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class WindowedJob(FileStreamJob):
    """Base class for stateful jobs windowed on ``changed_at``.

    Without a ``horizon``, arbitrarily late changes are counted and state is never evicted. A horizon such as
    ``"14 days"`` sets the watermark delay: windows that far behind the latest change are closed and evicted.
    The number of state ``partitions`` defaults to the session's and cannot change after the first run.
    """

    schema = SCHEMAS["link_changes"]

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        horizon: str | None,
        partitions: int | None,
    ) -> None:
        partition_conf = {
            "spark.sql.shuffle.partitions": str(
                partitions or get_state_partitions(spark)
            )
        }
        super().__init__(
            clone_session(spark, _STATE_DEFAULTS | spark.conf.getAll | partition_conf),
            source,
            folder,
        )
        self._horizon = horizon

    def within_horizon(self, valid_changes: DataFrame) -> DataFrame:
        """Apply a watermark on ``changed_at`` if the job has a horizon."""
        return (
            valid_changes.withWatermark("changed_at", self._horizon)
            if self._horizon
            else valid_changes
        )

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits state as the batch is evaluated, so materialise it exactly once, even if it is already written.
        materialised = keep(batch_df)
        super()._on_batch(materialised.frame, batch_id)
        materialised.release()


def _deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row in its first batch only. Unlike ``dropDuplicates``, this aggregates before the shuffle."""
    timestamped_df = stream_df.withColumn("batch_time", F.current_timestamp())
    flagged_df = timestamped_df.groupBy(*stream_df.columns).agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )
    return flagged_df.filter("is_new").drop("is_new")


def _sum_hourly_counts(counts: DataFrame) -> DataFrame:
    metrics = ("adds", "removes", "changed_sources")
    return counts.groupBy("hour_start").agg(
        *(F.sum(metric).alias(metric) for metric in metrics)
    )


def _merge_alerts(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("id", "window_start").agg(
        F.max("distinct_sources").alias("distinct_sources")
    )


class HourlyChurn(WindowedJob):
    """Counts distinct additions, removals and changed sources per UTC hour.

    Invalid changes, and those received more than ``max_delay_hours`` late, are quarantined in ``set_aside``.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        horizon: str | None = None,
        partitions: int | None = None,
        max_delay_hours: int = 24,
    ) -> None:
        super().__init__(spark, source, folder, horizon, partitions)
        self.set_aside = IncrementalTable(
            spark, f"{folder}/set_aside", REJECTED_CHANGE_SCHEMA
        )
        hour_schema = (
            "hour_start timestamp, adds bigint, removes bigint, changed_sources bigint"
        )
        self._hours = IncrementalTable(
            spark, f"{folder}/hours", hour_schema, _sum_hourly_counts
        )
        self._max_delay = max_delay_hours * _MICROSECONDS_PER_HOUR

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Return changes and sources deduplicated per hour, plus rejected changes with their ``reason``."""
        is_too_late = (
            F.unix_micros("received_at") - F.unix_micros("changed_at") > self._max_delay
        )
        valid_df, rejected_df = split_changes(
            stream_df, change_error().when(is_too_late, "too_late")
        )
        hourly_df = self.within_horizon(valid_df).withColumn(
            "hour", F.window("changed_at", "1 hour")
        )
        dedup_keys_df = hourly_df.selectExpr(
            "hour", "stack(2, change_kind, change_id, 'source', src) AS (kind, key)"
        )
        return (
            _deduplicate_stream(dedup_keys_df)
            .drop("key")
            .unionByName(rejected_df, allowMissingColumns=True)
        )

    def apply_batch(self, batch_df: DataFrame, label: str) -> None:
        rejected_df = batch_df.filter("reason IS NOT NULL")
        self.set_aside.add(
            rejected_df.select(*StructType.fromDDL(REJECTED_CHANGE_SCHEMA).names), label
        )
        counts = batch_df.filter("reason IS NULL").selectExpr(
            "hour.start AS hour_start",
            "int(kind = 'add') AS adds",
            "int(kind = 'remove') AS removes",
            "int(kind = 'source') AS changed_sources",
        )
        self._hours.add(counts, label)

    def result(self) -> DataFrame:
        """Return hourly counts as ``(hour_start, adds, removes, changed_sources)``."""
        return self._hours.read()


class InlinkBursts(WindowedJob):
    """Raises one alert per page and one-hour sliding window with new inlinks from at least ``min_sources`` pages."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        horizon: str | None = None,
        partitions: int | None = None,
        min_sources: int = 10,
    ) -> None:
        super().__init__(spark, source, folder, horizon, partitions)
        alert_schema = "id bigint, window_start timestamp, distinct_sources bigint"
        self._alerts = IncrementalTable(
            spark, f"{folder}/alerts", alert_schema, _merge_alerts
        )
        self._min_sources = min_sources

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Return alerts that are new or whose distinct source count has increased."""
        valid_df, _ = split_changes(stream_df)
        return (
            self.within_horizon(valid_df.filter("change_kind = 'add' AND src <> dst"))
            .select(F.window("changed_at", "60 minutes", "30 minutes"), "dst", "src")
            .dropDuplicates()
            .groupBy("window", "dst")
            .count()
            .filter(F.col("count") >= self._min_sources)
            .selectExpr(
                "dst AS id", "window.start AS window_start", "count AS distinct_sources"
            )
        )

    def apply_batch(self, batch_df: DataFrame, label: str) -> None:
        self._alerts.add(batch_df, label)

    def result(self) -> DataFrame:
        """Return alerts as ``(id, window_start, distinct_sources)``."""
        return self._alerts.read()

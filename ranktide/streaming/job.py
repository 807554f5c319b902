"""Base class for file-source streaming jobs with checkpointing and exactly-once batch processing."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ranktide.plans.ordering import split_into_batches
from ranktide.plans.scratch import scratch_scope


class FileStreamJob(ABC):
    """Reads the files that arrive in ``source`` and keeps tables under ``folder`` up to date.

    On restart, Spark replays the uncommitted batch under the same label. Tables skip labels they have
    already committed, so input is neither lost nor counted twice. The checkpoint is stored alongside
    the tables because the labels are derived from its batch IDs.
    """

    file_format = "parquet"
    schema: str

    def __init__(self, spark: SparkSession, source: str, folder: str) -> None:
        self.spark = spark
        self.source = source
        self.folder = folder

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Return the stream whose new and updated rows are passed to ``apply_batch``. Defaults to the input."""
        return stream_df

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, label: str) -> None:
        """Apply one micro-batch to the tables. Must be idempotent for a given label."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of its last completed batch."""

    def start(
        self, interval: str | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval``. Without one, process the available files and stop."""
        reader = self.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", "true"
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        writer = self.transform(
            reader.load(self.source, self.file_format)
        ).writeStream.outputMode("update")
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return (
            writer.option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._on_batch)
            .start()
        )

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.apply_batch(batch_df, f"batch-{batch_id}")

    def catch_up(self, files_per_batch: int | None = None) -> None:
        """Process all files that have arrived since the last run, blocking until done."""
        self.start(files_per_batch=files_per_batch).awaitTermination()

    def backfill(
        self, archive_df: DataFrame, arrival: Column, deliveries: int = 3
    ) -> None:
        """Replay an archived table in roughly equal batches, ordered by the numeric ``arrival`` column.

        The job stops after each batch and resumes from its checkpoint for the next.
        """
        columns = StructType.fromDDL(self.schema).names
        for batch_df in split_into_batches(archive_df, arrival, deliveries):
            batch_df.select(*columns).write.save(
                self.source, self.file_format, mode="append"
            )
            self.catch_up()

"""Tables loaded incrementally from published ``(id,rank)`` text files, one run at a time."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranktide.plans.filesystem import glob_paths
from ranktide.plans.scratch import keep
from ranktide.sources.rank_tuples import parse_rank_tuples
from ranktide.sources.text import read_lines
from ranktide.sources.versions import VersionedFolder

logger = logging.getLogger(__name__)


def list_run_folders(spark: SparkSession, folder: str) -> dict[date, str]:
    """Return the ``run_date=<date>`` subfolders of a folder, keyed by date, oldest first."""
    paths = glob_paths(spark, f"{folder}/run_date=*")
    return {date.fromisoformat(path.rpartition("=")[2]): path for path in paths}


def _read_run(
    spark: SparkSession, run_date: date, source_path: str, folder: str
) -> DataFrame:
    """Read a run as ``(run_date, id, rank, line_count)``, writing malformed lines to ``<folder>/quarantine``."""
    parsed = parse_rank_tuples(read_lines(spark, source_path))
    VersionedFolder(spark, f"{folder}/quarantine/run_date={run_date}").publish(
        parsed.rejects
    )
    return parsed.ranks.select(F.lit(run_date).alias("run_date"), "*")


class RankHistory:
    """The ranks of every loaded run, partitioned by run date."""

    SCHEMA = "run_date date, id bigint, rank double, line_count bigint"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def load(self, run_date: date, source_path: str) -> None:
        """Load a run's text files. Reloading a date overwrites only that partition."""
        ranks = _read_run(self._spark, run_date, source_path, self._folder)
        VersionedFolder(self._spark, f"{self._folder}/run_date={run_date}").publish(
            ranks
        )

    def read(self) -> DataFrame:
        """Read the latest version of every run."""
        folders = list_run_folders(self._spark, self._folder).values()
        versions = filter(
            None, (VersionedFolder(self._spark, folder).latest() for folder in folders)
        )
        return self._spark.read.schema(self.SCHEMA).parquet(
            *(version.path for version in versions)
        )


class ServingTable:
    """The current rank of each page. Each upsert publishes a new version that records all applied run dates."""

    SCHEMA = "id bigint, rank double, previous_rank double, first_run date, last_run date, run_count int, retired boolean"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._versions = VersionedFolder(spark, folder)

    def applied_runs(self) -> list[date]:
        """Return the dates of the applied runs, oldest first."""
        latest = self._versions.latest()
        return (
            sorted(map(date.fromisoformat, self._versions.labels_in(latest)))
            if latest
            else []
        )

    def read(self) -> DataFrame:
        """Read the table as of the last fully applied run."""
        latest = self._versions.latest()
        return self._spark.read.schema(self.SCHEMA).parquet(
            *([latest.path] if latest else [])
        )

    def upsert(self, run_date: date, source_path: str) -> bool:
        """Upsert the ranks in a run's text files and return whether the table changed.

        Already applied runs are skipped. Empty runs are also skipped, as they would otherwise
        mark every page as retired. New runs must be applied in chronological order.
        """
        applied_dates = self.applied_runs()
        if run_date in applied_dates:
            return False
        if applied_dates and run_date < applied_dates[-1]:
            raise ValueError(
                f"The run of {run_date} is older than that of {applied_dates[-1]}, which is already applied"
            )
        run = keep(
            _read_run(self._spark, run_date, source_path, self._versions.folder),
            ranks=F.count("*"),
        )
        if run.totals["ranks"]:
            self._versions.publish(
                _upsert_ranks(self.read(), run.frame),
                str(run_date),
                includes=list(map(str, applied_dates)),
            )
        else:
            logger.warning("The run of %s holds no ranks and was not applied", run_date)
        run.release()
        return run.totals["ranks"] > 0


def _upsert_ranks(target: DataFrame, updates: DataFrame) -> DataFrame:
    has_new_rank = F.isnotnull("new_rank")
    return target.join(
        updates.withColumnRenamed("rank", "new_rank"), "id", "full"
    ).select(
        "id",
        F.coalesce("new_rank", "rank").alias("rank"),
        F.when(has_new_rank, F.col("rank"))
        .otherwise(F.col("previous_rank"))
        .alias("previous_rank"),
        F.coalesce("first_run", "run_date").alias("first_run"),
        F.coalesce("run_date", "last_run").alias("last_run"),
        (F.zeroifnull("run_count") + has_new_rank.cast("int")).alias("run_count"),
        (~has_new_rank).alias("retired"),
    )

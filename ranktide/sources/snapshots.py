"""Per-iteration state snapshots of a PageRank run, stored in directories numbered from 0.

A snapshot holds each vertex's undamped inflow and the values needed to compute rank from it. Links never
change, so a run may store them once in the ``links`` directory, bucketed by id so that joining ranks to them
does not shuffle the links. Otherwise, each snapshot includes the links and is sufficient to resume the run;
long adjacency lists then span multiple rows, indexed from 0 by ``part``.
"""

from dataclasses import dataclass, field
from functools import cached_property
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ranktide.functions.damping import damped_rank, teleport_mass
from ranktide.functions.lines import empty_links
from ranktide.operators.link_lists import merge_slices, concat_slices
from ranktide.plans.filesystem import glob_paths
from ranktide.plans.scratch import with_totals
from ranktide.sources.buckets import BucketSpec
from ranktide.sources.versions import VersionedFolder

_SLICE_SCHEMA = (
    "id bigint, part int, out_degree bigint, links array<bigint>, rank double"
)
_SNAPSHOT_COLUMNS = {
    "iteration": "int",
    "id": "bigint",
    "part": "int",
    "out_degree": "bigint",
    "links": "array<bigint>",
    "inflow": "double",
    "dangling_mass": "double",
    "vertex_count": "bigint",
    "damping": "double",
}
_SNAPSHOT_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in _SNAPSHOT_COLUMNS.items()
)


@dataclass(frozen=True)
class Snapshots:
    """Snapshot store for a single ``run``. Snapshots of other runs in the same directory are ignored."""

    spark: SparkSession = field(repr=False)
    folder: str
    run: str

    @classmethod
    def of_latest_run(cls, spark: SparkSession, snapshot_dir: str) -> Self:
        """Return the snapshots of the run that most recently saved the lowest iteration in ``snapshot_dir``."""
        versions = (
            VersionedFolder(spark, f"{snapshot_dir}/{iteration}").latest()
            for iteration in _list_numbered_dirs(spark, snapshot_dir)
        )
        return cls(
            spark,
            snapshot_dir,
            next((version.label for version in versions if version), ""),
        )

    def save_links(self, slices: DataFrame, num_buckets: int) -> None:
        """Save the run's link slices with their initial ``rank``, so that snapshots can omit the links."""
        self._subfolder("links").publish(
            slices, self.run, buckets=BucketSpec(["id"], num_buckets)
        )

    def links(self) -> DataFrame | None:
        """Return the link slices written by ``save_links``, or None if they have not been saved."""
        links_folder = self._subfolder("links")
        version = links_folder.latest(self.run)
        return version and links_folder.read_version(version.path, _SLICE_SCHEMA)

    def link_partitions(self) -> int | None:
        """Return the bucket count of the saved link slices, if any."""
        links_folder = self._subfolder("links")
        version = links_folder.latest(self.run)
        bucket_spec = version and links_folder.buckets_of(version.path)
        return bucket_spec and bucket_spec.count

    def save(
        self, iteration: int, state: DataFrame, **totals: Column
    ) -> dict[str, Any]:
        """Save an iteration's state, superseding any incomplete attempt, and return the ``totals`` aggregates.

        Columns outside the snapshot schema are available to the aggregates but are not written.
        """
        observed_state, get_totals = with_totals(state, **totals)
        extra_columns = [
            name for name in state.columns if name not in _SNAPSHOT_COLUMNS
        ]
        self._subfolder(iteration).publish(
            observed_state.drop(*extra_columns), self.run
        )
        return get_totals()

    def complete(self) -> dict[int, str]:
        """Map each fully saved iteration to its snapshot path."""
        versions = {
            iteration: self._subfolder(iteration).latest(self.run)
            for iteration in _list_numbered_dirs(self.spark, self.folder)
        }
        return {
            iteration: version.path
            for iteration, version in versions.items()
            if version
        }

    def read(self, iteration: int) -> DataFrame:
        """Read an iteration's snapshot and add the ``rank`` after that iteration."""
        version = self._subfolder(iteration).latest(self.run)
        if version is None:
            raise FileNotFoundError(
                f"Iteration {iteration} of this run is not complete in {self.folder}"
            )
        return self._finalized(version.path)

    def read_with_links(self, iteration: int) -> DataFrame:
        """Like ``read``, but return slices with their ``links``, whether stored inline or separately."""
        state, links = self.read(iteration), self.links()
        if links is None:
            missing_links_error = F.raise_error(
                f"The snapshots in {self.folder} need their folder of links"
            )
            return state.withColumn("links", F.coalesce("links", missing_links_error))
        slices = state.drop("part", "links").join(
            links.select("id", "part", "links"), "id", "left"
        )
        return slices.withColumns(
            {"part": F.zeroifnull("part"), "links": F.coalesce("links", empty_links())}
        )

    def records(self, iteration: int) -> DataFrame:
        """``(id, rank, links)`` after an iteration. Stored links stay where they are, and only the ranks move."""
        links = self.links()
        if links is None:
            return merge_slices(self.read_with_links(iteration), "rank")
        adjacency_lists = links.groupBy("id").agg(concat_slices().alias("links"))
        ranks_with_links = (
            self.read(iteration)
            .select("id", "rank")
            .join(adjacency_lists, "id", "left")
        )
        return ranks_with_links.withColumn("links", F.coalesce("links", empty_links()))

    def history(self) -> DataFrame:
        """Return all complete snapshots as one DataFrame of ``(iteration, id, inflow, dangling_mass, rank)``."""
        states = self._finalized(*self.complete().values())
        return states.filter("part = 0").select(
            "iteration", "id", "inflow", "dangling_mass", "rank"
        )

    def _finalized(self, *paths: str) -> DataFrame:
        """Read snapshot rows and compute ``rank`` by applying the pending damping update, without a shuffle."""
        return (
            self.spark.read.schema(_SNAPSHOT_SCHEMA)
            .parquet(*paths)
            .withColumn("rank", self._pending_update)
        )

    @cached_property
    def _pending_update(self) -> Column:
        damping = F.col("damping")
        total_teleport_mass = teleport_mass(F.col("dangling_mass"), damping)
        return damped_rank(
            F.col("inflow"), 1 / F.col("vertex_count"), total_teleport_mass, damping
        )

    def _subfolder(self, name: int | str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.folder}/{name}")


def _list_numbered_dirs(spark: SparkSession, parent_dir: str) -> list[int]:
    names = (
        path.rpartition("/")[2] for path in glob_paths(spark, f"{parent_dir}/[0-9]*")
    )
    return sorted(int(name) for name in names if name.isdecimal())

"""Append-only versioned output folders.

Each write goes to a new ``version-<number>[-<label>]`` subfolder and is committed by a ``_SUCCESS``
marker. Readers use the latest committed version, so they never see a partial write, and a failed
job leaves the previous version readable. Only one writer per folder is supported at a time. Expiring
old versions is left to the storage retention policy: a version that incorporates earlier ones records
their labels, so the labels remain available after those versions expire.
"""

import json
import re
from collections.abc import Callable, Collection, Iterator, Sequence
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from ranktide.plans.filesystem import (
    glob_paths,
    qualify_path,
    read_small_file,
    write_small_file,
)
from ranktide.plans.scratch import with_totals
from ranktide.session import get_state_partitions
from ranktide.sources.buckets import BucketSpec

_VERSION_PATH = re.compile(r".*/version-(?P<number>\d+)(?:-(?P<label>[^/]+))?")
_COMPACTED = "compacted"
_NOTES = "_notes.json"


class Version(NamedTuple):
    """A single write to a versioned folder."""

    number: int
    label: str
    path: str


def _versions(paths: Sequence[str]) -> list[Version]:
    matches = filter(None, map(_VERSION_PATH.fullmatch, paths))
    return sorted(
        Version(int(match["number"]), match["label"] or "", match.string)
        for match in matches
    )


class VersionedFolder:
    """A versioned dataset whose reads resolve to the latest committed version."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def attempts(self) -> list[Version]:
        """Return all versions, including uncommitted ones, oldest first."""
        return _versions(glob_paths(self.spark, f"{self.folder}/version-*"))

    def newest_first(self) -> Iterator[Version]:
        """Yield committed versions, newest first, checking ``_SUCCESS`` markers lazily."""
        for version in reversed(self.attempts()):
            if glob_paths(self.spark, f"{version.path}/_SUCCESS"):
                yield version

    def complete(self) -> list[Version]:
        """Return committed versions, oldest first."""
        return sorted(self.newest_first())

    def latest(self, label: str | None = None) -> Version | None:
        """Return the latest committed version, optionally filtered by label."""
        return next(
            (
                version
                for version in self.newest_first()
                if label in (None, version.label)
            ),
            None,
        )

    def labels_in(self, version: Version) -> set[str]:
        """Return a version's label and the labels of the earlier versions it includes."""
        return {version.label, *self._notes(version.path).get("includes", ())}

    def _notes(self, path: str) -> dict[str, Any]:
        return json.loads(read_small_file(self.spark, f"{path}/{_NOTES}") or "{}")

    def buckets_of(self, path: str) -> BucketSpec | None:
        """Return the bucket spec of the version at ``path``, or None if it is not bucketed."""
        bucket_metadata = self._notes(path).get("buckets")
        return bucket_metadata and BucketSpec(*bucket_metadata)

    def current_path(self) -> str:
        """Return the path of the latest committed version."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(
                f"Nothing complete has been published in {self.folder}"
            )
        return version.path

    def next_path(self, label: str = "") -> str:
        """Return the next version's path, numbered after all existing versions, committed or not."""
        number = max((version.number + 1 for version in self.attempts()), default=0)
        return f"{self.folder}/version-{number:06d}" + (f"-{label}" if label else "")

    def publish(
        self,
        frame: DataFrame,
        label: str = "",
        *,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        buckets: BucketSpec | None = None,
        includes: Collection[str] = (),
        **totals: Column,
    ) -> dict[str, Any]:
        """Write a new version and return its ``path`` and the ``totals`` aggregated over the written rows.

        ``includes`` lists the labels of the earlier versions merged into this one.
        """
        path = self.next_path(label)
        has_metadata = bool(buckets or includes)
        write_options = {
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": str(
                not has_metadata
            ).lower()
        }
        output_df = (
            frame.repartition(buckets.count, *buckets.keys) if buckets else frame
        )
        observed_df, read_totals = with_totals(output_df, **totals)
        if buckets:
            buckets.write(observed_df, qualify_path(self.spark, path), **write_options)
        else:
            observed_df.write.save(
                path,
                file_format,
                partitionBy=list(partition_by) or None,
                **write_options,
            )
        if has_metadata:
            metadata_json = json.dumps(
                {"buckets": buckets, "includes": sorted(includes)}
            )
            write_small_file(self.spark, f"{path}/{_NOTES}", metadata_json.encode())
            write_small_file(self.spark, f"{path}/_SUCCESS", b"")
        return read_totals() | {"path": path}

    def replace(self, frame: DataFrame) -> DataFrame:
        """Publish a DataFrame as a new version and read it back from storage."""
        self.publish(frame)
        return self.read(frame.schema)

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the latest committed version."""
        return self.spark.read.load(self.current_path(), "parquet", schema)

    def read_version(self, path: str, schema: str) -> DataFrame:
        """Read the version at ``path``, preserving any bucketing."""
        buckets = self.buckets_of(path)
        return (
            buckets.read(self.spark, path, schema)
            if buckets
            else self.spark.read.schema(schema).parquet(path)
        )


def resolve_current_path(spark: SparkSession, path: str) -> str:
    """Return the current version's path if ``path`` is a versioned folder, otherwise ``path`` itself."""
    folder = VersionedFolder(spark, path)
    return folder.current_path() if folder.attempts() else path


class IncrementalTable:
    """A merge-on-read table that stores one labelled increment per batch.

    ``merge`` reduces rows to one per key and preserves the schema, so write cost scales with the batch
    rather than the table. The table is compacted every ``compact_every`` increments. Later reads start from
    the compacted version, so older versions can be expired. Without ``merge`` the table is an append-only log.
    Compacted rows are bucketed by the ``lookup_by`` columns, so looking up a batch's keys does not shuffle them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        compact_every: int = 32,
        lookup_by: Sequence[str] = (),
    ) -> None:
        self._folder = VersionedFolder(spark, folder)
        self._schema = schema
        self._merge = merge
        self._compact_every = compact_every
        self._lookup_by = list(lookup_by)

    def start_with(self, rows: DataFrame) -> None:
        """Initialise the table if nothing is committed. ``rows`` must be merged, with columns in schema order."""
        if self._folder.latest() is None:
            self._compact(rows.toDF(*StructType.fromDDL(self._schema).names), set())

    def has(self, label: str) -> bool:
        """Return whether an increment with this label has ever been committed."""
        return label in self._labels(self._live())

    def add(self, rows: DataFrame, label: str) -> bool:
        """Append an increment and return whether it was new. Existing labels are skipped, so replays are idempotent."""
        active_versions = self._live()
        labels = self._labels(active_versions)
        if label in labels:
            return False
        self._folder.publish(self._merged(rows), label)
        if len(active_versions) >= self._compact_every:
            self._compact(self.read(), labels | {label})
        return True

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the table as of its last commit, optionally filtered to the ``lookup_by`` keys in ``matching``."""
        active_versions = self._live()
        spark = self._folder.spark
        dfs = [
            spark.read.schema(self._schema).parquet(
                *(v.path for v in active_versions if v.label != _COMPACTED)
            )
        ]
        dfs += [
            self._folder.read_version(v.path, self._schema)
            for v in active_versions
            if v.label == _COMPACTED
        ]
        if matching is not None:
            dfs = [
                df.join(matching.hint("shuffle_hash"), self._lookup_by, "left_semi")
                for df in dfs
            ]
        return self._merged(reduce(DataFrame.union, dfs))

    def _compact(self, rows: DataFrame, labels: set[str]) -> None:
        buckets = (
            BucketSpec(self._lookup_by, get_state_partitions(self._folder.spark))
            if self._lookup_by
            else None
        )
        self._folder.publish(rows, _COMPACTED, buckets=buckets, includes=labels)

    def _merged(self, rows: DataFrame) -> DataFrame:
        return self._merge(rows) if self._merge else rows

    def _live(self) -> list[Version]:
        """Return the latest compacted version and all later increments, newest first."""
        active_versions = []
        for version in self._folder.newest_first():
            active_versions.append(version)
            if version.label == _COMPACTED:
                break
        return active_versions

    def _labels(self, versions: list[Version]) -> set[str]:
        return {version.label for version in versions} | (
            self._folder.labels_in(versions[-1]) if versions else set()
        )

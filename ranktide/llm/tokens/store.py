"""Store a corpus as one token id stream, sharded into compressed files that executors read and write.

A store is a folder containing ``shards``, in the ``plane_files`` format, and ``index``, a versioned table of
document locations. Each task attempt writes uniquely named files, and only files referenced by the index
are part of the store. A failed or retried task therefore leaves at worst an orphaned file, and a failed
job leaves the previous version readable.
"""

import uuid
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ranktide.llm.common.documents import row_key, text_or_empty
from ranktide.llm.tokens.encoding import Vocabulary
from ranktide.llm.tokens.plane_files import PlaneLayout, PlaneReader, PlaneWriter
from ranktide.plans.filesystem import qualify_path
from ranktide.plans.scratch import keep
from ranktide.plans.shipping import ship_package
from ranktide.session import get_shuffle_partitions
from ranktide.sources.versions import VersionedFolder

INDEX_SCHEMA = (
    "doc_id bigint, start bigint, n_tokens bigint, shard string, shard_start bigint"
)

_WRITTEN_SCHEMA = "doc_id bigint, part int, part_start bigint, n_tokens bigint, shard string, shard_start bigint"
_IDS_PER_BATCH = 1 << 20


def write_token_store(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    layout: PlaneLayout = PlaneLayout(),
    shard_ids: int = 1 << 28,
) -> None:
    """Tokenize each document, append the end-of-document token, and write the ids in ascending ``doc_id`` order.

    A shard rolls over soon after reaching ``shard_ids`` ids; documents are never split across shards.
    Every row is stored. Null or empty texts become just the end-of-document token, null ``doc_id`` values sort
    first, and ties are broken by text hash. Extra columns are ignored, and empty input produces an empty store.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shards_path = qualify_path(spark, f"{folder}/shards")
    sorted_docs = (
        docs.select(row_key(), text_or_empty().alias("text"))
        .select(
            F.col("row_key.doc_id").cast("bigint").alias("doc_id"),
            "row_key.text_hash",
            "text",
        )
        # Salt with the input partition id so that heavily duplicated rows can span multiple range partitions.
        .withColumn("origin", F.spark_partition_id())
        .repartitionByRange(
            get_shuffle_partitions(spark), "doc_id", "text_hash", "origin"
        )
        .sortWithinPartitions("doc_id", "text_hash")
        .select("doc_id", F.spark_partition_id().alias("part"), "text")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _write_shards(
            vocabulary.encode_documents(batches), shards_path, layout, shard_ids
        )

    manifest = keep(sorted_docs.mapInArrow(write_partition, _WRITTEN_SCHEMA))
    # The unpartitioned window is safe: its input has only one row per shuffle partition.
    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    partitions = manifest.frame.groupBy("part").agg(F.sum("n_tokens").alias("ids"))
    partitions = partitions.select(
        "part", F.zeroifnull(F.sum("ids").over(preceding_window)).alias("ids_before")
    )
    index = manifest.frame.join(F.broadcast(partitions), "part").selectExpr(
        "doc_id", "ids_before + part_start AS start", "n_tokens", "shard", "shard_start"
    )
    VersionedFolder(spark, f"{folder}/index").publish(index)
    manifest.release()


def _write_shards(
    batches: Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]],
    shards_path: str,
    layout: PlaneLayout,
    shard_ids: int,
) -> Iterator[pa.RecordBatch]:
    filesystem, directory = _resolve_filesystem(shards_path)
    filesystem.create_dir(directory)
    ids_written = 0
    for first_batch in batches:
        shard_name = f"{first_batch[0]['part'][0].as_py():06d}-{ids_written:012d}-{uuid.uuid4().hex}.planes"
        with filesystem.open_output_stream(f"{directory}/{shard_name}") as stream:
            writer = PlaneWriter(stream, layout)
            for rows, offsets, ids in chain([first_batch], batches):
                shard_offsets = writer.count + offsets[:-1]
                writer.append(ids)
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"],
                        "part": rows["part"],
                        "part_start": ids_written + shard_offsets,
                        "n_tokens": np.diff(offsets),
                        "shard": pa.repeat(shard_name, len(rows)),
                        "shard_start": shard_offsets,
                    }
                )
                if writer.count >= shard_ids:
                    break
            writer.finish()
        ids_written += writer.count


def read_token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the document index: ``start`` is the global token offset, and ``shard_start`` the offset in the shard."""
    return VersionedFolder(spark, f"{folder}/index").read(INDEX_SCHEMA)


def read_token_store(
    spark: SparkSession, folder: str, index: DataFrame | None = None
) -> DataFrame:
    """Return ``(doc_id, start, ids)``, with the ids packed as little-endian unsigned 32-bit integers.

    Pass a subset of ``read_token_index`` as ``index`` to decode only the chunks containing those documents.
    """
    ship_package(spark)
    shards_path = qualify_path(spark, f"{folder}/shards")
    entries = read_token_index(spark, folder) if index is None else index
    # The index is far smaller than the token data it references, so its input splits would yield too few tasks.
    partitioned = entries.repartitionByRange(
        get_shuffle_partitions(spark), "start"
    ).sortWithinPartitions("start")
    return partitioned.mapInArrow(
        lambda batches: _read_shards(batches, shards_path),
        "doc_id bigint, start bigint, ids binary",
    )


def _read_shards(
    batches: Iterator[pa.RecordBatch], shards_path: str
) -> Iterator[pa.RecordBatch]:
    filesystem, directory = _resolve_filesystem(shards_path)
    schema = pa.schema({"doc_id": pa.int64(), "start": pa.int64(), "ids": pa.binary()})
    for shard_name, entries in groupby(
        chain.from_iterable(batch.to_pylist() for batch in batches), itemgetter("shard")
    ):
        with filesystem.open_input_file(f"{directory}/{shard_name}") as stream:
            reader = PlaneReader(stream)
            for _, batch_entries in groupby(
                entries, lambda entry: entry["start"] // _IDS_PER_BATCH
            ):
                rows = [
                    row
                    | {
                        "ids": reader.read(
                            row["shard_start"], row["n_tokens"]
                        ).tobytes()
                    }
                    for row in batch_entries
                ]
                yield pa.RecordBatch.from_pylist(rows, schema)


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path to an Arrow filesystem and path, percent-encoding it and mapping ``s3a`` to ``s3``."""
    scheme, _, path = folder.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"
    )

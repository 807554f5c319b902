"""Merge HyperLogLog sketches along the links of a large graph.

Spark builds and merges the sketches, but as shuffle rows they are mostly padding. To reduce shuffle size, vertices
are hash-partitioned into blocks together with their in-links, and only source sketches are shuffled: once to each
requesting block, in losslessly compressed batches (the ``parcel`` column). Sketches for a hot target are
pre-aggregated in the blocks of their sources.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranktide.operators.graph import PAIR, Graph
from ranktide.plans.loop import Loop, choose_partition_count
from ranktide.plans.shipping import ship_package
from ranktide.plans.sizing import compute_task_count

_MESSAGE_SCHEMA = "block int, parcel int, data binary"

# Registers per batch when all sketches are dense, and registers per task before aggregation falls back to sorting.
_REGISTERS_PER_MESSAGE = 2**21
_HASHED_REGISTERS = 2**27


def _layout(length: int, precision: int) -> tuple[int, np.ndarray]:
    """Return a sketch's header size and a predicted value for each cell. Mispredictions only hurt compression.

    A dense sketch has one byte per register. A shorter one is a table of hashes whose low bits usually match
    their slot index.
    """
    if length > 2**precision:
        return length - 2**precision, np.zeros(2**precision, np.uint8)
    cell_count = max(0, length // 4 - 3)
    return length - 4 * cell_count, np.arange(cell_count, dtype=np.uint32)


def pack(sketches: pa.Array, precision: int) -> bytes:
    """Compress sketches losslessly, omitting empty cells and grouping similar bytes into byte planes."""
    lengths, group_ids = np.unique(
        pc.binary_length(sketches).to_numpy(), return_inverse=True
    )
    sizes = np.array([len(sketches), len(lengths), *lengths], np.uint32)
    parts = [sizes, group_ids.astype(np.min_scalar_type(len(lengths)))]
    for group_id, length in enumerate(lengths.tolist()):
        group = sketches.filter(group_ids == group_id).cast(pa.binary(length))
        rows = np.frombuffer(group.buffers()[1], np.uint8, len(group) * length).reshape(
            -1, length
        )
        header_size, predicted = _layout(length, precision)
        cells = rows[:, header_size:].view(predicted.dtype)
        nonzero = cells != 0
        byte_planes = (
            (cells ^ predicted)[nonzero]
            .view(np.uint8)
            .reshape(-1, predicted.itemsize)
            .T
        )
        parts += [rows[:, :header_size].T, np.packbits(nonzero), *byte_planes]
    sink = pa.BufferOutputStream()
    with pa.CompressedOutputStream(sink, "zstd") as stream:
        for part in parts:
            stream.write(part.tobytes())
            # Flush so that each part gets its own entropy coding table.
            stream.flush()
    return sink.getvalue().to_pybytes()


def unpack(packed: bytes, precision: int) -> pa.Array:
    """Decompress the output of ``pack`` and return the sketches in their original order."""
    stream = pa.CompressedInputStream(pa.BufferReader(packed), "zstd")

    def read(count: int, dtype: DTypeLike = np.uint8) -> np.ndarray:
        return np.frombuffer(stream.read(count * np.dtype(dtype).itemsize), dtype)

    total, group_count = read(2, np.uint32).tolist()
    lengths = read(group_count, np.uint32).tolist()
    group_ids = read(total, np.min_scalar_type(group_count))
    groups = []
    for length, count in zip(lengths, np.bincount(group_ids).tolist(), strict=True):
        header_size, predicted = _layout(length, precision)
        headers = read(header_size * count).reshape(header_size, count).T
        cells = np.zeros((count, len(predicted)), predicted.dtype)
        nonzero = np.flatnonzero(
            np.unpackbits(read(math.ceil(cells.size / 8))).view(bool)
        )
        values = (
            np.stack([read(len(nonzero)) for _ in range(predicted.itemsize)], axis=1)
            .ravel()
            .view(predicted.dtype)
        )
        cells.put(nonzero, values ^ np.tile(predicted, count)[nonzero])
        rows = pa.py_buffer(np.hstack([headers, cells.view(np.uint8)]).ravel())
        groups.append(
            pa.Array.from_buffers(pa.binary(length), count, [None, rows]).cast(
                pa.binary()
            )
        )
    return pa.concat_arrays(groups).take(
        np.argsort(np.argsort(group_ids, kind="stable"))
    )


def _build_sketch_responses(
    precision: int, block_state: pa.Table, requests: pa.Table
) -> pa.Table:
    """Return one compressed batch for each request to a block, containing the sketches of the requested ``ids``."""
    sketches = block_state["sketch"].combine_chunks()
    ids = requests["ids"].combine_chunks()
    indices = pc.index_in(ids.values, block_state["id"].combine_chunks())
    batches = [
        pack(sketches.take(indices[start:end]), precision)
        for start, end in pairwise(ids.offsets.to_pylist())
    ]
    return pa.table(
        {
            "block": requests["asker"],
            "parcel": requests["parcel"],
            "data": pa.array(batches, pa.binary()),
        }
    )


def _decode_messages(messages: DataFrame, precision: int) -> DataFrame:
    """Decompress messages into ``(block, parcel, sketches)``.

    Uses an aggregate UDF because Spark preserves the partitioning after an aggregate, but not after a plain UDF.
    """

    def decode_batch(data: pa.Array) -> pa.Scalar:
        sketches = unpack(data[0].as_py(), precision)
        return pa.ListArray.from_arrays([0, len(sketches)], sketches)[0]

    return messages.groupBy("block", "parcel").agg(
        F.arrow_udf(decode_batch, "array<binary>")("data").alias("sketches")
    )


def _aggregate_by_target(df: DataFrame, sketch_agg: Column) -> DataFrame:
    return df.groupBy("block", "dst").agg(sketch_agg.alias("sketch"))


class SketchLoop(Loop):
    """A loop whose state is ``(block, id, sketch)``, one row per vertex. ``vertices`` also has a ``block`` column."""

    def __init__(self, graph: Graph, precision: int) -> None:
        """Partition the graph into blocks. Each sketch has ``2 ** precision`` registers."""
        row_count = graph.vertex_count + graph.link_count
        super().__init__(
            graph.spark,
            row_count,
            max(
                choose_partition_count(graph.spark, row_count),
                compute_task_count(graph.spark, row_count),
            ),
        )
        ship_package(graph.spark)
        # Allow rows partitioned by block to be joined on block and vertex without a shuffle.
        self._session.conf.set("spark.sql.requireAllClusterKeysForCoPartition", False)
        self._session.conf.set(
            "spark.sql.objectHashAggregate.sortBased.fallbackThreshold",
            _HASHED_REGISTERS >> precision,
        )
        self._bits, self._keys = precision, self._one_key_per_partition()
        id_type = graph.vertices.schema["id"].dataType
        links = graph.links.select(
            *(F.col(endpoint).cast(id_type) for endpoint in PAIR)
        )
        regular_links, hot_links = graph.hot_targets.split(links, ["dst"])
        self.vertices = self.pin(self._in_block_of("id", graph.vertices), "block")
        self._links = self.pin(self._in_block_of("dst", regular_links), "block")
        self._hub_links = (
            self.pin(self._in_block_of("src", hot_links), "block")
            if graph.hot_targets
            else None
        )
        # Use a multiple of the block count so that all sources in a batch belong to the same block.
        batch_count = self.partitions * math.ceil(
            (row_count << precision) / (self.partitions**2 * _REGISTERS_PER_MESSAGE)
        )
        links_by_batch = self._links.groupBy(
            "block", F.pmod(F.hash("src"), F.lit(batch_count)).alias("parcel")
        )
        self._asked = links_by_batch.agg(
            F.sort_array(F.collect_set("src")).alias("ids")
        ).persist()
        self._pinned.append(self._asked)
        requests = self._asked.withColumnRenamed("block", "asker")
        self._requests = self.pin(self._in_block_of(F.col("ids")[0], requests), "block")

    def first(self) -> DataFrame:
        """Return the initial state, where each vertex's sketch contains the vertex and its in-neighbors."""
        self_links = self.vertices.selectExpr("block", "id AS src", "id AS dst")
        sketch_agg = F.hll_sketch_agg("src", self._bits)
        hot_sketches = (
            None
            if self._hub_links is None
            else _aggregate_by_target(self._hub_links, sketch_agg)
        )
        return self._merged(
            _aggregate_by_target(self._links.unionByName(self_links), sketch_agg),
            hot_sketches,
        )

    def advance(self, state: DataFrame) -> DataFrame:
        """Merge each vertex's sketch with those of its in-neighbors.

        ``state`` is read more than once, so checkpoint it first.
        """
        grouped_state, grouped_requests = (
            df.toDF(*df.columns).groupBy("block") for df in (state, self._requests)
        )
        precision = self._bits
        responses = grouped_state.cogroup(grouped_requests).applyInArrow(
            lambda block_state, requests: _build_sketch_responses(
                precision, block_state, requests
            ),
            _MESSAGE_SCHEMA,
        )
        received = (
            _decode_messages(self.partition(responses, "block"), precision)
            .join(self._asked.hint("shuffle_hash"), ["block", "parcel"])
            .selectExpr("block", "inline(arrays_zip(ids, sketches)) AS (src, sketch)")
            .join(self._links.hint("shuffle_hash"), ["block", "src"])
        )
        hot_sketches = None
        if self._hub_links is not None:
            colocated = state.withColumnRenamed("id", "src").join(
                self._hub_links.hint("shuffle_hash"), ["block", "src"]
            )
            hot_sketches = _aggregate_by_target(colocated, F.hll_union_agg("sketch"))
        return self._merged(
            received.drop("src").unionByName(state.withColumnRenamed("id", "dst")),
            hot_sketches,
        )

    def _merged(self, sketches: DataFrame, hot_sketches: DataFrame | None) -> DataFrame:
        if hot_sketches is not None:
            sketches = sketches.unionByName(
                self.partition(self._in_block_of("dst", hot_sketches), "block")
            )
        return _aggregate_by_target(
            sketches, F.hll_union_agg("sketch")
        ).withColumnRenamed("dst", "id")

    def _in_block_of(self, vertex_col: Column | str, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "block", F.get(F.lit(self._keys), self._number_of(vertex_col))
        )

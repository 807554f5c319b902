"""Graph iteration using a block-sparse matrix, for loops with many steps or wide messages.

Vertices are hash-partitioned into one block per partition. The links between two blocks are grouped once: a *fan*
is a group with a common source, and a *funnel* is a group with a common target. The common vertex is the group's
*centre*, and the other endpoints are its *rim*. Both blocks know the group order, so a step shuffles one value per
group and no ids, and tasks process arrays instead of rows. A high-degree vertex is the centre of its groups, so its
links are distributed across all blocks.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ranktide.operators.graph import PAIR, Graph
from ranktide.plans.loop import Loop
from ranktide.plans.shipping import ship_package
from ranktide.session import move_to_session

# A message holds either a chunk of a named array addressed to a block, or a metric for the step's totals.
_MESSAGE_SCHEMA = (
    "block int, name string, sender int, part int, data binary, figure double"
)
_MESSAGE_ARROW_TYPES = {
    "block": pa.int32(),
    "name": pa.string(),
    "sender": pa.int32(),
    "part": pa.int32(),
    "data": pa.binary(),
    "figure": pa.float64(),
}
_MAX_VALUES_PER_MESSAGE = 100_000

# Below this many floats, the byte plane headers outweigh the compression savings.
_BYTE_SPLIT_MIN_VALUES = 1_000

# Links use far more memory as rows than as arrays, so they are packed in tasks smaller than a block.
_LINK_PACKING_ROWS = 1_000_000


def figure(name: str) -> Column:
    """Select the metric that blocks reported under ``name``, for aggregation in ``cut``."""
    return F.when(F.col("name") == name, F.col("figure"))


def downcast_counts(counts: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that fits them."""
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def _to_byte_planes(values: np.ndarray) -> pa.RecordBatch:
    """Losslessly encode floats as a nonzero mask and one plane per byte, so that exponents compress well."""
    nonzero_mask = values.view(f"u{values.itemsize}") != 0
    arrays = [
        nonzero_mask,
        *values[nonzero_mask].view(np.uint8).reshape(-1, values.itemsize).T.copy(),
    ]
    columns = [
        pa.ListArray.from_arrays([0, len(array)], pa.array(array)) for array in arrays
    ]
    return pa.record_batch(columns, ["present", *map(str, range(values.itemsize))])


def _from_byte_planes(batch: pa.RecordBatch) -> np.ndarray:
    nonzero_mask, *planes = (
        column.values.to_numpy(zero_copy_only=False) for column in batch.columns
    )
    values = np.zeros(len(nonzero_mask), f"f{len(planes)}")
    values[nonzero_mask] = np.stack(planes, axis=1).ravel().view(values.dtype)
    return values


def _serialize_array(values: np.ndarray, compress: bool) -> bytes:
    use_byte_planes = (
        compress and values.dtype.kind == "f" and len(values) >= _BYTE_SPLIT_MIN_VALUES
    )
    batch = (
        _to_byte_planes(values)
        if use_byte_planes
        else pa.record_batch([pa.array(values)], ["values"])
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(
        compression="zstd" if compress else None, use_threads=False
    )
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _decoded(data: pa.BinaryScalar) -> np.ndarray:
    reader = pa.ipc.open_stream(
        data.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    )
    batch = reader.read_next_batch()
    return (
        _from_byte_planes(batch)
        if batch.num_columns > 1
        else batch.column(0).to_numpy(zero_copy_only=False)
    )


def _build_messages(
    key: int, name: str, sender: int, values: np.ndarray, compress: bool = True
) -> list[tuple]:
    chunks = (
        values[start : start + _MAX_VALUES_PER_MESSAGE]
        for start in range(0, len(values), _MAX_VALUES_PER_MESSAGE)
    )
    return [
        (key, name, sender, part, _serialize_array(chunk, compress), None)
        for part, chunk in enumerate(chunks)
    ]


def _build_message_table(messages: Sequence[tuple]) -> pa.Table:
    columns = enumerate(_MESSAGE_ARROW_TYPES.items())
    return pa.table(
        {
            name: pa.array([row[index] for row in messages], dtype)
            for index, (name, dtype) in columns
        }
    )


def _positions(ids: np.ndarray, vertex_ids: np.ndarray) -> np.ndarray:
    return (
        pc.index_in(pa.array(ids), pa.array(vertex_ids)).to_numpy()
        if len(ids)
        else np.empty(0, np.int32)
    )


class Block:
    """The state of one block during a step. ``block[name]`` returns a stored or received array.

    Every block stores its ascending ``ids``, their ``out_degree``, and the local ``_centre``, ``_sizes`` and ``_rim``
    arrays for fans and funnels, which refer to vertices by their index in ``ids``.
    """

    def __init__(self, block_keys: Sequence[int], key: int, *tables: pa.Table) -> None:
        self._keys = block_keys
        self._number = block_keys.index(key)
        self._pieces: dict[str, dict[tuple[int, int], pa.BinaryScalar]] = defaultdict(
            dict
        )
        self._rows = pa.table({})
        self.parcels: list[tuple] = []
        for table in tables:
            if table.column_names != list(_MESSAGE_ARROW_TYPES):
                self._rows = table.combine_chunks().sort_by("id")
                continue
            for header, data in zip(
                table.select(["name", "sender", "part"]).to_pylist(),
                table["data"],
                strict=True,
            ):
                if data.is_valid:
                    self._pieces[header["name"]][
                        header["sender"], header["part"]
                    ] = data

    def __getitem__(self, name: str) -> np.ndarray:
        if name in self._rows.column_names:
            return self._rows[name].to_numpy()
        return self.with_shares(name)[0]

    def with_shares(self, name: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the values received under ``name``, concatenated in sender order, and the count per sender."""
        arrays = []
        counts = np.zeros(len(self._keys), np.int64)
        for sender, part in sorted(self._pieces[name]):
            arrays.append(_decoded(self._pieces[name][sender, part]))
            counts[sender] += len(arrays[-1])
        return np.concatenate(arrays or [np.empty(0, np.int64)]), counts

    def positions(self, ids: np.ndarray) -> np.ndarray:
        """Return the block-local index of each vertex id."""
        return _positions(ids, self["ids"])

    def keep(self, name: str, values: np.ndarray, compress: bool = True) -> None:
        """Save an array for this block's next step."""
        self.parcels += _build_messages(
            self._keys[self._number], name, self._number, values, compress
        )

    def report(self, **metrics: float) -> None:
        """Emit metrics to be aggregated into the step's totals."""
        key = self._keys[self._number]
        self.parcels += [
            (key, name, self._number, 0, None, float(value))
            for name, value in metrics.items()
        ]

    def send(self, name: str, values: np.ndarray, counts: np.ndarray) -> None:
        """Split ``values`` into consecutive slices sized by ``counts`` and send one to each block."""
        for key, block_values in zip(
            self._keys, np.split(values, np.cumsum(counts)[:-1]), strict=True
        ):
            self.parcels += _build_messages(key, name, self._number, block_values)

    def send_to_all(self, name: str, value: float) -> None:
        """Broadcast a scalar to every block."""
        self.send(
            name, np.full(len(self._keys), value), np.ones(len(self._keys), np.int64)
        )

    def send_copies(self, name: str, values: np.ndarray, kind: str = "fan") -> None:
        """Send each centre vertex's value to the block that holds its rim."""
        self.send(name, values[self[f"{kind}_centre"]], self[f"{kind}_centre_shares"])

    def send_sums(
        self, name: str, values: np.ndarray, kind: str = "funnel", weighted: bool = True
    ) -> None:
        """Sum the values of each rim and send the partial sum to the block that holds its centre."""
        sizes = self[f"{kind}_sizes"].astype(np.int64)
        sums = np.add.reduceat(
            self._carried(values[self[f"{kind}_rim"]], kind, weighted),
            np.cumsum(sizes) - sizes,
        )
        self.send(name, sums, self[f"{kind}_sizes_shares"])

    def added_up(
        self,
        centre_values: np.ndarray,
        partial_sums: np.ndarray,
        backwards: bool = False,
        weighted: bool = True,
    ) -> np.ndarray:
        """Aggregate the received centre values and partial sums into a total per vertex."""
        copy_kind, sum_kind = ("funnel", "fan") if backwards else ("fan", "funnel")
        totals = np.zeros(len(self["ids"]))
        contributions = self._carried(
            np.repeat(centre_values, self[f"{copy_kind}_sizes"]), copy_kind, weighted
        )
        np.add.at(totals, self[f"{copy_kind}_rim"], contributions)
        np.add.at(totals, self[f"{sum_kind}_centre"], partial_sums)
        return totals

    def spread(
        self,
        values: np.ndarray,
        backwards: bool = False,
        lane: str = "",
        weighted: bool = True,
    ) -> None:
        """Propagate vertex values along links, reversed if ``backwards``. Call at most once per step and ``lane``."""
        copy_kind, sum_kind = ("funnel", "fan") if backwards else ("fan", "funnel")
        self.send_copies(f"{lane}_copied", values, copy_kind)
        self.send_sums(f"{lane}_summed", values, sum_kind, weighted)

    def inflow(
        self, backwards: bool = False, lane: str = "", weighted: bool = True
    ) -> np.ndarray:
        """Return the total that each vertex received from the previous step's ``spread``."""
        return self.added_up(
            self[f"{lane}_copied"], self[f"{lane}_summed"], backwards, weighted
        )

    def _carried(self, values: np.ndarray, kind: str, weighted: bool) -> np.ndarray:
        """Scale each link's value by its weight or, if unweighted, by the number of duplicates merged into it."""
        factors = self[
            (
                f"{kind}_weights"
                if weighted and self._pieces[f"{kind}_weights"]
                else f"{kind}_copies"
            )
        ]
        return values * factors if len(factors) else values


def _count_occurrences(endpoints: pa.ChunkedArray) -> np.ndarray:
    codes = endpoints.combine_chunks().dictionary_encode().indices.to_numpy()
    return np.bincount(codes)[codes]


def _pack_links(block_keys: Sequence[int], links: pa.Table) -> pa.Table:
    """Pack the links from one block to another into fans and funnels, and return messages for both blocks."""
    src_block, dst_block = divmod(links["tile"][0].as_py(), len(block_keys))
    src, dst = (links[endpoint].to_numpy() for endpoint in PAIR)
    if "to_hub" in links.column_names:
        group_by_dst = links["to_hub"].to_numpy()
    else:
        group_by_dst = _count_occurrences(links["dst"]) >= _count_occurrences(
            links["src"]
        )
    messages = []
    for kind, mask, centre_ids, rim_ids, centre_block, rim_block in (
        ("fan", ~group_by_dst, src, dst, src_block, dst_block),
        ("funnel", group_by_dst, dst, src, dst_block, src_block),
    ):
        sorted_indices = np.flatnonzero(mask)[np.argsort(centre_ids[mask])]
        unique_centres, sizes = np.unique(
            centre_ids[sorted_indices], return_counts=True
        )
        arrays = {"sizes": downcast_counts(sizes), "rim": rim_ids[sorted_indices]}
        if "weight" in links.column_names:
            arrays["weights"] = links["weight"].to_numpy()[sorted_indices]
        if "copies" in links.column_names:
            arrays["copies"] = downcast_counts(
                links["copies"].to_numpy()[sorted_indices]
            )
        if "to_hub" in links.column_names and kind == "funnel":
            arrays["hubs"] = unique_centres
        messages += _build_messages(
            block_keys[centre_block], f"{kind}_centre", rim_block, unique_centres
        )
        for name, values in arrays.items():
            messages += _build_messages(
                block_keys[rim_block], f"{kind}_{name}", centre_block, values
            )
    return _build_message_table(messages)


def _build_block_layout(block: Block) -> None:
    arrays = {
        "ids": block["id"],
        "out_degree": block["out_degree"],
        "funnel_hubs": block["funnel_hubs"],
    }
    for kind in ("fan", "funnel"):
        centre_ids, arrays[f"{kind}_centre_shares"] = block.with_shares(
            f"{kind}_centre"
        )
        arrays[f"{kind}_sizes"], arrays[f"{kind}_sizes_shares"] = block.with_shares(
            f"{kind}_sizes"
        )
        arrays[f"{kind}_centre"] = _positions(centre_ids, arrays["ids"])
        arrays[f"{kind}_rim"] = _positions(block[f"{kind}_rim"], arrays["ids"])
        for name in (f"{kind}_weights", f"{kind}_copies"):
            block.keep(name, block[name])
    for name, values in arrays.items():
        block.keep(name, values, compress=False)


def _build_weighted_links(graph: Graph) -> DataFrame:
    """Prepare links for summing. Only links between two hot keys have unbounded duplicates, so pre-aggregate those."""
    weight_cols = (
        [F.zeroifnull(graph.weight).cast("double").alias("weight")]
        if graph.weight
        else []
    )
    if not (graph.hot_sources and graph.hot_targets):
        return graph.links.select(*PAIR, *weight_cols)
    links = graph.links.select(*PAIR, *weight_cols, F.lit(1).alias("copies"))
    sums = [F.sum(name) for name in links.drop(*PAIR).columns]
    is_hot = graph.hot_sources.holds(["src"]) & graph.hot_targets.holds(["dst"])
    return links.where(~is_hot).union(links.where(is_hot).groupBy(*PAIR).agg(*sums))


class BlockLoop(Loop):
    """A loop that applies a step function to each ``Block``. The emitted messages form the next step's state."""

    def __init__(
        self, graph: Graph, *, sums_only: bool = False, width: int = 2
    ) -> None:
        """Build and cache the block layout.

        With ``sums_only``, each link is assigned to the larger of its fan and funnel. Otherwise only hot targets
        have funnels, and their ids are stored in the rim blocks as ``funnel_hubs``. A block has ``width`` times
        fewer rows than a regular ``Loop`` partition.
        """
        super().__init__(graph.spark, width * (graph.vertex_count + graph.link_count))
        ship_package(graph.spark)
        self.id_type = graph.vertices.schema["id"].dataType.simpleString()
        self._keys = block_keys = self._one_key_per_partition()
        flagged_links = graph.links.select(
            *PAIR, graph.hot_targets.holds(["dst"]).alias("to_hub")
        )
        links = move_to_session(
            _build_weighted_links(graph) if sums_only else flagged_links, self._session
        )
        num_tasks = self.partitions * max(
            1, math.ceil(graph.link_count / (self.partitions * _LINK_PACKING_ROWS))
        )
        packed_links = (
            links.withColumns(
                {endpoint: F.col(endpoint).cast(self.id_type) for endpoint in PAIR}
            )
            .withColumn(
                "tile",
                self._number_of("src").cast("bigint") * self.partitions
                + self._number_of("dst"),
            )
            .repartition(num_tasks, "tile")
            .groupBy("tile")
            .applyInArrow(lambda tile: _pack_links(block_keys, tile), _MESSAGE_SCHEMA)
        )
        vertices = self._placed(graph.vertices.select("id", "out_degree"))
        self._layout = self.cut(
            self._advance(
                vertices, packed_links, _build_block_layout
            ).sortWithinPartitions("block")
        )
        self._pinned.append(self._layout.frame.persist())

    def close(self) -> None:
        """Release the caches and block layout. Materialize the output of ``rows`` before calling this."""
        super().close()
        self._layout.release()

    def hold(self, messages: DataFrame) -> None:
        """Add a step's saved arrays, such as rim ``_weights``, to the block layout for the rest of the loop."""
        previous = self._layout
        self._layout = self.cut(
            previous.frame.union(messages).sortWithinPartitions("block"),
            replaces=previous,
        )
        self._pinned.append(self._layout.frame.persist())
        previous.frame.unpersist()

    def advance(self, state: DataFrame, step: Callable[[Block], None]) -> DataFrame:
        """Run ``step`` on each block and return its messages. ``state`` holds messages or any rows with an ``id``."""
        return self._advance(self._layout.frame, state, step)

    def rows(
        self,
        state: DataFrame,
        extract: Callable[[Block], Mapping[str, np.ndarray]],
        schema: str,
    ) -> DataFrame:
        """Build a DataFrame with ``schema`` from the columns that ``extract`` returns for each block."""
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def to_arrow_table(block: Block) -> pa.Table:
            return (
                pa.table(dict(extract(block)))
                .select(arrow_schema.names)
                .cast(arrow_schema)
            )

        return self._per_block(self._layout.frame, state, to_arrow_table, schema)

    def _advance(
        self, static_df: DataFrame, state: DataFrame, step: Callable[[Block], None]
    ) -> DataFrame:
        def run_step(block: Block) -> pa.Table:
            step(block)
            return _build_message_table(block.parcels)

        return self.partition(
            self._per_block(static_df, state, run_step, _MESSAGE_SCHEMA), "block"
        )

    def _per_block(
        self, static_df: DataFrame, state: DataFrame, func: Callable, schema: str
    ) -> DataFrame:
        block_keys = self._keys
        left, right = (
            frame.toDF(*frame.columns).groupBy("block")
            for frame in (static_df, self._placed(state))
        )
        return left.cogroup(right).applyInArrow(
            lambda key, static_rows, state_rows: func(
                Block(block_keys, key[0].as_py(), static_rows, state_rows)
            ),
            schema,
        )

    def _placed(self, state: DataFrame) -> DataFrame:
        if "id" not in state.columns:
            return state
        return self.partition(
            state.withColumn("block", F.get(F.lit(self._keys), self._number_of("id"))),
            "block",
        )

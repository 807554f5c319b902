"""Vertex embeddings computed by truncated power iteration (Lin and Cohen, 2010)."""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranktide.functions.columns import uniform
from ranktide.operators.graph import Graph
from ranktide.plans.blocks import Block, BlockLoop, downcast_counts
from ranktide.plans.scratch import keep

# Weight of a vertex's own vector in each update. Without it, bipartite graphs such as stars would oscillate.
_SELF_WEIGHT = 0.5

# Lower bound on the norm, to avoid division by zero.
_MIN_NORM = 1e-30


def _l2_norm(axes: Sequence[str]) -> Column:
    return F.greatest(
        F.sqrt(sum(F.col(axis) * F.col(axis) for axis in axes)), F.lit(_MIN_NORM)
    )


def embed_vertices(
    graph: Graph, dimensions: int = 16, iterations: int = 6, seed: int = 0
) -> DataFrame:
    """Return ``(id, embedding)``, where vertices with similar neighbourhoods have similar unit vectors.

    Each vertex of an undirected graph starts with a random vector, which each iteration moves towards those of
    its neighbours. Dense clusters converge long before the whole graph does, so stopping early separates them.
    Hubs are down-weighted, and isolated vertices keep their initial vector. Each vector is sent once to each
    block containing neighbours of its vertex, and vectors sent to a hub are pre-aggregated before the shuffle.
    """
    axes = [f"x{i}" for i in range(dimensions)]
    random_cols = [
        (uniform(seed, F.lit(i), "id") - 0.5).alias(axis) for i, axis in enumerate(axes)
    ]
    unit_cols = [
        (F.col(axis) / F.col("length")).cast("float").alias(axis) for axis in axes
    ]
    initial = (
        graph.vertices.select("id", *random_cols)
        .withColumn("length", _l2_norm(axes))
        .select("id", *unit_cols)
    )
    with BlockLoop(graph, width=max(2, dimensions // 4)) as loop:
        vectors, state = initial, None
        for _ in range(iterations):
            messages = loop.advance(vectors, partial(_send_vectors, axes))
            state = loop.cut(
                loop.advance(messages, partial(_update_vectors, axes)), replaces=state
            )
            vectors = state.frame
        schema = ", ".join([f"id {loop.id_type}", *(f"{axis} float" for axis in axes)])
        rows = loop.rows(
            vectors,
            lambda block: {"id": block["ids"], **{axis: block[axis] for axis in axes}},
            schema,
        )
        embeddings = keep(rows.select("id", F.array(*axes).alias("embedding")))
        if state is not None:
            state.release()
        return loop.result(embeddings.frame)


def _degree_weights(degrees: np.ndarray) -> np.ndarray:
    return (1 + degrees.astype(np.float64)) ** -0.5


def _unit_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.sqrt((vectors * vectors).sum(axis=0)), _MIN_NORM)


def _send_vectors(axes: Sequence[str], block: Block) -> None:
    degrees = block["out_degree"]
    weights = _degree_weights(degrees)
    block.send_copies("heard_degree", downcast_counts(degrees))
    for axis in axes:
        values = block[axis]
        block.keep(axis, values)
        block.send_copies(f"heard_{axis}", values)
        block.send_sums(f"summed_{axis}", values * weights)


def _update_vectors(axes: Sequence[str], block: Block) -> None:
    weights = _degree_weights(block["heard_degree"])
    vectors = np.array([block[axis] for axis in axes], np.float64)
    neighbour_sums = np.array(
        [
            block.added_up(block[f"heard_{axis}"] * weights, block[f"summed_{axis}"])
            for axis in axes
        ]
    )
    for axis, values in zip(
        axes,
        _unit_vectors(_SELF_WEIGHT * vectors + _unit_vectors(neighbour_sums)),
        strict=True,
    ):
        block.keep(axis, values.astype(np.float32))

"""Compute multiple score vectors (*lanes*) over shared graph blocks, so scores are shuffled without vertex ids."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from ranktide.functions.damping import check_damping, teleport_mass
from ranktide.operators.graph import Graph
from ranktide.operators.ranking import check_iterations
from ranktide.plans.blocks import Block, BlockLoop
from ranktide.plans.scratch import keep

# A checkpoint writes all messages a second time. Between checkpoints, lost work is recomputed from shuffle files.
_STEPS_PER_CHECKPOINT = 4


@dataclass(frozen=True)
class ScoreVector:
    """A score vector whose vertex column ``name`` holds teleport probabilities on input and scores on output.

    Each link contributes its source's score times its weight (1 if not ``weighted``), divided by column ``out_weight``.
    """

    name: str
    out_weight: str = "out_degree"
    weighted: bool = True


def compute_score_vectors(
    loop: BlockLoop,
    initial_state: DataFrame,
    lanes: Sequence[ScoreVector],
    iterations: int,
    damping: float,
) -> DataFrame:
    """Return ``id`` and one score column per lane, iterating from the teleport probabilities.

    ``initial_state`` must contain each lane's columns for every vertex.
    """
    check_iterations(iterations)
    check_damping(damping)
    state, checkpoint = initial_state, None
    for iteration in range(1, iterations + 1):
        state = loop.advance(state, partial(_send_scores, lanes, damping))
        if iteration % _STEPS_PER_CHECKPOINT == 0:
            checkpoint = loop.cut(state, replaces=checkpoint)
            state = checkpoint.frame
    schema = ", ".join(
        [f"id {loop.id_type}", *(f"{lane.name} double" for lane in lanes)]
    )
    scores = keep(loop.rows(state, partial(_score_columns, lanes, damping), schema))
    if checkpoint is not None:
        checkpoint.release()
    return loop.result(scores.frame)


def _scores(block: Block, lane: ScoreVector, damping: float) -> np.ndarray:
    teleport_probs = block[lane.name]
    dangling_masses = block[f"{lane.name}_dangling"]
    if not len(dangling_masses):
        return teleport_probs
    inflow = block.inflow(lane=lane.name, weighted=lane.weighted)
    return (
        teleport_probs * teleport_mass(dangling_masses.sum(), damping)
        + damping * inflow
    )


def _send_scores(lanes: Sequence[ScoreVector], damping: float, block: Block) -> None:
    if not len(block["ids"]):
        return
    for name in {name for lane in lanes for name in (lane.name, lane.out_weight)} - {
        "out_degree"
    }:
        block.keep(name, block[name])
    for lane in lanes:
        scores = _scores(block, lane, damping)
        degrees = block[lane.out_weight].astype(np.float64)
        block.send_to_all(f"{lane.name}_dangling", scores[degrees == 0].sum())
        contributions = np.divide(
            scores, degrees, out=np.zeros(len(scores)), where=degrees > 0
        )
        block.spread(contributions, lane=lane.name, weighted=lane.weighted)


def _score_columns(
    lanes: Sequence[ScoreVector], damping: float, block: Block
) -> dict[str, np.ndarray]:
    return {
        "id": block["ids"],
        **{lane.name: _scores(block, lane, damping) for lane in lanes},
    }

"""Community detection by label propagation with a modularity penalty (Barber and Clark, 2009).

Modularity is the fraction of edges within communities, minus the fraction expected in a random graph. A
community's volume is the sum of its members' degrees.
"""

import itertools
import logging
import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranktide.functions.columns import step_literal, sum_if, sum_or_zero, uniform
from ranktide.operators.graph import Graph
from ranktide.plans.blocks import Block, BlockLoop, downcast_counts
from ranktide.plans.loop import gather
from ranktide.plans.scratch import MaterializedTable
from ranktide.plans.skew import GroupTotals

logger = logging.getLogger(__name__)

# Synchronous updates can make neighbours swap labels indefinitely. Early sweeps prevent this with a self-vote.
# Later, when self-votes would keep communities small, only a random fraction of the vertices is updated.
_SWEEPS_WITH_OWN_VOTE = 2
_MOVING_SHARE = 0.8

# Cap a vertex's total vote weight at this multiple of the mean degree, split evenly among its neighbours.
_FULL_VOTE_DEGREES = 4

# Round the penalty down to a multiple of this value; otherwise ties would always go to the smallest community.
_PENALTY_STEP = 0.25

# Maximum random jitter added to break ties.
_TIE_BREAK = 1e-3

# Random draws are sent as integers in [0, _DRAWS).
_DRAWS = 2**32

# Approximate number of votes a block processes per batch.
_VOTES_AT_ONCE = 500_000


class Communities(NamedTuple):
    """Per-vertex ``(id, community_id, community_size)`` assignments and their modularity."""

    members: DataFrame
    modularity: float


def find_communities(
    graph: Graph, min_gain: float = 0.02, seed: int = 0
) -> Communities:
    """Detect communities in an undirected graph, stopping when two sweeps gain less than ``min_gain`` modularity.

    In each sweep a vertex joins the community with the highest neighbour count, minus the count expected by
    chance for a community of that volume. This penalty prevents one community from absorbing the graph.
    Returns the assignment with the highest measured modularity, which may not be the last one.
    """
    if min_gain <= 0:
        raise ValueError(f"min_gain must be above 0, not {min_gain}")
    total_degree = max(graph.link_count, 1)
    degrees = graph.vertices.selectExpr("id", "out_degree AS degree")
    with BlockLoop(graph, width=4) as loop:
        state = loop.cut(
            loop.partition(
                degrees.selectExpr("*", "id AS label", "degree AS volume"), "id"
            )
        )
        best_state, modularity = None, -math.inf
        for sweep in itertools.count(0, 2):
            sweep_df = _sweep(graph, loop, state.frame, seed, sweep)
            updated = loop.cut(
                sweep_df,
                drop=["surplus"],
                modularity=sum_or_zero("surplus") / total_degree,
            )
            gain, stale_state = updated.totals["modularity"] - modularity, state
            if gain > 0:
                stale_state, best_state, modularity = (
                    best_state,
                    state,
                    updated.totals["modularity"],
                )
            if stale_state is not None:
                stale_state.release()
            if gain < min_gain:
                break
            updated = loop.cut(
                _sweep(graph, loop, updated.frame, seed, sweep + 1).drop("surplus"),
                replaces=updated,
            )
            state = _recompute_volumes(loop, updated)
    labels = loop.result(best_state.frame)
    communities = GroupTotals(
        labels, ["label"], "community_size", F.min("id").alias("community_id")
    )
    updated.release()
    logger.info("Modularity after %d sweeps: %.4f", sweep, modularity)
    return Communities(
        communities.attach(labels).select("id", "community_id", "community_size"),
        modularity,
    )


class _VotingParams(NamedTuple):
    """Parameters for weighting and scoring the votes in one sweep."""

    all_ends: int
    full_votes: float
    own_vote: bool

    def votes(self, degrees: np.ndarray) -> np.ndarray:
        """Return the vote weight for each vertex degree."""
        return np.divide(
            self.full_votes,
            degrees,
            out=np.ones(len(degrees)),
            where=degrees > self.full_votes,
        )


def _sweep(
    graph: Graph, loop: BlockLoop, state: DataFrame, seed: int, sweep: int
) -> DataFrame:
    """Run one label propagation sweep, returning each vertex's new community and its last known volume.

    ``surplus`` is the vertex's actual minus expected neighbour count in its previous community.
    """
    total_degree = max(graph.link_count, 1)
    rules = _VotingParams(
        total_degree,
        _FULL_VOTE_DEGREES * total_degree / max(graph.vertex_count, 1),
        sweep < _SWEEPS_WITH_OWN_VOTE,
    )
    should_update = (
        F.lit(True)
        if rules.own_vote
        else uniform(seed, step_literal(sweep), "id") < _MOVING_SHARE
    )
    voters = state.select(
        "id",
        "label",
        "volume",
        (uniform(seed, "label") * _DRAWS).cast("bigint").alias("draw"),
    )
    choices = loop.rows(
        loop.advance(voters, _send_labels),
        partial(_choose_communities, rules),
        f"id {loop.id_type}, degree bigint, label {loop.id_type}, volume bigint, "
        f"best_label {loop.id_type}, best_volume bigint, surplus double",
    )
    if graph.hot_targets:
        schema = f"dst {loop.id_type}, label {loop.id_type}, volume bigint, vote double"
        votes = loop.rows(voters, partial(_votes_for_hubs, rules), schema)
        hubs = _choose_hub_communities(
            rules, state.where(graph.hot_targets.holds(["id"])), votes, seed
        )
        hub_overrides = {
            name: F.coalesce(f"hub_{name}", name)
            for name in ("best_label", "best_volume", "surplus")
        }
        choices = choices.join(F.broadcast(hubs), "id", "left").withColumns(
            hub_overrides
        )
    return choices.select(
        "id",
        "degree",
        F.when(should_update, F.col("best_label"))
        .otherwise(F.col("label"))
        .alias("label"),
        F.when(should_update, F.col("best_volume"))
        .otherwise(F.col("volume"))
        .alias("volume"),
        "surplus",
    )


def _send_labels(block: Block) -> None:
    payload = {
        "label": block["label"],
        "volume": downcast_counts(block["volume"]),
        "draw": downcast_counts(block["draw"]),
    }
    for name, values in payload.items():
        block.keep(name, values)
    for name, values in (
        payload | {"out_degree": downcast_counts(block["out_degree"])}
    ).items():
        block.send_copies(f"heard_{name}", values)


def _choose_communities(rules: _VotingParams, block: Block) -> dict[str, np.ndarray]:
    """Select the best community for each vertex in the block. Hubs receive only their self-vote here."""
    degrees = block["out_degree"]
    fan_sizes = block["fan_sizes"]
    num_vertices = len(degrees)
    # The block's local vertices come first in the voter arrays.
    labels, volumes, draws, voter_degrees = (
        np.concatenate([block[name], block[f"heard_{name}"]])
        for name in ("label", "volume", "draw", "out_degree")
    )
    label_codes = pd.factorize(labels)[0]
    weights = rules.votes(voter_degrees.astype(np.int64))
    indices = np.arange(len(labels), dtype=np.int32)
    all_voters = np.concatenate(
        [indices[:num_vertices], np.repeat(indices[num_vertices:], fan_sizes)]
    )
    all_targets = np.concatenate([indices[:num_vertices], block["fan_rim"]])
    best_gain = np.full(num_vertices, -np.inf)
    surplus = np.zeros(num_vertices)
    best_label = labels[:num_vertices].copy()
    best_volume = volumes[:num_vertices].copy()
    batch_size = max(1, num_vertices * _VOTES_AT_ONCE // len(all_targets))
    for batch_start in range(0, num_vertices, batch_size):
        batch = np.flatnonzero(
            (all_targets >= batch_start) & (all_targets < batch_start + batch_size)
        )
        group_keys = (
            all_targets[batch].astype(np.int64) * len(labels)
            + label_codes[all_voters[batch]]
        )
        order = np.argsort(group_keys)
        group_starts = np.flatnonzero(np.diff(group_keys[order], prepend=-1))
        voters = all_voters[batch[order]]
        targets = all_targets[batch[order[group_starts]]]
        is_own = voters < num_vertices
        first_voters = voters[group_starts]
        support = np.add.reduceat(
            weights[voters] * (rules.own_vote | ~is_own), group_starts
        )
        volume = np.maximum.reduceat(volumes[voters], group_starts)
        expected_links = degrees[targets] * (volume.astype(np.float64) / rules.all_ends)
        penalty = np.floor(expected_links / _PENALTY_STEP) * _PENALTY_STEP
        gain = (
            support
            - penalty
            + _TIE_BREAK * (draws[first_voters].astype(np.float64) / _DRAWS)
        )
        np.maximum.at(best_gain, targets, gain)
        is_best = gain == best_gain[targets]
        is_current = np.logical_or.reduceat(is_own, group_starts)
        best_label[targets[is_best]], best_volume[targets[is_best]] = (
            labels[first_voters[is_best]],
            volume[is_best],
        )
        surplus[targets[is_current]] = (
            np.diff(group_starts, append=len(voters)) - 1 - expected_links
        )[is_current]
    previous = {
        "id": block["ids"],
        "degree": degrees,
        "label": labels[:num_vertices],
        "volume": volumes[:num_vertices],
    }
    return previous | {
        "best_label": best_label,
        "best_volume": best_volume,
        "surplus": surplus,
    }


def _votes_for_hubs(rules: _VotingParams, block: Block) -> dict[str, np.ndarray]:
    voters = block["funnel_rim"]
    return {
        "dst": np.repeat(block["funnel_hubs"], block["funnel_sizes"]),
        "label": block["label"][voters],
        "volume": block["volume"][voters],
        "vote": rules.votes(block["out_degree"][voters]),
    }


def _choose_hub_communities(
    rules: _VotingParams, hubs: DataFrame, votes: DataFrame, seed: int
) -> DataFrame:
    """Select the best community for each hub, whose neighbours may have too many labels to count in one task."""
    self_weight = F.least(F.lit(1.0), F.try_divide(F.lit(rules.full_votes), "degree"))
    self_votes = hubs.select("id", "label", "volume", self_weight, F.lit(True))
    degrees = F.broadcast(hubs.selectExpr("id AS dst", "degree"))
    is_own = F.col("is_own")
    all_votes = (
        votes.withColumn("is_own", F.lit(False)).union(self_votes).join(degrees, "dst")
    )
    expected_links = F.max("degree") * (F.max("volume") / rules.all_ends)
    penalty = F.floor(expected_links / _PENALTY_STEP) * _PENALTY_STEP
    candidates = all_votes.groupBy("dst", "label").agg(
        (
            sum_if(~is_own | rules.own_vote, "vote")
            - penalty
            + _TIE_BREAK * uniform(seed, "label")
        ).alias("gain"),
        F.max("volume").alias("volume"),
        F.when(F.bool_or(is_own), F.count_if(~is_own) - expected_links).alias(
            "surplus"
        ),
    )
    return gather(
        candidates,
        F.max_by("label", "gain").alias("hub_best_label"),
        F.max_by("volume", "gain").alias("hub_best_volume"),
        F.max("surplus").alias("hub_surplus"),
    )


def _recompute_volumes(loop: BlockLoop, state: MaterializedTable) -> MaterializedTable:
    volumes = GroupTotals(
        state.frame, ["label"], "size", F.sum("degree").alias("volume")
    )
    updated = loop.cut(
        volumes.attach(state.frame.drop("volume")).select(*state.frame.columns),
        replaces=state,
    )
    volumes.release()
    return updated

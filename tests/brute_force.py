"""Slow and obvious versions of the graph algorithms, for graphs that fit in memory."""

import itertools
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping

import numpy as np


def compute_distances(neighbours: Mapping[int, set[int]], start: int) -> dict[int, int]:
    """The number of hops to every vertex that ``start`` reaches."""
    hops = {start: 0}
    queue = [start]
    for vertex in queue:
        for neighbour in neighbours[vertex]:
            if neighbour not in hops:
                hops[neighbour] = hops[vertex] + 1
                queue.append(neighbour)
    return hops


class SmallGraph:
    """The graph of some ``(src, dst)`` rows. ``targets`` and ``sources`` leave self-links out."""

    def __init__(self, edges: Iterable[tuple[int | None, int | None]]) -> None:
        edges = list(edges)
        self.ids = sorted({end for edge in edges for end in edge if end})
        self.links = [(src, dst) for src, dst in edges if src and dst]
        self.targets = defaultdict(set)
        self.sources = defaultdict(set)
        for src, dst in self.links:
            if src != dst:
                self.targets[src].add(dst)
                self.sources[dst].add(src)
        self.neighbours = {
            vertex: self.targets[vertex] | self.sources[vertex] for vertex in self.ids
        }

    def flow(
        self, weights: Iterable[float] | None = None
    ) -> Callable[[np.ndarray], np.ndarray]:
        """The function from the vertices' values to what each receives when all share theirs among their links."""
        index = {vertex: position for position, vertex in enumerate(self.ids)}
        src, dst = (
            np.array([(index[a], index[b]) for a, b in self.links], int)
            .reshape(-1, 2)
            .T
        )
        weights = np.ones(len(src)) if weights is None else np.array(weights, float)
        shares = weights / np.bincount(src, weights)[src]
        return lambda values: np.bincount(dst, values[src] * shares, len(index))

    def rank_history(
        self,
        iterations: int,
        damping: float = 0.85,
        weights: Iterable[float] | None = None,
    ) -> list[np.ndarray]:
        """The uniform start, and the ranks after each iteration, in the order of ``ids``."""
        flow = self.flow(weights)
        count = max(len(self.ids), 1)
        dangles = ~np.isin(self.ids, [src for src, _ in self.links])
        history = [np.full(len(self.ids), 1 / count)]
        for _ in range(iterations):
            history.append(
                (1 - damping) / count
                + damping * (flow(history[-1]) + history[-1][dangles].sum() / count)
            )
        return history

    def by_id(self, values: Iterable[float]) -> dict[int, float]:
        """Values in the order of ``ids``, by id."""
        return dict(zip(self.ids, values, strict=True))

    def components(self, strong: bool) -> dict[int, frozenset[int]]:
        """Each vertex's strong or weak component."""
        ahead, behind = (
            (self.targets, self.sources)
            if strong
            else (self.neighbours, self.neighbours)
        )
        found = {}
        for vertex in self.ids:
            if vertex not in found:
                members = frozenset(
                    compute_distances(ahead, vertex).keys()
                    & compute_distances(behind, vertex).keys()
                )
                found |= dict.fromkeys(members, members)
        return found

    def component_rows(self, strong: bool) -> list[tuple[int, int, int]]:
        """``(id, component_id, component_size)`` in id order."""
        return sorted(
            (vertex, min(members), len(members))
            for vertex, members in self.components(strong).items()
        )

    def regions(self) -> dict[int, str]:
        """Each vertex's place relative to the largest strong component."""
        if not self.ids:
            return {}
        core = min(
            self.components(strong=True).values(),
            key=lambda members: (-len(members), min(members)),
        )
        regions = dict.fromkeys(self.ids, "apart")
        for region, neighbours in (
            ("attached", self.neighbours),
            ("out", self.targets),
            ("in", self.sources),
        ):
            regions |= dict.fromkeys(compute_distances(neighbours, min(core)), region)
        return regions | dict.fromkeys(core, "core")

    def layers(self) -> dict[int, int]:
        """The longest path from each vertex that reaches no cycle."""
        waiting = set(self.ids) - {src for src, dst in self.links if src == dst}
        layers = {}
        for layer in range(len(self.ids)):
            peeled = {
                vertex for vertex in waiting if self.targets[vertex] <= layers.keys()
            }
            if not peeled:
                break
            layers |= dict.fromkeys(peeled, layer)
            waiting -= peeled
        return layers

    def core_numbers(self) -> dict[int, int]:
        """The greatest ``k`` for which a vertex survives the removal of all with fewer than ``k`` neighbours."""
        left, numbers = set(self.ids), {}
        for k in itertools.count():
            queue = list(left)
            for vertex in queue:
                if vertex in left and len(self.neighbours[vertex] & left) <= k:
                    left.remove(vertex)
                    numbers[vertex] = k
                    queue += self.neighbours[vertex]
            if not left:
                return numbers

"""Find the minimum-cost binary labelling of a small graph by solving a minimum cut problem."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

UNREACHED = -1


def minimum_cut(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of the nodes that maximise total gain minus the weight of edges to unselected nodes.

    A positive gain is the capacity from the source to the node, and a negative gain is the capacity from the
    node to the sink. Flow is pushed along shortest augmenting paths in phases (Dinic, 1970). When none remain,
    the nodes that cannot reach the sink are selected, so ties resolve to the largest optimal set.
    """
    excess = list(gains)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, weight in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + weight
    while True:
        levels = _distances_to_sink(excess, residual)
        sources = [
            node
            for node, level in enumerate(levels)
            if level != UNREACHED and excess[node] > 0
        ]
        if not sources:
            return [level == UNREACHED for level in levels]
        for source in sorted(sources, key=levels.__getitem__):
            _push_excess_flow(source, excess, residual, levels)


def _distances_to_sink(excess: list[int], residual: list[dict[int, int]]) -> list[int]:
    levels = [0 if value < 0 else UNREACHED for value in excess]
    queue = [node for node, level in enumerate(levels) if level == 0]
    for node in queue:
        for neighbor in residual[node]:
            if levels[neighbor] == UNREACHED and residual[neighbor][node]:
                levels[neighbor] = levels[node] + 1
                queue.append(neighbor)
    return levels


def _push_excess_flow(
    source: int, excess: list[int], residual: list[dict[int, int]], levels: list[int]
) -> None:
    """Push the source's excess through the level graph while an augmenting path exists, pruning dead ends."""
    path = [source]
    while path and excess[source]:
        node = path[-1]
        if excess[node] < 0:
            path_edges = list(zip(path, path[1:]))
            flow = min(
                excess[source], -excess[node], *(residual[u][v] for u, v in path_edges)
            )
            for u, v in path_edges:
                residual[u][v] -= flow
                residual[v][u] += flow
            excess[source] -= flow
            excess[node] += flow
            path = [source]
        elif next_nodes := [
            v
            for v, capacity in residual[node].items()
            if capacity and 0 <= levels[v] < levels[node]
        ]:
            path.append(next_nodes[0])
        else:
            levels[path.pop()] = UNREACHED

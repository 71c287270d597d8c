"""Minimum s-t cut of a graph, computed by maximum flow."""

from collections.abc import Iterable, Sequence


def find_source_side(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Select the nodes that maximize the total gain minus the weight of the cut edges.

    A positive gain is capacity from the source and a negative gain is capacity to the sink. Flow is
    augmented along shortest paths, which stay short because most nodes connect directly to a
    terminal. If a search cannot reach the sink, no node it visited ever will, so those nodes are
    assigned to the source side and skipped afterwards. Ties resolve to the smallest source side.
    """
    excess = list(gains)
    residual: list[dict[int, int]] = [{} for _ in gains]
    for a, b, weight in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + weight

    on_source_side = [False] * len(gains)
    for start in range(len(gains)):
        while excess[start] > 0 and not on_source_side[start]:
            parents, end = _find_augmenting_path(
                start, excess, residual, on_source_side
            )
            if end is None:
                for node in parents:
                    on_source_side[node] = True
                break
            path, node = [], end
            while node != start:
                path.append((parents[node], node))
                node = parents[node]
            flow = min(excess[start], -excess[end], *(residual[a][b] for a, b in path))
            excess[start] -= flow
            excess[end] += flow
            for a, b in path:
                residual[a][b] -= flow
                residual[b][a] += flow
    return on_source_side


def _find_augmenting_path(
    start: int,
    excess: list[int],
    residual: list[dict[int, int]],
    on_source_side: list[bool],
) -> tuple[dict[int, int], int | None]:
    parents, queue = {start: start}, [start]
    for node in queue:
        for neighbor, capacity in residual[node].items():
            if capacity and not on_source_side[neighbor] and neighbor not in parents:
                parents[neighbor] = node
                if excess[neighbor] < 0:
                    return parents, neighbor
                queue.append(neighbor)
    return parents, None

"""Binary energy minimisation by minimum cut on the graph of a single page."""

from collections.abc import Iterable


def find_source_partition(
    terminal_capacities: list[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is in the minimum cut's source partition, choosing the largest partition on ties.

    ``terminal_capacities[node]`` is the capacity from the source to the node if positive, and from the node to the
    sink if negative. ``edges`` are undirected ``(node, node, capacity)`` tuples.

    Uses push-relabel with global relabelling. Each round computes BFS distances to the nodes with residual sink
    capacity, then pushes excess flow towards them, farthest nodes first. It stops when no excess can reach the sink.
    """
    excess = list(terminal_capacities)
    residual = [{} for _ in terminal_capacities]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity
    while True:
        distance = {node: 0 for node, flow in enumerate(excess) if flow < 0}
        bfs_order = list(distance)
        for node in bfs_order:
            for predecessor in residual[node]:
                if predecessor not in distance and residual[predecessor][node]:
                    distance[predecessor] = distance[node] + 1
                    bfs_order.append(predecessor)
        if all(excess[node] <= 0 for node in bfs_order):
            return [node not in distance for node in range(len(excess))]
        for node in reversed(bfs_order):
            for successor, capacity in residual[node].items():
                if excess[node] > 0 and distance.get(successor) == distance[node] - 1:
                    flow = min(excess[node], capacity)
                    excess[node] -= flow
                    excess[successor] += flow
                    residual[node][successor] -= flow
                    residual[successor][node] += flow

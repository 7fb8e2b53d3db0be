"""Brute-force reference implementations used to verify the distributed graph algorithms."""

from collections import Counter
from collections.abc import Iterable
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

DAMPING = float(np.float32(0.85))


def table_to_rows(table: pa.Table) -> list[tuple]:
    return [tuple(row.values()) for row in table.to_pylist()]


def read_rows(tables_dir: str, name: str) -> list[tuple]:
    return table_to_rows(pq.read_table(f"{tables_dir}/{name}.parquet"))


@cache
def graph_of(tables_dir: str) -> "Graph":
    return Graph(
        (title for _, title in read_rows(tables_dir, "wiki_titles")),
        read_rows(tables_dir, "wiki_links"),
    )


def shortest_distances(source: str, adjacency: dict[str, set[str]]) -> dict[str, int]:
    distances, queue = {source: 0}, [source]
    for page in queue:
        for neighbor in adjacency[page]:
            if neighbor not in distances:
                distances[neighbor] = distances[page] + 1
                queue.append(neighbor)
    return distances


def pairwise_auc(positives: Iterable[float], negatives: Iterable[float]) -> float:
    """Return the fraction of pairs in which the positive score exceeds the negative one, counting ties as half."""
    positives = np.array(list(positives))
    negatives = np.sort(list(negatives))
    return (
        (
            np.searchsorted(negatives, positives, "left")
            + np.searchsorted(negatives, positives, "right")
        ).mean()
        / 2
        / len(negatives)
    )


class Graph:
    def __init__(self, titles: Iterable[str | None], links: Iterable[tuple]):
        self.pages = sorted(set(titles) - {None})
        self.out = {page: set() for page in self.pages}
        self.into = {page: set() for page in self.pages}
        self.links = {
            (src, dst)
            for src, dst in links
            if src != dst and src in self.out and dst in self.out
        }
        for src, dst in self.links:
            self.out[src].add(dst)
            self.into[dst].add(src)
        self.near = {page: self.out[page] | self.into[page] for page in self.pages}

    def ranks(self, iterations: int = 8) -> dict[str, float]:
        n = len(self.pages)
        ranks = {page: 1 / n for page in self.pages}
        for _ in range(iterations):
            ranks = {
                page: 0.15 / n
                + DAMPING
                * sum(ranks[src] / len(self.out[src]) for src in self.into[page])
                for page in self.pages
            }
        return ranks

    def moves(self) -> np.ndarray:
        index = {page: i for i, page in enumerate(self.pages)}
        transition_matrix = np.zeros((len(index), len(index)))
        for src, dst in self.links:
            transition_matrix[index[src], index[dst]] = 1 / len(self.out[src])
        return transition_matrix

    def components(self, strong: bool) -> dict[str, frozenset[str]]:
        component_by_page = {}
        for page in self.pages:
            if page not in component_by_page:
                adjacencies = (self.out, self.into) if strong else (self.near,)
                members = frozenset.intersection(
                    *(
                        frozenset(shortest_distances(page, adjacency))
                        for adjacency in adjacencies
                    )
                )
                component_by_page |= dict.fromkeys(members, members)
        return component_by_page

    def component_rows(self, strong: bool) -> list[tuple]:
        return sorted(
            (page, min(members), len(members))
            for page, members in self.components(strong).items()
        )

    def bow_tie(self) -> list[tuple]:
        if not self.pages:
            return []
        core = min(
            set(self.components(strong=True).values()),
            key=lambda members: (-len(members), min(members)),
        )
        reachable = (
            shortest_distances(min(core), adjacency)
            for adjacency in (self.into, self.out, self.near)
        )
        regions = dict(
            zip(
                ("core", "in", "out", "attached", "apart"),
                (core, *reachable, self.out),
                strict=True,
            )
        )
        return [
            (page, next(name for name, members in regions.items() if page in members))
            for page in self.pages
        ]

    def core_numbers(self) -> list[tuple]:
        remaining = {page: set(neighbors) for page, neighbors in self.near.items()}
        core_number = 0
        rows = []
        while remaining:
            page = min(remaining, key=lambda candidate: len(remaining[candidate]))
            core_number = max(core_number, len(remaining[page]))
            rows.append((page, len(self.near[page]), core_number))
            for neighbor in remaining.pop(page):
                remaining[neighbor].remove(page)
        return sorted(rows)

    def betweenness(self) -> dict[str, float]:
        centrality = dict.fromkeys(self.pages, 0.0)
        for source in self.pages:
            distances, path_counts, dependency = (
                shortest_distances(source, self.out),
                Counter({source: 1}),
                Counter(),
            )
            successors = {
                page: [
                    dst for dst in self.out[page] if distances[dst] > distances[page]
                ]
                for page in distances
            }
            for page in distances:
                for dst in successors[page]:
                    path_counts[dst] += path_counts[page]
            for page in list(distances)[:0:-1]:
                dependency[page] = sum(
                    path_counts[page] / path_counts[dst] * (1 + dependency[dst])
                    for dst in successors[page]
                )
                centrality[page] += dependency[page]
        return centrality

    def co_cited(self, top_k: int) -> list[tuple]:
        rows = []
        for page in self.pages:
            co_citations = Counter(
                other for src in self.into[page] for other in self.out[src] - {page}
            )
            jaccard = {
                other: n / len(self.into[page] | self.into[other])
                for other, n in co_citations.items()
                if n >= 2
            }
            top_pages = sorted(jaccard, key=lambda other: (-jaccard[other], other))[
                :top_k
            ]
            rows += [
                (
                    page,
                    rank,
                    other,
                    co_citations[other],
                    jaccard[other],
                    other in self.out[page],
                )
                for rank, other in enumerate(top_pages, 1)
            ]
        return rows

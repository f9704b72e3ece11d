"""Brute-force reference implementations of the graph algorithms for small in-memory graphs."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from functools import cached_property

import numpy as np
import pyarrow.parquet as pq

Neighbours = Mapping[str, set[str]]


def distances_from(source: str, neighbours: Neighbours) -> dict[str, int]:
    distances, queue = {source: 0}, [source]
    for page in queue:
        for neighbour in neighbours[page]:
            if neighbour not in distances:
                distances[neighbour] = distances[page] + 1
                queue.append(neighbour)
    return distances


class BruteForceWiki:
    def __init__(
        self,
        pages: Iterable[str | None],
        links: Iterable[tuple[str | None, str | None]],
    ) -> None:
        valid_pages = set(pages) - {None}
        self.pages = sorted(valid_pages)
        self.edges = [
            (src, dst)
            for src, dst in links
            if src in valid_pages and dst in valid_pages
        ]
        self.out = defaultdict(set)
        self.into = defaultdict(set)
        self.around = defaultdict(set)
        for src, dst in self.edges:
            if src != dst:
                self.out[src].add(dst)
                self.into[dst].add(src)
                self.around[src].add(dst)
                self.around[dst].add(src)

    @classmethod
    def load(cls, data_dir: str) -> BruteForceWiki:
        links = pq.read_table(
            f"{data_dir}/page_links.parquet", columns=["src", "dst"]
        ).to_pydict()
        pages = pq.read_table(f"{data_dir}/page_titles.parquet")["page"].to_pylist()
        return cls(pages, zip(links["src"], links["dst"], strict=True))

    def ranks(self, updates: int = 8) -> dict[str, float]:
        num_pages = len(self.pages)
        page_index = {page: index for index, page in enumerate(self.pages)}
        src, dst = (
            np.array([page_index[edge[end]] for edge in self.edges], dtype=int)
            for end in (0, 1)
        )
        out_degree = np.bincount(src, minlength=num_pages)
        rank = np.full(num_pages, 1 / num_pages)
        for _ in range(updates):
            rank = 0.15 / num_pages + 0.85 * np.bincount(
                dst, rank[src] / out_degree[src], num_pages
            )
        return dict(zip(self.pages, rank.tolist(), strict=True))

    def settled_ranks(self) -> dict[str, float]:
        return self.ranks(updates=200)

    def weak_components(self) -> dict[str, set[str]]:
        components = {}
        for page in self.pages:
            if page not in components:
                members = set(distances_from(page, self.around))
                components |= dict.fromkeys(members, members)
        return components

    def strong_components(self) -> dict[str, set[str]]:
        components = {}
        for page in self.pages:
            if page not in components:
                members = (
                    distances_from(page, self.out).keys()
                    & distances_from(page, self.into).keys()
                )
                components |= dict.fromkeys(members, members)
        return components

    def trapped_pages(self) -> set[str]:
        components = self.strong_components()
        ids_with_edges = {id(components[src]) for src, _ in self.edges}
        non_sink_ids = {
            id(components[src]) for src, dst in self.edges if dst not in components[src]
        }
        sink_ids = ids_with_edges - non_sink_ids
        return {page for page, members in components.items() if id(members) in sink_ids}

    def bow_tie(self) -> dict[str, str]:
        components = self.strong_components()
        pivot = min(self.pages, key=lambda page: (-len(components[page]), page))
        regions = dict.fromkeys(self.pages, "detached")
        for region, neighbours in (
            ("attached", self.around),
            ("out", self.out),
            ("in", self.into),
        ):
            regions |= dict.fromkeys(distances_from(pivot, neighbours), region)
        return regions | dict.fromkeys(components[pivot], "core")

    def click_depths(
        self, portals: Iterable[str]
    ) -> dict[str, tuple[int | None, str | None]]:
        candidates = defaultdict(list)
        for portal in set(portals) & set(self.pages):
            for page, depth in distances_from(portal, self.out).items():
                candidates[page].append((depth, portal))
        return {
            page: min(candidates[page], default=(None, None)) for page in self.pages
        }

    def core_numbers(self) -> dict[str, int]:
        cores, remaining, k = {}, set(self.pages), 0
        while remaining:
            peeled = {
                page for page in remaining if len(self.around[page] & remaining) <= k
            }
            cores |= dict.fromkeys(peeled, k)
            remaining -= peeled
            k += not peeled
        return cores

    def modularity(self, community: Mapping[str, str]) -> float:
        volumes, internal_degree = Counter(), 0
        for page in self.pages:
            volumes[community[page]] += len(self.around[page])
            internal_degree += sum(
                community[neighbour] == community[page]
                for neighbour in self.around[page]
            )
        total_volume = volumes.total()
        return internal_degree / total_volume - sum(
            (volume / total_volume) ** 2 for volume in volumes.values()
        )

    @cached_property
    def _reached_by(self) -> list[dict[str, int]]:
        """The number of pages that can reach each page within h hops, indexed by h starting at 0."""
        bitsets = {page: 1 << index for index, page in enumerate(self.pages)}
        counts, changed = [], set(self.pages)
        while changed:
            counts.append(
                {page: sources.bit_count() for page, sources in bitsets.items()}
            )
            next_bitsets = dict(bitsets)
            for page in changed:
                for neighbour in self.out[page]:
                    next_bitsets[neighbour] |= bitsets[page]
            changed, bitsets = {
                page for page in self.pages if next_bitsets[page] != bitsets[page]
            }, next_bitsets
        return counts

    def pairs_within(self, hops: int) -> int:
        return sum(self._reached_by[: hops + 1][-1].values())

    def harmonic_centrality(self) -> dict[str, float]:
        counts = self._reached_by
        return {
            page: sum(
                (counts[hops][page] - counts[hops - 1][page]) / hops
                for hops in range(1, len(counts))
            )
            for page in self.pages
        }

    def betweenness(self) -> dict[str, float]:
        totals = dict.fromkeys(self.pages, 0.0)
        for source in self.pages:
            distance = distances_from(source, self.out)
            successors = {
                page: [dst for dst in self.out[page] if distance[dst] > distance[page]]
                for page in distance
            }
            num_paths, dependency = Counter({source: 1}), {}
            for page in distance:
                for dst in successors[page]:
                    num_paths[dst] += num_paths[page]
            for page in reversed(distance):
                dependency[page] = sum(
                    num_paths[page] / num_paths[dst] * (1 + dependency[dst])
                    for dst in successors[page]
                )
                totals[page] += dependency[page] * (page != source)
        num_pairs = max(1, (len(self.pages) - 1) * (len(self.pages) - 2))
        return {page: total / num_pairs for page, total in totals.items()}

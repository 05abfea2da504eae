"""Brute-force reference implementations of the graph algorithms, and test graph generators."""

from __future__ import annotations

import heapq
import random
from collections import defaultdict
from itertools import combinations, pairwise


def neighbours(edges, directed: bool = False) -> dict:
    adjacency = {vertex: set() for edge in edges for vertex in edge}
    for src, dst in edges:
        if src != dst:
            adjacency[src].add(dst)
            if not directed:
                adjacency[dst].add(src)
    return adjacency


def shortest_distances(adjacency: dict, source, excluded_vertex=None) -> dict:
    distances, queue = {source: 0}, [source]
    for vertex in queue:
        for neighbour in adjacency[vertex] - distances.keys() - {excluded_vertex}:
            distances[neighbour] = distances[vertex] + 1
            queue.append(neighbour)
    return distances


def components(edges) -> dict:
    adjacency, labels = neighbours(edges), {}
    for vertex in sorted(adjacency):
        if vertex not in labels:
            labels |= dict.fromkeys(shortest_distances(adjacency, vertex), vertex)
    return labels


def min_vertex_within_hops(edges, hops: int, directed: bool = False) -> dict:
    adjacency = neighbours([(dst, src) for src, dst in edges], directed)
    return {
        v: min(
            u
            for u, distance in shortest_distances(adjacency, v).items()
            if distance <= hops
        )
        for v in adjacency
    }


def nearest(weighted_edges, sources) -> dict:
    adjacency = defaultdict(list)
    for src, dst, cost in weighted_edges:
        adjacency[src].append((dst, cost))
        adjacency[dst].append((src, cost))
    settled = {}
    heap = sorted((0, source, source) for source in sources)
    while heap:
        distance, source, vertex = heapq.heappop(heap)
        if vertex not in settled:
            settled[vertex] = (distance, source)
            for neighbour, cost in adjacency[vertex]:
                heapq.heappush(heap, (distance + cost, source, neighbour))
    return settled


def cores(edges) -> dict:
    adjacency = neighbours(edges)
    core_numbers, remaining, k = {}, set(adjacency), 0
    while remaining:
        core_numbers |= dict.fromkeys(remaining, k)
        k += 1
        while low_degree := {
            vertex for vertex in remaining if len(adjacency[vertex] & remaining) < k
        }:
            remaining -= low_degree
    return core_numbers


def strong_components(edges) -> dict:
    adjacency = neighbours(edges, directed=True)
    reachable = {vertex: shortest_distances(adjacency, vertex) for vertex in adjacency}
    return {
        vertex: min(other for other in reachable[vertex] if vertex in reachable[other])
        for vertex in adjacency
    }


def cuts(edges, members: set) -> dict:
    adjacency, cut_vertices = neighbours(edges), {}
    for vertex in adjacency:
        member_sets = {
            frozenset(members & shortest_distances(adjacency, v, vertex).keys())
            for v in adjacency[vertex]
        }
        sizes = [len(member_set) for member_set in member_sets if member_set]
        if len(sizes) > 1:
            cut_vertices[vertex] = (len(sizes), max(sizes))
    return cut_vertices


def betweenness(edges, members: set) -> dict:
    adjacency = neighbours(edges)
    dist = {member: shortest_distances(adjacency, member) for member in members}
    num_paths = {member: {member: 1} for member in members}
    for source in members:
        for vertex, depth in list(dist[source].items())[1:]:
            num_paths[source][vertex] = sum(
                num_paths[source][v]
                for v in adjacency[vertex]
                if dist[source][v] == depth - 1
            )
    scores = {}
    for via in members:
        path_fractions = [
            (
                num_paths[a][via] * num_paths[via][b] / num_paths[a][b]
                if dist[a][via] + dist[via][b] == dist[a][b]
                else 0
            )
            for a, b in combinations(members & dist[via].keys() - {via}, 2)
        ]
        if path_fractions:
            scores[via] = sum(path_fractions) / len(path_fractions)
    return scores


def group_attributes_by_user(links) -> dict:
    attributes_by_user = defaultdict(set)
    for user, attribute in links:
        attributes_by_user[user].add(attribute)
    return attributes_by_user


def generate_mixed_graph(seed: int) -> list[tuple[int, int]]:
    """Generate a random graph with a hub, a clique, a pendant path, small components, duplicates and self-loops."""
    rng = random.Random(seed)
    edges = [(rng.randrange(30), rng.randrange(30)) for _ in range(38)]
    edges += [(0, spoke) for spoke in range(2, 44, 3)] + list(
        combinations(range(26, 31), 2)
    )
    edges += [
        *pairwise([30, 50, 51, 52]),
        *pairwise([60, 61, 62, 60]),
        (70, 71),
        (71, 70),
        (80, 80),
        edges[0],
    ]
    ids = rng.sample(range(-(2**40), 2**40), 81)
    return [(ids[src], ids[dst]) for src, dst in edges]


def generate_skewed_links(seed: int) -> list[tuple[str, str]]:
    """Generate links with hot attributes, a shared account, users with the same large attribute set, and duplicates."""
    rng = random.Random(seed)
    attrs = [f"a{i}:{('card', 'mail', 'post')[i % 3]}" for i in range(45)]
    weights = [1 / (i + 1) for i in range(len(attrs))]
    links = [
        (f"u{n}:user", attr)
        for n in range(60)
        for attr in rng.choices(attrs, weights, k=rng.randint(1, 5))
    ]
    links += [(f"u{user}:user", f"own{user}:bank") for user in range(0, 60, 2)]
    links += [("guest:user", attr) for attr in attrs[:35]]
    return (
        links
        + [(f"clone{user}:user", attr) for user in range(8) for attr in attrs[3:12]]
        + links[:9]
    )


def generate_small_graphs(seed: int, num_graphs: int = 150) -> list[tuple[int, int]]:
    """Generate a disjoint union of random graphs, each with up to 18 vertices and 28 edges."""
    rng = random.Random(seed)
    id_ranges = [
        range(100 * i, 100 * i + rng.randint(2, 18)) for i in range(1, num_graphs + 1)
    ]
    return [
        tuple(rng.choices(ids, k=2))
        for ids in id_ranges
        for _ in range(rng.randint(1, 28))
    ]

"""Test graph algorithms against breadth-first search on chains, cycles, stars and random edges."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from strongroom.operators import graph
from strongroom.sources.scratch import Checkpoint
from tests.support import to_multiset

EDGES_SCHEMA = "one int, other int"


@pytest.fixture(scope="module")
def edges() -> list[tuple]:
    rng = random.Random(3)
    chain = rng.sample(range(70), 70)
    return [
        *zip(chain, chain[1:]),
        *[(100 + i, 100 + (i + 1) % 8) for i in range(8)],
        *[(110, 111), (111, 100), (112, 113), (113, 112)],
        *[(leaf, 299) for leaf in range(200, 260)],
        *[(rng.randrange(300, 360), rng.randrange(300, 360)) for _ in range(55)],
        *[(400, 400), (401, None), (None, 402), (403, 404), (403, 404)],
    ]


def distances(edge_list: list[tuple]) -> dict[int, dict[int, int]]:
    neighbours = defaultdict(set)
    for src, dst in edge_list:
        if None not in (src, dst):
            neighbours[src].add(dst)
    hop_counts = {}
    for start in list(neighbours):
        hop_counts[start], queue = {start: 0}, [start]
        for node in queue:
            for neighbour in neighbours[node] - hop_counts[start].keys():
                hop_counts[start][neighbour] = hop_counts[start][node] + 1
                queue.append(neighbour)
    return hop_counts


@pytest.mark.parametrize("plain_pairs", [0, 1000])
def test_connected_components(frame, edges, plain_pairs):
    """With many isolated pairs, converged components are pruned while the rest keep iterating."""
    edges = edges + [(1000 + 2 * i, 1001 + 2 * i) for i in range(plain_pairs)]
    reachable = distances(edges + [edge[::-1] for edge in edges])
    expected = [
        (node, min(component))
        for node, component in reachable.items()
        if node != min(component)
    ]
    assert to_multiset(
        graph.connected_components(frame(EDGES_SCHEMA, *edges))
    ) == to_multiset(expected)


def test_ancestors(frame, edges):
    expected = [
        (node, *path)
        for node, paths in distances(edges).items()
        for path in paths.items()
        if path[1]
    ]
    assert to_multiset(graph.ancestors(frame(EDGES_SCHEMA, *edges))) == to_multiset(
        expected
    )


def test_chain_ends(frame, edges):
    successors = {src: dst for src, dst in edges if None not in (src, dst)}
    expected = [
        (
            node,
            successors[node],
            *next(
                (path for path in paths.items() if path[0] not in successors),
                (None, None),
            ),
        )
        for node, paths in distances(list(successors.items())).items()
    ]
    assert to_multiset(
        graph.chain_ends(frame(EDGES_SCHEMA, *successors.items()))
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "algorithm", [graph.connected_components, graph.chain_ends, graph.ancestors]
)
def test_long_chain_converges_in_logarithmic_iterations(spark, monkeypatch, algorithm):
    checkpoints = []

    def record_checkpoint(*args, **kwargs):
        checkpoints.append(Checkpoint(*args, **kwargs))
        return checkpoints[-1]

    monkeypatch.setattr(graph, "Checkpoint", record_checkpoint)
    algorithm(spark.range(500).selectExpr("id", "id + 1 AS next"))
    assert len(checkpoints) <= 12

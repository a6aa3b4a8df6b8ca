"""Tests for graph algorithms on difficult topologies: chains, cycles, hubs and cliques."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from peerlake import read_tables
from peerlake.definitions import definition
from peerlake.network.circles import study_groups
from peerlake.operators.graph.components import connected_components, strong_components
from peerlake.operators.graph.pagerank import pagerank
from peerlake.operators.graph.paths import MAX_LAYER_TABLES, nearest_origins
from peerlake.runtime.scratch import WorkingTable
from tests.comparing import collect_rows, query_duckdb
from tests.datasets import frame, with_ids

EDGES_SCHEMA = "source int, target int"


def make_bidirectional(edges) -> list[tuple]:
    return [edge for a, b in edges for edge in ((a, b), (b, a))]


def shortest_distances(edges: list[tuple], start) -> dict:
    distances, frontier = {start: 0}, {start}
    while frontier:
        depth = max(distances.values()) + 1
        frontier = {b for a, b in edges if a in frontier} - distances.keys()
        distances |= dict.fromkeys(frontier, depth)
    return distances


@pytest.fixture
def passes(monkeypatch) -> list:
    """Return a list that records each intermediate table write."""
    written_tables = []
    original_write = WorkingTable.write

    def record_write(table, *args):
        written_tables.append(table)
        return original_write(table, *args)

    monkeypatch.setattr(WorkingTable, "write", record_write)
    return written_tables


def test_connected_components_converges_quickly_on_long_chain(spark, passes):
    chain = random.Random(0).sample(range(1000), 1000)
    edges = frame(
        spark, EDGES_SCHEMA, make_bidirectional([*pairwise(chain), (2000, 2001)])
    )
    expected = dict.fromkeys(chain, 0) | {2000: 2000, 2001: 2000}
    assert dict(collect_rows(connected_components(edges))) == expected
    assert len(passes) < 30


def test_strong_components_match_mutual_reachability(spark):
    rng = random.Random(0)
    cycle = rng.sample(range(100, 140), 40)
    edges = [tuple(rng.sample(range(40), 2)) for _ in range(55)]
    edges += [
        *pairwise([*cycle, cycle[0]]),
        (100, 200),
        (200, 201),
        *make_bidirectional([(201, 202)]),
    ]
    reachable = {
        node: shortest_distances(edges, node) for edge in edges for node in edge
    }
    components = {
        node: [other for other in reachable[node] if node in reachable[other]]
        for node in reachable
    }
    actual = dict(collect_rows(strong_components(frame(spark, EDGES_SCHEMA, edges))))
    assert {node: actual.get(node, node) for node in components} == {
        node: min(component) for node, component in components.items()
    }


def test_nearest_origins_prefers_fewer_hops_then_smaller_origin(spark):
    edges = make_bidirectional(
        [*pairwise(range(13)), (6, 20), (20, 21), (21, 6), (30, 31)]
    )
    origins = [12, 0, 99]
    candidates_by_node = defaultdict(list)
    for origin in origins:
        for node, hops in shortest_distances(edges, origin).items():
            candidates_by_node[node].append((hops, origin))
    nearest = nearest_origins(
        frame(spark, EDGES_SCHEMA, edges),
        frame(spark, "node int", [(node,) for node in origins]),
    )
    assert sorted(collect_rows(nearest.select("node", "hops", "origin"))) == sorted(
        (node, *min(candidates)) for node, candidates in candidates_by_node.items()
    )


def test_nearest_origins_plan_size_is_bounded_on_long_paths(spark, configure):
    configure({"spark.sql.shuffle.partitions": 1, "spark.sql.adaptive.enabled": False})
    chain = frame(spark, EDGES_SCHEMA, make_bidirectional(pairwise(range(201))))
    nearest = nearest_origins(chain, frame(spark, "node int", [(0,)]))
    assert sorted(collect_rows(nearest)) == [(node, 0, node) for node in range(201)]
    assert (
        len({file.rpartition("/")[0] for file in nearest.inputFiles()})
        <= MAX_LAYER_TABLES + 1
    )


def test_pagerank_redistributes_dangling_node_scores(spark):
    edges = [(0, 1), (0, 2), (1, 2), (3, 0)]
    scores = [0.2] * 5
    for _ in range(3):
        contributions = [0.0] * 5
        for node, score in enumerate(scores):
            targets = [b for a, b in edges if a == node] or range(5)
            for target in targets:
                contributions[target] += score / len(targets)
        scores = [0.15 / 5 + 0.85 * contribution for contribution in contributions]
    nodes = frame(spark, "node int", [(node,) for node in range(5)])
    ranks = pagerank(
        nodes, frame(spark, EDGES_SCHEMA, edges), iterations=3, damping=0.85
    )
    assert dict(collect_rows(ranks)) == pytest.approx(dict(enumerate(scores)))


def test_study_groups_recover_cliques_regardless_of_row_order(tables_of):
    cliques = [[f"{letter}{n}" for n in range(6)] for letter in "abc"] + [["", "🦉"]]
    friendships = [pair for clique in cliques for pair in combinations(clique, 2)]
    friendships += [("a0", "b0"), ("b1", "c1"), ("a1", "a0"), ("alone", "alone")]
    expected = sorted(
        (name, clique[0], len(clique)) for clique in cliques for name in clique
    )
    for rows in (friendships, [pair[::-1] for pair in reversed(friendships)]):
        assert (
            sorted(collect_rows(study_groups(tables_of(friends=with_ids(rows)))))
            == expected
        )


def test_study_groups_have_high_and_locally_optimal_modularity(spark, medium_dir):
    groups = dict(
        collect_rows(study_groups(read_tables(spark, medium_dir)).drop("group_size"))
    )
    edges = query_duckdb(medium_dir, definition("mutual_friends"))
    components = dict(
        row[:2] for row in query_duckdb(medium_dir, definition("friend_circles"))
    )
    intra_group_ratio = sum(groups[a] == groups[b] for a, b in edges) / len(edges)
    volumes = Counter(groups[a] for a, _ in edges)
    assert (
        intra_group_ratio
        - sum((volume / len(edges)) ** 2 for volume in volumes.values())
        > 0.6
    )
    assert groups.keys() == {a for a, _ in edges}
    assert all(components[peer] == components[group] for peer, group in groups.items())

    # Neither moving one peer nor merging two groups would raise modularity any further.
    degrees = Counter(a for a, _ in edges)
    edges_to_group = Counter((a, groups[b]) for a, b in edges)

    def modularity_gain(peer: str, group: str) -> int:
        volume_without_peer = volumes[group] - degrees[peer] * (group == groups[peer])
        return (
            len(edges) * edges_to_group[peer, group]
            - degrees[peer] * volume_without_peer
        )

    assert all(
        modularity_gain(peer, group) <= modularity_gain(peer, groups[peer])
        for peer, group in edges_to_group
    )
    inter_group_edges = Counter(
        (groups[a], groups[b]) for a, b in edges if groups[a] != groups[b]
    )
    assert all(
        len(edges) * count <= volumes[a] * volumes[b]
        for (a, b), count in inter_group_edges.items()
    )

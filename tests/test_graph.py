"""Test connected components and hop counts against BFS, with tasks much smaller than the graph."""

import random
from collections import defaultdict, deque

import pytest

from shutterhouse.frames import create_local_df
from shutterhouse.operators.graph import connected_components, hop_counts
from tests.helpers import collect_sorted_rows


def make_graph_edges(chain_length):
    """Build edges for a chain in id order, a star, a cycle and random pairs of ids above 2**53."""
    rng, id_offset = random.Random(0), 2**62
    return [
        *((i, i + 1) for i in range(chain_length)),
        *((10_050, leaf) for leaf in range(10_000, 10_050)),
        *((20_000 + i, 20_000 + (i + 1) % 7) for i in range(7)),
        *(
            (id_offset + rng.randrange(60), id_offset + 60 + rng.randrange(60))
            for _ in range(40)
        ),
    ]


def search(edges):
    """Use BFS to map each vertex to (smallest vertex in its component, hops from that vertex)."""
    neighbours, visited = defaultdict(list), {}
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    for origin in sorted(neighbours):
        queue = deque([(origin, 0)])
        while queue:
            vertex, hops = queue.popleft()
            if vertex not in visited:
                visited[vertex] = (origin, hops)
                queue.extend((neighbour, hops + 1) for neighbour in neighbours[vertex])
    return visited


@pytest.mark.parametrize("edges_per_task", [16, 10_000])
def test_connected_components_match_bfs(spark, edges_per_task):
    edges = make_graph_edges(chain_length=500)
    expected = search(edges)
    roots = collect_sorted_rows(
        connected_components(
            create_local_df(spark, edges, "a long, b long"), edges_per_task
        )
    )
    assert [vertex for vertex, _ in roots] == sorted(expected)
    assert all(expected[vertex][0] == expected[root][0] for vertex, root in roots)
    assert len({root for _, root in roots}) == len(
        {origin for origin, _ in expected.values()}
    )


def test_components_are_computed_per_graph(spark):
    edges = [(1, 1, 2), (1, 3, 4), (2, 2, 3)]
    roots_df = connected_components(
        create_local_df(spark, edges, "graph int, a long, b long")
    )
    assert collect_sorted_rows(
        roots_df.groupBy("graph", "root").count(), "graph", "count"
    ) == [(1, 2), (1, 2), (2, 2)]


@pytest.mark.parametrize(
    ("chain_length", "edges_per_task"), [(5, 16), (3_000, 2_000), (3_000, 10_000)]
)
def test_hop_counts_match_shortest_paths(spark, chain_length, edges_per_task):
    edges = make_graph_edges(chain_length)
    expected = search(edges)
    origins = [(vertex, origin) for vertex, (origin, _) in expected.items()]
    hops_df = hop_counts(
        create_local_df(spark, edges, "a long, b long"),
        create_local_df(spark, origins, "vertex long, origin long"),
        edges_per_task,
    )
    assert collect_sorted_rows(hops_df) == sorted(
        (vertex, hops) for vertex, (_, hops) in expected.items()
    )


def test_hop_counts_handle_star_graph_larger_than_one_task(spark):
    edges_df = spark.range(1, 50_000).selectExpr("0L AS a", "id AS b")
    origins_df = spark.range(50_000).selectExpr("id AS vertex", "7L AS origin")
    hops_df = hop_counts(edges_df, origins_df, edges_per_task=2_000)
    assert collect_sorted_rows(hops_df.groupBy("hops").count()) == [
        (0, 1),
        (1, 1),
        (2, 49_998),
    ]

"""Test graph traversal and snapshot similarity against brute-force reference implementations."""

import itertools
import random
from collections import defaultdict
from fractions import Fraction

import pytest

from cohortspark.operators import graph
from cohortspark.operators.overlap import find_similar_snapshots
from tests.brute_force import shortest_path_lengths
from tests.support import create_df, collect_tuples


def random_edges(seed: int, node_count: int, edge_count: int) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    return [
        (str(rng.randrange(node_count)), str(rng.randrange(node_count)))
        for _ in range(edge_count)
    ]


def chain_edges(name: str, length: int) -> list[tuple[str, str]]:
    return [(f"{name}{n}", f"{name}{n + 1}") for n in range(length)]


def neighbours(edges) -> dict[str, set[str]]:
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
    return adjacency


def test_trace_to_roots_handles_long_chains_cycles_and_paths_into_cycles(spark):
    parents = [
        *chain_edges("c", 700),
        ("c700", None),
        ("self", "self"),
        ("x", "y"),
        ("y", "x"),
        *chain_edges("t", 30),
        ("t30", "x"),
    ]
    actual = {
        node: rest
        for node, *rest in collect_tuples(
            graph.trace_to_roots(
                create_df(spark, "node string, parent string", parents)
            )
        )
    }
    assert actual == {
        node: ["c700", 700 - int(node[1:])] if node[0] == "c" else [None, None]
        for node, _ in parents
    }


@pytest.mark.parametrize(
    "edges",
    [
        [],
        [
            *random_edges(1, 120, 170),
            ("3", "c0"),
            *chain_edges("c", 300),
            ("5", "c200"),
            ("c300", "3"),
        ],
    ],
)
def test_shortest_paths_match_breadth_first_search(spark, monkeypatch, edges):
    monkeypatch.setattr(graph, "MAX_UNIONS", 3)
    sources = [str(n) for n in range(12)]
    targets = [*(str(n) for n in range(0, 120, 3)), "c150", "c300"]
    paths_df = graph.shortest_paths(
        create_df(spark, "src string, dst string", [*edges, *edges[:9], ("1", None)]),
        *(
            create_df(
                spark, "node string", [(node,) for node in [*nodes, nodes[0], None]]
            )
            for nodes in (sources, targets)
        ),
    )
    adjacency = neighbours(edges)
    expected = [
        (source, *node_and_distance)
        for source in sources
        for node_and_distance in shortest_path_lengths(adjacency, source).items()
        if node_and_distance[0] in targets
    ]
    assert collect_tuples(paths_df) == sorted(expected)


@pytest.mark.parametrize(
    "edges",
    [
        [("a", "a")],
        [
            *random_edges(2, 300, 220),
            *chain_edges("c", 400),
            *(("hub", f"s{n}") for n in range(200)),
        ],
    ],
)
@pytest.mark.parametrize("batch_size", ["3", "10000"])
def test_connected_components_match_breadth_first_search(
    spark, configure, edges, batch_size
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size})
    nodes_by_component = defaultdict(set)
    for node, component in collect_tuples(
        graph.connected_components(create_df(spark, "src string, dst string", edges))
    ):
        nodes_by_component[component].add(node)
    adjacency = neighbours(
        pair for src, dst in edges if src != dst for pair in [(src, dst), (dst, src)]
    )
    assert {frozenset(nodes) for nodes in nodes_by_component.values()} == {
        frozenset(shortest_path_lengths(adjacency, node)) for node in list(adjacency)
    }


def test_edges_that_fit_one_batch_are_merged_in_single_final_pass(
    spark, configure, monkeypatch
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    calls, original_merge = [], graph._merge_locally
    monkeypatch.setattr(
        graph,
        "_merge_locally",
        lambda *args, **kwargs: calls.append(kwargs) or original_merge(*args, **kwargs),
    )
    labels = dict(
        collect_tuples(
            graph.connected_components(
                create_df(spark, "src string, dst string", chain_edges("c", 2000))
            )
        )
    )
    assert (len(labels), len(set(labels.values())), len(calls)) == (2001, 1, 2)


@pytest.mark.parametrize("threshold", [0.3, 0.5, 1.0])
def test_similar_snapshots_match_all_pairs_jaccard(spark, threshold):
    rng = random.Random(3)
    base_sets = [
        {int(rng.paretovariate(0.5)) for _ in range(rng.choice([1, 2, 3, 8, 30, 90]))}
        for _ in range(40)
    ]
    near_duplicates = [
        {root for root in base if rng.random() < 0.8} | {rng.randrange(60)}
        for base in base_sets * 3
    ]
    root_sets = {
        f"s{n:03d}": roots for n, roots in enumerate(base_sets + near_duplicates)
    }
    expected = [
        (a, b, len(root_sets[a]), len(root_sets[b]), len(root_sets[a] & root_sets[b]))
        for a, b in itertools.combinations(root_sets, 2)
        if Fraction(len(root_sets[a] & root_sets[b]), len(root_sets[a] | root_sets[b]))
        >= Fraction(str(threshold))
    ]
    roots_df = create_df(
        spark,
        "snapshot_id string, root_value string",
        [(name, str(root)) for name in root_sets for root in root_sets[name]],
    )
    assert (
        expected
        and collect_tuples(find_similar_snapshots(roots_df, threshold).drop("jaccard"))
        == expected
    )

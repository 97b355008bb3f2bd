"""Test graph algorithms against pure Python reference implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import pairwise

from blocktally.operators.graph import compute_hop_distances, with_connected_components
from blocktally.plans.links import handover_rank
from tests.support import (
    assert_same_rows,
    components,
    connect_duckdb,
    create_df,
    collect_tuples,
)


def collect_components(spark, nodes, edges) -> set[frozenset]:
    nodes_df = create_df(spark, [(n,) for n in nodes], "n bigint")
    components_df = with_connected_components(
        nodes_df, "n", create_df(spark, edges, "a long, b long")
    )
    nodes_by_component = defaultdict(set)
    for node, component in collect_tuples(components_df.select("n", "component")):
        nodes_by_component[component].add(node)
    return set(map(frozenset, nodes_by_component.values()))


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [*pairwise(range(1_000)), *((1_000, leaf) for leaf in range(1_001, 1_500))]
    edges += [
        (rng.randrange(1_500, 2_000), rng.randrange(1_500, 2_000)) for _ in range(250)
    ]
    assert collect_components(spark, range(2_000), edges) == components(
        edges + [(n, n) for n in range(2_000)]
    )


def test_connected_components_with_salted_joins(shuffled):
    edges = [(0, leaf) for leaf in range(20)] + [(20, 21), (21, 20)]
    assert collect_components(shuffled, range(23), edges) == components(
        [*edges, (22, 22)]
    )


def test_bfs_finds_shortest_paths_and_breaks_ties_by_smallest_member(any_strategy):
    groups = {
        "hub": "abcd",
        "left": "be",
        "right": "ce",
        "far": "ef",
        "elsewhere": "xy",
    }
    memberships_df = create_df(
        any_strategy,
        [(m, name) for name in groups for m in groups[name]],
        "m string, g string",
    )
    distances_df = compute_hop_distances(
        memberships_df, create_df(any_strategy, [("d",)], "m string")
    )
    expected = [
        ("a", 1, "d"),
        ("b", 1, "d"),
        ("c", 1, "d"),
        ("d", 0, None),
        ("e", 2, "b"),
        ("f", 3, "e"),
    ]
    assert sorted(collect_tuples(distances_df)) == expected


def test_handover_rank_matches_reference_pagerank(split, ledger):
    payees = connect_duckdb(ledger).execute(
        "SELECT gateway, min(account) FROM rewards WHERE gateway <> '1Wh4bh' GROUP BY gateway, block ORDER BY 1, block"
    )
    handovers = [
        (src, dst)
        for (gateway, src), (next_gateway, dst) in pairwise(payees.fetchall())
        if gateway == next_gateway and src != dst
    ]
    out_degree = Counter(src for src, _ in handovers)
    in_degree = Counter(dst for _, dst in handovers)
    wallets = out_degree | in_degree
    scores = dict.fromkeys(wallets, 1 / len(wallets))
    for _ in range(20):
        contributions = dict.fromkeys(
            wallets,
            sum(scores[wallet] for wallet in wallets if not out_degree[wallet])
            / len(wallets),
        )
        for src, dst in handovers:
            contributions[dst] += scores[src] / out_degree[src]
        scores = {
            wallet: 0.15 / len(wallets) + 0.85 * contributions[wallet]
            for wallet in wallets
        }
    expected = [
        (wallet, out_degree[wallet], in_degree[wallet], scores[wallet])
        for wallet in wallets
    ]
    assert_same_rows(collect_tuples(handover_rank(split, ledger)), expected)

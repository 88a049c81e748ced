"""Test connected components and PageRank against reference implementations."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    data_folder,
    run_sql_definition,
    create_df,
    reference_components,
)
from tillsight.baskets.jobs import product_centrality
from tillsight.operators.graph import connected_components, page_rank


def solve_page_rank(nodes, edges):
    """Return each node's degree and exact PageRank score by solving the linear system."""
    index = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        weights[index[src], index[dst]] = weights[index[dst], index[src]] = weight
    degrees = (weights > 0).sum(axis=0)
    weights[:, degrees == 0] = 1
    transition_matrix = weights / weights.sum(axis=0)
    teleport = np.full(len(nodes), 0.15 / len(nodes))
    scores = np.linalg.solve(np.eye(len(nodes)) - 0.85 * transition_matrix, teleport)
    return {node: (degrees[i], scores[i]) for node, i in index.items()}


def assert_page_rank_converged(rows, expected):
    assert {node: degree for node, degree, _ in rows} == {
        n: d for n, (d, _) in expected.items()
    }
    assert sum(abs(score - expected[node][1]) for node, _, score in rows) < 1e-9
    assert sum(score for *_, score in rows) == pytest.approx(1, abs=1e-9)


def test_connected_components_with_long_chain_hub_and_random_edges(spark):
    rng = random.Random(2)
    edges = [(n, n + 1) for n in range(500)]
    edges += [(1999, n) for n in range(1000, 1400)]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)
    ]
    edges += [(5000, 5000), *edges[:10]]
    result_df = connected_components(
        create_df(spark, "a bigint, b bigint", edges).repartition(7)
    )
    assert_same_rows(result_df.collect(), reference_components(edges).items())


def test_page_rank_with_isolated_nodes_and_bipartite_component(spark):
    edges = [(0, 1, 1), (0, 2, 1), (0, 3, 7), (4, 5, 100), (5, 6, 1), (4, 6, 2)]
    nodes_df = create_df(spark, "node int", zip(range(9)))
    result_df = page_rank(
        nodes_df, create_df(spark, "a int, b int, weight bigint", edges)
    )
    assert_page_rank_converged(result_df.collect(), solve_page_rank(range(9), edges))


@pytest.mark.parametrize("generated", [False, True])
def test_product_centrality(spark, odd_folder, generated):
    folder = data_folder("sf0.001") if generated else odd_folder
    names = sorted(
        {row["product_name"] for row in run_sql_definition(folder, "basket_items")}
    )
    edges = [
        (row["product_name"], row["companion"], row["basket_count"])
        for row in run_sql_definition(folder, "product_pairs")
    ]
    assert_page_rank_converged(
        product_centrality(spark, folder).collect(), solve_page_rank(names, edges)
    )

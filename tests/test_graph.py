import random
from collections import Counter

import numpy as np
import pytest

from aforo.operators.graph import connected_components, resolve_chains, page_rank
from aforo.plans.networks.links import municipality_hub_rank
from tests.support import query_duckdb, create_df, collect_sorted_tuples


def solve_pagerank(edges: list[tuple], damping: float) -> dict:
    """Compute reference PageRank scores by solving the linear system directly."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(target), nodes.index(source)] += weight
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - damping * weights / weights.sum(axis=0)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                coefficients, np.full(len(nodes), (1 - damping) / len(nodes))
            ),
        )
    )


def test_connected_components_on_long_chain_star_and_cycle(spark):
    nodes = random.Random(1).sample(range(1000), 600)
    chain = nodes[:400]
    star = nodes[400:590]
    cycle = nodes[590:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(cycle, cycle[1:] + cycle),
    ]
    components_df = connected_components(
        create_df(spark, "a int, b int", edges + edges[:9] + [(2000, 2000)])
    )
    expected = {
        node: min(component)
        for component in (chain, star, cycle)
        for node in component
        if node != min(component)
    }
    assert collect_sorted_tuples(components_df) == sorted(expected.items())


def test_resolve_chains_finds_terminal_nodes(spark):
    edges = [(n, n + 1) for n in range(40)] + [(40, None), (50, 39), (60, None)]
    expected = [(n, 40, 40 - n) for n in range(41)] + [(50, 40, 2), (60, 60, 0)]
    assert (
        collect_sorted_tuples(
            resolve_chains(create_df(spark, "node int, next int", edges))
        )
        == expected
    )


def test_resolve_chains_raises_on_cycle(spark):
    with pytest.raises(ValueError, match="cycle"):
        resolve_chains(
            create_df(spark, "node int, next int", [(1, 2), (2, 1), (3, None)])
        )


def test_page_rank_matches_linear_system_solution(spark, either_size):
    edges = [("a", "b", 3), ("a", "c", 1), ("b", "a", 1), ("d", "c", 2), ("e", "e", 0)]
    edges_df = create_df(spark, "source string, target string, weight bigint", edges)
    ranks_df = page_rank(edges_df, damping=0.3, tolerance=1e-5)
    assert dict(collect_sorted_tuples(ranks_df)) == pytest.approx(
        solve_pagerank(edges, 0.3), abs=1e-5
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_hub_rank(spark, request, tables):
    folder = request.getfixturevalue(tables)
    columns = "codigohabilitacionsede, municipiosede, municipio_prestador"
    query = f"SELECT {columns} FROM stg_reps_prestadores"
    records = (tuple(row.values()) for row in query_duckdb(query, folder))
    sites = {
        (r[0], r[1].rjust(5, "0"), r[2].rjust(5, "0")) for r in records if None not in r
    }
    edges = [(source, target, int(source != target)) for _, source, target in sites]
    in_degrees = Counter(target for _, target, weight in edges if weight)

    actual = collect_sorted_tuples(municipality_hub_rank(spark, folder))
    assert {row[0]: row[2] for row in actual} == pytest.approx(
        solve_pagerank(edges, 0.85), rel=1e-10
    )
    assert all(
        external_site_count == in_degrees[code]
        for code, external_site_count, _ in actual
    )


def test_iterative_algorithms_retain_only_last_checkpoint(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("aforo.sinks.scratch.shared_folder", lambda _: str(tmp_path))
    chain = [(n, n + 1) for n in range(9)]
    edges_df = create_df(spark, "source int, target int", chain)
    for run_algorithm in (
        lambda: connected_components(edges_df),
        lambda: resolve_chains(
            create_df(spark, "node int, next int", [*chain, (9, None)])
        ),
        lambda: page_rank(edges_df.selectExpr("*", "1 AS weight"), steps_per_pass=3),
    ):
        existing_paths = set(tmp_path.glob("*/rows-*"))
        assert run_algorithm().count() >= 9
        assert len(set(tmp_path.glob("*/rows-*")) - existing_paths) == 1

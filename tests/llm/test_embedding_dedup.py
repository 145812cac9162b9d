import numpy as np
import pytest

from aforo.llm.embedding_dedup import cluster_by_cosine
from aforo.llm.lattice import E8_MINIMAL_VECTORS, LatticeHash, nearest_point
from tests.llm.corpus import brute_force_components
from tests.support import create_df, collect_sorted_tuples

SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=-1, keepdims=True)


def test_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(1).normal(0, 3, (500, 8))
    nearest = nearest_point(points)
    assert len(E8_MINIMAL_VECTORS) == 240
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        np.ptp(nearest % 1, axis=1) == 0
    ).all()
    residuals = points - nearest
    neighbour_sq_distances = ((residuals[:, None] - E8_MINIMAL_VECTORS) ** 2).sum(
        axis=2
    )
    assert ((residuals**2).sum(axis=1) <= neighbour_sq_distances.min(axis=1)).all()


@pytest.mark.parametrize("dimension", [3, 64, 300])
def test_pairs_at_threshold_collide_with_target_recall(dimension):
    lsh = LatticeHash()
    rng = np.random.default_rng(dimension)
    base, other = l2_normalize(rng.normal(size=(2, 2000, dimension)))
    orthogonal = l2_normalize(other - (other * base).sum(axis=1, keepdims=True) * base)
    similar = 0.98 * base + (1 - 0.98**2) ** 0.5 * orthogonal
    a, b, c = (lsh.buckets(rows, lsh.tables()) for rows in (base, similar, orthogonal))
    assert (a[:, None] == b[:, :, None]).any(axis=(1, 2)).mean() >= 0.997
    assert (a[:, None] == c[:, :, None]).any(axis=(1, 2)).mean() < 0.005


def test_multi_probe_reduces_hash_table_count():
    assert LatticeHash().tables() < LatticeHash(probes=0).tables() / 2


def test_links_and_components_match_brute_force(spark, as_if_large):
    rng = np.random.default_rng(2)
    noise_scales = np.linspace(0.02, 0.2, 120)[:, None]
    cluster = rng.normal(size=16) + noise_scales * rng.normal(size=(120, 16))
    angles = np.arange(20) * 0.15
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), [(0, 0), (0, 14)])
    vectors = np.vstack(
        [cluster, cluster[:5].repeat(8, axis=0), 3 * cluster[:5], chain]
    )
    rows = [(n, vector.tolist(), int(n % 7 == 0)) for n, vector in enumerate(vectors)]
    actual = cluster_by_cosine(create_df(spark, SCHEMA, rows), block_items=16)
    cosines = l2_normalize(vectors) @ l2_normalize(vectors).T
    expected = brute_force_components(
        rows, lambda a, b: a[2] == b[2] and cosines[a[0], b[0]] >= 0.98
    )
    assert (
        collect_sorted_tuples(actual, "vec_id", "n_links", "component_id") == expected
    )


def test_invalid_or_incomparable_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0, 0.0], 1)]
    singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [(30, [1e300, 1e300], 1), (31, [1e-300, 1e-300], 1)] * 2 + [
        (None, [1.0, 1.0], 1)
    ]
    vectors = create_df(spark, SCHEMA, rows).selectExpr(
        "*", "0 AS n_links", "0 AS id", "0 AS content"
    )
    assert collect_sorted_tuples(cluster_by_cosine(vectors)) == [
        *singletons,
        (30, 1, 30, True),
        (31, 1, 30, False),
    ]


def test_empty_input_returns_no_components(spark):
    assert (
        collect_sorted_tuples(
            cluster_by_cosine(create_df(spark, SCHEMA, []), label=None)
        )
        == []
    )

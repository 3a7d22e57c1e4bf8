"""Test the E8 decoder, and check near-duplicate vector detection against a brute-force reference."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import collect_row_counts
from tests.llm.made_up import components, table
from wardledger.llm.embeddings import find_near_duplicate_vectors
from wardledger.llm.lattice import NEIGHBOUR_STEPS, nearest_e8, plan_lattice


def embeddings(spark, rows):
    return table(spark, rows, vec_id="int64", embedding=pa.list_(pa.float32()))


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def random_vectors_at_cosine(rng, vectors, cosine):
    """For each unit vector, generate a random unit vector with the given cosine similarity to it."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_e8_decoder_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    decoded = nearest_e8(points)
    assert (
        NEIGHBOUR_STEPS.shape == (240, 8)
        and (np.square(NEIGHBOUR_STEPS).sum(axis=1) == 2).all()
    )
    assert (
        (decoded.sum(axis=1) % 2 == 0).all()
        and (decoded % 1 == decoded[:, :1] % 1).all()
        and (2 * decoded % 1 == 0).all()
    )
    assert ((points - decoded) @ NEIGHBOUR_STEPS.T <= 1).all()


def test_multiprobe_needs_fewer_tables_and_block_count_grows_with_corpus():
    assert (
        plan_lattice(1000, 0.95, 0.99).tables
        < plan_lattice(1000, 0.95, 0.99, probes=0).tables / 2
    )
    assert (
        plan_lattice(10**8, 0.95, 0.99).blocks > plan_lattice(10**4, 0.95, 0.99).blocks
    )


@pytest.mark.parametrize("tile_rows", [512, 16])
def test_link_counts_and_clusters_match_brute_force(spark, tile_rows):
    rng = np.random.default_rng(1)
    centres = normalize_vectors(rng.normal(size=(60, 48)))
    clusters = [
        random_vectors_at_cosine(rng, np.tile(centres[i], (size, 1)), cosine)
        for i, size, cosine in [
            (0, 150, 0.999),
            (0, 20, 0.95),
            (1, 60, 0.973),
            (2, 40, 1),
        ]
    ]
    chain = [centres[3]]
    for _ in range(30):
        chain.append(random_vectors_at_cosine(rng, chain[-1], 0.97))
    vectors = rng.permutation(np.vstack([centres, *clusters, chain]))
    vectors = (vectors * rng.uniform(0.1, 10, (len(vectors), 1))).astype(np.float32)

    unit_vectors = normalize_vectors(vectors.astype(float))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    roots = components(list(range(len(unit_vectors))), np.argwhere(adjacency).tolist())
    result_df = find_near_duplicate_vectors(
        embeddings(spark, list(enumerate(vectors.tolist()))),
        recall=0.999999,
        tile_rows=tile_rows,
    )
    assert collect_row_counts(result_df) == Counter(
        (i, adjacency[i].sum(), root, i == root) for i, root in roots.items()
    )


def test_meets_recall_at_threshold_without_false_positives(spark):
    rng = np.random.default_rng(2)
    above, below = normalize_vectors(rng.normal(size=(2, 500, 64)))
    vectors = np.vstack(
        [
            above,
            random_vectors_at_cosine(rng, above, 0.95001),
            below,
            random_vectors_at_cosine(rng, below, 0.94999),
        ]
    )
    matched_df = find_near_duplicate_vectors(
        embeddings(spark, list(enumerate(vectors.tolist())))
    ).filter("n_links > 0")
    assert matched_df.filter("vec_id < 1000").count() >= 990
    assert matched_df.filter("vec_id >= 1000").count() == 0


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    valid_vector_rows = [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (21, [1e30, 2e30]),
        (22, [1.0, 2.0, 0.0]),
        (None, [1.0, 2.0]),
    ]
    result_df = find_near_duplicate_vectors(
        embeddings(spark, [*enumerate(invalid_vectors), *valid_vector_rows])
    )
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(len(invalid_vectors)), 22, None]
    ]
    assert collect_row_counts(result_df) == Counter(
        [*singletons, (20, 1, 20, True), (21, 1, 20, False)]
    )

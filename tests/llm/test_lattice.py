"""Tests for near-duplicate embedding detection with E8 lattice hashing."""

import numpy as np
import pytest

from plotseek.llm import jobs
from plotseek.llm.lattice import E8_NEIGHBOURS, link_similar_vectors, nearest_e8
from plotseek.workspace import create_local_dataframe
from tests.llm import brute_force
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    collect_by_key,
    add_conflicting_columns,
    records,
    stored,
)

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def random_vector_with_cosine(
    rng: np.random.Generator, vector: np.ndarray, cosine: float
) -> np.ndarray:
    """Return a random unit vector with the given cosine similarity to ``vector``."""
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= (orthogonal @ unit) * unit
    return cosine * unit + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def linked(spark, vectors: list, labels: list, **options) -> tuple[dict, dict]:
    """Return the Spark and brute-force results, each as ``{vec_id: (component_id, n_links)}``."""
    rows = list(
        zip(range(len(vectors)), np.array(vectors, np.float32).tolist(), labels)
    )
    linked_df = link_similar_vectors(
        create_local_dataframe(spark, rows, SCHEMA), within="label", **options
    )
    expected = brute_force.find_connected_components(
        range(len(rows)), brute_force.find_cosine_pairs(rows, 0.98)
    )
    return (
        collect_by_key(linked_df.select("vec_id", "component_id", "n_links")),
        expected,
    )


def test_e8_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    decoded = nearest_e8(points)
    assert (decoded.sum(axis=1) % 2 == 0).all()
    assert set(np.unique((decoded % 1).sum(axis=1))) == {0, 4}
    assert (
        E8_NEIGHBOURS.shape == (240, 8)
        and ((points - decoded) @ E8_NEIGHBOURS.T).max() <= 1
    )


def test_high_recall_just_above_threshold_and_no_links_just_below(spark):
    rng = np.random.default_rng(1)
    originals = list(rng.normal(size=(1200, 64)))
    perturbed = [
        random_vector_with_cosine(rng, v, 0.9801 if i < 1000 else 0.9799)
        for i, v in enumerate(originals)
    ]
    actual, expected = linked(spark, originals + perturbed, [0] * 2400)
    assert all(actual[vec_id] in (expected[vec_id], (vec_id, 0)) for vec_id in expected)
    assert sum(n_links for _, n_links in actual.values()) >= 0.99 * 2000


def test_links_dense_clusters_chains_and_duplicates_with_small_tiles(spark):
    rng = np.random.default_rng(2)
    centre = rng.normal(size=32)
    chain = [rng.normal(size=32)]
    for _ in range(15):
        chain.append(random_vector_with_cosine(rng, chain[-1], 0.989))
    cluster = [
        random_vector_with_cosine(rng, centre, rng.uniform(0.985, 1))
        for _ in range(150)
    ]
    vectors = cluster + chain + [cluster[0]] * 100 + [3 * cluster[1]] + cluster[:20]
    actual, expected = linked(
        spark, vectors, [0] * (len(vectors) - 20) + [1] * 20, tile_vectors=16
    )
    assert actual == expected


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], 0)]
    rows += [
        (None, [1.0, 2.0], 0),
        (30, [1e300, 2e300], 0),
        *[(31, [1e-300, 2e-300], 0)] * 2,
    ]
    embeddings_df = add_conflicting_columns(
        create_local_dataframe(spark, rows, SCHEMA.replace("float", "double"))
    )
    actual = records(link_similar_vectors(embeddings_df, within="label"))
    assert len(actual) == len(rows)
    for row in actual:
        expected_links = {30: (30, 1, True), 31: (30, 1, False)}
        result = row["component_id"], row["n_links"], row["kept"]
        assert result == expected_links.get(row["vec_id"], (row["vec_id"], 0, True))
    assert_conflicting_columns_preserved(actual[0], ["label", "n_links"])


def test_empty_input_and_invalid_threshold(spark):
    assert (
        link_similar_vectors(create_local_dataframe(spark, [], SCHEMA)).collect() == []
    )
    with pytest.raises(ValueError):
        link_similar_vectors(create_local_dataframe(spark, [], SCHEMA), threshold=1.5)


def test_job_matches_brute_force(spark, sample_dir):
    rows = stored(sample_dir, "embeddings", "vec_id", "embedding", "label")
    components = brute_force.find_connected_components(
        [row[0] for row in rows], brute_force.find_cosine_pairs(rows, 0.98)
    )
    expected = {
        vec_id: (n_links, root, vec_id == root)
        for vec_id, (root, n_links) in components.items()
    }
    assert collect_by_key(jobs.embedding_dedup(spark, sample_dir)) == expected

import math

import numpy as np

from orderloom.llm.embeddings import (
    IndexSettings,
    measure_recall,
    find_near_duplicate_vectors,
)
from orderloom.llm.quantizers import (
    CoarseQuantizer,
    ProductQuantizer,
    asymmetric_distances,
)
from tests.llm.support import find_connected_components, table, with_clashing_columns
from tests.support import assert_same_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def generate_clustered_vectors(seed, num_clusters, cluster_size, max_noise):
    """Generate vectors around random centroids, each with a random noise level and magnitude."""
    rng = np.random.default_rng(seed)
    points = rng.standard_normal((num_clusters, 32)).repeat(cluster_size, axis=0)
    points += rng.standard_normal(points.shape) * rng.uniform(
        0, max_noise, (len(points), 1)
    )
    return points * rng.uniform(0.1, 10, (len(points), 1))


def make_vectors_df(spark, points, labels):
    return table(
        spark,
        list(zip(range(len(points)), points.tolist(), labels.tolist())),
        VECTORS_SCHEMA,
    )


def brute_force_components(points, labels):
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    adjacency = np.triu(
        (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels), 1
    )
    return find_connected_components(range(len(points)), zip(*np.nonzero(adjacency)))


def test_high_recall_with_no_false_positives(spark):
    points = generate_clustered_vectors(1, 600, 5, 0.4)
    labels = np.arange(len(points)) // 7 % 2
    vectors = make_vectors_df(spark, points, labels)
    expected = brute_force_components(points, labels)
    result = find_near_duplicate_vectors(vectors, settings=IndexSettings(list_size=12))
    actual = result.collect()
    assert all(
        row.n_links <= expected[row.vec_id][0]
        and row.component_id >= expected[row.vec_id][1]
        for row in actual
    )
    assert sum(row.n_links for row in actual) >= 0.98 * sum(
        degree for degree, _ in expected.values()
    )

    metrics = measure_recall(vectors, result, every=10).first()
    assert metrics.true_links == sum(
        expected[vec_id][0] for vec_id in range(0, len(points), 10)
    )
    assert metrics.recall >= 0.95


def test_exhaustive_probing_with_small_tiles_matches_brute_force_on_dense_clusters(
    strained,
):
    points = np.vstack(
        [
            generate_clustered_vectors(2, 1, 250, 0.25),
            generate_clustered_vectors(3, 40, 3, 0.4),
            generate_clustered_vectors(4, 2, 1, 0).repeat(30, axis=0),
        ]
    )
    labels = (np.arange(len(points)) % 9 == 0).astype(int)
    settings = IndexSettings(sample_size=40, recall=math.inf, tile_size=25)
    result = find_near_duplicate_vectors(
        make_vectors_df(strained, points, labels), settings=settings
    )
    expected = [
        (i, degree, component_id, i == component_id)
        for i, (degree, component_id) in brute_force_components(points, labels).items()
    ]
    assert_same_rows(result, expected)


def test_asymmetric_distances_are_within_quantization_error():
    rng = np.random.default_rng(5)
    points = rng.standard_normal((900, 20), np.float32)
    coarse = CoarseQuantizer.fit(points, 100, rng)
    list_ids, residuals = coarse.nearest(points, 3)
    assert len(coarse.levels) == 2 and np.allclose(
        points - coarse.centroids(list_ids[:, 0]), residuals, atol=1e-5
    )

    pq = ProductQuantizer.fit(residuals, rng)
    codes = pq.encode(residuals)
    errors = np.linalg.norm(residuals - pq.decode(codes), axis=1, keepdims=True)
    approx_distances = np.sqrt(
        asymmetric_distances(coarse, pq, list_ids[:, 0], codes, points[:50]).clip(0)
    )
    assert (
        np.abs(approx_distances - np.linalg.norm(points[:, None] - points[:50], axis=2))
        <= errors + 1e-2
    ).all()


def test_handles_invalid_vectors_ties_duplicates_and_column_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (10 + 2 * i + copy, vector, 1)
        for i, vector in enumerate(invalid_vectors)
        for copy in (0, 1)
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [(1, [1.0, 0.0], 1)] * 2 + [
        (2, [4.0, 3.0], 1),
        (3, [3e300, 4e300], 1),
        (4, [1.0, 0.0, 0.0], 1),
    ]
    rows += [
        (5, [1.0, 0.0], None),
        (6, [1.0, 0.0], None),
        (7, [1.0, 0.0], 2),
        (None, [1.0, 0.0], 1),
    ]
    singletons += [(vec_id, 0, vec_id, True) for vec_id in (4, 5, 6, 7, None)]
    result = find_near_duplicate_vectors(
        with_clashing_columns(table(spark, rows, VECTORS_SCHEMA)), min_cosine=0.8
    )
    assert_same_rows(
        result,
        [
            *singletons,
            (1, 2, 1, True),
            (1, 2, 1, True),
            (2, 3, 1, False),
            (3, 1, 1, False),
        ],
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_vectors(table(spark, [], VECTORS_SCHEMA)).collect() == []

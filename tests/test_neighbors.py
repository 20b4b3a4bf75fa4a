"""Test the partitioned nearest-neighbor search against a brute-force search."""

import tracemalloc

import numpy as np
import pytest

from lotlens.ml.distances import find_nearest_rows
from lotlens.ml.neighbors import NeighborIndex, KNearestNeighbors
from lotlens.ml.training_set import TrainingSet
from lotlens.session import create_local_dataframe
from tests.support import values

EXAMPLES_SCHEMA = "id bigint, label int, features array<double>"


@pytest.fixture(scope="module")
def search(spark):
    """Return an index (many small cells, one third duplicate rows), scaled queries and their true neighbors."""
    rng = np.random.default_rng(1)
    train_points = rng.normal(size=(900, 4))
    query_points = rng.normal(size=(120, 4))
    train_points[::3], query_points[0], query_points[1] = (
        train_points[0],
        train_points[0],
        50,
    )
    rows = [
        (row_id, row_id % 2, point)
        for row_id, point in enumerate(train_points.tolist())
    ]
    training_set = TrainingSet.from_examples(
        create_local_dataframe(spark, rows, EXAMPLES_SCHEMA)
    )
    queries_df = create_local_dataframe(
        spark,
        [
            (query_id, None, point)
            for query_id, point in enumerate(query_points.tolist())
        ],
        EXAMPLES_SCHEMA,
    )
    distances = np.linalg.norm(
        (query_points[:, None] - train_points) / train_points.std(axis=0), axis=2
    )
    expected = [
        (query_id, rank + 1, neighbor_id)
        for (query_id, rank), neighbor_id in np.ndenumerate(
            distances.argsort(kind="stable")[:, :5]
        )
    ]
    return (
        KNearestNeighbors(cell_rows=60, block_rows=40).fit(training_set),
        training_set.scaler.transform(queries_df),
        expected,
    )


def test_exact_search_matches_brute_force(search):
    index, queries_df, expected = search
    assert len(index.pivots) > 5
    assert values(index.nearest(queries_df), "id", "rank", "neighbor_id") == expected


def test_approximate_search_meets_minimum_recall(search):
    index, queries_df, expected = search
    actual = set(values(index.near(queries_df), "id", "neighbor_id"))
    assert len(actual) == len(expected)
    assert (
        np.mean(
            [(query_id, neighbor_id) in actual for query_id, _, neighbor_id in expected]
        )
        >= 0.8
    )


def test_zero_distance_neighbors_get_full_vote_weight(spark, search):
    neighbors = [
        (0, 1, 7, 1, 0.0),
        (0, 2, 8, 0, 0.1),
        (1, 1, 7, 1, 1.0),
        (1, 2, 8, 0, 4.0),
    ]
    neighbors_df = create_local_dataframe(
        spark,
        neighbors,
        "id bigint, rank int, neighbor_id bigint, target int, distance double",
    )
    assert values(search[0].vote(neighbors_df), "id", "probabilities") == [
        (0, [0, 1]),
        (1, [0.2, 0.8]),
    ]


@pytest.mark.parametrize("n_rows", [1, 4, 70, 5000])
@pytest.mark.parametrize("scale", [1e-25, 1, 1e19, 1e60])
def test_candidate_selection_is_robust_to_rounding_ties_and_outliers(n_rows, scale):
    rng = np.random.default_rng(2)
    block = rng.integers(-3, 4, (n_rows, 6)).astype(float)
    ids = rng.permutation(n_rows)
    block[::3] = 1000 + 1e-5 * rng.normal(size=block[::3].shape)
    block[-1] = 1e30
    block, query_points = scale * block, scale * np.vstack(
        [block[:150] + 1e-6, block[-2:], np.full(6, -1e45)]
    )
    distances = np.sqrt(np.square(query_points[:, None] - block).sum(axis=2))
    expected_indices = np.array(
        [np.lexsort((ids, query_distances))[:5] for query_distances in distances]
    )
    _, actual_indices, actual_distances = find_nearest_rows(query_points, block, ids, 5)
    assert actual_indices.tolist() == expected_indices.ravel().tolist()
    assert (
        actual_distances.tolist()
        == np.take_along_axis(distances, expected_indices, 1).ravel().tolist()
    )


def test_search_does_not_materialize_full_distance_matrix():
    block = np.random.default_rng(3).normal(size=(100_000, 4))
    tracemalloc.start()
    try:
        find_nearest_rows(block[:128], block, np.arange(len(block)), 5)
        assert tracemalloc.get_traced_memory()[1] < 4 * block.nbytes
    finally:
        tracemalloc.stop()


def test_search_has_no_empty_partitions(search):
    index, queries_df, _ = search
    candidates_df = index._search(index._route(queries_df, len(index.pivots)))
    assert min(candidates_df.rdd.glom().map(len).coalesce(2).collect()) > 0


def test_candidates_from_other_cells_are_pruned_by_search_radius(search, monkeypatch):
    index, queries_df, expected = search
    candidate_dfs = []
    original_best = NeighborIndex._best
    monkeypatch.setattr(
        NeighborIndex,
        "_best",
        lambda self, df: candidate_dfs.append(df) or original_best(self, df),
    )
    index.nearest(queries_df)
    assert candidate_dfs[-1].count() < 3 * len(expected)

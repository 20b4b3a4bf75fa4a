import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from lotlens.llm import queries
from lotlens.llm.hilbert import hilbert_index
from lotlens.llm.vector_search import nearest_neighbors
from tests.llm.support import documents
from tests.support import read_table_rows, values


def vectors(spark, rows):
    return documents(spark, rows, "vec_id bigint, embedding array<double>")


def recall(neighbors_df, rows, k=5):
    """Validate the scores and ranks in `neighbors_df` and return recall@k against the exact nearest neighbors."""
    ids = [row[0] for row in rows]
    matrix = np.array([row[1] for row in rows])
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    similarities = {
        query_id: dict(zip(ids, unit_vectors @ query_vector))
        for query_id, query_vector in zip(ids, unit_vectors)
        if query_id % 50 == 0
    }
    ranked = values(neighbors_df, "query_id", "rank", "vec_id", "score")
    assert [row[:2] for row in ranked] == list(
        product(sorted(similarities), range(1, k + 1))
    )
    assert ranked == sorted(ranked, key=lambda row: (row[0], -row[3], row[2]))
    assert all(
        query_id != neighbor_id
        and math.isclose(score, similarities[query_id][neighbor_id])
        for query_id, _, neighbor_id, score in ranked
    )
    exact_neighbors = {
        query_id: sorted(scores, key=scores.get)[-k - 1 : -1]
        for query_id, scores in similarities.items()
    }
    return np.mean(
        [
            neighbor_id in exact_neighbors[query_id]
            for query_id, _, neighbor_id, _ in ranked
        ]
    )


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_query_recall_is_at_least_90_percent(spark, medium_dir):
    rows = values(read_table_rows(medium_dir, "embeddings"), "vec_id", "embedding")
    assert recall(queries.nearest_embeddings(spark, medium_dir), rows) >= 0.9


def test_window_calibrated_on_sample_generalizes_to_other_queries(spark):
    rows = list(
        enumerate(np.random.default_rng(1).standard_normal((15_000, 32)).tolist())
    )
    assert (
        recall(
            nearest_neighbors(
                vectors(spark, rows), expr("vec_id % 50 = 0"), sample_size=60
            ),
            rows,
        )
        >= 0.9
    )


def test_narrow_window_gives_high_recall_on_clustered_vectors(spark):
    rng = np.random.default_rng(2)
    points = rng.standard_normal((200, 48))[
        rng.integers(200, size=4000)
    ] + 0.2 * rng.standard_normal((4000, 48))
    rows = list(enumerate(points.tolist()))
    assert (
        recall(
            nearest_neighbors(
                vectors(spark, rows), expr("vec_id % 50 = 0"), curves=4, window=16
            ),
            rows,
        )
        >= 0.95
    )


def test_breaks_ties_by_smallest_id_among_many_duplicate_vectors(spark):
    rows = [
        (vec_id, [1.0, 2.0] if vec_id % 2 == 0 else [-1.0, float(vec_id)])
        for vec_id in range(400)
    ]
    neighbors_df = nearest_neighbors(vectors(spark, rows), expr("vec_id = 398"), k=3)
    assert values(neighbors_df, "rank", "vec_id") == [(1, 0), (2, 2), (3, 4)]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        *enumerate(invalid_vectors, 10),
        (None, [1.0, 1.0]),
        (0, [1.0, 0.0]),
        (1, [1e300, 0.0]),
    ]
    rows += [(2, [-1e-300, 0.0])] * 2
    neighbors_df = nearest_neighbors(
        vectors(spark, rows), expr("vec_id = 0 OR vec_id >= 10")
    )
    assert values(neighbors_df, "query_id", "rank", "vec_id", "score") == [
        (0, 1, 1, 1.0),
        (0, 2, 2, -1.0),
    ]
    for input_rows, is_query in (
        ([], True),
        ([(0, [1.0])], True),
        ([(0, [1.0]), (1, [2.0])], False),
    ):
        empty_df = nearest_neighbors(vectors(spark, input_rows), lit(is_query))
        assert empty_df.dtypes == neighbors_df.dtypes and empty_df.isEmpty()

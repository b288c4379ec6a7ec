import math

import numpy as np
import pytest

from evenkeel.frames import create_small_df
from evenkeel.llm import nearest, queries
from evenkeel.llm.codebooks import Codebooks
from evenkeel.llm.nearest import MultiIndex, nearest_neighbours
from tests.llm.corpus import read_column_by_key
from tests.support import collect_tuples

SCHEMA = "vec_id long, embedding array<double>, score string"


def make_vector_df(spark, rows):
    return create_small_df(spark, [(*row, "clashes") for row in rows], SCHEMA)


def brute_force_knn(rows, query_rows, k=10):
    neighbours = []
    for query_id, query in query_rows:
        distances = sorted(
            (math.dist(query, v), vec_id) for vec_id, v in rows if vec_id != query_id
        )
        neighbours += [
            (query_id, rank, vec_id, d)
            for rank, (d, vec_id) in enumerate(distances[:k], 1)
        ]
    return neighbours


def recall(actual, expected):
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


def test_traverse_visits_all_cells_in_distance_order():
    rng = np.random.default_rng(0)
    codebooks = Codebooks.fit(rng.normal(size=(200, 5)), 7)
    query = rng.normal(size=5)
    centroids = [
        [*first, *second] for first in codebooks.first for second in codebooks.second
    ]
    expected = sorted(range(49), key=lambda cell: math.dist(query, centroids[cell]))
    assert list(codebooks.traverse(query)) == expected
    assert codebooks.cells_of(query[None]) == [expected[0]]


def test_corpus_search_reaches_90_percent_recall_with_exact_distances(spark, given_dir):
    vectors = read_column_by_key(given_dir, "embeddings", "embedding")
    expected = brute_force_knn(
        vectors.items(), [row for row in vectors.items() if row[0] % 100 == 0]
    )
    actual = sorted(collect_tuples(queries.nearest_embeddings(spark, given_dir)))
    assert [row[:2] for row in actual] == sorted(row[:2] for row in expected)
    assert recall(actual, expected) >= 0.9
    for query_id, _, vec_id, score in actual:
        assert score == pytest.approx(
            math.dist(vectors[query_id], vectors[vec_id]), rel=1e-14
        )


def test_clustered_vectors_reach_high_recall_with_partial_index_scan(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(60, 16)).repeat(50, axis=0) + rng.normal(
        0, 0.2, (3000, 16)
    )
    rows = list(enumerate(points.tolist()))
    index = MultiIndex.build(make_vector_df(spark, rows), sample_rows=1000)
    num_candidates = index.entries_for_recall(0.97)
    actual = collect_tuples(
        index.search(make_vector_df(spark, rows[::50]), num_candidates)
    )
    assert index.cell_sizes.sum() == len(rows) and num_candidates < len(rows) / 10
    assert recall(actual, brute_force_knn(rows, rows[::50])) >= 0.9


def test_skewed_cell_is_sharded_and_ties_break_by_lowest_id(spark, monkeypatch):
    monkeypatch.setattr(nearest, "_SHARD_BYTES", 20 * 3 * 8)
    monkeypatch.setattr(nearest, "_QUERIES_PER_TASK", 8)
    points = np.random.default_rng(2).integers(1, 5, (300, 3)).astype(float)
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    index = MultiIndex.build(make_vector_df(spark, rows))
    actual = sorted(
        collect_tuples(index.search(make_vector_df(spark, rows[::10] * 2), entries=300))
    )
    assert [row[:3] for row in actual] == [
        row[:3] for row in brute_force_knn(rows, rows[::10])
    ]


def test_ignores_invalid_vectors(spark):
    valid = [(0, [1.0, 0.0]), (1, [4.0, 4.0]), (2, [1.0, 1.0]), (2, [1.0, 1.0])]
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0],
    ]
    vectors = make_vector_df(
        spark, [*valid, *enumerate(invalid, 3), (None, [1.0, 0.5])]
    )
    assert sorted(
        collect_tuples(nearest_neighbours(vectors, vectors))
    ) == brute_force_knn(valid, valid[:3])


@pytest.mark.parametrize("rows", [[], [(0, [2.0])]], ids=["empty", "alone"])
def test_returns_empty_result_without_candidates(spark, rows):
    vectors = make_vector_df(spark, rows)
    assert collect_tuples(nearest_neighbours(vectors, vectors)) == []

from itertools import product

import numpy as np
import pytest

from changeloom.llm import neighbours
from changeloom.llm.hilbert import hilbert_index
from changeloom.llm.neighbours import exact_neighbours, nearest_neighbours, recall
from changeloom.llm.queries import find_embedding_neighbours
from tests.builders import collect_multiset, make_df
from tests.llm.corpora import with_conflicting_columns, stored

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def exact_neighbour_pairs(matrix, query_ids, k):
    scores = matrix[query_ids].astype(float) @ matrix.T.astype(float)
    scores[np.arange(len(query_ids)), query_ids] = -np.inf
    top_k = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    return {
        (query_id, neighbour_id)
        for query_id, row in zip(query_ids, top_k.tolist())
        for neighbour_id in row
    }


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[index.argsort()], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("shape", ["clustered", "unequal lengths"])
def test_recall_generalises_beyond_sampled_queries(
    spark, monkeypatch, configure, shape
):
    rng = np.random.default_rng(9)
    radii = []
    original_reach = neighbours._reach

    def record_radius(*args):
        radii.append(original_reach(*args))
        return radii[-1]

    monkeypatch.setattr(neighbours, "_reach", record_radius)
    monkeypatch.setattr(neighbours, "_LANE_QUERIES", 100)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 333})
    matrix = rng.standard_normal((4000, 24))
    if shape == "clustered":
        matrix = (
            0.1 * matrix + rng.standard_normal((100, 24))[rng.integers(100, size=4000)]
        )
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    else:
        matrix *= rng.uniform(0.2, 3, (4000, 1))
    matrix = matrix.astype(np.float32)
    vectors_df = make_df(spark, VECTOR_SCHEMA, enumerate(matrix.tolist()))
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 10 = 0"), 10, sample_queries=64
    )
    pairs = collect_multiset(result_df, "query_id", "vec_id")
    exact_pairs = exact_neighbour_pairs(matrix, range(0, 4000, 10), 10)
    assert pairs.total() == len(pairs) == len(exact_pairs)
    assert len(exact_pairs & pairs.keys()) >= 0.9 * len(exact_pairs)
    assert shape != "clustered" or radii[0] < 100


def test_handles_invalid_vectors_ties_duplicates_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("inf"), 1],
    ]
    rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (2, [2]),
        (4, [1, 5]),
        (3, [1, -5]),
        (None, [9, 9]),
    ]
    vectors_df = with_conflicting_columns(
        make_df(spark, VECTOR_SCHEMA, [*rows, *enumerate(invalid_vectors, 10)]),
        "key place score",
    )
    queries_df = vectors_df.filter("vec_id NOT BETWEEN 2 AND 4")
    expected = collect_multiset([(1, 1, 2, 2.0), (1, 2, 3, 1.0), (1, 3, 4, 1.0)])
    assert collect_multiset(nearest_neighbours(vectors_df, queries_df, 20)) == expected
    assert collect_multiset(exact_neighbours(vectors_df, queries_df, 20)) == expected
    assert nearest_neighbours(vectors_df, queries_df.limit(0), 20).count() == 0
    assert nearest_neighbours(vectors_df.limit(0), queries_df, 20).count() == 0


def test_identical_vectors_break_ties_by_smallest_id(spark):
    vectors_df = make_df(
        spark, VECTOR_SCHEMA, [(vec_id, [0.1, 0.2, 0.7]) for vec_id in range(600)]
    )
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    result_df = nearest_neighbours(vectors_df, queries_df, 5)
    assert recall(result_df, exact_neighbours(vectors_df, queries_df, 5)) == 1


def test_neighbour_ranks_scores_and_recall_on_sample_data(spark, sample):
    rows = sorted(stored(sample, "embeddings"), key=lambda row: row["vec_id"])
    matrix = np.array([row["embedding"] for row in rows])
    actual = sorted(
        collect_multiset(find_embedding_neighbours(spark, sample)).elements()
    )
    query_ids = range(0, len(rows), 20)
    assert [row[:2] for row in actual] == list(product(query_ids, range(1, 21)))
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    for query_id, _, neighbour_id, score in actual:
        assert score == pytest.approx(
            matrix[query_id] @ matrix[neighbour_id], abs=1e-14
        )
    exact_pairs = exact_neighbour_pairs(matrix, query_ids, 20)
    assert len(exact_pairs & {(row[0], row[2]) for row in actual}) >= 0.9 * len(
        exact_pairs
    )

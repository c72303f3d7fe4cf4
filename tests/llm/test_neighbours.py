from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from strikemart.llm import queries
from strikemart.llm.hilbert import hilbert_keys
from strikemart.llm.neighbours import choose_search_params, find_nearest_neighbours
from tests.llm.corpus import with_conflicting_columns


def vector_table(spark, rows: list[tuple]):
    ids = pa.array([row[0] for row in rows], pa.int64())
    vectors = pa.array([row[1] for row in rows], pa.list_(pa.float32()))
    return spark.createDataFrame(pa.table({"vec_id": ids, "embedding": vectors}))


def exact_neighbours(vectors: np.ndarray, query_stride: int, k: int) -> set[tuple]:
    scores = vectors[::query_stride].astype(float) @ vectors.T.astype(float)
    ranked = zip(
        range(0, len(vectors), query_stride), np.argsort(-scores, kind="stable")
    )
    return {
        (query_id, vec_id)
        for query_id, ranked_ids in ranked
        for vec_id in ranked_ids[ranked_ids != query_id][:k]
    }


@pytest.mark.parametrize(("axes", "bits"), [(2, 5), (3, 3), (5, 2), (12, 1)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)), np.uint8).T
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(cells.shape[1]))
    assert (
        np.abs(np.diff(cells[:, np.argsort(keys)].astype(int))).sum(axis=0) == 1
    ).all()


@pytest.mark.parametrize("shape", ["uniform", "uneven norms", "clusters"])
def test_recall_against_brute_force(spark, shape):
    rng = np.random.default_rng(1)
    vectors, options = rng.normal(size=(3000, 32)), {}
    if shape == "clusters":
        vectors = (
            0.25 * vectors + rng.normal(size=(100, 32))[rng.integers(0, 100, 3000)]
        )
        options = {"curves": 6, "window": 20}
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if shape == "uneven norms":
        vectors *= rng.lognormal(0, 0.5, (3000, 1))
    vectors = vectors.astype(np.float32)
    vectors_df = vector_table(spark, list(enumerate(vectors)))
    result = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 10 = 0"), 10, **options
    ).collect()

    exact_pairs = exact_neighbours(vectors, 10, 10)
    assert len(result) == len(exact_pairs)
    assert len(
        exact_pairs & {(row.query_id, row.vec_id) for row in result}
    ) >= 0.9 * len(exact_pairs)
    vectors_f64 = vectors.astype(float)
    expected_scores = [
        vectors_f64[row.query_id] @ vectors_f64[row.vec_id] for row in result
    ]
    assert [row.score for row in result] == pytest.approx(expected_scores, abs=1e-12)
    result.sort(key=lambda row: (row.query_id, -row.score, row.vec_id))
    assert [row.rank for row in result] == list(range(1, 11)) * 300


def test_query_meets_recall_target_on_sample_embeddings(spark, data_root):
    table = pq.read_table(data_root / "sf0.1/embeddings.parquet").sort_by("vec_id")
    assert table["vec_id"].to_pylist() == list(range(len(table)))
    exact_pairs = exact_neighbours(np.array(table["embedding"].to_pylist()), 20, 20)
    result = queries.embedding_neighbours(spark, str(data_root / "sf0.1")).collect()
    assert len(result) == len(exact_pairs)
    assert len(
        exact_pairs & {(row.query_id, row.vec_id) for row in result}
    ) >= 0.9 * len(exact_pairs)


def test_adds_curve_only_when_scoring_savings_exceed_its_cost():
    large_gap = 400_000
    gaps = np.array(
        [
            [5, large_gap, large_gap],
            [large_gap, 7, large_gap],
            [large_gap, large_gap, 9],
            [8, 8, 8],
        ]
    )
    assert choose_search_params(gaps, 0.9, 10**6, 10**5, 1) == (3, 9)
    assert choose_search_params(gaps, 0.9, 10**6, 10, 2) == (2, large_gap)
    assert choose_search_params(gaps, 0.5, 10**6, 10**5, 1) == (2, 7)


def test_handles_ties_duplicates_and_invalid_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 9.0],
        [float("inf"), 1.0],
    ]
    rows = [(n, [1.0, 0.0]) for n in range(100, 600)] + [
        (100, [1.0, 0.0]),
        (None, [9.0, 9.0]),
    ]
    rows += [
        *enumerate(invalid_vectors),
        (50, [1.0, 2.0]),
        (50, [1.0, 1.0]),
        (700, [2.0]),
        (800, [0, 1]),
    ]
    vectors_df = with_conflicting_columns(
        vector_table(spark, rows), "score", "point", "vector", "rank"
    )
    queries_df = vectors_df.filter("vec_id in (0, 1, 2, 3, 4, 5, 100, 599, 800)")
    assert sorted(
        map(tuple, find_nearest_neighbours(vectors_df, queries_df, 3).collect())
    ) == [
        (100, 1, 700, 2.0),
        (100, 2, 50, 1.0),
        (100, 3, 101, 1.0),
        (599, 1, 700, 2.0),
        (599, 2, 50, 1.0),
        (599, 3, 100, 1.0),
        (800, 1, 50, 2.0),
        (800, 2, 100, 0.0),
        (800, 3, 101, 0.0),
    ]


@pytest.mark.parametrize("size", [0, 1, 3])
def test_small_inputs_return_all_candidates(spark, size):
    vectors_df = vector_table(spark, [(n, [1.0, -n]) for n in range(size)])
    assert find_nearest_neighbours(vectors_df, vectors_df, curves=2).count() == size * (
        size - 1
    )


def test_full_window_search_is_exact_with_batched_curves(spark):
    vectors = np.random.default_rng(2).normal(size=(150, 8)).astype(np.float32)
    vectors_df = vector_table(spark, list(enumerate(vectors)))
    result = find_nearest_neighbours(
        vectors_df, vectors_df, 4, curves=3, window=150, curves_at_once=2
    ).collect()
    assert {(row.query_id, row.vec_id) for row in result} == exact_neighbours(
        vectors, 1, 4
    )

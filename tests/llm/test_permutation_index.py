"""Tests comparing the permutation index's nearest-neighbour search with brute force."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from credit_signals.llm import queries
from credit_signals.llm.permutation_index import PermutationIndex, _Segment, recall
from tests.llm.conftest import read_rows, with_conflicting_columns
from tests.support.compare import assert_same_rows, collect_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(rows, query_ids, k):
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows], float)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for query_id in query_ids:
        scores = (unit_vectors * unit_vectors[ids == query_id][0]).sum(axis=1)
        top_k = [idx for idx in np.lexsort((ids, -scores)) if ids[idx] != query_id][:k]
        yield from (
            (query_id, rank, int(ids[idx]), float(scores[idx]))
            for rank, idx in enumerate(top_k, 1)
        )


def test_sample_recall_is_high_and_scores_are_exact(spark, larger_sample_dir):
    rows = read_rows(larger_sample_dir, "embeddings", "vec_id", "embedding")
    expected = {
        (a, b): score
        for a, _, b, score in brute_force_knn(
            rows, [n for n, _ in rows if n % 50 == 0], 5
        )
    }
    actual = {
        (a, b): score
        for a, _, b, score in collect_rows(
            queries.nearest_neighbours(spark, larger_sample_dir)
        )
    }
    assert len(actual) == len(expected)
    assert len(actual.keys() & expected.keys()) >= 0.95 * len(expected)
    assert all(
        actual[pair] == pytest.approx(expected[pair], abs=1e-14)
        for pair in actual.keys() & expected.keys()
    )


def test_inverted_index_computes_footrule_distance():
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 6))
    pivots = rng.normal(size=(20, 6))
    prefix_length = 7
    stored_segment = _Segment.store(
        pa.record_batch({"id": range(300), "vector": vectors.tolist()}),
        pivots,
        prefix_length,
    )
    permutations = np.argsort(-vectors @ pivots.T, axis=1)
    positions = np.minimum(np.argsort(permutations, axis=1), prefix_length)
    distances = _Segment(stored_segment, prefix_length, 1.0, 1).footrule(
        permutations[0, :prefix_length]
    )
    assert distances.tolist() == np.abs(positions - positions[0]).sum(axis=1).tolist()


def test_full_rerank_is_exact_and_partial_rerank_lowers_recall(table):
    rows = list(enumerate(np.random.default_rng(4).normal(size=(400, 16)).tolist()))
    vectors_df = table(VECTOR_SCHEMA, rows)
    index = PermutationIndex.build(vectors_df, n_pivots=32, prefix=8, segment_rows=100)
    query_df = vectors_df.filter("vec_id < 9")
    exact_df = index.search(query_df, rerank_share=1)
    assert_same_rows(exact_df, brute_force_knn(rows, range(9), 5))
    assert (
        0.3 < recall(index.search(query_df, rerank_share=0, min_rerank=5), exact_df) < 1
    )


def test_breaks_ties_between_duplicates_by_smallest_id(table):
    rng = np.random.default_rng(5)
    duplicate_vector = rng.normal(size=8).tolist()
    rows = [
        (n, rng.normal(size=8).tolist() if n % 3 else duplicate_vector)
        for n in range(900)
    ]
    vectors_df = table(VECTOR_SCHEMA, rows)
    result_df = PermutationIndex.build(vectors_df, segment_rows=300).search(
        vectors_df.filter("vec_id IN (6, 600)"), min_rerank=1
    )
    assert_same_rows(result_df, brute_force_knn(rows, [6, 600], 5))


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(table):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [1e30, 1e30]),
        (2, [-1e-30, 0.0]),
        (2, [-1e-30, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    vectors_df = with_conflicting_columns(
        table(
            VECTOR_SCHEMA,
            [*valid_rows, *enumerate(invalid_vectors, 3), (None, [1.0, 1.0])],
        )
    )
    assert_same_rows(
        PermutationIndex.build(vectors_df).search(vectors_df),
        brute_force_knn(valid_rows, range(3), 5),
    )


@pytest.mark.parametrize("n_rows", [0, 300])
def test_saved_index_round_trips_and_cannot_be_overwritten(
    spark, table, tmp_path, n_rows
):
    vectors_df = table(
        VECTOR_SCHEMA,
        enumerate(np.random.default_rng(6).normal(size=(n_rows, 8)).tolist()),
    )
    index = PermutationIndex.build(vectors_df, n_pivots=32, prefix=8, segment_rows=100)
    query_df = vectors_df.filter("vec_id < 9")
    index.save(str(tmp_path))
    with pytest.raises(AnalysisException, match="already exists"):
        index.save(str(tmp_path))
    loaded_index = PermutationIndex.load(spark, str(tmp_path))
    assert_same_rows(
        loaded_index.search(query_df, min_rerank=5),
        index.search(query_df, min_rerank=5),
    )

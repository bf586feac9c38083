"""Tests that pruned top-k inner product search exactly matches brute force."""

import numpy as np
import pytest

from furrow.llm import top_products
from furrow.llm.length_buckets import Vectors, candidate_mask
from furrow.llm.top_products import top_inner_products
from tests.comparison import create_df, collect_sorted_tuples
from tests.llm.texts import with_clashing_columns


def table(spark, rows):
    return with_clashing_columns(
        create_df(spark, rows, "vec_id long, vector array<long>")
    )


def brute_force_top_k(queries, vectors, k):
    def rank_vectors(query_id, query):
        products = (
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        )
        return [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(products)[:k], start=1)
        ]

    return [row for query in sorted(queries) for row in rank_vectors(*query)]


def as_vectors(matrix):
    return Vectors(np.arange(len(matrix)), matrix, np.linalg.norm(matrix, axis=1))


def test_multiple_shards_with_skewed_norms_and_ties(spark, monkeypatch):
    monkeypatch.setattr(top_products, "BLOCK_QUERIES", 40)
    rng = np.random.default_rng(0)
    random_vectors = rng.normal(size=(2400, 4)) * rng.lognormal(3, 0.7, (2400, 1))
    matrix = np.vstack(
        [random_vectors, [[300, 0, 0, 0]] * 600, np.zeros((30, 4))]
    ).astype(int)
    vectors = list(enumerate(rng.permutation(matrix).tolist()))
    result_df = top_inner_products(
        table(spark, vectors[::25]), table(spark, vectors), 10, shard_components=2000
    )
    assert collect_sorted_tuples(result_df) == brute_force_top_k(
        vectors[::25], vectors, 10
    )


def test_negative_scores_and_k_larger_than_first_shard(spark):
    vectors = [(vec_id, [vec_id + 1, vec_id % 7]) for vec_id in range(300)]
    queries = [(-1, [-3, -1]), (-2, [0, 0]), (5, [1, 2])]
    result_df = top_inner_products(
        table(spark, queries), table(spark, vectors), 150, shard_components=300
    )
    assert collect_sorted_tuples(result_df) == brute_force_top_k(queries, vectors, 150)


def test_edge_case_rows_and_products_beyond_double_precision(spark):
    large_value = 2**30
    valid_rows = [
        (1, [large_value + 1, 1]),
        (2, [large_value + 1, 2]),
        (3, [large_value + 1, 3]),
        (4, []),
        (5, [7]),
        (6, [1, 1, 1]),
    ]
    ignored_rows = [
        (7, None),
        (8, [1, None]),
        (None, [5, 5]),
        (9, [2**31]),
        valid_rows[0],
        (5, [6, 9]),
    ]
    vectors_df = table(spark, valid_rows + ignored_rows)
    assert collect_sorted_tuples(
        top_inner_products(vectors_df, vectors_df, 20)
    ) == brute_force_top_k(valid_rows, valid_rows, 20)


def test_empty_queries_or_vectors_return_no_rows(spark):
    non_empty_df = table(spark, [(1, [1]), (2, [2])])
    empty_df = table(spark, [])
    assert (
        top_inner_products(non_empty_df, empty_df, 3).isEmpty()
        and top_inner_products(empty_df, non_empty_df, 3).isEmpty()
    )


@pytest.mark.parametrize(
    ("shortest", "threshold", "most_kept"), [(999, 0.97, 0.1), (100, 0.6, 0.5)]
)
def test_pruning_reduces_candidates_without_false_negatives(
    shortest, threshold, most_kept
):
    rng = np.random.default_rng(1)
    queries = as_vectors(100 * rng.normal(size=(200, 4)))
    directions = as_vectors(100 * rng.normal(size=(500, 4))).directions
    bucket = as_vectors(directions * np.linspace(1000, shortest, 500)[:, None])
    is_candidate = candidate_mask(queries, bucket, np.full(200, threshold))
    meets_threshold = queries.directions @ bucket.matrix.T >= threshold * 1000
    assert (
        meets_threshold.any()
        and is_candidate[meets_threshold].all()
        and is_candidate.mean() < most_kept
    )

"""Tests that compare vector-approximation (VA-file) search with brute-force search."""

import math
from collections import Counter
from operator import mul

import numpy as np
import pytest
from pyspark.sql.functions import lit

from liftwright.llm.vector_search import (
    ApproximationFile,
    build_index,
    quantise_embeddings,
    search_top_k,
)
from tests.llm.corpus import collect_row_counts, make_dataframe

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(rows: list[tuple], k: int) -> Counter:
    vectors = [
        (vec_id, tuple(math.floor(256 * x) for x in vector)) for vec_id, vector in rows
    ]
    expected = Counter()
    for query_id, query in {row for row in vectors if row[0] % 10 == 0}:
        candidates = [
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        expected.update(
            (query_id, rank, vec_id, -distance)
            for rank, (distance, vec_id) in enumerate(sorted(candidates)[:k], 1)
        )
    return expected


def search(spark, rows: list[tuple], k: int) -> Counter:
    vectors_df = quantise_embeddings(
        make_dataframe(spark, rows, EMBEDDINGS_SCHEMA).withColumn("vector", lit("own")),
        256,
    )
    return collect_row_counts(
        search_top_k(
            build_index(vectors_df, block_rows=70),
            vectors_df.filter("vec_id % 10 = 0"),
            k,
            block_rows=12,
        )
    )


@pytest.mark.parametrize("bits", [1, 5, 8])
def test_distance_bounds_contain_exact_distances(bits):
    vectors = np.random.default_rng(bits).integers(-(10**8), 10**8, (300, 6))
    lower, upper = ApproximationFile.build(
        np.arange(300), vectors, bits
    ).distance_bounds(vectors)
    assert (lower <= -vectors @ vectors.T).all() and (
        -vectors @ vectors.T <= upper
    ).all()


def test_search_reads_few_exact_vectors():
    vectors = np.random.default_rng(0).normal(0, 32, (8000, 64)).astype(np.int64)
    results = ApproximationFile.build(np.arange(8000), vectors, 5).search(
        np.arange(20), vectors[:20], 5
    )
    assert np.mean([n_read for *_, n_read in results]) < 0.05 * len(vectors)


def test_search_is_exact_with_ties_and_heavily_duplicated_vector(spark, many_ranges):
    vectors = (np.random.default_rng(1).integers(-3, 4, (200, 5)) / 7).tolist()
    rows = list(enumerate(vectors + [vectors[0]] * 100))
    assert search(spark, rows, 5) == brute_force_knn(rows, 5)


def test_scores_do_not_overflow_with_many_queries_in_one_block(spark):
    vectors = np.random.default_rng(2).integers(-127, 128, (600, 8))
    vectors_df = make_dataframe(
        spark, enumerate(vectors.tolist()), "vec_id long, vector array<long>"
    )
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, scores.min() - 1)
    expected = Counter(
        zip(range(600), scores.argmax(axis=1).tolist(), scores.max(axis=1).tolist())
    )
    assert (
        collect_row_counts(
            search_top_k(build_index(vectors_df), vectors_df, 1),
            "query_id",
            "vec_id",
            "score",
        )
        == expected
    )


def test_search_handles_edge_cases_and_drops_invalid_rows(spark):
    valid_rows = [
        (0, [1.0, -1.0]),
        (0, [1.0, -1.0]),
        (-10, []),
        (20, [1e6, 1e6, 1e6]),
        (3, [-0.001]),
        (4, [1e6, 0.5]),
    ]
    invalid_rows = [
        (30, None),
        (40, [None, 1.0]),
        (5, [math.nan]),
        (50, [-math.inf]),
        (None, [1.0]),
        (60, [1e300]),
    ]
    assert search(spark, valid_rows + invalid_rows, 9) == brute_force_knn(valid_rows, 9)
    assert search(spark, valid_rows[:1], 5) == search(spark, [], 5) == {}

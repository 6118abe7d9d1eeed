"""Test exact top-k search against a brute-force reference."""

import math
import random

import duckdb
import pytest

from driftline.llm.definitions import NEAREST_EMBEDDINGS_SQL
from driftline.llm.queries import nearest_embeddings
from driftline.llm.top_k import top_k
from tests.llm.support import with_conflicting_columns, write_tables
from tests.support import assert_same_rows, create_df, collect_sorted_rows


def create_vectors_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, rows, "vec_id bigint, vector array<bigint>")
    )


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


def test_job_matches_reference_sql(spark, corpus):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus}/embeddings.parquet").create_view(
            "embeddings"
        )
        assert_same_rows(
            nearest_embeddings(spark, corpus),
            connection.sql(NEAREST_EMBEDDINGS_SQL).to_arrow_table(),
        )


@pytest.mark.parametrize(("density", "greatest"), [(1.0, 2), (0.04, 3), (0.5, 10**8)])
def test_blockwise_search_handles_sparse_ragged_and_tied_vectors(
    spark, density, greatest
):
    rng = random.Random(2)

    def generate_vector():
        size = rng.randint(0, 40)
        return [
            rng.randint(-greatest, greatest) * (rng.random() < density)
            for _ in range(size)
        ]

    rows = [(n, generate_vector()) for n in range(-20, 200)] + [
        (n, [1] * 40) for n in range(200, 300)
    ]
    result_df = top_k(
        create_vectors_df(spark, rows[::3]),
        create_vectors_df(spark, rows),
        4,
        block_rows=60,
    )
    assert collect_sorted_rows(result_df) == list(brute_force_top_k(rows[::3], rows, 4))


def test_dot_product_is_exact_when_large_components_cancel(spark):
    rows = [(0, [2**40, 2**40, 1]), (1, [2**40, -(2**40), 7]), (2, [0, 0, -1])]
    assert collect_sorted_rows(
        top_k(create_vectors_df(spark, rows[:1]), create_vectors_df(spark, rows), 5)
    ) == [(0, 1, 1, 7), (0, 2, 2, -1)]


def test_ignores_invalid_and_duplicate_rows(spark, tmp_path):
    invalid_rows = [
        (50, None),
        (100, [1.0, None]),
        (3, [math.nan, 1.0]),
        (4, [math.inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    valid_rows = [(0, [1.0, -0.001]), (1, [0.5, 0.5]), (2, [])] * 2
    result_df = nearest_embeddings(
        spark, write_tables(tmp_path, embeddings=invalid_rows + valid_rows)
    )
    assert collect_sorted_rows(result_df) == [(0, 1, 1, 256 * 128 - 128), (0, 2, 2, 0)]

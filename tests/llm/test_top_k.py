"""Tests comparing no-random-access (NRA) top-k search with a brute-force reference."""

import random

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import table
from tests.support import assert_same_rows, collect_rows
from trendlens.llm.queries import NEAREST_VECTORS_SQL, nearest_vectors
from trendlens.llm.top_k import (
    SortedLists,
    nra_top_k,
    quantize,
    shard_size,
    top_k_search,
)

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(rows, k):
    rows = [row for row in rows if None not in row and None not in row[1]]
    for index, (query_id, query) in enumerate(rows):
        candidates = rows[:index] + rows[index + 1 :]
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), n) for n, vector in candidates
        )
        if query_id % 3 == 0:
            for rank, (score, vec_id) in enumerate(scored[:k], start=1):
                yield query_id, rank, vec_id, -score


@settings(deadline=None, database=None, derandomize=True, max_examples=200)
@given(
    st.integers(1, 90),
    st.integers(0, 6),
    st.integers(1, 9),
    st.integers(1, 7),
    st.integers(0),
)
def test_single_block_with_many_ties_matches_brute_force(
    size, dimensions, max_abs_value, k, seed
):
    vectors = (
        np.random.default_rng(seed).integers(
            -max_abs_value, max_abs_value, (size, dimensions)
        )
        * 1.0
    )
    results = nra_top_k(SortedLists(vectors), vectors, np.arange(size), k)
    ranking = np.argsort(-vectors @ vectors.T, kind="stable")
    expected = {
        (query, n) for query, row in enumerate(ranking) for n in row[row != query][:k]
    }
    assert sorted(pair for batch in results for pair in zip(*batch)) == sorted(expected)


def test_scan_stops_early_when_remaining_candidates_cannot_reach_top_k():
    vectors = np.random.default_rng(0).integers(-9, 10, (4000, 8)).astype(float)
    vectors[[5, 6]] = 100
    sorted_lists, steps = SortedLists(vectors), []
    bounds_iter = sorted_lists.read()
    sorted_lists.read = lambda: (steps.append(1) or bounds for bounds in bounds_iter)
    ((_, top_indices),) = nra_top_k(sorted_lists, np.ones((1, 8)), np.array([-1]), 2)
    assert top_indices.tolist() == [5, 6] and len(steps) == 1 < len(list(bounds_iter))


@pytest.mark.parametrize(("size", "block_vectors"), [(0, 9), (1, 9), (3, 1), (150, 16)])
def test_search_handles_edge_case_rows_across_blocks(spark, size, block_vectors):
    rng = random.Random(size)
    rows = [(n, [rng.randint(-3, 3) for _ in range(5)]) for n in range(-3, size - 3)]
    if size > 100:
        large_value_rows = [(300, [2**31, 1]), (301, [2**31, 0]), (302, [2**31, 1])]
        rows += [
            *large_value_rows,
            rows[0],
            (None, [9] * 5),
            (303, None),
            (306, [1, None]),
            (309, []),
        ]
    result_df = top_k_search(
        table(spark, VECTORS_SCHEMA, rows), F.col("vec_id") % 3 == 0, 5, block_vectors
    )
    assert_same_rows(collect_rows(result_df), list(brute_force_top_k(rows, 5)))


def test_search_breaks_ties_across_blocks_within_tile(spark):
    rng = random.Random(5)
    rows = [(n, [rng.randint(-1, 1) for _ in range(4)]) for n in range(400)]
    result_df = top_k_search(
        table(spark, VECTORS_SCHEMA, rows), F.col("vec_id") % 3 == 0, 5, block_vectors=3
    )
    assert_same_rows(collect_rows(result_df), list(brute_force_top_k(rows, 5)))


def test_shard_size_scales_with_input_up_to_memory_limit():
    sizes = [
        shard_size(num_rows, num_rows // 50, 64, 200, 4096)
        for num_rows in (0, 10**5, 10**6, 10**9)
    ]
    assert sizes == [4096, 4096, 10_000, 32_768]
    assert shard_size(10**9, 10**7, 1024, 200, 4096) == 4096


def test_quantize_rounds_down_and_returns_null_for_invalid_embeddings(spark):
    invalid_embeddings = [None, [1.0, None], [float("nan")], [float("-inf")], [1e30]]
    rows = enumerate([[0.5, -0.001, 0.999], [], *invalid_embeddings])
    input_df = table(spark, "vec_id long, embedding array<float>", rows).orderBy(
        "vec_id"
    )
    actual = [
        vector
        for (vector,) in collect_rows(input_df.select(quantize("embedding", 256)))
    ]
    assert actual == [[128, -1, 255], []] + [None] * len(invalid_embeddings)


def test_nearest_vectors_matches_sql_on_sample_embeddings(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(NEAREST_VECTORS_SQL).to_arrow_table()
    actual = nearest_vectors(spark, sample_dir).toArrow()
    assert actual.schema.types == expected.schema.types
    assert_same_rows(collect_rows(actual), collect_rows(expected))

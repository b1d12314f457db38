from math import floor, inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import create_df, collect_sorted_rows
from tripledger.llm.top_k import nearest_embeddings, quantise, top_inner_products
from tripledger.sources.datasets import load


def brute_force(
    vectors: dict, queries: dict, k: int = 5, skip_own_id: bool = True
) -> list[tuple]:
    rows = []
    for query_id, query in sorted(queries.items()):
        candidate_ids = (
            vec_id for vec_id in vectors if not (skip_own_id and vec_id == query_id)
        )
        ranked = sorted(
            (-sum(x * y for x, y in zip(query, vectors[vec_id])), vec_id)
            for vec_id in candidate_ids
        )
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return rows


def table(spark, rows):
    vectors_df = create_df(
        spark, "vec_id bigint, vector array<bigint>", rows
    ).repartition(3)
    return vectors_df.withColumns(
        dict.fromkeys(["norm", "band", "block", "floor"], F.lit("extra"))
    )


def test_handles_unequal_norms_ties_and_duplicates_across_bands_and_blocks(spark):
    rng = np.random.default_rng(0)
    matrix = (
        rng.normal(size=(600, 8))
        * rng.lognormal(size=(600, 1))
        * [9, 7, 5, 3, 1, 1, 1, 1]
    )
    matrix[::3], matrix[1], matrix[2] = 3 * matrix[5], 0, 2**29 + 1
    vectors = dict(enumerate(matrix.astype(int).tolist()))
    queries = dict(list(vectors.items())[:150])
    input_dfs = table(spark, vectors.items()), table(spark, queries.items())
    assert collect_sorted_rows(
        top_inner_products(*input_dfs, block_values=500)
    ) == brute_force(vectors, queries)


def test_raises_when_sum_of_products_may_overflow(spark):
    vectors_df = table(spark, [(1, [2**30 + 1] * 8), (2, [1] * 8)])
    with pytest.raises(ValueError, match="fit in 64 bits"):
        top_inner_products(vectors_df, vectors_df)


def test_handles_edge_cases_and_fewer_candidates_than_k(spark):
    valid_vectors = {1: [3, -1], 2: [-2, -2, 5], 3: [], 4: [1, 1]}
    rows = [
        *valid_vectors.items(),
        (4, [1, 1]),
        (4, [0, 9]),
        (5, None),
        (6, [1, None]),
        (None, [9, 9]),
    ]
    queries = valid_vectors | {7: [1, 1, 1, 1, 1]}
    input_dfs = table(spark, rows), table(spark, [*rows, (7, queries[7])])
    actual_df = top_inner_products(*input_dfs, skip_own_id=False)
    assert collect_sorted_rows(actual_df) == brute_force(
        valid_vectors, queries, skip_own_id=False
    )


def test_quantise_rounds_down_and_maps_non_finite_values_to_null(spark):
    df = create_df(spark, "x array<float>", [([0.5, -0.001, nan, inf, -inf, None],)])
    assert df.select(quantise(df.x)).first()[0] == [128, -1, None, None, None, None]


def test_raises_when_single_product_may_overflow(spark):
    vectors_df = table(spark, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(ValueError, match="64 bits"):
        top_inner_products(vectors_df, vectors_df)


def test_empty_input(spark):
    vectors_df = table(spark, [(1, [1])])
    empty_df = table(spark, [])
    assert (
        top_inner_products(empty_df, vectors_df).count()
        == top_inner_products(vectors_df, empty_df).count()
        == 0
    )


def test_report_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = load(spark, sample_dir, "embeddings").collect()
    vectors = {row.vec_id: [floor(256 * x) for x in row.embedding] for row in rows}
    queries = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 50 == 0}
    assert collect_sorted_rows(nearest_embeddings(spark, sample_dir)) == brute_force(
        vectors, queries
    )

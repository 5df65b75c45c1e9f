"""Tests for branch-and-bound top-k search against a brute-force reference."""

import math
import random

import numpy as np
import pytest

from tests.support import assert_same_rows, make_df, write_table
from tickloom.llm import queries
from tickloom.llm.top_k import (
    BlockSizes,
    compute_suffix_norms,
    prune_and_score_candidates,
    search_top_k,
)


def brute_force_top_k(
    vectors: dict[int, list], query_ids: list[int], k: int
) -> list[dict]:
    results = []
    for query_id in query_ids:
        scores = [
            (-sum(x * y for x, y in zip(vectors[query_id], vectors[vec_id])), vec_id)
            for vec_id in vectors
            if vec_id != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], start=1):
            results.append(
                {
                    "query_id": query_id,
                    "rank": rank,
                    "vec_id": vec_id,
                    "score": -neg_score,
                }
            )
    return results


@pytest.mark.parametrize("number", ["long", "double"])
def test_top_k_matches_brute_force(spark, number):
    rng = random.Random(12)
    scale = 1 if number == "long" else 0.25
    vectors = {
        vec_id: [scale * rng.randint(-3, 3) for _ in range(11)] for vec_id in range(200)
    }
    vectors |= dict.fromkeys(range(200, 300), vectors[0]) | {
        300: [0 * scale] * 11,
        310: [scale],
        320: [],
    }
    edge_cases = [
        (330, None),
        (340, [scale, None]),
        (None, vectors[1]),
        (10, vectors[10]),
        (20, [9 * scale]),
    ]
    schema = f"vec_id long, embedding array<{number}>, row int"
    embeddings_df = make_df(
        spark, [(*row, 0) for row in [*vectors.items(), *edge_cases]], schema
    )
    result_df = search_top_k(
        embeddings_df.filter("vec_id % 10 = 0"),
        embeddings_df,
        4,
        BlockSizes(queries=12, candidates=70, dimensions=3),
    )
    assert_same_rows(
        result_df,
        brute_force_top_k(
            vectors, [vec_id for vec_id in vectors if vec_id % 10 == 0], 4
        ),
    )


def test_nearest_vectors_quantizes_and_skips_invalid_vectors(spark, tmp_path):
    valid = {0: [0.5, -0.001], 1: [-0.25, 0.3], 50: [1.0, 1.0]}
    invalid = {
        2: [math.nan, 1.0],
        100: [math.inf, 0.0],
        3: None,
        4: [1.0, None],
        5: [1e30, 0.0],
    }
    write_table(
        tmp_path,
        "embeddings",
        (valid | invalid).items(),
        "vec_id long, embedding array<float>",
    )
    quantized = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in valid.items()
    }
    assert_same_rows(
        queries.nearest_vectors(spark, str(tmp_path)),
        brute_force_top_k(quantized, [0, 50], 5),
    )


def test_empty_queries_or_candidates_return_no_rows(spark):
    df = make_df(spark, [(1, [1])], "vec_id long, embedding array<int>")
    assert (
        search_top_k(df, df.limit(0), 3).isEmpty()
        and search_top_k(df.limit(0), df, 3).isEmpty()
    )


def test_bounds_prune_most_candidates_early():
    columns = (
        np.random.default_rng(13).normal(size=(8, 8, 5000))
        * 0.7 ** np.arange(8)[:, None, None]
    )
    norms = compute_suffix_norms(columns)
    remaining, _ = prune_and_score_candidates(
        columns[..., 0], norms[:, 0], columns, norms, np.arange(1, 5000), k=5
    )
    assert 5 <= len(remaining) < 50

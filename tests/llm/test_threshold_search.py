from __future__ import annotations

import math

import numpy as np
import pytest

from passbook.llm.threshold_search import SortedLists, find_top_k_matches
from tests.llm.corpus import with_clashing_columns
from tests.support import rows


def vectors(spark, values):
    return with_clashing_columns(
        spark.createDataFrame(values, "vec_id bigint, embedding array<double>")
    )


def compute_expected_scores(queries: list, candidates: list, k: int) -> list[tuple]:
    def quantized_dot_product(left, right):
        return sum(
            math.floor(256 * x) * math.floor(256 * y) for x, y in zip(left, right)
        )

    matches = []
    for query_id, query in queries:
        ranked = sorted(
            (-quantized_dot_product(query, vector), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        matches += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(matches)


@pytest.mark.parametrize(
    ("dimensions", "steps", "block_rows"), [(2, 2, 1000), (3, 3, 37), (24, 300, 37)]
)
def test_top_k_matches_brute_force(spark, dimensions, steps, block_rows):
    values = list(
        enumerate(
            (
                np.random.default_rng(3).integers(-steps, steps, (300, dimensions))
                / 200
            ).tolist()
        )
    )
    matches_df = find_top_k_matches(
        vectors(spark, values[::4]), vectors(spark, values), block_rows=block_rows
    )
    assert rows(matches_df) == compute_expected_scores(values[::4], values, 5)


def test_search_terminates_early_on_low_dimensional_vectors():
    rng = np.random.default_rng(1)
    points = np.floor(rng.normal(0, 100, (20_000, 3)))
    queries = np.floor(rng.normal(0, 100, (10, 3)))
    index = SortedLists(np.arange(20_000), points)
    _, scores = index.search(np.full(10, -1), queries, 5)
    assert (scores == -np.sort(-queries @ points.T)[:, :5]).all()
    assert index.scored < 0.25 * 10 * 20_000


def test_handles_edge_case_vectors_and_skips_invalid_rows(spark):
    valid_rows = [
        (0, [1.0, -0.001]),
        (1, [0.5]),
        (2, []),
        (3, [0.5, 0.5, 9.0]),
        (3, [0.5, 0.5, 9.0]),
        (4, [1e13, 0.7]),
    ]
    invalid_rows = [
        (5, None),
        (6, [None, 1.0]),
        (7, [math.nan, 1.0]),
        (8, [-math.inf, 1.0]),
        (None, [1.0, 1.0]),
    ]
    queries_df = vectors(spark, valid_rows[:5] + invalid_rows)
    candidates_df = vectors(spark, valid_rows + invalid_rows)
    assert rows(
        find_top_k_matches(queries_df, candidates_df, k=9)
    ) == compute_expected_scores(valid_rows[:4], valid_rows, 9)


def test_scores_are_clamped_to_bigint_range(spark):
    extreme_df = vectors(spark, [(0, [1e308]), (1, [1e308]), (2, [-1e308]), (3, [0.0])])
    matches_df = find_top_k_matches(extreme_df.filter("vec_id = 0"), extreme_df)
    assert rows(matches_df) == [
        (0, 1, 1, 2**63 - 1),
        (0, 2, 3, 0),
        (0, 3, 2, 1 - 2**63),
    ]


def test_empty_inputs_and_self_matches_yield_no_rows(spark):
    single_df = vectors(spark, [(0, [1.0])])
    empty_df = vectors(spark, [])
    assert all(
        find_top_k_matches(*inputs).isEmpty()
        for inputs in (
            (single_df, empty_df),
            (empty_df, single_df),
            (single_df, single_df),
        )
    )

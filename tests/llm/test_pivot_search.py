"""Tests for pivot index search, checked against brute-force scoring."""

import math

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlake.llm import queries
from sensorlake.llm.pivot_search import (
    NO_SCORE,
    PivotIndex,
    search_segment,
    quantize,
    record_dtype,
)
from tests.llm.corpus import table
from tests.support import values

VECTOR_SCHEMA = "id long, vector array<long>"


def brute_force_knn(query_rows, rows, k):
    neighbors = []
    for query_id, query in query_rows:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), row_id)
            for row_id, vector in rows
            if row_id != query_id
        )
        neighbors += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)
        ]
    return sorted(neighbors)


def clusters(rng):
    return (
        rng.integers(-200, 200, (6, 8)).repeat(100, 0) + rng.integers(-9, 9, (600, 8))
    ).tolist()


def mixed_lengths(rng):
    return (rng.integers(-9, 9, (600, 3)) * 10 ** rng.integers(0, 9, (600, 1))).tolist()


def mostly_ties(rng):
    return rng.integers(-1, 2, (300, 2)).tolist() + [[1, 1]] * 300


@pytest.mark.parametrize("vectors", [clusters, mixed_lengths, mostly_ties])
def test_search_matches_brute_force(spark, vectors):
    rows = list(enumerate(vectors(np.random.default_rng(1))))
    index = PivotIndex.build(
        table(spark, rows, VECTOR_SCHEMA), pivots=6, sample_rows=80, bundle_rows=40
    )
    neighbors_df = index.search(
        table(spark, rows[::7], VECTOR_SCHEMA), 5, annulus_rows=8
    )
    assert values(neighbors_df) == brute_force_knn(rows[::7], rows, 5)


def test_bounds_prune_most_annuli():
    segment = np.zeros(1000, record_dtype(2))
    angles = np.linspace(0, np.pi, len(segment))
    segment["vector"] = 10**6 * np.column_stack([np.cos(angles), np.sin(angles)])
    pivot = segment["vector"][0].astype(float)
    segment["distance"] = np.linalg.norm(segment["vector"] - pivot, axis=1)
    segment["id"], segment["floor"] = range(len(segment)), NO_SCORE
    _, ids, num_scored = search_segment(
        segment[[400]], segment, pivot, 2, annulus_rows=10
    )
    assert sorted(ids[0]) == [399, 401] and num_scored <= 30


def test_search_handles_edge_case_rows(spark):
    valid_rows = [(1, [3, 4]), (1, [3, 4]), (2, []), (3, [-1]), (4, [0, 1, 5])]
    invalid_rows = [(None, [9, 9]), (5, None), (6, [9, None]), (7, [2**31, 0])]
    df = table(spark, valid_rows + invalid_rows, VECTOR_SCHEMA)
    df = df.withColumns(
        {name: F.lit(name) for name in ("pivot", "row", "score", "floor")}
    )
    assert values(PivotIndex.build(df).search(df, 9)) == brute_force_knn(
        valid_rows, valid_rows, 9
    )


def test_empty_index_or_queries_return_no_results(spark):
    empty_df = table(spark, [], VECTOR_SCHEMA)
    single_row_df = table(spark, [(1, [1])], VECTOR_SCHEMA)
    assert PivotIndex.build(empty_df).search(single_row_df, 5).isEmpty()
    assert PivotIndex.build(single_row_df).search(empty_df, 5).isEmpty()


def test_quantize_floors_components_and_nulls_non_finite_values(spark):
    embedding = [-0.001, 0.999, math.nan, math.inf, None, 1e30]
    df = table(spark, [(embedding,)], "embedding array<float>")
    assert values(df.select(quantize(F.col("embedding"), 256))) == [
        ([-1, 255] + [None] * 4,)
    ]


def test_top_inner_products_match_reference_sql(spark, fleet_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{fleet_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(queries.TOP_INNER_PRODUCTS_SQL).fetchall()
    assert expected and values(queries.top_inner_products(spark, fleet_dir)) == sorted(
        expected
    )

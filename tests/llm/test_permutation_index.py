"""Tests for the permutation index against brute-force nearest-neighbor search."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from airtally.llm.permutation_index import InvertedFiles, build_index
from tests.builders import make_df
from tests.comparison import rows_of

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def test_inverted_files_compute_footrule_distance():
    vectors, queries, pivots = np.split(
        np.random.default_rng(0).normal(size=(75, 6)), [50, 55]
    )

    def rank_pivots(rows):
        distances = np.linalg.norm(rows[:, None] - pivots, axis=2)
        return np.minimum(distances.argsort(axis=1).argsort(axis=1), 7)

    vector_index, query_index = (
        InvertedFiles.of(rows, pivots, 7) for rows in (vectors, queries)
    )
    assert (
        vector_index.footrule(query_index)
        == np.abs(rank_pivots(queries)[:, None] - rank_pivots(vectors)).sum(2)
    ).all()


@pytest.mark.parametrize("clustered", [False, True])
def test_search_has_high_recall_and_exact_scores_with_duplicate_vectors(
    spark, clustered
):
    rng = np.random.default_rng(1)
    centroids = 4 * clustered * rng.normal(size=(30, 32))
    points = (
        centroids[rng.integers(30, size=6000)] + rng.normal(size=(6000, 32))
    ).astype("float32")
    points[::3] = points[0]
    vectors_df = make_df(spark, enumerate(points.tolist()), VECTORS_SCHEMA)
    queries_df = vectors_df.where("vec_id % 20 = 0")
    index = build_index(vectors_df, shard_values=32_000)
    result_df = index.search(queries_df, batch_values=8000)

    rows_by_query = np.array(rows_of(result_df)).reshape(300, 10, 4)
    hits = 0
    for rows in rows_by_query:
        query_id, ids = int(rows[0, 0]), rows[:, 2].astype(int)
        distances = np.sqrt(
            np.square(points.astype(float) - points[query_id]).sum(axis=1)
        )
        expected_ids = [
            n for n in np.argsort(distances, kind="stable")[:11] if n != query_id
        ][:10]
        assert rows[:, 3] == pytest.approx(distances[ids], abs=1e-12)
        assert (
            rows[:, 1].tolist() == list(range(1, 11))
            and (np.diff(rows[:, 3]) >= 0).all()
        )
        assert query_id % 3 or ids.tolist() == expected_ids
        hits += len(set(expected_ids) & set(ids))
    assert (
        index.recall(queries_df) == pytest.approx(hits / 3000) and hits / 3000 >= 0.95
    )
    assert index.shards.count() == 6 and index.rerank_share < 0.3


def test_ignores_invalid_rows_and_deduplicates_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [
        (1, [1.0, 0.0]),
        (3, [1.0, 2.0]),
        (2, [1.0, -2.0]),
        (2, [1.0, -2.0]),
        (None, [1.0, 0.0]),
    ]
    vectors_df = make_df(
        spark, [*rows, *enumerate(invalid_vectors, start=10)], VECTORS_SCHEMA
    )
    vectors_df = vectors_df.withColumns(
        dict.fromkeys(["shard", "score", "rank"], lit("extra"))
    )
    result_df = build_index(vectors_df).search(
        vectors_df.where("vec_id = 1 OR vec_id >= 10")
    )
    assert rows_of(result_df) == [(1, 1, 2, 2.0), (1, 2, 3, 2.0)]


def test_empty_index_returns_no_results(spark):
    assert (
        build_index(make_df(spark, [], VECTORS_SCHEMA))
        .search(make_df(spark, [(1, [1.0])], VECTORS_SCHEMA))
        .isEmpty()
    )

"""Tests for the k-means tree index and approximate nearest neighbour search."""

import math
from collections import defaultdict

import numpy as np
import pytest

from siltline.llm import queries
from siltline.llm.kmeans_tree import KMeansTree
from siltline.llm.neighbours import (
    IndexSettings,
    build_index,
    calibrate,
    nearest_neighbours,
)
from tests.support import assert_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"
SMALL_INDEX_SETTINGS = IndexSettings(
    branching=4, leaf_size=16, sample_size=600, segment_values=30_000
)


def compute_recall(rows, vectors: dict, query_ids: list, k: int) -> float:
    """Validate ranks and scores, then return recall@k against a brute-force search."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    neighbours_by_query = defaultdict(list)
    for row in sorted(rows):
        neighbours_by_query[row.query_id].append(row)
        assert row.score == sequential_dot_product(
            vectors[row.query_id], vectors[row.vec_id]
        )
    assert neighbours_by_query.keys() == set(query_ids)
    hits = 0
    for query_id, neighbours in neighbours_by_query.items():
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        exact_ids = ids[np.lexsort((ids, -(matrix * vectors[query_id]).sum(axis=1)))]
        hits += len(
            set(exact_ids[exact_ids != query_id][:k])
            & {row.vec_id for row in neighbours}
        )
    return hits / (k * len(neighbours_by_query))


def sequential_dot_product(left, right) -> float:
    return float(np.cumsum(np.multiply(left, right))[-1])


def generate_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    points = rng.normal(size=(30, 12))[rng.integers(30, size=count)]
    return points + rng.normal(size=points.shape) / 5


def test_every_leaf_is_visited_once():
    points = generate_clustered_vectors(500)
    tree = KMeansTree(points, branching=4, leaf_size=10)
    assert np.bincount(tree.leaves_of(points)).max() <= 10
    assert sorted(tree.best_bins(points[0])) == list(range(tree.n_leaves))


def test_query_meets_target_recall(spark, data_dir):
    embedding_rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").collect()
    vectors = {
        row.vec_id: row.embedding
        for row in embedding_rows
        if row.embedding and None not in row.embedding and any(row.embedding)
    }
    rows = queries.embedding_neighbours(spark, data_dir).collect()
    assert (
        compute_recall(
            rows, vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
        )
        >= 0.9
    )


def test_recall_with_varying_norms_and_duplicate_vectors(frame):
    points = generate_clustered_vectors(1500) * np.random.default_rng(1).lognormal(
        size=(1500, 1)
    )
    points[::3] = 3 * points[0]
    vectors = dict(enumerate(points.tolist()))
    df = frame(VECTOR_SCHEMA, *vectors.items())
    rows = nearest_neighbours(
        df, df.where("vec_id % 4 = 0"), 10, settings=SMALL_INDEX_SETTINGS
    ).collect()
    assert compute_recall(rows, vectors, range(0, 1500, 4), 10) >= 0.9


def test_probe_count_grows_with_target_recall_but_skips_most_leaves(frame):
    df = frame(VECTOR_SCHEMA, *enumerate(generate_clustered_vectors(1500).tolist()))
    index = build_index(df, SMALL_INDEX_SETTINGS)
    sample_df = df.where("vec_id < 60")
    low_recall_probes, high_recall_probes = (
        calibrate(index, sample_df, 10, recall) for recall in (0.5, 0.95)
    )
    assert low_recall_probes < high_recall_probes < index.tree.n_leaves / 3


@pytest.mark.parametrize("k", [2, 20])
def test_handles_edge_case_rows(frame, cluttered, k):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [1, -math.inf]]
    rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (2, [2, 5]),
        (3, [2]),
        (4, [-1, 0, 7]),
        (None, [9, 9]),
    ]
    df = cluttered(frame(VECTOR_SCHEMA, *rows, *enumerate(invalid_vectors, 10)))
    result = nearest_neighbours(df, df.where("vec_id = 1 OR vec_id >= 10"), k)
    assert_rows(result, [(1, 1, 2, 2), (1, 2, 3, 2), (1, 3, 4, -1)][:k])


def test_returns_empty_result_without_candidates(frame):
    single_row_df = frame(VECTOR_SCHEMA, (1, [1.0]))
    assert nearest_neighbours(single_row_df, single_row_df, 3).count() == 0
    result = nearest_neighbours(frame(VECTOR_SCHEMA), single_row_df, 3)
    assert result.isEmpty() and result.columns == [
        "query_id",
        "rank",
        "vec_id",
        "score",
    ]

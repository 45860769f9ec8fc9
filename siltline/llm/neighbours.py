"""Approximate nearest neighbour search by inner product, using a hierarchical k-means tree.

The tree is fitted on a bounded sample and sent to the executors, and each vector is assigned to a
leaf. Consecutive leaves form segments that fit in one task; an oversized leaf is split across
several. Each query selects leaves in best-bin-first order, is routed to their segments, and is
scored exactly against the vectors in those leaves.

The number of leaves to probe is calibrated: a sample of queries is answered by brute force, and
the probe count is increased until it reaches the target recall against that ground truth.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltline.llm import arrays
from siltline.llm.corpus import num_partitions_for
from siltline.llm.kmeans_tree import KMeansTree
from siltline.llm.sampling import sample_by_hash
from siltline.operators.ranking import keep_first, top_per_group
from siltline.session import materialize

_QUERY_BATCH_SIZE = 256
# Measured recall must exceed the target by this many standard errors, to allow for sampling noise.
_SAFETY_FACTOR = 2

_MATCH_SCHEMA = "query_id long, vec_id long, leaf int, score double"
_VISIT_SCHEMA = "segment long, vec_id long, embedding array<double>, leaves array<int>"


@dataclass(frozen=True)
class IndexSettings:
    """Index build settings. ``sample_size`` and ``calibration_queries`` cap the rows collected.

    ``leaf_size`` is measured in sampled vectors. ``segment_values`` is the number of vector
    components and inner products that a task holds in memory at a time.
    """

    branching: int = 16
    leaf_size: int = 64
    sample_size: int = 2**15
    segment_values: int = 2**22
    calibration_queries: int = 256


@dataclass(frozen=True)
class VectorIndex:
    """Indexed vectors with their ``leaf`` assignments, and the tree used to search them."""

    rows: DataFrame
    tree: KMeansTree
    dimensions: int
    leaf_sizes: np.ndarray
    per_segment: int

    def segments(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each leaf's first segment and the number of segments it spans."""
        first_segments = (
            arrays.sizes_to_offsets(self.leaf_sizes)[:-1] // self.per_segment
        )
        return first_segments, np.maximum(self.leaf_sizes // self.per_segment, 1)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    target_recall: float = 0.95,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``. The score is the double-precision inner product,
    ranks start at 1, and ties go to the smaller id. A query never matches the row with its own id,
    and gets fewer than ``k`` results only if there are fewer candidates.

    Rows with a null id are dropped, as are vectors that are null, empty or all zero, or contain a
    null or non-finite component. Rows are deduplicated by id, keeping the greatest vector in sort
    order. Shorter vectors are zero-padded. Other columns are ignored, and the result is empty if
    either input is empty.
    """
    if k < 1 or not 0 < target_recall <= 1:
        raise ValueError("k is 1 at least, and recall lies above 0 and up to 1")
    # Identical vectors tie, so only the first k are needed, plus one in case of a self-match.
    capped = top_per_group(
        _clean_vectors(vectors), ["embedding"], [F.col("vec_id")], k + 1, "copy"
    )
    candidates = materialize(capped.drop("copy"))
    queries = materialize(_clean_vectors(queries))
    if candidates.isEmpty() or queries.isEmpty():
        return _top_k_matches(
            vectors.sparkSession.createDataFrame([], _MATCH_SCHEMA), k
        ).drop("leaf")
    index = build_index(candidates, settings)
    query_sample = sample_by_hash(
        queries, "vec_id", settings.calibration_queries, seed=1
    )
    return search(index, queries, k, calibrate(index, query_sample, k, target_recall))


def build_index(
    vectors: DataFrame, settings: IndexSettings = IndexSettings()
) -> VectorIndex:
    """Build an index from a non-empty DataFrame of valid vectors."""
    dimensions = vectors.agg(F.max(F.array_size("embedding"))).first()[0]
    sample = (
        sample_by_hash(vectors, "vec_id", settings.sample_size)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    tree = KMeansTree(
        _to_matrix(sample, dimensions), settings.branching, settings.leaf_size
    )

    @F.arrow_udf("int")
    def assign_leaf(embeddings: pa.Array) -> pa.Array:
        return pa.array(tree.leaves_of(_to_matrix(embeddings, dimensions)))

    indexed = materialize(vectors.withColumn("leaf", assign_leaf("embedding")))
    leaf_sizes = np.zeros(tree.n_leaves, np.int64)
    for leaf, size in indexed.groupBy("leaf").count().collect():
        leaf_sizes[leaf] = size
    vectors_per_segment = num_partitions_for(
        settings.segment_values, dimensions + _QUERY_BATCH_SIZE
    )
    return VectorIndex(indexed, tree, dimensions, leaf_sizes, vectors_per_segment)


def calibrate(
    index: VectorIndex, queries: DataFrame, k: int, target_recall: float
) -> int:
    """Return the fewest leaf probes that reach ``target_recall`` on a small query sample."""
    query_table = queries.toArrow().combine_chunks()
    dimensions = index.dimensions
    ids = query_table["vec_id"].to_numpy()
    matrix = _to_matrix(query_table["embedding"].chunk(0), dimensions)
    batch_size = index.per_segment

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches, batch_size):
            yield _Segment.of([batch], dimensions).best_of_all(ids, matrix, k)

    ground_truth = _top_k_matches(
        index.rows.mapInArrow(search_brute_force, _MATCH_SCHEMA), k
    )
    true_leaves = dict(
        ground_truth.groupBy("query_id").agg(F.collect_list("leaf")).collect()
    )
    tree = index.tree
    curves = []
    for query_id, query in zip(ids.tolist(), matrix, strict=True):
        if leaves := true_leaves.get(query_id):
            hits_per_probe = np.bincount(leaves, minlength=tree.n_leaves)[
                list(tree.best_bins(query))
            ]
            curves.append(np.cumsum(hits_per_probe) / len(leaves))
    if not curves:
        return tree.n_leaves
    lower_bound = np.mean(curves, axis=0) - _SAFETY_FACTOR * np.std(
        curves, axis=0
    ) / math.sqrt(len(curves))
    return int(np.argmax(lower_bound >= target_recall)) + 1


def search(
    index: VectorIndex, queries: DataFrame, k: int, num_probes: int
) -> DataFrame:
    """Return the top ``k`` matches per valid query, probing ``num_probes`` leaves or more if needed."""
    tree = index.tree
    dimensions = index.dimensions
    leaf_sizes = index.leaf_sizes
    first_segments, segment_counts = index.segments()

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches, _QUERY_BATCH_SIZE):
            vectors = _to_matrix(batch["embedding"], dimensions)
            probes = [
                _select_leaves(tree, query, num_probes, leaf_sizes, k + 1)
                for query in vectors
            ]
            yield _route_to_segments(batch, probes, first_segments, segment_counts)

    def scan_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, segment_batches in arrays.iter_sorted_groups(batches, "segment"):
            vector_batches, segment = [], None
            for batch in segment_batches:
                num_vectors = batch["leaves"].null_count
                if segment is None:
                    vector_batches.append(batch[:num_vectors])
                for query_batch in _split_batches(
                    [batch[num_vectors:]], _QUERY_BATCH_SIZE
                ):
                    segment = segment or _Segment.of(vector_batches, dimensions)
                    yield segment.best_of_visited(query_batch, k)

    first, count = (
        F.get(F.lit(values), F.col("leaf"))
        for values in (first_segments, segment_counts)
    )
    segmented = index.rows.withColumn(
        "segment", first + F.pmod(F.xxhash64("vec_id"), count)
    )
    # Sort each segment's indexed vectors (null leaves) first, so its queries can be streamed.
    matches = (
        segmented.unionByName(
            queries.mapInArrow(route_queries, _VISIT_SCHEMA), allowMissingColumns=True
        )
        .repartition("segment")
        .sortWithinPartitions("segment", F.col("leaves").isNotNull())
        .mapInArrow(scan_segments, _MATCH_SCHEMA)
    )
    return _top_k_matches(matches, k).drop("leaf")


@dataclass(frozen=True)
class _Segment:
    """The vectors that one task holds in memory, sorted by leaf."""

    ids: np.ndarray
    leaves: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, batches: list[pa.RecordBatch], dimensions: int) -> "_Segment":
        rows = pa.concat_batches(batches).sort_by("leaf")
        vectors = _to_matrix(rows["embedding"], dimensions)
        return cls(rows["vec_id"].to_numpy(), rows["leaf"].to_numpy(), vectors)

    def best_of_all(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> pa.RecordBatch:
        return self._best(query_ids, queries, queries @ self.vectors.T, k)

    def best_of_visited(self, query_batch: pa.RecordBatch, k: int) -> pa.RecordBatch:
        """Return the top ``k`` matches per query, scoring only the leaves that it probes."""
        queries = _to_matrix(query_batch["embedding"], self.vectors.shape[1])
        leaves, probe_counts = arrays.flatten_list_array(query_batch["leaves"])
        order = np.argsort(leaves)
        leaves = leaves[order]
        query_idx = arrays.segment_ids(probe_counts)[order]
        products = np.full((len(queries), len(self.ids)), -np.inf)
        for start, end in pairwise(arrays.run_offsets(leaves)):
            leaf_slice = slice(
                *np.searchsorted(self.leaves, [leaves[start], leaves[start] + 1])
            )
            leaf_query_idx = query_idx[start:end]
            products[leaf_query_idx, leaf_slice] = (
                queries[leaf_query_idx] @ self.vectors[leaf_slice].T
            )
        return self._best(query_batch["vec_id"].to_numpy(), queries, products, k)

    def _best(
        self, query_ids: np.ndarray, queries: np.ndarray, products: np.ndarray, k: int
    ) -> pa.RecordBatch:
        """Select the top ``k`` matches per query, excluding self-matches.

        Rounding in a matrix product depends on position, so candidates near the top are rescored
        with a fixed summation order.
        """
        products[query_ids[:, None] == self.ids] = -np.inf
        threshold = np.full(len(query_ids), -np.finfo(float).max)
        if len(self.ids) > k:
            tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(self.vectors).max()
            threshold = np.maximum(
                threshold, [np.partition(row, -k)[-k] for row in products] - tolerance
            )
        query_idx, vector_idx = np.nonzero(products >= threshold[:, None])
        scores = np.zeros(len(vector_idx))
        for component in range(queries.shape[1]):
            scores += (
                queries[query_idx, component] * self.vectors[vector_idx, component]
            )
        order = np.lexsort((self.ids[vector_idx], -scores, query_idx))
        top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
        return pa.record_batch(
            {
                "query_id": query_ids[query_idx[top_k]],
                "vec_id": self.ids[vector_idx[top_k]],
                "leaf": self.leaves[vector_idx[top_k]],
                "score": scores[top_k],
            }
        )


def _clean_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    typed = df.select(F.col("vec_id").cast("long"), vector.cast("array<double>"))
    return keep_first(typed.where(is_valid), ["vec_id"], [vector.desc()])


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    top_k = top_per_group(
        matches, ["query_id"], [F.desc("score"), F.col("vec_id")], k, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score", "leaf")


def _to_matrix(embeddings: pa.Array, dimensions: int) -> np.ndarray:
    """Convert embeddings to matrix rows, zero-padded or truncated to ``dimensions``.

    Truncation is safe because components beyond the index's would only be multiplied by zero.
    """
    values, sizes = arrays.flatten_list_array(embeddings)
    matrix = np.zeros((len(sizes), max(dimensions, sizes.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix[:, :dimensions]


def _split_batches(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, size)
        for batch in batches
        for start in range(0, len(batch), size)
    )


def _select_leaves(
    tree: KMeansTree,
    query: np.ndarray,
    num_probes: int,
    leaf_sizes: np.ndarray,
    min_vectors: int,
) -> list[int]:
    ranked_leaves = tree.best_bins(query)
    leaves = list(islice(ranked_leaves, num_probes))
    while leaf_sizes[leaves].sum() < min_vectors and len(leaves) < tree.n_leaves:
        leaves.append(next(ranked_leaves))
    return leaves


def _route_to_segments(
    queries: pa.RecordBatch,
    probes: list[list[int]],
    first_segments: np.ndarray,
    segment_counts: np.ndarray,
) -> pa.RecordBatch:
    """Return one row per query and probed segment, listing the leaves to probe there."""
    leaves = np.concatenate(probes).astype(np.int32)
    query_idx = np.repeat(
        arrays.segment_ids([len(leaf_ids) for leaf_ids in probes]),
        segment_counts[leaves],
    )
    segments = arrays.concat_ranges(first_segments[leaves], segment_counts[leaves])
    order = np.lexsort((segments, query_idx))
    offsets = arrays.run_offsets(query_idx[order], segments[order])
    routed_queries = queries.take(query_idx[order[offsets[:-1]]])
    return pa.record_batch(
        {
            "segment": segments[order[offsets[:-1]]],
            "vec_id": routed_queries["vec_id"],
            "embedding": routed_queries["embedding"],
            "leaves": arrays.list_array(
                np.repeat(leaves, segment_counts[leaves])[order], offsets
            ),
        }
    )

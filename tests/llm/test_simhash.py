"""Tests for SimHash fingerprints, the Gray code index and near-duplicate clustering."""

import random

import numpy as np
import pytest

from siltline.llm import queries
from siltline.llm.components import connected_components
from siltline.llm.hamming_index import GrayIndex, gray_rank
from siltline.llm.simhash import (
    cluster_fingerprints,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.plain import compute_simhash, least_reachable, generate_text, read_texts
from tests.support import assert_rows


def generate_chained_fingerprints(seed: int, count: int, max_flips: int) -> list[int]:
    """Generate fingerprints by flipping bits of earlier ones, giving linked and unlinked chains."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1, rng.getrandbits(64)]
    while len(fingerprints) < count:
        flipped_bits = rng.sample(range(64), rng.randint(0, max_flips))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    return fingerprints


def test_gray_neighbours_differ_in_one_bit():
    values = np.arange(256, dtype=np.uint64)
    ordered = values[np.argsort(gray_rank(values))]
    assert (np.bitwise_count(ordered[1:] ^ ordered[:-1]) == 1).all()


@pytest.mark.parametrize("max_distance", [0, 1, 4, 9])
def test_index_clusters_fingerprints_within_each_bucket(max_distance):
    fingerprints = np.array(
        generate_chained_fingerprints(1, 700, 2 * max_distance + 1), np.uint64
    )
    buckets = np.repeat([3, 5, 8], [1, 60, 639])
    index = GrayIndex(buckets, fingerprints)
    labels = index.classes(max_distance)
    for bucket in (3, 5, 8):
        members = {
            entry: int(index.fingerprints[entry])
            for entry in np.flatnonzero(buckets == bucket)
        }
        assert {entry: labels[entry] for entry in members} == least_reachable(
            members, max_distance
        )


def test_splitting_oversized_buckets_preserves_clusters(frame):
    fingerprints = dict(enumerate(generate_chained_fingerprints(2, 600, 6)))
    signed_rows = [
        (doc_id, value - (value >> 63 << 64)) for doc_id, value in fingerprints.items()
    ]
    clusters_df = cluster_fingerprints(
        frame("doc_id long, fingerprint long", *signed_rows), 4, 12
    )
    assert_rows(
        clusters_df.select("doc_id", "component_id"),
        least_reachable(fingerprints, 4).items(),
    )


def test_connected_components_of_path_and_star_graphs(frame):
    chain = random.Random(3).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 1000)),
        (-1, -1),
    ]
    expected = [(node, 0) for node in range(1, 300)] + [
        (node, 500) for node in range(501, 1000)
    ]
    assert_rows(connected_components(frame("a long, b long", *edges)), expected)


def test_query_matches_brute_force(spark, data_dir):
    fingerprints = {
        doc_id: compute_simhash(text) for doc_id, text in read_texts(data_dir).items()
    }
    roots = least_reachable(fingerprints, 4)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root) for doc_id, root in roots.items()
    ]
    assert_rows(queries.simhash_classes(spark, data_dir), expected)


def test_handles_edge_case_rows(corpus, cluttered):
    long_text = generate_text(0, 70_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "A b"),
        (4, "a\nB"),
        (4, "a\nB"),
        (5, "É"),
        (6, "é"),
    ]
    rows += [
        (None, "one two three four five"),
        (7, long_text),
        (8, f"{long_text} more"),
    ]
    docs = cluttered(corpus(rows))
    roots = [1, 1, 3, 3, 3, 5, 6, None, 7, 7]
    actual = [
        (row[0], row[1] % 2**64, row[2])
        for row in cluster_near_duplicates(docs).collect()
    ]
    expected = [
        (doc_id, compute_simhash(text), root)
        for (doc_id, text), root in zip(rows, roots)
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_rows(deduped_df.select("doc_id"), [(1,), (3,), (5,), (6,), (7,)])
    assert cluster_near_duplicates(corpus([])).count() == 0

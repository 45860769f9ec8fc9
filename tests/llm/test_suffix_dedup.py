"""Tests for suffix arrays and byte-level substring deduplication against earlier documents."""

import hashlib
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from siltline.llm import queries
from siltline.llm.suffix_arrays import lcp_array, merge_runs, suffix_array
from siltline.llm.suffix_dedup import ShardSizes, remove_duplicate_substrings
from tests.llm.plain import (
    remove_repeated_byte_spans,
    generate_overlapping_texts,
    generate_text,
    read_texts,
)
from tests.support import assert_rows

TINY_SHARD_SIZES = ShardSizes(
    places_per_bucket=400,
    fan_out=3,
    shard_bytes=2000,
    places_per_seed=2,
    corpus_bytes_per_merge=3000,
)
REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9, b"\0" * 11])
).map(b"".join)


@settings(deadline=None)
@given(REPETITIVE_BYTES, st.sampled_from([3, 9, 50, 10**6]))
def test_suffix_array_is_sorted_and_lcp_array_is_exact(text, depth):
    data = np.frombuffer(text, np.uint8)
    order = suffix_array(data, depth)
    prefixes = [text[start : start + depth] for start in order]
    assert sorted(order) == list(range(len(text))) and prefixes == sorted(prefixes)
    expected = [len(commonprefix(pair)) for pair in pairwise([b"", *prefixes])]
    assert lcp_array(data, order, depth).tolist() == expected


@settings(deadline=None)
@given(st.lists(st.lists(st.binary(min_size=2, max_size=2)), min_size=1))
def test_merged_runs_are_sorted(runs):
    arrays = [np.frombuffer(b"".join(sorted(run)), [("key", "S2")]) for run in runs]
    assert merge_runs(arrays, "key").tobytes() == b"".join(sorted(sum(runs, [])))


def test_query_matches_brute_force(spark, data_dir):
    texts = read_texts(data_dir)
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, (spans, deduped) in remove_repeated_byte_spans(texts, 50).items()
        for n_bytes in [len((texts[doc_id] or "").encode())]
    ]
    assert_rows(queries.repeated_byte_strings(spark, data_dir), expected)


@pytest.mark.parametrize(
    "length, vocabulary, sizes",
    [
        (50, 5000, TINY_SHARD_SIZES),
        (50, 2, ShardSizes()),
        (21, 3, TINY_SHARD_SIZES),
        (9, 99, TINY_SHARD_SIZES),
    ],
)
def test_matches_brute_force_across_shards(corpus, length, vocabulary, sizes):
    texts = generate_overlapping_texts(length, 50, vocabulary)
    texts |= {doc_id: "\0ab"[: doc_id % 3 + 1] * (20 * doc_id) for doc_id in range(12)}
    result = remove_duplicate_substrings(corpus(texts), length, sizes).select(
        "doc_id", "spans", "kept"
    )
    expected = remove_repeated_byte_spans(texts, length)
    assert_rows(result, [(doc_id, *fields) for doc_id, fields in expected.items()])


def test_keeps_only_first_occurrence_of_line_shared_by_all_documents(corpus):
    texts = {
        doc_id: f"{generate_text(doc_id, 3)}\n{generate_text(-1000, 12)}\n{doc_id}"
        for doc_id in range(600)
    }
    result = remove_duplicate_substrings(
        corpus(texts), sizes=ShardSizes(shard_bytes=5000)
    )
    expected = remove_repeated_byte_spans(texts, 50)
    assert_rows(
        result.drop("n_bytes"),
        [(doc_id, *fields) for doc_id, fields in expected.items()],
    )


def test_discarded_longer_row_with_duplicate_id_does_not_affect_result(corpus):
    text = generate_text(5, 200)
    result = remove_duplicate_substrings(
        corpus([(1, text), (2, text), (2, f"{text[:300]}😀")])
    )
    assert_rows(
        result.select("doc_id", "kept"), [(1, text.encode()), (2, "😀".encode())]
    )


def test_handles_edge_case_rows(corpus, cluttered):
    dup_text = "x" * 60
    long_text = generate_text(2, 300_000, 10**6)
    rows = [
        (1, None),
        (2, ""),
        (4, dup_text),
        (4, dup_text),
        (4, "less"),
        (None, dup_text),
        (5, long_text),
    ]
    docs = cluttered(corpus([*rows, (6, "x" * 49), (7, "x" * 50), (8, long_text)]))
    n_bytes = len(long_text.encode())
    expected = [(1, 0, []), (2, 0, []), (4, 60, []), (5, n_bytes, []), (6, 49, [])]
    result = remove_duplicate_substrings(docs).select("doc_id", "n_bytes", "spans")
    assert_rows(result, [*expected, (7, 50, [(0, 50)]), (8, n_bytes, [(0, n_bytes)])])
    assert remove_duplicate_substrings(corpus([])).count() == 0

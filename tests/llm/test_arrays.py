"""Property-based tests for the NumPy and Arrow helpers."""

from itertools import batched

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from siltline.llm import arrays
from siltline.llm.corpus import iter_text_blocks

SMALL_INTS = st.integers(0, 9)


@settings(deadline=None)
@given(st.lists(st.tuples(SMALL_INTS, SMALL_INTS, st.integers(1, 4))))
def test_merged_spans_preserve_coverage_and_are_not_adjacent(spans):
    doc_ids, starts, sizes = np.array(spans, np.int64).reshape(-1, 3).T
    merged = list(zip(*arrays.merge_spans(doc_ids, starts, starts + sizes)))
    covered = {
        (doc_id, start + offset)
        for doc_id, start, size in spans
        for offset in range(size)
    }
    positions = [
        (doc_id, position)
        for doc_id, start, end in merged
        for position in range(start, end)
    ]
    assert positions == sorted(covered)
    assert all((doc_id, end) not in covered for doc_id, _, end in merged)


@settings(deadline=None)
@given(st.lists(SMALL_INTS).map(sorted), st.integers(1, 5), st.integers(1, 8))
def test_rebatch_splits_at_first_group_boundary_after_min_size(
    keys, batch_size, min_size
):
    key_batches = batched(keys, batch_size)
    batches = [
        pa.record_batch({"key": batch, "one": [1] * len(batch)})
        for batch in key_batches
    ]
    rebatched = [
        batch["key"].to_pylist()
        for batch in arrays.rebatch_by_group(batches, "key", "one", min_size)
    ]
    assert sum(rebatched, []) == keys
    assert all(
        a[-1] != b[0] and len(a) >= min_size for a, b in zip(rebatched, rebatched[1:])
    )
    assert all(batch.index(batch[-1]) < min_size for batch in rebatched)


@settings(deadline=None)
@given(st.lists(st.lists(st.binary(max_size=60))), st.integers(1, 200))
def test_blocks_contain_each_text_once_and_respect_max_bytes(batches, max_bytes):
    record_batches = [
        pa.record_batch({"text": pa.array(texts, pa.binary())}) for texts in batches
    ]
    blocks = list(iter_text_blocks(record_batches, max_bytes))
    assert [text for block in blocks for text in block.texts()] == sum(batches, [])
    for block in blocks:
        assert block.data.tobytes() == b"".join(block.texts())
        assert len(block.data) <= max_bytes or len(block.rows) == 1

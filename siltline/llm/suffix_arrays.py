"""Build per-shard suffix and longest common prefix (LCP) arrays, and merge sorted runs."""

import numpy as np

from siltline.llm.arrays import run_offsets, sliding_uint64_view

_INITIAL_DEPTH = 7
_LANE_LENGTH = 64
# If the XOR of two big-endian words is below _BYTE_STEPS[n], their first 8 - n bytes are equal.
_BYTE_STEPS = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by at least their first ``depth`` bytes.

    Uses Larsson-Sadakane prefix doubling. Suffixes that are tied at the current depth form a group,
    ranked by its first position in the array. Each pass sorts the tied groups by the rank of the
    suffix ``sorted_depth`` bytes ahead, doubling the depth. Singleton groups are never revisited.
    """
    size = len(data)
    order, unsorted = np.arange(size), np.arange(size)
    rank = np.zeros(size + 1, np.int64)
    # Pack up to seven bytes and their length, so a suffix sorts before longer ones it prefixes.
    keys = sliding_uint64_view(data, ">") & ~np.uint64(0xFF)
    keys |= np.minimum(size - order, _INITIAL_DEPTH).astype(np.uint64)
    sorted_depth = _INITIAL_DEPTH
    while True:
        sort_indices = np.argsort(keys)
        order[unsorted] = suffixes = order[unsorted][sort_indices]
        if sorted_depth >= depth or not len(unsorted):
            return order
        group_offsets = run_offsets(keys[sort_indices])
        group_sizes = np.diff(group_offsets)
        rank[suffixes] = group_ranks = np.repeat(
            unsorted[group_offsets[:-1]] + 1, group_sizes
        )
        is_tied = np.repeat(group_sizes > 1, group_sizes)
        unsorted = unsorted[is_tied]
        keys = group_ranks[is_tied] << 32 | rank[suffixes[is_tied] + sorted_depth]
        sorted_depth *= 2


def lcp_array(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in ``order``, capped at ``depth``.

    Uses Kasai's algorithm: in text order, the LCP drops by at most one from one suffix to the next,
    so comparison resumes from there. To vectorize this, the text is split into lanes that advance
    in lockstep.
    """
    size = len(data)
    words = sliding_uint64_view(data, ">", beyond=1)
    predecessors = np.full(size, size)
    predecessors[order[1:]] = order[:-1]
    lcp = np.zeros(size, np.int64)
    for step in range(min(_LANE_LENGTH, size)):
        starts = np.arange(step, size, _LANE_LENGTH)
        pred_starts = predecessors[starts]
        length = np.zeros(len(starts), np.int64)
        if step:
            # Suffixes tied at the full depth are ordered arbitrarily, so Kasai's bound may fail.
            prev_lcp = lcp[starts - 1]
            can_resume = (prev_lcp < depth) | (
                predecessors[starts - 1] + 1 == pred_starts
            )
            length = np.maximum(prev_lcp - 1, 0) * can_resume
        limit = np.minimum(size - np.maximum(starts, pred_starts), depth)
        lanes = np.flatnonzero(length < limit)
        while len(lanes):
            matched = length[lanes]
            diff_bits = (
                words[starts[lanes] + matched] ^ words[pred_starts[lanes] + matched]
            )
            matched += 8 - np.searchsorted(_BYTE_STEPS, diff_bits, side="right")
            length[lanes] = matched
            lanes = lanes[(diff_bits == 0) & (matched < limit[lanes])]
        lcp[starts] = np.minimum(length, limit)
    return lcp[order]


def merge_runs(runs: list[np.ndarray], key: str) -> np.ndarray:
    """Recursively merge record arrays sorted by ``key``, using binary search for insertion."""
    if len(runs) == 1:
        return runs[0]
    mid = len(runs) // 2
    left = merge_runs(runs[:mid], key)
    right = merge_runs(runs[mid:], key)
    insert_indices = np.searchsorted(left[key], right[key])
    # View records as raw bytes so they are copied whole instead of field by field.
    raw_dtype = f"V{left.itemsize}"
    return np.insert(left.view(raw_dtype), insert_indices, right.view(raw_dtype)).view(
        left.dtype
    )

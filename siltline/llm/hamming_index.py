"""A Gray-order hierarchical index over the 64-bit fingerprints of a single task."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from siltline.llm import arrays

_FAN_OUT = 4
_MAX_FRONTIER = 2**16


def gray_rank(fingerprints: np.ndarray) -> np.ndarray:
    """Return each fingerprint's rank in Gray code order, where neighbours differ by one bit."""
    rank = fingerprints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


@dataclass
class _Level:
    """One tree level: each node's first entry, child offsets and the bits its entries share.

    Bits also shared by the parent are factored out into it, so each bit is tested once during a
    descent and the Hamming distance is the sum over the levels.
    """

    firsts: np.ndarray
    child_bounds: np.ndarray | None
    masks: np.ndarray
    patterns: np.ndarray


class GrayIndex:
    """A Hamming distance index with one tree per cell. Entries are numbered in Gray order."""

    def __init__(self, cells: np.ndarray, fingerprints: np.ndarray):
        order = np.lexsort((gray_rank(fingerprints), cells))
        self.fingerprints = fingerprints[order]
        self._trees = tree_ids = arrays.segment_ids(
            np.diff(arrays.run_offsets(cells[order]))
        )
        full_masks = np.full(len(order), 2**64 - 1, np.uint64)
        level = _Level(np.arange(len(order)), None, full_masks, self.fingerprints)
        self._levels = [level]
        while (node_counts := np.diff(arrays.run_offsets(tree_ids))).max(initial=0) > 1:
            parent_ids = (
                arrays.concat_ranges(np.zeros_like(node_counts), node_counts)
                // _FAN_OUT
            )
            offsets = arrays.run_offsets(tree_ids, parent_ids)
            starts, sizes = offsets[:-1], np.diff(offsets)
            equal_bits = level.masks & ~(
                level.patterns ^ np.repeat(level.patterns[starts], sizes)
            )
            shared_bits = np.bitwise_and.reduceat(equal_bits, starts)
            level.masks = level.masks & ~np.repeat(shared_bits, sizes)
            level = _Level(
                level.firsts[starts], offsets, shared_bits, level.patterns[starts]
            )
            self._levels.append(level)
            tree_ids = tree_ids[starts]

    def classes(self, max_distance: int) -> np.ndarray:
        """Label each entry with the first entry of its connected component.

        Entries in the same cell are connected if their Hamming distance is at most
        ``max_distance``. Each entry is queried against the entries before it. Pairs are merged as
        they are found and not stored, so memory use does not depend on how dense a group is.
        """
        entries = np.arange(len(self.fingerprints))
        labels = entries.copy()
        root_height = len(self._levels) - 1
        budget = np.full(len(entries), max_distance, np.int16)
        for queries, matches in self._search(root_height, entries, self._trees, budget):
            _union_components(labels, queries, matches)
        return labels

    def _search(
        self, height: int, queries: np.ndarray, nodes: np.ndarray, budget: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Descend from ``nodes``, pruning those that exceed the remaining distance ``budget``."""
        level = self._levels[height]
        diff_bits = (self.fingerprints[queries] ^ level.patterns[nodes]) & level.masks[
            nodes
        ]
        budget = budget - np.bitwise_count(diff_bits)
        is_candidate = (budget >= 0) & (level.firsts[nodes] < queries)
        queries = queries[is_candidate]
        nodes = nodes[is_candidate]
        budget = budget[is_candidate]
        if height == 0:
            yield queries, nodes
            return
        for start in range(0, len(nodes), _MAX_FRONTIER):
            chunk = slice(start, start + _MAX_FRONTIER)
            first_child = level.child_bounds[nodes[chunk]]
            n_children = level.child_bounds[nodes[chunk] + 1] - first_child
            yield from self._search(
                height - 1,
                np.repeat(queries[chunk], n_children),
                arrays.concat_ranges(first_child, n_children),
                np.repeat(budget[chunk], n_children),
            )


def _union_components(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the components of each pair in place, keeping the smallest entry as the label."""
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := labels[labels], labels):
            labels[:] = compressed

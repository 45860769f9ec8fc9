"""Numpy and Arrow idioms for work inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 finaliser.
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ordered pair of integers."""
    mixed = left.astype(np.uint64, copy=False) * _HASH_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(29)
    mixed += right.astype(np.uint64, copy=False)
    mixed *= _HASH_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(32)
    return mixed


def sliding_uint64_view(
    data: np.ndarray, byte_order: str, beyond: int = 0
) -> np.ndarray:
    """The eight bytes from each position as one number, reading zeros past the end."""
    padded = np.concatenate([data, np.zeros(beyond + 8, np.uint8)])
    return np.ndarray(len(data) + beyond, f"{byte_order}u8", padded, strides=(1,))


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Where consecutive parts of these sizes start, followed by their total."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    bounds[1:] = np.cumsum(sizes, dtype=np.int64)
    return bounds


def segment_ids(sizes: np.ndarray | list[int]) -> np.ndarray:
    """For each element of consecutive parts of these sizes, the number of its part."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``arange(start, start + size)`` for each pair, end to end."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows starts, followed by the number of rows."""
    changes = np.ones(len(columns[0]) + 1, bool)
    changes[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changes)


def reduce_over_runs(
    reduce: np.ufunc, values: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """For each value, the reduction of its whole run."""
    return np.repeat(reduce.reduceat(values, bounds[:-1]), np.diff(bounds))


def merge_spans(
    owners: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unite the spans of one owner that overlap or touch. All three lie between 0 and 2**31."""
    shift = owners.astype(np.int64) << 32
    starts = np.sort(shift + starts)
    ends = np.sort(shift + ends)
    gap_before = np.ones(len(starts) + 1, bool)
    gap_before[1:-1] = starts[1:] > ends[:-1]
    starts = starts[gap_before[:-1]]
    ends = ends[gap_before[1:]]
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary array without a copy, and where each value starts in them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The inverse of :func:`bytes_and_bounds`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def flatten_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of a list array end to end, and how many each list has; a null has none."""
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), sizes


def list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """The lists ``values[bounds[i]:bounds[i + 1]]``."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Stream the groups of a partition that is sorted by an integer column."""
    parts = (
        batch.slice(start, end - start)
        for batch in batches
        for start, end in pairwise(run_offsets(batch[key].to_numpy()))
    )
    return groupby(parts, lambda part: part[key][0].as_py())


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, weight: str, enough: int
) -> Iterator[pa.RecordBatch]:
    """Recut a partition that is sorted by ``key`` into batches that split no group.

    A batch ends with the first group that brings the sum of the column ``weight`` to ``enough``.
    """
    held, load, last_key = [], 0, None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        loads = sizes_to_offsets(batch[weight].to_numpy()) + load
        group_starts = run_offsets(keys)[int(keys[0] == last_key) : -1]
        loads_before = loads[group_starts]
        start = 0
        released = 0
        while (group := np.searchsorted(loads_before, released + enough)) < len(
            group_starts
        ):
            yield pa.concat_batches([*held, batch[start : group_starts[group]]])
            held = []
            start = group_starts[group]
            released = loads_before[group]
        held.append(batch[start:])
        load, last_key = loads[-1] - released, keys[-1]
    if held:
        yield pa.concat_batches(held)

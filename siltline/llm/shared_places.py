"""Find the positions in a corpus whose fingerprint occurs more than once.

There is a fingerprint for every few words, so they are shuffled as packets into enough buckets that
each one fits in memory.

A hot key, meaning a fingerprint that is frequent within one task's batch, is already known to be a
duplicate. Its records are salted to another bucket, and one representative goes to the original
bucket so that other occurrences still match. This avoids skew even when a passage appears in a
third of all documents.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from siltline.llm import packets
from siltline.llm.arrays import combine_hashes, reduce_over_runs, run_offsets
from siltline.llm.corpus import TextBlock, num_partitions_for, iter_text_blocks

_BLOCK_BYTES = 2**20
_MAX_UNSALTED = 64


@dataclass(frozen=True)
class BucketSizes:
    """Bucket size and shuffle fan-out per task. These settings do not affect results."""

    places_per_bucket: int = 2**20
    fan_out: int = packets.FAN_OUT


@dataclass(frozen=True)
class PositionFingerprints:
    """Fingerprints of text positions. Equal content must have the same ``route`` and ``key``.

    Both are 64-bit hashes. The route's upper 32 bits select the bucket; only the key is shuffled.
    """

    routes: np.ndarray
    keys: np.ndarray
    doc_ids: np.ndarray
    positions: np.ndarray


@dataclass(frozen=True)
class FingerprintStrategy:
    """Defines how text is fingerprinted and how duplicates are converted to spans.

    Attributes:
        places: Computes the fingerprints of a block of texts.
        per_byte: Estimated number of fingerprints per corpus byte. Only used to size the buckets.
        key_bytes: Number of low-order key bytes to compare; 4 are enough for a filter.
        spans: Converts a bucket's duplicate positions to spans. It receives records of ``key``,
            ``doc_id``, ``position`` and ``partial``, sorted in that order. A key is partial if it
            also has records in other buckets.
    """

    places: Callable[[TextBlock], Iterable[PositionFingerprints]]
    per_byte: float
    key_bytes: int
    spans: Callable[[np.ndarray], np.ndarray]


def find_duplicate_spans(
    texts: DataFrame,
    strategy: FingerprintStrategy,
    corpus_bytes: int,
    sizes: BucketSizes,
) -> DataFrame:
    """Return duplicate spans in the format of :func:`~siltline.llm.packets.spans_per_document`."""
    num_buckets = num_partitions_for(
        corpus_bytes * strategy.per_byte, sizes.places_per_bucket
    )
    # There are about as many batches as buckets, so one key fills at most an eighth of a bucket.
    max_unsalted = max(
        1, min(_MAX_UNSALTED, sizes.places_per_bucket // (8 * num_buckets))
    )
    key_field = ("key", f"<u{strategy.key_bytes}")
    dtype = np.dtype(
        [key_field, ("doc_id", "<i8"), ("position", "<i4"), ("partial", "?")]
    )
    key_exchange = packets.Exchange(dtype, num_buckets, sizes.fan_out)
    span_exchange = packets.Exchange(packets.SPAN_DTYPE, num_buckets, sizes.fan_out)

    def pack_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = iter_text_blocks(batches, _BLOCK_BYTES)
        fingerprints = (chunk for block in blocks for chunk in strategy.places(block))
        for routes, records in _batch_records(
            fingerprints, dtype, sizes.places_per_bucket
        ):
            yield from key_exchange.pack(
                *_addressed(routes, records, num_buckets, max_unsalted)
            ).to_batches()

    def find_bucket_spans(bucket: np.ndarray) -> pa.Table:
        return packets.span_packets(
            span_exchange, strategy.spans(_filter_duplicate_records(bucket))
        )

    # Sort first so that salting is deterministic across task retries.
    packed = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_fingerprints, packets.PACKET_SCHEMA
    )
    spans = key_exchange.deliver(packed, find_bucket_spans, packets.PACKET_SCHEMA)
    return packets.spans_per_document(span_exchange, spans)


def _batch_records(
    fingerprints: Iterable[PositionFingerprints], dtype: np.dtype, batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    routes, records, num_buffered = [], [], 0
    for chunk in fingerprints:
        routes.append(chunk.routes)
        records.append(
            packets.make_records(
                dtype, chunk.keys, chunk.doc_ids, chunk.positions, False
            )
        )
        num_buffered += len(chunk.keys)
        if num_buffered >= batch_size:
            yield np.concatenate(routes), np.concatenate(records)
            routes, records, num_buffered = [], [], 0
    if num_buffered:
        yield np.concatenate(routes), np.concatenate(records)


def _addressed(
    routes: np.ndarray, records: np.ndarray, num_buckets: int, max_unsalted: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign records to buckets, salting hot keys and adding one unsalted copy per hot key."""
    targets = (routes >> np.uint64(32)).astype(np.int64) % num_buckets
    ordered = np.sort(routes)
    hot_routes = np.unique(
        ordered[max_unsalted:][ordered[max_unsalted:] == ordered[:-max_unsalted]]
    )
    if not len(hot_routes):
        return targets, records
    lookup_idx = np.minimum(np.searchsorted(hot_routes, routes), len(hot_routes) - 1)
    salted_idx = np.flatnonzero(hot_routes[lookup_idx] == routes)
    records["partial"][salted_idx] = True
    representative_idx = salted_idx[np.unique(routes[salted_idx], return_index=True)[1]]
    targets = np.concatenate([targets, targets[representative_idx]])
    salt = (
        int(combine_hashes(records["doc_id"][:1], records["position"][:1])[0])
        % num_buckets
    )
    targets[salted_idx] = (targets[salted_idx] + salt) % num_buckets
    return targets, np.concatenate([records, records[representative_idx]])


def _filter_duplicate_records(records: np.ndarray) -> np.ndarray:
    keys = records["key"].astype(np.uint64)
    order = np.argsort(keys)
    key_counts = np.diff(run_offsets(keys[order]))
    records = records[
        order[np.repeat(key_counts > 1, key_counts) | records["partial"][order]]
    ]
    records = records[
        np.lexsort((records["position"], records["doc_id"], records["key"]))
    ]
    records["partial"] = reduce_over_runs(
        np.logical_or, records["partial"], run_offsets(records["key"])
    )
    return records

"""Shuffle many small records as packets: one row for everything a task sends to one target.

With a million targets, packets would shrink to a single record each. Above ``FAN_OUT`` targets the
shuffle therefore has two stages: packets first go to a relay for a range of targets, which combines
records from many tasks and repartitions them by final target.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltline.llm import arrays

PACKET_SCHEMA = "target long, records binary"
SPAN_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("label", "<i4"), ("start", "<i4"), ("end", "<i4")]
)
FAN_OUT = 2**13


@dataclass(frozen=True)
class Exchange:
    """Shuffles records of one dtype to numbered targets, each of which must fit in memory."""

    kind: np.dtype
    targets: int
    fan_out: int = FAN_OUT

    def pack(self, targets: np.ndarray, records: np.ndarray) -> pa.Table:
        """Serialize records into packets for :meth:`deliver`, preserving their order per target."""
        if self._per_relay == 1:
            return _pack_records(targets, records)
        return _pack_records(
            targets // self._per_relay, make_records(self._addressed, targets, records)
        )

    def deliver(
        self, packets: DataFrame, handler: Callable[[np.ndarray], pa.Table], schema: str
    ) -> DataFrame:
        """Group records by target and apply ``handler``, which must return rows of ``schema``."""

        def relay_packets(group: pa.Table) -> pa.Table:
            routed_records = _unpack_records(group, self._addressed)
            return _pack_records(
                routed_records["target"], routed_records["record"].copy()
            )

        def apply_handler(group: pa.Table) -> pa.Table:
            return handler(_unpack_records(group, self.kind))

        if self._per_relay > 1:
            # Use as many salts as a relay has targets, so no group is larger than one target.
            salt = F.pmod(F.xxhash64("records"), F.lit(self._per_relay)).alias("lane")
            packets = packets.groupBy("target", salt).applyInArrow(
                relay_packets, PACKET_SCHEMA
            )
        return packets.groupBy("target").applyInArrow(apply_handler, schema)

    @property
    def _per_relay(self) -> int:
        return -(-self.targets // self.fan_out)

    @property
    def _addressed(self) -> np.dtype:
        return np.dtype([("target", "<i4"), ("record", self.kind)])


def make_records(dtype: np.dtype, *columns: np.ndarray | int | bytes) -> np.ndarray:
    """Build a structured array from one scalar or array per field. The first must be an array."""
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns, strict=True):
        records[name] = column
    return records


def span_packets(exchange: Exchange, spans: np.ndarray) -> pa.Table:
    """Merge and pack spans for :func:`spans_per_document`, hash-partitioned by document."""
    spans = _merge_document_spans(spans)
    return exchange.pack(
        arrays.combine_hashes(spans["doc_id"], spans["doc_id"]) % exchange.targets,
        spans,
    )


def spans_per_document(exchange: Exchange, packets: DataFrame) -> DataFrame:
    """Return one row per document, merging overlapping or adjacent spans with the same label."""

    def group_by_document(records: np.ndarray) -> pa.Table:
        spans = _merge_document_spans(records)
        offsets = arrays.run_offsets(spans["doc_id"])
        columns = {"doc_id": spans["doc_id"][offsets[:-1]]}
        for name in SPAN_DTYPE.names[1:]:
            columns[f"{name}s"] = arrays.list_array(spans[name].copy(), offsets)
        return pa.table(columns)

    schema = "doc_id long, labels array<int>, starts array<int>, ends array<int>"
    return exchange.deliver(packets, group_by_document, schema)


def _pack_records(targets: np.ndarray, records: np.ndarray) -> pa.Table:
    sort_keys = np.sort(targets.astype(np.int64) << 32 | np.arange(len(targets)))
    record_bytes = (
        records.view(np.uint8)
        .reshape(-1, records.itemsize)
        .take(sort_keys & 0xFFFFFFFF, axis=0)
    )
    offsets = arrays.run_offsets(sort_keys >> 32)
    layout = _layout(records.dtype)
    compress = zstandard.ZstdCompressor(level=1).compress
    packets = [
        compress(record_bytes[start:end].tobytes(layout))
        for start, end in pairwise(offsets.tolist())
    ]
    return pa.table(
        {
            "target": sort_keys[offsets[:-1]] >> 32,
            "records": pa.array(packets, "binary"),
        }
    )


def _unpack_records(packets: pa.Table, dtype: np.dtype) -> np.ndarray:
    layout = _layout(dtype)
    decompress = zstandard.ZstdDecompressor().decompress
    chunks = (
        np.frombuffer(payload, np.uint8)
        .reshape(-1, dtype.itemsize, order=layout)
        .tobytes()
        for payload in map(decompress, packets["records"].to_pylist())
    )
    return np.frombuffer(b"".join(chunks), dtype)


def _layout(dtype: np.dtype) -> str:
    """Return the byte layout that compresses best: column-major for numbers, row-major for text."""
    has_text = dtype.kind == "S" or any(
        _layout(dtype[name]) == "C" for name in dtype.names or ()
    )
    return "C" if has_text else "F"


def _merge_document_spans(spans: np.ndarray) -> np.ndarray:
    doc_ids, doc_idx = np.unique(spans["doc_id"], return_inverse=True)
    group_keys, group_idx = np.unique(
        doc_idx << 32 | spans["label"].astype("<u4"), return_inverse=True
    )
    group_idx, starts, ends = arrays.merge_spans(
        group_idx, spans["start"], spans["end"]
    )
    return make_records(
        SPAN_DTYPE,
        doc_ids[group_keys[group_idx] >> 32],
        group_keys[group_idx],
        starts,
        ends,
    )

"""Remove substrings that occur in an earlier document, using sharded suffix arrays.

Comparing all pairs of shards would be quadratic, so text is sharded by content:

1. Every window of ``length`` bytes selects a seed substring based only on its own bytes. Text whose
   seeds occur in no other document cannot be a duplicate and is excluded from the shards.
2. The text around a shared seed is routed to the shard of the seed's first occurrence. Adjacent
   seeds usually map to the same shard, so a duplicated passage is shuffled in one piece. Frequent
   seeds are salted across several shards.
3. Each shard builds its suffix and LCP arrays. In a run of suffixes with a common prefix of
   ``length`` bytes, occurrences in the earliest document are kept and the others are removed.
4. For seeds split across shards, each shard emits its remaining candidates as sorted runs. These
   are merged by binary search and deduplicated in the same way.

Hashes are used only for partitioning. Duplicates are confirmed by comparing bytes, so the result is
exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltline.llm import arrays, packets
from siltline.llm.corpus import (
    TextBlock,
    corpus_bytes,
    deduplicate_by_id,
    num_partitions_for,
    select_texts,
    iter_text_blocks,
)
from siltline.llm.shared_places import (
    BucketSizes,
    FingerprintStrategy,
    PositionFingerprints,
    find_duplicate_spans,
)
from siltline.llm.suffix_arrays import lcp_array, merge_runs, suffix_array

MIN_LENGTH = 9

_SLICE_BYTES = 2**16
_BLOCK_BYTES = 2**21
_PAGE_BYTES = 2**12

_PASSAGE_SCHEMA = "home long, doc_id long, start long, size long, text binary"


@dataclass(frozen=True)
class ShardSizes(BucketSizes):
    """Settings for how much data a task holds in memory. They do not affect results."""

    shard_bytes: int = 2**19
    places_per_seed: int = 128
    corpus_bytes_per_merge: int = 2**22


@dataclass(frozen=True)
class _SeedSampler:
    """Mod-sampling: a window's seed starts at the offset of its minimum hash modulo ``choices``."""

    window: int

    @property
    def choices(self) -> int:
        return (self.window - 7) // 2

    @property
    def width(self) -> int:
        return self.window - self.choices + 1

    @property
    def per_byte(self) -> float:
        return 3 / (2 * self.choices + 1)

    def of_windows(self, words: np.ndarray) -> np.ndarray:
        """Return the seed start of each window, given the 8-byte word at each position."""
        window_starts = np.arange(len(words) - self.window + 1)
        minimizers = (
            arrays.combine_hashes(words, words) >> np.uint64(33) << np.uint64(32)
        )
        minimizers = minimizers.view(np.int64) | np.arange(len(words))
        current_width = 1
        while current_width < 2 * self.choices:
            step = min(current_width, 2 * self.choices - current_width)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            current_width += step
        min_positions = minimizers[: len(window_starts)] & 0xFFFFFFFF
        return min_positions - self.choices * (
            min_positions - window_starts >= self.choices
        )

    def in_slices(
        self, data: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the offset, words and seed starts of each slice. Slices fit in the CPU cache."""
        for offset in range(0, len(data) - self.window + 1, _SLICE_BYTES):
            chunk = data[offset : offset + _SLICE_BYTES + self.window - 1]
            words = arrays.sliding_uint64_view(chunk, "<").copy()
            yield offset, words, self.of_windows(words)

    def places(self, block: TextBlock) -> Iterator[PositionFingerprints]:
        """Yield fingerprints for the distinct seed positions in a block."""
        doc_ids = block.rows["doc_id"].to_numpy()
        for offset, words, seed_starts in self.in_slices(block.data):
            is_seed = np.zeros(len(words), bool)
            is_seed[seed_starts] = True
            starts = np.flatnonzero(is_seed) + offset
            rows = np.searchsorted(block.bounds, starts, side="right") - 1
            in_bounds = starts + self.width <= block.bounds[rows + 1]
            rows, starts = rows[in_bounds], starts[in_bounds]
            hashes = _hash_substrings(words, starts - offset, self.width)
            yield PositionFingerprints(
                hashes, hashes, doc_ids[rows], starts - block.bounds[rows]
            )


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 50, sizes: ShardSizes = ShardSizes()
) -> DataFrame:
    """Remove every ``length``-byte substring that also occurs in a document with a smaller id.

    Matches are detected on the original input. They may overlap but never cross document
    boundaries. Returns ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed ``[start, end)``
    ranges) and ``kept`` (the remaining bytes). ``kept`` is binary because a removal may split a
    multibyte character.

    Null texts are treated as empty, and long texts are never truncated. Rows with a null id are
    dropped, and the rest are deduplicated by id (see
    :func:`~siltline.llm.corpus.deduplicate_by_id`). Other columns are ignored, and empty input
    produces empty output.
    """
    if length < MIN_LENGTH:
        raise ValueError(
            f"strings of under {MIN_LENGTH} bytes are too short to be seeded"
        )
    sampler = _SeedSampler(length)
    total_bytes = corpus_bytes(docs)
    num_partitions = num_partitions_for(total_bytes, sizes.corpus_bytes_per_merge)
    candidate_exchange = packets.Exchange(
        _candidate_dtype(length), num_partitions, sizes.fan_out
    )
    span_exchange = packets.Exchange(packets.SPAN_DTYPE, num_partitions, sizes.fan_out)

    def deduplicate_shards(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in arrays.rebatch_by_group(
            batches, "home", "size", sizes.shard_bytes
        ):
            yield from _deduplicate_shard(
                shard, length, candidate_exchange
            ).to_batches()

    def deduplicate_partition(records: np.ndarray) -> pa.Table:
        return packets.span_packets(span_exchange, _deduplicate_across_shards(records))

    texts = deduplicate_by_id(select_texts(docs))
    texts_with_id = select_texts(docs).dropna(subset="doc_id")
    route_spans = partial(
        _route_seed_spans, seeds=sampler, places_per_seed=sizes.places_per_seed
    )
    seed_strategy = FingerprintStrategy(
        sampler.places, sampler.per_byte, 4, route_spans
    )
    candidates = (
        texts.join(
            find_duplicate_spans(texts_with_id, seed_strategy, total_bytes, sizes),
            "doc_id",
        )
        .mapInArrow(
            lambda batches: _extract_passages(batches, sampler), _PASSAGE_SCHEMA
        )
        .repartition("home")
        .sortWithinPartitions("home", "doc_id", "start")
        .mapInArrow(deduplicate_shards, packets.PACKET_SCHEMA)
    )
    removed_spans = candidate_exchange.deliver(
        candidates, deduplicate_partition, packets.PACKET_SCHEMA
    )
    spans = F.arrays_zip("starts", "ends").cast("array<struct<start: long, end: long>>")
    return texts.join(
        packets.spans_per_document(span_exchange, removed_spans), "doc_id", "left"
    ).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.coalesce(spans, F.array()).alias("spans"),
        _text_without_spans().alias("kept"),
    )


def _hash_substrings(words: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    hashes = words[starts + width - 8]
    for offset in range(0, width - 8, 8):
        hashes = arrays.combine_hashes(hashes, words[starts + offset])
    return hashes


def _route_seed_spans(
    shared: np.ndarray, seeds: _SeedSampler, places_per_seed: int
) -> np.ndarray:
    """Return a window-length span starting at each shared seed, labelled with its shard key.

    The shard key (the ``home`` column) identifies the document page where the seed first occurs.
    Its lowest bit is set if occurrences of the same seed are also routed to other keys.
    """
    doc_ids = shared["doc_id"].copy()
    positions = shared["position"].astype(np.int64)
    offsets = arrays.run_offsets(shared["key"])
    seed_counts = np.diff(offsets)
    first = np.repeat(offsets[:-1], seed_counts)
    last = np.repeat(offsets[1:] - 1, seed_counts)
    # Round up to a power of two so adjacent seeds with similar counts are salted the same way.
    salt_bits = np.ceil(np.log2(np.maximum(seed_counts / places_per_seed, 1))).astype(
        np.uint64
    )
    num_salts = np.repeat(np.uint64(1) << salt_bits, seed_counts)
    salts = arrays.combine_hashes(doc_ids, positions // _PAGE_BYTES) % num_salts
    shard_keys = arrays.combine_hashes(
        arrays.combine_hashes(doc_ids[first], positions[first] // _PAGE_BYTES), salts
    )
    shard_keys = shard_keys.view(np.int64) & ~1 | (shared["partial"] | (num_salts > 1))

    is_candidate = shared["partial"] | (doc_ids[first] != doc_ids[last])
    ends = positions + seeds.window
    return packets.make_records(
        packets.SPAN_DTYPE, doc_ids, shard_keys, positions, ends
    )[is_candidate]


def _extract_passages(
    batches: Iterator[pa.RecordBatch], seeds: _SeedSampler
) -> Iterator[pa.RecordBatch]:
    """For each run of seeds with one shard key, extract the text of the windows selecting them."""
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        shard_keys, spans_per_row = arrays.flatten_list_array(block.rows["labels"])
        rows = arrays.segment_ids(spans_per_row)
        starts, sizes = _passage_extents(block, rows, seeds)
        rows, shard_keys, starts, sizes = np.stack([rows, shard_keys, starts, sizes])[
            :, sizes > 0
        ]
        data = block.data[arrays.concat_ranges(starts, sizes)]
        yield pa.record_batch(
            {
                "home": shard_keys,
                "doc_id": block.rows["doc_id"].take(rows),
                "start": starts - block.bounds[rows],
                "size": sizes,
                "text": arrays.binary_array(data, arrays.sizes_to_offsets(sizes)),
            }
        )


def _passage_extents(
    block: TextBlock, rows: np.ndarray, seeds: _SeedSampler
) -> tuple[np.ndarray, np.ndarray]:
    """Return each passage's offset in the block and its size, which is negative if it is empty.

    A window starts fewer than ``choices`` bytes before its seed, so only the windows at either end
    of a passage need to be checked.
    """
    seed_by_window = np.full(len(block.data) + 1, -1)
    for offset, _, seed_starts in seeds.in_slices(block.data):
        seed_by_window[offset : offset + len(seed_starts)] = seed_starts + offset
    doc_starts = block.bounds[rows, None]
    doc_ends = block.bounds[rows + 1, None]
    first_seed = doc_starts + block.rows["starts"].flatten().to_numpy()[:, None]
    last_seed = (
        doc_starts + block.rows["ends"].flatten().to_numpy()[:, None] - seeds.window
    )
    # Seeds are sampled before deduplication, so one may come from a longer text with the same id.
    last_seed = np.minimum(last_seed, doc_ends - seeds.width)
    windows = np.hstack(
        [first_seed - np.arange(seeds.choices), last_seed - np.arange(seeds.choices)]
    )
    window_seeds = seed_by_window.take(windows, mode="clip")
    in_passage = (
        (doc_starts <= windows)
        & (windows + seeds.window <= doc_ends)
        & (first_seed <= window_seeds)
        & (window_seeds <= last_seed)
    )
    starts = windows.min(
        axis=1, where=in_passage, initial=len(seed_by_window) + seeds.window
    )
    return (
        starts,
        windows.max(axis=1, where=in_passage, initial=0) + seeds.window - starts,
    )


def _candidate_dtype(length: int) -> np.dtype:
    """Return the dtype for spans that are ``removed`` or carry a ``window`` for the merge step."""
    return np.dtype(
        [*packets.SPAN_DTYPE.descr, ("removed", "?"), ("window", f"S{length}")]
    )


def _deduplicate_shard(
    shard: pa.RecordBatch, length: int, exchange: packets.Exchange
) -> pa.Table:
    """Return a shard's duplicate spans and, per partition, a sorted run of remaining candidates."""
    dtype = exchange.kind
    num_partitions = exchange.targets
    data, offsets = arrays.flatten_binary_array(shard["text"])
    shard_keys = shard["home"].to_numpy()
    doc_ids = shard["doc_id"].to_numpy()
    shifts = shard["start"].to_numpy() - offsets[:-1]

    order = suffix_array(data, length)
    run_ids = np.cumsum(lcp_array(data, order, length) < length)
    passage_ids = arrays.segment_ids(np.diff(offsets))[order]
    in_bounds = order + length <= offsets[passage_ids + 1]
    order = order[in_bounds]
    run_ids = run_ids[in_bounds]
    passage_ids = passage_ids[in_bounds]
    suffix_doc_ids = doc_ids[passage_ids]
    starts = order + shifts[passage_ids]
    is_duplicate = suffix_doc_ids > arrays.reduce_over_runs(
        np.minimum, suffix_doc_ids, arrays.run_offsets(run_ids)
    )

    ends = starts + length
    group_ids, span_starts, span_ends = arrays.merge_spans(
        passage_ids[is_duplicate], starts[is_duplicate], ends[is_duplicate]
    )
    removed_spans = packets.make_records(
        dtype, doc_ids[group_ids], 0, span_starts, span_ends, True, b""
    )

    # Overlapping occurrences of a window, as in a run of one character, are emitted as one span.
    unresolved = np.flatnonzero(
        ~is_duplicate & (shard_keys & 1).astype(bool)[passage_ids]
    )
    group_ids, span_starts, span_ends = arrays.merge_spans(
        run_ids[unresolved], starts[unresolved], ends[unresolved]
    )
    unresolved = unresolved[np.searchsorted(run_ids[unresolved], group_ids)]
    windows = (
        sliding_window_view(data, length)[order[unresolved]].view(f"S{length}").ravel()
    )
    candidates = packets.make_records(
        dtype, suffix_doc_ids[unresolved], 0, span_starts, span_ends, False, windows
    )
    candidate_partitions = (
        _hash_substrings(
            arrays.sliding_uint64_view(data, "<"), order[unresolved], length
        )
        % num_partitions
    )
    removed_partitions = np.full(len(removed_spans), shard_keys[0] % num_partitions)
    return pa.concat_tables(
        [
            exchange.pack(removed_partitions, removed_spans),
            exchange.pack(candidate_partitions, candidates),
        ]
    )


def _deduplicate_across_shards(records: np.ndarray) -> np.ndarray:
    """Return already removed spans, plus candidates found in another shard with a smaller id."""
    candidates = records[~records["removed"]]
    run_starts = (
        np.flatnonzero(candidates["window"][1:] < candidates["window"][:-1]) + 1
    )
    merged = merge_runs(np.split(candidates, run_starts), "window")
    min_doc_ids = arrays.reduce_over_runs(
        np.minimum, merged["doc_id"], arrays.run_offsets(merged["window"])
    )
    return np.concatenate(
        [records[records["removed"]], merged[merged["doc_id"] > min_doc_ids]]
    )


def _text_without_spans() -> Column:
    """Return ``text`` with the spans given by ``starts`` and ``ends`` removed.

    Only texts that have spans are sent to the Python worker.
    """

    def remove_spans(text: bytes, starts: list[int], ends: list[int]) -> bytes:
        return b"".join(
            text[a:b] for a, b in zip([0, *ends], [*starts, len(text)], strict=True)
        )

    @F.arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), starts.to_pylist(), ends.to_pylist(), strict=True)
        return pa.array([row[0] and remove_spans(*row) for row in rows], pa.binary())

    affected_text = F.when(F.col("starts").isNotNull(), F.col("text"))
    return F.coalesce(remove_spans_udf(affected_text, "starts", "ends"), "text")

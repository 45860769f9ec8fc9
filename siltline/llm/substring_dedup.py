"""Remove repeated word sequences using difference-cover anchors.

A difference cover modulo ``period`` is a set of residues whose pairwise differences include every
residue. For any two positions, some shift smaller than ``period`` therefore moves both onto the
cover. Only anchors are hashed: windows that start on the cover and are ``period - 1`` words shorter
than a full window. Any two occurrences of a full window then contain the same anchor at the same
offset, regardless of where they start.

Duplicate anchors are extended to the surrounding full windows, and only those candidates are
compared. They are grouped by hash rather than compared pairwise, so the cost stays linear no matter
how many documents share a passage.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltline.functions.names import quoted_col, make_unique_name
from siltline.llm import arrays
from siltline.llm.corpus import (
    TextBlock,
    corpus_bytes,
    deduplicate_by_id,
    select_texts,
    text_bytes,
)
from siltline.llm.packets import SPAN_DTYPE, make_records
from siltline.llm.shared_places import (
    BucketSizes,
    FingerprintStrategy,
    PositionFingerprints,
    find_duplicate_spans,
)

# Periods of the form q^2 + q + 1, for which a cover of only q + 1 residues exists.
_PERIODS = (1, 3, 7, 13, 21, 31)
# Estimates for bucket sizing: average bytes per word and the fraction of positions extended.
_BYTES_PER_WORD = 6
_EXTENDED_FRACTION = 0.5

_REMOVAL_SCHEMA = "text binary, n_words long, n_removed long, spans array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class DifferenceCover:
    """A set of residues modulo ``period`` whose pairwise differences include every residue."""

    period: int
    residues: tuple[int, ...]

    @classmethod
    def smallest(cls, period: int) -> "DifferenceCover":
        """Find a minimum-size cover.

        Any cover can be shifted to contain 0 and 1, so the search fixes those residues.
        """
        candidates = (
            (*range(min(2, period)), *rest)
            for size in range(max(0, math.isqrt(period) - 2), period)
            for rest in combinations(range(2, period), size)
        )
        return next(
            cls(period, residues)
            for residues in candidates
            if len({(a - b) % period for a in residues for b in residues}) == period
        )

    @classmethod
    def for_window(cls, window: int) -> "DifferenceCover":
        """Return the sparsest cover whose anchors span at least a third of the window.

        The minimum anchor width keeps chance matches rare.
        """
        return cls.smallest(
            max(period for period in _PERIODS if 3 * (period - 1) <= 2 * window)
        )

    def holds(self, positions: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the positions that lie on the cover."""
        return np.isin(np.arange(self.period), self.residues)[positions % self.period]


def remove_repeated_windows(
    docs: DataFrame, window: int = 35, sizes: BucketSizes = BucketSizes()
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once.

    Text is split on ASCII whitespace, and words are compared without normalization. Duplicates are
    detected on the original input, and all occurrences are removed, including the first and any
    within the same document. Whitespace following a removed span is removed with it; all other
    whitespace is preserved.

    Returns the input columns with ``text`` updated, plus ``n_words``, ``n_removed`` and ``spans``,
    the removed ``[start, end)`` word ranges. These overwrite input columns of the same names.

    Null texts stay null and, like empty texts, have zero words. Long texts are never truncated.
    Rows with a null id are dropped, and the rest are deduplicated by id (see
    :func:`~siltline.llm.corpus.deduplicate_by_id`). Empty input produces empty output. Windows are
    compared by hash within a bucket, so about one extended window in 10**13 is removed as a false
    positive. There are no false negatives.
    """
    removal_col = make_unique_name("removal", docs.columns)
    stats = {
        field: F.col(removal_col)[field] for field in ("n_words", "n_removed", "spans")
    }
    return (
        _with_removal(docs, removal_col, window, sizes)
        .withColumns(stats)
        .drop(removal_col)
    )


def cut_repeated_windows(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove repeats as in :func:`remove_repeated_windows`, returning only the input columns.

    Documents that lose all their words are dropped. If an ``n_chars`` column exists, it is
    recomputed for modified texts.
    """
    removal_col = make_unique_name("removal", docs.columns)
    cleaned = _with_removal(docs, removal_col, window, BucketSizes())
    removal = F.col(removal_col)
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(removal.n_removed > 0, length).otherwise(F.col("n_chars"))
        cleaned = cleaned.withColumn("n_chars", n_chars)
    return cleaned.where(
        removal.n_removed < F.greatest(removal.n_words, F.lit(1))
    ).drop(removal_col)


def _with_removal(
    docs: DataFrame, removal_col: str, window: int, sizes: BucketSizes
) -> DataFrame:
    if window < 1:
        raise ValueError("a window has one word at least")
    total_bytes = corpus_bytes(docs)
    unique_docs = deduplicate_by_id(docs)
    texts_with_id = select_texts(docs).dropna(subset="doc_id")
    candidate_spans = find_duplicate_spans(
        texts_with_id, _anchor_strategy(window), total_bytes, sizes
    )
    candidates = select_texts(unique_docs).join(candidate_spans, "doc_id")
    duplicate_spans = find_duplicate_spans(
        candidates, _extension_strategy(window), total_bytes, sizes
    )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    remove_spans_udf = F.arrow_udf(
        _remove_spans_batch, _REMOVAL_SCHEMA
    ).asNondeterministic()
    spans = duplicate_spans.select(
        "doc_id", F.struct("starts", "ends").alias(removal_col)
    )
    removal = remove_spans_udf(
        text_bytes(), f"{removal_col}.starts", f"{removal_col}.ends"
    ).alias(removal_col)
    return (
        unique_docs.join(spans, "doc_id", "left")
        .select(*map(quoted_col, docs.columns), removal)
        .withColumn(
            "text", F.coalesce(F.col(removal_col)["text"].cast("string"), "text")
        )
    )


def _word_hashes(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    words_per_doc = [text.split() for text in block.texts()]
    word_counts = np.array([len(words) for words in words_per_doc])
    hashes = map(xxhash.xxh3_64_intdigest, chain.from_iterable(words_per_doc))
    return np.fromiter(hashes, np.uint64, word_counts.sum()), word_counts


def _window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` words by repeatedly combining overlapping halves."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = arrays.combine_hashes(hashes[:-step], hashes[step:])
        current_width += step
    return hashes


def _anchor_strategy(window: int) -> FingerprintStrategy:
    """Build the strategy that matches anchors and emits the start ranges of candidate windows.

    Short keys are sufficient here: a hash collision only causes an unnecessary extension.
    """
    cover = DifferenceCover.for_window(window)
    anchor_width = window - cover.period + 1

    def fingerprint_anchors(block: TextBlock) -> Iterator[PositionFingerprints]:
        hashes, word_counts = _word_hashes(block)
        window_counts = np.maximum(word_counts - anchor_width + 1, 0)
        positions = arrays.concat_ranges(np.zeros_like(window_counts), window_counts)
        on_cover = cover.holds(positions)
        rows = arrays.segment_ids(window_counts)[on_cover]
        positions = positions[on_cover]
        anchors = _window_hashes(hashes, anchor_width)[
            arrays.sizes_to_offsets(word_counts)[rows] + positions
        ]
        yield PositionFingerprints(
            anchors, anchors, block.rows["doc_id"].to_numpy()[rows], positions
        )

    def build_spans(matches: np.ndarray) -> np.ndarray:
        ends = matches["position"] + 1
        return make_records(
            SPAN_DTYPE, matches["doc_id"], 0, np.maximum(ends - cover.period, 0), ends
        )

    return FingerprintStrategy(
        fingerprint_anchors,
        len(cover.residues) / cover.period / _BYTES_PER_WORD,
        4,
        build_spans,
    )


def _extension_strategy(window: int) -> FingerprintStrategy:
    """Build the strategy that matches full windows on two independent hashes and emits spans."""

    def fingerprint_windows(block: TextBlock) -> Iterator[PositionFingerprints]:
        hashes, word_counts = _word_hashes(block)
        starts, spans_per_row = arrays.flatten_list_array(block.rows["starts"])
        rows, (ends, _) = arrays.segment_ids(spans_per_row), arrays.flatten_list_array(
            block.rows["ends"]
        )
        window_counts = np.maximum(
            np.minimum(ends, word_counts[rows] - window + 1) - starts, 0
        )
        rows = np.repeat(rows, window_counts)
        positions = arrays.concat_ranges(starts, window_counts)
        block_positions = arrays.sizes_to_offsets(word_counts)[rows] + positions
        routing_hashes = _window_hashes(hashes, window)[block_positions]
        keys = _window_hashes(arrays.combine_hashes(hashes, hashes), window)[
            block_positions
        ]
        yield PositionFingerprints(
            routing_hashes, keys, block.rows["doc_id"].to_numpy()[rows], positions
        )

    def build_spans(matches: np.ndarray) -> np.ndarray:
        starts = matches["position"]
        return make_records(SPAN_DTYPE, matches["doc_id"], 0, starts, starts + window)

    return FingerprintStrategy(
        fingerprint_windows, _EXTENDED_FRACTION / _BYTES_PER_WORD, 8, build_spans
    )


def _remove_spans_batch(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    """Return a ``_REMOVAL_SCHEMA`` struct per text, with a null ``text`` if nothing was removed."""
    offsets = arrays.sizes_to_offsets(arrays.flatten_list_array(starts)[1])
    starts, ends = (
        lists.flatten().to_numpy().astype(np.int64) for lists in (starts, ends)
    )
    cleaned_texts, n_words = [], []
    for text, lo, hi in zip(texts, offsets[:-1], offsets[1:], strict=True):
        text = text.as_py()
        n_words.append(len(text.split()))
        cleaned_texts.append(
            _remove_spans(text, starts[lo:hi], ends[lo:hi]) if lo < hi else None
        )
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return pa.StructArray.from_arrays(
        [
            pa.array(cleaned_texts, pa.binary()),
            pa.array(n_words, pa.int64()),
            np.diff(arrays.sizes_to_offsets(ends - starts)[offsets]),
            arrays.list_array(spans, offsets),
        ],
        ["text", "n_words", "n_removed", "spans"],
    )


def _remove_spans(text: bytes, starts: np.ndarray, ends: np.ndarray) -> bytes:
    data = np.frombuffer(b" " + text, np.uint8)
    is_whitespace = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    word_starts = np.append(
        np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:]), len(text)
    )
    retained_ranges = zip(
        [0, *word_starts[ends]], [*word_starts[starts], len(text)], strict=True
    )
    return b"".join(text[start:end] for start, end in retained_ranges)

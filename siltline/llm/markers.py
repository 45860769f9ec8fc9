"""Toxicity markers: words and word prefixes associated with the toxic label.

A prefix such as ``idiot`` covers all forms of a word, so it can be learned from fewer examples
than each form separately. A marker with a trailing space matches a whole word.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltline.llm.corpus import WORD_NORMALIZATION_TABLE, iter_text_blocks

# Sparse term-frequency vector of a text: term ids in ascending order and their counts.
Profile = tuple[tuple[int, ...], tuple[int, ...]]

_STEM_LENGTHS = range(10, 3, -1)
_BLOCK_BYTES = 2**22


@dataclass(frozen=True)
class MarkerRule:
    """Thresholds for selecting markers.

    At least ``min_precision`` of the examples containing a marker must be toxic, and its G
    statistic must reach ``min_evidence``, which defaults to the critical value for p = 0.001.
    """

    min_precision: float = 0.75
    min_evidence: float = 10.83
    max_markers: int = 4096


def select_markers(examples: DataFrame, rule: MarkerRule) -> list[bytes]:
    """Select the top markers from rows of ``text`` and ``toxic``. None is a prefix of another."""

    def log_likelihood(toxic: Column, total: Column) -> Column:
        terms = (toxic, total - toxic, -total)
        return sum(count * F.log(F.greatest(F.abs(count), F.lit(1))) for count in terms)

    n_examples, n_toxic = map(F.lit, examples.agg(F.count("*"), F.sum("toxic")).first())
    doc_freq, toxic = F.col("held"), F.col("toxic")
    g_statistic = 2 * (
        log_likelihood(toxic, doc_freq)
        + log_likelihood(n_toxic - toxic, n_examples - doc_freq)
        - log_likelihood(n_toxic, n_examples)
    )
    top_stems = (
        examples.mapInArrow(_count_terms, "stem binary, held long, toxic long")
        .groupBy("stem")
        .agg(F.sum("held").alias("held"), F.sum("toxic").alias("toxic"))
        .where(
            (toxic >= doc_freq * rule.min_precision)
            & (toxic * n_examples > doc_freq * n_toxic)
        )
        .where(g_statistic >= rule.min_evidence)
        .orderBy(g_statistic.desc(), F.desc("stem"))
        .limit(rule.max_markers * (len(_STEM_LENGTHS) + 1))
    )
    selected, selected_prefixes = {}, set()
    for stem, *_ in top_stems.collect():
        prefixes = _with_stems({stem})
        if stem not in selected_prefixes and selected.keys().isdisjoint(prefixes):
            selected[stem] = None
            selected_prefixes |= prefixes
    return list(selected)[: rule.max_markers]


def make_profiler(markers: Sequence[bytes]) -> Callable[[bytes], Profile]:
    """Return a function that computes the term-frequency profile of a text.

    The extra term ``len(markers)`` counts non-marker words, plus one so that it is never zero.
    """
    automaton = ahocorasick.Automaton()
    for term_id, marker in enumerate(markers):
        automaton.add_word(f" {marker.decode('latin-1')}", term_id)
    automaton.make_automaton()

    def compute_profile(text: bytes) -> Profile:
        normalized = _normalize_text(text)
        hits = automaton.iter(f" {normalized.decode('latin-1')} ") if markers else ()
        term_counts = Counter(map(itemgetter(1), hits))
        term_counts[len(markers)] = len(normalized.split()) - term_counts.total() + 1
        return tuple(zip(*sorted(term_counts.items()), strict=True))

    return compute_profile


def format_marker(marker: bytes) -> str:
    """Format a marker for display, with a trailing asterisk if it is a prefix."""
    text = marker.decode(errors="ignore")
    return text.removesuffix(" ") if text.endswith(" ") else f"{text}*"


def _normalize_text(text: bytes) -> bytes:
    return (
        text.decode(errors="replace")
        .lower()
        .encode()
        .translate(WORD_NORMALIZATION_TABLE)
    )


def _with_stems(words: set[bytes]) -> set[bytes]:
    terms = set(words)
    for length in _STEM_LENGTHS:
        terms.update([word[:length] for word in words if len(word) > length])
    return terms


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-block document frequencies of each word and stem, split by toxic label."""
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        freqs = [Counter(), Counter()]
        for text, toxic in zip(
            block.texts(), block.rows["toxic"].to_pylist(), strict=True
        ):
            freqs[toxic].update(
                _with_stems({word + b" " for word in _normalize_text(text).split()})
            )
        for toxic, stems in enumerate(freqs):
            terms = pa.array(list(stems), "binary")
            counts = np.fromiter(stems.values(), np.int64)
            yield pa.record_batch(
                {"stem": terms, "held": counts, "toxic": counts * toxic}
            )

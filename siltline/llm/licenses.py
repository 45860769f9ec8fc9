"""Fuzzy matching of short license notices in documents.

A notice that allows ``k`` edits is split into ``k + 1`` seeds, at least one of which must match
the text exactly. All seeds are found in one pass, and only the few characters around them are
verified with the ``regex`` library's fuzzy matching. No shuffle is needed.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from siltline.llm.corpus import WORD_NORMALIZATION_TABLE, select_texts, iter_text_blocks

# By default, allow one edit per this many characters, up to _MAX_EDITS.
_CHARACTERS_PER_EDIT = 12
_MAX_EDITS = 3
_BLOCK_BYTES = 2**22
_CACHED_CANDIDATES = 2**14

_SCAN_SCHEMA = """doc_id long, n_words long, matches array<struct<label: string, notice: string,
    edits: int, similarity: double, first_word: long, start: long, end: long>>"""


@dataclass(frozen=True)
class Notice:
    """A phrase that identifies a license, as normalized words separated by single spaces."""

    label: str
    phrase: str
    max_edits: int

    @classmethod
    def of(cls, label: str, text: str, max_edits: int | None = None) -> "Notice":
        """Create a notice from raw text. By default, longer notices allow more edits."""
        phrase = b" ".join(
            text.encode().translate(WORD_NORMALIZATION_TABLE).split()
        ).decode()
        if max_edits is None:
            max_edits = min(len(phrase) // _CHARACTERS_PER_EDIT, _MAX_EDITS)
        if not 0 <= max_edits < len(phrase):
            raise ValueError(f"the notice {text!r} is too short for {max_edits} edits")
        return cls(label, phrase, max_edits)

    def seeds(self) -> Iterator[tuple[int, str]]:
        """Split the phrase into ``max_edits + 1`` (offset, seed) pairs; one must match exactly."""
        n_seeds = self.max_edits + 1
        offsets = [len(self.phrase) * i // n_seeds for i in range(n_seeds + 1)]
        return ((start, self.phrase[start:end]) for start, end in pairwise(offsets))


# Names and boilerplate text of common licenses. Short identifiers differ from one another by only
# a letter or two, so they require an exact match.
COMMON_NOTICES = (
    Notice.of("agpl", "Affero General Public License"),
    Notice.of("apache", "Apache License"),
    Notice.of("apache", "Apache License, Version 2.0"),
    Notice.of("apache", "apache.org/licenses/LICENSE-2.0"),
    Notice.of("apache", "SPDX-License-Identifier: Apache-2.0"),
    Notice.of("bsd", "BSD License"),
    Notice.of("bsd", "Redistribution and use in source and binary forms"),
    Notice.of("cc-by", "CC BY 4.0", 0),
    Notice.of("cc-by", "Creative Commons Attribution 4.0"),
    Notice.of("cc-by-nc", "CC BY-NC", 0),
    Notice.of("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Notice.of("cc-by-nd", "CC BY-ND", 0),
    Notice.of("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Notice.of("cc-by-sa", "CC BY-SA", 0),
    Notice.of("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Notice.of("cc0", "CC0 1.0", 0),
    Notice.of("gpl", "General Public License"),
    Notice.of("gpl", "GNU General Public License"),
    Notice.of("gpl", "SPDX-License-Identifier: GPL", 0),
    Notice.of("lgpl", "Lesser General Public License"),
    Notice.of("mit", "MIT License"),
    Notice.of("mit", "the MIT License"),
    Notice.of("mit", "Permission is hereby granted, free of charge"),
    Notice.of("mit", "SPDX-License-Identifier: MIT", 0),
    Notice.of("mpl", "Mozilla Public License"),
    Notice.of("proprietary", "All rights reserved"),
    Notice.of("public-domain", "released into the public domain"),
)


class NoticeScanner:
    """A reusable scanner that finds license notices in texts."""

    def __init__(self, notices: Sequence[Notice]):
        self._notices = notices
        self._patterns = [
            regex.compile(
                rf"(?:{regex.escape(notice.phrase)}){{e<={notice.max_edits}}}(?= )",
                regex.BESTMATCH,
            )
            for notice in notices
        ]
        seed_index = defaultdict(list)
        for notice_id, notice in enumerate(notices):
            for offset, seed in notice.seeds():
                seed_index[seed].append((notice_id, offset + len(seed)))
        self._seeds = ahocorasick.Automaton()
        for seed, postings in seed_index.items():
            self._seeds.add_word(seed, postings)
        self._seeds.make_automaton()
        self._closest = lru_cache(_CACHED_CANDIDATES)(self._match)

    def scan(self, text: bytes) -> tuple[int, list[dict]]:
        """Return the word count and the matches in text order. The text must be valid UTF-8."""
        normalized = text.translate(WORD_NORMALIZATION_TABLE)
        words = normalized.split()
        collapsed = b" ".join([b"", *words, b""]).decode()
        hits = sorted(
            (start, end, notice_id, edits)
            for notice_id, starts in self._candidates(collapsed).items()
            for start, end, edits in self._verified(
                notice_id, collapsed, sorted(starts)
            )
        )
        return len(words), (
            self._described(hits, collapsed, normalized.decode()) if hits else []
        )

    def _candidates(self, text: str) -> dict[int, set[int]]:
        """Return each notice's candidate start offsets: word starts consistent with a seed hit."""
        starts = defaultdict(set)
        for end_index, postings in self._seeds.iter(text):
            for notice_id, seed_end in postings:
                expected = end_index + 1 - seed_end
                slack = self._notices[notice_id].max_edits
                window = range(
                    max(expected - slack, 1), min(expected + slack + 1, len(text))
                )
                starts[notice_id].update(
                    start for start in window if text[start - 1] == " "
                )
        return starts

    def _verified(
        self, notice_id: int, text: str, starts: list[int]
    ) -> list[tuple[int, int, int]]:
        """Return (start, end, edits) per match. On overlap, keep the match with fewer edits."""
        notice, hits = self._notices[notice_id], []
        max_length = len(notice.phrase) + notice.max_edits + 1
        for start in starts:
            if match := self._closest(notice_id, text[start : start + max_length]):
                length, edits = match
                if not hits or hits[-1][1] <= start:
                    hits.append((start, start + length, edits))
                elif edits < hits[-1][2]:
                    hits[-1] = (start, start + length, edits)
        return hits

    def _match(self, notice_id: int, text: str) -> tuple[int, int] | None:
        match = self._patterns[notice_id].match(text)
        return match and (match.end(), sum(match.fuzzy_counts))

    def _described(
        self, hits: list[tuple], collapsed: str, normalized: str
    ) -> list[dict]:
        collapsed_starts, _ = _word_spans(collapsed)
        starts, ends = _word_spans(normalized)
        matches = []
        for start, end, notice_id, edits in hits:
            notice = self._notices[notice_id]
            first_word, next_word = np.searchsorted(collapsed_starts, [start, end])
            matches.append(
                {
                    "label": notice.label,
                    "notice": notice.phrase,
                    "edits": edits,
                    "similarity": 1 - edits / len(notice.phrase),
                    "first_word": first_word,
                    "start": starts[first_word],
                    "end": ends[next_word - 1],
                }
            )
        return matches


def scan_licenses(
    docs: DataFrame, notices: Sequence[Notice] = COMMON_NOTICES
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the license ``matches`` in text order for each row.

    Matching lowercases A-Z, treats non-alphanumeric ASCII as a word separator and covers whole
    words. Each match has the ``label``, the ``notice``, the number of ``edits``, the resulting
    ``similarity``, the zero-based ``first_word``, and ``start`` and ``end`` character offsets in
    the original text. When matches of one notice overlap, the one with the fewest edits is
    reported, or the first on a tie. Matches of different notices may overlap.

    A null or empty text has no words and no matches. Every row is scanned in full, including
    duplicates and rows with a null id. Other columns are ignored. Empty input gives empty output.
    """
    if not notices:
        raise ValueError("there must be one notice at least")
    schema = to_arrow_schema(StructType.fromDDL(_SCAN_SCHEMA))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = NoticeScanner(notices)
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            n_words, matches = zip(*map(scanner.scan, block.texts()), strict=True)
            yield pa.record_batch(
                [block.rows["doc_id"], n_words, matches], schema=schema
            )

    return select_texts(docs, repaired=True).mapInArrow(scan_partition, _SCAN_SCHEMA)


def _word_spans(normalized: str) -> tuple[np.ndarray, np.ndarray]:
    is_space = np.frombuffer(f" {normalized} ".encode("utf-32-le"), "<u4") == ord(" ")
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    return boundaries[::2], boundaries[1::2]

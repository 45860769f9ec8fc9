"""Count tokens under a unigram model, sharing the Viterbi computation through a trie.

The forward score of a prefix is the score of its most likely segmentation and depends only on that
prefix. Each task therefore inserts the distinct pre-tokens of a text block into a trie and scores
each node once for all words with that prefix. A word's terminal node stores its token count, and
these counts are summed per document. No shuffle is required.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from operator import itemgetter

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltline.llm import arrays
from siltline.llm.corpus import TextBlock, select_texts, iter_text_blocks

# SentencePiece's space marker, and its penalty for unknown pieces relative to the lowest score.
_SPACE_MARK = "▁"
_UNKNOWN_PENALTY = 10
# Scores are fixed-point multiples of this unit, so sums and tie comparisons are exact.
_SCORE_UNIT = 2.0**-20
_BLOCK_BYTES = 2**23
# Past this trie depth, with at most this many words left, a per-word loop beats vectorization.
_TAIL_DEPTH = 64
_TAIL_WORDS = 32

_COUNT_SCHEMA = "doc_id long, n_pretokens long, n_tokens long, log_probability double"


@dataclass(frozen=True)
class UnigramModel:
    """A byte-level trie of scored pieces. Bytes not covered by a piece become single-byte tokens.

    State 0 is the root. ``edges[i]`` is encoded as ``state * 256 + byte`` and leads to state
    ``i + 1``.
    """

    edges: np.ndarray
    is_piece: np.ndarray
    scores: np.ndarray
    joined_bytes: np.ndarray

    @classmethod
    def of(cls, log_probabilities: Mapping[bytes, float]) -> "UnigramModel":
        """Build a model from a mapping of pieces to log probabilities."""
        unknown_score = min(log_probabilities.values(), default=0) - _UNKNOWN_PENALTY
        pieces = {bytes([byte]): unknown_score for byte in range(256)} | dict(
            log_probabilities
        )
        prefixes = {piece[:size] for piece in pieces for size in range(len(piece) + 1)}
        sorted_prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        states = {prefix: state for state, prefix in enumerate(sorted_prefixes)}
        joined_bytes = np.zeros((256, 256), bool)
        for prefix in sorted_prefixes[257:]:
            joined_bytes[prefix[-2], prefix[-1]] = True
        return cls(
            np.array(
                [
                    states[prefix[:-1]] << 8 | prefix[-1]
                    for prefix in sorted_prefixes[1:]
                ]
            ),
            np.array([prefix in pieces for prefix in sorted_prefixes]),
            np.array(
                [
                    round(pieces.get(prefix, 0) / _SCORE_UNIT)
                    for prefix in sorted_prefixes
                ]
            ),
            joined_bytes,
        )

    def step(
        self, states: np.ndarray, next_bytes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one byte, returning the next states and a validity mask."""
        edge_keys = states << 8 | next_bytes
        edge_indices = np.minimum(
            np.searchsorted(self.edges, edge_keys), len(self.edges) - 1
        )
        return edge_indices + 1, self.edges[edge_indices] == edge_keys

    def finish(
        self, matches: list[tuple[int, int, int]], suffix: bytes
    ) -> tuple[int, int]:
        """Extend a word's active matches over ``suffix`` and return its token count and score."""
        transitions = self._moves
        for byte in suffix:
            advanced = (
                (transitions.get(state << 8 | byte), *totals)
                for state, *totals in matches
            )
            active = [match for match in advanced if match[0]]
            candidates = (
                (score + piece_score, count + 1)
                for (_, piece_score), score, count in active
                if piece_score is not None
            )
            matches = [(state, score, count) for (state, _), score, count in active]
            matches.append((0, *max(candidates, key=itemgetter(0))))
        _, score, count = matches[-1]
        return count, score

    @cached_property
    def _moves(self) -> dict[int, tuple[int, int | None]]:
        """Transition table mapping each edge to its next state and score (None if not a piece)."""
        scores = np.where(self.is_piece, self.scores, None).tolist()
        return {
            edge: (state, scores[state])
            for state, edge in enumerate(self.edges.tolist(), 1)
        }


def read_pieces(path: str) -> dict[bytes, float]:
    """Load the pieces of a SentencePiece model and their log probabilities.

    Unigram scores are used as is. BPE models only rank their pieces, so their probabilities are
    derived from the ranks using Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    exclusion_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    scores = {
        model.id_to_piece(piece_id)
        .replace(_SPACE_MARK, " ")
        .encode(): model.get_score(piece_id)
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in exclusion_checks)
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    return {
        piece: -math.log(rank * harmonic_sum) for rank, piece in enumerate(scores, 1)
    }


def count_tokens(docs: DataFrame, pieces: Mapping[bytes, float]) -> DataFrame:
    """Return ``doc_id``, ``n_pretokens``, ``n_tokens`` and ``log_probability`` for each row.

    As in SentencePiece, a space is prepended to each text, which is otherwise unchanged. Pre-token
    boundaries fall between bytes that are never adjacent in any piece, so the result is the most
    likely segmentation of the whole text. Ties are broken in favour of the longer final piece.

    Null and empty texts have zero tokens. Every row is counted in full, including duplicate rows
    and rows with a null id. Other columns are ignored, and empty input produces empty output.
    """
    model = UnigramModel.of(pieces)

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            yield _count_block(block, model)

    text = F.replace(F.col("text").cast("string"), F.lit(_SPACE_MARK), F.lit(" "))
    prefixed_text = F.when(text != "", F.concat(F.lit(" "), text)).alias("text")
    return select_texts(docs.select("doc_id", prefixed_text)).mapInArrow(
        count_batch_tokens, _COUNT_SCHEMA
    )


def score_pretokens(
    words: pa.Array, model: UnigramModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count and score of each non-empty word, building a trie level by level.

    Each node tracks its active matches: pieces that start at the node or an ancestor and may still
    be extended. A match holds the model state, and the forward score and token count at its start.
    """
    data, offsets = arrays.flatten_binary_array(words)
    terminal_counts, terminal_scores = np.zeros((2, len(words)), np.int64)
    active_words = np.arange(len(words))
    nodes = np.zeros(len(words), np.int64)
    states, scores, counts = np.zeros((3, 1), np.int64)
    match_offsets, depth = np.array([0, 1]), 0
    while len(active_words) > (_TAIL_WORDS if depth >= _TAIL_DEPTH else 0):
        children, nodes = np.unique(
            nodes << 8 | data[offsets[active_words] + depth], return_inverse=True
        )
        parents, depth = children >> 8, depth + 1

        matches_per_child = match_offsets[parents + 1] - match_offsets[parents]
        child_ids = arrays.segment_ids(matches_per_child)
        matches = arrays.concat_ranges(match_offsets[parents], matches_per_child)
        states, is_valid = model.step(states[matches], children[child_ids] & 0xFF)
        child_ids = child_ids[is_valid]
        states = states[is_valid]
        matches = matches[is_valid]
        scores, counts = scores[matches], counts[matches]

        # Every node has at least one complete match, because its last byte is always a piece.
        match_offsets = arrays.run_offsets(child_ids)
        total_scores = np.where(
            model.is_piece[states], scores + model.scores[states], -(2**63)
        )
        best_scores = np.maximum.reduceat(total_scores, match_offsets[:-1])
        best_matches = np.flatnonzero(total_scores == best_scores[child_ids])
        best_counts = (
            counts[best_matches[np.searchsorted(best_matches, match_offsets[:-1])]] + 1
        )

        states = np.insert(states, match_offsets[1:], 0)
        scores = np.insert(scores, match_offsets[1:], best_scores)
        counts = np.insert(counts, match_offsets[1:], best_counts)
        match_offsets += np.arange(len(match_offsets))

        is_terminal = offsets[active_words] + depth == offsets[active_words + 1]
        terminal_counts[active_words[is_terminal]] = best_counts[nodes[is_terminal]]
        terminal_scores[active_words[is_terminal]] = best_scores[nodes[is_terminal]]
        active_words = active_words[~is_terminal]
        nodes = nodes[~is_terminal]

    for word, node in zip(active_words, nodes, strict=True):
        node_slice = slice(match_offsets[node], match_offsets[node + 1])
        matches = np.column_stack(
            [states[node_slice], scores[node_slice], counts[node_slice]]
        ).tolist()
        suffix = data[offsets[word] + depth : offsets[word + 1]].tobytes()
        terminal_counts[word], terminal_scores[word] = model.finish(matches, suffix)
    return terminal_counts, terminal_scores


def _count_block(block: TextBlock, model: UnigramModel) -> pa.RecordBatch:
    data = block.data
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~model.joined_bytes.ravel()[
        data[:-1].astype(np.uint16) << 8 | data[1:]
    ]
    is_boundary[block.bounds] = True
    pretoken_offsets = np.flatnonzero(is_boundary)
    pretokens = arrays.binary_array(data, pretoken_offsets).dictionary_encode()
    doc_offsets = np.searchsorted(pretoken_offsets, block.bounds)
    counts, scores = (
        np.diff(
            arrays.sizes_to_offsets(values[pretokens.indices.to_numpy()])[doc_offsets]
        )
        for values in score_pretokens(pretokens.dictionary, model)
    )
    return pa.record_batch(
        {
            "doc_id": block.rows["doc_id"],
            "n_pretokens": np.diff(doc_offsets),
            "n_tokens": counts,
            "log_probability": scores * _SCORE_UNIT,
        }
    )

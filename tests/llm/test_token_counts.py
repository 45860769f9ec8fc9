"""Tests for unigram token counting with a shared trie."""

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from siltline.llm import queries
from siltline.llm.token_counts import (
    UnigramModel,
    count_tokens,
    read_pieces,
    score_pretokens,
)
from siltline.llm.tokenizing import tokenizer_file
from tests.llm.plain import read_texts
from tests.support import assert_rows, get_physical_plan

UNIT = 2**20
WORDS = st.text("abé", min_size=1, max_size=9).map(str.encode)
LONG_WORDS = st.tuples(WORDS, WORDS).map(lambda pair: 30 * pair[0] + 30 * pair[1])


def viterbi(pieces: dict[bytes, float]):
    """Build a function that returns the token count and score of a text's best segmentation."""
    scores = {
        bytes([byte]): min(pieces.values(), default=0) - 10 for byte in range(256)
    } | pieces
    scores = {piece: round(score * UNIT) for piece, score in scores.items()}
    prefixes = {piece[:size] for piece in scores for size in range(len(piece) + 1)}

    def score_text(text: bytes) -> tuple[int, int]:
        best = {0: (0, 0)}
        for start in range(len(text)):
            count, score = best[start]
            end = start + 1
            while end <= len(text) and (piece := text[start:end]) in prefixes:
                if piece in scores and (
                    end not in best or score + scores[piece] > best[end][1]
                ):
                    best[end] = count + 1, score + scores[piece]
                end += 1
        return best[len(text)]

    return score_text


@settings(deadline=None)
@given(
    st.dictionaries(WORDS, st.integers(-4, -1)),
    st.lists(WORDS | LONG_WORDS, unique=True),
)
def test_shared_trie_scores_match_per_word_viterbi(pieces, words):
    counts, scores = score_pretokens(
        pa.array(words, pa.binary()), UnigramModel.of(pieces)
    )
    assert list(zip(counts, scores)) == list(map(viterbi(pieces), words))


def test_query_matches_viterbi_over_whole_texts(spark, data_dir):
    path = tokenizer_file(queries.COUNTING_VOCABULARY)
    texts = read_texts(data_dir)
    score_text = viterbi(read_pieces(path))
    expected = []
    for doc_id, text in texts.items():
        count, score = score_text(f" {text}".encode() if text else b"")
        expected.append((doc_id, count, score / UNIT))
    result = queries.unigram_token_counts(spark, data_dir)
    assert_rows(result.drop("n_pretokens"), expected)
    assert "Exchange" not in get_physical_plan(result)

    bpe_tokenizer = sentencepiece.SentencePieceProcessor(model_file=path)
    bpe_tokens = bpe_tokenizer.encode([*filter(None, texts.values())])
    assert sum(row[1] for row in expected) == pytest.approx(
        sum(map(len, bpe_tokens)), rel=0.05
    )


def test_handles_edge_case_rows(corpus, cluttered):
    pieces = {b" ": -3, b"a": -3, b" a": -1, b"aa": -2}
    rows = [(1, None), (2, ""), (None, "a"), (3, "a▁é"), (3, "a▁é")]
    rows += [(4, "a " * 10**6), (5, "a" * 400_001)]
    expected = [
        (1, 0, 0, 0),
        (2, 0, 0, 0),
        (None, 1, 1, -1),
        (3, 4, 4, -30),
        (3, 4, 4, -30),
    ]
    expected_long_docs = [
        (4, 10**6 + 1, 10**6 + 1, -(10**6) - 3),
        (5, 1, 200_001, -400_001),
    ]
    assert_rows(
        count_tokens(cluttered(corpus(rows)), pieces), expected + expected_long_docs
    )
    assert_rows(count_tokens(corpus({1: None}), pieces), expected[:1])
    assert count_tokens(corpus([]), pieces).count() == 0

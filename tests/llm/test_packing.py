"""Tests for document tokenization and sequence packing."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from siltline.llm import queries
from siltline.llm.arrays import flatten_binary_array
from siltline.llm.packing import (
    SumOfSquaresPacker,
    assemble_sequences,
    pack_documents,
    pack_pieces,
)
from siltline.llm.tokenizing import WordCachingEncoder, tokenizer_file
from tests.llm.plain import generate_text, read_texts
from tests.support import assert_rows

FRAGMENTS = [*" \n\t\x1c\x85\xa0 　aé中😀1.'<\0", "  ", "'s", " the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def path():
    return tokenizer_file(queries.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(path):
    return WordCachingEncoder(Path(path).read_text("utf-8"))


def count_sequences(rows, capacity):
    """Assert that each sequence is contiguous and within capacity; return the sequence count."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )
    return len(sequences)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_word_caching_encoder_matches_reference_tokenizer(encoder, ids_of, texts):
    encoded = encoder.encode(*flatten_binary_array(pa.array(texts)))
    assert [ids.tolist() for ids in encoded] == list(map(ids_of, texts))


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        WordCachingEncoder(Path(tokenizer_file("word_bpe_49k.json")).read_text("utf-8"))


def test_each_placement_minimizes_sum_of_squares():
    def sum_of_squares(gaps):
        return sum(count**2 for count in Counter(filter(None, gaps.values())).values())

    rng = random.Random(0)
    packer = SumOfSquaresPacker(12)
    gaps = {}
    for length in (rng.choice([2, 3, 7, 7, 8, 9, 12]) for _ in range(400)):
        candidates = [key for key, gap in gaps.items() if gap >= length]
        costs = [sum_of_squares(gaps | {key: gaps[key] - length}) for key in candidates]
        sequence_id, offset = packer.place(length)
        assert (sequence_id in gaps) == bool(costs) and offset == 12 - gaps.get(
            sequence_id, 12
        )
        gaps[sequence_id] = 12 - offset - length
        assert not costs or sum_of_squares(gaps) == min(costs)


def test_query_packs_all_tokens_with_low_padding_overhead(spark, data_dir, ids_of):
    expected = []
    for doc_id, text in read_texts(data_dir).items():
        ids = np.array([*ids_of(text), 2], "<u4")
        starts = [0, *range(len(ids) % 1024 or 1024, len(ids), 1024)]
        for piece, chunk in enumerate(np.split(ids, starts[1:])):
            expected.append(
                (doc_id, piece, starts[piece], len(chunk), zlib.crc32(chunk.tobytes()))
            )
    result = queries.packed_sequences(spark, data_dir)
    assert_rows(result.drop("sequence_id", "offset"), expected)
    assert (
        count_sequences(result.collect(), 1024)
        < 1.04 * sum(row[3] for row in expected) / 1024
    )


def test_packing_groups_use_disjoint_sequences_and_ignore_input_partitioning(spark):
    columns = "id div 9 AS doc_id", "id % 9 AS piece", "id % 64 + 1 AS length"
    pieces_df = spark.range(3000).selectExpr(*columns)
    packed_rows = pack_pieces(
        pieces_df.withColumn("offset", F.lit("old")), 64, lots=5
    ).collect()
    assert (
        len(packed_rows) == 3000
        and count_sequences(packed_rows, 64) < 1.03 * 3000 * 32.5 / 64
    )
    assert_rows(pack_pieces(pieces_df.repartition(7), 64, lots=5), packed_rows)


def test_packed_sequences_decode_to_original_texts(corpus, path):
    texts = {doc_id: generate_text(doc_id, doc_id) for doc_id in range(1, 12)}
    tokenizer, decoded = Tokenizer.from_file(path), {}
    for row in assemble_sequences(
        pack_documents(corpus(texts), path, 64, 50256)
    ).collect():
        chunks = np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        decoded |= {
            doc_id: tokenizer.decode(chunk.tolist())
            for doc_id, chunk in zip(row.doc_ids, chunks)
        }
    assert decoded == texts


def test_handles_edge_case_rows(spark, corpus, cluttered, path, ids_of):
    rows = [(1, None), (2, ""), (None, "a b"), (3, "c"), (3, "c")]
    rows += [(4, generate_text(0, 50_000)), (5, "z" * 10**5)]
    packed_rows = pack_documents(cluttered(corpus(rows)), path, 1024, 2).collect()
    token_counts, expected = Counter(), Counter()
    for row in packed_rows:
        token_counts[row.doc_id] += row.length
    for doc_id, text in rows:
        expected[doc_id] += len(ids_of(text)) + 1
    assert token_counts == expected and count_sequences(packed_rows, 1024)
    assert pack_documents(corpus([]), path, 1024, 2).count() == 0
    # Synthetic input with intentionally malformed UTF-8.
    malformed_df = spark.sql("SELECT 1L AS doc_id, string(X'61FF') AS text")
    assert (
        pack_documents(malformed_df, path, 1024, 2).first().length
        == len(ids_of("a�")) + 1
    )

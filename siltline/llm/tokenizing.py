"""Tokenize documents into chunks of token IDs with a byte-level BPE tokenizer."""

import os
from collections.abc import Iterator
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import Tokenizer, pre_tokenizers

from siltline.llm import arrays
from siltline.llm.corpus import select_texts, iter_text_blocks

_BLOCK_BYTES = 9 * 2**20
_WORDS_PER_CALL = 256
_PIECES_PER_BATCH = 1024

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class WordCachingEncoder:
    """Byte-level tokenizer wrapper that encodes each distinct word in a block only once.

    A byte-level tokenizer always starts a new token at a space followed by a non-whitespace
    character, regardless of context. Splitting texts there leaves the token IDs unchanged.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder()
        if (
            tokenizer.normalizer
            or not isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            or pre_tokenizer.add_prefix_space
            or not pre_tokenizer.use_regex
            or any(
                " " in token.content or token.lstrip or token.rstrip
                for token in added_tokens.values()
            )
        ):
            raise ValueError("only plain byte-level BPE tokenizers are supported")

        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        # UTF-8 leading bytes that never start whitespace, excluding those of special tokens.
        self._opens_word = np.zeros(256, bool)
        self._opens_word[
            [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
        ] = True
        for token_id, token in added_tokens.items():
            self._token_bytes[token_id] = len(token.content.encode())
            self._opens_word[token.content.encode()[0]] = False
        self._last_words = pa.array([], pa.binary())
        self._last_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the token IDs of each text in a buffer of concatenated, valid UTF-8 texts."""
        word_offsets = self._cuts(data, offsets)
        words = arrays.binary_array(data, word_offsets).dictionary_encode()
        ids_by_word = self._ids_of(words.dictionary)
        word_indices = words.indices
        for start, end in pairwise(
            np.searchsorted(word_offsets, offsets.astype(word_offsets.dtype)).tolist()
        ):
            yield ids_by_word.take(word_indices[start:end]).values.to_numpy()

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = data[:-1] == ord(" ")
        is_boundary[:-2] &= self._opens_word[data[1:]]
        # A trailing space in a text does not start a word.
        is_boundary[offsets[offsets > 0] - 1] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary).astype(np.int32)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return token IDs for a block's distinct words, reusing the previous block's results."""
        indices = pc.index_in(words, self._last_words).fill_null(-1).to_numpy().copy()
        pa.default_memory_pool().release_unused()
        cache_misses = np.flatnonzero(indices < 0)
        indices[cache_misses] = len(self._last_words) + np.arange(len(cache_misses))
        all_ids = pa.concat_arrays(
            [self._last_ids, self._encode_words(words.take(cache_misses))]
        )
        self._last_words, self._last_ids = words, all_ids.take(indices)
        return self._last_ids

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode runs of space-prefixed words together, then split the tokens by byte offset."""
        data, offsets = arrays.flatten_binary_array(words)
        starts, sizes = offsets[:-1], np.diff(offsets)
        second_bytes = data[np.minimum(starts + 1, len(data) - 1)]
        continues_run = (
            (data[starts] == ord(" ")) & (sizes > 1) & self._opens_word[second_bytes]
        )
        continues_run[::_WORDS_PER_CALL] = False
        runs = arrays.binary_array(data, np.append(starts[~continues_run], len(data)))
        encodings = chain.from_iterable(
            self._tokenizer.encode_batch_fast(list(batch), add_special_tokens=False)
            for batch in batched(runs.cast(pa.string()).to_pylist(), 16)
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        token_offsets = arrays.sizes_to_offsets(self._token_bytes[ids])
        return arrays.list_array(ids, np.searchsorted(token_offsets, offsets))


def token_pieces(
    docs: DataFrame, tokenizer_path: str, max_tokens: int, eos_id: int
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split into pieces of at most ``max_tokens``.

    Only documents over the limit are split. The first piece holds the remainder, so all later
    pieces are full. The output columns are ``doc_id``, ``piece`` (zero-based index), ``start``
    (token offset in the document), ``length`` and ``ids`` (little-endian uint32). The tokenizer
    file is read on the driver and broadcast. Text matching a special token encodes as that token.

    Null or empty text yields only the EOS token, and invalid UTF-8 is replaced with U+FFFD. Every
    row is encoded in full, including duplicates and rows with a null ID. Other columns are ignored.
    """
    if max_tokens < 1:
        raise ValueError("a piece holds one token at least")
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    schema = to_arrow_schema(StructType.fromDDL(_PIECE_SCHEMA))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = None
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            encoder = encoder or WordCachingEncoder(tokenizer_json.value)
            doc_ids = block.rows["doc_id"].to_pylist()
            encoded = zip(
                doc_ids, encoder.encode(block.data, block.bounds), strict=True
            )
            rows = (
                row
                for document in encoded
                for row in _split_into_pieces(*document, max_tokens, eos_id)
            )
            for row_batch in batched(rows, _PIECES_PER_BATCH):
                yield pa.record_batch([*zip(*row_batch, strict=True)], schema=schema)

    return select_texts(docs, repaired=True).mapInArrow(encode_batches, _PIECE_SCHEMA)


def _split_into_pieces(
    doc_id: int | None, ids: np.ndarray, max_tokens: int, eos_id: int
) -> Iterator[tuple]:
    ids = np.append(ids, eos_id).astype("<u4")
    end_offsets = range(len(ids) % max_tokens or max_tokens, len(ids) + 1, max_tokens)
    for piece_index, (start, end) in enumerate(pairwise([0, *end_offsets])):
        yield doc_id, piece_index, start, end - start, ids[start:end].tobytes()

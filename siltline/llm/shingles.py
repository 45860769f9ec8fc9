"""Hash the word shingles (n-grams) of a single text."""

from collections.abc import Iterator
from itertools import repeat

import xxhash

HASH_SEED = 42


def shingle_hashes(text: bytes, shingle_size: int) -> Iterator[int]:
    """Return the XXH64 hash of each word shingle, ASCII-lowercased and joined by spaces.

    Words are split on ASCII whitespace. A text with fewer than ``shingle_size`` words forms a
    single shingle, unless it has no words at all.
    """
    words = text.lower().split()
    shingles = zip(*(words[offset:] for offset in range(min(shingle_size, len(words)))))
    return map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))

"""Plain Python reference implementations of the operators, and synthetic text generators."""

import random
import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import xxhash


def read_texts(
    data_dir: str, table_name: str = "documents", id_column: str = "doc_id"
) -> dict:
    columns = pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pydict()
    return dict(zip(columns[id_column], columns["text"], strict=True))


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}é" for _ in range(num_words))


def generate_overlapping_texts(
    seed: int, num_documents: int, vocab_size: int
) -> dict[int, str]:
    """Generate texts with spans of varying length repeated within and across documents."""
    rng = random.Random(seed)
    word_pool = generate_text(seed, 150, vocab_size).split()
    texts = {}
    for doc_id in rng.sample(range(-50, 10**12), num_documents):
        words = []
        for _ in range(rng.randrange(5)):
            start = rng.randrange(len(word_pool))
            words += word_pool[start : start + rng.randrange(70)]
            words += generate_text(rng.random(), rng.randrange(25), vocab_size).split()
        word_pool += words[:40]
        texts[doc_id] = "".join(
            word + rng.choice(" " * 40 + "\n\t\x0b") for word in words
        )
    return texts


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items, width: int) -> list:
    return [items[start : start + width] for start in range(len(items) - width + 1)]


def remove_repeated_word_spans(texts: dict, ngram_size: int) -> dict[int, list[str]]:
    words_by_doc = {doc_id: tuple(split_words(text)) for doc_id, text in texts.items()}
    ngram_counts = Counter(
        ngram
        for words in words_by_doc.values()
        for ngram in sliding_windows(words, ngram_size)
    )
    retained_words = {}
    for doc_id, words in words_by_doc.items():
        starts = [
            start
            for start, ngram in enumerate(sliding_windows(words, ngram_size))
            if ngram_counts[ngram] > 1
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(ngram_size)
        }
        retained_words[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
    return retained_words


def remove_repeated_byte_spans(
    texts: dict, min_length: int
) -> dict[int, tuple[list, bytes]]:
    """Return the removed spans and remaining bytes for each document."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask, windows = bytearray(len(data)), sliding_windows(data, min_length)
        for start, window in enumerate(windows):
            if window in seen:
                removal_mask[start : start + min_length] = b"\1" * min_length
        seen.update(windows)
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results[doc_id] = spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
    return results


def compute_simhash(text: str | None, shingle_size: int = 4) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = sliding_windows(words, shingle_size) or [words] * bool(words)
    hashes = [
        f"{xxhash.xxh64(' '.join(shingle), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(bits))) for bits in zip(*hashes)),
        2,
    )


def least_reachable(fingerprints: dict, max_distance: int) -> dict:
    component_ids = {}
    for root in sorted(fingerprints):
        stack = [] if root in component_ids else [root]
        component_ids.setdefault(root, root)
        while stack:
            current_hash = fingerprints[stack.pop()]
            for other_id, other_hash in fingerprints.items():
                if (
                    other_id not in component_ids
                    and ((current_hash ^ other_hash) % 2**64).bit_count()
                    <= max_distance
                ):
                    component_ids[other_id] = root
                    stack.append(other_id)
    return component_ids


def find_contamination(
    texts: dict, benchmark_items: dict, threshold: float = 0.8
) -> list[tuple]:
    def extract_shingles(text):
        words = tuple(re.findall(r"[^\W_]+", (text or "").lower()))
        return set(sliding_windows(words, 5) or [words] * bool(words))

    shingles_by_item = {
        item_id: extract_shingles(text) for item_id, text in benchmark_items.items()
    }
    return [
        (
            doc_id,
            item_id,
            len(doc_shingles & item_shingles) / len(item_shingles),
            len(doc_shingles & item_shingles),
            len(item_shingles),
        )
        for doc_id, doc_shingles in (
            (doc_id, extract_shingles(text)) for doc_id, text in texts.items()
        )
        for item_id, item_shingles in shingles_by_item.items()
        if item_shingles
        and len(doc_shingles & item_shingles) / len(item_shingles) >= threshold
    ]

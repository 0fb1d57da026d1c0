"""Compute sets of hashed word shingles for a batch of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from stayledger.llm.tasks import lengths_to_offsets, concat_ranges

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit word shingle hashes of each non-null text.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    `shingle_size` words produces one shingle, and a text with no words produces none.
    """
    word_hashes, word_counts = _hash_words(texts)
    # Zero-pad each text so that shingles never cross into the next one.
    starts = lengths_to_offsets(word_counts + shingle_size)
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = word_hashes
    hashes = np.zeros(starts[-1], np.uint64)
    for i in range(shingle_size):
        hashes += padded[i : i + len(hashes)]
        hashes *= GOLDEN_RATIO
        hashes ^= hashes >> 32
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    hashes = hashes.view(np.int64)
    return [
        _deduplicate_hashes(hashes[start : start + count])
        for start, count in zip(starts, shingle_counts)
    ]


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all word hashes and the word count of each text."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().cast(pa.large_binary())
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    word_counts = np.diff(lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()])
    return hashes[encoded.indices.to_numpy()[is_word]], word_counts


def _deduplicate_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes = np.sort(hashes)
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = hashes[1:] != hashes[:-1]
    return hashes[is_first]

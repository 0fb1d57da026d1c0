"""Count words, symbols and repetitions in a batch of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stayledger.llm.shingles import GOLDEN_RATIO
from stayledger.llm.tasks import from_string_buffers, segment_sums, to_string_buffers

WHITESPACE_CHARS = " \t\n\v\f\r"
# Characters that are common in markup, tables and spam but rare in prose.
SYMBOLS = "#*$%&|<>"
REPEAT_NGRAM_SIZE = 8
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

IS_SPACE, IS_SYMBOL = (
    np.isin(range(256), list(chars.encode())) for chars in (WHITESPACE_CHARS, SYMBOLS)
)


def compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute `COUNT_COLUMNS` for non-null texts. Counts are exact; hashes only find candidates."""
    data, text_offsets = to_string_buffers(texts)
    in_word = ~IS_SPACE[data]
    after_space = np.concatenate([[True], ~in_word])
    after_space[text_offsets] = True
    is_word_start = in_word & after_space[:-1]
    offsets = np.flatnonzero(is_word_start).searchsorted(text_offsets)
    words = from_string_buffers(
        data[in_word], np.flatnonzero(np.append(is_word_start[in_word], True))
    )
    return {
        "n_words": np.diff(offsets),
        "word_chars": segment_sums(pc.utf8_length(words).to_numpy(), offsets),
        "n_symbols": np.diff(
            np.flatnonzero(IS_SYMBOL[data]).searchsorted(text_offsets)
        ),
        **_count_lines(texts),
        "n_repeat_words": segment_sums(
            _in_repeated_ngram(_dictionary_encode(words), offsets), offsets
        ),
    }


def _dictionary_encode(values: pa.Array | np.ndarray) -> np.ndarray:
    """Map each distinct value to a dense integer id."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    """Count each text's non-blank lines and how many of them duplicate an earlier line."""
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.not_equal(pc.ascii_ltrim(lines.flatten(), WHITESPACE_CHARS), "")
    text_indices = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    keys = np.sort(
        text_indices << 32 | _dictionary_encode(lines.flatten().filter(has_word))
    )
    return {
        "n_lines": np.bincount(text_indices, minlength=len(texts)),
        "n_dup_lines": np.bincount(
            keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts)
        ),
    }


def _in_repeated_ngram(word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of words covered by a `REPEAT_NGRAM_SIZE`-gram that repeats within its text."""
    text_indices = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    n_windows = max(len(word_ids) - REPEAT_NGRAM_SIZE + 1, 0)
    hashes = text_indices[:n_windows].astype(np.uint64) << 32
    for i in range(REPEAT_NGRAM_SIZE):
        hashes += word_ids[i : i + n_windows].view(np.uint64)
        hashes *= GOLDEN_RATIO
    starts = np.flatnonzero(
        text_indices[:n_windows] == text_indices[len(text_indices) - n_windows :]
    )

    # Pack each n-gram's start index into the low bits of its hash to avoid an argsort.
    start_bits = len(word_ids).bit_length()
    keys = np.sort(hashes[starts].view(np.int64) >> start_bits << start_bits | starts)
    match_indices = np.flatnonzero((keys[1:] ^ keys[:-1]) >> start_bits == 0)
    is_candidate = np.zeros(len(keys), bool)
    is_candidate[match_indices] = is_candidate[match_indices + 1] = True
    starts = keys[is_candidate] & (1 << start_bits) - 1

    ngram_ids = text_indices[starts]
    for i in range(REPEAT_NGRAM_SIZE):
        ngram_ids = _dictionary_encode(ngram_ids << 32 | word_ids[starts + i])
    starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_covered = np.zeros(len(word_ids), bool)
    for i in range(REPEAT_NGRAM_SIZE):
        is_covered[starts + i] = True
    return is_covered

"""Text tokenization with the `tokenizers` library, using a word cache to avoid re-encoding."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from stayledger.llm.tasks import (
    Batches,
    from_string_buffers,
    lengths_to_offsets,
    slice_batches,
    to_string_buffers,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
TEXT_BYTES_PER_BATCH = 6 << 20
MAX_REMEMBERED_BYTES = 6 << 20
WORDS_PER_CALL = 4096

BYTE_VALUES = np.arange(256)
IS_ASCII_ALNUM = np.array([chr(byte).isalnum() for byte in BYTE_VALUES]) & (
    BYTE_VALUES < 0x80
)
IS_ASCII_OTHER = ~IS_ASCII_ALNUM & (BYTE_VALUES < 0x80)
# In UTF-8, every non-ASCII whitespace character starts with one of the excluded lead bytes.
IS_NEVER_SPACE = (BYTE_VALUES > 0x20) & ~np.isin(BYTE_VALUES, [0xC2, 0xE1, 0xE2, 0xE3])


def broadcast_vocabulary(
    spark: SparkSession, path: str | None = None
) -> Broadcast[str]:
    """Broadcast a tokenizer file, defaulting to the byte-level BPE in `TOKENIZER_DIR`."""
    tokenizer_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    return spark.sparkContext.broadcast(tokenizer_path.read_text("utf-8"))


def encode_documents(
    batches: Batches, vocabulary: str, end_id: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Tokenize batches of `doc_id` and non-null `text`, yielding (doc ids, flat tokens, offsets).

    `end_id` is appended to each document. Special token strings are encoded as ordinary text.
    """
    for batch in slice_batches(batches, TEXT_BYTES_PER_BATCH):
        tokens, offsets = _load_encoder(vocabulary).encode(batch["text"])
        tokens_with_eos = np.insert(tokens, offsets[1:], end_id)
        yield batch["doc_id"], tokens_with_eos, offsets + np.arange(len(offsets))


@lru_cache(maxsize=1)
def _load_encoder(vocabulary: str) -> CachingEncoder:
    return CachingEncoder(Tokenizer.from_str(vocabulary))


class WordCache:
    """Caches the result of `compute` per word, retaining at most `max_bytes` of words."""

    def __init__(self, compute: Callable[[pa.Array], pa.Array], max_bytes: int) -> None:
        self.compute, self.max_bytes = compute, max_bytes
        self.words = pa.array([], pa.large_string())
        self.values = compute(self.words)
        self.uses = np.zeros(0, np.int64)

    def look_up(self, words: pa.Array) -> pa.Array:
        """Return the value for each word, computing it on a cache miss."""
        n_cached = len(self.words)
        encoded = pc.dictionary_encode(pa.concat_arrays([self.words, words]))
        self.words, codes = encoded.dictionary, encoded.indices[n_cached:]
        new_values = [
            self.compute(self.words[start : start + WORDS_PER_CALL])
            for start in range(n_cached, len(self.words), WORDS_PER_CALL)
        ]
        self.values = pa.concat_arrays([self.values, *new_values])
        access_counts = np.bincount(codes.to_numpy(), minlength=len(self.words))
        access_counts[:n_cached] += self.uses
        self.uses = access_counts
        values = self.values.take(codes)
        self._forget_rare_words()
        return values

    def _forget_rare_words(self) -> None:
        sizes = pc.binary_length(self.words).to_numpy()
        if sizes.sum() <= self.max_bytes:
            return
        priority_order = np.argsort(sizes / self.uses)
        retained_indices = priority_order[
            np.cumsum(sizes[priority_order]) <= self.max_bytes // 2
        ]
        self.words, self.values = self.words.take(retained_indices), self.values.take(
            retained_indices
        )
        self.uses = self.uses[retained_indices]


class CachingEncoder:
    """Produces the same ids as the wrapped tokenizer, several times faster for plain byte-level BPE.

    Such a tokenizer never merges across pre-tokenization boundaries. Texts are split into words at
    those boundaries, and only cache misses are passed to the tokenizer.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer = tokenizer
        self.works_by_word = _is_plain_byte_level(tokenizer)
        vocabulary = tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self.token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self.cache = WordCache(self.encode_words, MAX_REMEMBERED_BYTES)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning the concatenated token ids and per-text offsets."""
        if not self.works_by_word:
            ids = [self._ids(text) for text in texts.to_pylist()]
            return np.concatenate(ids), lengths_to_offsets(
                [len(tokens) for tokens in ids]
            )
        data, text_offsets = to_string_buffers(texts)
        split_offsets = _find_safe_split_offsets(data, text_offsets)
        tokens = self.cache.look_up(from_string_buffers(data, split_offsets))
        offsets = tokens.offsets.to_numpy()[
            np.searchsorted(split_offsets, text_offsets)
        ]
        return tokens.values.to_numpy(), offsets

    def encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Encode each word independently, bypassing the cache. Requires `works_by_word`."""
        ids = self._ids(words.to_pylist())
        offsets = np.searchsorted(
            lengths_to_offsets(self.token_bytes[ids]), to_string_buffers(words)[1]
        )
        return pa.LargeListArray.from_arrays(offsets, ids)

    def _ids(self, text: str | list[str]) -> np.ndarray:
        (encoding,) = self.tokenizer.encode_batch_fast(
            [text], is_pretokenized=isinstance(text, list), add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            model.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _find_safe_split_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets where the byte-level pre-tokenizer always splits, regardless of context.

    These are text boundaries, the space before a word, and the end of an alphanumeric run. Only
    boundaries decidable from two bytes are detected; a missed one only affects performance.
    """
    raw_bytes = data.tobytes()
    is_never_space, is_alnum, is_other = (
        np.frombuffer(raw_bytes.translate(table.tobytes()), bool)
        for table in (IS_NEVER_SPACE, IS_ASCII_ALNUM, IS_ASCII_OTHER)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == 0x20) & is_never_space[1:]
    is_boundary[1:-1] |= is_alnum[:-1] & is_other[1:]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)

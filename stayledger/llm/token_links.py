"""Token alignment between a byte-level BPE tokenizer (A) and a SentencePiece model (B)."""

from __future__ import annotations

import re
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stayledger.llm.spill_runs import ID_BITS, encode_pair_keys
from stayledger.llm.tasks import (
    from_string_buffers,
    lengths_to_offsets,
    segment_sums,
    to_string_buffers,
)
from stayledger.llm.tokenizing import IS_NEVER_SPACE, CachingEncoder, WordCache

# SentencePiece's whitespace marker.
SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
# Delimiters between ids on the same side, between a group's A and B sides, and between groups.
SEPARATORS = ",|;"
COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
MAX_REMEMBERED_BYTES = 2 << 20


class TokenAligner:
    """Aligns the two tokenizations of each text, after prepending a space to it.

    Neither tokenizer merges across the space before a word, so texts are split there and alignments
    are cached per word. If B has a piece that spans words, whole texts are aligned instead.
    """

    def __init__(self, vocabulary_a: str, model_b: bytes, radix_bits: int) -> None:
        self.a = CachingEncoder(Tokenizer.from_str(vocabulary_a))
        self.b = SentencePieceProcessor(model_proto=model_b)
        self.radix_bits = radix_bits
        pieces = self.b.id_to_piece(list(range(self.b.get_piece_size())))
        self.n_ids = max(len(pieces), len(self.a.token_bytes))
        if not self.a.works_by_word or self.n_ids > 1 << ID_BITS:
            raise ValueError(
                f"A must be a plain byte-level BPE, and ids fit in {ID_BITS} bits"
            )
        self.piece_bytes = pa.array(
            map(self._bytes_of, range(len(pieces))), pa.large_binary()
        )
        multiword_pattern = re.compile(f"[^{SPACE_MARKER}]{SPACE_MARKER}")
        self.works_by_word = not any(map(multiword_pattern.search, pieces))
        self.cache = WordCache(self._align_words, MAX_REMEMBERED_BYTES)

    def align(
        self, texts: pa.Array
    ) -> tuple[dict[str, np.ndarray | pa.Array], np.ndarray]:
        """Return `COUNT_COLUMNS` and `groups` per text, and the pair keys of all links in order.

        Texts must be non-null. A text yields no tokens if it is empty or does not round-trip
        through B.
        """
        words, offsets = self._words(texts)
        alignments = self.cache.look_up(words)
        n_words = np.diff(offsets)
        is_lossless = (
            segment_sums(alignments.field("is_misspelled").to_numpy(False), offsets)
            == 0
        )
        if not is_lossless.all():
            alignments = alignments.filter(np.repeat(is_lossless, n_words))
            offsets = lengths_to_offsets(n_words * is_lossless)
        data, word_offsets = to_string_buffers(alignments.field("groups"))
        groups = pc.ascii_rtrim(
            from_string_buffers(data, word_offsets[offsets]), SEPARATORS[-1]
        )
        counts = {
            name: segment_sums(alignments.field(name).to_numpy(), offsets)
            for name in COUNT_COLUMNS
        }
        return (
            counts | {"groups": groups.cast("string")},
            alignments.field("pairs").flatten().to_numpy(),
        )

    def _bytes_of(self, piece_id: int) -> bytes:
        piece = self.b.id_to_piece(piece_id)
        if self.b.is_byte(piece_id):
            return bytes([int(piece[1:-1], 16)])
        return piece.replace(SPACE_MARKER, " ").encode()

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into space-prefixed words; return the words and each text's word offset."""
        data, text_offsets = to_string_buffers(texts)
        is_nonempty = np.diff(text_offsets) > 0
        data = np.insert(data, text_offsets[:-1][is_nonempty], ord(" "))
        text_offsets = text_offsets + lengths_to_offsets(is_nonempty)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_space = data == ord(" ")
        if self.works_by_word:
            is_boundary[1:-2] = (
                is_space[1:-1] & ~is_space[:-2] & IS_NEVER_SPACE[data[2:]]
            )
        is_boundary[text_offsets] = True
        split_offsets = np.flatnonzero(is_boundary)
        return from_string_buffers(data, split_offsets), split_offsets.searchsorted(
            text_offsets
        )

    def _encode_b(self, words: pa.Array) -> tuple[pa.LargeListArray, np.ndarray]:
        """Return B's token ids for each word, and a mask of the words that round-trip.

        The leading space is stripped first because B adds its own.
        """
        stripped_words = [word[1:] for word in words.to_numpy(zero_copy_only=False)]
        ids = pa.array(
            self.b.encode(stripped_words, num_threads=1), pa.large_list(pa.int32())
        )
        data, piece_offsets = to_string_buffers(
            self.piece_bytes.take(ids.values).view(pa.large_string())
        )
        decoded = from_string_buffers(data, piece_offsets[ids.offsets.to_numpy()])
        return ids, pc.equal(decoded, words).to_numpy(zero_copy_only=False)

    def _align_words(self, words: pa.Array) -> pa.StructArray:
        """Align all words in one vectorized pass, using token end offsets in their concatenation."""
        b_ids, is_lossless = self._encode_b(words)
        a_ids = self.a.encode_words(words.filter(is_lossless)).values.to_numpy()
        b_ids = b_ids.filter(is_lossless).flatten().to_numpy()
        a_ends = np.cumsum(self.a.token_bytes[a_ids], dtype=np.int64)
        b_ends = np.cumsum(pc.binary_length(self.piece_bytes).to_numpy()[b_ids])

        # Each span between consecutive token ends, from either side, is exactly one A/B overlap.
        ends, n_sides = np.unique(np.concatenate([a_ends, b_ends]), return_counts=True)
        group_ends = ends[n_sides == 2]
        linked_ids = a_ids[a_ends.searchsorted(ends)], b_ids[b_ends.searchsorted(ends)]
        word_offsets = lengths_to_offsets(
            pc.binary_length(words).to_numpy() * is_lossless
        )
        cum_counts = [
            end_offsets.searchsorted(word_offsets, "right")
            for end_offsets in (a_ends, b_ends, group_ends, ends)
        ]
        data, id_offsets = self._spelled_out(
            [(a_ids, a_ends), (b_ids, b_ends)], group_ends
        )
        columns = {
            name: np.diff(n).astype(np.int32)
            for name, n in zip(COUNT_COLUMNS, cum_counts)
        } | {
            "is_misspelled": ~is_lossless,
            "groups": from_string_buffers(
                data, id_offsets[cum_counts[0] + cum_counts[1]]
            ),
            "pairs": pa.LargeListArray.from_arrays(
                cum_counts[3], encode_pair_keys(*linked_ids, self.radix_bits)
            ),
        }
        return pa.StructArray.from_arrays(columns.values(), list(columns))

    def _spelled_out(
        self, sides: list[tuple[np.ndarray, np.ndarray]], group_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Serialize both sides' ids as decimal text in group order; return bytes and id offsets."""
        label_indices, sort_keys = [], []
        for side, (ids, ends) in enumerate(sides):
            group_indices = group_ends.searchsorted(ends)
            label_indices.append(
                ids * len(SEPARATORS) + (group_ends[group_indices] == ends) * (side + 1)
            )
            sort_keys.append(2 * group_indices + side)
        ordered_indices = np.concatenate(label_indices)[
            np.argsort(np.concatenate(sort_keys), kind="stable")
        ]
        return to_string_buffers(_build_labels(self.n_ids).take(ordered_indices))


@cache
def _build_labels(n_ids: int) -> pa.Array:
    labels = (
        f"{token_id}{separator}"
        for token_id in range(n_ids)
        for separator in SEPARATORS
    )
    return pa.array(labels, pa.large_string())

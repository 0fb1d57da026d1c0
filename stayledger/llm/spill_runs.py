"""Sorted, compressed spill runs of (pair, document) records, and their k-way merge.

A pair key packs two token ids into one integer, with side B in the high bits so that sorting
groups pairs by B token. A record holds a pair's link count within one document. Each run stores
one radix partition of one spill as two lists of zstd blocks: `records` and per-pair `counts`.
Merging reads only the counts, so a frequent token costs one entry per run, not one per document.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import zstandard

ID_BITS, DOC_BITS = 20, 24
MAX_DOCS = 1 << DOC_BITS
BLOCK_ENTRIES = 1 << 16

Blocks = Sequence[bytes]


def encode_pair_keys(
    a_ids: np.ndarray, b_ids: np.ndarray, radix_bits: int
) -> np.ndarray:
    """Pack token id pairs into integer keys.

    B's low bits are rotated to the front because they best spread frequent tokens over partitions.
    """
    a_ids = a_ids.astype(np.uint64)
    b_ids = b_ids.astype(np.uint64)
    rotated = (
        b_ids & (1 << radix_bits) - 1
    ) << ID_BITS - radix_bits | b_ids >> radix_bits
    return rotated << ID_BITS | a_ids


class SpillBuffer:
    """Buffers the links of consecutive documents, indexed from 0, until they are spilled as runs."""

    def __init__(self) -> None:
        self.keys: list[np.ndarray] = []
        self.n_links = self.n_docs = 0

    def add(self, pairs: np.ndarray, links_per_doc: np.ndarray) -> None:
        """Append the concatenated pair keys of a batch of documents."""
        doc_indices = np.arange(
            self.n_docs, self.n_docs + len(links_per_doc), dtype=np.uint64
        )
        self.keys.append(pairs << DOC_BITS | np.repeat(doc_indices, links_per_doc))
        self.n_links += len(pairs)
        self.n_docs += len(doc_indices)

    def spill(self, radix_bits: int) -> Iterator[tuple[int, Blocks, Blocks]]:
        """Drain the buffer, yielding (partition, counts, records) for each non-empty partition."""
        keys, self.keys = np.concatenate([np.zeros(0, np.uint64), *self.keys]), []
        keys.sort()
        boundaries = np.arange(1, 1 << radix_bits, dtype=np.uint64) << 64 - radix_bits
        for partition, partition_keys in enumerate(
            np.split(keys, keys.searchsorted(boundaries))
        ):
            if len(partition_keys):
                records, link_counts = _sum_by_key(
                    partition_keys, np.ones(len(partition_keys), np.uint64)
                )
                counts = _sum_by_key(records >> DOC_BITS, link_counts)
                yield partition, _encode_counts(*counts), _encode_records(
                    records, link_counts
                )


def merge_counts(runs: Iterable[Blocks]) -> Blocks:
    """Merge the count blocks of several runs, decoding only a few blocks per run at a time.

    A heap yields blocks ordered by their first pair key. Pending keys below that key cannot appear
    in a later block, so their counts are final.
    """
    merged, pairs, counts = [], *np.zeros((2, 0), np.uint64)
    decoded = (map(_decode_counts, run) for run in runs)
    for block_pairs, block_counts in heapq.merge(
        *decoded, key=lambda block: block[0][0]
    ):
        n_final = pairs.searchsorted(block_pairs[0]) // BLOCK_ENTRIES * BLOCK_ENTRIES
        merged += _encode_counts(pairs[:n_final], counts[:n_final])
        pairs = np.concatenate([pairs[n_final:], block_pairs])
        counts = np.concatenate([counts[n_final:], block_counts])
        order = np.argsort(pairs, kind="stable")
        pairs, counts = _sum_by_key(pairs[order], counts[order])
    return merged + _encode_counts(pairs, counts)


class PartitionTotals:
    """Corpus-wide pair counts for one partition, bounded in size by the vocabularies."""

    def __init__(self, blocks: Blocks) -> None:
        self.pairs, self.counts = map(np.concatenate, zip(*map(_decode_counts, blocks)))
        group_starts = _run_starts(self.pairs >> ID_BITS)
        max_counts = np.maximum.reduceat(self.counts, group_starts)
        self.is_best = self.counts == np.repeat(
            max_counts, np.diff(group_starts, append=len(self.pairs))
        )

    def contributions(
        self, records: Blocks, n_docs: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Stream a run's records and return each document's best-link count and sum of pair counts."""
        n_best, count_sum = np.zeros((2, n_docs), np.uint64)
        for pairs, doc_indices, link_counts in map(_decode_records, records):
            pair_indices = self.pairs.searchsorted(pairs)
            np.add.at(n_best, doc_indices, link_counts * self.is_best[pair_indices])
            np.add.at(count_sum, doc_indices, link_counts * self.counts[pair_indices])
        return n_best, count_sum


def _run_starts(keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))


def _sum_by_key(
    sorted_keys: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts = _run_starts(sorted_keys)
    return sorted_keys[starts], np.add.reduceat(weights, starts)


def _block_slices(length: int) -> Iterator[slice]:
    return (
        slice(start, start + BLOCK_ENTRIES) for start in range(0, length, BLOCK_ENTRIES)
    )


def _delta_encode(values: np.ndarray) -> np.ndarray:
    return np.diff(values, prepend=np.uint64(0))


def _encode_counts(pairs: np.ndarray, counts: np.ndarray) -> list[bytes]:
    return [
        _compress(_delta_encode(pairs[chunk]), counts[chunk])
        for chunk in _block_slices(len(pairs))
    ]


def _decode_counts(block: bytes) -> tuple[np.ndarray, np.ndarray]:
    deltas, counts = _decompress(block, 2)
    return np.cumsum(deltas), counts


def _encode_records(records: np.ndarray, link_counts: np.ndarray) -> list[bytes]:
    """Encode records as blocks, delta-encoding each pair's document indices after the first."""
    blocks = []
    for chunk in _block_slices(len(records)):
        pair_deltas = _delta_encode(records[chunk] >> DOC_BITS)
        doc_indices = records[chunk] & MAX_DOCS - 1
        blocks.append(
            _compress(
                pair_deltas,
                np.where(pair_deltas, doc_indices, _delta_encode(doc_indices)),
                link_counts[chunk],
            )
        )
    return blocks


def _decode_records(block: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    pair_deltas, doc_deltas, link_counts = _decompress(block, 3)
    running_sum = np.cumsum(doc_deltas)
    sum_before_pair = np.maximum.accumulate(
        np.where(pair_deltas, running_sum - doc_deltas, 0)
    )
    return (
        np.cumsum(pair_deltas),
        (running_sum - sum_before_pair).astype(np.intp),
        link_counts,
    )


def _compress(*columns: np.ndarray) -> bytes:
    """Compress columns into one zstd frame, using the minimum byte width for each.

    Values are split into byte planes, least significant first, which zstd compresses best.
    """
    widths = [(int(column.max()).bit_length() + 7) // 8 for column in columns]
    planes = (
        column.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
        for column, width in zip(columns, widths)
    )
    return zstandard.compress(b"".join([bytes(widths), *planes]), 1)


def _decompress(block: bytes, n_columns: int) -> np.ndarray:
    data = np.frombuffer(zstandard.decompress(block), np.uint8)
    widths = data[:n_columns].tolist()
    planes = iter(data[n_columns:].reshape(sum(widths), -1))
    columns = np.zeros((n_columns, (len(data) - n_columns) // sum(widths), 8), np.uint8)
    for column, width in zip(columns, widths):
        for byte_index in range(width):
            column[:, byte_index] = next(planes)
    return columns.view("<u8")[:, :, 0]

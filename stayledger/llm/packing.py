"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

See Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006). The algorithm keeps a
few windows (bins) open at each fill level, so most lengths fit some open window exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stayledger.llm.frames import text_or_empty, get_column_type
from stayledger.llm.tasks import Batches, map_batches
from stayledger.llm.tokenizing import broadcast_vocabulary, encode_documents

TOKEN_DTYPE = np.dtype("<u4")
# Maximum total capacity, in tokens, of a task's open windows.
MAX_OPEN_TOKENS = 8 << 20
TOKENS_PER_OUTPUT_BATCH = 1 << 19


class DocumentPiece(NamedTuple):
    """A contiguous slice of a document's tokens, beginning at token offset `start`."""

    doc_id: object
    start: int
    doc_tokens: int
    tokens: np.ndarray

    def cut(self, length: int) -> tuple[DocumentPiece, DocumentPiece]:
        """Split the piece into its first `length` tokens and the remainder."""
        remainder = self._replace(
            start=self.start + length, tokens=self.tokens[length:]
        )
        return self._replace(tokens=self.tokens[:length]), remainder


class SumOfSquaresPacker:
    """Online bin packer that greedily minimizes the sum of squared window counts per fill level."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int32)
        self.windows: list[list[list[DocumentPiece]]] = [[] for _ in range(capacity)]
        self.n_open = 0

    def best_level(self, length: int) -> int:
        """Pick the fill level for `length` tokens, or 0 for a new window. Ties go to the fullest."""
        levels = np.append(
            np.flatnonzero(self.counts[: self.capacity + 1 - length])[::-1], 0
        )
        # Empty and full windows are excluded from the sum of squares.
        removal_delta = (1 - 2 * self.counts[levels]) * (levels > 0)
        insertion_delta = (1 + 2 * self.counts[levels + length]) * (
            levels + length < self.capacity
        )
        return int(levels[np.argmin(removal_delta + insertion_delta)])

    def place(self, piece: DocumentPiece) -> Iterator[list[DocumentPiece]]:
        """Add a piece shorter than `capacity` to a window, and yield the window if it is now full."""
        level = self.best_level(len(piece.tokens))
        window = []
        if level:
            window = self._take(level)
        window.append(piece)
        yield from self._put(window, level + len(piece.tokens))

    def evict(self, max_open: int) -> Iterator[list[DocumentPiece]]:
        """Fill the fullest windows from the emptiest until at most `max_open` remain open."""
        while self.n_open > max(max_open, 1):
            min_level, max_level = np.flatnonzero(self.counts)[[0, -1]].tolist()
            target_window = self._take(max_level)
            source_window = self._take(min_level)
            n_remaining = n_moved = min(self.capacity - max_level, min_level)
            while n_remaining:
                head, remainder = source_window.pop().cut(n_remaining)
                target_window.append(head)
                n_remaining -= len(head.tokens)
                if len(remainder.tokens):
                    source_window.append(remainder)
            yield from self._put(target_window, max_level + n_moved)
            yield from self._put(source_window, min_level - n_moved)

    def close(self) -> Iterator[list[DocumentPiece]]:
        """Flush all open windows. Only the last may be partially filled."""
        yield from self.evict(1)
        if self.n_open:
            yield self._take(int(self.counts.argmax()))

    def _put(
        self, window: list[DocumentPiece], level: int
    ) -> Iterator[list[DocumentPiece]]:
        if level == self.capacity:
            yield window
        elif level:
            self.windows[level].append(window)
            self.counts[level] += 1
            self.n_open += 1

    def _take(self, level: int) -> list[DocumentPiece]:
        self.counts[level] -= 1
        self.n_open -= 1
        return self.windows[level].pop()


def pack_windows(
    documents: Iterable[DocumentPiece], capacity: int
) -> Iterator[list[DocumentPiece]]:
    """Pack a stream of whole documents into windows. Only the last may be partially filled."""
    packer = SumOfSquaresPacker(capacity)
    for piece in documents:
        while len(piece.tokens) >= capacity:
            head, piece = piece.cut(capacity)
            yield [head]
        if len(piece.tokens):
            # Copy the slice so a buffered piece does not keep its whole token batch in memory.
            yield from packer.place(piece._replace(tokens=piece.tokens.copy()))
        yield from packer.evict(MAX_OPEN_TOKENS // capacity)
    yield from packer.close()


def pack_sequences(
    docs: DataFrame,
    *,
    capacity: int = 2048,
    end_id: int = 1,
    vocabulary: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize all documents and pack them into sequences of at most `capacity` tokens.

    Each partition is packed independently as a stream, so there is no shuffle. A long document
    fills whole sequences first, and its remainder is packed like a short document. When open
    windows exceed `MAX_OPEN_TOKENS`, the emptiest are split to fill the fullest until the limit is
    met. Remaining windows are flushed the same way, leaving at most one partial sequence per
    partition.

    Returns one row per sequence: a unique `sequence_id`, `ids` (little-endian uint32 token ids,
    unpadded), `n_padding` (tokens needed to reach `capacity`, or 0 if the length is a power of
    two), and `pieces`, each with `doc_id`, `start` in its document, `length`, `doc_tokens` and
    `offset`.

    Each input row is a document terminated by `end_id`, even with a null or duplicate id. A null or
    empty text produces only that token. Other columns are ignored, and empty input produces no
    sequences.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    schema = (
        "sequence_id long, ids binary, n_padding long, pieces array<struct<"
        f"doc_id: {get_column_type(docs, id_column)}, start: long, length: long, doc_tokens: long, "
        "offset: long>>"
    )
    texts = docs.select(
        F.col(id_column).alias("doc_id"), text_or_empty(text_column).alias("text")
    )
    # Sort within partitions so that packing is deterministic across task retries.
    return map_batches(
        texts.sortWithinPartitions("doc_id", "text"),
        _pack_partition,
        schema,
        vocabulary=broadcast_vocabulary(docs.sparkSession, vocabulary),
        capacity=capacity,
        end_id=end_id,
        layout=to_arrow_schema(StructType.fromDDL(schema)),
    )


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed `sequences` into one row per piece, each with its own slice of `ids`."""
    pieces = sequences.select("sequence_id", "ids", F.inline_outer("pieces"))
    bytes_per_token = TOKEN_DTYPE.itemsize
    start_byte = (F.col("offset") * bytes_per_token + 1).cast("int")
    n_bytes = (F.col("length") * bytes_per_token).cast("int")
    return pieces.withColumn("ids", F.substring("ids", start_byte, n_bytes))


def _pack_partition(
    batches: Batches,
    vocabulary: Broadcast[str],
    capacity: int,
    end_id: int,
    layout: pa.Schema,
) -> Batches:
    documents = (
        DocumentPiece(doc_id, 0, end - start, tokens[start:end])
        for doc_ids, tokens, offsets in encode_documents(
            batches, vocabulary.value, end_id
        )
        for doc_id, start, end in zip(
            doc_ids.to_pylist(), offsets.tolist(), offsets[1:].tolist()
        )
    )
    windows = enumerate(
        pack_windows(documents, capacity), TaskContext.get().partitionId() << 32
    )
    rows = (
        _build_sequence_row(sequence_id, window, capacity)
        for sequence_id, window in windows
    )
    while batch := list(islice(rows, 1 + TOKENS_PER_OUTPUT_BATCH // capacity)):
        yield pa.RecordBatch.from_pylist(batch, layout)


def _build_sequence_row(
    sequence_id: int, window: list[DocumentPiece], capacity: int
) -> dict[str, object]:
    pieces, offset = [], 0
    for doc_id, start, doc_tokens, tokens in window:
        position_fields = {"start": start, "length": len(tokens), "offset": offset}
        pieces.append({"doc_id": doc_id, "doc_tokens": doc_tokens, **position_fields})
        offset += len(tokens)
    return {
        "sequence_id": sequence_id,
        "ids": np.concatenate(
            [piece.tokens for piece in window], dtype=TOKEN_DTYPE
        ).tobytes(),
        "n_padding": 0 if offset.bit_count() == 1 else capacity - offset,
        "pieces": pieces,
    }

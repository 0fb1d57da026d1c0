"""A compressed binary file format for token ids that supports random access.

A corpus is a folder of shard files, each holding a range of documents, plus a Parquet `manifest`
that lists them in order. All integers are little-endian. File layout:

    blocks       tokens of all documents in the file, encoded by `frame_of_reference`
    block index  byte offset of each block, plus the end offset (8 bytes each)
    doc ids      ascending, 8 bytes each; documents with null ids sort first and have no entry
    doc index    position of each document's first token, plus the end position (8 bytes each)
    trailer      block, id and document counts (8 bytes each), followed by `MAGIC`
"""

from __future__ import annotations

import math
import struct
import uuid
from itertools import chain
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayledger.llm.frame_of_reference import BLOCK_SIZE, decode_blocks, encode_blocks
from stayledger.llm.frames import saved, text_or_empty
from stayledger.llm.tasks import (
    Batches,
    open_output_stream,
    map_batches,
    lengths_to_offsets,
    open_input_file,
)
from stayledger.llm.tokenizing import broadcast_vocabulary, encode_documents
from stayledger.sources import files

MAGIC = b"PFORTOK1"
TRAILER = struct.Struct("<3q8s")
TOKENS_PER_READ = 1 << 20


class TokenFileWriter:
    """Streams documents into one token file. Only the indexes are held in memory."""

    def __init__(self, stream: BinaryIO, percentile: float) -> None:
        self.stream, self.percentile = stream, percentile
        self.waiting = np.zeros(0, np.uint32)
        self.block_sizes = []
        self.doc_ids = []
        self.doc_lengths = []

    def add(self, doc_ids: pa.Array, tokens: np.ndarray, offsets: np.ndarray) -> None:
        """Append a batch of documents in the format produced by `encode_documents`."""
        self.doc_ids.append(doc_ids.drop_null().to_numpy().copy())
        self.doc_lengths.append(np.diff(offsets))
        self.waiting = np.concatenate([self.waiting, tokens])
        self._write_blocks(len(self.waiting) // BLOCK_SIZE * BLOCK_SIZE)

    def finish(self) -> dict[str, int]:
        """Flush the last block, write the indexes and trailer, and return the file's totals."""
        self._write_blocks(len(self.waiting))
        sizes, ids, lengths = map(
            np.concatenate, (self.block_sizes, self.doc_ids, self.doc_lengths)
        )
        for index in (lengths_to_offsets(sizes), ids, lengths_to_offsets(lengths)):
            self.stream.write(index.astype("<i8").tobytes())
        self.stream.write(TRAILER.pack(len(sizes), len(ids), len(lengths), MAGIC))
        return {
            "n_docs": len(lengths),
            "n_tokens": lengths.sum(),
            "n_bytes": self.stream.tell(),
        }

    def _write_blocks(self, n_tokens: int) -> None:
        if n_tokens:
            data, sizes = encode_blocks(self.waiting[:n_tokens], self.percentile)
            self.stream.write(data)
            self.block_sizes.append(sizes)
            self.waiting = self.waiting[n_tokens:].copy()


class TokenFileReader:
    """Reads any token range from a token file, decoding only the blocks that overlap it."""

    def __init__(self, stream: BinaryIO) -> None:
        self.stream = stream
        stream.seek(max(stream.seek(0, 2) - TRAILER.size, 0))
        trailer = stream.read(TRAILER.size)
        if len(trailer) < TRAILER.size or not trailer.endswith(MAGIC):
            raise ValueError("Not a complete token file")
        n_blocks, n_ids, n_docs, _ = TRAILER.unpack(trailer)
        index_bytes = 8 * (n_blocks + 1 + n_ids + n_docs + 1)
        stream.seek(-TRAILER.size - index_bytes, 2)
        index = np.frombuffer(stream.read(index_bytes), "<i8")
        self.block_starts, ids, self.doc_starts = np.split(
            index, [n_blocks + 1, -n_docs - 1]
        )
        self.doc_ids = pa.concat_arrays(
            [pa.nulls(n_docs - n_ids, pa.int64()), pa.array(ids)]
        )

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the tokens from position `start` (inclusive) to `end` (exclusive)."""
        if not 0 <= start < end <= self.doc_starts[-1]:
            raise IndexError(f"The file has no tokens from {start} to {end}")
        offsets = self.block_starts[start // BLOCK_SIZE : (end - 1) // BLOCK_SIZE + 2]
        self.stream.seek(int(offsets[0]))
        data = np.frombuffer(self.stream.read(int(offsets[-1] - offsets[0])), np.uint8)
        return decode_blocks(data, offsets[:-1] - offsets[0])[start % BLOCK_SIZE :][
            : end - start
        ]


def write_token_files(
    docs: DataFrame,
    folder: str,
    *,
    end_id: int = 2,
    percentile: float = 90,
    text_bytes_per_file: int = 64 << 20,
    vocabulary: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize all documents and write a new corpus to `folder`, sorted by ascending integer id.

    Each task writes one range partition of about `text_bytes_per_file` to a uniquely named file. A
    small corpus is still split into `spark.sql.shuffle.partitions` partitions if that is set, or
    the default parallelism otherwise. The manifest lists only files from successful tasks, so task
    retries are safe. Returns the manifest: `shard`, `file`, `n_docs`, `n_tokens`, `n_bytes` and the
    corpus-wide `first_token`.

    Each row becomes one document of any length, terminated by `end_id`; a null or empty text
    produces only that token. Null ids sort first, and rows with duplicate ids are ordered by text
    hash. Other columns are ignored, and empty input produces an empty manifest.
    """
    if not 0 <= percentile <= 100:
        raise ValueError("percentile must be between 0 and 100")
    spark = docs.sparkSession
    texts = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        text_or_empty(text_column).alias("text"),
    )
    sort_keys = ["doc_id", F.xxhash64("text")]
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    min_files = int(shuffle_partitions or spark.sparkContext.defaultParallelism)
    n_files = max(math.ceil(n_bytes / text_bytes_per_file), min_files)
    shards = map_batches(
        texts.repartitionByRange(n_files, *sort_keys).sortWithinPartitions(*sort_keys),
        _write_shard,
        "shard long, file string, n_docs long, n_tokens long, n_bytes long",
        folder=files.qualify_path(spark, folder),
        vocabulary=broadcast_vocabulary(spark, vocabulary),
        end_id=end_id,
        percentile=percentile,
    )
    # An unpartitioned window is safe here because there is only one row per task.
    first_token = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    return saved(shards.withColumn("first_token", first_token), f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a corpus, one task per file, as `doc_id`, corpus-wide `start`, `n_tokens` and `ids`.

    `ids` holds the tokens as little-endian unsigned 32-bit integers.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    n_shards = 1 + (manifest.agg(F.max("shard")).first()[0] or 0)
    return map_batches(
        manifest.repartitionById(n_shards, F.col("shard").cast("int")),
        _read_shards,
        "doc_id long, start long, n_tokens long, ids binary",
        folder=files.qualify_path(spark, folder),
    )


def _write_shard(
    batches: Batches,
    folder: str,
    vocabulary: Broadcast[str],
    end_id: int,
    percentile: float,
) -> Batches:
    encoded_batches = encode_documents(batches, vocabulary.value, end_id)
    if (first_batch := next(encoded_batches, None)) is None:
        return
    shard = TaskContext.get().partitionId()
    file_name = f"tokens-{shard:06d}-{uuid.uuid4().hex}.pfor"
    with open_output_stream(f"{folder}/{file_name}") as stream:
        writer = TokenFileWriter(stream, percentile)
        for batch in chain([first_batch], encoded_batches):
            writer.add(*batch)
        totals = writer.finish()
    yield pa.RecordBatch.from_pylist([{"shard": shard, "file": file_name, **totals}])


def _read_shards(batches: Batches, folder: str) -> Batches:
    for shard in (row for batch in batches for row in batch.to_pylist()):
        with open_input_file(f"{folder}/{shard['file']}") as stream:
            reader = TokenFileReader(stream)
            batch_starts = np.flatnonzero(
                np.diff(reader.doc_starts[1:] // TOKENS_PER_READ, prepend=-1)
            )
            for first_doc, end_doc in zip(
                batch_starts, [*batch_starts[1:], len(reader.doc_ids)]
            ):
                starts = reader.doc_starts[first_doc : end_doc + 1]
                tokens = reader.tokens(starts[0], starts[-1]).astype("<u4", copy=False)
                offsets = (4 * (starts - starts[0])).astype(np.int32)
                buffers = [None, pa.py_buffer(offsets), pa.py_buffer(tokens)]
                yield pa.record_batch(
                    {
                        "doc_id": reader.doc_ids[first_doc:end_doc],
                        "start": shard["first_token"] + starts[:-1],
                        "n_tokens": np.diff(starts),
                        "ids": pa.Array.from_buffers(
                            pa.binary(), end_doc - first_doc, buffers
                        ),
                    }
                )

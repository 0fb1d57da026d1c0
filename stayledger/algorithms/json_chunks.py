"""Parallel extraction of GeoJSON features from independently processed chunks of a document.

Parsing a chunk requires the parser state at its start: whether it is inside a string, its nesting
depth, and whether it is inside the features array. The first pass summarizes how each chunk changes
that state, both for starting inside and outside a string. Prefix sums over the summaries give each
chunk its actual start state, and the second pass splits it at feature boundaries. This is the
exact, two-pass variant of the approach in Ge et al., "Speculative Distributed CSV Data Parsing for
Big Data Analytics" (2019).

The module is pickled by value with each task, so executors don't need this package installed.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Chunks start at this delimiter, which never splits a multi-byte character, an escape sequence or
# a `FEATURES_START_PATTERN` match.
SEPARATOR = b"{"
ESCAPE = re.compile(rb"\\.", re.DOTALL)
FEATURES_START_PATTERN = re.compile(rb'"features"\s*:\s*\[(?!\s*\])')
QUOTE, COMMA = b'",'
DEPTH_DELTA = np.array(
    [(byte in b"[{") - (byte in b"]}") for byte in range(256)], np.int8
)
IS_STRUCTURAL_CHAR = np.array([byte in b'[{]}",' for byte in range(256)])

DEPTH_SUMMARY_TYPE = pa.struct(
    {"rise": "int64", "lowest": "int64", "left_open": pa.list_(pa.int64())}
)
CHUNK_KEY_FIELDS = {"file": "string", "split": "int64", "chunk": "int64"}
CHUNK_SCHEMA = pa.schema(
    CHUNK_KEY_FIELDS
    | {
        "text": "binary",
        "n_quotes": "int64",
        "if_plain": DEPTH_SUMMARY_TYPE,
        "if_in_string": DEPTH_SUMMARY_TYPE,
    }
)
FRAGMENT_SCHEMA = pa.schema(
    CHUNK_KEY_FIELDS | {"n_begun": "int64", "is_whole": "bool", "text": "binary"}
)


class StructuralChars(NamedTuple):
    """The brackets, commas and unescaped quotes of a chunk.

    Attributes:
        places: Byte offset of each character.
        codes: Byte value of each character.
        is_flipped: Whether the chunk has an odd number of quotes up to and including the character.
        is_keyed: Whether the character opens a non-empty array under the key `features`.
    """

    places: np.ndarray
    codes: np.ndarray
    is_flipped: np.ndarray
    is_keyed: np.ndarray


def gather_chunks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate `SEPARATOR`-delimited rows into chunks of about `size` bytes, with summaries."""
    previous_split = None
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        file_codes = batch["file"].dictionary_encode().indices
        group_keys = np.column_stack([file_codes, batch["split"], end_offsets // size])
        group_starts = np.flatnonzero(
            np.diff(group_keys, axis=0, prepend=-1).any(axis=1)
        )
        grouped_texts = pa.ListArray.from_arrays(
            np.append(group_starts, len(batch)), batch["text"]
        )
        chunk_keys = batch.select(list(CHUNK_KEY_FIELDS)).take(group_starts).to_pylist()
        for chunk_key, joined_text in zip(
            chunk_keys, pc.binary_join(grouped_texts, SEPARATOR), strict=True
        ):
            split = chunk_key["file"], chunk_key["split"]
            is_file_start = split != previous_split and chunk_key["split"] == 0
            text = (b"" if is_file_start else SEPARATOR) + joined_text.as_py()
            previous_split = split
            yield pa.RecordBatch.from_pylist(
                [chunk_key | summarize_chunk(text) | {"text": text}], CHUNK_SCHEMA
            )


def summarize_chunk(text: bytes) -> dict:
    """Return a chunk's quote count and depth summaries for starting outside and inside a string.

    Depths are relative to the start of the chunk: `rise` is the final depth, `lowest` the minimum,
    and `left_open` lists the depths of the `features` arrays still open at the end.
    """
    chars = _find_structural_chars(text)

    def summarize_depths(is_outside_string: np.ndarray) -> dict:
        depth_deltas = DEPTH_DELTA[chars.codes] * is_outside_string
        depths = np.cumsum(depth_deltas, dtype=np.int64)
        stays_open = depths == np.minimum.accumulate(depths[::-1])[::-1]
        open_array_depths = depths[chars.is_keyed & is_outside_string & stays_open]
        return {
            "rise": depth_deltas.sum(),
            "lowest": depths.min(initial=0),
            "left_open": open_array_depths,
        }

    return {
        "n_quotes": np.count_nonzero(chars.codes == QUOTE),
        "if_plain": summarize_depths(~chars.is_flipped),
        "if_in_string": summarize_depths(chars.is_flipped),
    }


def cut_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split chunks into fragments, given their start state (`in_string`, `depth`, `in_array`).

    A feature fragment's `n_begun` is the number of features started so far in its chunk, so 0 marks
    a continuation from the previous chunk. All text outside features is emitted as one fragment per
    chunk with a null `n_begun`.
    """
    for chunk in (row.as_py() for batch in batches for row in batch.to_struct_array()):
        features, remainder, ends_in_array = cut(
            chunk["text"], chunk["in_string"], chunk["depth"], chunk["in_array"]
        )
        n_started = np.arange(len(features)) + (not chunk["in_array"])
        is_complete = (n_started > 0) & (
            np.arange(len(features)) < len(features) - ends_in_array
        )
        key_columns = {
            name: [chunk[name]] * (len(features) + 1) for name in CHUNK_KEY_FIELDS
        }
        fragment_columns = {
            "n_begun": [*n_started.tolist(), None],
            "is_whole": [*is_complete.tolist(), False],
            "text": [*features, remainder],
        }
        yield pa.record_batch(key_columns | fragment_columns, schema=FRAGMENT_SCHEMA)


def cut(
    text: bytes, in_string: bool, depth: int, in_array: bool
) -> tuple[list[bytes], bytes, bool]:
    """Return a chunk's feature fragments, its other text, and whether it ends inside `features`."""
    chars = _find_structural_chars(text)
    is_outside_string = chars.is_flipped == in_string
    depth_deltas = DEPTH_DELTA[chars.codes] * is_outside_string
    depths = depth + np.cumsum(depth_deltas, dtype=np.int64)
    is_array_start = chars.is_keyed & is_outside_string & (depths == 2)
    is_delimiter = (chars.codes == COMMA) & is_outside_string & (depths == 2)
    is_array_end = (depth_deltas < 0) & (depths == 1)

    features, remainder, start = [], [], 0
    for i in np.flatnonzero(is_array_start | is_delimiter | is_array_end):
        offset = int(chars.places[i])
        if is_array_start[i]:
            remainder.append(text[start : offset + 1])
            in_array, start = True, offset + 1
        elif in_array:
            features.append(text[start:offset])
            in_array = bool(is_delimiter[i])
            start = offset + in_array
    (features if in_array else remainder).append(text[start:])
    return features, b"".join(remainder), in_array


def _find_structural_chars(text: bytes) -> StructuralChars:
    masked = ESCAPE.sub(b"__", text)
    data = np.frombuffer(masked, np.uint8)
    offsets = np.flatnonzero(IS_STRUCTURAL_CHAR[data])
    codes = data[offsets]
    array_starts = [
        match.end() - 1 for match in FEATURES_START_PATTERN.finditer(masked)
    ]
    return StructuralChars(
        offsets,
        codes,
        np.logical_xor.accumulate(codes == QUOTE),
        np.isin(offsets, array_starts),
    )

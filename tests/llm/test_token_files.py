"""Round-trip tests for patched frame-of-reference (PFOR) blocks and token files."""

from __future__ import annotations

import io
import zlib
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stayledger.llm import queries
from stayledger.llm.frame_of_reference import decode_blocks, encode_blocks
from stayledger.llm.tasks import lengths_to_offsets
from stayledger.llm.token_files import (
    TokenFileReader,
    read_token_files,
    write_token_files,
)
from tests.comparing import rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, read_sample_rows


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.integers(0, 9) | st.integers(0, 2**32 - 1) | st.just(2**32 - 1), min_size=1
    ),
    st.integers(1, 40),
    st.sampled_from([0, 10, 50, 90, 100]),
)
def test_blocks_round_trip(numbers, repeats, percentile):
    values = np.repeat(np.array(numbers, np.uint32), repeats)
    data, sizes = encode_blocks(values, percentile)
    assert (
        decode_blocks(data, lengths_to_offsets(sizes)[:-1])[: len(values)].tolist()
        == values.tolist()
    )


def test_outlier_is_patched_without_increasing_block_bit_width():
    values = np.array([1000, 1001] * 64)
    values[5] = 1000 + 0x0203
    data, _ = encode_blocks(values, 90)
    header = b"\xe8\x03\x00\x00\x01\x01\x02"
    bit_plane = b"\xaa" * 16
    patch = b"\x05\x01\x01"
    assert data.tobytes() == header + bit_plane + patch
    assert len(encode_blocks(values, 100)[0]) == 7 + 10 * 16
    assert len(encode_blocks(np.full(128, 77), 90)[0]) == 7


@pytest.mark.usefixtures("many_partitions")
def test_edge_case_documents_round_trip_in_id_order_across_files(spark, output, encode):
    texts = [
        (None, "no id"),
        *((3 - n, text) for n, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    texts += [(9, "twice"), (9, "twice"), (2**62, "last")]
    manifest = write_token_files(documents(spark, texts), output, end_id=2)
    assert manifest.count() > 1
    expected, start = [], 0
    for doc_id, text in [texts[0], *sorted(texts[1:], key=lambda row: row[0])]:
        ids = np.array([*encode(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), ids.tobytes()))
        start += len(ids)
    # Simulate a partial file left by a task that failed mid-write.
    Path(output, "tokens-000000-lost.pfor").write_bytes(b"half")
    assert rows(read_token_files(spark, output)) == expected


def test_reader_supports_range_reads_and_rejects_truncated_file(spark, output, encode):
    text = " ".join(map(str, range(900)))
    write_token_files(documents(spark, [(1, text)]), output)
    content = next(Path(output).glob("*.pfor")).read_bytes()
    reader = TokenFileReader(io.BytesIO(content))
    for start, end in [(0, 1), (127, 129), (128, 256), (300, 901)]:
        assert reader.tokens(start, end).tolist() == [*encode(text), 2][start:end]
    with pytest.raises(IndexError):
        reader.tokens(0, 10**6)
    with pytest.raises(ValueError, match="complete"):
        TokenFileReader(io.BytesIO(content[:-3]))


def test_file_count_scales_with_corpus_size(spark, output):
    n_files = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = documents(spark, [(n, "ten bytes!") for n in range(5 * n_files)])
    assert write_token_files(docs, output, text_bytes_per_file=50).count() == n_files


def test_empty_input_produces_empty_corpus(spark, output):
    assert write_token_files(documents(spark, []), output).isEmpty()
    assert read_token_files(spark, output).isEmpty()


def test_sample_round_trips(spark, sample, encode):
    expected, start = [], 0
    for doc_id, text in read_sample_rows(sample, "documents", "doc_id", "text"):
        ids = np.array([*encode(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert rows(queries.token_file_round_trip(spark, str(sample))) == expected

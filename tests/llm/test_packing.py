"""Test cached encoding against the tokenizer, and packing by its placement rule and a round trip."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stayledger.llm import packing, queries, tokenizing
from stayledger.llm.packing import (
    DocumentPiece,
    SumOfSquaresPacker,
    pack_sequences,
    explode_sequence_pieces,
)
from tests.comparing import rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, read_sample_rows

EDGE_CASE_FRAGMENTS = [
    *"ab1 \n\t.'sé😀\x1c\x85  　 ",
    "'re",
    "  ",
    "<|endoftext|>",
    " the",
]


def make_piece(doc_id: int, length: int) -> DocumentPiece:
    return DocumentPiece(doc_id, 0, length, np.arange(length))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_BYTES", 200)
    encoder = tokenizing.CachingEncoder(
        Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))
    )
    assert encoder.works_by_word == name.startswith("byte")

    @settings(max_examples=400, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
            min_size=1,
        )
    )
    def assert_matches_tokenizer(texts: list[str]) -> None:
        tokens, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        expected = [
            encoder.tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert [part.tolist() for part in np.split(tokens, offsets[1:-1])] == expected
        assert len("".join(encoder.cache.words.to_pylist())) <= 200

    assert_matches_tokenizer()


def test_each_placement_minimizes_sum_of_squares():
    rng, packer, level_counts = random.Random(1), SumOfSquaresPacker(16), Counter()

    def simulate_placement(level: int, length: int) -> Counter:
        updated = level_counts - Counter([level]) + Counter([level + length])
        return Counter({fill: n for fill, n in updated.items() if fill < 16})

    for doc_id in range(2000):
        length = rng.randint(1, 15)
        candidates = [level for level in (0, *level_counts) if level + length <= 16]
        best = min(
            candidates,
            key=lambda level: (
                sum(n * n for n in simulate_placement(level, length).values()),
                -level,
            ),
        )
        assert len(list(packer.place(make_piece(doc_id, length)))) == (
            best + length == 16
        )
        level_counts = simulate_placement(best, length)
        assert {fill: n for fill, n in enumerate(packer.counts) if n} == level_counts


def test_documents_over_half_capacity_pack_without_padding_in_bounded_memory(
    monkeypatch,
):
    monkeypatch.setattr(packing, "MAX_OPEN_TOKENS", 16 * 50)
    consumed = []
    windows = packing.pack_windows(
        (consumed.append(n) or make_piece(n, 9) for n in range(1000)), 16
    )
    first = next(windows)
    assert len(consumed) == 51
    fill_levels = [
        sum(len(part.tokens) for part in window) for window in (first, *windows)
    ]
    assert fill_levels == [16] * (9000 // 16) + [9000 % 16]


@pytest.mark.parametrize(("text", "n_padding"), [("a b c", 0), ("a b", 2045)])
def test_power_of_two_length_sequence_is_not_padded(spark, text, n_padding):
    assert rows(pack_sequences(documents(spark, [(1, text)])), "n_padding") == [
        (n_padding,)
    ]


@pytest.mark.parametrize("capacity", [1, 7, 2048])
def test_sequences_contain_every_token_exactly_once(spark, encode, capacity):
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        "word " * 5000,
        *(f"text number {n} " * n for n in range(30)),
    ]
    sequences = pack_sequences(
        documents(spark, enumerate(texts)), capacity=capacity, end_id=1
    )
    tokens_by_doc = defaultdict(list)
    fill_levels = Counter()
    pieces = explode_sequence_pieces(sequences).toArrow()
    for doc_id, start, ids in rows(pieces, "doc_id", "start", "ids"):
        assert start == len(tokens_by_doc[doc_id])
        tokens_by_doc[doc_id] += np.frombuffer(ids, "<u4").tolist()
    assert tokens_by_doc == {
        doc_id: [*encode(text), 1] for doc_id, text in enumerate(texts)
    }
    for sequence_id, offset, length in rows(pieces, "sequence_id", "offset", "length"):
        assert offset == fill_levels[sequence_id] and length > 0
        fill_levels[sequence_id] += length
    assert (
        max(fill_levels.values()) == capacity
        and sum(n < capacity for n in fill_levels.values()) <= 3
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    sequences = pack_sequences(documents(spark, [(1, "a"), (1, "a"), (None, None)]))
    assert rows(explode_sequence_pieces(sequences), "doc_id", "doc_tokens") == [
        (None, 1),
        (1, 2),
        (1, 2),
    ]
    assert pack_sequences(documents(spark, [])).isEmpty()


def test_packing_is_independent_of_row_order_within_partition(spark):
    texts = [(n, "some words " * n) for n in range(40)]
    forward, backward = (
        documents(spark, part).coalesce(1) for part in (texts, texts[::-1])
    )
    assert rows(pack_sequences(forward, capacity=64)) == rows(
        pack_sequences(backward, capacity=64)
    )


def test_sample_packs_into_minimum_number_of_sequences(spark, sample, encode):
    texts = read_sample_rows(sample, "documents", "doc_id", "text")
    tokens = {doc_id: np.array([*encode(text), 1], "<u4") for doc_id, text in texts}
    pieces = rows(queries.packed_pieces(spark, str(sample)))
    for doc_id, start, length, checksum, doc_tokens, *_ in pieces:
        assert checksum == zlib.crc32(tokens[doc_id][start : start + length])
        assert doc_tokens == len(tokens[doc_id])
    total = sum(map(len, tokens.values()))
    assert sum(row[2] for row in pieces) == total
    assert len({row[5] for row in pieces}) == -(-total // 2048)

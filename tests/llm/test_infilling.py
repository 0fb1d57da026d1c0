"""Test fill-in-the-middle examples against plain slicing, an exact round trip and SQL."""

from __future__ import annotations

import re
from collections import Counter
from hashlib import sha256
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stayledger.llm.infilling import (
    Sentinels,
    apply_fill_in_middle,
    restore_original_text,
)
from stayledger.llm.queries import infilling_examples
from stayledger.llm.skip_list import SkipList
from tests.llm.corpora import EDGE_CASE_TEXTS, assert_matches_sql, documents

FRAGMENTS = ["word", "A", " ", "\n", "é", "😀", "7", "<", ">", "<P", "S>", "\x00"]


def brute_force_infill(
    doc_id, text, seed=1, fim_percent=90, spm_percent=20, sentinels=Sentinels()
):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    *split_hashes, fim_hash, form_hash = (
        int(digest[i : i + 8], 16) for i in range(0, 32, 8)
    )
    if (
        not text
        or any(sentinel in text for sentinel in sentinels)
        or fim_hash % 100 >= fim_percent
    ):
        return doc_id, len(units), "plain", None, None, text, text
    low, high = sorted(split_hash % (len(units) + 1) for split_hash in split_hashes)
    prefix, middle, suffix = map("".join, (units[:low], units[low:high], units[high:]))
    form = "spm" if form_hash % 100 < spm_percent else "psm"
    parts = dict(zip("psm", map(str.__add__, sentinels, (prefix, suffix, middle))))
    return (
        doc_id,
        len(units),
        form,
        len(prefix),
        len(middle),
        "".join(map(parts.get, form)),
        text,
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 10**6), max_size=300), st.integers(0, 99))
def test_skip_list_returns_prefix_sums_for_any_seed(widths, seed):
    actual = SkipList(np.array(widths, np.int64), seed).points_before(
        np.arange(len(widths) + 1)
    )
    assert actual.tolist() == list(accumulate(widths, initial=0))


def test_skip_list_levels_get_sparser_and_span_the_whole_list():
    skip_list = SkipList(np.full(100_000, 3))
    assert 5 <= len(skip_list.lanes) <= 10 and len(skip_list.lanes[2].units) < 2000
    assert {(lane.units.sum(), lane.points.sum()) for lane in skip_list.lanes} == {
        (100_001, 300_000)
    }
    with pytest.raises(IndexError):
        skip_list.points_before(np.array([100_001]))


@pytest.mark.parametrize(
    "options",
    [
        {},
        {
            "seed": 7,
            "fim_percent": 100,
            "sentinels": Sentinels("<|pre|>", "[suf]", "(mid é)"),
        },
    ],
)
def test_edge_case_and_random_texts_match_brute_force_and_round_trip(spark, options):
    rng = Random(4)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(600)]
    texts += [
        *EDGE_CASE_TEXTS * 3,
        "a <M> b",
        "a [suf] b",
        "é" * 1_500_000,
        "z" * 3_000_000,
    ]
    values = [
        *enumerate(texts, -5),
        (None, "no id at all"),
        (1, texts[6]),
        (1, "same id"),
    ]
    examples = apply_fill_in_middle(documents(spark, values), **options)
    original = restore_original_text(
        F.col("output"), F.col("form"), options.get("sentinels", Sentinels())
    )
    actual = Counter(map(tuple, examples.select("*", original).collect()))
    assert actual == Counter(brute_force_infill(*row, **options) for row in values)
    assert {row[2] for row in actual} == {"plain", "psm", "spm"}
    assert any(row[4] == 0 for row in actual)


def test_replaces_invalid_utf8_and_handles_empty_input(spark):
    # Deliberately invalid UTF-8: "a", a stray continuation byte, "b".
    corrupt_df = spark.sql("SELECT 1 AS doc_id, CAST(X'618062' AS string) AS text")
    assert (
        tuple(apply_fill_in_middle(corrupt_df).first())
        == brute_force_infill(1, "a�b")[:-1]
    )
    assert apply_fill_in_middle(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "marks", [("<a>", "<a>", "<b>"), ("", "a", "b"), ("##", "<b>", "<c>")]
)
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="overlap"):
        Sentinels(*marks)


def test_sample_matches_reference_sql(spark, sample):
    assert_matches_sql(
        infilling_examples(spark, str(sample)), "infilling_examples", sample
    )

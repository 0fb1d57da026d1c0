"""Tests for exact deduplication, including hash collisions."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import replace
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from stayledger.llm import queries
from stayledger.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from stayledger.llm.queries import IGNORE_WHITESPACE_POLICY
from tests.comparing import rows
from tests.llm.corpora import assert_matches_sql, documents

LONG_TEXT = "word " * 200_000
TEXTS = [
    *(
        (1, "ab"),
        (2, "a\t\n\v\f\r b"),
        (3, "a      b"),
        (4, "a b"),
        (5, "AB"),
        (6, "ba"),
    ),
    *(
        (7, None),
        (8, ""),
        (9, LONG_TEXT + "x"),
        (10, LONG_TEXT + "y"),
        (11, LONG_TEXT + "x"),
    ),
    *((12, "twice"), (12, "twice"), (12, "other"), (None, "ba"), (None, "alone")),
]
COLLIDING_HASH_CONFIG = replace(IGNORE_WHITESPACE_POLICY, content_hash=F.length)


@pytest.mark.parametrize(
    "equality",
    [IGNORE_WHITESPACE_POLICY, COLLIDING_HASH_CONFIG],
    ids=["md5", "colliding"],
)
def test_keeps_longest_duplicate_and_breaks_ties_by_smallest_id(spark, equality):
    result_df = exact_duplicates(documents(spark, TEXTS), equality)
    assert rows(result_df, "doc_id", "keep_id", "group_size", "kept") == [
        *((None, None, 1, True), (None, 6, 2, False)),
        *((1, 2, 3, False), (2, 2, 3, True), (3, 2, 3, False)),
        *(
            (4, 4, 1, True),
            (5, 5, 1, True),
            (6, 6, 2, True),
            (7, 7, 2, True),
            (8, 7, 2, False),
        ),
        *((9, 9, 2, True), (10, 10, 1, True), (11, 9, 2, False)),
        *((12, 12, 1, True), (12, 12, 2, True), (12, 12, 2, True)),
    ]


def test_default_policy_compares_bytes_and_keeps_smallest_id(spark):
    result_df = exact_duplicates(
        documents(spark, [(3, "a b"), (2, "a b"), (1, "a  b")])
    )
    assert rows(result_df, "doc_id", "keep_id") == [(1, 1), (2, 2), (3, 2)]


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(
    "equality",
    [IGNORE_WHITESPACE_POLICY, COLLIDING_HASH_CONFIG],
    ids=["md5", "colliding"],
)
def test_drop_duplicates_keeps_one_row_per_group_with_all_columns(spark, equality):
    docs_df = documents(spark, TEXTS)
    deduped_df = drop_exact_duplicates(docs_df, equality)
    assert deduped_df.columns == docs_df.columns
    expected_ids = [None, 2, 4, 5, 6, 7, 9, 10, 12, 12]
    assert rows(deduped_df, "doc_id", "hash") == [
        (doc_id, "extra") for doc_id in expected_ids
    ]


def test_grouping_of_random_texts_matches_python_reference(spark):
    rng, groups = Random(1), defaultdict(list)
    texts = [
        "".join(rng.choices("aé😀 \n\xa0", k=rng.randrange(6))) for _ in range(800)
    ]
    for doc_id, text in enumerate(texts):
        groups[b"".join(text.encode().split())].append((-len(text), doc_id))
    assert rows(
        exact_duplicates(documents(spark, enumerate(texts)), COLLIDING_HASH_CONFIG)
    ) == sorted(
        (
            doc_id,
            min(group)[1],
            len(group),
            doc_id == min(group)[1],
            sha256(content).hexdigest(),
        )
        for content, group in groups.items()
        for _, doc_id in group
    )


@pytest.mark.parametrize("operator", [exact_duplicates, drop_exact_duplicates])
def test_leaves_no_orphaned_tables(spark, unread_tables, operator):
    assert not unread_tables(operator(documents(spark, [(1, "a"), (2, "a"), (3, "b")])))


def test_empty_input_returns_empty_result(spark):
    assert exact_duplicates(documents(spark, [])).isEmpty()
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()


def test_sample_output_matches_reference_sql(spark, sample):
    assert_matches_sql(queries.exact_copies(spark, str(sample)), "exact_copies", sample)

"""Tests for decontamination, with phrase and proximity search checked against brute force."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from stayledger.llm import queries
from stayledger.llm.decontamination import benchmark_overlap, drop_contaminated
from stayledger.llm.positional_index import build_index, search_phrases, extract_terms
from tests.comparing import rows
from tests.llm.corpora import assert_matches_sql, documents, generate_words, table

ITEMS_SCHEMA = "item_id long, text string"
PHRASES_SCHEMA = "phrase long, terms array<string>"
SENTENCE = "one two three four five six seven eight nine ten eleven"


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_search_matches_brute_force(spark, slop):
    texts = [generate_words(seed, 10 * seed, vocabulary=7) for seed in range(12)]
    phrases = [
        generate_words(100 + seed, 1 + seed % 5, vocabulary=8) for seed in range(30)
    ]
    corpus = [word for words in texts for word in words]
    expected = []
    for phrase_id, terms in enumerate(phrases):
        anchor = min(range(len(terms)), key=lambda offset: corpus.count(terms[offset]))
        for doc_id, words in enumerate(texts):
            term_positions = [
                [pos for pos, word in enumerate(words) if word == term]
                for term in terms
            ]
            for start in (pos - anchor for pos in term_positions[anchor]):
                shift = max(
                    min((abs(pos - start - offset) for pos in positions), default=99)
                    for offset, positions in enumerate(term_positions)
                )
                expected += [(doc_id, phrase_id, start, shift)] * (shift <= slop)

    index = build_index(documents(spark, enumerate(map(" ".join, texts))))
    phrases_df = table(spark, PHRASES_SCHEMA, enumerate(phrases))
    matches_df = search_phrases(index, phrases_df, slop).join(index.documents, "doc")
    assert rows(matches_df, "doc_id", "phrase", "start", "shift") == sorted(expected)


def test_index_has_postings_term_counts_doc_lengths_and_size_based_buckets(spark):
    tables_before = spark.catalog.listTables()
    docs_df = documents(
        spark, [(1, "b A, b É b a" + " " * 984), (2, None), (None, "a b")]
    )
    index = build_index(docs_df, segment_bytes=50)
    assert rows(
        index.postings.join(index.documents, "doc"), "doc_id", "term", "positions"
    ) == [
        *((None, "a", [0]), (None, "b", [1])),
        *((1, "a", [1, 5]), (1, "b", [0, 2, 4]), (1, "É", [3])),
    ]
    assert rows(index.terms) == [("a", 3), ("b", 4), ("É", 1)]
    assert rows(index.documents, "doc_id", "n_words") == [(None, 2), (1, 6), (2, 0)]
    assert index.n_buckets == max(20, spark.sparkContext.defaultParallelism)
    assert spark.catalog.listTables() == tables_before


def test_extract_terms_splits_only_on_non_alphanumeric_ascii(spark):
    text = "X".join(map(chr, [*range(300), 0x130, 0x212A, 0x1F600]))
    expected = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )
    assert rows(documents(spark, [(1, text)]).select(extract_terms(F.col("text")))) == [
        (expected,)
    ]


def test_phrase_search_does_not_shuffle_postings(spark, written_plans):
    index = build_index(documents(spark, [(doc_id, SENTENCE) for doc_id in range(30)]))
    phrases_df = table(
        spark, PHRASES_SCHEMA, [(1, ["two", "three", "four"]), (2, []), (3, None)]
    )
    written_plans.clear()
    assert rows(search_phrases(index, phrases_df), "phrase", "start") == [(1, 1)] * 30
    intersection_plans = [plan for plan in written_plans if "positions#" in plan]
    assert sum("SortMergeJoin" in plan for plan in intersection_plans) == 2
    assert not any("Exchange hashpartitioning" in plan for plan in intersection_plans)


@pytest.mark.parametrize("operator", [benchmark_overlap, drop_contaminated])
def test_leaves_no_orphaned_tables(spark, unread_tables, operator):
    docs_df = documents(spark, [(1, SENTENCE)])
    items_df = table(spark, ITEMS_SCHEMA, [(1, SENTENCE)])
    assert not unread_tables(operator(docs_df, items_df))


def test_benchmark_overlap_handles_edge_case_documents_and_items(spark):
    items = [
        (10, SENTENCE),
        (10, SENTENCE),
        (2, "Élan_VITAL"),
        (3, None),
        (4, "?!"),
        (None, "zed"),
    ]
    docs = [
        (1, "so ONE, two... three four five six seven eight nine ten; " + SENTENCE),
        (2, SENTENCE.replace("six", "six and")),
        (3, "one two three four five six seven eight nine"),
        (4, "élan vital Élan vital x Élan Vital"),
        *((5, None), (6, ""), (None, "zed"), (7, "Élan"), (7, "x vital")),
        (8, "one " * 50_000 + SENTENCE),
    ]
    report = benchmark_overlap(
        documents(spark, docs), table(spark, ITEMS_SCHEMA, items)
    ).toArrow()
    assert rows(report, "doc_id", "n_words", "n_hit", "item_ids", "near_item_ids") == [
        (None, 1, 1, [], []),
        (1, 22, 21, [10], []),
        (2, 12, 0, [], [10]),
        (3, 9, 0, [], []),
        (4, 7, 4, [2], []),
        *((5, 0, 0, [], []), (6, 0, 0, [], []), (7, 1, 0, [], []), (7, 2, 0, [], [])),
        (8, 50_011, 11, [10], []),
    ]
    spans = dict(rows(report, "doc_id", "hit_spans"))
    assert spans[1] == [{"start": 1, "end": 22}]
    assert spans[4] == [{"start": 2, "end": 4}, {"start": 5, "end": 7}]


@pytest.mark.usefixtures("only_built_in_steps")
def test_drop_contaminated_keeps_clean_rows_with_all_columns(spark):
    contaminated_rows = [(1, SENTENCE), (1, SENTENCE), (None, SENTENCE.upper())]
    docs_df = documents(
        spark, [*contaminated_rows, (2, SENTENCE.replace("six", "6")), (3, None)]
    )
    clean_df = drop_contaminated(docs_df, table(spark, ITEMS_SCHEMA, [(1, SENTENCE)]))
    assert clean_df.columns == docs_df.columns and rows(clean_df, "doc_id") == [
        (2,),
        (3,),
    ]


def test_handles_empty_benchmark_or_corpus(spark):
    docs_df = documents(spark, [(1, SENTENCE)])
    items_df = table(spark, ITEMS_SCHEMA, [(1, SENTENCE)])
    assert rows(
        benchmark_overlap(docs_df, items_df.limit(0)), "n_words", "contaminated"
    ) == [(11, False)]
    assert benchmark_overlap(docs_df.limit(0), items_df).isEmpty()


@pytest.mark.usefixtures("only_built_in_steps")
def test_sample_output_matches_reference_sql(spark, sample):
    leaks_df = queries.benchmark_leaks(spark, str(sample))
    assert not leaks_df.filter("contaminated").isEmpty()
    assert_matches_sql(leaks_df.drop("n_near_items"), "exact_benchmark_hits", sample)

"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from stayledger.llm import queries
from stayledger.llm.count_tree import CountVectorFilter, CountTreeJoin, pack_counts
from stayledger.llm.jaccard import (
    JaccardConfig,
    drop_near_duplicates,
    jaccard_components,
    jaccard_join,
)
from tests.comparing import rows
from tests.llm.corpora import assert_matches_sql, documents, generate_words


def edited(words: list[str], seed: int, n_edits: int) -> list[str]:
    rng, words = random.Random(seed), list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [
            f"e{rng.randrange(9)}"
        ] * rng.randint(0, 1)
    return words


@pytest.fixture(scope="module")
def corpus() -> list[list[str]]:
    """Near-duplicates around the threshold, sliding windows, shared passages and unrelated texts."""
    base = generate_words(1, 90)
    passage = generate_words(2, 50)
    long_text = generate_words(3, 300)
    texts = [edited(base, seed, seed % 5) for seed in range(160)]
    texts += [long_text[start : start + 80] for start in range(0, 200, 5)]
    texts += [passage + generate_words(1000 + n, n // 3) for n in range(60)]
    texts += [generate_words(2000 + n, 1 + n % 9, vocabulary=2) for n in range(60)]
    texts += [generate_words(3000 + n, 40) for n in range(30)]
    random.Random(0).shuffle(texts)
    return texts


def brute_force_similar_pairs(
    texts: list[list[str]], width: int, percent: int
) -> list[tuple]:
    sets = [
        {tuple(t[i : i + width]) for i in range(max(len(t) - width + 1, 1))}
        for t in texts
    ]
    return [
        (a, b, len(x & y))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if 100 * len(x & y) >= percent * len(x | y)
    ]


@pytest.mark.parametrize("percent", [1, 50, 85, 100])
def test_count_tree_finds_all_similar_pairs(percent):
    rng = np.random.default_rng(percent)
    tokens = rng.integers(-(2**63), 2**63 - 1, 700)
    sets = [
        np.unique(rng.choice(tokens[:size], 2 * size)) for size in [3, 20, 60, 700] * 30
    ]
    join = CountTreeJoin(sets, percent)
    tree = join.tree(np.arange(len(sets)))
    expected = {
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(map(set, sets)), 2)
        if 100 * len(x & y) >= percent * len(x | y)
    }
    assert {(min(a, b), max(a, b)) for a, b, _ in join.links(tree, tree)} == expected


def test_bound_prunes_unrelated_sets_before_verification():
    sets = list(np.sort(np.random.default_rng(0).integers(0, 2**62, (300, 100))))
    join = CountTreeJoin(sets, 80)
    tree = join.tree(np.arange(len(sets)))
    assert tree.children and not list(join._candidates(tree, tree))


@pytest.mark.parametrize("percent", [1, 50, 85, 100])
@pytest.mark.parametrize("sizes", [(1, 3000), (110, 150)])
def test_prefilter_has_no_false_negatives(percent, sizes):
    rng = np.random.default_rng(percent)
    tokens = rng.integers(-(2**63), 2**63 - 1, 4000)
    lengths = [sizes[0], *rng.integers(*sizes, 99)]
    sets = [tokens[rng.integers(1000) :][:length] for length in lengths]
    sets.append(sets[-1])
    prefilter = CountVectorFilter(
        list(map(pack_counts, sets)), np.arange(len(sets)), percent
    )
    tree = prefilter.tree(np.arange(len(sets)))
    similar_pairs = [
        pair
        for pair, (x, y) in zip(
            combinations(range(len(sets)), 2), combinations(map(set, sets), 2)
        )
        if 100 * len(x & y) >= percent * len(x | y)
    ]
    assert (
        similar_pairs and prefilter.survivors(tree, tree)[np.ravel(similar_pairs)].all()
    )


def test_compact_vectors_filter_out_templated_docs_and_ignore_self_matches():
    rng = np.random.default_rng(0)
    boilerplate = rng.integers(0, 2**62, 160)
    sets = [np.append(boilerplate, rng.integers(0, 2**62, 40)) for _ in range(200)]
    sets[7] = sets[150][:-5]
    vectors = list(map(pack_counts, sets))
    prefilter = CountVectorFilter(vectors * 2, np.tile(np.arange(200), 2), 80)
    is_candidate = prefilter.survivors(
        prefilter.tree(np.arange(200)), prefilter.tree(np.arange(200, 400))
    )
    assert np.flatnonzero(is_candidate).tolist() == [7, 150, 207, 350]
    assert 10 * len(vectors[0]) < sets[0].nbytes


@pytest.mark.usefixtures("no_broadcasts")
def test_join_finds_all_similar_pairs_of_distinct_sets(spark, corpus):
    docs = documents(spark, enumerate(map(" ".join, corpus)))
    members, pairs = jaccard_join(docs, JaccardConfig(3, 75, block_size=20))
    representative = dict(rows(members, "doc_id", "representative"))
    expected = {
        (*sorted((representative[a], representative[b])), overlap)
        for a, b, overlap in brute_force_similar_pairs(corpus, 3, 75)
        if representative[a] != representative[b]
    }
    assert rows(pairs) == sorted(expected)


@pytest.mark.parametrize(
    "settings",
    [JaccardConfig(4, 85, 10), JaccardConfig(5, 80), JaccardConfig(1, 30, 25)],
)
def test_connected_components_match_brute_force(spark, corpus, settings):
    labels = list(range(len(corpus)))
    for a, b, _ in brute_force_similar_pairs(corpus, settings.width, settings.percent):
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    actual = jaccard_components(
        documents(spark, enumerate(map(" ".join, corpus))), settings
    )
    assert rows(actual, "doc_id", "component_id") == list(enumerate(labels))


def test_edge_case_rows_and_pair_exactly_at_threshold(spark):
    words = generate_words(5, 23)
    long_text = generate_words(6, 60_000, vocabulary=10**9)
    values = [
        *((1, None), (2, ""), (3, " \n"), (4, "A b"), (5, "a\tB "), (6, "É"), (7, "é")),
        *((8, " ".join(words)), (9, " ".join(words[:20])), (10, " ".join(words[:17]))),
        *(
            (11, " ".join(long_text)),
            (12, " ".join(long_text[5000:])),
            (13, "twice"),
            (13, "twice"),
        ),
        (None, "A b"),
    ]
    assert rows(jaccard_components(documents(spark, values), JaccardConfig(4, 85))) == [
        *((1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 1, 4), (5, 1, 4), (6, 1, 6), (7, 1, 7)),
        *(
            (8, 20, 8),
            (9, 17, 8),
            (10, 14, 10),
            (11, 59_997, 11),
            (12, 54_997, 11),
            (13, 1, 13),
        ),
    ]


def test_dedup_keeps_lowest_id_per_component_and_handles_empty_input(spark):
    docs = documents(
        spark, [(2, "a b"), (1, "A B"), (3, None), (4, None), (None, "a b")]
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and rows(deduped_df, "doc_id") == [
        (None,),
        (1,),
        (3,),
        (4,),
    ]
    assert jaccard_components(docs.limit(0)).isEmpty()


@pytest.mark.parametrize("operator", [jaccard_components, drop_near_duplicates])
def test_cleans_up_unused_intermediate_tables(spark, unread_tables, operator):
    texts = [
        (seed, " ".join(edited(generate_words(1, 200), seed, 1))) for seed in range(6)
    ]
    result = operator(documents(spark, texts), JaccardConfig(block_size=2))
    assert unread_tables(result) == set()
    assert result.count() == (6 if operator is jaccard_components else 1)


def test_sample_matches_reference_sql(spark, sample):
    actual = queries.near_copy_components(spark, str(sample))
    assert_matches_sql(actual, "near_copy_components", sample)

"""Test fuzzy matching, context weighting and training. The insults are made up for these tests."""

from __future__ import annotations

import math
from random import Random
from string import ascii_lowercase

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stayledger.llm import queries, toxicity
from stayledger.llm.abuse_context import Lexicon, find_hits, split_words
from stayledger.llm.levenshtein import LexiconTrie
from stayledger.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tests.comparing import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    read_sample_rows,
    table,
)

LABELS_SCHEMA = "doc_id long, toxic int"
LEXICON = Lexicon(
    {"nitwit": [1.0, 0.8], "blockhead": [1.0, 0.8, 0.6]}, frozenset({"nitwin"})
)


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(st.text("abé", min_size=1, max_size=6), st.integers(0, 2)),
    st.sets(st.text("abéz", min_size=1, max_size=9)),
    st.sampled_from(["", "q" * 26, "q" * 70]),
)
def test_levenshtein_automata_match_brute_force(max_edits, words, prefix):
    max_edits = {prefix + term: edits for term, edits in max_edits.items()}
    words = [prefix + word for word in words]
    expected = [
        (word, term_index, edit_distance(word, term))
        for word in words
        for term_index, (term, edits) in enumerate(max_edits.items())
        if edit_distance(word, term) <= edits
    ]
    assert sorted(LexiconTrie(max_edits).search(words)) == sorted(expected)


@pytest.mark.parametrize(
    ("text", "scores"),
    [
        ("what a NITWIT!!", [1.0]),
        ("n1tw1t nit*it nitwitt blokhed nitwin outwit", [1.0, 0.8, 0.8, 0.6]),
        ("you are a nitwit", [2.0]),
        ("you and one two three four five nitwit", [1.0]),
        ('the sign read "you nitwit" there, nitwit', [0.1, 2.0]),
        ("somebody called the referee a nitwit", [0.3]),
        ("the word «nitwit» is rude", [0.03]),
        ('an open " mark shields no nitwit\nnor " does this', [1.0]),
        ("> nitwit\nblockhead", [0.1, 1.0]),
        ("I said you are a nitwit", [2.0]),
        ("she said you are a nitwit", [0.3]),
        ("a note: 'you aren't a nitwit' and ‘you’re a blockhead’", [0.1, 0.1]),
        ('a note: "you are\na nitwit" and « un\nblockhead »', [0.1, 0.1]),
        ("you're a nitwit, and that's the dogs' view", [2.0]),
    ],
)
def test_hits_are_weighted_by_spelling_and_context(text, scores):
    hits = find_hits(split_words(pa.array(['said you "', text, '" you'])), LEXICON)
    assert hits.score.tolist() == pytest.approx(scores)


def test_direct_abuse_outscores_quoted_abuse_and_edge_cases_score_low(spark):
    values = [
        (-3, "hum " * 99 + "you nitwit"),
        (-2, "you nitwit"),
        (-1, 'they wrote "you nitwit"'),
    ]
    values += [*enumerate(EDGE_CASE_TEXTS), (0, None), (None, "fine")]
    actual = rows(score_toxicity(documents(spark, values), ToxicityModel(LEXICON)))
    assert len(actual) == len(values)
    assert [doc_id for doc_id, score, *_ in actual if score >= 0.7] == [-2]
    assert [doc_id for doc_id, score, *_ in actual if score >= 0.1] == [-3, -2]
    assert actual[1][3] == [
        {"position": 100, "word": "nitwit", "score": 2.0, "is_mention": False}
    ]


def test_fit_learns_toxic_terms_and_ignores_rare_words_in_duplicated_text(spark):
    def make_text(n: int) -> str:
        return " ".join(
            generate_words(n, 60, vocabulary=50) + ["zorblat", "snarf"] * (n % 8 == 0)
        )

    values = [(n, make_text(n)) for n in range(160)] + [(None, "snarf"), (1, None)]
    values += [(200 + 8 * n, f"{make_text(0)} harmless") for n in range(30)]
    labels = [
        (doc_id, int(doc_id % 8 == 0)) for doc_id, _ in values if doc_id is not None
    ]
    labels = table(spark, LABELS_SCHEMA, [*labels, (None, 1), (3, None), (8, 0)])
    model = fit_toxicity(documents(spark, values), labels)
    assert set(model.lexicon.weights) == {"zorblat", "snarf"}
    unseen_df = documents(
        spark, [(1, make_text(1) + " zorbladt snarff"), (2, make_text(2) + " harmless")]
    )
    assert [
        score >= 0.7 for _, score, *_ in rows(score_toxicity(unseen_df, model))
    ] == [True, False]


def test_fit_learns_all_supported_terms_or_raises_if_lexicon_is_too_large(
    spark, monkeypatch
):
    rng = Random(1)
    insults = [
        "".join(rng.choices(ascii_lowercase, k=k)) for k in [9] * 1498 + [30, 200]
    ]
    values = [
        (n, " ".join(generate_words(n, 300, vocabulary=900))) for n in range(1000)
    ]
    values += [(-n, " ".join(rng.sample(insults, 500))) for n in range(1, 61)]
    docs = documents(spark, values)
    labels = table(spark, LABELS_SCHEMA, [(n, int(n < 0)) for n, _ in values])
    lexicon = fit_toxicity(docs, labels).lexicon
    assert set(lexicon.weights) == set(insults)
    assert (lexicon.weigh([word[1:] for word in insults]) > 0.5).all()
    monkeypatch.setattr(toxicity, "MAX_LEXICON_CHARACTERS", 10_000)
    with pytest.raises(ValueError, match="sample_size"):
        fit_toxicity(docs, labels)


def test_scores_match_brute_force(spark):
    def get_weight(word: str) -> float:
        distances = [
            (edit_distance(word, term), ws) for term, ws in LEXICON.weights.items()
        ]
        matched_weights = [
            weights[edits] for edits, weights in distances if edits < len(weights)
        ]
        return 0 if word in LEXICON.innocent else max(matched_weights, default=0)

    def compute_expected(words: list[str]) -> tuple:
        unquoted = [word.strip('"') for word in words]
        hits = []
        for position, word in enumerate(unquoted):
            start = max(position - 5, 0)
            is_addressed, is_quoted = (
                "you" in unquoted[start : position + 6],
                word != words[position],
            )
            first_person_flags = [
                "i" in unquoted[max(n - 2, 0) : n]
                for n in range(start, position)
                if unquoted[n] == "said"
            ]
            is_reported = any(
                not (is_first_person and is_addressed)
                for is_first_person in first_person_flags
            )
            is_mention = is_quoted or is_reported
            factor = (
                0.1**is_quoted
                * 0.3**is_reported
                * 2 ** (is_addressed and not is_mention)
            )
            if get_weight(word):
                hits.append(
                    (
                        position,
                        word,
                        pytest.approx(get_weight(word) * factor),
                        is_mention,
                    )
                )
        abuse_score = sum(hit[2].expected for hit in hits)
        odds = (
            math.exp(-4)
            * ((1 + abuse_score) * (1 + 100 * abuse_score / (len(words) + 20))) ** 2
        )
        return pytest.approx(odds / (1 + odds)), len(words), hits

    rng = Random(2)
    choices = [
        "nitwit",
        '"nitwit"',
        "nitwin",
        "blokhed",
        "you",
        "i",
        "said",
        *["hum"] * 9,
    ]
    texts = [rng.choices(choices, k=n % 40) for n in range(300)]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    for doc_id, score, n_words, hits in score_toxicity(
        docs, ToxicityModel(LEXICON)
    ).collect():
        assert (score, n_words, list(map(tuple, hits))) == compute_expected(
            texts[doc_id]
        )


def test_held_out_labels_do_not_affect_scores(spark, sample, inputs):
    inputs.mkdir()
    (inputs / "documents.parquet").symlink_to(sample / "documents.parquet")
    spark.read.parquet(f"{sample}/labels.parquet").selectExpr(
        "doc_id", "if(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic) AS toxic"
    ).write.parquet(f"{inputs}/labels.parquet")
    flipped, original = (
        rows(queries.toxicity_scores(spark, str(path))) for path in (inputs, sample)
    )
    assert flipped == original


def test_fit_without_labels_uses_only_seed_terms(spark):
    docs = documents(spark, [(1, "you nitwitt"), (2, "hello")])
    model = fit_toxicity(docs, table(spark, LABELS_SCHEMA, []), seed_terms=["nitwit"])
    assert [score >= 0.7 for _, score, *_ in rows(score_toxicity(docs, model))] == [
        True,
        False,
    ]
    empty_df = documents(spark, [])
    assert score_toxicity(
        empty_df, fit_toxicity(empty_df, table(spark, LABELS_SCHEMA, []))
    ).isEmpty()


def test_held_out_precision_and_recall_meet_thresholds(spark, data_dir):
    true_labels = dict(
        read_sample_rows(data_dir / "sf0.1", "labels", "doc_id", "toxic")
    )
    scored_df = queries.toxicity_scores(spark, str(data_dir / "sf0.1")).filter(
        "held_out"
    )
    pairs = [
        (true_labels[n], predicted)
        for n, predicted in rows(scored_df, "doc_id", "predicted")
        if n in true_labels
    ]
    true_positives = pairs.count((1, 1))
    assert true_positives / (true_positives + pairs.count((0, 1))) > 0.95
    assert true_positives / (true_positives + pairs.count((1, 0))) > 0.88

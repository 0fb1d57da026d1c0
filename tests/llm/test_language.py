"""Test language identification on held-out documents and synthetic languages."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stayledger.llm import language, queries
from stayledger.llm.frames import saved
from stayledger.llm.language import (
    drop_rejected,
    fit_language_model,
    identify_languages,
    count_ngrams,
)
from tests.comparing import rows
from tests.llm.corpora import (
    GREEK,
    LATIN,
    PLAIN,
    documents,
    read_sample_rows,
    generate_text_from_syllables,
    table,
)

LABELLED_DOCS_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    script_labels = [(PLAIN, "aa")] * 8 + [(LATIN, "bb"), (GREEK, "bb")] * 4
    script_labels += [(LATIN, "aa"), (GREEK, None)]
    values = [
        (n, generate_text_from_syllables(script, n), lang)
        for n, (script, lang) in enumerate(script_labels * 10)
    ]
    values += [(None, None, "cc"), (900, "123", "cc"), *values[:2]]
    return fit_language_model(
        table(spark, LABELLED_DOCS_SCHEMA, values), sample_per_language=60
    )


def test_ngram_counts_match_brute_force():
    texts = ["Ab, ab!\nÉ", "", "12 ?", "x"]
    normalized = [" ab ab é ", "", "", " x "]
    for (_, counts), text in zip(
        count_ngrams(pa.array(texts)), normalized, strict=True
    ):
        ngrams = Counter(
            text[i : i + n] for n in (1, 2, 3) for i in range(len(text) - n + 1)
        )
        del ngrams[" "]
        assert sorted(counts) == sorted(ngrams.values())


def test_known_languages_are_accepted_and_others_rejected(spark, model):
    values = [
        *(
            (1, generate_text_from_syllables(PLAIN, -1)),
            (2, generate_text_from_syllables(LATIN, -2).upper()),
            (3, generate_text_from_syllables(GREEK, -3)),
        ),
        *(
            (4, generate_text_from_syllables(PLAIN, -4, 1)),
            (
                5,
                generate_text_from_syllables(LATIN, -5, 9)
                + " "
                + generate_text_from_syllables(PLAIN, -5, 50_000),
            ),
        ),
        *(
            (6, None),
            (7, ""),
            (8, "12 ?! 😀"),
            (None, generate_text_from_syllables(PLAIN, -6)),
            (1, generate_text_from_syllables(PLAIN, -1)),
        ),
    ]
    predictions = identify_languages(documents(spark, values), model).toArrow()
    assert rows(predictions, "doc_id", "lang_pred", "rejected") == [
        *((None, "aa", False), (1, "aa", False), (1, "aa", False), (2, "bb", False)),
        *((3, "bb", False), (4, "aa", False), (5, "aa", False)),
        *((6, "und", True), (7, "und", True), (8, "und", True)),
    ]
    assert all(0 <= score <= 1 for (score,) in rows(predictions, "score"))

    unknown_rows = [
        (1, generate_text_from_syllables("жу щи фя дэ", 1)),
        (2, generate_text_from_syllables("qw zyv fjp", 2)),
    ]
    mixed_df = documents(spark, [*unknown_rows, values[2]])
    assert rows(identify_languages(mixed_df, model), "rejected") == [
        (False,),
        (True,),
        (True,),
    ]
    accepted_df = drop_rejected(mixed_df, model)
    assert accepted_df.columns == mixed_df.columns and rows(accepted_df, "doc_id") == [
        (3,)
    ]


def test_drop_rejected_filters_rows_independently_in_one_pass(spark, model):
    known = generate_text_from_syllables(PLAIN, -1)
    unknown = generate_text_from_syllables("жу щи фя дэ", 1)
    values = [
        (1, known),
        (1, known),
        (1, unknown),
        (None, known),
        (None, None),
        (2, ""),
    ]
    accepted_df = drop_rejected(saved(documents(spark, values)), model)
    assert rows(accepted_df, "doc_id", "text") == [
        (None, known),
        (1, known),
        (1, known),
    ]
    plan = accepted_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("ArrowEvalPython") == plan.count("FileScan") == 1
        and "Exchange" not in plan
    )
    assert drop_rejected(documents(spark, []), model).isEmpty()


def test_mixed_text_is_assigned_its_majority_language(spark):
    script_labels = enumerate([(PLAIN, "aa"), (LATIN, "bb")] * 40)
    train_rows = [
        (n, generate_text_from_syllables(script, n), lang)
        for n, (script, lang) in script_labels
    ]
    model = fit_language_model(table(spark, LABELLED_DOCS_SCHEMA, train_rows))
    lengths = [(n, 2000 - n) for n in (800, 900, 1100, 1200)]
    texts = [
        generate_text_from_syllables(PLAIN, a, 300)[:a]
        + " "
        + generate_text_from_syllables(LATIN, b, 300)[:b]
        for a, b in lengths
    ]
    predictions = identify_languages(documents(spark, enumerate(texts)), model)
    assert rows(predictions, "doc_id", "lang_pred") == list(
        enumerate(["bb", "bb", "aa", "aa"])
    )


def test_cosine_and_score_match_dense_tfidf_for_predicted_language(spark):
    def get_term_frequencies(text: str) -> dict[int, int]:
        return dict(zip(*next(count_ngrams(pa.array([text])))))

    script_labels = enumerate([(PLAIN, "aa"), (LATIN, "bb")] * 20)
    train_rows = [
        (n, generate_text_from_syllables(script, n), lang)
        for n, (script, lang) in script_labels
    ]
    model = fit_language_model(table(spark, LABELLED_DOCS_SCHEMA, train_rows))
    doc_freq = Counter(
        dimension
        for _, text, _ in train_rows
        for dimension in get_term_frequencies(text)
    )
    texts = [
        f"{generate_text_from_syllables(PLAIN, n, n)} {generate_text_from_syllables(LATIN, n, 200 - n)}"
        for n in range(201)
    ]
    n_overridden = 0
    for row in identify_languages(documents(spark, enumerate(texts)), model).collect():
        vector = np.zeros(language.DIMENSIONS)
        counts = get_term_frequencies(texts[row.doc_id])
        for index, count in counts.items():
            vector[index] = (1 + math.log(count)) * (
                1 + math.log((1 + len(train_rows)) / (1 + doc_freq[index]))
            )
        cosines = vector @ model.centroids / np.linalg.norm(vector)
        pred_index = np.where(
            np.array(model.languages) == row.lang_pred, cosines, -1
        ).argmax()
        cosine_bound = np.linalg.norm(
            np.sort(model.centroids[:, pred_index])[-len(counts) :]
        )
        assert row.cosine == pytest.approx(cosines[pred_index], 1e-4)
        assert row.score == pytest.approx(cosines[pred_index] / cosine_bound, 1e-4)
        assert cosines[pred_index] > language.RUNNER_UP_RATIO * cosines.max()
        n_overridden += pred_index != cosines.argmax()
    assert n_overridden


def test_ties_resolve_to_first_centroid(spark, model):
    tied_model = language.LanguageModel(
        model.idf, model.centroids[:, [0, 0]], ["zz", "aa"]
    )
    assert (
        identify_languages(
            documents(spark, [(1, generate_text_from_syllables(PLAIN, 1))]), tied_model
        ).first()[1]
        == "zz"
    )


def test_learns_language_from_one_heavily_duplicated_row(spark):
    docs = table(
        spark,
        LABELLED_DOCS_SCHEMA,
        [(1, generate_text_from_syllables(GREEK, 1), "bb")] * 5000,
    )
    predictions = identify_languages(
        docs, fit_language_model(docs, sample_per_language=2)
    )
    assert rows(predictions.distinct(), "lang_pred", "rejected") == [("bb", False)]


def test_handles_missing_labels_and_empty_input(spark, model):
    empty_model = fit_language_model(
        table(spark, LABELLED_DOCS_SCHEMA, [(1, "text", None)])
    )
    predictions = identify_languages(documents(spark, [(1, "text")]), empty_model)
    assert rows(predictions, "lang_pred", "score", "rejected") == [("und", 0, True)]
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_held_out_predictions_are_accurate_without_label_leakage(spark, sample, inputs):
    true_labels = dict(read_sample_rows(sample, "documents", "doc_id", "lang"))
    predictions = rows(queries.language_predictions(spark, str(sample)))
    is_correct = [
        true_labels[doc_id] == lang
        for doc_id, is_held_out, lang, *_ in predictions
        if is_held_out
    ]
    assert len(is_correct) > 200 and sum(is_correct) > 0.99 * len(is_correct)
    assert sum(row[-1] for row in predictions) < 0.005 * len(predictions)

    spark.read.parquet(f"{sample}/documents.parquet").selectExpr(
        "doc_id", "text", "if(crc32(string(doc_id)) % 4 = 2, 'wrong', lang) AS lang"
    ).write.parquet(f"{inputs}/documents.parquet")
    assert rows(queries.language_predictions(spark, str(inputs))) == predictions

"""Toxicity scoring with a learned lexicon, fuzzy matching and context weighting.

Training on labels selects the lexicon terms, weights each term per edit distance, and fits the
mapping from a text's hits to a probability. `levenshtein` matches words and `abuse_context` scores
hits.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayledger.llm.abuse_context import Lexicon, find_hits, split_words
from stayledger.llm.frames import (
    SaveFunction,
    broadcast_if_small,
    draw,
    sample_prefilter,
    scratch,
    text_or_empty,
    get_column_type,
)
from stayledger.llm.levenshtein import LexiconTrie
from stayledger.llm.shingles import compute_shingle_sets
from stayledger.llm.tasks import Batches, map_batches, slice_batches

MIN_PRECISION = 0.75
# Word lists are sent to every task. Exceeding this limit fails the fit instead of truncating.
MAX_LEXICON_CHARACTERS = 2_000_000
# Each additional edit multiplies the prior probability that a match is abusive by this factor.
EDIT_DISCOUNT = 0.9
# Prior intercept and two coefficients for `_feature_columns`, used as is when there are no labels.
PRIOR_COEFFICIENTS = (-4.0, 2.0, 2.0)


class ToxicityModel(NamedTuple):
    """A lexicon and the logistic regression coefficients that map its hits to a probability."""

    lexicon: Lexicon
    coefficients: Sequence[float] = PRIOR_COEFFICIENTS


def max_edit_distance(term: str) -> int:
    """Return the allowed edit distance, which is lower for short terms to limit false matches."""
    return (len(term) >= 4) + (len(term) >= 7)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    seed_terms: Sequence[str] = (),
    sample_size: int = 30_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit a model on the full texts of at most `sample_size` labelled ids, sampled by hash.

    `labels` has the id column and a 0/1 label. A word becomes a term if it is significantly
    overrepresented in toxic texts, alone or pooled with its spelling variants. Lowercase
    `seed_terms` are always included. Exact duplicates and most near-duplicates count once.

    Null ids, labels and texts are ignored. An id with conflicting labels is treated as toxic. With
    no usable rows, the model has only the seed terms and the prior coefficients.
    """
    toxic = F.max(F.col(label_column).cast("int")).alias("toxic")
    doc_labels = labels.groupBy(F.col(id_column).alias("doc_id")).agg(toxic).dropna()
    texts = docs.select(
        F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")
    ).dropna()
    with scratch(docs.sparkSession) as save:
        prefiltered = doc_labels.filter(
            sample_prefilter(draw("doc_id"), doc_labels.count(), sample_size)
        )
        sampled_labels = save(
            prefiltered.orderBy(draw("doc_id"), "doc_id").limit(sample_size)
        )
        sample = save(
            _deduplicate_by_minhash(
                texts.join(broadcast_if_small(sampled_labels), "doc_id")
            )
        )
        lexicon = _fit_lexicon(save(_build_vocabulary(sample)), seed_terms, save)
        # Reapply the limit: multiple texts with the same id can push the sample past `sample_size`.
        hits = _find_lexicon_hits(sample, "toxic", lexicon).select(
            "toxic", "n_words", "abuse"
        )
        hits = hits.orderBy(F.xxhash64(*hits.columns)).limit(sample_size)
        training_rows = hits.select("toxic", *_feature_columns()).collect()
    return ToxicityModel(
        lexicon, _fit_logistic(np.array(training_rows, np.float64).reshape(-1, 4))
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Score the full text of each document, without a shuffle.

    Returns `doc_id`, `score` (0 to 1), `n_words` and `hits`. Each hit has its word `position`, the
    `word` as parsed, its context `score` and an `is_mention` flag for terms that are only mentioned.

    Produces one output row per input row, including null and duplicate ids. Null or empty texts
    score the same as texts with no hits, and long texts are never truncated. Other columns are
    ignored, and empty input gives empty output.
    """
    texts = docs.select(
        F.col(id_column).alias("doc_id"), text_or_empty(text_column).alias("text")
    )
    log_odds = sum(
        weight * feature
        for weight, feature in zip(model.coefficients, _feature_columns())
    )
    score = (1 / (1 + F.exp(-log_odds))).alias("score")
    return _find_lexicon_hits(texts, "doc_id", model.lexicon).select(
        "doc_id", score, "n_words", "hits"
    )


def _feature_columns() -> list[Column]:
    """Return the intercept and the log-scaled abuse score, in total and per hundred words."""
    density = 100 * F.col("abuse") / (F.col("n_words") + 20)
    return [F.lit(1.0), F.log1p("abuse"), F.log1p(density)]


def _find_lexicon_hits(texts: DataFrame, key: str, lexicon: Lexicon) -> DataFrame:
    """Return the `key` column with each text's `n_words`, `hits` and total hit score `abuse`."""
    schema = (
        f"{key} {get_column_type(texts, key)}, n_words long, abuse double, "
        "hits array<struct<position: long, word: string, score: double, is_mention: boolean>>"
    )
    broadcast_lexicon = texts.sparkSession.sparkContext.broadcast(lexicon)
    return map_batches(
        texts, _find_hits_in_batches, schema, key=key, lexicon=broadcast_lexicon
    )


def _find_hits_in_batches(
    batches: Batches, key: str, lexicon: Broadcast[Lexicon]
) -> Batches:
    for batch in slice_batches(batches):
        words = split_words(batch["text"])
        hits = find_hits(words, lexicon.value)
        matched_words = pa.array(
            [words.spellings[code] for code in words.codes[hits.word]], "string"
        )
        hit_structs = pa.StructArray.from_arrays(
            [
                hits.word - words.offsets[hits.text],
                matched_words,
                hits.score,
                hits.is_mention,
            ],
            ["position", "word", "score", "is_mention"],
        )
        hit_offsets = hits.word.searchsorted(words.offsets).astype(np.int32)
        yield pa.record_batch(
            {
                key: batch[key],
                "n_words": np.diff(words.offsets),
                "abuse": np.bincount(hits.text, hits.score, len(batch)).astype(
                    np.float64
                ),
                "hits": pa.ListArray.from_arrays(hit_offsets, hit_structs),
            }
        )


def _deduplicate_by_minhash(labelled_texts: DataFrame) -> DataFrame:
    """Keep one text per MinHash and label, so rare words in duplicated texts don't become terms."""
    hashed_texts = map_batches(
        labelled_texts, _compute_minhash_batches, "family long, toxic int, text string"
    )
    return (
        hashed_texts.groupBy("family", "toxic")
        .agg(F.min("text").alias("text"))
        .drop("family")
    )


def _compute_minhash_batches(batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        minhashes = [
            shingles[0] if len(shingles) else 0
            for shingles in compute_shingle_sets(batch["text"], 3)
        ]
        columns = [pa.array(minhashes, pa.int64()), batch["toxic"], batch["text"]]
        yield pa.record_batch(columns, names=["family", "toxic", "text"])


def _build_vocabulary(sample: DataFrame) -> DataFrame:
    """Return each `word` with its `toxic` and `clean` document frequencies and total `uses`."""
    counts = map_batches(
        sample, _count_words, "word string, toxic long, clean long, uses long"
    )
    return counts.groupBy("word").agg(
        *(F.sum(name).alias(name) for name in counts.columns[1:])
    )


def _count_words(batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        words = split_words(batch["text"])
        if not (n_distinct := len(words.spellings)):
            continue
        row_indices = np.repeat(np.arange(len(batch)), np.diff(words.offsets))
        pair_keys, _ = np.unique(
            row_indices * n_distinct + words.codes, return_counts=True
        )
        text_indices, word_codes = np.divmod(pair_keys, n_distinct)
        is_toxic = batch["toxic"].to_numpy()[text_indices] > 0
        yield pa.record_batch(
            {
                "word": words.spellings,
                "toxic": np.bincount(word_codes[is_toxic], minlength=n_distinct),
                "clean": np.bincount(word_codes[~is_toxic], minlength=n_distinct),
                "uses": np.bincount(words.codes),
            }
        )


def _log_likelihood_ratio(toxic: Column, clean: Column, base_rate: float) -> Column:
    """Return the log-likelihood ratio against `base_rate`, or null if precision is too low."""
    rate = toxic / (toxic + clean)
    clean_llr = F.when(
        clean > 0, clean * F.log((1 - rate) / (1 - base_rate))
    ).otherwise(0)
    is_precise = rate >= base_rate + MIN_PRECISION * (1 - base_rate)
    return F.when(is_precise, toxic * F.log(rate / base_rate) + clean_llr)


def _fit_lexicon(
    words: DataFrame, seed_terms: Sequence[str], save: SaveFunction
) -> Lexicon:
    toxic, clean = F.col("toxic"), F.col("clean")
    n_words, n_toxic, n_clean = words.agg(
        F.count("*"), F.sum(toxic), F.sum(clean)
    ).first()
    base_rate = (1 + (n_toxic or 0)) / (2 + (n_toxic or 0) + (n_clean or 0))
    is_candidate = _log_likelihood_ratio(toxic, clean, base_rate).isNotNull() & (
        F.col("uses") > 1
    )
    candidates = sorted(
        {*seed_terms, *_collect_distinct_words(words.filter(is_candidate), "word")}
    )
    schema = "word string, toxic long, clean long, term string, edits long"
    neighbors = save(
        map_batches(words, _find_neighbors_in_batches, schema, terms=candidates)
    )

    # The threshold grows with vocabulary size, so only about one word overall passes by chance.
    term_window = Window.partitionBy("term").orderBy("edits")
    pooled_llr = _log_likelihood_ratio(
        F.sum(toxic).over(term_window), F.sum(clean).over(term_window), base_rate
    )
    significant = neighbors.withColumn("pooled", pooled_llr).filter(
        F.col("pooled") > math.log(2 + n_words)
    )
    terms = sorted({*seed_terms, *_collect_distinct_words(significant, "term")})

    # Fuzzy matches seen only once stay in the counts as a proxy for unseen variants.
    neighbors = neighbors.filter(F.col("term").isin(terms))
    is_benign = (F.col("edits") > 0) & (clean > 1) & (clean > toxic)
    counts_by_distance = (
        neighbors.filter(~is_benign).groupBy("term", "edits").sum("toxic", "clean")
    )
    counts = {
        (term, edits): label_counts
        for term, edits, *label_counts in counts_by_distance.collect()
    }
    weights = {term: _compute_term_weights(term, counts) for term in terms}
    return Lexicon(
        weights, frozenset(_collect_distinct_words(neighbors.filter(is_benign), "word"))
    )


def _collect_distinct_words(df: DataFrame, column: str) -> list[str]:
    """Collect a column's distinct words to the driver, after checking their total size."""
    words = df.select(column).distinct()
    size = words.agg(F.sum(F.length(column))).first()[0] or 0
    if size > MAX_LEXICON_CHARACTERS:
        raise ValueError(
            f"A word list of {size} characters is too large; lower sample_size"
        )
    return [word for (word,) in words.collect()]


def _compute_term_weights(
    term: str, counts: dict[tuple[str, int], list[int]]
) -> list[float]:
    """Return a weight from 0 to 1 per edit distance: the margin of toxic over clean texts.

    The toxic rate at each distance, scaled by `EDIT_DISCOUNT`, is the prior for the next.
    """
    weights, prior = [], 1.0
    for edits in range(max_edit_distance(term) + 1):
        toxic, clean = counts.get((term, edits), (0, 0))
        toxic_rate = (toxic + prior) / (toxic + clean + 1)
        weights.append(max(2 * toxic_rate - 1, 0.0))
        prior = EDIT_DISCOUNT * toxic_rate
    return weights


def _find_neighbors_in_batches(batches: Batches, terms: list[str]) -> Batches:
    trie = LexiconTrie({term: max_edit_distance(term) for term in terms})
    for batch in batches:
        word_to_row = {word: row for row, word in enumerate(batch["word"].to_pylist())}
        if matches := list(trie.search(list(word_to_row))):
            words, term_indices, edits = zip(*matches)
            rows = batch.select(["word", "toxic", "clean"]).take(
                [word_to_row[word] for word in words]
            )
            rows = rows.append_column(
                "term", pa.array([terms[index] for index in term_indices])
            )
            yield rows.append_column("edits", pa.array(edits))


def _fit_logistic(rows: np.ndarray) -> list[float]:
    """Fit a logistic regression of the first column on the rest, regularized towards the prior."""
    labels = rows[:, 0] > 0
    features = rows[:, 1:]
    prior = np.array(PRIOR_COEFFICIENTS)
    weights = prior.copy()
    for _ in range(50):
        probabilities = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (labels - probabilities) - (weights - prior)
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        weights += step / max(1, np.abs(step).max())
    return weights.tolist()

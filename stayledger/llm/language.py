"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. Each
language's vectors are clustered with spherical k-means (Dhillon and Modha, 2001), so different
scripts, registers and text lengths can each have their own centroid.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.algorithms.ranking import top_k_per_key
from stayledger.functions.barriers import with_pushdown_barrier
from stayledger.functions.text import lookup_value
from stayledger.llm.characters import alphabet, to_lowercase_code_points
from stayledger.llm.frames import draw, sample_prefilter, scratch
from stayledger.llm.tasks import (
    Batches,
    map_batches,
    map_column,
    map_groups,
    slice_batches,
)

UNDETERMINED_LANGUAGE = "und"
MAX_DISTANCE = 0.75
MAX_NGRAM_LENGTH = 3
HASH_BITS = 16
DIMENSIONS = 1 << HASH_BITS
# Each centroid takes 256 KB, so this caps the broadcast model at 256 MB.
MAX_CENTROIDS = 1024
KMEANS_ITERATIONS = 10
# A text may be multilingual if another language exceeds this fraction of the top cosine similarity.
RUNNER_UP_RATIO = 0.7
PASSAGE_CHARACTERS = 80
CHARACTERS_PER_SLICE = 1 << 17
SPACE = np.uint32(0x20)
HASH_FACTOR = np.uint32(0x9E3779B1)

# A sparse vector, as the indices and values of its nonzero entries.
Sparse = tuple[np.ndarray, np.ndarray]


class LanguageModel:
    """IDF weights, a `centroids` matrix with one column per cluster, and each cluster's language."""

    def __init__(
        self, idf: np.ndarray, centroids: np.ndarray, languages: list[str]
    ) -> None:
        self.idf, self.languages = idf, languages
        self.centroids = np.ascontiguousarray(centroids, np.float32)

    @cached_property
    def _best_cosines(self) -> np.ndarray:
        """Upper bounds on cosine similarity per centroid; row k is for k + 1 distinct n-grams."""
        return np.sqrt(np.cumsum(np.sort(self.centroids**2, axis=0)[::-1], axis=0))

    @cached_property
    def _language_numbers(self) -> np.ndarray:
        return np.unique(self.languages, return_inverse=True)[1]

    def classify(
        self, counts: Sparse, text: pa.StringScalar
    ) -> tuple[int, float, float]:
        """Return the predicted centroid index, its cosine similarity and the normalized score.

        The score is the similarity divided by its upper bound. If a second language is also close,
        the language is chosen by a weighted vote over the text's passages.
        """
        cosines = self._cosines(counts)
        language_ids = self._language_numbers
        best = nearest = cosines.argmax()
        if (
            cosines[language_ids != language_ids[nearest]]
            > RUNNER_UP_RATIO * cosines[nearest]
        ).any():
            best = np.lexsort([-cosines, -self._votes(text)[language_ids]])[0]
        score = cosines[best] / self._best_cosines[len(counts[0]) - 1, best]
        return int(best), min(float(cosines[best]), 1.0), min(float(score), 1.0)

    def _cosines(self, counts: Sparse) -> np.ndarray:
        indices, weights = _tfidf_unit_vector(counts, self.idf)
        return weights @ self.centroids.take(indices, axis=0)

    def _votes(self, text: pa.StringScalar) -> np.ndarray:
        """Tally each passage's vote for its nearest language, weighted by its n-gram count."""
        full_text = text.as_buffer().to_pybytes().decode(errors="replace")
        step = PASSAGE_CHARACTERS
        passages = [
            full_text[start : start + step] for start in range(0, len(full_text), step)
        ]
        votes = np.zeros(len(self.languages))
        for counts in _iter_ngram_counts([pa.record_batch({"text": passages})]):
            if len(counts[0]):
                votes[self._language_numbers[self._cosines(counts).argmax()]] += counts[
                    1
                ].sum()
        return votes


def fit_language_model(
    docs: DataFrame,
    *,
    centroids_per_language: int = 4,
    sample_per_language: int = 1000,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Fit a model on the rows that have a language label and at least one letter.

    Document frequencies are computed over all of these rows. Centroids are fitted on a hash-based
    sample of at most `sample_per_language` full texts per language. A cluster that mostly matches
    texts of another language is treated as label noise and relabelled with that language. If there
    are no usable rows, the returned model is empty.
    """
    labelled = docs.select(
        F.col(language_column).cast("string").alias("lang"),
        _blank_if_no_letters(text_column).alias("text"),
        draw(id_column, text_column).alias("draw"),
    ).filter("lang IS NOT NULL AND text != ''")
    max_languages = MAX_CENTROIDS // centroids_per_language
    totals = labelled.groupBy("lang").agg(F.count("*"), F.approx_count_distinct("draw"))
    language_counts = totals.limit(max_languages + 1).collect()
    if len(language_counts) > max_languages:
        raise ValueError(
            f"More than {max_languages} languages; use fewer centroids for each"
        )
    if not language_counts:
        return LanguageModel(np.ones(DIMENSIONS), np.zeros((DIMENSIONS, 0)), [])
    idf = _compute_idf(labelled, sum(n_rows for _, n_rows, _ in language_counts))

    distinct_count = lookup_value(
        F.col("lang"), {lang: n_distinct for lang, _, n_distinct in language_counts}
    )
    candidates = labelled.filter(
        sample_prefilter(F.col("draw"), distinct_count, sample_per_language)
    )
    with scratch(docs.sparkSession) as save:
        sample = save(
            top_k_per_key(
                candidates.distinct(), ["lang"], ["draw"], sample_per_language
            )
        )
        schema = "lang string, cluster long, centroid array<float>"
        fitted = map_groups(
            sample,
            ["lang"],
            _cluster_language,
            schema,
            idf=idf,
            n_clusters=centroids_per_language,
        )
        fitted = fitted.toArrow().sort_by(
            [("lang", "ascending"), ("cluster", "ascending")]
        )
        centroids = (
            fitted["centroid"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, DIMENSIONS)
        )
        return _relabel_centroids(
            LanguageModel(idf, centroids.T, fitted["lang"].to_pylist()), sample
        )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    max_distance: float = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Predict the language of each document, without a shuffle.

    Returns `doc_id`, `lang_pred`, `score`, `cosine` and `rejected`. The prediction is the language
    of the nearest centroid or, if several languages are close, the winner of a vote over the text's
    passages. `cosine` is the similarity to that language's nearest centroid. Short texts cannot be
    very similar to any centroid, so `score` normalizes the cosine by the maximum possible for the
    text's number of n-grams. A text is rejected if its distance, 1 - score, exceeds `max_distance`.

    Each input row yields one output row, even if its id is null or duplicated. A text that is null
    or has no letters is labelled `und`, scored 0 and rejected, as is every text if the model is
    empty. Long texts are not truncated. Ties go to the first centroid. Other columns are ignored,
    and empty input yields empty output.
    """
    nearest = _nearest_centroid(docs.sparkSession, text_column, model)
    predictions = docs.select(
        F.col(id_column).alias("doc_id"), with_pushdown_barrier(nearest=nearest)
    )
    languages = F.array(*map(F.lit, [UNDETERMINED_LANGUAGE, *model.languages]))
    return predictions.select(
        "doc_id",
        F.get(languages, F.col("nearest.centroid") + 1).alias("lang_pred"),
        "nearest.score",
        "nearest.cosine",
        _is_rejected(F.col("nearest"), max_distance).alias("rejected"),
    )


def drop_rejected(
    docs: DataFrame,
    model: LanguageModel,
    *,
    max_distance: float = MAX_DISTANCE,
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that `identify_languages` would reject, preserving all columns.

    Each row is classified by its own text, regardless of its id. The filter runs map-side, so there
    is no shuffle and only the model is broadcast, no matter how many rows are rejected.
    """
    nearest = _nearest_centroid(docs.sparkSession, text_column, model)
    return docs.filter(~_is_rejected(nearest, max_distance))


def count_ngrams(texts: pa.Array) -> Iterator[Sparse]:
    """Count each text's hashed n-grams after lowercasing and collapsing non-letters to one space."""
    code_points, offsets = to_lowercase_code_points(texts)
    is_letter = alphabet().is_letter.take(code_points)
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = True
    key_dtype = np.uint32 if len(texts) < 1 << 32 - HASH_BITS else np.uint64
    base_keys = np.arange(len(texts) + 1, dtype=key_dtype) << HASH_BITS
    text_keys = np.repeat(base_keys[:-1], np.diff(offsets))[keep_mask]
    code_points = np.where(is_letter, code_points, SPACE)[keep_mask]

    keys = []
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for last_idx in range(MAX_NGRAM_LENGTH):
        hashes = (
            (hashes[:-1] ^ hashes[:-1] >> 15) + code_points[last_idx:]
        ) * HASH_FACTOR
        counts = (
            text_keys[last_idx:] == text_keys[: len(hashes)]
            if last_idx
            else code_points != SPACE
        )
        keys.append((text_keys[last_idx:] | hashes >> 32 - HASH_BITS)[counts])
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    split_points = keys.searchsorted(base_keys[1:-1])
    return zip(
        np.split((keys % DIMENSIONS).astype(np.intp), split_points),
        np.split(counts, split_points),
    )


def _blank_if_no_letters(column: str) -> Column:
    return F.when(F.col(column).rlike(r"\p{L}"), F.col(column)).otherwise("")


def _iter_ngram_counts(batches: Batches) -> Iterator[Sparse]:
    for batch in slice_batches(batches, CHARACTERS_PER_SLICE):
        yield from count_ngrams(batch["text"])


def _tfidf_unit_vector(counts: Sparse, idf: np.ndarray) -> Sparse:
    indices, frequencies = counts
    weights = (1 + np.log(frequencies, dtype=np.float32)) * idf.take(indices)
    return indices, weights / np.sqrt(weights @ weights)


def _compute_idf(labelled: DataFrame, n_docs: int) -> np.ndarray:
    partial_counts = map_batches(
        labelled.select("text"), _count_document_frequencies, "dimension long, n long"
    )
    totals = partial_counts.groupBy("dimension").agg(F.sum("n").alias("n")).toArrow()
    doc_freqs = np.zeros(DIMENSIONS)
    doc_freqs[totals["dimension"].to_numpy()] = totals["n"].to_numpy()
    return (1 + np.log((1 + n_docs) / (1 + doc_freqs))).astype(np.float32)


def _count_document_frequencies(batches: Batches) -> Batches:
    doc_freqs = np.zeros(DIMENSIONS, np.int64)
    for indices, _ in _iter_ngram_counts(batches):
        doc_freqs[indices] += 1
    yield pa.record_batch(
        {"dimension": np.flatnonzero(doc_freqs), "n": doc_freqs[doc_freqs > 0]}
    )


def _cluster_language(sample: pa.Table, idf: np.ndarray, n_clusters: int) -> pa.Table:
    batches = sample.sort_by("rank").to_batches()
    vectors = [
        _tfidf_unit_vector(counts, idf) for counts in _iter_ngram_counts(batches)
    ]
    # The sample is in random order, so its first texts serve as the initial centroids.
    assignments = range(n_clusters)
    for _ in range(KMEANS_ITERATIONS):
        sums = np.zeros((DIMENSIONS, n_clusters), np.float32)
        for (indices, weights), cluster in zip(vectors, assignments):
            sums[indices, cluster] += weights
        norms = np.linalg.norm(sums, axis=0)
        centroids = np.ascontiguousarray(sums[:, norms > 0] / norms[norms > 0])
        assignments = [
            (weights @ centroids.take(idx, axis=0)).argmax() for idx, weights in vectors
        ]
    return pa.table(
        {
            "lang": pa.repeat(sample["lang"][0], centroids.shape[1]),
            "cluster": np.arange(centroids.shape[1]),
            "centroid": pa.array(list(centroids.T), pa.list_(pa.float32())),
        }
    )


def _relabel_centroids(model: LanguageModel, sample: DataFrame) -> LanguageModel:
    """Relabel each centroid by majority vote of its sample texts; ties favour the current label."""
    centroid = _nearest_centroid(sample.sparkSession, "text", model)["centroid"]
    votes = (
        sample.withColumn("centroid", centroid)
        .groupBy("centroid", "lang")
        .count()
        .collect()
    )
    ascending_votes = sorted(
        (n, lang == model.languages[idx], lang, idx) for idx, lang, n in votes
    )
    majority_labels = {idx: lang for *_, lang, idx in ascending_votes}
    languages = [
        majority_labels.get(idx, current_label)
        for idx, current_label in enumerate(model.languages)
    ]
    return LanguageModel(model.idf, model.centroids, languages)


def _nearest_centroid(
    spark: SparkSession, text_column: str, model: LanguageModel
) -> Column:
    """Return a struct column of the predicted `centroid` index (-1 if none), `cosine` and `score`."""
    schema = "struct<centroid: int, cosine: double, score: double>"
    broadcast_model = spark.sparkContext.broadcast(model)
    return map_column(
        spark,
        _blank_if_no_letters(text_column),
        _classify,
        schema,
        model=broadcast_model,
    )


def _is_rejected(nearest: Column, max_distance: float) -> Column:
    return (nearest["centroid"] < 0) | (1 - nearest["score"] > max_distance)


def _classify(
    arrays: Iterable[pa.Array], model: Broadcast[LanguageModel]
) -> Iterator[pa.Array]:
    classifier = model.value
    for texts in arrays:
        predictions = [
            (
                classifier.classify(counts, text)
                if len(counts[0]) and classifier.languages
                else (-1, 0, 0)
            )
            for counts, text in zip(
                _iter_ngram_counts([pa.record_batch({"text": texts})]), texts
            )
        ]
        centroid, cosine, score = np.array(predictions, np.float64).reshape(-1, 3).T
        fields = [centroid.astype(np.int32), cosine, score]
        yield pa.StructArray.from_arrays(fields, ["centroid", "cosine", "score"])

"""License detection using MinHash over sliding windows, verified by exact shingle containment.

Uses only built-in Spark functions. A notice is a tiny part of a document, so documents are hashed
in small overlapping windows, where even a three-word notice is a significant fraction.

Each band is a single MinHash value, which gives a recall guarantee regardless of where the shared
shingles occur. Suppose a document has k of a template's n shingles, with k / n >= c. They fall in
at most k windows of w shingles. If the minimum hash over these windows and the template belongs to
a shared shingle, its window collides with the template. This has probability at least
k / (k w + n - k) >= c / (c w + 1 - c). `min_bands_required` derives the band count from this bound.

Containment is verified in the spans that overlap a colliding window. Spans are 1.5 times the
template length with a stride of a quarter of that length, so license text that has grown by up to
25% fits within one span, while shingles scattered across a document do not produce a match.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.functions.barriers import with_pushdown_barrier, evaluate_once
from stayledger.llm.frames import broadcast_if_small, saved, text_or_empty
from stayledger.llm.license_templates import LicenseTemplate, build_standard_templates

# Keeps versions such as `2.1` or `MIT-0` as a single word, but drops a trailing `.0`.
WORD_PATTERN = r"([\p{L}\p{N}]++(?:(?:-|\.(?!0\b))\p{N}++)*+)(?:\.0\b)?"
SHINGLE_WORDS = 3
# Measured in shingles.
WINDOW, STRIDE = 8, 7
# Templates are embedded in the query plan as a literal, so their total size is capped.
MAX_TEMPLATE_CHARACTERS = 5_000_000
CATALOG_TYPE = "array<struct<license: string, length: int, shingles: array<long>, required: array<long>>>"


def min_bands_required(min_containment: float, max_miss_probability: float) -> int:
    """Return the fewest bands that keep the false negative rate within `max_miss_probability`."""
    collision_probability = min_containment / (
        min_containment * WINDOW + 1 - min_containment
    )
    return math.ceil(
        math.log(max_miss_probability) / math.log(1 - collision_probability)
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | DataFrame | None = None,
    *,
    min_containment: float = 0.8,
    max_miss_probability: float = 1e-4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Find templates with at least `min_containment` of their shingles in one span of a document.

    `templates` is a list or DataFrame of `license`, `wording` and optional `required` phrases, and
    defaults to `build_standard_templates()`. Wordings and phrases need at least three words.
    Matching ignores case and most punctuation.

    Returns `doc_id`, the best `license` and its `containment` (null if nothing matches), all
    `licenses`, and the `matches`, best first. Each match has `license`, `containment`, `n_shared`
    (the shared shingle count) and `first_word` (the position of the first shared shingle). A match
    is dropped if its shingles are a subset of a better match's, e.g. version 2 of a license when
    version 3 matches. Matches are ranked by shared minus missing shingles, then by license name.

    Each input row produces one output row, even with a null or duplicate id. Null texts and texts
    under three words have no matches, and long texts are never truncated. Other columns are
    ignored, and empty input produces empty output.
    """
    if not (0 < min_containment <= 1 and 0 < max_miss_probability < 1):
        raise ValueError(
            "min_containment and max_miss_probability must lie between 0 and 1"
        )
    spark = docs.sparkSession
    catalog = _build_catalog(
        spark, build_standard_templates() if templates is None else templates
    )
    bands = F.sequence(
        F.lit(1), F.lit(min_bands_required(min_containment, max_miss_probability))
    )
    texts = docs.select(
        F.col(id_column).alias("doc_id"), text_or_empty(text_column).alias("text")
    )
    candidates = saved(
        _compute_window_bands(texts, bands)
        .join(
            broadcast_if_small(saved(_compute_template_bands(spark, catalog, bands))),
            "minhash",
        )
        .groupBy(F.col("doc_id").alias("retrieved_id"))
        .agg(F.collect_set(F.struct("template", "first")).alias("candidates"))
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col("retrieved_id"))
    shingles = F.when(F.col("candidates").isNotNull(), _shingle_hashes(F.col("text")))
    best_match = F.get("matches", 0)
    return (
        texts.join(broadcast_if_small(candidates, "candidates"), join_condition, "left")
        .select("doc_id", "candidates", with_pushdown_barrier(shingles=shingles))
        .select(
            "doc_id",
            with_pushdown_barrier(
                verified=_verify_candidates(catalog, min_containment)
            ),
        )
        .select(
            "doc_id",
            with_pushdown_barrier(matches=_deduplicate_matches(F.col("verified"))),
        )
        .select(
            "doc_id",
            best_match["license"].alias("license"),
            best_match["containment"].alias("containment"),
            F.array_distinct("matches.license").alias("licenses"),
            "matches",
        )
    )


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 1)


def _hash_shingle(words: Column, start: Column) -> Column:
    return F.xxhash64(
        *(F.get(words, start + offset) for offset in range(SHINGLE_WORDS))
    )


def _shingle_hashes(text: Column) -> Column:
    """Return the hash of every shingle in `text`, in order."""

    def hash_shingles(words: Column) -> Column:
        start_words = F.slice(
            words, 1, F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(0))
        )
        return F.transform(start_words, lambda _, start: _hash_shingle(words, start))

    return evaluate_once(_words(text), hash_shingles)


def _span_stride_and_length(template_length: Column) -> tuple[Column, Column]:
    """Return the span stride and span length for a template of `template_length` shingles."""
    stride = F.ceil(template_length / 4).cast("int")
    return stride, template_length + 2 * stride - 1


def _overlapping_span_starts(window_start: Column, template_length: Column) -> Column:
    """Return the start positions of the spans that overlap the window at `window_start`."""
    stride, span_length = _span_stride_and_length(template_length)
    first_span_start = (
        F.ceil(F.greatest(window_start - span_length + 1, F.lit(0)) / stride).cast(
            "int"
        )
        * stride
    )
    return F.sequence(first_span_start, window_start + WINDOW - 1, stride)


def _collect_templates(
    templates: Sequence[LicenseTemplate] | DataFrame,
) -> list[LicenseTemplate]:
    """Return the templates as a list, checking a DataFrame's size before collecting it."""
    if isinstance(templates, DataFrame):
        templates_df = templates.select(
            *(name for name in LicenseTemplate._fields if name in templates.columns)
        )
        size, fetch_rows = (
            templates_df.agg(F.sum(F.length(F.to_json(F.struct("*"))))).first()[0],
            templates_df.collect,
        )
    else:
        size, fetch_rows = len(json.dumps(list(templates))), lambda: templates
    if (size or 0) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"Templates may have {MAX_TEMPLATE_CHARACTERS} characters in all"
        )
    return [LicenseTemplate(*row) for row in fetch_rows()]


def _build_catalog(
    spark: SparkSession, templates: Sequence[LicenseTemplate] | DataFrame
) -> Column:
    """Build a constant `CATALOG_TYPE` array holding the distinct shingles of each template."""

    def build_entry(template: Column) -> Column:
        shingles = _shingle_hashes(template["wording"])
        return F.struct(
            template["license"].alias("license"),
            F.size(shingles).alias("length"),
            F.array_distinct(shingles).alias("shingles"),
            F.flatten(F.transform(template["required"], _shingle_hashes)).alias(
                "required"
            ),
        )

    def is_valid_template(template: Column) -> Column:
        def is_valid_phrase(phrase: Column) -> Column:
            missing_shingles = F.array_except(
                _shingle_hashes(phrase), _shingle_hashes(template["wording"])
            )
            return (F.size(_shingle_hashes(phrase)) > 0) & (
                F.size(missing_shingles) == 0
            )

        return F.forall(
            F.array_append(template["required"], template["wording"]), is_valid_phrase
        )

    records = [
        template._replace(required=template.required or ())._asdict()
        for template in _collect_templates(templates)
    ]
    schema = "array<struct<license: string, wording: string, required: array<string>>>"
    template_array = F.from_json(F.lit(json.dumps(records)), schema)
    result_columns = F.to_json(F.transform(template_array, build_entry)), F.forall(
        template_array, is_valid_template
    )
    catalog_json, all_valid = spark.range(1).select(*result_columns).first()
    if not all_valid:
        raise ValueError(
            f"Wordings need {SHINGLE_WORDS} words or more, and so do the phrases required of them"
        )
    return F.from_json(F.lit(catalog_json), CATALOG_TYPE)


def _compute_template_bands(
    spark: SparkSession, catalog: Column, bands: Column
) -> DataFrame:
    hashes = F.transform("entry.shingles", lambda shingle: F.xxhash64("band", shingle))
    return (
        spark.range(1)
        .select(F.posexplode(catalog).alias("template", "entry"))
        .withColumn("band", F.explode(bands))
        .select("template", F.array_min(hashes).alias("minhash"))
    )


def _compute_window_bands(texts: DataFrame, bands: Column) -> DataFrame:
    """Compute a MinHash per window and band. Shingles are columns to allow whole-stage codegen."""
    words = F.col("words")
    last_shingle_start = F.size("words") - SHINGLE_WORDS
    shingles = {
        f"shingle_{offset}": _hash_shingle(
            words, F.least(F.col("first") + offset, last_shingle_start)
        )
        for offset in range(WINDOW)
    }
    minhash = F.least(*(F.xxhash64("band", name) for name in shingles))
    return (
        texts.select("doc_id", with_pushdown_barrier(words=_words(F.col("text"))))
        .filter(last_shingle_start >= 0)
        .withColumn(
            "first", F.explode(F.sequence(F.lit(0), last_shingle_start, F.lit(STRIDE)))
        )
        .select(
            "doc_id",
            "first",
            *(shingle.alias(name) for name, shingle in shingles.items()),
        )
        .withColumn("band", F.explode(bands))
        .select("doc_id", "first", minhash.alias("minhash"))
    )


def _verify_candidates(catalog: Column, min_containment: float) -> Column:
    """Return each template's best match in `shingles` near its `candidates` windows, best first."""

    def find_best_match(template_id: Column) -> Column:
        window_starts = F.filter(
            "candidates", lambda candidate: candidate["template"] == template_id
        )["first"]

        def match_template(template: Column) -> Column:
            span_starts = F.transform(
                window_starts,
                lambda start: _overlapping_span_starts(start, template["length"]),
            )
            distinct_starts = F.array_distinct(F.flatten(span_starts))
            return F.array_min(
                F.transform(distinct_starts, lambda start: match_span(template, start))
            )

        return evaluate_once(F.get(catalog, template_id), match_template)

    def match_span(template: Column, start: Column) -> Column:
        span = F.slice(
            "shingles", start + 1, _span_stride_and_length(template["length"])[1]
        )
        n_shingles = F.size(template["shingles"])

        def build_match(shared_shingles: Column) -> Column:
            containment = F.size(shared_shingles) / n_shingles
            has_required = (
                F.size(F.array_except(template["required"], shared_shingles)) == 0
            )
            match = F.struct(
                (n_shingles - 2 * F.size(shared_shingles)).alias("rank"),
                template["license"].alias("license"),
                containment.alias("containment"),
                F.size(shared_shingles).alias("n_shared"),
                (start + F.array_position(span, F.get(shared_shingles, 0)) - 1).alias(
                    "first_word"
                ),
                shared_shingles.alias("shared"),
            )
            return F.when((containment >= min_containment) & has_required, match)

        return evaluate_once(F.array_intersect(span, template["shingles"]), build_match)

    template_ids = F.array_distinct(F.coalesce("candidates.template", F.array()))
    return F.sort_array(F.array_compact(F.transform(template_ids, find_best_match)))


def _deduplicate_matches(matches: Column) -> Column:
    def is_not_subsumed(match: Column, index: Column) -> Column:
        def subsumes_match(better_match: Column) -> Column:
            return F.size(F.array_except(match["shared"], better_match["shared"])) == 0

        return ~F.exists(F.slice(matches, 1, index), subsumes_match)

    deduplicated = F.filter(matches, is_not_subsumed)
    return F.transform(deduplicated, lambda match: match.dropFields("rank", "shared"))

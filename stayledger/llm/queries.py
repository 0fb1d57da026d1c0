"""Queries that run each corpus operator with production settings on the full tables in a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.llm import warc
from stayledger.llm.alignment import align_tokenizers
from stayledger.llm.chat import render_chat_perspectives
from stayledger.llm.decontamination import benchmark_overlap
from stayledger.llm.exact_dedup import (
    DedupPolicy,
    exact_duplicates,
    longest_first,
    without_whitespace,
)
from stayledger.llm.frames import new_scratch_path, read_table
from stayledger.llm.infilling import apply_fill_in_middle, restore_original_text
from stayledger.llm.jaccard import JaccardConfig, jaccard_components
from stayledger.llm.language import fit_language_model, identify_languages
from stayledger.llm.licenses import scan_licenses
from stayledger.llm.packing import pack_sequences, explode_sequence_pieces
from stayledger.llm.quality import evaluate_quality
from stayledger.llm.token_files import read_token_files, write_token_files
from stayledger.llm.toxicity import fit_toxicity, score_toxicity

IGNORE_WHITESPACE_POLICY = DedupPolicy(normalize=without_whitespace, rank=longest_first)


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents", spread=True)


def _is_in_fold(fold: int, n_folds: int) -> Column:
    """Return whether `doc_id` hashes to `fold` (CRC32 modulo `n_folds`). Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def checksummed_pieces(sequences: DataFrame) -> DataFrame:
    """Return the position, token `ids` and checksum of each piece in the packed `sequences`."""
    return explode_sequence_pieces(sequences).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return one row per piece."""
    docs = read_table(spark, folder, "documents")
    return checksummed_pieces(pack_sequences(docs, capacity=2048, end_id=1)).drop("ids")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a toxicity model on the labels for two thirds of the ids and score every document."""
    docs = _read_documents(spark, folder)
    held_out = _is_in_fold(1, 3)
    model = fit_toxicity(docs, read_table(spark, folder, "labels").filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
        F.size("hits").alias("n_hits"),
        F.size(F.filter("hits", lambda hit: hit["is_mention"])).alias("n_mentions"),
    )


def archive_round_trip(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives in `output`, make them seekable, and read them back."""
    output = output or new_scratch_path(spark, "archives")
    archives = warc.write_archives(
        read_table(spark, folder, "pages"), f"{output}/whole"
    )
    seekable = warc.normalize_archives(archives, f"{output}/seekable")
    index = warc.read_indexes(warc.validate_record_counts(archives, seekable))
    return warc.resolve_revisits(warc.read_records(index))


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Render each conversation once per participating role, with that role's loss mask."""
    return render_chat_perspectives(read_table(spark, folder, "conversations"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace. Keep the longest, or the first on a tie."""
    return exact_duplicates(
        read_table(spark, folder, "documents"), IGNORE_WHITESPACE_POLICY
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Train a language classifier on three quarters of the documents and classify all of them."""
    docs = _read_documents(spark, folder)
    held_out = _is_in_fold(2, 4)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of near-duplicates at 85% Jaccard similarity on 4-word shingles."""
    return jaccard_components(
        _read_documents(spark, folder), JaccardConfig(width=4, percent=85)
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item."""
    docs, items = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    report = benchmark_overlap(docs, items, window=10, slop=2)
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
        F.size("near_item_ids").cast("long").alias("n_near_items"),
    )


def token_file_round_trip(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all documents to token files in `output` and read them back with checksums."""
    output = output or new_scratch_path(spark, "tokens")
    write_token_files(read_table(spark, folder, "documents"), output, end_id=2)
    return read_token_files(spark, output).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licenses in each document by matching standard license text."""
    return scan_licenses(_read_documents(spark, folder))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Align two tokenizations of each document and weight the links by corpus frequency."""
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = align_tokenizers(_read_documents(spark, folder), keep=digest)
    return aligned.withColumnRenamed("groups", "groups_sha256")


def infilling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Apply fill-in-the-middle (FIM) to 90% of the documents and restore the original text."""
    examples = apply_fill_in_middle(
        _read_documents(spark, folder), seed=1, fim_percent=90, spm_percent=20
    )
    return examples.select(
        *examples.drop("output").columns,
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_original_text(F.col("output"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each document against adaptive quality thresholds for its language and source."""
    return evaluate_quality(_read_documents(spark, folder)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *(
            "base_failed",
            "kept",
            F.array_join("failed_signals", ",").alias("failed_signals"),
        ),
    )

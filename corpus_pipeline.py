"""From raw documents to packed training sequences, in five stages.

Each stage takes a session, the output of the previous stage, and the input table directory. The
first four stages filter the documents and preserve all their columns.

Null texts and texts without a letter are dropped in the first stage, and duplicate rows in the
second. The third and fourth stages filter by id, so distinct rows that share an id are kept or
dropped together. Ties are broken by the smallest id, and texts are never truncated. Extra columns,
whatever their names, pass through the first four stages unchanged. All stages accept empty input.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stayledger.llm.cli import add_folder_arguments
from stayledger.llm.decontamination import drop_contaminated
from stayledger.llm.exact_dedup import drop_exact_duplicates
from stayledger.llm.frames import read_table, saved
from stayledger.llm.jaccard import JaccardConfig, drop_near_duplicates
from stayledger.llm.language import drop_rejected, fit_language_model
from stayledger.llm.packing import pack_sequences
from stayledger.llm.queries import IGNORE_WHITESPACE_POLICY, checksummed_pieces
from stayledger.session import build_session
from stayledger.sources.inputs import compute_input_fingerprints, short_digest
from stayledger.sources.outputs import Output


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language model on the `lang` labels and drop texts that match none of the languages."""
    return drop_rejected(docs, fit_language_model(docs))


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and then the smallest id."""
    return drop_exact_duplicates(docs, IGNORE_WHITESPACE_POLICY)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (80% Jaccard on five-word shingles)."""
    return drop_near_duplicates(docs, JaccardConfig(width=5, percent=80))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that contain a word 10-gram of a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack texts into 2,048-token sequences and return the packed segments with their token ids."""
    return checksummed_pieces(pack_sequences(docs, capacity=2048, end_id=1))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_distinct_texts),
    ("near_dedup", keep_one_near_copy),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on `documents`, write each to a table in `output`, and return the last one.

    Stages already written to `output` for the same input files are skipped, so an interrupted run
    resumes where it stopped. Only input files are fingerprinted: after changing a stage's code, use
    a new folder. By default `output` is a new folder in `spark.checkpoint.dir`.
    """
    output_folder = Output(spark, output)
    docs = read_table(spark, sf_dir, "documents")
    tag = short_digest(
        compute_input_fingerprints(spark, sf_dir, ["documents", "benchmark"])
    )
    for name, stage in STAGES:
        table = output_folder.table(name)
        if table.current_tag() != tag:
            stage_df = stage(spark, docs, sf_dir)
            table.publish(partial(saved, stage_df), tag, stage_df.schema)
        docs = table.read()
        tag = short_digest(name, table.current().folder)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    arguments = add_folder_arguments(parser).parse_args()
    run(build_session(), arguments.data, arguments.output).drop("ids").show()

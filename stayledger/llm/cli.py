"""Command-line interface: `python -m stayledger.llm JOB --data FOLDER --output FOLDER`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stayledger.llm import queries
from stayledger.session import build_session
from stayledger.sources.outputs import Output

JOBS = (
    queries.language_predictions,
    queries.quality_verdicts,
    queries.exact_copies,
    queries.near_copy_components,
    queries.benchmark_leaks,
    queries.toxicity_scores,
    queries.license_findings,
    queries.chat_perspectives,
    queries.infilling_examples,
    queries.tokenizer_alignment,
    queries.packed_pieces,
    queries.token_file_round_trip,
    queries.archive_round_trip,
)


def add_folder_arguments(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    """Add the input and output folder options to `parser`."""
    parser.add_argument(
        "--data", required=True, help="folder with <table>.parquet for each input"
    )
    parser.add_argument("--output", required=True, help="folder for the results")
    return parser


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="stayledger.llm", description="Run one corpus job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        summary = inspect.getdoc(job).replace("%", "%%")
        add_folder_arguments(
            subparsers.add_parser(job.__name__, help=summary)
        ).set_defaults(job=job)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a job, writing its rows to the table `results/<job>` and any files to `files/<job>`."""
    job = args.job
    output_folder = Output(spark, args.output)
    results_table = output_folder.table(f"results/{job.__name__}")
    if "output" in inspect.signature(job).parameters:
        files_table = output_folder.table(f"files/{job.__name__}")
        files_table.publish(
            lambda folder: results_table.write(job(spark, args.data, folder))
        )
    else:
        results_table.write(job(spark, args.data))
    return results_table.read()


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and print the first rows of its result."""
    args = build_parser().parse_args(argv)
    run(build_session(), args).show()

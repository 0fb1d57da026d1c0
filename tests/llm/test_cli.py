"""Tests that the CLI writes each job's results and files and can rerun on the same output path."""

from __future__ import annotations

import pytest

from stayledger.llm import cli
from stayledger.llm.token_files import read_token_files
from stayledger.sources.outputs import Output
from tests.comparing import rows
from tests.llm.corpora import documents


@pytest.fixture
def run(spark, inputs, output):
    documents(spark, [(1, "a b"), (2, "ab")]).write.parquet(
        f"{inputs}/documents.parquet"
    )
    path_args = ["--data", str(inputs), "--output", output]
    return lambda job: cli.run(spark, cli.build_parser().parse_args([job, *path_args]))


def test_writes_job_results(spark, run, output):
    run("exact_copies")
    result_df = Output(spark, output).table("results/exact_copies").read()
    assert rows(result_df, "doc_id", "keep_id") == [(1, 1), (2, 1)]


def test_rerun_preserves_files_from_previous_run(spark, run, output):
    assert rows(run("token_file_round_trip")) == rows(run("token_file_round_trip"))
    _, first_version = (
        Output(spark, output).table("files/token_file_round_trip").versions()
    )
    assert rows(read_token_files(spark, first_version.path), "doc_id", "n_tokens") == [
        (1, 3),
        (2, 2),
    ]


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(job.__name__ in help_text for job in cli.JOBS)

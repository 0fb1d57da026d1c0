"""Command-line interface: `python -m stayledger JOB --data FOLDER --output FOLDER`."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from stayledger.jobs import Job, discover_jobs
from stayledger.plans.registry import registry_reconcile_copies
from stayledger.plans.revisions import registry_at_revision, registry_undo_edits
from stayledger.session import build_session
from stayledger.sources.inputs import Location, Source, get_input_location
from stayledger.sources.outputs import Output
from stayledger.sources.schemas import SCHEMAS

OPTION_TYPES = {"int": int, "float": float, "str": str, "date": date.fromisoformat}
# These jobs read exports or a saved registry instead of the input tables.
JOBS_WITHOUT_SOURCE = (
    registry_reconcile_copies,
    registry_at_revision,
    registry_undo_edits,
)


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing keyword-only parameters as options."""
    parser = argparse.ArgumentParser(
        prog="stayledger", description="Run one registry job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in [*discover_jobs().values(), *JOBS_WITHOUT_SOURCE]:
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            job.__name__, help=summary, description=description
        )
        subparser.set_defaults(job=job)
        _add_input_arguments(subparser, job)
        output_param = inspect.signature(job).parameters.get("output")
        is_required = (
            output_param is not None and output_param.default is output_param.empty
        )
        subparser.add_argument(
            "--output", required=is_required, help="folder for the results"
        )
        for option in _get_job_options(job):
            _add_option(subparser, option)
    return parser


def _add_input_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    if job is registry_reconcile_copies:
        parser.add_argument(
            "--base", required=True, help="the CSV export that was copied"
        )
        parser.add_argument(
            "--copies", required=True, nargs="+", help="its edited copies"
        )
    elif job not in JOBS_WITHOUT_SOURCE:
        parser.add_argument(
            "--data", help="folder that holds <table>.parquet for each input"
        )
        parser.add_argument(
            "--inputs", type=Path, help="JSON file that locates single inputs"
        )


def _add_option(parser: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    flag = "--" + option.name.replace("_", "-")
    if option.annotation == "bool":
        parser.add_argument(flag, action="store_true")
    elif option.annotation == "Sequence[str]":
        parser.add_argument(flag, nargs="+", default=option.default)
    elif option.default is option.empty:
        parser.add_argument(flag, type=OPTION_TYPES[option.annotation], required=True)
    else:
        converter = OPTION_TYPES[option.annotation.removesuffix(" | None")]
        help_text = "default: %(default)s"
        parser.add_argument(
            flag, type=converter, default=option.default, help=help_text
        )


def _resolve_source(args: argparse.Namespace) -> Source:
    locations = {
        table: get_input_location(args.data, table) for table in SCHEMAS if args.data
    }
    overrides = json.loads(args.inputs.read_text("utf-8")) if args.inputs else {}
    for table, entry in overrides.items():
        if table not in SCHEMAS:
            raise ValueError(
                f"{table!r} is not one of the inputs: {', '.join(SCHEMAS)}"
            )
        locations[table] = Location(**entry) if isinstance(entry, dict) else entry
    return locations


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the selected job, saving its result to `results/<job>` in the output folder, if any."""
    job = args.job
    _, *param_names = inspect.signature(job).parameters
    arg_values = vars(args) | (
        {"source": _resolve_source(args)} if "source" in param_names else {}
    )
    result_df = job(spark, **{name: arg_values[name] for name in param_names})
    if args.output:
        return Output(spark, args.output).save(f"results/{job.__name__}", result_df)
    return result_df


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and print the first rows of its result."""
    args = build_parser().parse_args(argv)
    run(build_session(), args).show()

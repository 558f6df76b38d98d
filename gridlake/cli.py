"""The command line: run the layers from CSV files to the report, or run a single job."""

from __future__ import annotations

import argparse
import inspect
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridlake.functions.cells import ALL_MISSING_TOKENS
from gridlake.plans.report import overview
from gridlake.plans.runs import LayerRun, StageFailed
from gridlake.registry import jobs, run_job
from gridlake.session import build_session
from gridlake.sources import files
from gridlake.sources.catalog import DATASETS
from gridlake.sources.csv_faults import MalformedCsvError
from gridlake.sources.csv_files import read_csv
from gridlake.sources.deliveries import read_deliveries
from gridlake.sources.layer import FORMATS, MissingTableError
from gridlake.workspace import scratch_folder, storing_in

MAX_OVERVIEW_ROWS = 1_000


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command."""
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gridlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    build_parser = subparsers.add_parser(
        "build", help="take CSV files through every layer to the report"
    )
    build_parser.add_argument(
        "root", help="folder for the bronze, silver, gold and report layers"
    )
    for dataset in DATASETS:
        option = "--" + dataset.replace("_", "-")
        build_parser.add_argument(
            option, required=True, metavar="PATH", help="CSV file, folder or glob"
        )
    build_parser.add_argument(
        "--mixed-headers",
        action="store_true",
        help="the files of a dataset differ in their columns; quarantine unusable lines",
    )
    build_parser.add_argument(
        "--split-files",
        action="store_true",
        help="no cell holds a line break, so several tasks may share a large file",
    )
    build_parser.add_argument(
        "--season", type=int, help="suffix for the seasonal bronze tables"
    )
    build_parser.add_argument("--format", choices=FORMATS, default="parquet")
    build_parser.add_argument(
        "--run-id", help="the id of a stopped run, to finish that run"
    )
    build_parser.add_argument(
        "--strict", action="store_true", help="fail if the joins multiply rows"
    )
    build_parser.set_defaults(command=_run_build)

    job_parser = subparsers.add_parser(
        "job", help="run one stage or analysis on a folder of tables"
    )
    job_parser.add_argument("name", choices=jobs(), metavar="name")
    job_parser.add_argument("data_dir")
    job_parser.add_argument(
        "--out", help="the folder for the result and for the job's tables and models"
    )
    job_parser.add_argument("--format", choices=FORMATS, default="parquet")
    job_parser.set_defaults(command=_run_job)

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def _run_build(arguments: argparse.Namespace) -> None:
    spark = build_session()
    run_id = arguments.run_id or uuid.uuid4().hex
    run = LayerRun(
        spark,
        arguments.root,
        run_id,
        arguments.season,
        arguments.format,
        arguments.strict,
    )
    print(f"run id: {run_id}")
    try:
        report = run.to_report(_read_source_data(spark, arguments))
    except StageFailed as exc:
        raise SystemExit(str(exc)) from exc
    overview(report).orderBy("section", "item", "metric").show(
        MAX_OVERVIEW_ROWS, truncate=False
    )


def _read_source_data(
    spark: SparkSession, arguments: argparse.Namespace
) -> DataFrame | dict[str, DataFrame]:
    paths = {dataset: getattr(arguments, dataset) for dataset in DATASETS}
    if arguments.mixed_headers:
        return read_deliveries(spark, paths)
    options = {
        "line_breaks_in_cells": not arguments.split_files,
        "missing": ALL_MISSING_TOKENS,
    }
    try:
        return {
            dataset: read_csv(spark, path, **options) for dataset, path in paths.items()
        }
    except MalformedCsvError as exc:
        raise StageFailed("bronze", exc) from exc


def _run_job(arguments: argparse.Namespace) -> None:
    spark = build_session()
    output_dir = arguments.out or scratch_folder(spark, arguments.name)
    try:
        if arguments.out:
            run_job(
                spark, arguments.name, arguments.data_dir, output_dir, arguments.format
            )
        else:
            with storing_in(output_dir):
                jobs()[arguments.name](spark, arguments.data_dir).show()
    except MissingTableError as exc:
        raise SystemExit(str(exc)) from exc
    for name in files.list_names(spark, output_dir):
        print(f"stored {output_dir}/{name}")


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in jobs().items():
        print(f"{name:33}{inspect.getdoc(job).splitlines()[0]}")

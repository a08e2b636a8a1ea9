"""Command-line interface: ``python -m shelfscope``."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from shelfscope.errors import ShelfscopeError
from shelfscope.jobs import JOBS
from shelfscope.operators.analysis import AnalysisSpec
from shelfscope.plans.data_sets import analyze_data_set
from shelfscope.session import build_session
from shelfscope.sources.sinks import replace_table
from shelfscope.workspace import Workspace

_SPEC_HELP = {
    "measure": "the column that the models explain",
    "feature": "the column that they explain it by",
    "text": "the column that is mined for word patterns",
    "penalty": "the ridge penalty",
    "clusters": "the number of k-means centres",
    "seed": "the seed of the k-means start",
    "min_support": "the share of texts in which a pattern counts as frequent",
    "measure_label": "what the report calls the measure",
    "feature_label": "what the report calls the feature",
}


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable[..., DataFrame]] = JOBS,
) -> int:
    args = _parser(jobs).parse_args(argv)
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    try:
        args.run(build_session(args.master), args).show(args.show, truncate=False)
    except ShelfscopeError as error:
        print(f"error: {error}", file=sys.stderr)
        return 2
    return 0


def _analyze(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    spec = AnalysisSpec(**{name: getattr(args, name) for name in _SPEC_HELP})
    _, report = analyze_data_set(
        spark,
        args.path,
        args.base,
        spec,
        args.schema,
        not args.single_line,
        args.time_cores,
    )
    return report.orderBy("position").drop("report_time", "position")


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = args.jobs[args.job]
    dir_args = (
        [args.data, args.base]
        if "base_dir" in inspect.signature(job).parameters
        else [args.data]
    )
    result = job(spark, *dir_args)
    return (
        replace_table(
            result, Workspace.at(spark, args.base).output(f"results/{args.job}")
        )
        if args.save
        else result
    )


def _parser(jobs: Mapping[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--base",
        required=True,
        help="the folder for input, output, models and stream state",
    )
    common.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    common.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="how many rows of the result to print",
    )

    parser = argparse.ArgumentParser(
        prog="shelfscope", description="Profile and model listing tables on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    run = subparsers.add_parser(
        "run", parents=[common], help="run a job on the service's Parquet tables"
    )
    run.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the names that 'list' prints"
    )
    run.add_argument(
        "--data", required=True, help="the folder that holds the input tables"
    )
    run.add_argument(
        "--save",
        action="store_true",
        help="also store the result in BASE/output/results/JOB",
    )
    run.set_defaults(run=_run_job, jobs=jobs)

    analyze = subparsers.add_parser(
        "analyze", parents=[common], help="run the whole analysis on your own files"
    )
    analyze.add_argument(
        "path", help="a file, folder or pattern that ends in .csv, .json or .txt"
    )
    analyze.add_argument(
        "--schema", help="the columns in DDL, which saves the pass that infers them"
    )
    analyze.add_argument(
        "--single-line",
        action="store_true",
        help="no cell spans lines, so large files can be split",
    )
    analyze.add_argument(
        "--time-cores",
        type=int,
        nargs="+",
        default=(),
        metavar="N",
        help="also time the fit on these core counts",
    )
    defaults = {field.name: field.default for field in fields(AnalysisSpec)}
    for name, help_text in _SPEC_HELP.items():
        option = f"--{name.replace('_', '-')}"
        default = defaults[name]
        analyze.add_argument(
            option,
            type=type(default),
            default=default,
            help=f"{help_text} (default: {default})",
        )
    analyze.set_defaults(run=_analyze)
    return parser

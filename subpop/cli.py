"""Command-line interface, run with ``python -m subpop COMMAND`` or through ``spark-submit``.

Master, memory and ``spark.checkpoint.dir`` are read from the Spark configuration. The Spark UI is
disabled.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from subpop.fitting.column import ValueColumn, fit
from subpop.fitting.files import fit_files, fit_files_separately
from subpop.fitting.groups import fit_groups
from subpop.model import FitOptions
from subpop.operators.report import build_fit_report
from subpop.operators.scoring import score
from subpop.sources.models import load_model, save_fit
from subpop.sources.tables import write_table
from subpop.sources.text import check_files, read_lines


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    spark = (
        SparkSession.builder.appName("subpop")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    try:
        arguments.run(spark, arguments)
    except (TypeError, ValueError) as error:
        print(f"subpop: {error}", file=sys.stderr)
        return 1
    return 0


def _fit_files(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """fit all numbers in text files, and write and print the report"""
    result = fit_files(
        spark,
        arguments.input,
        arguments.output,
        arguments.k,
        _options(arguments),
        arguments.strict,
        arguments.seed,
    )
    print(build_fit_report(spark, result.fit).first().report)
    print(f"\nlines left out: {result.n_rejected}")


def _fit_each_file(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """fit every text file by itself, and list the refused ones"""
    lines_df = read_lines(spark, arguments.input)
    fit_files_separately(lines_df, "file", arguments.k, _options(arguments)).write(
        arguments.output
    )


def _check_files(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """count the good and bad lines of every text file"""
    write_table(check_files(spark, arguments.input), arguments.output)


def _fit_column(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """fit a numeric column, store the model and print the report"""
    df = _read(spark, arguments)
    options = _options(arguments)
    if arguments.start:
        initial_model = load_model(spark, arguments.start)
        result = ValueColumn(df, arguments.column).fit(initial_model, options)
    else:
        result = fit(df, arguments.column, arguments.k, options, arguments.seed)
    save_fit(spark, result, arguments.output)
    print(build_fit_report(spark, result).first().report)


def _fit_groups(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """fit a numeric column separately for every group, and store the models"""
    df = _read(spark, arguments)
    options = _options(arguments)
    models_df = fit_groups(df, arguments.by, arguments.column, arguments.k, options)
    write_table(models_df, arguments.output)


def _score(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """store a table with the scores that a stored model gives one of its columns"""
    model = load_model(spark, arguments.model)
    write_table(
        score(_read(spark, arguments), arguments.column, model), arguments.output
    )


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """run a ready-made job on a data folder, and store its result"""
    job, output = arguments.job, arguments.output
    job_kwargs = (
        {"output": output} if "output" in inspect.signature(job).parameters else {}
    )
    # Streaming jobs are rerun with the same output path, so write each result to its own folder.
    result_path = f"{output}/result-{datetime.now(UTC):%Y%m%dT%H%M%S}"
    write_table(job(spark, arguments.data_dir, **job_kwargs), result_path)
    print(result_path)


def _resolve_job(name: str) -> Callable[..., DataFrame]:
    module_name, _, function_name = name.partition(".")
    try:
        return getattr(
            importlib.import_module(f"subpop.plans.{module_name}"), function_name
        )
    except (ImportError, AttributeError):
        raise argparse.ArgumentTypeError(f"subpop.plans has no job {name}") from None


def _read(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    if arguments.format == "table":
        return spark.table(arguments.input)
    return spark.read.format(arguments.format).load(arguments.input)


def _options(arguments: argparse.Namespace) -> FitOptions:
    return FitOptions(arguments.threshold, arguments.max_iterations)


def _build_parser() -> argparse.ArgumentParser:
    text_args = argparse.ArgumentParser(add_help=False)
    text_args.add_argument(
        "input", help="file, folder or pattern of text with one number per line"
    )

    table_args = argparse.ArgumentParser(add_help=False)
    table_args.add_argument(
        "input", help="path of the table, or its name with --format table"
    )
    table_args.add_argument("column", help="numeric column")
    table_args.add_argument(
        "--format", default="parquet", help="Spark data source (default: parquet)"
    )

    fit_args = argparse.ArgumentParser(add_help=False)
    fit_args.add_argument(
        "--k", type=int, default=4, help="number of components (default: 4)"
    )
    fit_args.add_argument(
        "--threshold",
        type=float,
        default=FitOptions.threshold,
        help="change in total log-likelihood at which to stop (default: %(default)s)",
    )
    fit_args.add_argument(
        "--max-iterations", type=int, default=FitOptions.max_iterations
    )

    seed_args = argparse.ArgumentParser(add_help=False)
    seed_args.add_argument(
        "--seed", type=int, default=0, help="seed of the random start"
    )

    job_args = argparse.ArgumentParser(add_help=False)
    job_args.add_argument(
        "job",
        type=_resolve_job,
        help="module and name, such as group_fits.fit_per_series",
    )
    job_args.add_argument("data_dir", help="folder of Parquet tables")

    parser = argparse.ArgumentParser(
        prog="subpop", description="Find normal subpopulations."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.add_argument(
            "output", help="folder for the results; nothing in it is overwritten"
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("fit-files", _fit_files, text_args, fit_args, seed_args).add_argument(
        "--strict", action="store_true", help="fail on a blank or malformed line"
    )
    add_command("fit-each-file", _fit_each_file, text_args, fit_args)
    add_command("check-files", _check_files, text_args)
    add_command(
        "fit-column", _fit_column, table_args, fit_args, seed_args
    ).add_argument(
        "--start", help="stored model to start from, instead of --k random values"
    )
    add_command("fit-groups", _fit_groups, table_args, fit_args).add_argument(
        "--by", nargs="+", required=True, help="columns that form the groups"
    )
    add_command("score", _score, table_args).add_argument(
        "--model", required=True, help="stored model"
    )
    add_command("run", _run_job, job_args)
    return parser

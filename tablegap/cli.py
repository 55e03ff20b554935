"""The command line: compare two CSV folders, or run a ready-made job."""

import argparse
import importlib
import json
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tablegap.files import (
    FIELD_TYPES,
    compare_csv,
    match_csv,
    match_stored_edges,
    store_csv_edges,
)
from tablegap.operators.scores import matching_score
from tablegap.plans.staging import collect_scalar, temporary_stages
from tablegap.roles import Algorithm, Roles, Ties
from tablegap.session import build_session
from tablegap.sources.csv import CsvFolder


def _add_input_arguments(parser: argparse.ArgumentParser) -> None:
    for side in "ab":
        parser.add_argument(f"path_{side}")
        parser.add_argument(
            f"--header-{side}", action=argparse.BooleanOptionalAction, default=True
        )
        parser.add_argument(f"--quote-{side}", default='"', help="the quote character")
        parser.add_argument(
            f"--null-{side}", default="", help="the text that stands for null"
        )
    parser.add_argument(
        "--cols",
        type=int,
        nargs="+",
        required=True,
        help="field positions to keep, from 0",
    )
    for role, role_help in (
        ("values", "plain values"),
        ("matches", "arbitrary labels"),
        ("differences", "numbers"),
    ):
        parser.add_argument(
            f"--{role}",
            type=int,
            nargs="+",
            default=[],
            help=f"positions in --cols of {role_help}",
        )
    parser.add_argument(
        "--types",
        nargs="+",
        choices=["auto", *FIELD_TYPES],
        default=[],
        help="for each of --cols; a misfit is null",
    )
    parser.add_argument(
        "--label-ties", choices=[member.value for member in Ties], default="first"
    )
    parser.add_argument(
        "--threshold",
        type=float,
        default=1.0,
        help="pairs this far apart are unrelated",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tablegap", description=__doc__)
    commands = parser.add_subparsers(required=True)
    matcher_kwargs = {
        "type": str.lower,
        "choices": [member.value for member in Algorithm],
        "default": "hungarian",
    }

    compare = commands.add_parser(
        "compare", help="print the distance between two CSV files or folders as JSON"
    )
    compare.set_defaults(run=_compare)
    _add_input_arguments(compare)
    compare.add_argument("--matcher", **matcher_kwargs)
    compare.add_argument(
        "--matches-to",
        metavar="FOLDER",
        help="also write every line with its partner, as Parquet",
    )

    edges = commands.add_parser(
        "edges", help="store the edge table and the size of two CSV files or folders"
    )
    edges.set_defaults(run=_store_edges)
    _add_input_arguments(edges)
    edges.add_argument(
        "--first-rows",
        type=int,
        metavar="N",
        help="keep only so many rows of each side",
    )
    edges.add_argument("--to", metavar="FOLDER", required=True)

    match = commands.add_parser(
        "match", help="match the edges that the command `edges` has stored"
    )
    match.set_defaults(run=_match_edges)
    match.add_argument("folder")
    match.add_argument("--matcher", **matcher_kwargs)
    match.add_argument(
        "--to",
        metavar="FOLDER",
        required=True,
        help="where to write the edges with their marks",
    )

    job = commands.add_parser(
        "job", help="run a job from tablegap.jobs on a folder of Parquet tables"
    )
    job.set_defaults(run=_run_job)
    job.add_argument(
        "name", help="module and function, such as clusterings.noise_sweep_clustering"
    )
    job.add_argument("data_dir")
    job.add_argument(
        "--result-to",
        metavar="FOLDER",
        help="write the result there instead of showing its first rows",
    )
    return parser


def _get_input_kwargs(options: argparse.Namespace) -> dict:
    source_a, source_b = (
        CsvFolder(
            *(
                getattr(options, f"{name}_{side}")
                for name in ("path", "header", "quote", "null")
            )
        )
        for side in "ab"
    )
    return {
        "first": source_a,
        "second": source_b,
        "cols": options.cols,
        "roles": Roles(
            options.values, options.matches, options.differences, options.label_ties
        ),
        "types": [
            None if type_name == "auto" else type_name for type_name in options.types
        ],
        "threshold": options.threshold,
    }


def _compare(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.matches_to:
        match_csv(
            spark, algorithm=options.matcher, **_get_input_kwargs(options)
        ).write.parquet(options.matches_to)
        rows = spark.read.parquet(options.matches_to)
        score = matching_score(
            rows.filter("side = 'a'"),
            collect_scalar(rows, "coalesce(max(row_index) + 1, 0)"),
        )
    else:
        score = compare_csv(
            spark, algorithm=options.matcher, **_get_input_kwargs(options)
        )
    print(json.dumps(score.first().asDict()))


def _store_edges(spark: SparkSession, options: argparse.Namespace) -> None:
    store_csv_edges(
        spark,
        output=options.to,
        first_rows=options.first_rows,
        **_get_input_kwargs(options),
    )


def _match_edges(spark: SparkSession, options: argparse.Namespace) -> None:
    match_stored_edges(spark, options.folder, options.matcher).write.parquet(options.to)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    module_name, _, function_name = options.name.partition(".")
    try:
        job = getattr(
            importlib.import_module(f"tablegap.jobs.{module_name}"), function_name
        )
    except (ModuleNotFoundError, AttributeError):
        raise ValueError(f"There is no job {options.name!r}.") from None
    result = job(spark, options.data_dir)
    if options.result_to:
        result.write.parquet(options.result_to)
    else:
        result.show(truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        with temporary_stages():
            options.run(build_session(), options)
    except ValueError as error:
        parser.error(str(error))

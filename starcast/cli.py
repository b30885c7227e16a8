"""The command line: predict, evaluate, tune, validate or load an input folder, or run a ready-made query."""

from __future__ import annotations

import argparse
import importlib
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from starcast.boosting.settings import PRODUCTION_SETTINGS
from starcast.boosting.tuning import build_param_grid
from starcast.jobs.from_files import predict_and_report
from starcast.jobs.loading import load_tables
from starcast.jobs.prediction import PredictionJob
from starcast.jobs.validation import validate_delivery
from starcast.session import build_session
from starcast.sources.files import InputFiles
from starcast.sources.formats import JOIN_DATE_FIELD

_TREE_OPTIONS = {"trees": int, "max_depth": int, "learning_rate": float, "bins": int}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("starcast").setLevel(logging.INFO)
    try:
        args.run(build_session(), args)
    except (ValueError, OSError, AnalysisException) as error:
        parser.exit(1, f"error: {error}\n")


def _predict(spark: SparkSession, args: argparse.Namespace) -> None:
    result = predict_and_report(
        _build_job(spark, args), args.output, args.cold_start, args.single_file
    )
    print(f"wrote {result.predictions.count()} predictions to {args.output}")


def _evaluate(spark: SparkSession, args: argparse.Namespace) -> None:
    _build_job(spark, args).evaluate(args.output, args.report, args.single_file).show(
        vertical=True
    )


def _tune(spark: SparkSession, args: argparse.Namespace) -> None:
    job = PredictionJob(
        _build_input_files(spark, args),
        as_of=args.as_of,
        count_category_names=args.count_category_names,
    )
    job.tune(args.model, build_param_grid(**_get_tree_options(args)))


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    load_tables(_build_input_files(spark, args), args.tables).show(100, truncate=False)


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    files = _build_input_files(spark, args)
    validate_delivery(files.lines(), args.output, files.line_formats)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    result_df = args.query(spark, args.tables)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def _build_input_files(spark: SparkSession, args: argparse.Namespace) -> InputFiles:
    return InputFiles(
        spark, args.folder, args.pairs, args.ratings, args.joined_field, args.strict
    )


def _get_tree_options(args: argparse.Namespace) -> dict[str, object]:
    return {
        name: value
        for name in _TREE_OPTIONS
        if (value := getattr(args, name)) is not None
    }


def _build_job(spark: SparkSession, args: argparse.Namespace) -> PredictionJob:
    settings = (
        replace(PRODUCTION_SETTINGS, **overrides)
        if (overrides := _get_tree_options(args))
        else None
    )
    return PredictionJob(
        _build_input_files(spark, args),
        settings,
        args.as_of,
        args.count_category_names,
        model_path=args.model,
    )


def _find_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module, _, function = name.partition(".")
    try:
        return getattr(importlib.import_module(f"starcast.plans.{module}"), function)
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(
            f"starcast.plans has no query {name}"
        ) from error


def _build_parser() -> argparse.ArgumentParser:
    file_options = argparse.ArgumentParser(add_help=False)
    file_options.add_argument(
        "folder",
        help="holds train.csv, user.json, business.json, checkin.json and photo.json",
    )
    file_options.add_argument(
        "pairs", help="CSV of the user and business pairs to score"
    )
    file_options.add_argument(
        "--ratings",
        metavar="PATH",
        help="the ratings CSV, if it is not FOLDER/train.csv",
    )
    file_options.add_argument(
        "--joined-field",
        default=JOIN_DATE_FIELD,
        metavar="NAME",
        help="the users' join date field",
    )

    read_options = argparse.ArgumentParser(add_help=False, parents=[file_options])
    read_options.add_argument(
        "--strict",
        action="store_true",
        help="stop on a bad line instead of leaving it out",
    )

    train_options = argparse.ArgumentParser(add_help=False, parents=[read_options])
    train_options.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        metavar="TIME",
        help="end of account ages, or now",
    )
    train_options.add_argument(
        "--count-category-names",
        action="store_true",
        help="count names instead of raw length",
    )

    job_options = argparse.ArgumentParser(add_help=False, parents=[train_options])
    job_options.add_argument(
        "output", help="where to write the predictions; earlier ones are replaced"
    )
    job_options.add_argument(
        "--single-file",
        action="store_true",
        help="write one CSV file instead of a folder",
    )
    job_options.add_argument(
        "--model",
        metavar="PATH",
        help="save the model here, or use the one that is here",
    )
    for name, arg_type in _TREE_OPTIONS.items():
        job_options.add_argument(
            f"--{name.replace('_', '-')}",
            type=arg_type,
            help=f"default: {getattr(PRODUCTION_SETTINGS, name)}",
        )

    parser = argparse.ArgumentParser(prog="starcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    predict = subparsers.add_parser(
        "predict", parents=[job_options], help="train and write predicted stars"
    )
    predict.add_argument(
        "--cold-start",
        action="store_true",
        help="let averages stand in for unknown ids",
    )
    predict.set_defaults(run=_predict)

    evaluate = subparsers.add_parser(
        "evaluate",
        parents=[job_options],
        help="train and report the error on labelled pairs",
    )
    evaluate.add_argument("report", help="where to write the text report")
    evaluate.set_defaults(run=_evaluate)

    tune = subparsers.add_parser(
        "tune",
        parents=[train_options],
        help="search tree settings and save the best model",
    )
    tune.add_argument("model", help="where to save the model, for `predict --model`")
    for name, arg_type in _TREE_OPTIONS.items():
        nargs = None if name == "bins" else "+"
        tune.add_argument(
            f"--{name.replace('_', '-')}",
            type=arg_type,
            nargs=nargs,
            help="instead of the default grid's",
        )
    tune.set_defaults(run=_tune)

    load = subparsers.add_parser(
        "load",
        parents=[read_options],
        help="store the files as tables and show control totals",
    )
    load.add_argument("tables", help="the folder for the Parquet tables, for `query`")
    load.set_defaults(run=_load)

    validate = subparsers.add_parser(
        "validate", parents=[file_options], help="count good, header and bad lines"
    )
    validate.add_argument(
        "output", help="the folder for the quarantined lines and the report"
    )
    validate.set_defaults(run=_validate, strict=False)

    query = subparsers.add_parser(
        "query", help="run a ready-made query on stored tables"
    )
    query.add_argument(
        "query",
        type=_find_query,
        help="module and function, such as quality.feature_drift",
    )
    query.add_argument("tables", help="the folder of Parquet tables")
    query.add_argument(
        "--output",
        metavar="PATH",
        help="write the result as Parquet instead of showing its start",
    )
    query.set_defaults(run=_query)
    return parser

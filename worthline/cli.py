"""Command-line interface: ``python -m worthline COMMAND``. Each command runs one job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from worthline.ml.learners import BASE_LEARNERS, FOREST_DEPTH, Learner, random_forest
from worthline.ml.splits import Periods
from worthline.ml.tuning import Grid
from worthline.operators.features import Spans
from worthline.operators.targets import TARGETS
from worthline.plans import diagnosis, end_to_end, preparation, scoring, training
from worthline.plans.features import build_features, build_features_from_raw_logs
from worthline.plans.order_ledger import IncrementalOrderTotals
from worthline.plans.refresh import VersionedFeatureTable
from worthline.queries import (
    customers,
    explanations,
    features,
    marketing,
    model_inputs,
    models,
    quality,
)
from worthline.session import build_session
from worthline.sources.csv_files import read_raw_csv
from worthline.sources.schemas import RAW_FIELDS, Logs
from worthline.sources.tables import read_logs, write_table

Arguments = argparse.Namespace

REPORTS = {
    name: function
    for module in (
        quality,
        features,
        marketing,
        customers,
        model_inputs,
        models,
        explanations,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

OPTIONS = {
    **{
        log: {"required": True, "help": f"file or folder of the {log}"}
        for log in Logs._fields
    },
    **{
        name: {"type": type(value), "default": value, "help": "default: %(default)s"}
        for name, value in (Spans()._asdict() | Periods()._asdict()).items()
    },
    **{
        name: {
            "type": type(values[0]),
            "nargs": "+",
            "default": values,
            "help": "values to try",
        }
        for name, values in Grid()._asdict().items()
    },
    "forest_depth": {
        "type": int,
        "default": FOREST_DEPTH,
        "help": "default: %(default)s",
    },
    "multi_line": {
        "action": "store_true",
        "help": "quoted CSV fields may hold line breaks",
    },
    "output": {
        "required": True,
        "help": "where the result goes; earlier output is replaced",
    },
    "folder": {
        "required": True,
        "help": "the folder that the job keeps from run to run",
    },
    "features": {"required": True, "help": "the stored feature table"},
    "models": {"required": True, "help": "the folder of stored models"},
    "model": {
        "required": True,
        "help": "a stored model's name, such as ridge or best_tscv",
    },
    "target": {"required": True, "choices": TARGETS},
    "strict": {
        "action": "store_true",
        "help": "stop at a malformed value instead of dropping it",
    },
    "name": {
        "required": True,
        "choices": list(REPORTS),
        "metavar": "NAME",
        "help": "%(choices)s",
    },
    "data": {"required": True, "help": "the data folder"},
    "save_to": {"help": "also store the report there, as CSV if the path ends in .csv"},
}
LOGS = Logs._fields
SPANS = Spans._fields
PERIODS = Periods._fields
GRID = Grid._fields
RAW_LOG_OPTIONS = (*LOGS, "multi_line")


def _namedtuple_from_args(kind: type, args: Arguments):
    """Build a named tuple from the CLI arguments that match its field names."""
    return kind(*(getattr(args, field) for field in kind._fields))


def _build_learners(args: Arguments) -> dict[str, Learner]:
    return {**BASE_LEARNERS, "rf": random_forest(args.forest_depth)}


def _profile(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the first records of the raw CSV logs and profile their fields."""
    return preparation.profile_raw_logs(
        spark, _namedtuple_from_args(Logs, args), multi_line=args.multi_line
    )


def _prepare(spark: SparkSession, args: Arguments) -> DataFrame:
    """Clean the raw CSV logs and save them."""
    paths = _namedtuple_from_args(Logs, args)
    return preparation.prepare_logs(
        spark, paths, args.output, args.strict, args.multi_line
    )


def _features(spark: SparkSession, args: Arguments) -> DataFrame:
    """Build the feature table from typed Parquet logs."""
    return build_features(
        spark,
        _namedtuple_from_args(Logs, args),
        args.output,
        _namedtuple_from_args(Spans, args),
    )


def _raw_features(spark: SparkSession, args: Arguments) -> DataFrame:
    """Clean the raw CSV logs and build the feature table, resuming after a stop."""
    paths = _namedtuple_from_args(Logs, args)
    windows = _namedtuple_from_args(Spans, args)
    return build_features_from_raw_logs(
        spark, paths, args.folder, windows, args.multi_line
    )


def _refresh(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge new rows of the typed Parquet logs into a stored feature table."""
    table = VersionedFeatureTable(
        spark, args.folder, _namedtuple_from_args(Spans, args)
    )
    return table.merge(read_logs(spark, _namedtuple_from_args(Logs, args)))


def _merge_orders(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge a raw CSV delivery of orders into the stored orders and buyer totals."""
    order_totals = IncrementalOrderTotals(spark, args.folder)
    order_totals.merge(
        read_raw_csv(spark, args.orders, RAW_FIELDS.orders, args.multi_line)
    )
    return order_totals.totals()


def _train(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train and store seven models of a target and their stack."""
    periods = _namedtuple_from_args(Periods, args)
    learners = _build_learners(args)
    return training.train_models(
        spark, args.features, args.target, args.models, periods, learners
    )


def _leaderboard(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rank the stored models of both targets on the validation rows."""
    periods = _namedtuple_from_args(Periods, args)
    return training.model_leaderboard(
        spark, args.features, args.models, TARGETS, periods
    )


def _tune(spark: SparkSession, args: Arguments) -> DataFrame:
    """Search the boosted-tree settings of a target and store the best model."""
    periods = _namedtuple_from_args(Periods, args)
    grid = _namedtuple_from_args(Grid, args)
    return training.tune_model(
        spark, args.features, args.target, args.models, args.output, periods, grid
    )


def _curve(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the training error of a target's longest boosted model after each tree."""
    periods = _namedtuple_from_args(Periods, args)
    return training.write_training_curve(
        spark, args.features, args.target, args.output, periods
    )


def _diagnose(spark: SparkSession, args: Arguments) -> DataFrame:
    """Explain a boosted model on the holdout period."""
    periods = _namedtuple_from_args(Periods, args)
    return diagnosis.diagnose_model(
        spark, args.features, args.target, args.models, args.output, periods, args.model
    )


def _score(spark: SparkSession, args: Arguments) -> DataFrame:
    """Predict both targets for every visitor."""
    periods = _namedtuple_from_args(Periods, args)
    return scoring.score_visitors(
        spark, args.features, args.models, args.output, args.model, periods
    )


def _run_all(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run every stage from raw CSV logs to model reports, resuming after a stop."""
    paths, windows, periods, grid = (
        _namedtuple_from_args(kind, args) for kind in (Logs, Spans, Periods, Grid)
    )
    return end_to_end.raw_logs_to_model_reports(
        spark,
        paths,
        args.folder,
        windows,
        periods,
        _build_learners(args),
        grid,
        args.multi_line,
    )


def _report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a ready-made report on a data folder."""
    report_df = REPORTS[args.name](spark, args.data)
    return write_table(report_df, args.save_to) if args.save_to else report_df


COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Arguments], DataFrame], Sequence[str]]
] = {
    "profile": (_profile, RAW_LOG_OPTIONS),
    "prepare": (_prepare, [*RAW_LOG_OPTIONS, "output", "strict"]),
    "features": (_features, [*LOGS, "output", *SPANS]),
    "raw-features": (_raw_features, [*RAW_LOG_OPTIONS, "folder", *SPANS]),
    "refresh": (_refresh, [*LOGS, "folder", *SPANS]),
    "merge-orders": (_merge_orders, ["orders", "folder", "multi_line"]),
    "train": (_train, ["features", "target", "models", "forest_depth", *PERIODS]),
    "leaderboard": (_leaderboard, ["features", "models", *PERIODS]),
    "tune": (_tune, ["features", "target", "models", "output", *PERIODS, *GRID]),
    "curve": (_curve, ["features", "target", "output", *PERIODS]),
    "diagnose": (
        _diagnose,
        ["features", "target", "models", "model", "output", *PERIODS],
    ),
    "score": (_score, ["features", "models", "model", "output", *PERIODS]),
    "run-all": (
        _run_all,
        [*RAW_LOG_OPTIONS, "folder", "forest_depth", *SPANS, *PERIODS, *GRID],
    ),
    "report": (_report, ["name", "data", "save_to"]),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="worthline", description="Customer value analytics."
    )
    parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--show", type=int, default=30, help="the number of result rows to print"
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for name, (job, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options:
            subparser.add_argument(f"--{option.replace('_', '-')}", **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    args.job(build_session(args.master), args).show(args.show, truncate=60)

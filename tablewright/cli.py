"""Run a job from the command line: ``python -m tablewright <job> ...``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tablewright.operators.correlation import METHODS
from tablewright.operators.scaling import SCALING_METHODS
from tablewright.plans.exports.ingestion import ingest_registrations, profile_csv
from tablewright.plans.listings.cleaning import clean_listings, train_listing_cleaner
from tablewright.plans.listings.estimates import estimate_listing_prices
from tablewright.plans.prices.study import (
    compare_price_models,
    model_cleaned_listings,
    train_price_model,
)
from tablewright.plans.registrations.custom_report import report_on_registrations
from tablewright.plans.registrations.preparation import clean_registrations
from tablewright.plans.registrations.report import explore_registrations
from tablewright.plans.tissue.classifiers import score_samples, train_classifier
from tablewright.plans.tissue.study import MODELS, compare_classifiers, trace_roc_curves
from tablewright.session import build_session
from tablewright.streaming.cars import start_listing_cleaning, start_price_scoring
from tablewright.streaming.monitoring import start_daily_metrics
from tablewright.streaming.registrations import (
    start_make_year_counts,
    start_registration_ingest,
)
from tablewright.streaming.sinks import StreamTrigger

JOBS: dict[str, Callable] = {
    "profile-csv": profile_csv,
    "ingest-registrations": ingest_registrations,
    "clean-registrations": clean_registrations,
    "explore-registrations": explore_registrations,
    "report-registrations": report_on_registrations,
    "clean-listings": clean_listings,
    "model-cleaned-listings": model_cleaned_listings,
    "estimate-listing-prices": estimate_listing_prices,
    "compare-price-models": compare_price_models,
    "compare-classifiers": compare_classifiers,
    "trace-roc-curves": trace_roc_curves,
    "train-listing-cleaner": train_listing_cleaner,
    "train-price-model": train_price_model,
    "train-classifier": train_classifier,
    "score-samples": score_samples,
    "stream-registration-ingest": start_registration_ingest,
    "stream-make-year-counts": start_make_year_counts,
    "stream-listing-cleaning": start_listing_cleaning,
    "stream-price-scoring": start_price_scoring,
    "stream-daily-metrics": start_daily_metrics,
}

# Maps each job parameter to its CLI flag and argparse keyword arguments.
OPTIONS = {
    "input_path": (
        "--input",
        {
            "required": True,
            "help": "a Parquet file or folder; CSV if it is named *.csv",
        },
    ),
    "regions_path": (
        "--regions",
        {"required": True, "help": "the table of map regions"},
    ),
    "model_path": (
        "--model",
        {"required": True, "help": "where the fitted values are stored"},
    ),
    "output_dir": ("--output", {"required": True, "help": "the folder to write into"}),
    "encoded_column": ("--encode", {"help": "the column to one-hot encode"}),
    "scaled_columns": ("--scale", {"nargs": "+", "help": "the columns to scale"}),
    "scaling_method": ("--scaling-method", {"choices": SCALING_METHODS}),
    "pace": (
        "--every",
        {
            "type": StreamTrigger,
            "help": "keep running, with a batch per interval such as '1 minute'",
        },
    ),
    "models": (
        "--models",
        {
            "nargs": "+",
            "choices": MODELS,
            "help": "the classifiers to train; all by default",
        },
    ),
}


class _BoxPlotsAction(argparse.Action):
    """Collect repeated ``GROUPING COLUMN ...`` options into one mapping."""

    def __call__(self, parser, namespace, values, option_string=None):
        grouping, *columns = values
        vars(namespace).setdefault(self.dest, {}).setdefault(grouping, []).extend(
            columns
        )


# CLI options that override fields of a report's ``settings``.
SETTINGS = {
    "correlation_method": ("--correlation", {"choices": tuple(METHODS)}),
    "correlation_threshold": (
        "--threshold",
        {"type": float, "help": "beyond which a correlation is strong"},
    ),
    "n_cities": ("--cities", {"type": int, "help": "how many cities to list"}),
    "n_makes": (
        "--makes",
        {"type": int, "help": "how many makes to list in those cities"},
    ),
    "histograms": ("--histograms", {"nargs": "+", "metavar": "COLUMN"}),
    "box_plots": (
        "--box-plots",
        {"nargs": "+", "action": _BoxPlotsAction, "metavar": ("GROUPING", "COLUMN")},
    ),
    "scatter_pairs": (
        "--scatter",
        {"nargs": 2, "action": "append", "metavar": ("X", "Y")},
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its options from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="tablewright", description="Profile, clean, explore and model tables."
    )
    parser.add_argument(
        "--master", help="the Spark master, if the environment names none"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters)[1:]:
            options = (
                SETTINGS if parameter == "settings" else {parameter: OPTIONS[parameter]}
            )
            for dest, (flag, kwargs) in options.items():
                subparser.add_argument(
                    flag, dest=dest, default=argparse.SUPPRESS, **kwargs
                )
    return parser


def run_job(spark: SparkSession, job: str, **kwargs: object) -> None:
    """Run a job, then await termination of a streaming query or show the first rows of a DataFrame result."""
    if overrides := {name: kwargs.pop(name) for name in SETTINGS if name in kwargs}:
        kwargs["settings"] = replace(
            inspect.signature(JOBS[job]).parameters["settings"].default, **overrides
        )
    result = JOBS[job](spark, **kwargs)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show(30)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the requested job."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tablewright").setLevel(logging.INFO)
    spark_conf = dict(entry.split("=", 1) for entry in args.pop("conf"))
    run_job(build_session(args.pop("master"), spark_conf), **args)

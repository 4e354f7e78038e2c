"""The command line: list or run the jobs, run the study, and tune, serve or score from models."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions.hashing import DEFAULT_SEED
from ratewright.models.factors import FactorSettings
from ratewright.models.tuning import FACTOR_COUNTS, FACTOR_PENALTIES
from ratewright.plans.catalog import discover_jobs, accepts_out_dir
from ratewright.plans.study import tune_train_and_validate
from ratewright.session import start_session
from ratewright.sources.store import Store
from ratewright.sources.workspace import release_scratch
from ratewright.stages.service import ServiceRecord
from ratewright.stages.serving import score_delivery
from ratewright.stages.study import run_study


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse the subcommand and its options."""
    parser = argparse.ArgumentParser(prog="ratewright", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe every job")

    run = subparsers.add_parser("run", help="run one job on a folder of Parquet tables")
    run.add_argument(
        "job", choices=discover_jobs(), metavar="JOB", help="a name from 'list'"
    )

    study = subparsers.add_parser(
        "study", help="go from raw files to the results table"
    )
    study.add_argument(
        "--ratings", required=True, help="user::movie::rating::seconds lines"
    )
    study.add_argument("--movies", required=True, help="movie::title::genres lines")
    study.add_argument("--factors", type=int, default=FactorSettings.n_factors)
    study.add_argument(
        "--user-penalty", type=float, default=FactorSettings.user_penalty
    )
    study.add_argument(
        "--movie-penalty", type=float, default=FactorSettings.movie_penalty
    )

    tune = subparsers.add_parser(
        "tune", help="tune the factors, then train and validate the winner"
    )
    tune.add_argument("--factors", type=int, nargs="+", default=FACTOR_COUNTS)
    tune.add_argument("--penalties", type=float, nargs="+", default=FACTOR_PENALTIES)
    tune.add_argument(
        "--movie-penalties", type=float, nargs="+", help="if not the same as users'"
    )

    score = subparsers.add_parser("score", help="predict pairs from a stored model")
    score.add_argument(
        "--model", required=True, help="the output folder that holds the model"
    )
    score.add_argument(
        "--pairs", required=True, help="Parquet files with user_id and movie_id"
    )
    score.add_argument(
        "--delivery", default="pairs", help="a name for these predictions"
    )
    score.add_argument(
        "--version", help="a model's id, if not that of the one in service"
    )

    service = subparsers.add_parser(
        "service", help="show or change which model is in service"
    )
    service.add_argument(
        "--model", required=True, help="the output folder that holds the models"
    )
    action_group = service.add_mutually_exclusive_group()
    action_group.add_argument(
        "--promote", metavar="ID", help="such as hybrid_model/v000002"
    )
    action_group.add_argument(
        "--roll-back", action="store_true", help="undo the last promotion"
    )
    service.add_argument(
        "--since", type=datetime.fromisoformat, help="in UTC; by default now"
    )

    for subparser in (run, tune):
        subparser.add_argument(
            "--data", required=True, help="the folder of NAME.parquet tables"
        )
    for subparser in (study, tune):
        subparser.add_argument("--seed", type=int, default=DEFAULT_SEED)
    for subparser in (run, study, tune, score):
        subparser.add_argument(
            "--out", required=True, help="where to store results; reuse to resume"
        )
    for subparser in (run, study, tune, score, service):
        subparser.add_argument(
            "--master", help="the Spark master, if spark-submit does not set it"
        )
    return parser.parse_args(argv)


def run_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run any subcommand except ``list`` and return its persisted result."""
    if args.command == "study":
        penalties = args.user_penalty, args.movie_penalty
        settings = FactorSettings(args.factors, *penalties, seed=args.seed)
        return run_study(spark, args.ratings, args.movies, args.out, settings)
    if args.command == "tune":
        grid = args.factors, args.penalties, args.movie_penalties
        return tune_train_and_validate(spark, args.data, args.out, *grid, args.seed)
    if args.command == "score":
        pairs = spark.read.parquet(args.pairs)
        destination = args.out, args.delivery
        return score_delivery(spark, args.model, pairs, *destination, args.version)
    if args.command == "service":
        registry = ServiceRecord(Store(spark, args.model))
        if args.promote:
            registry.promote(args.promote, args.since)
        if args.roll_back:
            registry.roll_back(args.since)
        return registry.as_table()
    job = discover_jobs()[args.job]
    if accepts_out_dir(job):
        return job(spark, args.data, args.out)
    return Store(spark, args.out).publish(args.job, job(spark, args.data))


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of its result."""
    args = parse_arguments(argv)
    if args.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    with start_session(args.master) as spark:
        try:
            run_command(spark, args).show(truncate=60)
        finally:
            release_scratch(spark)

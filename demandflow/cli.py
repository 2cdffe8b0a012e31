"""Command-line interface with one subcommand per job. Each prints the first rows of its result."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from demandflow.boosting.settings import MAX_TRIAL_SECONDS, MAX_TRIALS, Settings
from demandflow.functions.metrics import APPROVAL_THRESHOLD, APPROVED, REJECTED
from demandflow.operators.pushes import DEFAULT_ROUTING, Routing
from demandflow.plans.examples import load_examples
from demandflow.plans.features import export_training_data
from demandflow.plans.ingest import register_raw_sources
from demandflow.plans.landing import LandingZone
from demandflow.plans.profiling import profile_catalog
from demandflow.plans.promotion import Registry
from demandflow.plans.pushes import dispatch_events
from demandflow.plans.retrain import RetrainConfig, retrain
from demandflow.plans.scoring import Endpoint, score_requests
from demandflow.plans.training import DEFAULT_OWNER, SearchPlan, search
from demandflow.queries import (
    channels,
    errors,
    features,
    feed,
    models,
    pushes,
    raw,
    searches,
)
from demandflow.schema import LAGS, SEED, feature_names
from demandflow.session import build_session
from demandflow.sources.catalog import Catalog
from demandflow.sources.channels import ChannelFolders
from demandflow.sources.folders import RawFolder
from demandflow.sources.inputs import SOURCE_NAMES, SourceNames, register_sources
from demandflow.sources.models import ModelStore
from demandflow.sources.raw import EXCLUSIONS
from demandflow.streaming.models import EndpointServingJob

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]

QUERIES = {
    name: query
    for module in (channels, errors, features, feed, models, pushes, raw, searches)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}


def _crawl(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Discover the CSV tables in a raw folder and update their catalog."""
    catalog = Catalog(
        RawFolder(spark, args.raw), args.output, args.database, args.exclude
    )
    changes = catalog.crawl()
    if args.publish:
        catalog.publish()
    return changes


def _profile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Profile every column of a published catalog."""
    return profile_catalog(
        Catalog.open(spark, args.catalog, args.database), args.output
    )


def _sync(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest new and modified files from a raw folder, and remove the rows of deleted files."""
    return LandingZone(spark, args.output).sync(
        RawFolder(spark, args.raw), args.exclude
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build features and write the train and validation folders."""
    if args.data:
        register_sources(spark, args.database, args.data)
    elif args.raw:
        catalog = Catalog(
            RawFolder(spark, args.raw),
            f"{args.output}/catalog",
            args.database,
            args.exclude,
        )
        catalog.crawl()
        register_raw_sources(catalog, args.output, SourceNames(*args.tables), args.days)
    export = export_training_data(
        spark,
        args.job_name,
        args.database,
        args.output,
        args.seed,
        args.files,
        args.days,
        args.lags,
    )
    return export.read_lines().groupBy("folder").count()


def _search(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a hyperparameter search on exported training data, storing every model."""
    export = ChannelFolders(spark, args.export)
    examples = load_examples(export.read_lines(), args.output, len(export.features()))
    return search(
        examples, ModelStore(spark, args.output), _build_search_plan(args), args.owner
    ).drop("metrics")


def _promote(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Register the best model of a search, and approve or reject it."""
    registry = Registry(spark, args.registry or args.models, args.threshold)
    return registry.promote(ModelStore(spark, args.models).runs.read())


def _decide(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Manually approve or reject model packages, then show the model each endpoint serves."""
    registry = Registry(spark, args.registry)
    decisions = [(package, args.approval) for package in args.packages]
    registry.decide(
        spark.createDataFrame(decisions, "package_id bigint, approval string")
    )
    return registry.serving()


def _serve(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score new requests in a folder, each with its endpoint's model."""
    registry = Registry(spark, args.registry or args.models)
    store = ModelStore(spark, args.models)
    return EndpointServingJob(
        registry, store, args.output, len(feature_names(args.lags))
    ).catch_up(args.requests)


def _score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score a table of requests with a stored model, if it is approved."""
    endpoint = Endpoint(
        ModelStore(spark, args.models),
        Registry(spark, args.registry or args.models),
        args.run,
    )
    return score_requests(
        spark.read.parquet(args.requests),
        endpoint,
        args.output,
        len(feature_names(args.lags)),
    )


def _retrain(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run or resume the full pipeline, from raw CSV files to an approval decision."""
    config = RetrainConfig(
        database=args.database,
        tables=SourceNames(*args.tables),
        exclusions=args.exclude,
        last_day=args.days,
        lags=args.lags,
        owner=args.owner,
        plan=_build_search_plan(args),
        threshold=args.threshold,
        registry=args.registry,
    )
    return retrain(spark, args.raw, args.output, config).drop("metrics")


def _dispatch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Route a table of push events to build targets and generate responses."""
    return dispatch_events(
        spark.read.parquet(args.events), args.output, Routing(args.token, args.prefix)
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query over a data folder."""
    result = QUERIES[args.name](spark, args.data)
    if not args.output:
        return result
    result.write.parquet(args.output)
    return spark.read.parquet(args.output)


def _build_search_plan(args: argparse.Namespace) -> SearchPlan:
    base = Settings(n_rounds=args.trees, seed=args.seed, n_bins=args.bins)
    return SearchPlan(
        args.trials, args.spread or args.trials, base=base, trial_seconds=args.seconds
    )


_ARGUMENTS = {
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "data": {"help": "folder with one <table>.parquet per input table"},
    "raw": {"help": "folder of raw CSV files"},
    "export": {"help": "output folder of an export"},
    "models": {"help": "output folder of a search or a retraining"},
    "catalog": {"help": "output folder of a crawl"},
    "registry": {"help": "folder of a registry"},
    "approval": {"choices": (APPROVED, REJECTED)},
    "packages": {"type": int, "nargs": "+", "help": "package ids"},
    "run": {"help": "run name of the model"},
    "requests": {"help": "Parquet table of scoring requests"},
    "events": {"help": "Parquet table of push events"},
    "output": {"help": "folder for the job's tables"},
    "--output": {"help": "new folder to write the whole result to, as Parquet"},
    "--data": {
        "help": "data folder whose sales, calendar and prices are first registered in the database"
    },
    "--raw": {
        "help": "folder of raw CSV files that is first crawled and registered in the database"
    },
    "--database": {"default": "demand", "help": "name of the catalog database"},
    "--tables": {
        "nargs": 3,
        "default": SOURCE_NAMES,
        "metavar": ("SALES", "CALENDAR", "PRICES"),
    },
    "--exclude": {
        "nargs": "*",
        "default": EXCLUSIONS,
        "help": "glob patterns of the files to skip",
    },
    "--job-name": {"default": "training export"},
    "--days": {
        "type": int,
        "help": "number of the last day to use; by default the sales table's last",
    },
    "--lags": {
        "type": int,
        "nargs": "+",
        "default": LAGS,
        "help": "how many days back each lag feature looks",
    },
    "--publish": {
        "action": "store_true",
        "help": "also store each table as Parquet under its name",
    },
    "--bins": {
        "type": int,
        "default": Settings.n_bins,
        "help": "most ranges between which a feature is split",
    },
    "--seconds": {
        "type": float,
        "default": MAX_TRIAL_SECONDS,
        "help": "time after which a trial is stopped",
    },
    "--files": {"type": int, "help": "files per channel; by default one per task"},
    "--seed": {"type": int, "default": SEED},
    "--owner": {"default": DEFAULT_OWNER},
    "--trials": {"type": int, "default": MAX_TRIALS},
    "--spread": {
        "type": int,
        "help": "trials before the search turns adaptive; by default all",
    },
    "--trees": {"type": int, "default": Settings.n_rounds},
    "--threshold": {"type": float, "default": APPROVAL_THRESHOLD},
    "--registry": {
        "help": "folder of a shared registry; by default the models' own folder"
    },
    "--token": {
        "default": DEFAULT_ROUTING.token,
        "help": "text that a modified path must contain",
    },
    "--prefix": {
        "default": DEFAULT_ROUTING.prefix,
        "help": "start of every target's name",
    },
}
_SEARCH_OPTIONS = "--owner --trials --spread --trees --bins --seconds --seed"
_SOURCE_OPTIONS = "--database --tables --exclude --days --lags"
_COMMANDS: dict[str, tuple[Command, str]] = {
    "crawl": (_crawl, "raw output --database --exclude --publish"),
    "profile": (_profile, "catalog output --database"),
    "sync": (_sync, "raw output --exclude"),
    "export": (
        _export,
        f"output --data --raw {_SOURCE_OPTIONS} --job-name --seed --files",
    ),
    "search": (_search, f"export output {_SEARCH_OPTIONS}"),
    "promote": (_promote, "models --registry --threshold"),
    "decide": (_decide, "registry approval packages"),
    "score": (_score, "models run requests output --registry --lags"),
    "serve": (_serve, "models requests output --registry --lags"),
    "retrain": (
        _retrain,
        f"raw output {_SOURCE_OPTIONS} {_SEARCH_OPTIONS} --threshold --registry",
    ),
    "dispatch": (_dispatch, "events output --token --prefix"),
    "query": (_query, "name data --output"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="demandflow", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True)
    for name, (command, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("demandflow").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"demandflow {args.job}")
    args.command(spark, args).show(truncate=60)

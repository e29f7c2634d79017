"""Command-line interface with one subcommand per job, plus ``query`` for predefined queries."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from dataclasses import asdict, replace
from datetime import date

from pyspark.sql import SparkSession

from ringfence.model import Model
from ringfence.plans.delivered_training import run_delivered_training
from ringfence.plans.ingest import extract_links, load_delivery
from ringfence.plans.restatement import run_restatement
from ringfence.plans.retraining import run_retraining
from ringfence.plans.risk_table import run_risk_table
from ringfence.plans.scoring import run_backfill, run_scoring
from ringfence.plans.training import run_recalibration, run_training
from ringfence.plans.training_export import run_export
from ringfence.queries.catalog import QUERIES
from ringfence.session import build_session
from ringfence.settings import (
    CATEGORY_FEATURES,
    ClusterSettings,
    DateRange,
    JobSettings,
    yesterday,
)
from ringfence.sources.choices import read_feature_list, read_settings
from ringfence.sources.deliveries import (
    CATEGORY_FEED,
    NUMERIC_FEED,
    SCORING_FEEDS,
    TAG_FEED,
)
from ringfence.sources.model_store import ModelStore
from ringfence.sources.tables import TableReader
from ringfence.sources.warehouse import read_sql_source

_FEED_FILES = {"numeric": NUMERIC_FEED, "categories": CATEGORY_FEED, "tags": TAG_FEED}
_DATE_ARG_KWARGS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_OPTIONS = {
    "tables": {"help": "folder of the input tables"},
    "warehouse": {
        "nargs": "+",
        "metavar": "INPUT=TABLE",
        "help": "inputs to take from Spark's catalog instead",
    },
    "out": {"help": "folder for the job's outputs"},
    "day": {
        **_DATE_ARG_KWARGS,
        "help": "the day to handle; a job's default is yesterday",
    },
    "first-day": {**_DATE_ARG_KWARGS, "help": "first day of the range"},
    "last-day": {**_DATE_ARG_KWARGS, "help": "last day of the range, included"},
    "features": {
        "nargs": "+",
        "default": CATEGORY_FEATURES,
        "help": "category columns; by default all 27",
    },
    "sample-size": {
        "type": int,
        "help": "use a uniform sample of this many events; by default all",
    },
    "risk-table": {"help": "folder that the risk-table job wrote"},
    "models": {
        "help": "folder of model versions; scoring otherwise uses the table model_store"
    },
    "files": {"help": "folder of delivered CSV day folders, to read the feeds from"},
    "feed": {"choices": list(_FEED_FILES), "help": "which feed's files to load"},
    "multiline": {
        "action": "store_true",
        "help": "quoted values in the files may hold line breaks",
    },
    "buckets": {
        "type": int,
        "help": "also store the session-days in this many buckets, the same for both feeds",
    },
    "good-one-in": {
        "type": int,
        "default": ClusterSettings.negative_weight,
        "help": "keep one good session-day in N",
    },
    "events-table": {"help": "name of the sign-up events in Spark's catalog"},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
    "result": {
        "help": "new folder for the result as Parquet; by default its first rows are shown"
    },
    "feature-list": {
        "help": "JSON file that declares the inputs for --files; by default all that the files bring"
    },
    "settings": {
        "nargs": "+",
        "default": (),
        "metavar": "FILE",
        "help": "JSON files of settings, as tuning saves",
    },
}
_DEFAULT_SETTINGS = asdict(JobSettings())


def _run_risk_table(spark: SparkSession, args: Namespace) -> None:
    """Build the table of fraud rates per category."""
    rules = _settings(spark, args).vocabulary
    run_risk_table(
        _load_tables(spark, args),
        _days(args),
        args.out,
        args.features,
        rules,
        args.sample_size,
    )


def _run_train(spark: SparkSession, args: Namespace) -> None:
    """Train a model and save it as a new version."""
    settings = _settings(spark, args)
    if args.files:
        features = (
            read_feature_list(spark, args.feature_list) if args.feature_list else None
        )
        paths = args.risk_table, args.models
        run_delivered_training(
            spark, args.files, _days(args), *paths, settings, features, args.multiline
        )
    elif args.feature_list or not args.tables:
        raise SystemExit("give --tables, or --files with or without --feature-list")
    else:
        run_training(
            _load_tables(spark, args),
            args.risk_table,
            args.models,
            settings.encoder,
            settings.clusters,
        )


def _run_recalibrate(spark: SparkSession, args: Namespace) -> None:
    """Recalibrate the latest model's high-risk clusters and distance threshold, using its saved settings by default."""
    store = ModelStore(spark, args.models)
    settings = _settings(spark, args, store.settings(store.load().version))
    run_recalibration(_load_tables(spark, args), args.models, settings.clusters)


def _run_score(spark: SparkSession, args: Namespace) -> None:
    """Score one day and publish its customer list."""
    tables = _load_tables(spark, args)
    model = _model(spark, args)
    day = args.day or yesterday()
    if args.files:
        feeds = (
            replace(feed.for_model(model.manifest), multiline=args.multiline)
            for feed in SCORING_FEEDS
        )
        tables = tables.with_deliveries(args.files, feeds, DateRange.single(day))
    run_scoring(tables, model, args.out, day)


def _run_backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill missing customer lists for a date range."""
    run_backfill(_load_tables(spark, args), _model(spark, args), args.out, _days(args))


def _run_restate(spark: SparkSession, args: Namespace) -> None:
    """Restate results for a date range from corrected feeds, and count added and withdrawn customers."""
    changes_df = run_restatement(
        _load_tables(spark, args), _model(spark, args), args.out, _days(args)
    )
    changes_df.groupBy("change_kind").count().show()


def _run_export(spark: SparkSession, args: Namespace) -> None:
    """Label the session-days in a date range and export them as training files."""
    run_export(
        _load_tables(spark, args), _days(args), args.out, args.good_one_in
    ).groupBy("tag").count().show()


def _run_retrain(spark: SparkSession, args: Namespace) -> None:
    """Build a risk table for a date range, then train and score, resuming any interrupted run."""
    tables = _load_tables(spark, args)
    settings = _settings(spark, args)
    run_retraining(
        tables,
        _days(args),
        args.out,
        args.day,
        settings.encoder,
        settings.clusters,
        settings.vocabulary,
    )


def _run_load(spark: SparkSession, args: Namespace) -> None:
    """Load one day's CSV files into a date-partitioned table."""
    feed = replace(_FEED_FILES[args.feed], multiline=args.multiline)
    load_delivery(
        spark, args.files, feed, args.day or yesterday(), args.out, args.buckets
    )


def _run_links(spark: SparkSession, args: Namespace) -> None:
    """Extract session-to-customer links from the warehouse."""
    extract_links(spark, args.events_table, _days(args), args.out)


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query: a report, a merge of late-arriving data, or a stream over the available data."""
    query = QUERIES[args.name]
    query_params = inspect.signature(query).parameters
    date_range = _days(args) if args.first_day or args.last_day else None
    cli_options = {
        "folder": args.out,
        "day": args.day,
        "days" if "days" in query_params else "window": date_range,
    }
    query_kwargs = {
        name: value for name, value in cli_options.items() if value is not None
    }
    if unsupported := sorted(query_kwargs.keys() - query_params.keys()):
        raise SystemExit(f"{args.name} takes no {' or '.join(unsupported)}")
    result_df = query(spark, args.tables, **query_kwargs)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show()


# Maps each command to (handler, required options, optional options).
_COMMANDS = {
    "risk-table": (
        _run_risk_table,
        ["tables", "first-day", "last-day", "out"],
        ["warehouse", "features", "sample-size"],
    ),
    "train": (
        _run_train,
        ["risk-table", "models"],
        [
            "tables",
            "warehouse",
            "files",
            "multiline",
            "first-day",
            "last-day",
            "feature-list",
        ],
    ),
    "recalibrate": (_run_recalibrate, ["tables", "models"], ["warehouse"]),
    "score": (
        _run_score,
        ["tables", "out"],
        ["warehouse", "files", "multiline", "models", "day"],
    ),
    "backfill": (
        _run_backfill,
        ["tables", "first-day", "last-day", "out"],
        ["warehouse", "models"],
    ),
    "restate": (
        _run_restate,
        ["tables", "first-day", "last-day", "out"],
        ["warehouse", "models"],
    ),
    "export": (
        _run_export,
        ["tables", "first-day", "last-day", "out"],
        ["warehouse", "good-one-in"],
    ),
    "retrain": (
        _run_retrain,
        ["tables", "first-day", "last-day", "out"],
        ["warehouse", "day"],
    ),
    "load": (_run_load, ["files", "feed", "out"], ["day", "multiline", "buckets"]),
    "links": (_run_links, ["events-table", "first-day", "last-day", "out"], []),
    "query": (
        _run_query,
        ["name", "tables"],
        ["out", "result", "day", "first-day", "last-day"],
    ),
}
# Settings sections accepted by each command. Every field is exposed as a CLI option, e.g. --clusters-count.
_SETTINGS_SECTIONS = {
    "risk-table": ["vocabulary"],
    "train": ["encoder", "clusters"],
    "recalibrate": ["clusters"],
    "retrain": list(_DEFAULT_SETTINGS),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (``sys.argv[1:]`` by default) and run the selected command."""
    parser = ArgumentParser(
        prog="ringfence", description="Find fraud rings among sign-up sessions."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, required, optional) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in required + optional:
            subparser.add_argument(
                f"--{option}", required=option in required, **_OPTIONS[option]
            )
        if name in _SETTINGS_SECTIONS:
            _add_settings_arguments(subparser, _SETTINGS_SECTIONS[name])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ringfence").setLevel(logging.INFO)
    args.run(build_session(f"ringfence {args.command}"), args)


def _add_settings_arguments(parser: ArgumentParser, sections: Sequence[str]) -> None:
    parser.add_argument("--settings", **_OPTIONS["settings"])
    for section in sections:
        group = parser.add_argument_group(f"{section} settings")
        for name, default in _DEFAULT_SETTINGS[section].items():
            kwargs = (
                {"type": int, "nargs": "+"}
                if isinstance(default, tuple)
                else {"type": type(default)}
            )
            group.add_argument(
                f"--{section}-{name.replace('_', '-')}",
                metavar="N",
                help=f"default {default}",
                **kwargs,
            )


def _settings(
    spark: SparkSession, args: Namespace, base: JobSettings = JobSettings()
) -> JobSettings:
    """Return ``base`` overridden first by the ``--settings`` files and then by individual CLI options."""
    overrides = {}
    for section in _SETTINGS_SECTIONS[args.command]:
        options = {
            name: getattr(args, f"{section}_{name}")
            for name in _DEFAULT_SETTINGS[section]
        }
        overrides[section] = {
            name: value for name, value in options.items() if value is not None
        }
    return read_settings(spark, *args.settings, base=base).changed(overrides)


def _load_tables(spark: SparkSession, args: Namespace) -> TableReader:
    catalog_tables = (entry.split("=", 1) for entry in args.warehouse or [])
    return TableReader(
        spark,
        args.tables,
        {name: read_sql_source(spark, table) for name, table in catalog_tables},
    )


def _days(args: Namespace) -> DateRange:
    if not (args.first_day and args.last_day):
        raise SystemExit("give both --first-day and --last-day")
    return DateRange(args.first_day, args.last_day)


def _model(spark: SparkSession, args: Namespace) -> Model:
    return (
        ModelStore(spark, args.models).load()
        if args.models
        else TableReader(spark, args.tables).current_model()
    )

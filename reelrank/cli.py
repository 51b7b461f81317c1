"""Command-line interface with one subcommand per job, each operating on the tables of a single store."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from reelrank import tables
from reelrank.operators import tuning
from reelrank.operators.als import AlsSettings
from reelrank.plans import (
    exporting,
    loading,
    maintenance,
    publishing,
    refresh,
    serving,
    training,
    upkeep,
)
from reelrank.queries import all_queries
from reelrank.session import build_session, create_scratch_path
from reelrank.sources import connectors, delivery, feeds
from reelrank.sources.store import Store, Table
from reelrank.sources.views import run_sql_with_views
from reelrank.streaming import ratings, requests
from reelrank.streaming.runner import BATCH_INTERVAL, TRIGGER_AVAILABLE_NOW

Argument = tuple[str, dict[str, Any]]
Handler = Callable[[Store, Namespace], None]

COMMANDS: dict[str, tuple[Handler, tuple[Argument, ...]]] = {}

# Change type -> (table that defines the input schema, job that applies the batch).
CHANGE_HANDLERS = {
    "ratings": (tables.RATING_EVENTS, maintenance.upsert_ratings),
    "signups": (tables.REQUESTS, maintenance.register_users),
    "preferences": (tables.REQUESTS, maintenance.add_preferences),
    "tags": (tables.REQUESTS, maintenance.take_in_tags),
    "removals": (tables.REQUESTS, maintenance.apply_removals),
    "index": (tables.REQUESTS, maintenance.refresh_search_index),
}

# Live rating input format -> (schema, function that starts the streaming query).
RATING_FEEDS = {
    "events": (tables.RATING_EVENTS.schema, ratings.start_rating_stream),
    "payloads": (ratings.PAYLOAD_SCHEMA, ratings.start_payload_stream),
    "log": (tables.SERVER_LOG.schema, ratings.start_log_stream),
}
REQUEST_STREAMS = {
    "accounts": requests.start_account_stream,
    "tags": requests.start_tag_stream,
    "catalog": requests.start_catalog_stream,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the selected job, creating a session if ``spark`` is not given."""
    parser = build_parser()
    args = parser.parse_args(argv)
    required_option = "base" if args.command == "query" else "store"
    if getattr(args, required_option) is None:
        parser.error(f"{args.command} needs --{required_option}")
    if args.command == "query" and args.store:
        parser.error("query reads only --base; use serve or sql to answer from a store")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("reelrank").setLevel(logging.INFO)
    spark = spark or build_session(f"reelrank {args.command}", args.master)
    args.handler(
        Store(
            spark,
            args.store or create_scratch_path(spark, "store"),
            args.base,
            args.store_format,
        ),
        args,
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subparser for each entry in :data:`COMMANDS`."""
    parser = argparse.ArgumentParser(
        prog="reelrank", description="The data jobs of a movie recommendation site."
    )
    parser.add_argument("--store", help="the folder that jobs keep their tables in")
    parser.add_argument(
        "--base",
        help="a folder of <name>.parquet tables to start from; it is only read",
    )
    parser.add_argument(
        "--store-format", default="parquet", help="the Spark file format of the store"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for flag, kwargs in arguments:
            subparser.add_argument(flag, **kwargs)
    return parser


def _command(name: str, *arguments: Argument) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        COMMANDS[name] = handler, arguments
        return handler

    return register


def _argument(flag: str, help: str, **kwargs: Any) -> Argument:
    return flag, {"help": help, **kwargs}


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


DELIVERY_ARG = _argument(
    "delivery", "the folder with movies.csv, ratings.csv and tags.csv"
)
STRICT_ARG = _argument(
    "--strict",
    "fail on an invalid line instead of setting it aside",
    action="store_true",
)
TABLE_ARG = _argument(
    "table",
    "one of %(choices)s",
    choices=sorted(tables.TABLES_BY_NAME),
    metavar="table",
)
MAX_NEIGHBOURS_ARG = _argument(
    "--max-neighbours", "keep only so many similar movies per movie", type=int
)
RANK_ARG = _argument(
    "--rank", "the length of the vectors", type=int, default=AlsSettings.rank
)
REG_ARG = _argument(
    "--reg", "the regularisation per rating", type=float, default=AlsSettings.reg
)
ITERATIONS_ARG = _argument(
    "--iterations",
    "how often both sides are fitted",
    type=int,
    default=AlsSettings.iterations,
)
SEED_ARG = _argument(
    "--seed",
    "the seed of the first vectors and the split",
    type=int,
    default=AlsSettings.seed,
)
MODEL_ARGS = (RANK_ARG, REG_ARG, ITERATIONS_ARG, SEED_ARG, MAX_NEIGHBOURS_ARG)
CONNECTOR_ARGS = (
    _argument("--format", "the Spark data source outside the store", default="parquet"),
    _argument(
        "--option",
        "an option of that source as KEY=VALUE",
        type=_parse_key_value,
        action="append",
        default=[],
    ),
)
FEED_ARGS = (
    _argument(
        "source", "the folder to stream files from, or with --format kafka the topic"
    ),
    *CONNECTOR_ARGS,
    _argument("--interval", "the time between batches", default=BATCH_INTERVAL),
    _argument(
        "--drain",
        "work off what is there and stop",
        dest="interval",
        action="store_const",
        const=TRIGGER_AVAILABLE_NOW,
    ),
)
GRID_ARGS = (
    _argument(
        "--ranks",
        "the vector lengths to try",
        type=int,
        nargs="+",
        default=tuning.GRID_RANKS,
    ),
    _argument(
        "--regs",
        "the regularisations to try",
        type=float,
        nargs="+",
        default=tuning.GRID_REGS,
    ),
    ITERATIONS_ARG,
    SEED_ARG,
)
KEEP_ARG = _argument(
    "--keep",
    "what to keep current",
    nargs="*",
    choices=ratings.OUTPUTS,
    default=["lists"],
)
REQUESTS_ARG = _argument("requests", "Parquet files of site requests")
OUTPUT_ARG = _argument(
    "--output", "a new folder for the result; without it the first rows are shown"
)


@_command("validate", DELIVERY_ARG)
def _validate(store: Store, args: Namespace) -> None:
    """Quarantine a delivery's unusable lines and report the counts per file."""
    loading.validate_delivery(store, delivery.read_delivery(store.spark, args.delivery))
    store.read(tables.DELIVERY_REPORT).show()


@_command("load", DELIVERY_ARG, STRICT_ARG)
def _load(store: Store, args: Namespace) -> None:
    """Replace the movies, ratings, tags and search documents with a delivery."""
    loading.load_dataset(store, args.delivery, args.strict)


@_command("merge-catalog", DELIVERY_ARG, STRICT_ARG)
def _merge_catalog(store: Store, args: Namespace) -> None:
    """Upsert a delivery's movies into the catalog."""
    lines_df = delivery.read_lines(store.spark, args.delivery, delivery.MOVIE_FILE)
    loading.merge_catalog_delivery(store, lines_df, args.strict).groupBy(
        "outcome"
    ).count().show()


@_command("statistics")
def _rebuild_statistics(store: Store, _args: Namespace) -> None:
    """Rebuild the rating counts, monthly counts, averages and genre lists."""
    publishing.publish_statistics(store)


@_command("tune", *GRID_ARGS)
def _tune(store: Store, args: Namespace) -> None:
    """Find the model's rank and regularisation with the least held-out error."""
    best_settings = training.tune_model(
        store, args.ranks, args.regs, _build_als_settings(args)
    )
    store.read(tables.TUNING_RESULTS).orderBy("rmse").show(
        len(args.ranks) * len(args.regs)
    )
    print(f"best: --rank {best_settings.rank} --reg {best_settings.reg}")


@_command("train", *MODEL_ARGS)
def _train(store: Store, args: Namespace) -> None:
    """Train the factor model and publish its vectors, user lists and movie lists."""
    training.publish_model(store, _build_als_settings(args), args.max_neighbours)


@_command("continue-training", REG_ARG, ITERATIONS_ARG)
def _continue_training(store: Store, args: Namespace) -> None:
    """Train on from the saved movie vectors and report the error after each iteration."""
    training.continue_training(store, _build_als_settings(args)).orderBy(
        "iteration"
    ).show(args.iterations)


@_command("lists", MAX_NEIGHBOURS_ARG)
def _publish_recommendations(store: Store, args: Namespace) -> None:
    """Publish the user lists and movie lists of the saved vectors."""
    training.publish_user_lists(store)
    training.publish_movie_lists(store, args.max_neighbours)


@_command("content", MAX_NEIGHBOURS_ARG)
def _publish_content_recommendations(store: Store, args: Namespace) -> None:
    """Publish each movie's list of movies with similar genres."""
    publishing.publish_content_lists(store, args.max_neighbours)


@_command("index")
def _rebuild_search_index(store: Store, _args: Namespace) -> None:
    """Rebuild the search documents and the term table."""
    publishing.publish_index(store)


@_command("serve", REQUESTS_ARG, OUTPUT_ARG)
def _serve(store: Store, args: Namespace) -> None:
    """Answer picks, similar movies, searches and home pages from the published tables."""
    _write_or_show(
        serving.serve_requests(
            store, _read_input(store, tables.REQUESTS, args.requests)
        ),
        args.output,
    )


@_command("shelves", REQUESTS_ARG)
def _precompute_home_pages(store: Store, args: Namespace) -> None:
    """Precompute the home page of everyone who asked for it."""
    serving.publish_home_shelves(
        store, _read_input(store, tables.REQUESTS, args.requests)
    )


@_command(
    "refresh",
    DELIVERY_ARG,
    _argument("--only", "run just this job", choices=refresh.JOBS),
    *MODEL_ARGS,
)
def _refresh(store: Store, args: Namespace) -> None:
    """Run load, statistics, index, train and content in order, going on where a stopped run left off."""
    refresh.batch_refresh(
        store, args.delivery, args.only, _build_als_settings(args), args.max_neighbours
    )
    if args.only is None:
        refresh.publication_report(store).show()


@_command(
    "retrain",
    _argument("--events", "Parquet files of live ratings that no stream has applied"),
    *GRID_ARGS,
    MAX_NEIGHBOURS_ARG,
)
def _retrain(store: Store, args: Namespace) -> None:
    """Merge live ratings, tune and retrain the model, and renew every served list."""
    events_df = (
        _read_input(store, tables.RATING_EVENTS, args.events) if args.events else None
    )
    refresh.retrain(
        store,
        events_df,
        args.ranks,
        args.regs,
        _build_als_settings(args),
        args.max_neighbours,
    )


@_command(
    "apply",
    _argument("kind", "what to apply", choices=CHANGE_HANDLERS),
    _argument("changes", "Parquet files"),
)
def _apply_changes(store: Store, args: Namespace) -> None:
    """Apply a batch of live ratings or site requests. Applying it again changes nothing."""
    table, job = CHANGE_HANDLERS[args.kind]
    job(store, _read_input(store, table, args.changes))


@_command(
    "stream-ratings",
    _argument("form", "typed events, payloads or raw log lines", choices=RATING_FEEDS),
    *FEED_ARGS,
    KEEP_ARG,
)
def _stream_ratings(store: Store, args: Namespace) -> None:
    """Keep ratings, queues, real-time lists and statistics current from live ratings."""
    schema, start_stream = RATING_FEEDS[args.form]
    start_stream(
        store, _read_feed(store, schema, args), args.keep, args.interval
    ).awaitTermination()


@_command(
    "stream-topic",
    *FEED_ARGS,
    KEEP_ARG,
    _argument(
        "--consumer",
        "a name for this reader's progress; a new one starts over",
        default="live",
    ),
    _argument(
        "--start",
        "the first offset to read as PARTITION=OFFSET",
        type=_parse_key_value,
        nargs="*",
        default=[],
    ),
)
def _stream_topic(store: Store, args: Namespace) -> None:
    """Stream a partitioned topic of ratings, or go back and recover what an earlier consumer missed."""
    records_df = _read_feed(store, ratings.TOPIC_SCHEMA, args)
    offsets = {int(key): int(value) for key, value in args.start}
    query = ratings.start_topic_stream(
        store,
        records_df,
        args.keep,
        args.interval,
        consumer=args.consumer,
        starting_offsets=offsets,
    )
    query.awaitTermination()
    store.read(tables.TOPIC_REPORT).groupBy("consumer", "topic_partition").sum(
        "n_recovered", "n_repeated"
    ).show()


@_command(
    "stream-requests",
    _argument("target", "the table to maintain", choices=REQUEST_STREAMS),
    *FEED_ARGS,
)
def _stream_requests(store: Store, args: Namespace) -> None:
    """Maintain the accounts, the tags, or the tags and the catalog from a stream of site requests."""
    REQUEST_STREAMS[args.target](
        store, _read_feed(store, tables.REQUESTS.schema, args), args.interval
    ).awaitTermination()


@_command(
    "forward-log",
    *FEED_ARGS,
    _argument("destination", "the folder or topic to write to, in the same format"),
)
def _forward_log(store: Store, args: Namespace) -> None:
    """Pick the rating messages out of the server's log and pass their payloads on."""
    lines_df = _read_feed(store, tables.SERVER_LOG.schema, args)
    checkpoint_dir = store.progress_folder("forward_payloads")
    options = {
        **dict(args.option),
        "topic" if args.format == "kafka" else "path": args.destination,
    }
    ratings.forward_payloads(
        lines_df, checkpoint_dir, options, args.format, args.interval
    ).awaitTermination()


@_command("compact", (TABLE_ARG[0], {**TABLE_ARG[1], "nargs": "?"}))
def _compact(store: Store, args: Namespace) -> None:
    """Rewrite a table with its pending changes merged in or, without a name, compact all that are due."""
    if args.table:
        store.compact(tables.TABLES_BY_NAME[args.table])
    else:
        print(*upkeep.compact_tables_if_needed(store), sep="\n")


@_command("unused")
def _list_unused_folders(store: Store, _args: Namespace) -> None:
    """List the folders of the store that no current table uses."""
    for folder in store.unused_folders():
        print(folder)


@_command("import", TABLE_ARG, *CONNECTOR_ARGS)
def _import(store: Store, args: Namespace) -> None:
    """Replace a table with a collection from any Spark data source."""
    connectors.import_table(
        store, tables.TABLES_BY_NAME[args.table], args.format, dict(args.option)
    )


@_command(
    "export",
    TABLE_ARG,
    *CONNECTOR_ARGS,
    _argument(
        "--mode",
        "what to do about an existing collection",
        choices=connectors.SAVE_MODES,
        default="create",
    ),
)
def _export(store: Store, args: Namespace) -> None:
    """Write a table to a collection of any Spark data source."""
    connectors.export_table(
        store,
        tables.TABLES_BY_NAME[args.table],
        args.format,
        dict(args.option),
        args.mode,
    )


@_command(
    "export-site",
    _argument("destination", "the folder of the collections"),
    *CONNECTOR_ARGS,
    _argument("--replace", "replace collections that exist", action="store_true"),
)
def _export_site(store: Store, args: Namespace) -> None:
    """Export the base, search and statistics tables as collections of files."""
    destination = connectors.FileCollectionStore(
        store.spark, args.destination, args.format, **dict(args.option)
    )
    exporting.export_site(store, destination, args.replace)


@_command(
    "sql",
    _argument(
        "statements",
        "NAME=SELECT ...; later ones can read earlier ones",
        type=_parse_key_value,
        nargs="+",
    ),
    OUTPUT_ARG,
)
def _run_sql(store: Store, args: Namespace) -> None:
    """Run SQL on the stored tables, each a view under its name."""
    views = {
        name: store.read(table)
        for name, table in tables.TABLES_BY_NAME.items()
        if store.has(table)
    }
    _write_or_show(
        run_sql_with_views(store.spark, views, dict(args.statements)), args.output
    )


@_command(
    "query",
    _argument(
        "name", "one of %(choices)s", choices=sorted(all_queries()), metavar="name"
    ),
    OUTPUT_ARG,
)
def _query(store: Store, args: Namespace) -> None:
    """Run a ready-made query on the tables in --base; it needs no store."""
    _write_or_show(all_queries()[args.name](store.spark, args.base), args.output)


def _build_als_settings(args: Namespace) -> AlsSettings:
    return AlsSettings(
        **{
            name: value
            for name, value in vars(args).items()
            if hasattr(AlsSettings, name)
        }
    )


def _read_input(store: Store, table: Table, path: str) -> DataFrame:
    return store.spark.read.schema(table.schema).parquet(path)


def _read_feed(store: Store, schema: str, args: Namespace) -> DataFrame:
    return feeds.read_feed(
        store.spark, args.source, schema, args.format, dict(args.option)
    )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()

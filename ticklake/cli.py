"""Build and maintain a lake of market price bars, or run a named query."""

import json
import logging
from argparse import ArgumentError, ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import SparkSession

from ticklake import commands
from ticklake.catalog import QUERIES, get_query_description
from ticklake.functions.dates import date_range
from ticklake.functions.times import parse_moment
from ticklake.plans.recovery import adopt, catch_up
from ticklake.plans.refresh import (
    MissingDayError,
    rebuild,
    refresh_gold,
    refresh_silver,
)
from ticklake.session import build_session
from ticklake.sources.datasets import MissingTableError
from ticklake.sources.lake import LAYERS, DeduplicationStrategy
from ticklake.sources.object_store import TUNING_OPTIONS, ObjectStoreConfig

log = logging.getLogger(__name__)

_DAILY_JOBS = {
    "silver": (refresh_silver, "replace the dates' silver from their bronze snapshots"),
    "gold": (refresh_gold, "replace the dates' gold from their silver"),
    "rebuild": (rebuild, "replace the dates' silver and then their gold"),
    "catch-up": (catch_up, "rebuild only those of the dates that are missing or stale"),
    "adopt": (adopt, "accept as built the dates that another tool has kept up to date"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status: 1 for invalid arguments or missing input.

    A job prints its report as one line of JSON. A session that is passed in is left running.
    """
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ticklake").setLevel(logging.INFO)
    try:
        options = _parse_args(argv)
    except (ArgumentError, ValueError) as error:
        log.error("%s (see --help)", error)
        return 1
    if options.command == "list":
        print(
            "\n".join(
                f"{name}: {get_query_description(name)}" for name in sorted(QUERIES)
            )
        )
        return 0

    session = spark or build_session(f"ticklake {options.command}")
    try:
        if options.store:
            commands.configure_object_store(session, options)
        report = options.run(session, options)
    except (MissingDayError, MissingTableError) as error:
        log.error("%s", error)
        return 1
    finally:
        if spark is None:
            session.stop()
    if report:
        print(json.dumps(report, default=str))
    return 0


def _parse_args(argv: Sequence[str] | None) -> Namespace:
    """Parse the arguments and validate as much as possible before starting Spark."""
    options = _build_parser().parse_args(
        argv, Namespace(first=None, last=None, days=None, layers=None)
    )
    options.store = (
        _build_object_store(options) if getattr(options, "endpoint", None) else None
    )
    if "lake" not in options or _reads_only_data_dir(options):
        return options
    options.layers = [_layer_uri(options, layer) for layer in LAYERS]
    if (options.first, options.last) != (None, None):
        options.days = date_range(options.first, options.last)
    return options


def _build_object_store(options: Namespace) -> ObjectStoreConfig:
    tuning = {name: getattr(options, name) for name in TUNING_OPTIONS}
    return ObjectStoreConfig.from_environment(options.endpoint, **tuning)


def _reads_only_data_dir(options: Namespace) -> bool:
    lake_args = (getattr(options, name) for name in ("lake", *LAYERS, "first", "last"))
    return options.command == "query" and bool(options.data_dir) and not any(lake_args)


def _layer_uri(options: Namespace, layer: str) -> str:
    if uri := getattr(options, layer):
        return uri
    if not options.lake:
        raise ValueError(f"either --lake or --{layer} is required")
    return f"{options.lake.rstrip('/')}/{layer}"


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("ticklake", description=__doc__, exit_on_error=False)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable | None, summary: str, *arg_groups: Callable
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, exit_on_error=False
        )
        subparser.set_defaults(run=handler)
        for add_arguments in arg_groups:
            add_arguments(subparser)
        return subparser

    def add_batch_command(
        name: str, handler: Callable, summary: str, *arg_groups: Callable
    ) -> None:
        add_command(
            name,
            handler,
            summary,
            _add_date_args,
            _add_lake_args,
            _add_store_args,
            *arg_groups,
        )

    def add_stream_command(
        name: str, handler: Callable, jobs: dict, summary: str, *arg_groups: Callable
    ) -> None:
        add_command(
            name, handler, summary, *arg_groups, _add_store_args, _add_streaming_args
        ).add_argument("job", choices=jobs)

    add_batch_command(
        "ingest",
        commands.run_ingest,
        "land fetched bars, then rebuild their dates",
        _add_feed_arg,
    )
    for name, (job, summary) in _DAILY_JOBS.items():
        add_batch_command(name, partial(commands.run_daily_job, job), summary)
    add_batch_command(
        "compact", commands.run_compact, "merge the dates' small silver files"
    )
    add_batch_command(
        "upsert", commands.run_upsert, "merge the dates' latest bronze bars into silver"
    )
    add_batch_command(
        "screen",
        commands.run_screen,
        "sort bronze records into sound and rejected",
        _add_output_arg,
    )
    add_batch_command(
        "salvage",
        commands.run_salvage,
        "rescue the records of damaged snapshots",
        _add_output_arg,
    )
    add_batch_command(
        "as-of",
        commands.run_as_of,
        "write silver as it stood at a moment",
        _add_moment_arg,
        _add_output_arg,
    )
    add_batch_command(
        "purge",
        commands.run_purge,
        "delete unlisted assets from all layers",
        _add_tickers_arg,
    )
    summary = "set which copy of a bar the lake's silver keeps"
    keep_parser = add_command(
        "keep", commands.run_keep, summary, _add_lake_args, _add_store_args
    )
    keep_parser.add_argument(
        "survivor", type=DeduplicationStrategy, choices=list(DeduplicationStrategy)
    )

    summary = "keep a layer current from the one before it"
    add_stream_command(
        "follow", commands.run_follow, commands.LAYER_STREAMS, summary, _add_lake_args
    )
    summary = "keep a table current from the lake's arriving files"
    add_stream_command(
        "watch",
        commands.run_watch,
        commands.LAKE_STREAMS,
        summary,
        _add_lake_args,
        _add_output_arg,
    )
    summary = "keep a table current from the feed's arriving files"
    add_stream_command(
        "watch-feed",
        commands.run_watch_feed,
        commands.FEED_STREAMS,
        summary,
        _add_feed_arg,
        _add_output_arg,
    )

    add_command("list", None, "show the named queries")
    summary = "run a named query on tables or on a lake"
    add_command(
        "query",
        commands.run_query,
        summary,
        _add_query_args,
        _add_lake_args,
        _add_store_args,
    )
    return parser


def _add_date_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "first", metavar="DATE", help="the business date, as YYYY-MM-DD"
    )
    parser.add_argument(
        "last", metavar="LAST_DATE", nargs="?", help="the last date of a range"
    )


def _add_lake_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--lake", metavar="URI", help="the folder that holds the three layers"
    )
    for layer in LAYERS:
        parser.add_argument(
            f"--{layer}", metavar="URI", help=f"{layer}, if not in that folder"
        )


def _add_store_args(parser: ArgumentParser) -> None:
    group = parser.add_argument_group(
        "object store", "applies to every bucket named here"
    )
    group.add_argument(
        "--endpoint",
        metavar="URL",
        help="an S3-compatible store; its keys are AWS_ACCESS_KEY_ID and AWS_SECRET_ACCESS_KEY",
    )
    for name in TUNING_OPTIONS:
        flag = f"--{name.replace('_', '-')}"
        default = getattr(ObjectStoreConfig, name)
        group.add_argument(
            flag, metavar="N", type=int, default=default, help=f"default: {default}"
        )


def _add_moment_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--moment",
        type=parse_moment,
        required=True,
        help="in ISO form; UTC unless it says",
    )


def _add_tickers_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--tickers", metavar="URI", required=True, help="the list, as Parquet"
    )


def _add_feed_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--feed", metavar="URI", required=True, help="fetched bars, as Parquet"
    )


def _add_output_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", metavar="URI", required=True, help="the job's own folder"
    )


def _add_streaming_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint", metavar="URI", required=True, help="the saved progress"
    )
    parser.add_argument(
        "--every", help="an interval such as '1 minute'; else stop when caught up"
    )
    parser.add_argument(
        "--batch-bytes",
        type=int,
        default=64 * 2**30,
        help="a backlog is worked off in batches of this much input (default: 64 GiB)",
    )


def _add_query_args(parser: ArgumentParser) -> None:
    parser.add_argument("name", metavar="NAME", choices=sorted(QUERIES))
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", nargs="?", help="a folder of input tables"
    )
    parser.add_argument(
        "--date", dest="first", help="read only this business date of the lake"
    )
    parser.add_argument(
        "--until", dest="last", help="and the dates after it, up to this one"
    )
    parser.add_argument(
        "--output", metavar="URI", help="a new folder for the result, as Parquet"
    )

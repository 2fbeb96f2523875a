"""Run the inspection jobs and named queries from the command line or with spark-submit.

``@FILE`` reads arguments from a file, one per line, so a feed's settings can be saved and reused.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from platelens.catalog import Query, discover_queries
from platelens.datasets import load_raw_feed
from platelens.errors import CommitConflict, FeedError, ValidationError
from platelens.jobs import daily, exports, per_source, release
from platelens.lookup.search import search_published_records
from platelens.operators.cleaning import clean_inspections
from platelens.operators.fields import FIELDS
from platelens.session import build_session
from platelens.settings import FAIL, MODES, BuildSettings, as_utc
from platelens.sinks.versions import VersionedFolder
from platelens.sources import feed, published
from platelens.sources.tables import read_table, stream_table
from platelens.streaming.days import refresh_days
from platelens.streaming.increments import StreamOutput

Command = Callable[[SparkSession, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. If a feed or release is rejected, exit with the reason and status 1."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    try:
        options.command(build_session(), options)
    except (FeedError, ValidationError, CommitConflict) as error:
        raise SystemExit(f"platelens: {error}") from error


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build a release from one feed: venues, inspections, keyed table and metadata."""
    settings = BuildSettings(
        as_of=options.as_of,
        years=options.years,
        field_map=dict(options.field),
        mode=options.mode,
        date_formats=tuple(options.date_format),
    )
    published_release = release.publish(
        spark,
        options.source,
        options.out,
        settings,
        options.format,
        not options.single_line,
    )
    published_release.summary().show()
    print(published_release.path)


def _slim(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the four-column CSV directly from a feed."""
    raw_feed = feed.read_feed(
        spark, options.source, options.format, not options.single_line
    )
    print(exports.export_slim_csv(raw_feed, options.out, options.date_format))


def _sources(spark: SparkSession, options: argparse.Namespace) -> None:
    """Process each publisher's landed files using that publisher's settings."""
    tables = (
        read_table(spark, options.tables, name)
        for name in ("feed_sources", "feed_files")
    )
    print(
        per_source.build_sources(
            *tables, options.as_of, options.out, options.date_format
        ).path
    )


def _daily(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill the missing daily releases in a date range."""
    raw_feed = load_raw_feed(spark, options.tables)
    inspections = clean_inspections(raw_feed, dict(options.field), options.date_format)
    published_dates = daily.daily_rebuild(
        inspections, options.first, options.last, options.tables, options.out
    )
    print("published:", ", ".join(map(str, published_dates)) or "nothing new")


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert the feed's new deliveries into the table keyed by premise and day."""
    refresh_days(
        stream_table(spark, options.tables, "inspection_feed"),
        read_table(spark, options.tables, "stored_days"),
        StreamOutput(options.out, options.every),
        dict(options.field),
        options.date_format,
    ).awaitTermination()


def _lookup(spark: SparkSession, options: argparse.Namespace) -> None:
    """Search published CSV files by name or address, and list each hit's history."""
    path = options.files
    if VersionedFolder(spark, path).version:
        path = release.Release.current(spark, path).inspections_path
    records = published.read_published(spark, path)
    results = search_published_records(
        records, options.search, date_formats=options.date_format
    )
    _save_or_show(results.orderBy("hit_no", "line_no"), options)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query on the warehouse tables."""
    query = discover_queries()[options.name]
    query_kwargs = {
        param.name: getattr(options, param.name)
        for param in _get_query_parameters(query)
    }
    _save_or_show(query(spark, options.tables, **query_kwargs), options)


def _unused(spark: SparkSession, options: argparse.Namespace) -> None:
    """List output subfolders left by earlier or aborted runs that are eligible for cleanup."""
    for path in VersionedFolder(spark, options.out).unused_paths():
        print(path)


def _get_query_parameters(query: Query) -> list[inspect.Parameter]:
    """Return a named query's parameters, excluding the session and the table directory."""
    return list(inspect.signature(query).parameters.values())[2:]


def _save_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.show, truncate=120)


def _parse_utc_datetime(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def _parse_field_mapping(text: str) -> tuple[str, str]:
    field, _, header = text.partition("=")
    if field not in FIELDS or not header:
        raise argparse.ArgumentTypeError(
            f"expected FIELD=HEADER, FIELD being one of {FIELDS}"
        )
    return field, header


def _build_parser() -> argparse.ArgumentParser:
    source, tables, out, as_of, result = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    source.add_argument("source", help="a feed file, a folder of them or a pattern")
    source.add_argument(
        "--format", default=feed.CSV, help="csv (the default) or geojson"
    )
    source.add_argument(
        "--single-line",
        action="store_true",
        help="the GeoJSON has one feature on each line",
    )
    tables.add_argument("tables", help="the folder of the warehouse tables")
    out.add_argument("out", help="the output folder")
    now = datetime.now(timezone.utc).replace(microsecond=0)
    as_of.add_argument(
        "--as-of", type=_parse_utc_datetime, default=now, help="default: now"
    )
    result.add_argument(
        "--save", metavar="FOLDER", help="write the whole result as Parquet"
    )
    result.add_argument(
        "--show", type=int, default=50, metavar="ROWS", help="rows to print if not"
    )

    fields, dates = (argparse.ArgumentParser(add_help=False) for _ in range(2))
    repeatable = {"action": "append", "default": []}
    fields.add_argument(
        "--field", type=_parse_field_mapping, metavar="FIELD=HEADER", **repeatable
    )
    dates.add_argument("--date-format", metavar="PATTERN", **repeatable)

    parser = argparse.ArgumentParser(
        "platelens", description=__doc__, fromfile_prefix_chars="@"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, command: Command, *parents: argparse.ArgumentParser):
        help_kwargs = {"help": command.__doc__, "description": command.__doc__}
        subparser = commands.add_parser(name, parents=parents, **help_kwargs)
        subparser.set_defaults(command=command)
        return subparser

    publish = add_command("publish", _publish, source, out, as_of, fields, dates)
    publish.add_argument(
        "--years", type=int, default=0, help="years to keep; 0 keeps all"
    )
    publish.add_argument(
        "--mode", choices=MODES, default=FAIL, help="what to do with unnamed rows"
    )
    add_command("slim", _slim, source, out, dates)
    add_command("sources", _sources, tables, out, as_of, dates)
    refresh = add_command("refresh", _refresh, tables, out, fields, dates)
    refresh.add_argument(
        "--every", help='keep running at an interval, such as "10 minutes"'
    )
    rebuild = add_command("daily", _daily, tables, out, fields, dates)
    for bound in ("first", "last"):
        rebuild.add_argument(
            bound, type=date.fromisoformat, help=f"the {bound} run date"
        )
    lookup = add_command("lookup", _lookup, result, dates)
    lookup.add_argument(
        "files", help="a folder of releases, or a CSV file, folder or pattern"
    )
    lookup.add_argument("search")
    add_command("unused", _unused, out)

    converters = {datetime: _parse_utc_datetime, date: date.fromisoformat, int: int}
    query_parsers = add_command("query", _query).add_subparsers(
        dest="name", required=True, metavar="NAME"
    )
    for name, query in discover_queries().items():
        subparser = query_parsers.add_parser(
            name, parents=[tables, result], help=query.__doc__
        )
        for param in _get_query_parameters(query):
            subparser.add_argument(
                "--" + param.name.replace("_", "-"),
                type=converters.get(param.annotation, str),
                default=param.default,
                help="default: %(default)s",
            )
    return parser

"""Country and region outage series from city-level connectivity telemetry."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import SparkSession

from netlapse.conventions import KEY_PREFIX, LOOKBACK_DAYS
from netlapse.errors import InputError
from netlapse.functions.times import HOUR, MAX_EPOCH_SECONDS, parse_epoch_seconds
from netlapse.operators import series
from netlapse.plans import exports, loading, runs, series_store
from netlapse.queries.index import all_queries
from netlapse.session import build_session
from netlapse.sources.brokers import FolderBroker, KafkaBroker
from netlapse.sources.catalogue import scan_entities
from netlapse.sources.continents import continent_table
from netlapse.sources.region_map import read_map_lines, scan_region_map
from netlapse.sources.stored import StoredTable
from netlapse.sources.tables import Tables
from netlapse.sources.telemetry import scan_telemetry
from netlapse.streaming.activity import CitySessions, SilenceAlerts
from netlapse.streaming.deliveries import DropRedeliveries, Ingest, MergeRestated
from netlapse.streaming.metrics import CountryMetrics, RegionWindows
from netlapse.streaming.series import LatestPoints, SeriesPublisher, SeriesRefresh

LAYOUTS = {
    "series": series.series_records,
    "ordered": series.ordered_records,
    "framed": series.framed_records,
}
STREAM_JOBS = {
    "ingest": Ingest,
    "merge-restated": MergeRestated,
    "drop-redeliveries": DropRedeliveries,
    "series-refresh": SeriesRefresh,
    "publish-series": SeriesPublisher,
    "country-metrics": CountryMetrics,
    "region-windows": RegionWindows,
    "city-sessions": CitySessions,
    "silence-alerts": SilenceAlerts,
    "latest-points": LatestPoints,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(name)s: %(levelname)s: %(message)s")
    try:
        if options.command is _query and options.name is None:
            _list_queries()
        else:
            options.command(spark or build_session(), options)
    except (InputError, AnalysisException, StreamingQueryException) as error:
        print(f"netlapse: {error}", file=sys.stderr)
        return 1
    return 0


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish or preview the series for a time window, or export the window's raw rows."""
    tables = _build_tables(spark, options)
    run = _build_run_request(options)
    if options.save:
        runs.export(tables, run, options.save, options.replace)
    elif options.dry_run:
        for batch in runs.dry_run(tables, run).orderBy("ts").toLocalIterator():
            print(
                *(f"{key} {value} {batch.ts}" for key, value in batch.points), sep="\n"
            )
    else:
        feed = _feed(options, required=True)
        runs.publish(
            tables, run, feed.broker, feed.topic_prefix, feed.channel, feed.encode
        )


def _save_requested(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the windows requested in the run log, replacing any earlier exports of them."""
    summary = exports.export_requested(
        _build_tables(spark, options), options.save, options.lookback_days
    )
    for export in summary.orderBy("run_id").toLocalIterator():
        print(export.scope, export.fetch_start, export.fetch_end, export.row_count)


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill a stored table with the series for a time window."""
    series_table = series_store.series_table(spark, options.series)
    runs.backfill(
        _build_tables(spark, options), _build_run_request(options), series_table
    )


def _catch_up(spark: SparkSession, options: argparse.Namespace) -> None:
    """Execute the scheduled runs that are not yet recorded in a stored table."""
    series_store.catch_up(
        _build_tables(spark, options),
        series_store.series_table(spark, options.series),
        range(options.first_end, options.last_end + 1, options.every_hours * HOUR),
        lookback_days=options.lookback_days,
        key_prefix=options.key_prefix,
        feed=_feed(options),
    )


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Validate and load a new region map, the catalogue responses or a message log."""
    tables = _build_tables(spark, options)
    target = StoredTable(spark, f"{options.folder}/table")
    quarantine = StoredTable(spark, f"{options.folder}/quarantine")
    if options.what == "catalogue":
        loading.load_catalogue(tables.entity_responses, target)
    elif options.what == "messages":
        loading.compact_topics(tables.topic_messages, target, quarantine)
    else:
        path = options.region_map
        lines = read_map_lines(spark, path) if path else tables.region_map_csv
        loading.load_region_map(lines, target, quarantine, options.id_column)


def _unused(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the folders that a stored table no longer needs. Nothing is removed."""
    for folder in StoredTable(spark, options.table).unused_folders():
        print(folder)


def _copy(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the current rows of a stored table as plain Parquet, for other tools to read."""
    StoredTable(spark, options.table).read().write.parquet(options.output)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Start or resume a streaming job that updates tables as files arrive."""
    job_class = STREAM_JOBS[options.job]
    tables = _build_tables(spark, options)
    feed = _feed(options, required=job_class is SeriesPublisher)
    if job_class in (SeriesRefresh, SeriesPublisher):
        settings = options.lookback_days, options.key_prefix
        job = job_class(spark, options.folder, tables, *settings, feed=feed)
    elif feed:
        raise InputError(f"{options.job} has no points to publish")
    elif job_class is Ingest:
        job = job_class(
            spark, options.folder, scan_telemetry(spark, options.source).schema
        )
    elif job_class in (RegionWindows, SilenceAlerts):
        job = job_class(spark, options.folder, tables.region_map)
    else:
        job = job_class(spark, options.folder)
    job.start(options.source, options.interval).awaitTermination()


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a built-in query, or list the available queries."""
    query = all_queries().get(options.name)
    if query is None or options.data is None:
        raise InputError("give --data and one of the names that `netlapse query` lists")
    result = query(
        spark, options.data, **_parse_query_arguments(query, dict(options.argument))
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


def _parse_query_arguments(
    query: Callable, raw_args: dict[str, str]
) -> dict[str, object]:
    type_parsers = {str: str, int: moment, range: schedule}
    extra_params = list(inspect.signature(query).parameters.values())[2:]
    parsers = {
        param.name: parse
        for param in extra_params
        if (parse := type_parsers.get(param.annotation))
    }
    if raw_args.keys() - parsers.keys():
        raise InputError(
            f"the arguments of {query.__name__} are: {', '.join(parsers) or 'none'}"
        )
    try:
        return {name: parsers[name](text) for name, text in raw_args.items()}
    except ValueError as error:
        raise InputError(f"an argument cannot be read: {error}") from error


def _list_queries() -> None:
    for name, query in all_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _build_tables(spark: SparkSession, options: argparse.Namespace) -> Tables:
    overrides, source = {}, options.telemetry
    if source and options.telemetry_format == "stored":
        overrides["telemetry"] = lambda: StoredTable(spark, source).read(with_day=True)
    elif source:
        source_format = options.telemetry_format
        reader_options = dict(options.telemetry_option)
        overrides["telemetry"] = lambda: scan_telemetry(
            spark, source, source_format, **reader_options
        )
    if options.region_map:
        overrides["region_map"] = lambda: scan_region_map(
            spark, options.region_map, options.id_column
        )
    if options.catalogue:
        overrides["entity_responses"] = lambda: scan_entities(spark, options.catalogue)
    if options.standard_continents:
        overrides["continents"] = continent_table(spark)
    return Tables(spark, options.data, **overrides)


def _feed(
    options: argparse.Namespace, required: bool = False
) -> series_store.Feed | None:
    feed_options = (
        options.topic_prefix,
        options.channel,
        options.kafka or options.topic_folder,
    )
    if not required and not any(feed_options):
        return None
    if not all(feed_options):
        raise InputError(
            "to publish, give --topic-prefix, --channel and --kafka or --topic-folder"
        )
    if options.kafka:
        broker = KafkaBroker(options.kafka, dict(options.kafka_option))
    else:
        broker = FolderBroker(options.topic_folder)
    layout = options.layout or ("series" if options.command is _run else "framed")
    return series_store.Feed(
        broker, options.topic_prefix, options.channel, LAYOUTS[layout]
    )


def _build_run_request(options: argparse.Namespace) -> runs.Run:
    names = ("start", "end", "country", "lookback_days", "key_prefix")
    run_kwargs = {name: getattr(options, name) for name in names}
    return runs.Run(
        **{name: value for name, value in run_kwargs.items() if value is not None}
    )


def moment(text: str) -> int:
    """Parse a Unix timestamp or an ISO date or datetime into epoch seconds."""
    return int(text) if text.removeprefix("-").isdigit() else parse_epoch_seconds(text)


def schedule(text: str) -> range:
    """Parse `FIRST,LAST,HOURS` into an inclusive range of epoch seconds, `HOURS` hours apart."""
    first, last, hours = text.split(",")
    return range(moment(first), moment(last) + 1, positive(hours) * HOUR)


def positive(text: str) -> int:
    """Parse a positive integer."""
    if int(text) <= 0:
        raise ValueError(text)
    return int(text)


def setting(text: str) -> tuple[str, str]:
    """Parse a `NAME=VALUE` pair."""
    name, value = text.split("=", 1)
    return name, value


def build_parser() -> argparse.ArgumentParser:
    key_value_kwargs = {
        "type": setting,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    inputs = argparse.ArgumentParser(add_help=False)
    add = inputs.add_argument_group("inputs").add_argument
    add(
        "--data",
        help="folder with a NAME.parquet for each table that is not given below",
    )
    add("--telemetry", help="path or table name of the telemetry")
    add(
        "--telemetry-format",
        default="parquet",
        help="a Spark data source, 'table' or 'stored'",
    )
    add("--telemetry-option", **key_value_kwargs, help="an option of that data source")
    add("--region-map", help="CSV file that maps subdivisions to regions")
    add(
        "--id-column",
        default="raw_id",
        help="the column of that file with the region id",
    )
    add(
        "--catalogue",
        help="JSON file, or folder of them, that lists the monitored countries",
    )
    add(
        "--standard-continents",
        action="store_true",
        help="use the built-in continent table",
    )
    add(
        "--lookback-days",
        type=positive,
        default=LOOKBACK_DAYS,
        help="the least a run fetches",
    )
    add("--key-prefix", default=KEY_PREFIX, help="the first part of every series key")

    window = argparse.ArgumentParser(add_help=False)
    add = window.add_argument_group(
        "window (epoch seconds or ISO times, inclusive)"
    ).add_argument
    add("--start", type=moment, help="default: the end minus the lookback")
    add("--end", type=moment, help="default: now")
    add("--country", help="one country code in place of all catalogued countries")

    topic = argparse.ArgumentParser(add_help=False)
    add = topic.add_argument_group("publishing").add_argument
    add("--topic-prefix", help="the topic is PREFIX.CHANNEL")
    add("--channel")
    add("--kafka", metavar="SERVERS", help="publish to these bootstrap servers")
    add("--kafka-option", **key_value_kwargs, help="a further producer setting")
    add("--topic-folder", help="publish to a folder that stands in for the broker")
    add(
        "--layout",
        choices=LAYOUTS,
        help="default: series for a single run, otherwise framed",
    )

    parser = argparse.ArgumentParser(prog="netlapse", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name, handler, *parents):
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.set_defaults(command=handler)
        return subparser.add_argument

    add = add_command("run", _run, inputs, window, topic)
    add("--dry-run", action="store_true", help="print the points and publish nothing")
    add("--save", metavar="FOLDER", help="save the raw rows as CSV and publish nothing")
    add(
        "--replace",
        action="store_true",
        help="let --save supersede an export of the same window",
    )

    add = add_command("save-requested", _save_requested, inputs)
    add("--save", metavar="FOLDER", required=True, help="where the exports go")

    add = add_command("backfill", _backfill, inputs, window)
    add("--series", required=True, help="path of the stored series table")

    add = add_command("catch-up", _catch_up, inputs, topic)
    add("--series", required=True, help="path of the stored series table")
    add("--first-end", type=moment, required=True, help="when the first run ends")
    add(
        "--last-end",
        type=moment,
        default=MAX_EPOCH_SECONDS,
        help="default: all runs that are due",
    )
    add("--every-hours", type=positive, default=24)

    add = add_command("load", _load, inputs)
    add("what", choices=("region-map", "catalogue", "messages"))
    add("--folder", required=True, help="where to keep the table and its quarantine")

    add = add_command("unused", _unused)
    add("table", help="path of a stored table")

    add = add_command("copy", _copy)
    add("table", help="path of a stored table")
    add("output", help="a new folder for the Parquet files")

    add = add_command("stream", _stream, inputs, topic)
    add("job", choices=STREAM_JOBS)
    add("--source", required=True, help="folder in which Parquet files arrive")
    add("--folder", required=True, help="where the job keeps its checkpoint and tables")
    add(
        "--interval",
        help="such as '10 minutes'; default: stop once all files are processed",
    )

    add = add_command("query", _query)
    add("name", nargs="?")
    add("--data", help="folder with a NAME.parquet for each table")
    add(
        "--argument",
        **key_value_kwargs,
        help="a text, a time, or for a schedule FIRST,LAST,HOURS",
    )
    add(
        "--output",
        help="write the result there as Parquet; default: show its first rows",
    )
    return parser

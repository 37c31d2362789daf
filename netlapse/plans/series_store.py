"""The series table and the jobs that keep it up to date."""

import time
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    unix_micros,
    when,
)

from netlapse.conventions import (
    KEY_PREFIX,
    LOCATION_COLUMNS,
    LOOKBACK_DAYS,
    POINT_COLUMNS,
)
from netlapse.functions.times import DAY, MICROS_PER_SECOND, from_epoch, to_epoch
from netlapse.functions.wire import topic_name
from netlapse.operators.grid import (
    fill_missing_cells,
    build_location_cells,
    distinct_timestamps,
)
from netlapse.operators.locations import with_country_location, with_continent
from netlapse.operators.messages import compact_messages
from netlapse.operators.metrics import location_metrics
from netlapse.operators.selection import filter_allowed_countries
from netlapse.operators.series import framed_records, to_points
from netlapse.plans.runs import Run, published_locations, select_telemetry
from netlapse.sources import schemas
from netlapse.sources.brokers import Broker
from netlapse.sources.scratch import materialize, step
from netlapse.sources.stored import CommitMarker, StoredTable
from netlapse.sources.tables import Tables

_SCHEDULE_WRITER = "schedule"


@dataclass(frozen=True)
class Feed:
    """A topic kept in sync with a series table, with records serialized by `encode`."""

    broker: Broker
    topic_prefix: str
    channel: str
    encode: Callable[[DataFrame], DataFrame] = framed_records

    @property
    def topic(self) -> str:
        return topic_name(self.topic_prefix, self.channel)


def publish_changed_points(
    points: DataFrame, series: StoredTable, feed: Feed | None
) -> DataFrame:
    """Publish new and changed points to `feed`, if given, and return all points for storage.

    Publishing before storing gives at-least-once delivery. Deletes are not propagated, so a point
    later removed from the table keeps its last value in the topic.
    """
    if feed:
        points = materialize(points)
        changes = points.join(
            series.read(series.periods_of(points)), list(POINT_COLUMNS), "left_anti"
        )
        feed.broker.send(feed.encode(changes), feed.topic)
    return points.select(*POINT_COLUMNS)


def series_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the `(ts, key, value)` table at `path`, partitioned by day."""
    return StoredTable(spark, path, schemas.POINTS, by_day_of="ts", compact=True)


def restore_from_topic(series: StoredTable, messages: DataFrame, topic: str) -> None:
    """Insert missing points from a topic's latest values, at most once per topic."""

    def insert_missing(existing: DataFrame, published: DataFrame) -> DataFrame:
        return existing.unionByName(
            published.join(existing, ["ts", "key"], "left_anti")
        )

    points = compact_messages(messages.where(col("topic") == topic)).select(
        *POINT_COLUMNS
    )
    series.merge(points, insert_missing, CommitMarker(f"topic {topic}"))


def upsert_points(series: StoredTable, points: DataFrame) -> DataFrame:
    """Upsert points by timestamp and key, and return the whole table with each point's `action`."""
    existing = series.read()
    points = materialize(points.select(*POINT_COLUMNS))
    series.upsert(points, ["ts", "key"])
    old_value = col("old_value")
    new_value = col("value")
    action = (
        when(old_value.isNull(), "inserted")
        .when(new_value.isNull(), "retained")
        .when(old_value == new_value, "unchanged")
        .otherwise("updated")
    )
    joined = existing.withColumnRenamed("value", "old_value").join(
        points, ["ts", "key"], "full"
    )
    return joined.select(
        "ts",
        "key",
        coalesce(new_value, old_value).alias("value"),
        action.alias("action"),
    )


def catch_up(
    tables: Tables,
    series: StoredTable,
    run_ends: range,
    runs_per_commit: int = 31,
    lookback_days: int = LOOKBACK_DAYS,
    key_prefix: str = KEY_PREFIX,
    feed: Feed | None = None,
) -> None:
    """Execute the scheduled runs, identified by end time, that are due and not yet committed.

    Each batch of runs is saved together with its commit marker, so an interrupted job resumes
    with the next batch. New and changed points are also published to `feed`, if given.
    """
    run_ends = run_ends[: bisect_right(run_ends, time.time())]
    last_committed_end = series.last_step(_SCHEDULE_WRITER)
    if last_committed_end is not None:
        run_ends = run_ends[bisect_right(run_ends, last_committed_end) :]
    for offset in range(0, len(run_ends), runs_per_commit):
        batch = run_ends[offset : offset + runs_per_commit]
        with step():
            points = compute_points_after_runs(tables, batch, lookback_days, key_prefix)
            series.upsert(
                publish_changed_points(points, series, feed),
                ["ts"],
                CommitMarker(_SCHEDULE_WRITER, batch[-1]),
            )


def compute_points_after_runs(
    tables: Tables,
    run_ends: range,
    lookback_days: int = LOOKBACK_DAYS,
    key_prefix: str = KEY_PREFIX,
) -> DataFrame:
    """Compute the final points of a sequence of runs, each using only rows loaded by its end time.

    For a given timestamp, a later run reads a superset of an earlier run's rows and overwrites its
    points. Each timestamp is therefore computed once, as of the last run whose lookback covers it.
    """
    lookback_seconds = lookback_days * DAY
    run_interval = run_ends.step
    ts = to_epoch("datetime")
    run_end = col("run_end")
    last_run_end = _latest_run_end(ts + lookback_seconds, run_ends)
    combined_run = Run(
        run_ends[0] - lookback_seconds, run_ends[-1], lookback_days=lookback_days
    )
    telemetry = (
        select_telemetry(tables, combined_run)
        .withColumn("run_end", last_run_end)
        .where((ts <= run_end) & (col("loaded_at") <= from_epoch(run_end)))
    )
    metrics = materialize(location_metrics(telemetry, tables.region_map))
    timestamps = distinct_timestamps(metrics)
    mapped_cells = build_location_cells(
        published_locations(tables, reporting=[]), timestamps
    )

    # An unmapped country is zero-filled only by runs that read at least one of its rows.
    visible_from = greatest(
        ts, ceil(unix_micros(F.min("loaded_at")) / MICROS_PER_SECOND)
    )
    unmapped_cells = (
        filter_allowed_countries(telemetry, tables.unmapped_countries)
        .groupBy("datetime", "country", "run_end")
        .agg(visible_from.alias("visible_from"))
        .withColumn(
            "run_end", explode(sequence(run_end, "visible_from", lit(-run_interval)))
        )
        .select("country", "run_end")
        .distinct()
        .join(timestamps.withColumn("run_end", last_run_end), "run_end")
        .drop("run_end")
    )
    cells = mapped_cells.unionByName(
        with_continent(with_country_location(unmapped_cells), tables.continents)
    )
    return to_points(fill_missing_cells(metrics, cells, LOCATION_COLUMNS), key_prefix)


def _latest_run_end(epoch_seconds: Column, run_ends: range) -> Column:
    aligned_end = epoch_seconds - pmod(epoch_seconds - run_ends[0], run_ends.step)
    return least(aligned_end, lit(run_ends[-1]))

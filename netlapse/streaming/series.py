"""Streaming jobs that produce and consume the time series."""

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, struct, when
from pyspark.sql.types import StructType

from netlapse.conventions import KEY_PREFIX, LOCATION_COLUMNS, LOOKBACK_DAYS
from netlapse.findings import log
from netlapse.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    from_epoch,
    format_iso_date,
    micros_between,
)
from netlapse.operators import selection
from netlapse.operators.grid import (
    fill_missing_cells,
    build_location_cells,
    distinct_timestamps,
)
from netlapse.operators.locations import distinct_countries
from netlapse.operators.messages import parse_messages
from netlapse.operators.metrics import location_metrics
from netlapse.operators.series import to_points
from netlapse.plans.runs import Run, outage_series, published_locations
from netlapse.plans.series_store import Feed, publish_changed_points, series_table
from netlapse.sources import schemas
from netlapse.sources.scratch import materialize
from netlapse.sources.stored import CommitMarker
from netlapse.sources.tables import Tables
from netlapse.streaming.job import HOURLY_LAYOUT, StreamJob


class SeriesRefresh(StreamJob):
    """On each trigger, recompute the lookback window ending at the latest catalogued row.

    A single batch would yield zeros for locations that arrived in other batches, so all rows in
    the window are retained and used to compute the points. Rows already older than the window on
    arrival go to the `missed` table for backfill. A future-dated row pushes all others out of the
    window, so it is logged as an error. Side tables are reopened on each trigger to pick up changes
    to the region map and the catalogue. New and updated points are also published to `feed`.
    """

    source_schema = schemas.REQUIRED_TELEMETRY

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        side_tables: Tables,
        lookback_days: int = LOOKBACK_DAYS,
        key_prefix: str = KEY_PREFIX,
        feed: Feed | None = None,
    ):
        super().__init__(spark, folder)
        self._side_tables, self._feed = side_tables, feed
        self._lookback_days = lookback_days
        self._key_prefix = key_prefix
        self.rows = self._table("rows", self.source_schema, by_day_of="datetime")
        self.missed = self._table("missed", self.source_schema)
        self.points = series_table(spark, f"{self.folder}/points")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return selection.filter_usable_rows(stream_df)

    def apply(self, batch_df: DataFrame, marker: CommitMarker) -> None:
        tables = self._side_tables.reopened()
        catalogued_df = selection.filter_allowed_countries(batch_df, tables.catalogue)
        batch_time_range = selection.get_time_range(catalogued_df)
        run = self._latest_run(*(batch_time_range or ()))
        if run is None:
            self.rows.append(batch_df, marker)
            return
        if run.end > time.time():
            log.error("the window ends in the future, on %s", format_iso_date(run.end))
        is_recent = col("datetime") >= from_epoch(run.fetch_start)
        if batch_time_range and batch_time_range[0] < run.fetch_start:
            self.missed.append(catalogued_df.where(~is_recent), marker)
        first_day = format_iso_date(run.fetch_start)
        expired_days = [day for day in self.rows.days() if day < first_day]
        self.rows.replace(batch_df.where(is_recent), expired_days, marker)
        points = outage_series(tables.with_telemetry(self.rows.read()), run)
        refreshed_points = publish_changed_points(points, self.points, self._feed)
        days = self.points.days(since=first_day)
        older_points = self.points.read(days).where(col("ts") < run.fetch_start)
        self.points.replace(older_points.union(refreshed_points), days, marker)

    def result(self) -> DataFrame:
        """Return the points in the current lookback window. Older ones remain in `points`."""
        run = self._latest_run()
        if run is None:
            return self.points.read()
        recent_points = self.points.read(
            self.points.days(format_iso_date(run.fetch_start))
        )
        return selection.trim_to_start(recent_points, run.fetch_start)

    def _latest_run(self, *timestamps: int) -> Run | None:
        """Return the run ending at the latest given or stored timestamp, or None if there is none."""
        last_day = self.points.days()[-1:]
        if last_day:
            timestamps += tuple(self.points.read(last_day).agg(F.max("ts")).first())
        if not timestamps:
            return None
        return Run(
            end=max(timestamps),
            lookback_days=self._lookback_days,
            key_prefix=self._key_prefix,
        )


class SeriesPublisher(StreamJob):
    """Publish new and updated points to a topic as telemetry arrives.

    A row is accepted if it was loaded within the lookback period after its event time. The check
    depends only on the row itself, so neither arrival order nor a bad timestamp affects other rows.
    Rejected rows are quarantined in the `set_aside` table with a `reason`. Each trigger recomputes
    only the affected hours, from all their rows so far, and publishes the changes.
    """

    source_schema = required_schema = schemas.LOADED_TELEMETRY

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        side_tables: Tables,
        lookback_days: int = LOOKBACK_DAYS,
        key_prefix: str = KEY_PREFIX,
        *,
        feed: Feed,
    ):
        super().__init__(spark, folder)
        self._side_tables, self._feed = side_tables, feed
        self._lookback_days = lookback_days
        self._key_prefix = key_prefix
        quarantine_schema = StructType([*self.source_schema]).add("reason", "string")
        self.set_aside = self._table("set_aside", quarantine_schema)
        self.rows = self._table("rows", schemas.REQUIRED_TELEMETRY, **HOURLY_LAYOUT)
        self.countries = self._table("countries", "country STRING")
        self.points = series_table(spark, f"{self.folder}/points")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.withColumn("reason", self._reason_to_set_aside())

    def apply(self, batch_df: DataFrame, marker: CommitMarker) -> None:
        tables = self._side_tables.reopened()
        valid_df = selection.filter_allowed_countries(
            batch_df.where(isnull("reason")), tables.catalogue
        )
        self.set_aside.append(batch_df.where(isnotnull("reason")), marker)
        self.rows.append(valid_df.drop("loaded_at", "reason"), marker)

        affected_keys = materialize(valid_df.select("datetime", "country").distinct())
        known_countries = {code for (code,) in self.countries.read().collect()}
        new_countries = {
            code for (code,) in distinct_countries(affected_keys).collect()
        } - known_countries
        locations = published_locations(tables, known_countries | new_countries)
        rows = self.rows.read(self.rows.periods_of(affected_keys))
        metrics = materialize(location_metrics(rows, tables.region_map))
        cells = build_location_cells(locations, distinct_timestamps(metrics))
        if (
            known_countries
            and new_countries
            and (new_unmapped := new_countries & set(tables.unmapped_countries))
        ):
            # Backfill zeros: a country missing from the region map has none before its first row.
            sent_times = (
                self.points.read()
                .select(from_epoch(col("ts")).alias("datetime"))
                .distinct()
            )
            new_locations = selection.filter_allowed_countries(locations, new_unmapped)
            cells = cells.union(
                build_location_cells(
                    new_locations, sent_times.subtract(distinct_timestamps(metrics))
                )
            )

        points = to_points(
            fill_missing_cells(metrics, cells, LOCATION_COLUMNS), self._key_prefix
        )
        self.points.upsert(
            publish_changed_points(points, self.points, self._feed),
            ["ts", "key"],
            marker,
        )
        if new_countries:
            self.countries.append(
                selection.filter_allowed_countries(
                    distinct_countries(affected_keys), new_countries
                ),
                marker,
            )

    def result(self) -> DataFrame:
        """Return the last published value of each point."""
        return self.points.read()

    def _reason_to_set_aside(self) -> Column:
        delay_micros = micros_between("datetime", "loaded_at")
        return (
            when(delay_micros.isNull(), "undated")
            .when(delay_micros < 0, "future_dated")
            .when(
                delay_micros > self._lookback_days * DAY * MICROS_PER_SECOND, "too_late"
            )
        )


class LatestPoints(StreamJob):
    """Maintain the latest point per topic and series. State is one row per series."""

    source_schema = required_schema = schemas.TOPIC_MESSAGES
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.latest = self._table(
            "latest",
            "topic STRING, key STRING, ts BIGINT, value BIGINT, sent_at TIMESTAMP, "
            "message_count BIGINT",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        latest_point = F.max(struct("ts", "sent_at", "message_id", "value"))
        return (
            parse_messages(stream_df)
            .groupBy("topic", "key")
            .agg(latest_point.alias("newest"), count("*").alias("message_count"))
            .select(
                "topic",
                "key",
                "newest.ts",
                "newest.value",
                "newest.sent_at",
                "message_count",
            )
        )

    def apply(self, batch_df: DataFrame, marker: CommitMarker) -> None:
        # Not skipped on replay: the upsert is idempotent, and consuming the batch commits the state.
        self.latest.upsert(batch_df, ["topic", "key"])

    def result(self) -> DataFrame:
        return self.latest.read()

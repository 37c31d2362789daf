"""Streaming jobs that track reporting activity by place and region.

Both store intervals of continuous activity instead of individual timestamps. Intervals can be
merged in any order, so a late row merges two of them, or splits a gap, as if it arrived on time.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lead, struct, when

from netlapse.conventions import (
    PLACE_COLUMNS,
    PLACE_COLUMNS_CITY_FIRST,
    SUBDIVISION_COLUMNS,
)
from netlapse.functions.measures import finite_or_null
from netlapse.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    format_iso_date,
    micros_between,
)
from netlapse.operators.joins import broadcast_if_small
from netlapse.operators.regions import join_regions
from netlapse.operators.selection import get_time_range, filter_usable_rows
from netlapse.operators.timeline import merge_stretches, short_stretches
from netlapse.sources.scratch import materialize
from netlapse.sources.stored import CommitMarker
from netlapse.streaming.job import StreamJob

MAX_GAP_SECONDS = 6 * HOUR


class CitySessions(StreamJob):
    """Sessionize telemetry by place, starting a new session after a gap over `max_gap` seconds.

    Sessions are partitioned by end date, so those that ended before a batch are not read. A
    partition is rewritten only if the batch extends one of its sessions.
    """

    def __init__(
        self, spark: SparkSession, folder: str, max_gap: int = MAX_GAP_SECONDS
    ):
        super().__init__(spark, folder)
        self._max_gap = max_gap
        self.sessions = self._table(
            "sessions",
            "country STRING, geo_subdivision1 STRING, geo_subdivision2 STRING, city STRING, "
            "first_seen TIMESTAMP, last_seen TIMESTAMP, row_count BIGINT, max_timeout DOUBLE",
            by_day_of="last_seen",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_usable_rows(stream).select(
            "datetime", *PLACE_COLUMNS, "proportion_timeout"
        )

    def apply(self, batch: DataFrame, mark: CommitMarker) -> None:
        new_intervals = short_stretches(
            batch,
            PLACE_COLUMNS,
            self._max_gap,
            count("*").alias("row_count"),
            F.max(finite_or_null("proportion_timeout")).alias("max_timeout"),
        )
        affected_days = []
        if self.sessions.days():
            new_intervals = materialize(new_intervals)
            affected_days = self._days_touched(new_intervals)
        existing_df = self.sessions.read(affected_days)
        merged_df = merge_stretches(
            existing_df.unionByName(new_intervals),
            PLACE_COLUMNS_CITY_FIRST,
            self._max_gap,
            F.sum("row_count").alias("row_count"),
            F.max("max_timeout").alias("max_timeout"),
        )
        self.sessions.replace(
            merged_df.select(existing_df.columns), affected_days, mark
        )

    def result(self) -> DataFrame:
        return self.sessions.read()

    def _days_touched(self, intervals: DataFrame) -> list[str]:
        """Return the day partitions of stored sessions within `max_gap` of a new interval."""
        bounds = get_time_range(intervals.select(col("first_seen").alias("datetime")))
        if not bounds:
            return []
        candidates = self.sessions.read(
            self.sessions.days(since=format_iso_date(bounds[0] - self._max_gap))
        )
        place = struct(*PLACE_COLUMNS_CITY_FIRST)
        new_df = intervals.select(
            struct(place.alias("place"), "first_seen", "last_seen").alias("new")
        )
        join_conditions = [
            place == col("new.place"),
            micros_between("last_seen", "new.first_seen")
            <= self._max_gap * MICROS_PER_SECOND,
            micros_between("new.last_seen", "first_seen")
            <= self._max_gap * MICROS_PER_SECOND,
        ]
        affected_df = candidates.join(
            broadcast_if_small(new_df), join_conditions, "left_semi"
        )
        return self.sessions.periods_of(affected_df)


class SilenceAlerts(StreamJob):
    """Emit an alert whenever a region has not reported for over `max_gap` seconds.

    Open gaps are measured against the maximum event time across all rows. Unmapped rows are kept
    under a null region so that they advance it too.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        region_map: DataFrame,
        max_gap: int = MAX_GAP_SECONDS,
    ):
        super().__init__(spark, folder)
        self._region_map = region_map
        self._max_gap = max_gap
        self.activity = self._table(
            "activity", "region_id BIGINT, first_seen TIMESTAMP, last_seen TIMESTAMP"
        )
        self.alerts = self._table(
            "alerts",
            "region_id BIGINT, last_seen TIMESTAMP, resumed_at TIMESTAMP, status STRING",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_usable_rows(stream).select("datetime", *SUBDIVISION_COLUMNS)

    def apply(self, batch: DataFrame, mark: CommitMarker) -> None:
        new_df = short_stretches(batch, SUBDIVISION_COLUMNS, self._max_gap)
        new_df = join_regions(new_df, self._region_map, "left").drop(
            *SUBDIVISION_COLUMNS
        )
        intervals = self.activity.read().unionByName(new_df)
        self.activity.replace(
            merge_stretches(intervals, ["region_id"], self._max_gap), mark=mark
        )
        self.alerts.replace(self._silences(self.activity.read()), mark=mark)

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _silences(self, activity: DataFrame) -> DataFrame:
        max_event_time = activity.agg(F.max("last_seen")).scalar()
        region_window = Window.partitionBy("region_id").orderBy("first_seen")
        gap_micros = micros_between("last_seen", coalesce("resumed_at", max_event_time))
        return (
            activity.where(col("region_id").isNotNull())
            .withColumn("resumed_at", lead("first_seen").over(region_window))
            .where(gap_micros > self._max_gap * MICROS_PER_SECOND)
            .withColumn(
                "status", when(col("resumed_at").isNull(), "open").otherwise("closed")
            )
            .drop("first_seen")
        )

"""Streaming jobs that update metrics incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, window

from netlapse.conventions import METRICS, RATE_COLUMNS
from netlapse.functions.measures import weighted_mean
from netlapse.functions.times import utc_day
from netlapse.operators.metrics import (
    build_city_masks,
    mean_of,
    sum_measures,
    aggregate_totals,
)
from netlapse.operators.presence import count_masks, merge_masks
from netlapse.operators.regions import deduplicate_mappings, join_on_subdivision
from netlapse.operators.selection import filter_usable_rows
from netlapse.sources import schemas
from netlapse.sources.scratch import materialize
from netlapse.sources.stored import CommitMarker
from netlapse.streaming.job import StreamJob

_RATE_COLUMNS = "proportion_timeout DOUBLE, proportion_unreachable DOUBLE"


class CountryMetrics(StreamJob):
    """Maintain mean rates and the exact distinct city count per timestamp and country.

    The metrics are stored with their underlying sums. Cities seen so far are tracked as one
    row per city and day, with a bitmask of hours.
    """

    source_schema = schemas.REQUIRED_TELEMETRY

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.cities = self._table(
            "cities",
            "origin TIMESTAMP, country STRING, adjusted_city STRING, hours INT",
            by_day_of="origin",
        )
        self.metrics = self._table(
            "metrics",
            f"datetime TIMESTAMP, country STRING, {_RATE_COLUMNS}, city_count BIGINT",
            by_day_of="datetime",
            compact=True,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_usable_rows(stream_df)

    def apply(self, batch_df: DataFrame, marker: CommitMarker) -> None:
        keys = ["country"]
        self.cities.merge(
            build_city_masks(batch_df, keys),
            lambda stored_df, new_df: merge_masks(
                stored_df.union(new_df), [*keys, "adjusted_city"]
            ),
            marker,
        )
        batch_sums = materialize(sum_measures(batch_df, keys))
        days = self.metrics.periods_of(batch_sums)
        stored_sums = self.metrics.read(days).drop(*METRICS)
        city_counts = count_masks(self.cities.read(days), keys, "city_count")
        totals = aggregate_totals(
            batch_sums.unionByName(stored_sums, allowMissingColumns=True),
            city_counts,
            keys,
        )
        self.metrics.replace(
            totals.select("*", *map(mean_of, RATE_COLUMNS)), days, marker
        )

    def result(self) -> DataFrame:
        return self.metrics.read().select("datetime", "country", *METRICS)


class RegionWindows(StreamJob):
    """Maintain mean rates per region over sliding windows. State is one row per window and region."""

    source_schema = schemas.REQUIRED_TELEMETRY
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        region_map: DataFrame,
        window_duration: str = "6 hours",
        slide_duration: str = "3 hours",
    ):
        super().__init__(spark, folder)
        self._region_map = region_map
        self._window = window("datetime", window_duration, slide_duration)
        self.windows = self._table(
            "windows",
            "window_start TIMESTAMP, window_end TIMESTAMP, region_id BIGINT, row_count BIGINT, "
            + _RATE_COLUMNS,
            by_day_of="window_start",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        means = [
            weighted_mean(rate, col("weight")).alias(rate) for rate in RATE_COLUMNS
        ]
        return (
            join_on_subdivision(
                filter_usable_rows(stream_df), deduplicate_mappings(self._region_map)
            )
            .groupBy(self._window, "region_id")
            .agg(F.sum("weight").alias("row_count"), *means)
            .select(
                col("window.start").alias("window_start"),
                col("window.end").alias("window_end"),
                "region_id",
                "row_count",
                *RATE_COLUMNS,
            )
        )

    def apply(self, batch_df: DataFrame, marker: CommitMarker) -> None:
        # Repartition by day, or every state partition would write its own small file per day.
        repartitioned_df = batch_df.repartition(utc_day("window_start"))
        # Not skipped on replay: the upsert is idempotent, and consuming the batch commits the state.
        self.windows.upsert(repartitioned_df, ["window_start", "region_id"])

    def result(self) -> DataFrame:
        return self.windows.read()

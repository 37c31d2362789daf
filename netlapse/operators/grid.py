"""Zero-filling: a location with no data at a timestamp where others report gets a city count of 0.

Only observed timestamps are filled. A timestamp with no rows at all indicates that the source
was down, not a global outage.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode_outer,
    inline,
    last,
    struct,
    when,
)

from netlapse.conventions import LOCATION_COLUMNS, METRICS
from netlapse.functions.times import utc_day
from netlapse.operators.joins import repartition_by_keys
from netlapse.operators.locations import distinct_countries, region_universe
from netlapse.operators.metrics import region_metrics, region_rates
from netlapse.operators.selection import filter_usable_rows
from netlapse.sources.scratch import materialize


def distinct_timestamps(df: DataFrame) -> DataFrame:
    """Return the distinct `datetime` values."""
    return df.select("datetime").distinct()


def build_location_timelines(
    locations: DataFrame, times: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the Cartesian product of `locations` and `times`.

    `times` must have a `day` or `datetime` column. The output size depends only on the map and
    the calendar. Locations are repartitioned, exploded by observed day and joined to `times` on
    `day`. Only the days are collected into an array.
    """
    times_with_day = (
        times
        if "day" in times.columns
        else times.withColumn("day", utc_day("datetime"))
    )
    days = times_with_day.agg(collect_set("day")).scalar()
    return (
        repartition_by_keys(locations, *keys)
        .withColumn("days", days)
        .withColumn("day", explode_outer("days"))
        .join(repartition_by_keys(times_with_day, "day"), "day")
        .select(*times.columns, *locations.columns)
    )


def build_location_cells(locations: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Return the Cartesian product of timestamps and published locations.

    The locations are collected into one array, which stays small because the map bounds its size.
    """
    all_locations = locations.agg(collect_list(struct(*locations.columns))).scalar()
    with_locations = repartition_by_keys(timestamps, "datetime").withColumn(
        "locations", all_locations
    )
    return with_locations.select("datetime", inline("locations"))


def fill_missing_cells(
    metrics: DataFrame, cells: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join metrics onto `cells`. Cells without data get null rates and a city count of 0."""
    return cells.join(metrics, ["datetime", *keys], "left").fillna({"city_count": 0})


def fill_country_metrics(metrics: DataFrame) -> DataFrame:
    """Zero-fill `metrics` for every combination of its countries and timestamps."""
    keys = ["country"]
    cells = build_location_timelines(
        distinct_countries(metrics), distinct_timestamps(metrics), keys
    )
    return fill_missing_cells(metrics, cells, keys)


def build_region_cells(telemetry: DataFrame, region_map: DataFrame) -> DataFrame:
    """Return a row per region and observed timestamp, even if no row matched a region then."""
    timestamps = materialize(distinct_timestamps(filter_usable_rows(telemetry)))
    return build_location_timelines(
        region_universe(region_map), timestamps, ["region_id"]
    )


def fill_region_metrics(telemetry: DataFrame, region_map: DataFrame) -> DataFrame:
    """Return zero-filled metrics for every mapped region at every observed timestamp."""
    cells = build_region_cells(telemetry, region_map)
    return fill_missing_cells(
        region_metrics(telemetry, region_map), cells, ["region_id"]
    )


def build_metric_grid(
    metrics: DataFrame, locations: DataFrame, times: DataFrame | None = None
) -> DataFrame:
    """Return zero-filled metrics for every location at every timestamp.

    `locations` must have a `continent` column. Pass `times` to read the same timestamps from a
    DataFrame that is cheaper to scan than `metrics`.
    """
    cells = build_location_cells(
        locations, distinct_timestamps(metrics if times is None else times)
    )
    filled = fill_missing_cells(metrics, cells, LOCATION_COLUMNS)
    return filled.select("datetime", *LOCATION_COLUMNS, "continent", *METRICS)


def region_daily_rollup(telemetry: DataFrame, region_map: DataFrame) -> DataFrame:
    """Aggregate the zero-filled region series by UTC day, weighting all timestamps equally."""
    return (
        fill_region_metrics(telemetry, region_map)
        .groupBy(utc_day("datetime").alias("day"), "region_id")
        .agg(
            count("*").alias("timestamp_count"),
            count_if(col("city_count") == 0).alias("silent_count"),
            F.min("city_count").alias("min_cities"),
            avg("city_count").alias("avg_cities"),
            F.max("city_count").alias("max_cities"),
            avg("proportion_timeout").alias("avg_timeout"),
            F.max("proportion_timeout").alias("max_timeout"),
        )
    )


def region_last_known_rates(telemetry: DataFrame, region_map: DataFrame) -> DataFrame:
    """Forward-fill each region's rates and their measurement times to every observed timestamp."""
    running_window = Window.partitionBy("region_id").orderBy("datetime")
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    filled_columns = []
    for failure_type in ("timeout", "unreachable"):
        rate_column = f"proportion_{failure_type}"
        measured_at = when(col(rate_column).isNotNull(), col("datetime"))
        filled_columns += [
            last(rate_column, ignorenulls=True).over(running_window).alias(rate_column),
            F.max(measured_at).over(running_window).alias(f"{failure_type}_at"),
        ]
    return (
        build_region_cells(telemetry, region_map)
        .join(region_rates(telemetry, region_map), ["datetime", "region_id"], "left")
        .select("datetime", "region_id", *filled_columns)
    )

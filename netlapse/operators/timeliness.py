"""Telemetry arrival delays and the impact of late data on the series."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    ceil,
    col,
    count,
    floor,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from netlapse.conventions import LOOKBACK_DAYS, SUBDIVISION_COLUMNS
from netlapse.functions.times import DAY, MICROS_PER_SECOND, micros_between
from netlapse.operators.metrics import region_city_counts
from netlapse.operators.presence import with_hour_bit
from netlapse.operators.regions import join_regions
from netlapse.operators.selection import adjust_city, filter_usable_rows
from netlapse.operators.timeline import with_span_number


def _arrived_within(days: int) -> Column:
    return micros_between("datetime", "loaded_at") <= days * DAY * MICROS_PER_SECOND


def arrival_delays(
    telemetry: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Compute exact arrival delay percentiles per country, in whole seconds.

    Percentiles are computed from a histogram, whose size depends on the range of delays rather
    than the number of rows.
    """
    delay, frequency = col("delay"), col("count")
    country_window = Window.partitionBy("country")

    def percentile(percent: int) -> Column:
        reaches_percentile = col("rows_so_far") * 100 >= col("row_count") * percent
        return F.min(when(reaches_percentile, delay)).alias(f"p{percent}_seconds")

    return (
        filter_usable_rows(telemetry)
        .withColumn(
            "delay", floor(micros_between("datetime", "loaded_at") / MICROS_PER_SECOND)
        )
        .groupBy("country", "delay")
        .count()
        .withColumn(
            "rows_so_far", F.sum(frequency).over(country_window.orderBy("delay"))
        )
        .withColumn("row_count", F.sum(frequency).over(country_window))
        .groupBy("country", "row_count")
        .agg(
            *map(percentile, (50, 95, 99)),
            F.max(delay).alias("max_seconds"),
            F.sum(when(delay > lookback_days * DAY, frequency).otherwise(0)).alias(
                "beyond_lookback"
            ),
        )
    )


def lookback_completeness(telemetry: DataFrame, max_days: int = 7) -> DataFrame:
    """Measure row and city count completeness per country for lookbacks of 1 to `max_days`."""
    days_needed = ceil(
        micros_between("datetime", "loaded_at") / (DAY * MICROS_PER_SECOND)
    )
    days_needed = least(greatest(days_needed, lit(1)), lit(max_days + 1))
    lookbacks = range(1, max_days + 1)

    def zero_if_late(days: int, value: Column) -> Column:
        return when(col("days_needed") <= days, value).otherwise(0)

    lookback_aggs = [
        struct(
            lit(days).alias("lookback_days"),
            F.sum(zero_if_late(days, lit(1))).alias("rows_in_time"),
            bit_or(zero_if_late(days, col("hours"))).alias("hours_in_time"),
        )
        for days in lookbacks
    ]
    city_stats = (
        with_hour_bit(adjust_city(filter_usable_rows(telemetry)))
        .withColumn("days_needed", days_needed)
        .groupBy("origin", "country", "adjusted_city")
        .agg(
            count("*").alias("row_count"),
            bit_or("hours").alias("hours"),
            array(*lookback_aggs).alias("lookbacks"),
        )
        .select("origin", "country", "row_count", "hours", inline("lookbacks"))
    )
    observed_hours = bit_count(bit_or("hours"))
    incomplete_hours = bit_count(bit_or(col("hours").bitwiseXOR(col("hours_in_time"))))
    count_aggs = {
        "row_count": F.sum("row_count"),
        "rows_in_time": F.sum("rows_in_time"),
        "timestamp_count": observed_hours,
        "complete_timestamps": observed_hours - incomplete_hours,
        "empty_timestamps": observed_hours - bit_count(bit_or("hours_in_time")),
    }
    return (
        city_stats.groupBy("origin", "country", "lookback_days")
        .agg(*(expr.alias(name) for name, expr in count_aggs.items()))
        .groupBy("country", "lookback_days")
        .agg(*(F.sum(name).alias(name) for name in count_aggs))
    )


def false_zero_counts(telemetry: DataFrame, region_map: DataFrame) -> DataFrame:
    """Find false zeros: regions whose rows all arrived after the first load for a timestamp."""
    first_loads = (
        filter_usable_rows(telemetry)
        .groupBy("datetime", *SUBDIVISION_COLUMNS)
        .agg(F.min("loaded_at").alias("loaded_at"))
    )
    return (
        join_regions(first_loads, region_map, "left")
        .groupBy("datetime", "region_id")
        .agg(F.min("loaded_at").alias("zero_until"))
        .withColumn(
            "zero_from", F.min("zero_until").over(Window.partitionBy("datetime"))
        )
        .where(col("zero_until") > col("zero_from"))
        .join(region_city_counts(telemetry, region_map), ["datetime", "region_id"])
        .select("datetime", "region_id", "zero_from", "zero_until", "city_count")
    )


def backfill_windows(
    telemetry: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return the windows to backfill per country for rows that arrived after the lookback.

    Late timestamps at most one lookback apart share a window, since a run fetches that range anyway.
    """
    late_arrivals = (
        filter_usable_rows(telemetry)
        .where(~_arrived_within(lookback_days))
        .groupBy("country", "datetime")
        .agg(count("*").alias("late_rows"), F.max("loaded_at").alias("ready_at"))
    )
    return (
        with_span_number(
            late_arrivals, ["country"], "datetime", "datetime", lookback_days * DAY
        )
        .groupBy("country", "span_no")
        .agg(
            F.min("datetime").alias("window_start"),
            F.max("datetime").alias("window_end"),
            count("*").alias("timestamp_count"),
            F.sum("late_rows").alias("late_rows"),
            F.max("ready_at").alias("ready_at"),
        )
        .drop("span_no")
    )

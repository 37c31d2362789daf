"""Filter the telemetry for a run. Times are epoch seconds and all bounds are inclusive."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from netlapse.conventions import DAY_PARTITION, LOOKBACK_DAYS
from netlapse.functions.cities import city_label
from netlapse.functions.measures import is_finite
from netlapse.functions.times import DAY, to_clamped_timestamp, to_epoch, utc_day


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with any null key. Unlike `dropna`, this is pushed down to the scan."""
    for key in keys:
        df = df.where(col(key).isNotNull())
    return df


def filter_usable_rows(telemetry: DataFrame) -> DataFrame:
    """Keep rows with a non-null timestamp and country."""
    return drop_null_keys(telemetry, ("datetime", "country"))


def filter_finite_timeouts(telemetry: DataFrame) -> DataFrame:
    """Keep usable rows with a finite timeout rate."""
    return filter_usable_rows(telemetry).where(is_finite("proportion_timeout"))


def adjust_city(df: DataFrame) -> DataFrame:
    """Add `adjusted_city`, the name under which the row's city is counted."""
    return df.withColumn("adjusted_city", city_label())


def filter_time_range(df: DataFrame, start: int, end: int) -> DataFrame:
    """Keep rows from `start` through `end`, pruning day partitions if present."""
    start_ts = to_clamped_timestamp(lit(start))
    end_ts = to_clamped_timestamp(lit(end))
    if DAY_PARTITION in df.columns:
        partition_filter = col(DAY_PARTITION).between(
            utc_day(start_ts), utc_day(end_ts)
        )
        df = df.where(partition_filter).drop(DAY_PARTITION)
    return df.where(col("datetime").between(start_ts, end_ts))


def lookback_start(start: int | None, end: int, days: int = LOOKBACK_DAYS) -> int:
    """Return the fetch start time: `days` before `end`, or `start` if it is given and earlier."""
    default_start = end - days * DAY
    return default_start if start is None else min(start, default_start)


def filter_lookback(
    df: DataFrame, start: int | None, end: int, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Keep rows in a time range, extended if needed to cover the lookback period."""
    return filter_time_range(df, lookback_start(start, end, days), end)


def filter_country(df: DataFrame, country_code: str) -> DataFrame:
    """Keep rows for the given country."""
    return df.where(col("country") == country_code)


def filter_allowed_countries(
    df: DataFrame, country_codes: Collection[str]
) -> DataFrame:
    """Keep rows for the allowed countries. Unlike a join, `isin` is pushed down to the scan."""
    return df.where(col("country").isin(list(country_codes)))


def trim_to_start(points: DataFrame, start: int | None) -> DataFrame:
    """Drop points before `start`, which were computed only to cover the lookback period."""
    return points if start is None else points.where(col("ts") >= start)


def get_time_range(df: DataFrame) -> tuple[int, int] | None:
    """Return the earliest and latest timestamps, or `None` if there are no non-null timestamps."""
    min_ts, max_ts = df.agg(
        to_epoch(F.min("datetime")), to_epoch(F.max("datetime"))
    ).first()
    return None if min_ts is None else (min_ts, max_ts)

"""Exact distinct counts per timestamp, without collecting a location's cities in one task.

Cities report hourly, so a plain `distinct` on time and city removes almost nothing before the
shuffle. Instead, each city-day is a bitmask with one bit per hour, so a task shuffles one row for
all the hours it read. The shuffle key includes the city to avoid skew from large countries.
Timestamps that are not on the hour stay exact because `origin` retains their sub-hour offset.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    call_function,
    col,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    timestamp_micros,
    unix_micros,
)

from netlapse.functions.times import HOUR, MICROS_PER_SECOND, utc_hour


def with_hour_bit(df: DataFrame) -> DataFrame:
    """Add `origin` (the timestamp with its hour zeroed) and `hours` (a bitmask of that hour)."""
    hour = utc_hour("datetime")
    return df.withColumns(
        {
            "origin": _add_hours("datetime", -hour),
            "hours": call_function("shiftleft", lit(1), hour),
        }
    )


def build_hour_masks(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `(origin, *keys, hours)`, with bit h set if the key has a row h hours after `origin`."""
    return merge_masks(with_hour_bit(df), keys)


def merge_masks(masks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge masks with the same origin and keys using bitwise OR."""
    return masks.groupBy("origin", *keys).agg(bit_or("hours").alias("hours"))


def has_hour(mask: Column | str) -> Column:
    """Check whether the bit for the row's `hour` is set in the mask."""
    return bit_get(mask, "hour") == 1


def expand_masks(masks: DataFrame) -> DataFrame:
    """Explode masks into one row per set bit, adding `hour` and `datetime`."""
    return (
        masks.withColumn("hour", explode(sequence(lit(0), lit(23))))
        .where(has_hour("hours"))
        .withColumn("datetime", _add_hours("origin", col("hour")))
    )


def hourly_count_aggregates() -> list[Column]:
    """Return one aggregate per hour of the day, counting the masks with that bit set."""
    return [expr(f"sum(bit_get(hours, {hour}))") for hour in range(24)]


def count_masks(masks: DataFrame, keys: Sequence[str], output_column: str) -> DataFrame:
    """Count the masks with each timestamp's bit set, grouped by `keys`."""
    return (
        masks.groupBy("origin", *keys)
        .agg(array(*hourly_count_aggregates()).alias("counts"))
        .select("origin", *keys, posexplode("counts").alias("hour", output_column))
        .where(col(output_column) > 0)
        .select(
            _add_hours("origin", col("hour")).alias("datetime"), *keys, output_column
        )
    )


def _add_hours(timestamp: str, hours: Column) -> Column:
    return timestamp_micros(unix_micros(timestamp) + hours * (HOUR * MICROS_PER_SECOND))

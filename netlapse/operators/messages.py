"""Parse published messages to reconstruct and audit the series as consumers see them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    get,
    greatest,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    size,
    spark_partition_id,
    split,
    struct,
    when,
)

from netlapse.conventions import (
    KEY_PREFIX,
    LEVELS,
    LOCATION_COLUMNS,
    METRICS,
    RATE_SCALE,
    RATE_COLUMNS,
)
from netlapse.functions.wire import is_valid_message, parse_message_fields
from netlapse.operators.joins import broadcast_if_small
from netlapse.operators.locations import (
    distinct_countries,
    region_universe,
    union_levels,
)

_POINT_KEY = ("topic", "ts", "key")
_SEND_ORDER = ("sent_at", "message_id")
_KEY_PARTS = ("prefix", "continent", "level", "location", "metric")


def parse_messages(messages: DataFrame) -> DataFrame:
    """Return the valid messages, with the payload parsed into `ts`, `key` and `value`."""
    payload = col("payload")
    valid_messages = messages.where(is_valid_message(payload))
    return valid_messages.withColumns(parse_message_fields(payload)).drop("payload")


def invalid_messages(messages: DataFrame) -> DataFrame:
    """Return the malformed messages that `parse_messages` drops."""
    return messages.where(~is_valid_message(col("payload")))


def with_key_parts(points: DataFrame) -> DataFrame:
    """Split `key` into one column per part, dropping points whose key does not have five parts."""
    return (
        points.withColumn("parts", split("key", r"\."))
        .where(size("parts") == len(_KEY_PARTS))
        .withColumns(
            {name: get("parts", index) for index, name in enumerate(_KEY_PARTS)}
        )
    )


def compact_messages(messages: DataFrame) -> DataFrame:
    """Return the latest value and the message count for each point in each topic."""
    return (
        parse_messages(messages)
        .groupBy(*_POINT_KEY)
        .agg(
            _last_sent_value("value").alias("value"),
            F.max("sent_at").alias("sent_at"),
            count("*").alias("message_count"),
        )
    )


def decode_grid(messages: DataFrame, key_prefix: str = KEY_PREFIX) -> DataFrame:
    """Pivot the latest values to one row per topic, time and location, with a column per metric."""
    recognized_points = with_key_parts(parse_messages(messages)).where(
        (col("prefix") == key_prefix)
        & (col("continent") != "")
        & col("level").isin(*LEVELS)
        & (col("location") != "")
        & col("metric").isin(*METRICS)
    )
    return recognized_points.groupBy("topic", "ts", "continent", *LOCATION_COLUMNS).agg(
        *((_last_metric_value(rate) / RATE_SCALE).alias(rate) for rate in RATE_COLUMNS),
        _last_metric_value("city_count").alias("city_count"),
    )


def audit_series(messages: DataFrame, region_map: DataFrame) -> DataFrame:
    """Count unexpected, stale and missing locations per topic and timestamp.

    A location is stale if its city count is 0 but it still has a rate from an earlier run.
    """
    expected = union_levels(distinct_countries(region_map), region_universe(region_map))
    expected = expected.select(*LOCATION_COLUMNS, lit(True).alias("expected"))
    locations = (
        with_key_parts(parse_messages(messages))
        .groupBy("topic", "ts", *LOCATION_COLUMNS)
        .agg(
            _last_metric_value("city_count").alias("city_count"),
            bool_or(col("metric") != "city_count").alias("has_rates"),
        )
        .join(broadcast_if_small(expected), list(LOCATION_COLUMNS), "left")
    )
    return (
        locations.groupBy("topic", "ts")
        .agg(
            count("*").alias("location_count"),
            count_if(col("expected").isNull()).alias("unexpected_locations"),
            count_if((col("city_count") == 0) & col("has_rates")).alias(
                "stale_locations"
            ),
            count_if(col("expected") & col("city_count").isNotNull()).alias("found"),
        )
        .withColumn(
            "missing_locations", expected.agg(count("*")).scalar() - col("found")
        )
        .drop("found")
    )


def series_revisions(messages: DataFrame, slices: int | None = None) -> DataFrame:
    """Return the number of value revisions and the largest change for each series.

    A point can be resent any number of times, so this avoids sorting all of its messages in one
    task. The log is range-partitioned into even slices, each point is aggregated per slice, and
    the same aggregation then merges the partial results.
    """
    sort_columns = [*_POINT_KEY, *_SEND_ORDER]
    single_message_segments = (
        parse_messages(messages)
        .repartitionByRange(*([slices] if slices else []), *sort_columns)
        .select(
            *sort_columns,
            spark_partition_id().alias("slice"),
            col("value").alias("first_value"),
            col("value").alias("last_value"),
            lit(1).alias("message_count"),
            lit(0).alias("revision_count"),
            lit(0).alias("max_change"),
        )
    )
    slice_segments = _merge_message_segments(
        single_message_segments, [*_POINT_KEY, "slice"], _SEND_ORDER
    )
    return (
        _merge_message_segments(slice_segments, _POINT_KEY, ["slice"])
        .groupBy("topic", "key")
        .agg(
            F.sum("message_count").alias("message_count"),
            count("*").alias("point_count"),
            F.sum("revision_count").alias("revision_count"),
            count_if(col("revision_count") > 0).alias("revised_points"),
            F.max("max_change").alias("max_change"),
        )
    )


def _merge_message_segments(
    segments: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Merge consecutive message segments per key, counting value changes at their boundaries."""
    segment_window = Window.partitionBy(*keys).orderBy(*order_by)
    change = F.abs(col("first_value") - lag("last_value").over(segment_window))
    return (
        segments.withColumns(
            {"change": change, "number": row_number().over(segment_window)}
        )
        .groupBy(*keys)
        .agg(
            min_by("first_value", "number").alias("first_value"),
            max_by("last_value", "number").alias("last_value"),
            F.sum("message_count").alias("message_count"),
            (F.sum("revision_count") + count_if(col("change") > 0)).alias(
                "revision_count"
            ),
            F.max(greatest("max_change", "change")).alias("max_change"),
        )
    )


def _last_sent_value(column: str, among: Column | None = None) -> Column:
    sort_key = struct(*_SEND_ORDER)
    return max_by(column, sort_key if among is None else when(among, sort_key))


def _last_metric_value(metric: str) -> Column:
    return _last_sent_value("value", among=col("metric") == metric)

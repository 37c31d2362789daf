"""Convert the metric grid to time series points and serialize them as broker records."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    count,
    element_at,
    explode,
    floor,
    get,
    lit,
    map_entries,
    map_from_arrays,
    max_by,
    md5,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring,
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
from netlapse.functions.measures import fixed_point
from netlapse.functions.times import from_epoch, to_epoch
from netlapse.functions.wire import parse_message_fields, format_message, series_key
from netlapse.operators.joins import repartition_by_keys
from netlapse.operators.timeline import running
from netlapse.sources.scratch import materialize

# Half of a Kafka broker's default maximum message size.
FRAME_BYTES = 2**19

# Number of ordered streams for framed records. Changing it reassigns series to different shards.
NUM_SHARDS = 8


def unpivot_metrics(grid: DataFrame, scale: float = RATE_SCALE) -> DataFrame:
    """Unpivot to one row per `metric` with a non-null integer `value`, up to three per grid row."""
    values = [
        *(fixed_point(col(rate), scale) for rate in RATE_COLUMNS),
        col("city_count"),
    ]
    return (
        grid.select("*", posexplode(array(*values)).alias("metric_no", "value"))
        .where(col("value").isNotNull())
        .withColumn("metric", get(lit(list(METRICS)), col("metric_no")))
        .drop(*METRICS)
    )


def to_points(grid: DataFrame, key_prefix: str = KEY_PREFIX) -> DataFrame:
    """Convert a grid to `(ts, key, value)`, followed by the sort columns used for publishing."""
    return unpivot_metrics(grid).select(
        to_epoch("datetime").alias("ts"),
        series_key(key_prefix).alias("key"),
        "value",
        *LOCATION_COLUMNS,
        "metric_no",
    )


def _publishing_order() -> list[Column]:
    """Return the sort keys within a timestamp: countries by code, regions by ID, then metric."""
    region_id = when(col("level") == "region", col("location").try_cast("long"))
    return [
        array_position(lit(list(LEVELS)), col("level")).alias("level_no"),
        region_id.alias("region_no"),
        col("location"),
        col("metric_no"),
    ]


def order_points(points: DataFrame) -> DataFrame:
    """Add a 1-based `position` in publishing order, without a global sort.

    Each timestamp's points are numbered in one task, offset by the count of all earlier points.
    """
    points = materialize(points)
    counts = points.groupBy("ts").count()
    timestamp = from_epoch(col("ts"))
    offsets = running(counts, timestamp, col("count"), F.sum, "offset", inclusive=False)
    row_number = F.row_number().over(
        Window.partitionBy("ts").orderBy(*_publishing_order())
    )
    return (
        repartition_by_keys(points, "ts")
        .join(offsets.drop("count"), "ts")
        .withColumn("position", row_number + coalesce("offset", lit(0)))
        .drop("offset")
    )


def batch_by_timestamp(points: DataFrame) -> DataFrame:
    """Collect each timestamp's `points` in publishing order, at most three per location."""
    batch = sort_array(collect_list(struct(*_publishing_order(), "key", "value")))
    pairs = arrays_zip(col("batch.key").alias("key"), col("batch.value").alias("value"))
    return (
        points.groupBy("ts")
        .agg(batch.alias("batch"))
        .select("ts", pairs.alias("points"))
    )


def series_records(points: DataFrame) -> DataFrame:
    """Encode one record per point, keyed by series. Each series is time-ordered in one partition."""
    sorted_points = repartition_by_keys(points, *LOCATION_COLUMNS).sortWithinPartitions(
        "ts"
    )
    return sorted_points.select(*_encode_record(col("key"), format_message()))


def ordered_records(points: DataFrame) -> DataFrame:
    """Encode one record per point, keyed by timestamp, in publishing order with its `position`."""
    sorted_points = order_points(points).sortWithinPartitions("position")
    return sorted_points.select(
        *_encode_record(col("ts"), format_message()), "position"
    )


def framed_records(
    points: DataFrame, frame_bytes: int = FRAME_BYTES, shards: int = NUM_SHARDS
) -> DataFrame:
    """Batch each timestamp's points into records, one point per line in publishing order.

    A location always hashes to the same `shard`, which is the record key. Each shard is sent from
    one task in time order, which preserves per-series ordering. The `ts`, `frame` and `frame_count`
    headers let a consumer detect when a timestamp is complete. A record may exceed `frame_bytes`
    by at most one line.
    """
    location_hash = conv(
        substring(md5(concat_ws(".", *LOCATION_COLUMNS)), 1, 6), 16, 10
    ).cast("int")
    offset_window = Window.partitionBy("ts", "shard").orderBy(*_publishing_order())
    offset_window = offset_window.rowsBetween(Window.unboundedPreceding, -1)
    lines = sort_array(collect_list(struct("offset", "line")))["line"]
    timestamp_window = Window.partitionBy("ts")
    frames = (
        repartition_by_keys(points, "ts")
        .withColumns(
            {
                "shard": location_hash % shards,
                "line": concat(format_message(), lit("\n")),
            }
        )
        .withColumn(
            "offset", coalesce(F.sum(octet_length("line")).over(offset_window), lit(0))
        )
        .groupBy("ts", "shard", floor(col("offset") / frame_bytes).alias("part"))
        .agg(array_join(lines, "").alias("text"), count("*").alias("point_count"))
        .withColumn(
            "frame", F.row_number().over(timestamp_window.orderBy("shard", "part")) - 1
        )
        .withColumn("frame_count", count("*").over(timestamp_window))
    )
    header_columns = ("ts", "frame", "frame_count")
    header_values = array(*header_columns).cast("array<string>").cast("array<binary>")
    headers = map_entries(map_from_arrays(lit(list(header_columns)), header_values))
    record_columns = *_encode_record(col("shard"), col("text")), headers.alias(
        "headers"
    )
    return sort_framed_records(
        frames.select(*record_columns, "shard", *header_columns, "point_count")
    )


def sort_framed_records(records: DataFrame) -> DataFrame:
    """Repartition framed records by shard and sort each partition into send order."""
    return repartition_by_keys(records, "shard").sortWithinPartitions("ts", "frame")


def last_sent_points(records: DataFrame) -> DataFrame:
    """Decode records of any layout and return each point's latest value by `send_no`."""
    line = explode(regexp_extract_all(col("value").cast("string"), lit(r"[^\n]+"), 0))
    key = regexp_replace("line", r" \S+ \S+\z", "")
    return (
        records.select("send_no", line.alias("line"))
        .withColumns(parse_message_fields(col("line")) | {"key": key})
        .groupBy("ts", "key")
        .agg(max_by("value", "send_no").alias("value"))
    )


def decode_series_records(records: DataFrame) -> DataFrame:
    """Decode the output of `series_records` back into points."""
    fields = split(col("value").cast("string"), " ")
    return records.select(
        element_at(fields, -1).cast("long").alias("ts"),
        col("key").cast("string").alias("key"),
        element_at(fields, -2).cast("long").alias("value"),
    )


def _encode_record(key: Column, payload: Column) -> list[Column]:
    """Encode the key and value as ASCII bytes. Non-ASCII country codes are encoded as UTF-8."""
    return [
        key.cast("string").cast("binary").alias("key"),
        payload.cast("binary").alias("value"),
    ]

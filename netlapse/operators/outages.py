"""Detect outages in the metric series and the underlying telemetry."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    get,
    inline,
    min_by,
    pmod,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
)

from netlapse.conventions import (
    FAILURE_RATE_THRESHOLD,
    LOCATION_COLUMNS,
    LOOKBACK_DAYS,
    PLACE_COLUMNS,
    PLACE_COLUMNS_CITY_FIRST,
    SUBDIVISION_COLUMNS,
)
from netlapse.functions.times import DAY, from_epoch, time_bucket, to_epoch
from netlapse.operators.grid import (
    fill_missing_cells,
    build_region_cells,
    build_location_timelines,
    distinct_timestamps,
)
from netlapse.operators.joins import broadcast_if_small
from netlapse.operators.metrics import location_city_counts, region_timeouts
from netlapse.operators.regions import deduplicate_mappings, join_regions
from netlapse.operators.selection import (
    adjust_city,
    filter_finite_timeouts,
    filter_usable_rows,
)
from netlapse.operators.timeline import with_span_number
from netlapse.sources.scratch import materialize


def _median(sorted_values: Column) -> Column:
    """Return the median of a sorted, non-empty array."""
    size = F.size(sorted_values)
    lower = shiftright(size - 1, 1)
    upper = shiftright(size, 1)
    return (get(sorted_values, lower) + get(sorted_values, upper)) / 2


def detect_reporting_gaps(telemetry: DataFrame, region_map: DataFrame) -> DataFrame:
    """Find runs of observed timestamps at which a previously reporting region has no data."""
    reports = (
        join_regions(
            filter_usable_rows(telemetry)
            .select("datetime", *SUBDIVISION_COLUMNS)
            .distinct(),
            region_map,
        )
        .select("datetime", "region_id")
        .distinct()
        .withColumn("reported_at", col("datetime"))
    )
    region_window = Window.partitionBy("region_id").orderBy("datetime")
    last_report = F.max("reported_at").over(
        region_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    missing_at = when(col("reported_at").isNull(), col("datetime"))
    return (
        build_region_cells(telemetry, region_map)
        .join(reports, ["datetime", "region_id"], "left")
        .withColumn("last_report", last_report)
        .where(col("last_report").isNotNull())
        .groupBy("region_id", "last_report")
        .agg(
            F.min(missing_at).alias("first_silent"),
            F.max(missing_at).alias("last_silent"),
            count(missing_at).alias("timestamp_count"),
            F.max("reported_at").alias("resumed_at"),
        )
        .where(col("timestamp_count") > 0)
        .drop("last_report")
    )


def detect_city_count_drops(
    telemetry: DataFrame,
    region_map: DataFrame,
    history_days: int = 7,
    min_history: int = 3,
    threshold_ratio: float = 0.5,
) -> DataFrame:
    """Find city counts below `threshold_ratio` times the location's median for that time of day."""
    counts = materialize(location_city_counts(telemetry, region_map))
    cells = build_location_timelines(
        counts.select(*LOCATION_COLUMNS).distinct(),
        distinct_timestamps(counts),
        LOCATION_COLUMNS,
    )
    history_window = (
        Window.partitionBy(*LOCATION_COLUMNS, pmod(to_epoch("datetime"), DAY))
        .orderBy(time_bucket("datetime", DAY))
        .rangeBetween(-history_days, -1)
    )
    return (
        fill_missing_cells(counts, cells, LOCATION_COLUMNS)
        .withColumn(
            "history", sort_array(collect_list("city_count").over(history_window))
        )
        .where(F.size("history") >= min_history)
        .select(
            "datetime",
            *LOCATION_COLUMNS,
            "city_count",
            _median(col("history")).alias("baseline"),
        )
        .where(col("city_count") < col("baseline") * threshold_ratio)
    )


def detect_timeout_spikes(
    telemetry: DataFrame,
    history_seconds: int = LOOKBACK_DAYS * DAY,
    min_history: int = 12,
    min_increase: float = FAILURE_RATE_THRESHOLD,
) -> DataFrame:
    """Find places whose timeout rate is at least `min_increase` above their trailing median.

    Most rows cannot be spikes, so computing a rolling median for every row would be wasteful.
    Each place's rates are split into time blocks that include the preceding history, and medians
    are computed only for rates at least `min_increase` above the block minimum. A block holds at
    most one rate per timestamp.
    """
    block_seconds = 4 * history_seconds
    ts = col("ts")
    first_block = floor(ts / block_seconds)
    last_block = floor((ts + history_seconds) / block_seconds)
    blocks = (
        filter_finite_timeouts(telemetry)
        .groupBy(*PLACE_COLUMNS, to_epoch("datetime").alias("ts"))
        .agg(avg("proportion_timeout").alias("rate"))
        .withColumn("block", explode(sequence(first_block, last_block)))
        .groupBy(*PLACE_COLUMNS_CITY_FIRST, "block")
        .agg(
            collect_list(struct("ts", "rate")).alias("rates"),
            F.min("rate").alias("lowest"),
        )
    )

    def is_candidate(point: Column) -> Column:
        in_block = floor(point["ts"] / block_seconds) == col("block")
        return (point["rate"] - col("lowest") >= min_increase) & in_block

    def with_history(point: Column) -> Column:
        point_ts = point["ts"]
        recent = F.filter(
            "rates", lambda other: (point_ts - other["ts"]).between(1, history_seconds)
        )
        history = sort_array(recent["rate"])
        return struct(
            point_ts.alias("ts"), point["rate"].alias("rate"), history.alias("history")
        )

    return (
        blocks.select(
            *PLACE_COLUMNS,
            inline(transform(F.filter("rates", is_candidate), with_history)),
        )
        .select(
            from_epoch(ts).alias("datetime"),
            *PLACE_COLUMNS,
            "rate",
            _median(col("history")).alias("baseline"),
            F.size("history").cast("long").alias("history_count"),
        )
        .where(col("history_count") >= min_history)
        .where(col("rate") - col("baseline") >= min_increase)
    )


def detect_outage_episodes(
    telemetry: DataFrame,
    region_map: DataFrame,
    failure_threshold: float = FAILURE_RATE_THRESHOLD,
    max_gap_seconds: int = 7200,
) -> DataFrame:
    """Sessionize each region's failures into episodes, with peak rate and affected city count."""
    episode_keys = ["region_id", "span_no"]
    failures = region_timeouts(telemetry, region_map).where(
        col("rate") >= failure_threshold
    )
    failures = materialize(
        with_span_number(
            failures, ["region_id"], "datetime", "datetime", max_gap_seconds
        )
    )
    episodes = failures.groupBy(*episode_keys).agg(
        F.min("datetime").alias("started_at"),
        F.max("datetime").alias("ended_at"),
        count("*").alias("failing_count"),
        F.max("rate").alias("peak_timeout"),
        min_by("datetime", struct(-col("rate"), "datetime")).alias("peak_at"),
    )
    failing_rows = filter_finite_timeouts(telemetry).where(
        col("proportion_timeout") >= failure_threshold
    )
    city_counts = (
        join_regions(adjust_city(failing_rows), deduplicate_mappings(region_map))
        .join(broadcast_if_small(failures), ["datetime", "region_id"])
        .groupBy(*episode_keys)
        .agg(count_distinct(struct("adjusted_city")).alias("cities_hit"))
    )
    return (
        episodes.join(city_counts, episode_keys, "left")
        .fillna({"cities_hit": 0})
        .drop("span_no")
    )


def classify_outage_scope(
    telemetry: DataFrame, failure_threshold: float = FAILURE_RATE_THRESHOLD
) -> DataFrame:
    """Classify each country's failures at a timestamp as local, regional or national.

    An area (first-level subdivision) fails if most of its reporting places do, and the
    failure is national if most of the reporting areas fail.
    """
    scope = (
        when(col("failing_areas") * 2 > col("area_count"), "national")
        .when(col("failing_areas") > 0, "regional")
        .otherwise("local")
    )
    return (
        filter_finite_timeouts(telemetry)
        .groupBy("datetime", *PLACE_COLUMNS)
        .agg((avg("proportion_timeout") >= failure_threshold).alias("fails"))
        .groupBy("datetime", "country", "geo_subdivision1")
        .agg(count("*").alias("places"), count_if("fails").alias("failing"))
        .groupBy("datetime", "country")
        .agg(
            F.sum("places").alias("place_count"),
            F.sum("failing").alias("failing_places"),
            count("*").alias("area_count"),
            count_if(col("failing") * 2 > col("places")).alias("failing_areas"),
        )
        .where(col("failing_places") > 0)
        .withColumn("scope", scope)
    )

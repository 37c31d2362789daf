"""Approximate aggregations using bounded-size sketches, which avoid shuffling city names."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    xxhash64,
)

from netlapse.conventions import (
    LOCATION_COLUMNS,
    LOOKBACK_DAYS,
    RATE_COLUMNS,
    SUBDIVISION_COLUMNS,
)
from netlapse.functions.cities import city_label
from netlapse.functions.measures import finite_or_null
from netlapse.functions.times import DAY, to_epoch, utc_day, truncate_to_week
from netlapse.operators.locations import with_continent
from netlapse.operators.regions import expand_to_locations, with_location_keys
from netlapse.operators.selection import filter_usable_rows

# HyperLogLog with 2**13 registers: at most about 8 KB, with a standard error near 1.1 percent.
SKETCH_BITS = 13

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def _sketch_aggregates(*key_columns: Column | str) -> list[Column]:
    # Hash the values first: HLL sketches ignore null and '', but both count as cities here.
    sketch = hll_sketch_agg(xxhash64(*key_columns), SKETCH_BITS)
    return [count("*").alias("row_count"), sketch.alias("cities")]


def _sketch_merge_aggregates() -> list[Column]:
    estimate = hll_sketch_estimate(hll_union_agg("cities"))
    return [F.sum("row_count").alias("row_count"), estimate.alias("city_estimate")]


def estimate_city_counts(telemetry: DataFrame, region_map: DataFrame) -> DataFrame:
    """Estimate distinct cities per timestamp for countries and regions from subdivision sketches."""
    subdivision_groups = filter_usable_rows(telemetry).groupBy(
        "datetime", *SUBDIVISION_COLUMNS
    )
    location_sketches = expand_to_locations(
        subdivision_groups.agg(*_sketch_aggregates(city_label())), region_map
    )
    return (
        with_location_keys(location_sketches)
        .groupBy("datetime", *LOCATION_COLUMNS)
        .agg(*_sketch_merge_aggregates())
    )


def daily_city_sketches(telemetry: DataFrame) -> DataFrame:
    """Build one mergeable sketch per day and country.

    Cities with the same name in different countries remain distinct after merging.
    """
    daily_groups = filter_usable_rows(telemetry).groupBy(
        utc_day("datetime").alias("day"), "country"
    )
    return daily_groups.agg(*_sketch_aggregates("country", city_label()))


def weekly_city_estimates(
    daily_sketches: DataFrame, continents: DataFrame
) -> DataFrame:
    """Estimate distinct cities per week for countries, continents and the world."""
    levels = {
        "country": col("country"),
        "continent": col("continent"),
        "world": lit("world"),
    }
    locations = [
        struct(lit(level).alias("level"), location.alias("location"))
        for level, location in levels.items()
    ]
    return (
        with_continent(daily_sketches, continents)
        .select(
            truncate_to_week("day").alias("week"),
            inline(array(*locations)),
            "row_count",
            "cities",
        )
        .groupBy("week", *LOCATION_COLUMNS)
        .agg(*_sketch_merge_aggregates())
    )


def estimate_lookback_cities(
    telemetry: DataFrame, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Estimate distinct cities per country and timestamp over a trailing window of `days` days."""
    lookback_window = Window.partitionBy("country").orderBy(to_epoch("datetime"))
    lookback_window = lookback_window.rangeBetween(-days * DAY, Window.currentRow)
    return (
        filter_usable_rows(telemetry)
        .groupBy("datetime", "country")
        .agg(*_sketch_aggregates(city_label()))
        .select(
            "datetime",
            "country",
            F.sum("row_count").over(lookback_window).alias("row_count"),
            hll_sketch_estimate(hll_union_agg("cities").over(lookback_window)).alias(
                "city_estimate"
            ),
        )
    )


def estimate_rate_quantiles(telemetry: DataFrame) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of both rates per day and country."""
    percentiles = (50, 90, 99)
    probabilities = [percentile / 100 for percentile in percentiles]
    rate_structs = [
        struct(
            lit(rate).alias("metric"),
            count(finite_or_null(rate)).alias("value_count"),
            percentile_approx(
                finite_or_null(rate), probabilities, QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
        for rate in RATE_COLUMNS
    ]
    return (
        filter_usable_rows(telemetry)
        .groupBy(utc_day("datetime").alias("day"), "country")
        .agg(array(*rate_structs).alias("rates"))
        .select("day", "country", inline("rates"))
        .where(col("value_count") > 0)
        .withColumns(
            {
                f"p{percentile}": get("quantiles", i)
                for i, percentile in enumerate(percentiles)
            }
        )
        .drop("quantiles")
    )

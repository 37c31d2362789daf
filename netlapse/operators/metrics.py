"""Compute the published metrics: two mean failure rates and the number of reporting cities.

Means are unweighted over rows and ignore non-finite values. Rates and cities are aggregated
separately, each reading only the columns it needs. Sums are reduced to one row per subdivision
by map-side aggregation, so city names are the only large shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    size,
    sort_array,
    struct,
    substring,
    try_divide,
)

from netlapse.conventions import (
    LOCATION_COLUMNS,
    MEASURE_COLUMNS,
    RATE_COLUMNS,
    SUBDIVISION_COLUMNS,
)
from netlapse.functions.measures import finite_or_null, split_for_sum
from netlapse.operators.locations import with_continent
from netlapse.operators.presence import (
    count_masks,
    expand_masks,
    has_hour,
    build_hour_masks,
    merge_masks,
    with_hour_bit,
)
from netlapse.operators.regions import (
    deduplicate_mappings,
    expand_to_locations,
    join_regions,
    with_location_keys,
)
from netlapse.operators.selection import adjust_city, filter_usable_rows

SUM_COLUMNS = (
    "row_count",
    *(
        f"{rate}_{part}"
        for rate in RATE_COLUMNS
        for part in ("coarse", "rest", "count")
    ),
)


def finite_sum_aggregates(measures: Sequence[str] = RATE_COLUMNS) -> list[Column]:
    """Return additive aggregates: `row_count`, plus each measure's finite-value sums and count."""
    aggregates = [count("*").alias("row_count")]
    for measure in measures:
        value = finite_or_null(measure)
        coarse, remainder = split_for_sum(value)
        aggregates += [
            F.sum(coarse).alias(f"{measure}_coarse"),
            F.sum(remainder).alias(f"{measure}_rest"),
            count(value).alias(f"{measure}_count"),
        ]
    return aggregates


def sum_measures(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str] = RATE_COLUMNS
) -> DataFrame:
    """Compute `finite_sum_aggregates` grouped by timestamp and `keys`."""
    return df.groupBy("datetime", *keys).agg(*finite_sum_aggregates(measures))


def merge_partial_sums(
    sums: DataFrame, keys: Sequence[str], columns: Sequence[str] = SUM_COLUMNS
) -> DataFrame:
    """Merge partial sums by timestamp and `keys`."""
    return sums.groupBy("datetime", *keys).agg(
        *(F.sum(name).alias(name) for name in columns)
    )


def mean_of(measure: str) -> Column:
    """Return a measure's mean from its sums, or null if it has no finite values."""
    total = col(f"{measure}_coarse") + col(f"{measure}_rest")
    return try_divide(total, f"{measure}_count").alias(measure)


def build_city_masks(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build bitmasks of the hours in which each city reported, grouped by `keys`."""
    return build_hour_masks(adjust_city(df), [*keys, "adjusted_city"])


def city_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count distinct city names by timestamp and `keys`. Null counts as one city."""
    return count_masks(build_city_masks(df, keys), keys, "city_count")


def aggregate_totals(
    sums: DataFrame, city_counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge partial sums and city counts into one row per timestamp and `keys`."""
    combined = sums.unionByName(city_counts, allowMissingColumns=True)
    return merge_partial_sums(combined, keys, [*SUM_COLUMNS, "city_count"])


def country_totals(telemetry: DataFrame) -> DataFrame:
    """Compute sums and `city_count` per timestamp and country, for rollup to coarser levels."""
    usable_rows = filter_usable_rows(telemetry)
    keys = ["country"]
    return aggregate_totals(
        sum_measures(usable_rows, keys), city_count(usable_rows, keys), keys
    )


def _totals_to_metrics(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    return totals.select("datetime", *keys, *map(mean_of, RATE_COLUMNS), "city_count")


def _subdivision_sums(telemetry: DataFrame) -> DataFrame:
    return sum_measures(filter_usable_rows(telemetry), SUBDIVISION_COLUMNS)


def country_metrics(telemetry: DataFrame) -> DataFrame:
    """Compute metrics for each country and timestamp that has data."""
    return _totals_to_metrics(country_totals(telemetry), ["country"])


def region_rates(telemetry: DataFrame, region_map: DataFrame) -> DataFrame:
    """Compute both mean rates for each region and timestamp that has data."""
    sums = join_regions(_subdivision_sums(telemetry), region_map)
    return merge_partial_sums(sums, ["region_id"]).select(
        "datetime", "region_id", *map(mean_of, RATE_COLUMNS)
    )


def region_timeouts(telemetry: DataFrame, region_map: DataFrame) -> DataFrame:
    """Return each region's non-null mean timeout rates as `(datetime, region_id, rate)`."""
    rate = col("proportion_timeout").alias("rate")
    rates = region_rates(telemetry, region_map).select("datetime", "region_id", rate)
    return rates.where(col("rate").isNotNull())


def region_city_counts(telemetry: DataFrame, region_map: DataFrame) -> DataFrame:
    """Count distinct cities for each region and timestamp that has data."""
    matched = join_regions(
        filter_usable_rows(telemetry), deduplicate_mappings(region_map)
    )
    return city_count(matched, ["region_id"])


def region_metrics(telemetry: DataFrame, region_map: DataFrame) -> DataFrame:
    """Compute metrics for each region and timestamp that has data."""
    sums = join_regions(_subdivision_sums(telemetry), region_map)
    counts = region_city_counts(telemetry, region_map)
    return _totals_to_metrics(
        aggregate_totals(sums, counts, ["region_id"]), ["region_id"]
    )


def _location_city_masks(telemetry: DataFrame, region_map: DataFrame) -> DataFrame:
    masks = with_hour_bit(adjust_city(filter_usable_rows(telemetry)))
    location_masks = expand_to_locations(masks, region_map, repeats=False)
    return with_location_keys(
        merge_masks(location_masks, ["country", "region_id", "adjusted_city"])
    )


def location_city_counts(telemetry: DataFrame, region_map: DataFrame) -> DataFrame:
    """Count distinct cities for both countries and regions, keyed by `level` and `location`."""
    return count_masks(
        _location_city_masks(telemetry, region_map), LOCATION_COLUMNS, "city_count"
    )


def location_metrics(telemetry: DataFrame, region_map: DataFrame) -> DataFrame:
    """Compute metrics for both countries and regions, keyed by `level` and `location`."""
    sums = with_location_keys(
        expand_to_locations(_subdivision_sums(telemetry), region_map)
    )
    counts = location_city_counts(telemetry, region_map)
    return _totals_to_metrics(
        aggregate_totals(sums, counts, LOCATION_COLUMNS), LOCATION_COLUMNS
    )


def reporting_cities(telemetry: DataFrame, region_map: DataFrame) -> DataFrame:
    """Return one row for each city included in a country's or region's count."""
    cities = expand_masks(_location_city_masks(telemetry, region_map))
    return cities.select("datetime", *LOCATION_COLUMNS, "adjusted_city")


def city_list(telemetry: DataFrame, region_map: DataFrame) -> DataFrame:
    """List the cities in each count as a sorted, comma-separated string, with `None` for null.

    Names are sorted once per day, bucketed by first character to spread a large location across
    tasks. The final aggregation only concatenates the buckets' strings, but the full list must
    still fit in a single value. For larger locations, use `reporting_cities`.
    """
    buckets = (
        _location_city_masks(telemetry, region_map)
        .withColumn("name", coalesce("adjusted_city", lit("None")))
        .groupBy("origin", *LOCATION_COLUMNS, substring("name", 1, 1).alias("initial"))
        .agg(
            sort_array(collect_list(struct("name", "hours"))).alias("of_day"),
            bit_or("hours").alias("hours"),
        )
    )
    hourly_names = F.filter("of_day", lambda city: has_hour(city["hours"]))["name"]
    bucket_strings = collect_list(
        struct("initial", array_join("names", ", ").alias("text"))
    )
    return (
        expand_masks(buckets)
        .withColumn("names", hourly_names)
        .groupBy("datetime", *LOCATION_COLUMNS)
        .agg(
            F.sum(size("names")).alias("city_count"),
            array_join(sort_array(bucket_strings)["text"], ", ").alias("cities"),
        )
    )


def continent_metrics(telemetry: DataFrame, continents: DataFrame) -> DataFrame:
    """Compute metrics and country counts for each continent and for `world`."""
    countries = (
        with_continent(country_totals(telemetry), continents)
        .withColumn("continent", explode(array("continent", lit("world"))))
        .withColumn("country_count", lit(1))
    )
    count_columns = ("city_count", "country_count")
    totals = merge_partial_sums(
        countries, ["continent"], [*SUM_COLUMNS, *count_columns]
    )
    return totals.select(
        "datetime", "continent", *map(mean_of, RATE_COLUMNS), *count_columns
    )


def country_measure_means(
    telemetry: DataFrame, measures: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Compute means in long format: one row per timestamp, country and measure with finite values."""
    measure_structs = [
        struct(
            lit(measure).alias("metric"),
            col(f"{measure}_count").alias("value_count"),
            mean_of(measure).alias("mean_value"),
        )
        for measure in measures
    ]
    return (
        sum_measures(filter_usable_rows(telemetry), ["country"], measures)
        .select("datetime", "country", inline(array(*measure_structs)))
        .where(col("value_count") > 0)
    )

"""Metric queries underlying the time series, from row-level detail to global aggregates."""

from pyspark.sql import DataFrame, SparkSession

from netlapse.operators import grid, locations, metrics, regions
from netlapse.queries import shared_sql as sql
from netlapse.sources.scratch import materialize
from netlapse.sources.tables import Tables

_REGION_GRID = f"""{sql.MATCHED_CTES}, region_grid AS (
    SELECT * REPLACE (coalesce(city_count, 0) AS city_count) FROM (FROM observed, regions)
    LEFT JOIN (SELECT datetime, region_id, {sql.METRICS} FROM matched GROUP BY ALL)
        USING (datetime, region_id))"""


def country_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unscaled mean rates and the city count per timestamp and country with data."""
    return metrics.country_metrics(Tables(spark, data_dir).telemetry)


COUNTRY_METRICS_SQL = f"""WITH {sql.USABLE_ROWS_CTE}
SELECT datetime, country, {sql.METRICS} FROM used GROUP BY ALL"""


def region_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unscaled mean rates and the city count per timestamp and region with data."""
    tables = Tables(spark, data_dir)
    return metrics.region_metrics(tables.telemetry, tables.region_map)


REGION_METRICS_SQL = f"""WITH {sql.MATCHED_CTES}
SELECT datetime, region_id, {sql.METRICS} FROM matched GROUP BY ALL"""


def continent_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the metrics by continent and globally to reveal multi-country events.

    Returns one row per timestamp and continent, plus a `world` total. Means are computed over
    telemetry rows.
    """
    tables = Tables(spark, data_dir)
    return metrics.continent_metrics(tables.telemetry, tables.continents)


CONTINENT_METRICS_SQL = f"""WITH {sql.USABLE_ROWS_CTE}, placed AS (
    SELECT used.*, coalesce(continent, '??') AS area FROM used LEFT JOIN continents USING (country))
SELECT datetime, coalesce(area, 'world') AS continent, avg(timeout) AS proportion_timeout,
    avg(unreachable) AS proportion_unreachable, count(DISTINCT [country, label]) AS city_count,
    count(DISTINCT country) AS country_count
FROM placed GROUP BY datetime, ROLLUP (area)"""


def location_metric_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dense location-by-timestamp grid from which series points are derived.

    Locations without data are included. No catalogue filter is applied, and rates are unscaled.
    """
    tables = Tables(spark, data_dir)
    metrics_df = materialize(
        metrics.location_metrics(tables.telemetry, tables.region_map)
    )
    countries = locations.select_country_rows(metrics_df)
    universe = locations.location_universe(countries, tables.region_map)
    return grid.build_metric_grid(
        metrics_df, locations.with_continent(universe, tables.continents)
    )


METRIC_GRID_SQL = f"""WITH {sql.MATCHED_CTES}, locations AS (
    SELECT 'country' AS level, country AS location, country
    FROM (FROM mapped UNION SELECT country FROM used)
    UNION ALL SELECT 'region', CAST(region_id AS VARCHAR), country FROM regions
), measured AS (SELECT datetime, level, location, {sql.METRICS} FROM located GROUP BY ALL)
SELECT datetime, level, location, coalesce(continent, '??') AS continent, proportion_timeout,
    proportion_unreachable, coalesce(city_count, 0) AS city_count
FROM (FROM observed, locations) LEFT JOIN continents USING (country)
LEFT JOIN measured USING (datetime, level, location)"""


def unpivot_country_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot all source measures and average them by country, as candidates for new series.

    Returns one row per timestamp, country and measure with a finite value.
    """
    return metrics.country_measure_means(Tables(spark, data_dir).telemetry)


COUNTRY_MEASURES_SQL = f"""WITH {sql.USABLE_ROWS_CTE}
SELECT datetime, country, metric, count(*) AS value_count, avg(value) AS mean_value
FROM used UNPIVOT (value FOR metric IN (
    proportion_timeout, proportion_unreachable, proportion_aborted, avg_dns_ms, avg_tls_ms))
WHERE isfinite(value) GROUP BY ALL"""


def assign_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join raw rows to all matching region map rows to trace region metrics to their source."""
    tables = Tables(spark, data_dir)
    return regions.assign_regions(tables.telemetry, tables.region_map)


ROWS_WITH_REGIONS_SQL = f"""WITH {sql.USABLE_ROWS_CTE}, {sql.REGION_MAP_CTES}
SELECT datetime, u.country, u.geo_subdivision1, u.geo_subdivision2, city, label AS adjusted_city,
    proportion_timeout, proportion_unreachable, map_order, region_id
FROM used u JOIN lines l ON {sql.map_join_condition("u", "l")}"""


def city_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city count and sorted, comma-separated city names per timestamp and location."""
    tables = Tables(spark, data_dir)
    return metrics.city_list(tables.telemetry, tables.region_map)


CITY_LISTS_SQL = f"""WITH {sql.MATCHED_CTES}
SELECT datetime, level, location, count(*) AS city_count,
    string_agg(coalesce(label, 'None'), ', ' ORDER BY coalesce(label, 'None')) AS cities
FROM (SELECT DISTINCT datetime, level, location, label FROM located) GROUP BY ALL"""


def reporting_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per timestamp, location and city, which scales to locations of any size."""
    tables = Tables(spark, data_dir)
    return metrics.reporting_cities(tables.telemetry, tables.region_map)


REPORTING_CITIES_SQL = f"""WITH {sql.MATCHED_CTES}
SELECT DISTINCT datetime, level, location, label AS adjusted_city FROM located"""


def region_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up region metrics by day for multi-month charts. Missing data counts as zero cities."""
    tables = Tables(spark, data_dir)
    return grid.region_daily_rollup(tables.telemetry, tables.region_map)


REGION_DAYS_SQL = f"""WITH {_REGION_GRID}
SELECT day, region_id, count(*) AS timestamp_count,
    count(*) FILTER (city_count = 0) AS silent_count, min(city_count) AS min_cities,
    avg(city_count) AS avg_cities, max(city_count) AS max_cities,
    avg(proportion_timeout) AS avg_timeout, max(proportion_timeout) AS max_timeout
FROM region_grid GROUP BY ALL"""


def region_last_known_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each region's rates to every timestamp, with the time each was measured."""
    tables = Tables(spark, data_dir)
    return grid.region_last_known_rates(tables.telemetry, tables.region_map)


LAST_KNOWN_RATES_SQL = f"""WITH {_REGION_GRID}
SELECT g.datetime, g.region_id, t.proportion_timeout, t.datetime AS timeout_at,
    u.proportion_unreachable, u.datetime AS unreachable_at
FROM region_grid g
ASOF LEFT JOIN (FROM region_grid WHERE proportion_timeout IS NOT NULL) t
    ON g.region_id = t.region_id AND g.datetime >= t.datetime
ASOF LEFT JOIN (FROM region_grid WHERE proportion_unreachable IS NOT NULL) u
    ON g.region_id = u.region_id AND g.datetime >= u.datetime"""

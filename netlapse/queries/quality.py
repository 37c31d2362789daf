"""Telemetry data quality queries: gaps, duplicates, city name consistency and arrival delays."""

from pyspark.sql import DataFrame, SparkSession

from netlapse.operators import cities, quality, timeliness
from netlapse.queries import shared_sql as sql
from netlapse.sources.tables import Tables

_DELAY_MICROS = "epoch_us(loaded_at) - epoch_us(datetime)"


def observed_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each timestamp's data volume and the gap since the previous timestamp.

    A sparse timestamp that is not aligned to the hour gives nearly every location a false zero.
    """
    return quality.observed_timestamps(Tables(spark, data_dir).telemetry)


TIMESTAMP_VOLUMES_SQL = f"""WITH {sql.USABLE_ROWS_CTE}
SELECT datetime, count(*) AS row_count, count(DISTINCT country) AS country_count,
    count(DISTINCT [country, label]) AS city_count, ts - lag(ts) OVER (ORDER BY ts) AS gap_seconds
FROM used GROUP BY datetime, ts"""


def telemetry_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, missing values and rates outside [0, 1] per day and country.

    Rows with a null timestamp or country are grouped separately.
    """
    return quality.daily_quality(Tables(spark, data_dir).telemetry)


DAILY_QUALITY_SQL = f"""
SELECT {sql.UTC_DAY} AS day, country, count(*) AS row_count,
    count(*) - count(DISTINCT telemetry) AS exact_repeats,
    count(*) - count(DISTINCT (datetime, {sql.PLACE_KEY})) AS key_repeats,
    count(*) FILTER (city IS NULL) AS null_cities,
    count(*) FILTER (city = 'unknown') AS unknown_cities,
    count(*) FILTER (isnan(proportion_timeout) IS NOT FALSE) AS missing_timeout,
    count(*) FILTER (isnan(proportion_unreachable) IS NOT FALSE) AS missing_unreachable,
    count(*) FILTER (
        (NOT isnan(proportion_timeout) AND proportion_timeout NOT BETWEEN 0 AND 1)
        OR (NOT isnan(proportion_unreachable) AND proportion_unreachable NOT BETWEEN 0 AND 1)
    ) AS out_of_range
FROM telemetry GROUP BY ALL"""


def city_count_label_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's city count with its distinct counts of raw names and places.

    Redacted (`unknown`) cities raise it above the name count, while cities that share a name keep
    it below the place count.
    """
    return cities.label_effects(Tables(spark, data_dir).telemetry)


LABEL_EFFECTS_SQL = f"""WITH {sql.USABLE_ROWS_CTE}, places AS (
    SELECT *, count(*) OVER (PARTITION BY datetime, country, label) AS carriers
    FROM (SELECT DISTINCT datetime, {sql.PLACE_KEY}, label FROM used))
SELECT datetime, country, count(DISTINCT [city]) AS name_count, {sql.CITY_COUNT} AS city_count,
    count(*) AS place_count, count(*) FILTER (city = 'unknown') AS unknown_places,
    {sql.CITY_COUNT} FILTER (carriers > 1) AS shared_labels
FROM places GROUP BY ALL"""


def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find city names that differ only in case, surrounding spaces or Unicode normalization.

    These variants inflate city counts. Returns one row per subdivision and normalized name, with
    the most frequent spelling.
    """
    return cities.spelling_variants(Tables(spark, data_dir).telemetry)


SPELLING_VARIANTS_SQL = f"""WITH {sql.USABLE_ROWS_CTE}
SELECT {sql.MAP_KEY}, nfc_normalize(lower(trim(city, ' '))) AS folded_city,
    list(city ORDER BY city) AS spellings, first(city ORDER BY n DESC, city) AS usual_city,
    CAST(sum(n) AS BIGINT) AS row_count
FROM (SELECT {sql.PLACE_KEY}, count(*) AS n FROM used WHERE city IS NOT NULL GROUP BY ALL)
GROUP BY ALL HAVING count(*) > 1"""


def city_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's city churn between consecutive calendar days."""
    return cities.city_churn(Tables(spark, data_dir).telemetry)


CITY_CHURN_SQL = f"""WITH {sql.USABLE_ROWS_CTE}, histories AS (
    SELECT country, label, list(DISTINCT day) AS active_days FROM used GROUP BY ALL
), states AS (
    SELECT day, country, list_contains(active_days, day) AS today,
        list_contains(active_days, day - 1) AS yesterday, list_min(active_days) = day AS is_new
    FROM histories, (SELECT DISTINCT day FROM used))
SELECT day, country, count(*) FILTER (today) AS active_cities,
    count(*) FILTER (today AND yesterday) AS kept_cities, count(*) FILTER (is_new) AS new_cities,
    count(*) FILTER (today AND NOT yesterday AND NOT is_new) AS returned_cities,
    count(*) FILTER (yesterday AND NOT today) AS lost_cities
FROM states GROUP BY ALL"""


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of the delay from event time to load time, per country.

    `beyond_lookback` counts the rows that only a backfill can publish.
    """
    return timeliness.arrival_delays(Tables(spark, data_dir).telemetry)


ARRIVAL_DELAYS_SQL = f"""WITH {sql.USABLE_ROWS_CTE}, ranked AS (
    SELECT country, CAST(floor(({_DELAY_MICROS}) / 1e6) AS BIGINT) AS delay,
        100 * row_number() OVER (PARTITION BY country ORDER BY delay)
            // count(*) OVER (PARTITION BY country) AS reached
    FROM used)
SELECT country, count(*) AS row_count, min(delay) FILTER (reached >= 50) AS p50_seconds,
    min(delay) FILTER (reached >= 95) AS p95_seconds,
    min(delay) FILTER (reached >= 99) AS p99_seconds, max(delay) AS max_seconds,
    count(*) FILTER (delay > 172800) AS beyond_lookback
FROM ranked GROUP BY country"""


def lookback_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure data completeness for lookback windows of one to seven days.

    Returns counts of on-time rows and timestamps with all cities present, per country and lookback.
    """
    return timeliness.lookback_completeness(Tables(spark, data_dir).telemetry)


LOOKBACK_COMPLETENESS_SQL = f"""WITH {sql.USABLE_ROWS_CTE}, judged AS (
    SELECT *, {_DELAY_MICROS} <= lookback_days * 86400000000 AS in_time
    FROM used, (SELECT CAST(range AS INT) AS lookback_days FROM range(1, 8))
), timestamps AS (
    SELECT country, lookback_days, datetime, count(*) AS total, count(*) FILTER (in_time) AS timely,
        {sql.CITY_COUNT} = {sql.CITY_COUNT} FILTER (in_time) AS complete
    FROM judged GROUP BY ALL)
SELECT country, lookback_days, CAST(sum(total) AS BIGINT) AS row_count,
    CAST(sum(timely) AS BIGINT) AS rows_in_time, count(*) AS timestamp_count,
    count(*) FILTER (complete) AS complete_timestamps,
    count(*) FILTER (timely = 0) AS empty_timestamps
FROM timestamps GROUP BY ALL"""


def false_zero_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals when a run would have published a zero city count due to late-arriving data.

    Returns one row per affected timestamp and region, with the final city count.
    """
    tables = Tables(spark, data_dir)
    return timeliness.false_zero_counts(tables.telemetry, tables.region_map)


FALSE_ZEROS_SQL = f"""WITH {sql.MATCHED_CTES}
SELECT datetime, region_id, zero_from, min(loaded_at) AS zero_until, {sql.CITY_COUNT} AS city_count
FROM matched
JOIN (SELECT datetime, min(loaded_at) AS zero_from FROM used GROUP BY ALL) USING (datetime)
GROUP BY ALL HAVING zero_until > zero_from"""


def backfill_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each country's backfill windows for rows that arrived too late for the lookback.

    `ready_at` is the latest load time of those rows.
    """
    return timeliness.backfill_windows(Tables(spark, data_dir).telemetry)


BACKFILL_WINDOWS_SQL = f"""WITH {sql.USABLE_ROWS_CTE}, late AS (
    FROM used WHERE {_DELAY_MICROS} > 172800000000
), starts AS (
    SELECT DISTINCT country, datetime AS window_start FROM late a WHERE NOT EXISTS (
        FROM late b WHERE b.country = a.country AND a.ts - b.ts BETWEEN 1 AND 172800))
SELECT late.country, window_start, max(datetime) AS window_end,
    count(DISTINCT datetime) AS timestamp_count, count(*) AS late_rows, max(loaded_at) AS ready_at
FROM late ASOF JOIN starts ON late.country = starts.country AND datetime >= window_start
GROUP BY ALL"""

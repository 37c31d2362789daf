"""Outage detection and analysis queries over the time series and raw telemetry."""

from pyspark.sql import DataFrame, SparkSession

from netlapse.operators import cities, outages, reports
from netlapse.queries import shared_sql as sql
from netlapse.sources.tables import Tables


def region_silent_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per reporting gap in a previously active region, with its resume time."""
    tables = Tables(spark, data_dir)
    return outages.detect_reporting_gaps(tables.telemetry, tables.region_map)


SILENT_SPELLS_SQL = f"""WITH {sql.MATCHED_CTES}, gaps AS (
    SELECT region_id, datetime AS seen_at,
        lead(datetime) OVER (PARTITION BY region_id ORDER BY datetime) AS resumed_at
    FROM (SELECT DISTINCT region_id, datetime FROM matched))
SELECT region_id, min(datetime) AS first_silent, max(datetime) AS last_silent,
    count(*) AS timestamp_count, resumed_at
FROM gaps JOIN observed ON datetime > seen_at AND datetime < coalesce(resumed_at, 'infinity')
GROUP BY region_id, seen_at, resumed_at"""


def city_count_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect partial outages where a location's city count falls below half its baseline.

    The baseline is the median at the same time of day over the previous week, and requires at
    least three observed days.
    """
    tables = Tables(spark, data_dir)
    return outages.detect_city_count_drops(tables.telemetry, tables.region_map)


CITY_COUNT_DROPS_SQL = f"""WITH {sql.MATCHED_CTES}, counts AS (
    SELECT datetime, ts, level, location, coalesce(cities, 0) AS city_count
    FROM (FROM observed, (SELECT DISTINCT level, location FROM located))
    LEFT JOIN (SELECT ts, level, location, {sql.CITY_COUNT} AS cities FROM located GROUP BY ALL)
        USING (ts, level, location)
), history AS (
    SELECT ts + range * 86400 AS ts, level, location, median(city_count) AS baseline
    FROM counts, range(1, 8) GROUP BY ALL HAVING count(*) >= 3)
SELECT datetime, level, location, city_count, baseline
FROM counts JOIN history USING (ts, level, location) WHERE city_count < baseline / 2"""


def city_timeout_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect timeout rates at least 0.25 above a place's trailing two-day median.

    Catches spikes too localized to show in any series. The median requires at least 12 values.
    """
    return outages.detect_timeout_spikes(Tables(spark, data_dir).telemetry)


TIMEOUT_SPIKES_SQL = f"""WITH {sql.USABLE_ROWS_CTE}
SELECT datetime, {sql.PLACE_KEY}, rate, median(rate) OVER history AS baseline,
    count(*) OVER history AS history_count
FROM (SELECT datetime, ts, {sql.PLACE_KEY}, avg(timeout) AS rate
    FROM used WHERE timeout IS NOT NULL GROUP BY ALL)
WINDOW history AS (
    PARTITION BY {sql.PLACE_KEY} ORDER BY ts RANGE BETWEEN 172800 PRECEDING AND 1 PRECEDING)
QUALIFY history_count >= 12 AND rate - baseline >= 0.25"""


def outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize region timeout rates of 0.25 or more into episodes, with gaps up to two hours."""
    tables = Tables(spark, data_dir)
    return outages.detect_outage_episodes(tables.telemetry, tables.region_map)


OUTAGE_EPISODES_SQL = f"""WITH {sql.MATCHED_CTES}, failing AS (FROM region_rates WHERE rate >= 0.25
), starts AS (
    SELECT region_id, datetime AS started_at FROM failing a WHERE NOT EXISTS (
        FROM failing b WHERE b.region_id = a.region_id AND a.ts - b.ts BETWEEN 1 AND 7200)
), episodes AS (
    SELECT failing.*, started_at
    FROM failing
    ASOF JOIN starts ON failing.region_id = starts.region_id AND datetime >= started_at)
SELECT region_id, started_at, max(datetime) AS ended_at, count(DISTINCT datetime) AS failing_count,
    max(rate) AS peak_timeout, first(datetime ORDER BY rate DESC, datetime) AS peak_at,
    {sql.CITY_COUNT} FILTER (timeout >= 0.25) AS cities_hit
FROM episodes JOIN matched USING (region_id, datetime) GROUP BY ALL"""


def outage_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify outages per country and timestamp as `local`, `regional` or `national`."""
    return outages.classify_outage_scope(Tables(spark, data_dir).telemetry)


OUTAGE_SCOPE_SQL = f"""WITH {sql.USABLE_ROWS_CTE}, places AS (
    SELECT datetime, {sql.PLACE_KEY}, avg(timeout) >= 0.25 AS fails
    FROM used WHERE timeout IS NOT NULL GROUP BY ALL
), judged AS (
    SELECT *, avg(CAST(fails AS INT)) OVER (PARTITION BY datetime, country, geo_subdivision1) > 0.5
        AS area_fails
    FROM places)
SELECT datetime, country, count(*) AS place_count, count(*) FILTER (fails) AS failing_places,
    count(DISTINCT [geo_subdivision1]) AS area_count,
    count(DISTINCT [geo_subdivision1]) FILTER (area_fails) AS failing_areas,
    CASE WHEN failing_areas > area_count / 2 THEN 'national' WHEN failing_areas > 0 THEN 'regional'
        ELSE 'local' END AS scope
FROM judged GROUP BY datetime, country HAVING failing_places > 0"""


def worst_cities_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cities by mean timeout rate per country and day, for triage."""
    return cities.worst_cities(Tables(spark, data_dir).telemetry)


WORST_CITIES_SQL = f"""WITH {sql.USABLE_ROWS_CTE}
SELECT day, country,
    CAST(row_number() OVER (PARTITION BY day, country
        ORDER BY mean_timeout DESC, row_count DESC, label NULLS LAST) AS INT) AS position,
    label AS adjusted_city, mean_timeout, row_count
FROM (SELECT day, country, label, avg(timeout) AS mean_timeout, count(*) AS row_count
    FROM used WHERE timeout IS NOT NULL GROUP BY ALL)
QUALIFY position <= 10"""


def reported_outage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare place counts and rates during each manually reported outage with a day earlier."""
    tables = Tables(spark, data_dir)
    return reports.reported_impact(tables.telemetry, tables.outage_reports)


REPORTED_IMPACT_SQL = f"""WITH {sql.USABLE_ROWS_CTE}, scoped AS (
    SELECT report_id, [u.geo_subdivision1, geo_subdivision2, city] AS place, timeout, unreachable,
        datetime BETWEEN started_at AND ended_at AS during,
        (ts + 86400) * 1000000 BETWEEN epoch_us(started_at) AND epoch_us(ended_at) AS earlier
    FROM outage_reports r JOIN used u USING (country)
    WHERE r.geo_subdivision1 IS NULL OR r.geo_subdivision1 = u.geo_subdivision1)
SELECT report_id, count(DISTINCT place) FILTER (earlier) AS places_before,
    count(DISTINCT place) FILTER (during) AS places_during,
    avg(timeout) FILTER (earlier) AS timeout_before, avg(timeout) FILTER (during) AS timeout_during,
    avg(unreachable) FILTER (earlier) AS unreachable_before,
    avg(unreachable) FILTER (during) AS unreachable_during
FROM outage_reports LEFT JOIN scoped USING (report_id) GROUP BY report_id"""


def outage_report_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile outage reports with telemetry to find unreported failures and unconfirmed reports.

    Counts cells per day and country, where a cell is one first-level subdivision at one timestamp.
    """
    tables = Tables(spark, data_dir)
    return reports.report_agreement(tables.telemetry, tables.outage_reports)


REPORT_AGREEMENT_SQL = f"""WITH {sql.USABLE_ROWS_CTE}, cells AS (
    SELECT day, country, avg(timeout) >= 0.25 AS failing, EXISTS (
        FROM outage_reports r WHERE r.country = u.country
            AND (r.geo_subdivision1 IS NULL OR r.geo_subdivision1 = u.geo_subdivision1)
            AND datetime BETWEEN started_at AND ended_at) AS reported
    FROM used u WHERE timeout IS NOT NULL GROUP BY day, datetime, country, geo_subdivision1)
SELECT day, country, count(*) AS cell_count,
    count(*) FILTER (failing AND reported) AS confirmed_cells,
    count(*) FILTER (failing AND NOT reported) AS unreported_cells,
    count(*) FILTER (reported AND NOT failing) AS unconfirmed_cells
FROM cells GROUP BY ALL"""

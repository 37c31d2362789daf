"""Audits of past runs and their published output."""

from pyspark.sql import DataFrame, SparkSession

from netlapse.operators import messages, run_log
from netlapse.queries import shared_sql as sql
from netlapse.queries.publishing import CHANNEL, TOPIC_PREFIX
from netlapse.sources.tables import Tables

_KEY_PARTS = f"""{sql.MESSAGES_CTES}, parts AS (
    SELECT *, string_split(key, '.') AS part, part[2] AS continent, part[3] AS level,
        part[4] AS location, part[5] AS metric
    FROM last_sent WHERE len(string_split(key, '.')) = 5)"""


def resolve_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the arguments of each logged run into its mode, scope, time window and topic.

    One row per request. The mode is `rejected`, `export`, `dry_run` or `publish`.
    """
    tables = Tables(spark, data_dir)
    return run_log.resolve_requests(tables.run_requests, tables.region_map)


RESOLVED_REQUESTS_SQL = f"""WITH {sql.REGION_MAP_CTES}, {sql.REQUESTS_CTES}
SELECT run_id,
    CASE WHEN country_code <> '' AND country IS NULL THEN 'rejected'
        WHEN savedata <> '' THEN 'export' WHEN debug <> '' THEN 'dry_run'
        ELSE 'publish' END AS mode,
    CASE WHEN country_code <> '' THEN country_code ELSE 'all' END AS scope, fetch_start, fetch_end,
    CASE WHEN mode = 'publish' THEN coalesce(starttime, fetch_start) END AS publish_from,
    CASE WHEN mode = 'publish' THEN topicprefix || '.' || channel END AS topic
FROM requests LEFT JOIN mapped ON country = country_code"""


def run_fetch_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each past run's input volume, using the telemetry and catalogue as of its launch.

    One row per request. Runs that fetched nothing have zero counts.
    """
    tables = Tables(spark, data_dir)
    return run_log.fetch_volumes(
        tables.run_requests,
        tables.telemetry,
        tables.region_map,
        tables.entity_responses,
    )


FETCH_VOLUMES_SQL = f"""WITH {sql.FETCHED_CTES}
SELECT run_id, count(datetime) AS row_count, count(DISTINCT datetime) AS timestamp_count,
    count(DISTINCT country) AS country_count
FROM run_requests LEFT JOIN fetched USING (run_id) GROUP BY run_id"""


def run_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect silent failures by reconstructing the findings each run would have logged at launch.

    One row per run and finding. Missing continents are reported per location.
    """
    tables = Tables(spark, data_dir)
    return run_log.diagnose_runs(
        tables.run_requests,
        tables.telemetry,
        tables.region_map,
        tables.continents,
        tables.entity_responses,
    )


RUN_FINDINGS_SQL = f"""WITH {sql.FETCHED_CTES}, accepted AS (
    SELECT *, nullif(country_code, '') AS code FROM requests
    WHERE code IS NULL OR code IN (FROM mapped)
), seen AS (SELECT DISTINCT run_id, country FROM fetched
), computing AS (
    SELECT *, run_id IN (SELECT run_id FROM seen) AS has_rows
    FROM accepted WHERE coalesce(savedata, '') = ''
), published AS (
    SELECT run_id, 'country' AS level, country AS location, country
    FROM computing, mapped WHERE has_rows AND country = coalesce(code, country)
    UNION SELECT run_id, 'country', country, country FROM computing JOIN seen USING (run_id)
    UNION SELECT run_id, 'region', CAST(region_id AS VARCHAR), r.country
    FROM computing, regions r JOIN id_lines l USING (region_id)
    WHERE has_rows AND (code IS NULL OR l.country = code))
SELECT run_id, level || '_no_continent' AS finding, location
FROM published ANTI JOIN continents USING (country)
UNION ALL SELECT run_id, 'unknown_country', NULL FROM requests ANTI JOIN accepted USING (run_id)
UNION ALL SELECT run_id, 'empty_window', NULL FROM computing WHERE NOT has_rows
UNION ALL SELECT run_id, 'catalogue_failed', NULL FROM (
    SELECT run_id, max(response_id) AS response_id
    FROM accepted LEFT JOIN entity_responses ON fetched_at <= launched_at
    WHERE code IS NULL GROUP BY run_id) ANTI JOIN listed USING (response_id)"""


def publication_gaps(
    spark: SparkSession,
    data_dir: str,
    topic_prefix: str = TOPIC_PREFIX,
    channel: str = CHANNEL,
) -> DataFrame:
    """Find telemetry never published to a channel because no run covered it after it was loaded.

    One row per timestamp, with the number of full runs that published it.
    """
    tables = Tables(spark, data_dir)
    return run_log.publication_gaps(
        tables.telemetry, tables.run_requests, topic_prefix, channel
    )


PUBLICATION_GAPS_SQL = f"""WITH {sql.USABLE_ROWS_CTE}, {sql.REQUESTS_CTES}, covered AS (
    SELECT datetime, count(DISTINCT run_id) AS runs, max(launched_at) AS last_run_at
    FROM used JOIN requests
        ON ts BETWEEN coalesce(starttime, fetch_start) AND fetch_end AND loaded_at <= launched_at
    WHERE topicprefix = '{TOPIC_PREFIX}' AND channel = '{CHANNEL}'
        AND concat(country_code, debug, savedata) = ''
    GROUP BY datetime)
SELECT datetime, count(*) AS row_count, coalesce(runs, 0) AS run_count, last_run_at,
    count(*) FILTER (last_run_at IS NULL OR loaded_at > last_run_at) AS unseen_rows
FROM used LEFT JOIN covered USING (datetime) GROUP BY ALL"""


def decode_series_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode a message log into a metrics table, with rates scaled back to proportions.

    One row per topic, timestamp and location. A metric that was never sent is null.
    """
    return messages.decode_grid(Tables(spark, data_dir).topic_messages)


DECODED_GRID_SQL = f"""WITH {_KEY_PARTS}
SELECT topic, ts, continent, level, location,
    max(value) FILTER (metric = 'proportion_timeout') / 1e10 AS proportion_timeout,
    max(value) FILTER (metric = 'proportion_unreachable') / 1e10 AS proportion_unreachable,
    max(value) FILTER (metric = 'city_count') AS city_count
FROM parts
WHERE part[1] = 'net_tlm' AND NOT list_contains(part, '') AND level IN ('country', 'region')
    AND metric IN ('proportion_timeout', 'proportion_unreachable', 'city_count')
GROUP BY ALL"""


def audit_published_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, unexpected and stale locations per topic and timestamp.

    A stale location has a city count of 0 but still has a rate from an earlier run.
    """
    tables = Tables(spark, data_dir)
    return messages.audit_series(tables.topic_messages, tables.region_map)


SERIES_AUDIT_SQL = f"""WITH {_KEY_PARTS}, {sql.REGION_MAP_CTES}, expected AS (
    SELECT 'country.' || country AS name FROM mapped
    UNION SELECT 'region.' || region_id FROM regions
), winners AS (
    FROM parts QUALIFY row_number() OVER (
        PARTITION BY topic, ts, level, location, metric ORDER BY sent_at DESC, message_id DESC) = 1
), published AS (
    SELECT topic, ts, level || '.' || location AS name, count(*) AS metrics,
        max(value) FILTER (metric = 'city_count') AS city_count
    FROM winners GROUP BY ALL)
SELECT topic, ts, count(*) AS location_count,
    count(*) FILTER (name NOT IN (FROM expected)) AS unexpected_locations,
    count(*) FILTER (city_count = 0 AND metrics > 1) AS stale_locations,
    (SELECT count(*) FROM expected) - count(city_count) FILTER (name IN (FROM expected))
        AS missing_locations
FROM published GROUP BY topic, ts"""


def series_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how often each series had points republished with different values.

    One row per topic and series key.
    """
    return messages.series_revisions(Tables(spark, data_dir).topic_messages)


SERIES_REVISIONS_SQL = f"""WITH {sql.MESSAGES_CTES}, changes AS (
    SELECT *, abs(value - lag(value) OVER (
        PARTITION BY topic, key, ts ORDER BY sent_at, message_id)) AS change
    FROM messages)
SELECT topic, key, count(*) AS message_count, count(DISTINCT ts) AS point_count,
    count(*) FILTER (change > 0) AS revision_count,
    count(DISTINCT ts) FILTER (change > 0) AS revised_points, coalesce(max(change), 0) AS max_change
FROM changes GROUP BY ALL"""

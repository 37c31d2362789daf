"""Maintenance reports for the region map, the continent table and the catalogue."""

from pyspark.sql import DataFrame, SparkSession

from netlapse.operators import coverage, locations
from netlapse.operators.selection import filter_allowed_countries, filter_usable_rows
from netlapse.queries import shared_sql as sql
from netlapse.sources.tables import Tables

_ROWS_OF_KEY = f"(SELECT count(*) FROM used u WHERE {sql.map_join_condition('u', 'k')}) AS telemetry_rows"


def region_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per mapped region id, with the country and continent of its series.

    A region's last line in the map determines its country, and therefore its continent.
    """
    tables = Tables(spark, data_dir)
    return locations.region_dimension(tables.region_map, tables.continents)


REGION_DIMENSION_SQL = f"""WITH {sql.REGION_MAP_CTES}
SELECT region_id, r.country, coalesce(continent, '??') AS continent, count(*) AS line_count,
    count(DISTINCT l.country) AS country_count
FROM regions r LEFT JOIN continents USING (country) JOIN id_lines l USING (region_id)
GROUP BY ALL"""


def unmapped_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published locations with no match in the continent table, whose series keys use `??`."""
    tables = Tables(spark, data_dir)
    telemetry = filter_allowed_countries(
        filter_usable_rows(tables.telemetry), tables.catalogue
    )
    all_locations = locations.location_universe(telemetry, tables.region_map)
    return locations.find_locations_without_continent(all_locations, tables.continents)


LOCATIONS_WITHOUT_CONTINENT_SQL = f"""WITH {sql.USABLE_ROWS_CTE}, {sql.REGION_MAP_CTES}, {sql.CATALOGUE_CTES}, locations AS (
    SELECT 'country' AS level, country AS location, country
    FROM (FROM mapped UNION SELECT country FROM used WHERE country IN (FROM catalogue))
    UNION ALL SELECT 'region', CAST(region_id AS VARCHAR), country FROM regions)
SELECT level, location, country FROM locations ANTI JOIN continents USING (country)"""


def unknown_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per requested country code that was rejected as missing from the region map.

    A code with telemetry suggests a gap in the map; one without suggests a typo.
    """
    tables = Tables(spark, data_dir)
    return coverage.unknown_countries(
        tables.run_requests, tables.region_map, tables.telemetry
    )


UNKNOWN_COUNTRIES_SQL = f"""WITH {sql.USABLE_ROWS_CTE}, {sql.REGION_MAP_CTES}
SELECT country_code, count(*) AS request_count, min(run_id) AS first_run_id,
    (SELECT count(*) FROM used WHERE country = country_code) AS telemetry_rows
FROM run_requests WHERE country_code <> '' AND country_code NOT IN (FROM mapped)
GROUP BY country_code"""


def country_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per country found in any table, with its outcome in a full run.

    The outcome is `measured`, `always_zero` (mapped, but uncatalogued or without telemetry) or
    `not_published`.
    """
    tables = Tables(spark, data_dir)
    return coverage.country_coverage(
        tables.telemetry, tables.region_map, tables.continents, tables.catalogue
    )


COUNTRY_COVERAGE_SQL = f"""WITH {sql.USABLE_ROWS_CTE}, {sql.REGION_MAP_CTES}, {sql.CATALOGUE_CTES}, known AS (
    SELECT country FROM used UNION FROM mapped UNION FROM catalogue
    UNION SELECT country FROM continents)
SELECT country, country IN (FROM mapped) AS in_map, country IN (FROM catalogue) AS in_catalogue,
    coalesce(continent, '??') AS continent,
    (SELECT count(*) FROM used WHERE used.country = known.country) AS telemetry_rows,
    CASE WHEN country IN (FROM catalogue INTERSECT SELECT country FROM used) THEN 'measured'
        WHEN country IN (FROM mapped) THEN 'always_zero' ELSE 'not_published' END AS outcome
FROM known LEFT JOIN continents USING (country)"""


def unmatched_subdivisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subdivisions that have telemetry but match no region in the map.

    The reason is `bad_id`, `blank_subdivision`, `country_not_mapped` or `subdivision_not_mapped`.
    """
    tables = Tables(spark, data_dir)
    return coverage.unmatched_subdivisions(tables.telemetry, tables.region_map)


UNMATCHED_SUBDIVISIONS_SQL = f"""WITH {sql.USABLE_ROWS_CTE}, {sql.REGION_MAP_CTES}
SELECT {sql.MAP_KEY},
    CASE WHEN EXISTS (FROM lines l WHERE {sql.map_join_condition("l", "u")}) THEN 'bad_id'
        WHEN EXISTS (FROM lines l WHERE l.country = u.country
            AND l.geo_subdivision1 IS NOT DISTINCT FROM nullif(u.geo_subdivision1, '')
            AND l.geo_subdivision2 IS NOT DISTINCT FROM nullif(u.geo_subdivision2, ''))
            THEN 'blank_subdivision'
        WHEN country NOT IN (FROM mapped) THEN 'country_not_mapped'
        ELSE 'subdivision_not_mapped' END AS reason,
    count(*) AS row_count, count(DISTINCT city) AS city_names, max(datetime) AS last_seen
FROM used u WHERE NOT EXISTS (FROM id_lines l WHERE {sql.map_join_condition("l", "u")})
GROUP BY {sql.MAP_KEY}"""


def region_map_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find region map keys that are likely errors, with the number of telemetry rows affected.

    A key is flagged if it is duplicated, maps to several regions or is in a cross-border region.
    """
    tables = Tables(spark, data_dir)
    return coverage.region_map_conflicts(tables.telemetry, tables.region_map)


MAP_CONFLICTS_SQL = f"""WITH {sql.USABLE_ROWS_CTE}, {sql.REGION_MAP_CTES}, map_keys AS (
    SELECT {sql.MAP_KEY}, count(*) AS line_count,
        list(DISTINCT region_id ORDER BY region_id) AS region_ids,
        count(*) > count(DISTINCT region_id) AS is_repeated,
        count(DISTINCT region_id) > 1 AS is_split,
        bool_or(region_id IN (
            SELECT region_id FROM id_lines GROUP BY ALL HAVING count(DISTINCT country) > 1
        )) AS is_cross_border
    FROM id_lines GROUP BY {sql.MAP_KEY})
SELECT *, {_ROWS_OF_KEY} FROM map_keys k WHERE is_repeated OR is_split OR is_cross_border"""


def region_coverage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the match rate and fan-out of the region join, with one row per day and country.

    Rows with no match or several matches explain why region totals differ from the country total.
    """
    tables = Tables(spark, data_dir)
    return coverage.region_coverage_daily(tables.telemetry, tables.region_map)


DAILY_MATCHES_SQL = f"""WITH {sql.USABLE_ROWS_CTE}, {sql.REGION_MAP_CTES}, counted AS (
    SELECT day, country, (SELECT count(*) FROM id_lines l WHERE {sql.map_join_condition("l", "u")}) AS matches
    FROM used u)
SELECT day, country, count(*) AS row_count, count(*) FILTER (matches > 0) AS matched_rows,
    count(*) FILTER (matches > 1) AS multiplied_rows, CAST(sum(matches) AS BIGINT) AS region_rows,
    matched_rows / row_count AS matched_share
FROM counted GROUP BY day, country"""


def map_edition_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys whose region ids are added, removed or changed in the next map version."""
    tables = Tables(spark, data_dir)
    return coverage.map_edition_diff(
        tables.telemetry, tables.region_map, tables.next_region_map
    )


EDITION_CHANGES_SQL = f"""WITH {sql.USABLE_ROWS_CTE}, {sql.REGION_MAP_CTES}, {sql.NEXT_MAP_CTES}, map_keys AS (
    SELECT *,
        ARRAY(SELECT region_id FROM id_lines l WHERE {sql.map_join_condition("l", "k")} ORDER BY 1)
            AS old_ids,
        ARRAY(SELECT region_id FROM next_id_lines l WHERE {sql.map_join_condition("l", "k")} ORDER BY 1)
            AS new_ids
    FROM (SELECT {sql.MAP_KEY} FROM id_lines UNION SELECT {sql.MAP_KEY} FROM next_id_lines) k)
SELECT {sql.MAP_KEY},
    CASE WHEN old_ids = [] THEN 'added' WHEN new_ids = [] THEN 'removed'
        ELSE 'changed' END AS change,
    old_ids, new_ids, {_ROWS_OF_KEY}
FROM map_keys k WHERE old_ids <> new_ids"""


def map_edition_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the zero-filled history with the next map version, for changed regions only."""
    tables = Tables(spark, data_dir)
    return coverage.map_edition_restatement(
        tables.telemetry, tables.region_map, tables.next_region_map
    )


RESTATED_REGIONS_SQL = f"""WITH {sql.USABLE_ROWS_CTE}, {sql.REGION_MAP_CTES}, {sql.NEXT_MAP_CTES},
old_keys AS (SELECT region_id, {sql.MAP_KEY} FROM id_lines
), new_keys AS (SELECT region_id, {sql.MAP_KEY} FROM next_id_lines
), touched AS (
    SELECT region_id FROM (
        (FROM old_keys EXCEPT ALL FROM new_keys) UNION (FROM new_keys EXCEPT ALL FROM old_keys))
    INTERSECT SELECT region_id FROM new_keys
), measured AS (
    SELECT datetime, region_id, {sql.METRICS}
    FROM used u JOIN new_keys l ON {sql.map_join_condition("u", "l")} GROUP BY ALL)
SELECT datetime, region_id, proportion_timeout, proportion_unreachable,
    coalesce(city_count, 0) AS city_count
FROM (FROM observed, touched) LEFT JOIN measured USING (datetime, region_id)"""


def map_edition_series_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the region series that the next map version starts, retires or renames for consumers."""
    tables = Tables(spark, data_dir)
    return coverage.map_edition_series_moves(
        tables.topic_messages,
        tables.region_map,
        tables.next_region_map,
        tables.continents,
    )


SERIES_MOVES_SQL = f"""WITH {sql.REGION_MAP_CTES}, {sql.NEXT_MAP_CTES}, {sql.MESSAGES_CTES}, old_keys AS (
    SELECT region_id, coalesce(continent, '??') AS old_continent
    FROM regions LEFT JOIN continents USING (country)
), new_keys AS (
    SELECT region_id, last(coalesce(continent, '??') ORDER BY line_no) AS new_continent
    FROM next_id_lines LEFT JOIN continents USING (country) GROUP BY region_id
), moved AS (
    FROM old_keys FULL JOIN new_keys USING (region_id)
    WHERE old_continent IS DISTINCT FROM new_continent)
SELECT region_id, old_continent, new_continent,
    CASE WHEN old_continent IS NULL THEN 'started' WHEN new_continent IS NULL THEN 'retired'
        ELSE 'renamed' END AS change,
    count(ts) AS message_count, max(ts) AS last_ts
FROM moved
LEFT JOIN messages ON string_split(key, '.')[3:-2] = ['region', CAST(region_id AS VARCHAR)]
GROUP BY ALL"""


def catalogue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List countries added to or removed from the catalogue, which starts or zeroes their series."""
    tables = Tables(spark, data_dir)
    return coverage.catalogue_changes(tables.telemetry, tables.entity_responses)


CATALOGUE_CHANGES_SQL = f"""WITH {sql.USABLE_ROWS_CTE}, {sql.CATALOGUE_CTES}, successions AS (
    SELECT a.response_id, a.fetched_at, max(b.response_id) AS earlier_id
    FROM listed a JOIN listed b ON b.fetched_at < a.fetched_at
    GROUP BY ALL HAVING a.response_id > earlier_id
), changes AS (
    SELECT s.response_id, code AS country, s.fetched_at,
        CASE WHEN max(l.response_id) = s.response_id THEN 'added' ELSE 'removed' END AS change
    FROM successions s JOIN listed l ON l.response_id IN (s.response_id, earlier_id)
    GROUP BY s.response_id, code, s.fetched_at HAVING count(*) = 1)
SELECT *, (SELECT count(*) FROM used u WHERE u.country = c.country
    AND floor(epoch(fetched_at)) - ts BETWEEN 0 AND 172800) AS telemetry_rows
FROM changes c"""

"""Shared fragments of the DuckDB reference SQL used to verify each query in tests.

The SQL favors simplicity over scalability. It reads each input table through a view of the same
name.
"""

PLACE_KEY = "country, geo_subdivision1, geo_subdivision2, city"
MAP_KEY = "country, geo_subdivision1, geo_subdivision2"
CITY_COUNT = "count(DISTINCT [label])"
METRICS = f"""avg(timeout) AS proportion_timeout, avg(unreachable) AS proportion_unreachable,
    {CITY_COUNT} AS city_count"""


def map_join_condition(left: str, right: str) -> str:
    """Build a null-safe join condition on the region map key for two table aliases."""
    columns = MAP_KEY.split(", ")
    return " AND ".join(
        f"{left}.{col} IS NOT DISTINCT FROM {right}.{col}" for col in columns
    )


UTC_DAY = "CAST(make_timestamp(epoch_us(datetime)) AS DATE)"

CITY_LABEL = """CASE
    WHEN city IS DISTINCT FROM 'unknown' THEN city
    WHEN geo_subdivision1 <> '' AND geo_subdivision2 <> ''
        THEN format('unknown ({}, {})', geo_subdivision1, geo_subdivision2)
    WHEN geo_subdivision1 <> '' THEN format('unknown ({})', geo_subdivision1)
    WHEN geo_subdivision2 <> '' THEN format('unknown ({})', geo_subdivision2)
    ELSE city END"""

REGION_ID = r"""CASE WHEN regexp_full_match(trim(raw_id, ' '), '[+-]?[0-9]+(\.0*)?')
    THEN TRY_CAST(split_part(trim(raw_id, ' '), '.', 1) AS BIGINT) END"""

USABLE_ROWS_CTE = f"""used AS (
    SELECT *, {CITY_LABEL} AS label, {UTC_DAY} AS day, epoch_us(datetime) // 1000000 AS ts,
        CASE WHEN isfinite(proportion_timeout) THEN proportion_timeout END AS timeout,
        CASE WHEN isfinite(proportion_unreachable) THEN proportion_unreachable END AS unreachable
    FROM telemetry WHERE datetime IS NOT NULL AND country IS NOT NULL
), observed AS (SELECT DISTINCT datetime, day, ts FROM used)"""

REGION_MAP_CTES = f"""lines AS (SELECT *, {REGION_ID} AS region_id FROM region_map
), id_lines AS (SELECT * FROM lines WHERE region_id IS NOT NULL
), regions AS (
    SELECT region_id, country FROM id_lines
    QUALIFY map_order = max(map_order) OVER (PARTITION BY region_id)
), mapped AS (SELECT DISTINCT country FROM lines WHERE country IS NOT NULL)"""

MATCHED_CTES = f"""{USABLE_ROWS_CTE}, {REGION_MAP_CTES}, matched AS (
    SELECT u.*, l.region_id FROM used u JOIN id_lines l ON {map_join_condition("u", "l")}
), located AS (
    SELECT *, 'country' AS level, country AS location FROM used
    UNION ALL SELECT * EXCLUDE (region_id), 'region', CAST(region_id AS VARCHAR) FROM matched
), region_rates AS (
    SELECT datetime, ts, region_id, avg(timeout) AS rate
    FROM matched WHERE timeout IS NOT NULL GROUP BY ALL)"""

CATALOGUE_CTES = """listed AS (
    SELECT DISTINCT * FROM (
        SELECT response_id, fetched_at, unnest(json_extract_string(
            CASE WHEN json_valid(body) THEN body END, '$.data[*].code')) AS code
        FROM entity_responses WHERE http_status = 200)
    WHERE code IS NOT NULL
), catalogue AS (
    SELECT code FROM listed WHERE response_id = (SELECT max(response_id) FROM listed))"""

REQUESTS_CTES = """requests AS (
    SELECT *, coalesce(endtime, CAST(floor(epoch(launched_at)) AS BIGINT)) AS fetch_end,
        least(starttime, fetch_end - 172800) AS fetch_start
    FROM run_requests)"""

FETCHED_CTES = f"""{USABLE_ROWS_CTE}, {REGION_MAP_CTES}, {CATALOGUE_CTES}, {REQUESTS_CTES}, scopes AS (
    SELECT *, country_code AS code FROM requests
    WHERE country_code <> '' AND country_code IN (FROM mapped)
    UNION ALL
    SELECT requests.*, code FROM requests JOIN listed ON fetched_at <= launched_at
    WHERE coalesce(country_code, '') = ''
    QUALIFY response_id = max(response_id) OVER (PARTITION BY run_id)
), fetched AS (
    SELECT run_id, datetime, country, label, loaded_at FROM scopes JOIN used
        ON country = code AND ts BETWEEN fetch_start AND fetch_end AND loaded_at <= launched_at)"""

MESSAGES_CTES = r"""messages AS (
    SELECT message_id, sent_at, topic, split_part(payload, ' ', 1) AS key,
        TRY_CAST(split_part(payload, ' ', 2) AS BIGINT) AS value,
        TRY_CAST(split_part(payload, ' ', 3) AS BIGINT) AS ts
    FROM topic_messages WHERE regexp_full_match(payload, '[^\s\v]+ -?\d{1,18} -?\d{1,18}')
), last_sent AS (
    SELECT *, count(*) OVER (PARTITION BY topic, ts, key) AS message_count FROM messages
    QUALIFY row_number() OVER (
        PARTITION BY topic, ts, key ORDER BY sent_at DESC, message_id DESC) = 1)"""

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^,"][^,]*|)'

NEXT_MAP_CTES = f"""split_lines AS (
    SELECT line_no, CASE WHEN regexp_full_match(line_text || ',', '(?:{_CSV_FIELD_PATTERN},)+') THEN [
        nullif(CASE WHEN cell[1] = '"' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
        FOR cell IN regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1)] END AS cells
    FROM region_map_csv
), named_lines AS (
    SELECT line_no, first(cells) OVER (ORDER BY line_no) AS header,
        CASE WHEN len(cells) = len(header) THEN cells END AS whole
    FROM split_lines QUALIFY line_no > min(line_no) OVER ()
), next_lines AS (
    SELECT line_no, whole IS NULL AS malformed,
        whole[list_position(header, 'country')] AS country,
        whole[list_position(header, 'geo_subdivision1')] AS geo_subdivision1,
        whole[list_position(header, 'geo_subdivision2')] AS geo_subdivision2,
        whole[list_position(header, 'region_name')] AS region_name,
        whole[list_position(header, 'raw_id')] AS raw_id, {REGION_ID} AS region_id
    FROM named_lines
), next_id_lines AS (SELECT * FROM next_lines WHERE region_id IS NOT NULL)"""

CATALOGUED_ROWS = "SELECT *, 0 AS run FROM used WHERE country IN (FROM catalogue)"


def build_points_ctes(source_sql: str, map_filter: str = "true") -> str:
    """Build a CTE chain ending in `points`, which holds the series points for each `run`.

    `source_sql` selects the input rows, and `map_filter` is a predicate on the region map.
    """
    return f"""{USABLE_ROWS_CTE}, {REGION_MAP_CTES}, {CATALOGUE_CTES}, kept AS ({source_sql}
    ), measured AS (
        SELECT run, ts, 'country' AS level, country AS location, {METRICS} FROM kept GROUP BY ALL
        UNION ALL
        SELECT run, ts, 'region', CAST(region_id AS VARCHAR), {METRICS}
        FROM kept k JOIN id_lines l ON {map_join_condition("k", "l")} GROUP BY ALL
    ), runs AS (SELECT DISTINCT run FROM kept
    ), locations AS (
        SELECT run, 'country' AS level, country AS location, country, NULL AS region_id FROM kept
        UNION SELECT run, 'country', country, country, NULL FROM runs, mapped WHERE {map_filter}
        UNION SELECT run, 'region', CAST(region_id AS VARCHAR), country, region_id
        FROM runs, regions WHERE region_id IN (SELECT region_id FROM id_lines WHERE {map_filter})
    ), grid AS (
        SELECT * FROM (SELECT DISTINCT run, ts FROM kept) JOIN locations USING (run)
        LEFT JOIN measured USING (run, ts, level, location) LEFT JOIN continents USING (country)
    ), metric_values AS (
        SELECT *, 1 AS metric_no, 'proportion_timeout' AS metric,
            TRY_CAST(trunc(proportion_timeout * 1e10) AS BIGINT) AS value FROM grid
        UNION ALL SELECT *, 2, 'proportion_unreachable',
            TRY_CAST(trunc(proportion_unreachable * 1e10) AS BIGINT) FROM grid
        UNION ALL SELECT *, 3, 'city_count', coalesce(city_count, 0) FROM grid
    ), points AS (
        SELECT *,
            concat_ws('.', 'net_tlm', coalesce(continent, '??'), level, location, metric) AS key
        FROM metric_values WHERE value IS NOT NULL)"""

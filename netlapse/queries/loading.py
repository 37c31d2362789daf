"""Ingestion jobs. Each writes its output tables to a new shared scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from netlapse.plans import loading
from netlapse.queries import shared_sql as sql
from netlapse.sources.scratch import new_scratch_path
from netlapse.sources.stored import CommitMarker, StoredTable
from netlapse.sources.tables import Tables
from netlapse.streaming.deliveries import MergeRestated


def _create_scratch_table(spark: SparkSession, purpose: str) -> StoredTable:
    return StoredTable(spark, new_scratch_path(spark, purpose))


def ingest_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw telemetry partitioned by day and quarantine invalid rows.

    Partitioning lets each run read only its own time window. Returns the number of rows written
    per outcome, day and country.
    """
    tables = Tables(spark, data_dir)
    target = loading.telemetry_table(spark, new_scratch_path(spark, "telemetry"))
    quarantine = _create_scratch_table(spark, "quarantine")
    loading.ingest(
        tables.telemetry, target, quarantine, CommitMarker(tables.path("telemetry"))
    )
    return loading.ingest_summary(target.read(), quarantine.read())


INGEST_OUTCOMES_SQL = f"""
SELECT CASE WHEN datetime IS NULL THEN 'no_datetime' WHEN country <> '' THEN 'stored'
        ELSE 'no_country' END AS outcome,
    {sql.UTC_DAY} AS day, country, count(*) AS row_count,
    min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM telemetry GROUP BY ALL"""


def merge_restated_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate telemetry by place and timestamp, keeping the most recently loaded row.

    `deliveries` is the number of source rows for each key.
    """
    job = MergeRestated(spark, new_scratch_path(spark, "current"))
    return job.drain(Tables(spark, data_dir).path("telemetry"))


CURRENT_ROWS_SQL = f"""WITH {sql.USABLE_ROWS_CTE}
SELECT datetime, {sql.PLACE_KEY}, proportion_timeout, proportion_unreachable, loaded_at,
    count(*) OVER (PARTITION BY datetime, {sql.PLACE_KEY}) AS deliveries
FROM used
QUALIFY row_number() OVER (PARTITION BY datetime, {sql.PLACE_KEY} ORDER BY loaded_at DESC,
    proportion_timeout DESC NULLS LAST, proportion_unreachable DESC NULLS LAST) = 1"""


def load_region_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the next version of the region map CSV into a map table and a quarantine table.

    Returns one row per line after the header, with status `ok`, `no_id` or `malformed`.
    """
    lines = Tables(spark, data_dir).region_map_csv
    return loading.load_region_map(
        lines,
        _create_scratch_table(spark, "map"),
        _create_scratch_table(spark, "quarantine"),
    )


MAP_LINES_SQL = f"""WITH {sql.NEXT_MAP_CTES}
SELECT line_no,
    CASE WHEN malformed THEN 'malformed' WHEN region_id IS NULL THEN 'no_id'
        ELSE 'ok' END AS status,
    {sql.MAP_KEY}, region_id, region_name
FROM next_lines"""


def load_entity_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the country allow-list from the latest valid response.

    Returns one row per code in each valid response, and one row with an error status for each
    invalid response.
    """
    responses = Tables(spark, data_dir).entity_responses
    return loading.load_catalogue(responses, _create_scratch_table(spark, "allow-list"))


CATALOGUE_ENTRIES_SQL = f"""WITH {sql.CATALOGUE_CTES}
SELECT response_id, code,
    CASE WHEN response_id = (SELECT max(response_id) FROM listed) THEN 'current'
        WHEN code IS NOT NULL THEN 'superseded' WHEN http_status = 200 THEN 'unusable'
        ELSE 'http_error' END AS status
FROM entity_responses LEFT JOIN listed USING (response_id)"""


def compact_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the message log to the most recently sent value of each point.

    Payloads that cannot be parsed as points are quarantined.
    """
    points = _create_scratch_table(spark, "compacted")
    quarantine = _create_scratch_table(spark, "quarantine")
    loading.compact_topics(Tables(spark, data_dir).topic_messages, points, quarantine)
    return points.read()


COMPACTED_POINTS_SQL = f"""WITH {sql.MESSAGES_CTES}
SELECT topic, ts, key, value, sent_at, message_count FROM last_sent"""

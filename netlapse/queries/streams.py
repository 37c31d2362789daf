"""Streaming jobs. Each processes the available input files in a new shared scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from netlapse.operators.series import last_sent_points
from netlapse.plans.series_store import Feed
from netlapse.queries import shared_sql as sql
from netlapse.queries.publishing import CHANNEL, TOPIC_PREFIX
from netlapse.sources.brokers import FolderBroker
from netlapse.sources.scratch import new_scratch_path
from netlapse.sources.tables import Tables
from netlapse.streaming.activity import CitySessions, SilenceAlerts
from netlapse.streaming.deliveries import DropRedeliveries
from netlapse.streaming.metrics import CountryMetrics, RegionWindows
from netlapse.streaming.series import LatestPoints, SeriesPublisher, SeriesRefresh


def stream_series_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the series job as a stream, refreshing the lookback window on each micro-batch.

    Returns the points in the latest lookback window.
    """
    tables = Tables(spark, data_dir)
    job = SeriesRefresh(spark, new_scratch_path(spark, "series-refresh"), tables)
    return job.drain(tables.path("telemetry"))


TRAILING_POINTS_SQL = f"""
WITH {sql.build_points_ctes(f"{sql.CATALOGUED_ROWS} QUALIFY ts >= max(ts) OVER () - 172800")}
SELECT ts, key, value FROM points"""


def stream_publish_series(
    spark: SparkSession,
    data_dir: str,
    topic_prefix: str = TOPIC_PREFIX,
    channel: str = CHANNEL,
) -> DataFrame:
    """Publish new and updated points to a topic on each micro-batch.

    Returns the latest value of each point, read back from a file-based substitute for the broker.
    """
    tables = Tables(spark, data_dir)
    broker = FolderBroker(new_scratch_path(spark, "topics"))
    feed = Feed(broker, topic_prefix, channel)
    job = SeriesPublisher(
        spark, new_scratch_path(spark, "series-publisher"), tables, feed=feed
    )
    job.drain(tables.path("telemetry"))
    return last_sent_points(broker.read(spark, feed.topic))


_TIMELY = "epoch_us(loaded_at) - epoch_us(datetime) BETWEEN 0 AND 172800000000"
TIMELY_POINTS_SQL = f"""WITH {sql.build_points_ctes(f"{sql.CATALOGUED_ROWS} AND {_TIMELY}")}
SELECT ts, key, value FROM points"""


def stream_country_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain a table matching `country_metrics`, however late the data arrives."""
    job = CountryMetrics(spark, new_scratch_path(spark, "country-metrics"))
    return job.drain(Tables(spark, data_dir).path("telemetry"))


def stream_region_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean region rates over six-hour windows that slide every three hours."""
    tables = Tables(spark, data_dir)
    job = RegionWindows(
        spark, new_scratch_path(spark, "region-windows"), tables.region_map
    )
    return job.drain(tables.path("telemetry"))


REGION_WINDOWS_SQL = f"""WITH {sql.MATCHED_CTES}
SELECT to_timestamp((floor(ts / 10800) - range) * 10800) AS window_start,
    to_timestamp((floor(ts / 10800) - range + 2) * 10800) AS window_end, region_id,
    count(*) AS row_count, avg(timeout) AS proportion_timeout,
    avg(unreachable) AS proportion_unreachable
FROM matched, range(2) GROUP BY ALL"""


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate telemetry into an append-only table, dropping redelivered rows."""
    job = DropRedeliveries(spark, new_scratch_path(spark, "observations"))
    return job.drain(Tables(spark, data_dir).path("telemetry"))


DISTINCT_OBSERVATIONS_SQL = """SELECT DISTINCT * EXCLUDE (loaded_at)
FROM telemetry WHERE datetime IS NOT NULL AND country IS NOT NULL"""


def stream_city_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize telemetry by place, starting a new session after a gap of over six hours."""
    job = CitySessions(spark, new_scratch_path(spark, "city-sessions"))
    return job.drain(Tables(spark, data_dir).path("telemetry"))


CITY_SESSIONS_SQL = f"""WITH {sql.USABLE_ROWS_CTE}, marked AS (
    SELECT *, count(*) OVER (PARTITION BY {sql.PLACE_KEY} ORDER BY ts
        RANGE BETWEEN 21600 PRECEDING AND 1 PRECEDING) = 0 AS opens
    FROM used
), sessions AS (
    SELECT *, max(datetime) FILTER (opens) OVER (PARTITION BY {sql.PLACE_KEY} ORDER BY ts) AS first_seen
    FROM marked)
SELECT {sql.PLACE_KEY}, first_seen, max(datetime) AS last_seen, count(*) AS row_count,
    max(timeout) AS max_timeout
FROM sessions GROUP BY ALL"""


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an `open` or `closed` alert for each region reporting gap longer than six hours.

    Late-arriving rows can shorten, split or retract an alert.
    """
    tables = Tables(spark, data_dir)
    job = SilenceAlerts(
        spark, new_scratch_path(spark, "silence-alerts"), tables.region_map
    )
    return job.drain(tables.path("telemetry"))


SILENCE_ALERTS_SQL = f"""WITH {sql.MATCHED_CTES}
SELECT region_id, datetime AS last_seen,
    lead(datetime) OVER (PARTITION BY region_id ORDER BY datetime) AS resumed_at,
    CASE WHEN resumed_at IS NULL THEN 'open' ELSE 'closed' END AS status
FROM (SELECT DISTINCT region_id, datetime FROM matched)
QUALIFY epoch(coalesce(resumed_at, (SELECT max(datetime) FROM used))) - epoch(last_seen) > 21600"""


def stream_latest_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest point of each series, suitable for a status dashboard."""
    job = LatestPoints(spark, new_scratch_path(spark, "latest-points"))
    return job.drain(Tables(spark, data_dir).path("topic_messages"))


LATEST_POINTS_SQL = f"""WITH {sql.MESSAGES_CTES}
SELECT topic, key, ts, value, sent_at, count(*) OVER (PARTITION BY topic, key) AS message_count
FROM messages
QUALIFY row_number() OVER (
    PARTITION BY topic, key ORDER BY ts DESC, sent_at DESC, message_id DESC) = 1"""

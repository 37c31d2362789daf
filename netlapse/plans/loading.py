"""Idempotent jobs that validate raw inputs and store them as tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from netlapse.functions.times import HOUR, time_bucket, utc_day
from netlapse.operators.joins import broadcast_if_small
from netlapse.operators.messages import compact_messages, invalid_messages
from netlapse.operators.quality import get_latest_rows, merge_latest_rows
from netlapse.operators.sketches import daily_city_sketches
from netlapse.sources import schemas
from netlapse.sources.catalogue import catalogue_entries, current_catalogue
from netlapse.sources.region_map import parse_map_lines, build_region_map
from netlapse.sources.scratch import materialize
from netlapse.sources.stored import CommitMarker, StoredTable


def telemetry_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the telemetry table at `path`, partitioned by day."""
    return StoredTable(spark, path, schemas.TELEMETRY, by_day_of="datetime")


def ingest(
    batch: DataFrame, target: StoredTable, quarantine: StoredTable, marker: CommitMarker
) -> None:
    """Append a batch to `target` unchanged, quarantining rows with no datetime or country.

    `marker` identifies the batch. Raises `SchemaError` if a required column is missing or has the
    wrong type.
    """
    schemas.require_columns(batch, schemas.REQUIRED_TELEMETRY, "telemetry")
    missing_datetime = col("datetime").isNull()
    missing_country = col("country").isNull() | (col("country") == "")
    outcome = when(missing_datetime, "no_datetime").otherwise("no_country")
    target.append(batch.where(~missing_datetime & ~missing_country), marker)
    quarantine.append(
        batch.where(missing_datetime | missing_country).withColumn("outcome", outcome),
        marker,
    )


def ingest_summary(stored: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Return row counts and first and last load times per outcome, day and country."""
    return (
        stored.withColumn("outcome", lit("stored"))
        .unionByName(quarantined)
        .groupBy("outcome", utc_day("datetime").alias("day"), "country")
        .agg(
            count("*").alias("row_count"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


def upsert_load(target: StoredTable, batch: DataFrame, marker: CommitMarker) -> None:
    """Upsert a batch into a table that holds the latest row per timestamp and location.

    Only the affected partitions are rewritten, and within them only rows matching the batch's
    timestamps and countries are deduplicated again. `marker` identifies the batch, which is skipped
    if it has already been merged.
    """

    def merge_rows(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        join_keys = ["datetime", "country"]
        incoming_keys = broadcast_if_small(
            materialize(incoming.select(join_keys).distinct())
        )
        matched, unmatched = (
            existing.join(incoming_keys, join_keys, how)
            for how in ("left_semi", "left_anti")
        )
        # Rebalance unmatched rows by hour so small files don't accumulate with each batch.
        unmatched = unmatched.withColumn("hour", time_bucket("datetime", HOUR)).hint(
            "rebalance", "hour"
        )
        return merge_latest_rows(matched.unionByName(incoming)).unionByName(
            unmatched.drop("hour")
        )

    if not target.has(marker):
        target.merge(get_latest_rows(batch), merge_rows, marker)


def load_region_map(
    lines: DataFrame,
    region_map: StoredTable,
    quarantine: StoredTable,
    id_column: str = "raw_id",
) -> DataFrame:
    """Store the region map from CSV lines, quarantine malformed ones and return all parsed lines."""
    parsed = parse_map_lines(lines, id_column)
    region_map.replace(build_region_map(parsed))
    quarantine.replace(
        parsed.where(col("status") == "malformed").select("line_no", "line_text")
    )
    return parsed.drop("line_text")


def load_catalogue(responses: DataFrame, allow_list: StoredTable) -> DataFrame:
    """Store the codes from the latest valid response and return the entries of all responses."""
    entries = catalogue_entries(responses, current_catalogue(responses).response_id)
    allow_list.replace(entries.where(col("status") == "current").select("code"))
    return entries


def compact_topics(
    messages: DataFrame, points: StoredTable, quarantine: StoredTable
) -> None:
    """Store the latest value of each point in a message log, and quarantine invalid messages."""
    points.replace(compact_messages(messages))
    quarantine.replace(invalid_messages(messages))


def store_daily_sketches(telemetry: DataFrame, sketch_table: StoredTable) -> None:
    """Store a city sketch per day and country, replacing all existing sketches for those days."""
    sketch_table.upsert(daily_city_sketches(telemetry), ["day"])

"""Data quality of raw telemetry: duplicates, missing values, gaps and unexpected timestamps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nanvl, rank, struct, when

from netlapse.conventions import PLACE_COLUMNS, PLACE_COLUMNS_CITY_FIRST, RATE_COLUMNS
from netlapse.functions.cities import is_withheld
from netlapse.functions.times import to_epoch, utc_day
from netlapse.operators.joins import reduce_range_partitioned
from netlapse.operators.metrics import country_totals
from netlapse.operators.selection import filter_usable_rows
from netlapse.operators.timeline import running
from netlapse.sources.scratch import materialize


def observed_timestamps(telemetry: DataFrame) -> DataFrame:
    """Return each timestamp's data volume and the gap since the previous timestamp.

    An off-schedule timestamp with few rows zero-fills all other locations, mimicking a global outage.
    """
    volumes = materialize(
        country_totals(telemetry)
        .groupBy("datetime")
        .agg(
            F.sum("row_count").alias("row_count"),
            count("*").alias("country_count"),
            F.sum("city_count").alias("city_count"),
        )
    )
    epoch_seconds = to_epoch("datetime")
    with_previous = running(
        volumes, col("datetime"), epoch_seconds, F.max, "previous", inclusive=False
    )
    return with_previous.withColumn(
        "gap_seconds", epoch_seconds - col("previous")
    ).drop("previous")


def daily_quality(telemetry: DataFrame) -> DataFrame:
    """Count duplicates and missing or out-of-range values per day and country, over all rows.

    Nearly all rows are distinct, so hash aggregation would build large tables for little reduction.
    Duplicates are found with one sort instead, in tasks of bounded size. Only hot keys are grouped.
    """
    timeout, unreachable = (
        nanvl(rate, lit(None).cast("double")) for rate in RATE_COLUMNS
    )
    violations = {
        "null_cities": col("city").isNull(),
        "unknown_cities": is_withheld(),
        "missing_timeout": timeout.isNull(),
        "missing_unreachable": unreachable.isNull(),
        "out_of_range": ~timeout.between(0, 1) | ~unreachable.between(0, 1),
    }

    def count_per_row(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        key_window = Window.partitionBy(*keys).orderBy(*df.drop(*keys).columns)
        row_number = F.row_number().over(key_window)
        # Identical rows share a rank, so row_number exceeds it for all but the first.
        duplicate_flags = {
            "exact_repeats": row_number > rank().over(key_window),
            "key_repeats": row_number > 1,
        }
        flags = {"row_count": lit(True), **duplicate_flags, **violations}
        return df.select(
            *keys,
            *(when(flag, 1).otherwise(0).alias(name) for name, flag in flags.items()),
        )

    def count_matching_rows(condition: Column) -> Column:
        return F.sum(when(condition, col("copies")).otherwise(0))

    def count_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return (
            df.groupBy(*df.columns)
            .agg(count("*").alias("copies"))
            .groupBy(*keys)
            .agg(
                F.sum("copies").alias("row_count"),
                (F.sum("copies") - count("*")).alias("exact_repeats"),
                (F.sum("copies") - 1).alias("key_repeats"),
                *(
                    count_matching_rows(condition).alias(name)
                    for name, condition in violations.items()
                ),
            )
        )

    # Extra columns containing maps can be grouped but not sorted.
    count_fn = (
        count_per_key if "map<" in telemetry.schema.simpleString() else count_per_row
    )
    keys = [*PLACE_COLUMNS_CITY_FIRST, "datetime"]
    counts = reduce_range_partitioned(
        telemetry, keys, "datetime", count_fn, count_per_key
    )
    return counts.groupBy(utc_day("datetime").alias("day"), "country").agg(
        *(F.sum(name).alias(name) for name in counts.drop(*keys).columns)
    )


def get_latest_rows(telemetry: DataFrame) -> DataFrame:
    """Return the most recently loaded row per timestamp and place, with a `deliveries` count."""
    return merge_latest_rows(
        filter_usable_rows(telemetry).withColumn("deliveries", lit(1))
    )


def merge_latest_rows(df: DataFrame) -> DataFrame:
    """Deduplicate by timestamp and place, keeping the latest row and summing `deliveries`.

    The result is independent of input order: ties on `loaded_at` go to the highest rates, with
    null lowest and NaN highest. Each output partition covers only a few hours, so the rows can be
    written partitioned by hour without another shuffle.
    """

    def aggregate_latest(subset: DataFrame, keys: Sequence[str]) -> DataFrame:
        return subset.groupBy(*keys).agg(
            F.max(struct("loaded_at", *RATE_COLUMNS)).alias("last"),
            F.sum("deliveries").alias("deliveries"),
        )

    # Sort by time first so that a writer finishes one hour before starting the next.
    keys = ["datetime", *PLACE_COLUMNS_CITY_FIRST]
    return reduce_range_partitioned(df, keys, "datetime", aggregate_latest).select(
        "datetime",
        *PLACE_COLUMNS,
        *(f"last.{name}" for name in (*RATE_COLUMNS, "loaded_at")),
        "deliveries",
    )

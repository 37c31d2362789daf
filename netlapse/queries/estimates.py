"""Sketch-based estimates for when exact counts and quantiles are too expensive."""

from pyspark.sql import DataFrame, SparkSession

from netlapse.operators import sketches
from netlapse.plans.loading import store_daily_sketches
from netlapse.sources.scratch import new_scratch_path
from netlapse.sources.stored import StoredTable
from netlapse.sources.tables import Tables


def approx_city_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate city counts per timestamp and location to within a few percent, using small sketches."""
    tables = Tables(spark, data_dir)
    return sketches.estimate_city_counts(tables.telemetry, tables.region_map)


def approx_city_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly distinct city counts per country, per continent and globally.

    All levels are rolled up from one stored sketch per day and country.
    """
    tables = Tables(spark, data_dir)
    sketch_table = StoredTable(spark, new_scratch_path(spark, "city-sketches"))
    store_daily_sketches(tables.telemetry, sketch_table)
    return sketches.weekly_city_estimates(sketch_table.read(), tables.continents)


def approx_lookback_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct city counts per country over the 48 hours up to each timestamp."""
    return sketches.estimate_lookback_cities(Tables(spark, data_dir).telemetry)


def approx_failure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate three percentiles of each failure rate per day and country."""
    return sketches.estimate_rate_quantiles(Tables(spark, data_dir).telemetry)

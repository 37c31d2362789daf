"""Robust and mix-adjusted timeout rate estimates, and adaptive baselines."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    collect_set,
    count,
    get,
    greatest,
    inline,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
)

from netlapse.conventions import (
    FAILURE_RATE_THRESHOLD,
    PLACE_COLUMNS,
    PLACE_COLUMNS_CITY_FIRST,
)
from netlapse.functions.measures import zero_if_negligible
from netlapse.operators.joins import join_lookup, compute_salt, get_shuffle_partitions
from netlapse.operators.metrics import region_timeouts
from netlapse.operators.selection import filter_finite_timeouts
from netlapse.sources.scratch import materialize

_COUNTRY_CELL_COLUMNS = ["datetime", "country"]


def robust_rates(
    telemetry: DataFrame, iterations: int = 10, tolerance: float = 0.05
) -> DataFrame:
    """Compute a Huber estimate of each country's timeout rate that is robust to outlier cities.

    Values more than `tolerance` from the estimate are weighted inversely to their distance.
    Each iteration is one pass over a histogram of the values, which remains distributed.
    """
    rate = col("proportion_timeout")
    frequency = col("count")
    histogram = materialize(
        filter_finite_timeouts(telemetry).groupBy(*_COUNTRY_CELL_COLUMNS, rate).count()
    )
    histogram = histogram.withColumn("salt", compute_salt(histogram, rate))
    plain_mean = (F.sum(frequency * rate) / F.sum(frequency)).alias("plain_mean")
    cells = materialize(
        histogram.groupBy(*_COUNTRY_CELL_COLUMNS).agg(
            F.sum(frequency).alias("row_count"), plain_mean, _collect_salts()
        )
    )
    weight = frequency * (
        tolerance / greatest(F.abs(rate - col("estimate")), lit(tolerance))
    )
    estimate = try_divide(F.sum(weight * rate), F.sum(weight)).alias("estimate")
    estimates = cells.select(
        *_COUNTRY_CELL_COLUMNS, col("plain_mean").alias("estimate"), "salts"
    )
    for _ in range(iterations):
        joined = join_lookup(
            histogram, estimates, _COUNTRY_CELL_COLUMNS, sized_like=cells
        )
        estimates = joined.groupBy(*_COUNTRY_CELL_COLUMNS).agg(
            estimate, _collect_salts()
        )
    robust_mean = zero_if_negligible(col("estimate")).alias("robust_mean")
    return cells.join(estimates, _COUNTRY_CELL_COLUMNS).select(
        *_COUNTRY_CELL_COLUMNS, "row_count", "plain_mean", robust_mean
    )


def mix_adjusted_rates(telemetry: DataFrame, iterations: int = 10) -> DataFrame:
    """Adjust each country's timeout series for changes in the mix of reporting places.

    Each value is modelled as a timestamp effect plus a place effect, fitted by alternating least
    squares. The adjusted mean is the plain mean minus the `bias`, the mean effect of the places
    reporting at that timestamp. Each place is stored as one row with its reporting timestamps, so
    an iteration scans the places and shuffles only one sum per timestamp and country. Salting
    distributes a large country's places across all tasks to avoid skew.
    """
    salted = filter_finite_timeouts(telemetry).withColumn(
        "salt", compute_salt(telemetry, *PLACE_COLUMNS)
    )
    slot = row_number().over(Window.partitionBy("country").orderBy("datetime")) - 1
    plain_mean = (F.sum("total") / F.sum("rows")).alias("plain_mean")
    cells = materialize(
        salted.groupBy(*_COUNTRY_CELL_COLUMNS, "salt")
        .agg(count("*").alias("rows"), F.sum("proportion_timeout").alias("total"))
        .groupBy(*_COUNTRY_CELL_COLUMNS)
        .agg(F.sum("rows").alias("row_count"), plain_mean, _collect_salts())
        .withColumn("slot", slot)
    )
    places = materialize(
        join_lookup(salted, cells, _COUNTRY_CELL_COLUMNS, sized_like=cells)
        .groupBy(*PLACE_COLUMNS, "slot")
        .agg(
            count("*").alias("rows"),
            F.sum(col("proportion_timeout") - col("plain_mean")).alias("excess"),
        )
        .groupBy(*PLACE_COLUMNS_CITY_FIRST)
        .agg(
            collect_list(struct("slot", "rows")).alias("visits"),
            F.sum("rows").alias("place_rows"),
            F.sum("excess").alias("excess"),
        )
        .select(
            "country",
            compute_salt(salted, *PLACE_COLUMNS).alias("salt"),
            "visits",
            "place_rows",
            "excess",
        )
    )
    residual_sum = aggregate(
        "visits",
        col("excess"),
        lambda acc, visit: acc + visit["rows"] * get("biases", visit["slot"]),
    )
    place_effect = (residual_sum / col("place_rows")).alias("offset")
    bias = (F.sum(col("rows") * col("offset")) / F.sum("rows")).alias("bias")
    biases_by_slot = sort_array(collect_list(struct("slot", "bias")))["bias"].alias(
        "biases"
    )
    all_salts = sequence(lit(0), lit(get_shuffle_partitions(salted) - 1)).alias("salts")
    biases = cells.select("country", "slot", lit(0.0).alias("bias"))
    for _ in range(iterations - 1):
        bias_lookup = biases.groupBy("country").agg(biases_by_slot, all_salts)
        biases = (
            join_lookup(places, bias_lookup, ["country"], sized_like=cells)
            .select("country", "visits", place_effect)
            .select("country", "offset", inline("visits"))
            .groupBy("country", "slot")
            .agg(bias)
        )
    adjusted_mean = zero_if_negligible(col("plain_mean") - col("bias")).alias(
        "adjusted_mean"
    )
    return cells.join(biases, ["country", "slot"]).select(
        *_COUNTRY_CELL_COLUMNS, "row_count", "plain_mean", adjusted_mean
    )


def _collect_salts() -> Column:
    return collect_set("salt").alias("salts")


def adaptive_baselines(
    telemetry: DataFrame,
    region_map: DataFrame,
    alert_threshold: float = FAILURE_RATE_THRESHOLD,
    learning_rate: float = 0.1,
) -> DataFrame:
    """Return each region's timeout rate with an exponential moving average as its baseline.

    A rate at least `alert_threshold` above the baseline is flagged as an alert and does not update
    the baseline. Each baseline therefore depends on the previous alert, which a window function
    cannot express. Instead, Spark sorts each region's series and a task processes it sequentially,
    carrying the current baseline across batches.
    """

    def compute_baselines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current_region_id, baseline = None, 0.0
        for batch in batches:
            baselines = []
            for region_id, rate in zip(batch["region_id"], batch["rate"]):
                if region_id != current_region_id:
                    current_region_id, baseline = region_id, rate
                baselines.append(baseline)
                if rate - baseline < alert_threshold:
                    baseline = (1 - learning_rate) * baseline + learning_rate * rate
            yield batch.assign(baseline=baselines)

    return (
        region_timeouts(telemetry, region_map)
        .select(unix_micros("datetime").alias("micros"), "region_id", "rate")
        .repartition("region_id")
        .sortWithinPartitions("region_id", "micros")
        .mapInPandas(
            compute_baselines,
            "micros BIGINT, region_id BIGINT, rate DOUBLE, baseline DOUBLE",
        )
        .select(
            timestamp_micros("micros").alias("datetime"),
            "region_id",
            "rate",
            "baseline",
            (col("rate") - col("baseline") >= alert_threshold).alias("is_alert"),
        )
    )

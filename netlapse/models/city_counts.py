"""Forecasting and change point detection for per-country city counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    lit,
    median,
    row_number,
)

from netlapse.functions.times import DAY, HOUR, from_epoch, to_epoch, utc_hour
from netlapse.operators.grid import fill_country_metrics
from netlapse.operators.metrics import city_count
from netlapse.operators.selection import filter_usable_rows
from netlapse.sources.scratch import materialize


def forecast_city_counts(
    telemetry: DataFrame, forecast_from: int, days: int = 2, history_days: int = 7
) -> DataFrame:
    """Return actual and forecast hourly city counts for each country.

    The forecast is the median of the last `history_days` counts at the same hour of day, using only
    rows before `forecast_from`. It captures daily seasonality and level shifts but is robust to
    transient outages. Hours with no history fall back to the country's mean over the other hours.
    """
    is_training = col("datetime") < from_epoch(forecast_from)
    rows = filter_usable_rows(telemetry).where(
        col("datetime") < from_epoch(forecast_from + days * DAY)
    )
    counts = materialize(city_count(rows, ["country"]))
    hourly_counts = (
        fill_country_metrics(counts)
        .where(to_epoch("datetime") % HOUR == 0)
        .withColumn("hour", utc_hour("datetime"))
    )
    recency_rank = row_number().over(
        Window.partitionBy("country", "hour").orderBy(desc("datetime"))
    )
    hourly_medians = (
        hourly_counts.where(is_training)
        .withColumn("age", recency_rank)
        .where(col("age") <= history_days)
        .groupBy("country", "hour")
        .agg(median("city_count").alias("at_hour"))
    )
    country_means = hourly_medians.groupBy("country").agg(
        avg("at_hour").alias("at_any_hour")
    )
    return (
        hourly_counts.where(~is_training)
        .join(counts.where(is_training), "country", "left_semi")
        .join(hourly_medians, ["country", "hour"], "left")
        .join(country_means, "country", "left")
        .select(
            "datetime",
            "country",
            "city_count",
            coalesce("at_hour", "at_any_hour", lit(0.0)).alias("forecast"),
        )
    )


def detect_change_points(telemetry: DataFrame, min_side: int = 48) -> DataFrame:
    """Find the single least-squares change point in each country's zero-filled city count series.

    For n counts with sum S, splitting after the first k with sum s reduces the squared error by
    (n*s - k*S)**2 / (n*k*(n - k)). Splits are ranked by the integer and fractional parts of that
    ratio separately, so exact ties are detected and resolved in favour of the earliest split.
    """
    series = fill_country_metrics(
        materialize(city_count(filter_usable_rows(telemetry), ["country"]))
    )
    country_window = Window.partitionBy("country")
    preceding_window = country_window.orderBy("datetime").rowsBetween(
        Window.unboundedPreceding, -1
    )
    n, total, k, prefix_sum = map(col, ("n", "total", "k", "before"))
    scaled_cusum = n * prefix_sum.cast("decimal(38,0)") - k * total.cast(
        "decimal(38,0)"
    )
    numerator = scaled_cusum * scaled_cusum
    denominator = k * (n - k)
    remainder = numerator % denominator
    rank_window = country_window.orderBy(
        ((numerator - remainder) / denominator).desc(),
        (remainder.cast("double") / denominator).desc(),
        "datetime",
    )
    return (
        series.withColumns(
            {
                "n": count("*").over(country_window),
                "total": F.sum("city_count").over(country_window),
                "k": count("*").over(preceding_window),
                "before": F.sum("city_count").over(preceding_window),
            }
        )
        .where((k >= min_side) & (n - k >= min_side))
        .withColumn("rank", row_number().over(rank_window))
        .where(col("rank") == 1)
        .select(
            "country",
            col("datetime").alias("changed_at"),
            (prefix_sum / k).alias("mean_before"),
            ((total - prefix_sum) / (n - k)).alias("mean_after"),
        )
    )

"""Unsupervised anomaly scoring of observations against per-country rate distributions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_samp,
    stddev_samp,
    try_divide,
    when,
)

from netlapse.conventions import PLACE_COLUMNS, RATE_COLUMNS
from netlapse.functions.times import from_epoch
from netlapse.operators.joins import broadcast_if_small
from netlapse.operators.selection import filter_usable_rows
from netlapse.sources.scratch import materialize

MIN_FITTING_ROWS = 30
MAX_CORRELATION = 0.9999


def _filter_valid_rates(telemetry: DataFrame) -> DataFrame:
    timeout, unreachable = map(col, RATE_COLUMNS)
    return filter_usable_rows(telemetry).where(
        timeout.between(0, 1) & unreachable.between(0, 1)
    )


def fit_rate_distributions(telemetry: DataFrame) -> DataFrame:
    """Compute the means, standard deviations and correlation of the two rates per country.

    Countries with too few rows or a singular or near-singular covariance matrix are excluded.
    """
    moments = []
    for rate in RATE_COLUMNS:
        stddev = when(F.min(rate) < F.max(rate), stddev_samp(rate))
        moments += [avg(rate).alias(f"{rate}_mean"), stddev.alias(f"{rate}_deviation")]
    stddev_x, stddev_y = (col(f"{rate}_deviation") for rate in RATE_COLUMNS)
    return (
        _filter_valid_rates(telemetry)
        .groupBy("country")
        .agg(
            count("*").alias("fitting_rows"),
            covar_samp(*RATE_COLUMNS).alias("covariance"),
            *moments,
        )
        .withColumn("correlation", try_divide("covariance", stddev_x * stddev_y))
        .where(col("fitting_rows") >= MIN_FITTING_ROWS)
        .where(F.abs("correlation") <= MAX_CORRELATION)
    )


def score_observations(telemetry: DataFrame, distributions: DataFrame) -> DataFrame:
    """Score each row by its squared Mahalanobis distance from its country's distribution.

    The score is null if the country has no fitted distribution.
    """
    x, y = (
        (col(rate) - col(f"{rate}_mean")) / col(f"{rate}_deviation")
        for rate in RATE_COLUMNS
    )
    correlation = col("correlation")
    residual = y - correlation * x
    score = x * x + residual * residual / (1 - correlation * correlation)
    joined = _filter_valid_rates(telemetry).join(
        broadcast_if_small(distributions), "country", "left"
    )
    return joined.select(
        "datetime", *PLACE_COLUMNS, *RATE_COLUMNS, score.alias("score")
    )


def anomaly_scores(telemetry: DataFrame, score_from: int) -> DataFrame:
    """Fit on rows before `score_from` (epoch seconds) and score rows at or after it."""
    is_training = col("datetime") < from_epoch(score_from)
    distributions = materialize(fit_rate_distributions(telemetry.where(is_training)))
    return score_observations(telemetry.where(~is_training), distributions)

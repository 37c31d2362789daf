"""Outage classifier trained on telemetry, with labels from manual outage reports."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    get,
    least,
    lit,
    log,
    when,
)

from netlapse.conventions import CELL_COLUMNS, FAILURE_RATE_THRESHOLD, RATE_COLUMNS
from netlapse.functions.times import DAY, HOUR, from_epoch, to_epoch
from netlapse.operators.reports import with_reported_flag
from netlapse.operators.selection import filter_usable_rows
from netlapse.sources.scratch import materialize


def build_cell_features(telemetry: DataFrame) -> DataFrame:
    """Build point-in-time `features` for each cell, using only telemetry up to its timestamp.

    The features are the day-over-day log ratio of the row count, and both rates averaged over the
    cell, its preceding two hours and its country. Missing rates are imputed with the running mean.
    Rates are capped because reports indicate whether an outage occurred, not its severity.
    """
    area_window = Window.partitionBy(*CELL_COLUMNS[1:]).orderBy(to_epoch("datetime"))
    day_lag_window = area_window.rangeBetween(-DAY, -DAY)
    trailing_window = area_window.rangeBetween(-2 * HOUR, -1)
    country_window = Window.partitionBy("datetime", "country")
    features = [
        coalesce(log(col("rows") / F.max("rows").over(day_lag_window)), lit(0.0))
    ]
    for rate in RATE_COLUMNS:
        running_mean = coalesce(avg(rate).over(area_window), lit(0.0))
        for value in (
            col(rate),
            avg(rate).over(trailing_window),
            avg(rate).over(country_window),
        ):
            features.append(
                least(coalesce(value, running_mean), lit(FAILURE_RATE_THRESHOLD))
            )
    means = [
        avg(when(col(rate).between(0, 1), col(rate))).alias(rate)
        for rate in RATE_COLUMNS
    ]
    return (
        filter_usable_rows(telemetry)
        .groupBy(*CELL_COLUMNS)
        .agg(count("*").alias("rows"), *means)
        .select(*CELL_COLUMNS, array(*features).alias("features"))
    )


def outage_scores(
    telemetry: DataFrame, outage_reports: DataFrame, score_from: int
) -> DataFrame:
    """Fit a logistic regression on cells before `score_from` (epoch seconds) and score the rest.

    If the training set does not contain both classes, every score is its positive label rate.
    """
    cells = materialize(
        with_reported_flag(materialize(build_cell_features(telemetry)), outage_reports)
    )
    cells = cells.withColumns(
        {
            "features": array_to_vector(col("features")),
            "label": col("reported").cast("double"),
        }
    )
    is_training = col("datetime") < from_epoch(score_from)
    training_cells = cells.where(is_training)
    scoring_cells = cells.where(~is_training)
    positive_rate = training_cells.agg(avg("label")).first()[0] or 0.0
    if positive_rate in (0.0, 1.0):
        return scoring_cells.select(
            *CELL_COLUMNS, "reported", lit(positive_rate).alias("score")
        )
    model = LogisticRegression(regParam=0.001, maxIter=30, tol=1e-4).fit(training_cells)
    score = get(vector_to_array(col("probability")), 1)
    return model.transform(scoring_cells).select(
        *CELL_COLUMNS, "reported", score.alias("score")
    )

"""Reconcile manual outage reports with telemetry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_if,
    explode,
    lit,
    unix_micros,
    when,
)

from netlapse.conventions import CELL_COLUMNS, FAILURE_RATE_THRESHOLD, PLACE_COLUMNS
from netlapse.functions.times import DAY, MICROS_PER_SECOND, to_epoch, utc_day
from netlapse.operators.joins import broadcast_if_small, join_intervals, join_null_safe
from netlapse.operators.metrics import SUM_COLUMNS, finite_sum_aggregates, mean_of
from netlapse.operators.selection import filter_finite_timeouts, filter_usable_rows
from netlapse.sources.scratch import materialize


def _report_periods(outage_reports: DataFrame) -> DataFrame:
    """Return each report's country, `area` (null if countrywide) and range in whole epoch seconds."""
    return outage_reports.select(
        "report_id",
        "country",
        col("geo_subdivision1").alias("area"),
        ceil(unix_micros("started_at") / MICROS_PER_SECOND).alias("start"),
        to_epoch("ended_at").alias("end"),
    )


def _join_report_periods(df: DataFrame, periods: DataFrame) -> DataFrame:
    """Join rows to the report periods that cover their timestamp and area."""
    in_area = col("area").isNull() | (col("area") == col("geo_subdivision1"))
    return join_intervals(df, periods, to_epoch("datetime"), on=["country"]).where(
        in_area
    )


def with_reported_flag(cells: DataFrame, outage_reports: DataFrame) -> DataFrame:
    """Add a `reported` flag that is true if any report covers the cell. Scans `cells` twice."""
    covered = (
        _join_report_periods(cells, _report_periods(outage_reports))
        .select(*CELL_COLUMNS)
        .distinct()
    )
    flagged = join_null_safe(
        cells, covered.withColumn("reported", lit(True)), CELL_COLUMNS, "left"
    )
    return flagged.fillna({"reported": False})


def report_agreement(
    telemetry: DataFrame,
    outage_reports: DataFrame,
    failure_threshold: float = FAILURE_RATE_THRESHOLD,
) -> DataFrame:
    """Count cells where reports and measured failures agree or disagree, per day and country."""
    is_failing = (avg("proportion_timeout") >= failure_threshold).alias("failing")
    cells = materialize(
        filter_finite_timeouts(telemetry).groupBy(*CELL_COLUMNS).agg(is_failing)
    )
    failing = col("failing")
    reported = col("reported")
    return (
        with_reported_flag(cells, outage_reports)
        .groupBy(utc_day("datetime").alias("day"), "country")
        .agg(
            count("*").alias("cell_count"),
            count_if(failing & reported).alias("confirmed_cells"),
            count_if(failing & ~reported).alias("unreported_cells"),
            count_if(~failing & reported).alias("unconfirmed_cells"),
        )
    )


def reported_impact(telemetry: DataFrame, outage_reports: DataFrame) -> DataFrame:
    """Compare place counts and mean rates in each reported outage with the same hours a day earlier.

    Reports are joined to the small set of distinct cells first, so each row needs only one lookup.
    """
    phases = ["before", "during"]
    offset_seconds = when(col("phase") == "before", DAY).otherwise(0)
    periods = (
        _report_periods(outage_reports)
        .withColumn("phase", explode(lit(phases)))
        .withColumns(
            {"start": col("start") - offset_seconds, "end": col("end") - offset_seconds}
        )
    )
    usable_rows = filter_usable_rows(telemetry)
    covered = _join_report_periods(
        usable_rows.select(*CELL_COLUMNS).distinct(), periods
    )
    covered = materialize(covered.select(*CELL_COLUMNS, "report_id", "phase"))
    metrics = {
        "places": col("places"),
        "timeout": mean_of("proportion_timeout"),
        "unreachable": mean_of("proportion_unreachable"),
    }
    pivot_aggregates = [
        F.max(when(col("phase") == phase, metric)).alias(f"{name}_{phase}")
        for name, metric in metrics.items()
        for phase in phases
    ]
    impact = (
        join_null_safe(usable_rows, broadcast_if_small(covered), CELL_COLUMNS)
        .groupBy("report_id", "phase", *PLACE_COLUMNS)
        .agg(*finite_sum_aggregates())
        .groupBy("report_id", "phase")
        .agg(
            count("*").alias("places"),
            *(F.sum(name).alias(name) for name in SUM_COLUMNS),
        )
        .groupBy("report_id")
        .agg(*pivot_aggregates)
    )
    reports = outage_reports.select("report_id").join(impact, "report_id", "left")
    return reports.fillna({f"places_{phase}": 0 for phase in phases})

"""Test models against brute-force results on small inputs and for accuracy on held-out days."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds

from netlapse.conventions import PLACE_COLUMNS
from netlapse.models import (
    anomalies,
    city_counts,
    classifier,
    rates,
    rhythms,
    similarity,
)
from netlapse.queries import models
from netlapse.queries import shared_sql as sql
from netlapse.sources.tables import Tables
from tests.builders import (
    NAN,
    at_hour,
    make_dataframe,
    region_map,
    report,
    row,
    ts,
    values,
)
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture
def sample_dir(data_root):
    return f"{data_root}/sf0.01"


def make_region_inputs(spark, rates_by_region):
    """Build telemetry and region map DataFrames from `{region: {hour: timeout_rate}}`."""
    rows = [
        row(hour, timeout=rate, key=("XA", str(region), None))
        for region, series in rates_by_region.items()
        for hour, rate in series.items()
    ]
    map_rows = [("XA", str(region), None, str(region)) for region in rates_by_region]
    return make_dataframe(spark, rows), region_map(spark, *map_rows)


def test_blockwise_correlations_match_brute_force(spark):
    rng = np.random.default_rng(1)
    common_signal = rng.random(40)
    series = {
        region: {
            int(hour): common_signal[hour] + rng.random() * region / 8
            for hour in rng.permutation(40)[:31]
        }
        for region in range(14)
    }
    series[20] = dict.fromkeys(range(40), 0.1) | {50: 0.9}
    expected = {}
    for a, b in combinations(range(14), 2):
        shared_hours = series[a].keys() & series[b].keys()
        paired_rates = [
            [series[region][hour] for hour in shared_hours] for region in (a, b)
        ]
        correlation = np.corrcoef(paired_rates)[0, 1]
        if len(shared_hours) >= 24 and correlation >= 0.5:
            expected[a, b, len(shared_hours)] = correlation
    actual = values(
        similarity.timeout_correlations(
            *make_region_inputs(spark, series), block_regions=4
        )
    )
    assert 5 < len(actual) == len(expected) < 80
    assert {record[:3]: record[3] for record in actual} == pytest.approx(expected)


def test_co_failing_regions_are_grouped_transitively(spark):
    failure_hours = {4: range(6), 2: range(3, 9), 9: range(6, 12), 1: range(9, 16)}
    failure_hours |= {7: [30, 31], 8: [30, 31]}
    series = {
        region: dict.fromkeys(hours, 0.25) for region, hours in failure_hours.items()
    }
    inputs = make_region_inputs(spark, series | {3: dict.fromkeys(range(6), 0.24)})
    assert values(similarity.co_failing_groups(*inputs, block_regions=2)) == [
        (1, 1, 1, 7, 0),
        (2, 2, 3, 6, 2),
        (4, 2, 3, 6, 1),
        (7, 7, 1, 2, 0),
        (8, 8, 1, 2, 0),
        (9, 2, 3, 6, 1),
    ]


def test_baseline_freezes_during_alerts_and_carries_across_arrow_batches(
    spark, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    outage_series = {0: 0.0, 1: 0.25, 2: 1.0, 3: NAN, 90: 0.2, 91: 0.0}
    baselines_df = rates.adaptive_baselines(
        *make_region_inputs(spark, {1: outage_series, 2: {5: 0.9}})
    )
    actual = values(baselines_df, "region_id", "datetime", "baseline", "is_alert")
    assert [baseline for _, _, baseline, _ in actual] == pytest.approx(
        [0, 0, 0, 0, 0.02, 0.9]
    )
    assert [timestamp for _, timestamp, _, is_alert in actual if is_alert] == [
        at_hour(1),
        at_hour(2),
    ]


def test_robust_rate_limits_outlier_influence(spark):
    rows = [
        *(row(0, timeout=rate) for rate in [0.0] * 9 + [1.0, NAN]),
        row(1, timeout=0.7),
    ]
    actual = values(
        rates.robust_rates(make_dataframe(spark, rows)),
        "row_count",
        "plain_mean",
        "robust_mean",
    )
    assert actual == [(1, 0.7, 0.7), (10, 0.1, pytest.approx(0.05 / 9))]


def test_adjusted_rate_is_stable_when_city_mix_changes(spark):
    rows = [
        row(hour, city, 0.125) for hour in range(4) for city in (None, "", "Aville")
    ]
    rows += [row(hour, "Slow", 0.625) for hour in (1, 3)]
    actual = values(
        rates.mix_adjusted_rates(make_dataframe(spark, rows)),
        "plain_mean",
        "adjusted_mean",
    )
    assert [unadjusted for unadjusted, _ in actual] == [0.125, 0.125, 0.25, 0.25]
    assert [adjusted for _, adjusted in actual] == pytest.approx(
        [actual[0][1]] * 4, abs=1e-6
    )


def test_anomaly_scores_require_enough_samples_and_invertible_covariance(spark):
    training_rates = np.random.default_rng(2).random((30, 2))
    training_sets = {
        "usable": training_rates,
        "few": training_rates[:29],
        "constant": training_rates * [1, 0] + [0, 0.1],
        "collinear": training_rates[:, [0, 0]] * [1, 0.5],
    }
    rows = [
        row(hour, "Aville", *pair, key=(country, None, None))
        for country, pairs in training_sets.items()
        for hour, pair in [
            *((0, pair) for pair in pairs),
            (0, (1.5, 0.5)),
            (1, (1.0, 0.0)),
        ]
    ]
    deviation = [1.0, 0.0] - training_rates.mean(axis=0)
    expected = dict.fromkeys(training_sets) | {
        "usable": deviation @ np.linalg.inv(np.cov(training_rates.T)) @ deviation
    }
    scores_df = anomalies.anomaly_scores(make_dataframe(spark, rows), ts(1))
    assert dict(values(scores_df, "country", "score")) == pytest.approx(expected)


def test_change_point_ties_resolve_to_earliest_split(spark):
    counts = {
        "flat": [3] * 9,
        "step": [2] * 6 + [0] * 3,
        "tie": [1, 1, 1, 4, 4, 4, 1, 1, 1],
    }
    rows = [
        row(hour, f"Town {city_id}", key=(country, None, None))
        for country, series in counts.items()
        for hour, count in enumerate(series)
        for city_id in range(count)
    ]
    assert values(
        city_counts.detect_change_points(make_dataframe(spark, rows), min_side=2)
    ) == [
        ("flat", at_hour(2), 3.0, 3.0),
        ("step", at_hour(6), 2.0, 0.0),
        ("tie", at_hour(3), 1.0, 2.5),
    ]
    assert city_counts.detect_change_points(
        make_dataframe(spark, rows), min_side=5
    ).isEmpty()


def test_classifier_has_high_auc_on_held_out_days(spark, sample_dir):
    predictions = models.outage_classifier(spark, sample_dir).toArrow()
    labels_sql = f"""WITH {sql.USABLE_ROWS_CTE} SELECT DISTINCT datetime, country, geo_subdivision1, EXISTS (
            FROM outage_reports r WHERE r.country = u.country
                AND (r.geo_subdivision1 IS NULL OR r.geo_subdivision1 = u.geo_subdivision1)
                AND datetime BETWEEN started_at AND ended_at) AS reported
        FROM used u WHERE ts >= {models.SCORE_FROM}"""
    assert_same_rows(predictions.drop_columns("score"), run_sql(labels_sql, sample_dir))
    scores = predictions["score"].to_numpy()
    is_reported = predictions["reported"].to_numpy()
    assert ((scores >= 0) & (scores <= 1)).all()
    assert (scores[is_reported][:, None] > scores[~is_reported]).mean() > 0.9


def test_classifier_does_not_leak_future_telemetry_or_held_out_labels(
    spark, awkward_dir
):
    tables = Tables(spark, awkward_dir)
    cutoff_filter = col("datetime") <= timestamp_seconds(lit(ts(250)))
    held_out_report_df = make_dataframe(
        spark, [report(99, "XA", None, 216, 400)], "outage_reports"
    )
    original_df = classifier.outage_scores(
        tables.telemetry, tables.outage_reports, ts(216)
    )
    rescored_df = classifier.outage_scores(
        tables.telemetry.where(cutoff_filter),
        tables.outage_reports.union(held_out_report_df),
        ts(216),
    )
    assert_same_rows(
        rescored_df.drop("reported"), original_df.where(cutoff_filter).drop("reported")
    )


def test_scores_are_zero_without_reports(spark):
    telemetry_df = make_dataframe(spark, [row(0), row(9, None, None)])
    reports_df = make_dataframe(spark, [], "outage_reports")
    assert values(classifier.outage_scores(telemetry_df, reports_df, ts(5))) == [
        (at_hour(9), "XA", "01", False, 0)
    ]


def test_forecast_beats_mean_baseline_on_held_out_days(spark, sample_dir):
    actual = models.city_count_forecast(spark, sample_dir).toArrow()
    baseline_sql = f"""WITH {sql.USABLE_ROWS_CTE} SELECT datetime, country, coalesce(cities, 0) AS city_count,
            avg(city_count) FILTER (ts < {models.FORECAST_FROM}) OVER (PARTITION BY country)
                AS forecast
        FROM (FROM observed, (SELECT DISTINCT country FROM used WHERE ts < {models.FORECAST_FROM}))
        LEFT JOIN (SELECT ts, country, {sql.CITY_COUNT} AS cities FROM used GROUP BY ALL)
            USING (ts, country)
        WHERE ts % 3600 = 0 QUALIFY ts - {models.FORECAST_FROM} BETWEEN 0 AND 172799"""
    baseline = run_sql(baseline_sql, sample_dir)
    assert_same_rows(actual.drop_columns("forecast"), baseline.drop_columns("forecast"))
    model_error, baseline_error = (
        np.abs(result["forecast"].to_numpy() - result["city_count"].to_numpy()).sum()
        for result in (actual, baseline)
    )
    assert model_error < 0.85 * baseline_error


def test_forecast_uses_only_rows_before_cutoff(spark):
    training_rows = [row(hour, city) for hour in (0, 24, 48) for city in (None, "")]
    training_rows += [row(1), row(25), row(0.5, key=("XB", None, None))]
    held_out_rows = [
        row(hour, f"Town {city_id}")
        for hour in (72, 73, 74, 74.5, 120)
        for city_id in range(9)
    ]
    held_out_rows += [row(72, key=("XC", None, None))]
    forecast_df = city_counts.forecast_city_counts(
        make_dataframe(spark, training_rows + held_out_rows), ts(72)
    )
    assert values(forecast_df, "country", "datetime", "city_count", "forecast") == [
        ("XA", at_hour(72), 9, 2.0),
        ("XA", at_hour(73), 9, 1.0),
        ("XA", at_hour(74), 9, 1.5),
        *(("XB", at_hour(hour), 0, 0.0) for hour in (72, 73, 74)),
    ]


def test_clusters_explain_hourly_profile_variance(spark, sample_dir):
    shares_sql = ", ".join(
        f"avg(CAST(ts // 3600 % 24 = {hour} AS INT))" for hour in range(24)
    )
    profiles_sql = f"""WITH {sql.USABLE_ROWS_CTE}
        SELECT {sql.PLACE_KEY}, count(*) AS timestamp_count, [{shares_sql}] AS shares
        FROM (SELECT DISTINCT ts, {sql.PLACE_KEY} FROM used) GROUP BY ALL HAVING count(*) >= 24"""
    sort_keys = [(name, "ascending") for name in PLACE_COLUMNS]
    actual = models.city_rhythm_clusters(spark, sample_dir).toArrow().sort_by(sort_keys)
    expected = run_sql(profiles_sql, sample_dir).sort_by(sort_keys)
    assert_same_rows(actual.drop_columns("cluster"), expected.drop_columns("shares"))
    points = np.array(expected["shares"].to_pylist())
    cluster_ids, assignments = np.unique(actual["cluster"], return_inverse=True)
    centroids = np.array(
        [points[assignments == index].mean(axis=0) for index in range(len(cluster_ids))]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert set(cluster_ids) <= set(range(6))
    assert (distances.argmin(axis=1) == assignments).mean() >= 0.95
    assert ((points - centroids[assignments]) ** 2).sum() <= 0.6 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_clustering_handles_fewer_distinct_profiles_than_clusters(spark):
    day_starts = range(0, 24 * 24, 24)
    hour_by_city = {None: 3, "": 3, "Owl": 15}
    rows = [
        row(day_start + hour, city)
        for day_start in day_starts
        for city, hour in hour_by_city.items()
    ]
    rows += [row(day_start, "Rare") for day_start in day_starts[1:]] * 2
    clusters = dict(
        values(rhythms.rhythm_clusters(make_dataframe(spark, rows)), "city", "cluster")
    )
    assert clusters.keys() == {None, "", "Owl"}
    assert clusters[None] == clusters[""] != clusters["Owl"]

"""Edge-case tests for the data quality reports on telemetry, the run log and topics."""

import pytest
from pyspark.sql.functions import expr

from netlapse.operators import cities, messages, metrics, quality, timeliness
from netlapse.plans.runs import Run
from tests.builders import at_hour, make_dataframe, message, region_map, row, ts, values

EPSILON_HOURS = 1e-7


@pytest.mark.parametrize("rows_per_range", [3, 1000])
@pytest.mark.parametrize("further", ["array(city)", "map('name', city)"])
def test_daily_quality_counts_duplicates_with_nulls_and_nans(
    spark, monkeypatch, rows_per_range, further
):
    monkeypatch.setattr("netlapse.operators.joins._ROWS_PER_RANGE", rows_per_range)
    rows = [
        row(0, None, rate) for rate in (None, float("nan"), 0.0, -0.0, float("inf"))
    ] * 2
    rows += [
        row(0, "", 0.0),
        row(0, "", -0.0, loaded=2),
        row(0, "", -0.0),
        row(1024, "unknown"),
    ]
    rows += [row(None, key=(None, None, None))] * 4
    telemetry_df = make_dataframe(spark, rows).withColumn("further", expr(further))
    assert values(quality.daily_quality(telemetry_df)) == [
        (None, None, 4, 3, 3, 0, 0, 0, 0, 0),
        (at_hour(0).date(), "XA", 13, 7, 11, 10, 0, 4, 0, 2),
        (at_hour(1024).date(), "XA", 1, 0, 0, 0, 1, 0, 0, 0),
    ]


def test_daily_quality_is_empty_for_empty_input(spark):
    assert quality.daily_quality(make_dataframe(spark, [])).isEmpty()


def test_label_effects_counts_labels_names_and_locations_separately(spark):
    locations = [("01", "Twin"), ("02", "Twin"), ("03", "Twin"), ("01", "unknown (01)")]
    locations += [
        ("01", "unknown"),
        ("02", "unknown"),
        (None, "unknown"),
        ("", "unknown"),
    ]
    rows = [
        row(0, city, key=("XA", subdivision, None))
        for subdivision, city in locations * 2
    ]
    rows += [row(1, "Twin", key=("XA", "03", None))]
    assert values(cities.label_effects(make_dataframe(spark, rows))) == [
        (at_hour(0), "XA", 3, 4, 8, 4, 3),
        (at_hour(1), "XA", 1, 1, 1, 0, 0),
    ]


def test_city_list_is_sorted_by_code_point_per_hour(spark):
    names = ["", "Nb", "None", None, "Z", "a", "a b", "\uff41", "\U0001d400"]
    rows = [*(row(0, name) for name in reversed(names * 2)), row(1, "Na"), row(1, "Nb")]
    city_lists_df = metrics.city_list(make_dataframe(spark, rows), region_map(spark))
    assert values(city_lists_df, "datetime", "city_count", "cities") == [
        (at_hour(0), 9, ", ".join(map(str, names))),
        (at_hour(1), 2, "Na, Nb"),
    ]


def test_spelling_variants_picks_most_frequent_and_breaks_ties_by_sort_order(spark):
    rows = [
        row(0, city)
        for city in (" aville", "Aville", "Aville", "aville", "aville", "Avillé")
    ]
    variants_df = cities.spelling_variants(make_dataframe(spark, rows))
    assert values(variants_df, "spellings", "usual_city", "row_count") == [
        ([" aville", "Aville", "aville"], "Aville", 5)
    ]


def test_audit_series_flags_rate_as_stale_only_when_count_is_zero(spark):
    payloads = [
        "1.city_count 0",
        "2.city_count 5",
        "2.proportion_timeout 7",
        "2.city_count 0",
    ]
    payloads += ["3.proportion_timeout 7", "4.city_count 1"]
    records = [
        message(i, f"net_tlm.EU.region.{payload} 60")
        for i, payload in enumerate(payloads)
    ]
    region_map_df = region_map(spark, *(("XA", None, None, region) for region in "123"))
    audit_df = messages.audit_series(
        make_dataframe(spark, records, "topic_messages"), region_map_df
    )
    assert values(audit_df) == [("series.live", 60, 4, 1, 1, 2)]


def test_city_churn_compares_with_previous_calendar_day(spark):
    active_days_by_city = {None: [0, 1, 3], "Once": [0], "Later": [1]}
    rows = [
        row(24 * day, city)
        for city, days in active_days_by_city.items()
        for day in days
    ]
    churn = values(cities.city_churn(make_dataframe(spark, rows)))
    assert [counts[2:] for counts in churn] == [
        (2, 0, 2, 0, 0),
        (2, 1, 1, 0, 1),
        (1, 0, 0, 1, 0),
    ]


def test_arrival_delays_are_floored_to_whole_seconds(spark):
    rows = [
        row(0, loaded=hours)
        for hours in (-EPSILON_HOURS, -EPSILON_HOURS, 48 + EPSILON_HOURS, 49)
    ]
    max_delay = 49 * 3600
    assert values(timeliness.arrival_delays(make_dataframe(spark, rows))) == [
        ("XA", 4, -1, max_delay, max_delay, max_delay, 1)
    ]


def test_late_duplicate_does_not_make_count_incomplete(spark):
    rows = [row(0, None, loaded=24), row(0, None, loaded=500)]
    rows += [row(1), row(1, "Late", loaded=25 + EPSILON_HOURS), row(1.5, loaded=500)]
    assert values(
        timeliness.lookback_completeness(make_dataframe(spark, rows), max_days=2)
    ) == [
        ("XA", 1, 5, 2, 3, 1, 1),
        ("XA", 2, 5, 3, 3, 2, 1),
    ]


def test_backfill_windows_merge_late_timestamps_within_one_lookback(spark):
    rows = [row(0, loaded=48 + EPSILON_HOURS), row(48, loaded=300), row(48, loaded=200)]
    rows += [row(72, loaded=120), row(97, loaded=400)]
    assert values(timeliness.backfill_windows(make_dataframe(spark, rows))) == [
        ("XA", at_hour(0), at_hour(48), 2, 3, at_hour(300)),
        ("XA", at_hour(97), at_hour(97), 1, 1, at_hour(400)),
    ]

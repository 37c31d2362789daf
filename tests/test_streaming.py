"""Tests that streaming jobs match batch results regardless of micro-batching or restarts."""

import os
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import input_file_name

from netlapse.operators.series import last_sent_points
from netlapse.plans.series_store import Feed
from netlapse.queries import loading, metrics, streams
from netlapse.sources.brokers import FolderBroker
from netlapse.sources.scratch import get_scratch_root
from netlapse.sources.stored import StoredTable
from netlapse.sources.tables import Tables
from netlapse.streaming.activity import CitySessions, SilenceAlerts
from netlapse.streaming.deliveries import DropRedeliveries, Ingest, MergeRestated
from netlapse.streaming.metrics import CountryMetrics, RegionWindows
from netlapse.streaming.series import LatestPoints, SeriesPublisher, SeriesRefresh
from tests import awkward
from tests.builders import (
    to_arrow_table,
    at_hour,
    continents,
    write_delivery,
    make_map_rows,
    message,
    region_map,
    make_response,
    row,
    ts,
    values,
    write_tables,
)
from tests.comparison import assert_same_rows, run_sql
from tests.stops import stopped_at_commit

EXPECTED_SQL_BY_JOB = {
    Ingest: loading.INGEST_OUTCOMES_SQL,
    MergeRestated: loading.CURRENT_ROWS_SQL,
    DropRedeliveries: streams.DISTINCT_OBSERVATIONS_SQL,
    SeriesRefresh: streams.TRAILING_POINTS_SQL,
    SeriesPublisher: streams.TIMELY_POINTS_SQL,
    CountryMetrics: metrics.COUNTRY_METRICS_SQL,
    RegionWindows: streams.REGION_WINDOWS_SQL,
    CitySessions: streams.CITY_SESSIONS_SQL,
    SilenceAlerts: streams.SILENCE_ALERTS_SQL,
    LatestPoints: streams.LATEST_POINTS_SQL,
}
UNMATCHED_KEY = ("XC", "01", None)


@pytest.fixture
def feed(tmp_path):
    return Feed(FolderBroker(str(tmp_path / "topics")), "series", "live")


@pytest.fixture
def side_tables(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "side tables",
        entity_responses=[make_response("XA", "XC")],
        region_map=make_map_rows(("XA", "01", None, "1")),
        continents=continents(XA="EU", XC="AS"),
    )
    return Tables(spark, data_dir)


@pytest.mark.parametrize("kind", EXPECTED_SQL_BY_JOB)
def test_matches_batch_result_after_late_rows_restarts_and_replays(
    spark, awkward_dir, tmp_path, feed, kind
):
    tables = Tables(spark, awkward_dir)
    table_name = "topic_messages" if kind is LatestPoints else "telemetry"
    rows = awkward.tables()[table_name]
    source = tmp_path / "arriving"

    def create_job():
        if kind in (RegionWindows, SilenceAlerts):
            return kind(spark, str(tmp_path / "job"), tables.region_map)
        if kind in (SeriesRefresh, SeriesPublisher):
            return kind(spark, str(tmp_path / "job"), tables, feed=feed)
        return kind(spark, str(tmp_path / "job"))

    def is_early(record):
        return (record.get("loaded_at") or record["sent_at"]) < at_hour(
            350 if table_name == "telemetry" else 1
        )

    initial_result = create_job().result()
    create_job().drain(write_delivery(source, filter(is_early, rows[::2]), table_name))
    write_delivery(
        source, [record for record in rows if not is_early(record)], table_name
    )
    with stopped_at_commit(saved=True):
        create_job().drain(str(source))
    result = create_job().drain(
        write_delivery(source, filter(is_early, rows[1::2]), table_name)
    )
    assert_same_rows(result, run_sql(EXPECTED_SQL_BY_JOB[kind], awkward_dir))
    assert (initial_result.dtypes, initial_result.count()) == (result.dtypes, 0)


def test_refresh_updates_only_points_within_lookback(spark, tmp_path):
    lookup_tables = {
        name: awkward.tables()[name] for name in ("region_map", "continents")
    }
    data_dir = write_tables(
        tmp_path / "tables", entity_responses=[make_response("XA")], **lookup_tables
    )
    job = SeriesRefresh(spark, str(tmp_path / "job"), Tables(spark, data_dir))

    def load_and_get_city_counts(*rows, location="EU.country.XA"):
        job.drain(write_delivery(tmp_path / "arriving", rows))
        series_df = job.points.read().where(f"key = 'net_tlm.{location}.city_count'")
        return values(series_df, "ts", "value")

    assert load_and_get_city_counts(row(60, key=("NA", "NA", None))) == []
    assert load_and_get_city_counts(row(0), row(12)) == [(ts(0), 1), (ts(12), 1)]
    late_batch = [row(0, "Too late"), row(12, "Late"), row(60)]
    assert load_and_get_city_counts(*late_batch) == [
        (ts(0), 1),
        (ts(12), 2),
        (ts(60), 1),
    ]
    write_tables(data_dir, entity_responses=[make_response("XA", "NA")])
    assert load_and_get_city_counts(location="AF.country.NA") == [
        (ts(0), 0),
        (ts(12), 0),
        (ts(60), 1),
    ]


@pytest.mark.parametrize(("kind", "commit"), [(SeriesRefresh, 2), (SeriesPublisher, 3)])
def test_topic_matches_stored_points_after_restart(
    spark, tmp_path, side_tables, feed, kind, commit
):
    def drain(*rows):
        job = kind(spark, str(tmp_path / "job"), side_tables, feed=feed)
        return job.drain(write_delivery(tmp_path / "arriving", rows))

    drain(row(0), row(5))
    with stopped_at_commit(commit):
        drain(row(0, "Late", 0.5, loaded=30), row(7, key=UNMATCHED_KEY))
    stored_df = drain()
    messages_df = feed.broker.read(spark, feed.topic)
    assert values(last_sent_points(messages_df)) == values(stored_df)
    for attempt in (1, 2):
        changes_df = last_sent_points(
            messages_df.where(f"send_no = {attempt} AND ts < {ts(7)}")
        )
        assert values(changes_df.where("key LIKE '%city_count'")) == [
            (ts(0), "net_tlm.AS.country.XC.city_count", 0),
            (ts(0), "net_tlm.EU.country.XA.city_count", 2),
            (ts(0), "net_tlm.EU.region.1.city_count", 2),
            (ts(5), "net_tlm.AS.country.XC.city_count", 0),
        ]


def test_publisher_quarantines_undated_late_and_future_rows(
    spark, tmp_path, side_tables, feed
):
    job = SeriesPublisher(spark, str(tmp_path / "job"), side_tables, feed=feed)
    rows = [
        row(0, loaded=0),
        row(1, loaded=49),
        row(2, loaded=50.01),
        row(9, loaded=8),
        row(None),
    ]
    points_df = job.drain(write_delivery(tmp_path / "arriving", rows))
    assert set(values(points_df, "ts")) == {(ts(0),), (ts(1),)}
    assert values(job.set_aside.read(), "datetime", "reason") == [
        (None, "undated"),
        (at_hour(2), "too_late"),
        (at_hour(9), "future_dated"),
    ]


def test_future_dated_window_stores_missed_rows_and_logs_error(
    spark, tmp_path, side_tables, caplog
):
    job = SeriesRefresh(spark, str(tmp_path / "job"), side_tables)
    hour_in_2099 = 75 * 8766
    job.drain(
        write_delivery(tmp_path / "arriving", [row(0), row(hour_in_2099, loaded=1)])
    )
    points_df = job.drain(write_delivery(tmp_path / "arriving", [row(1)]))
    assert set(values(points_df, "ts")) == {(ts(hour_in_2099),)}
    assert values(job.missed.read(), "datetime") == [(at_hour(0),), (at_hour(1),)]
    errors = [
        record.message for record in caplog.records if record.levelname == "ERROR"
    ]
    assert errors == ["the window ends in the future, on 2099-03-09"] * 2


@pytest.mark.parametrize(
    ("kind", "column"),
    [
        (CountryMetrics, "city"),
        (DropRedeliveries, "datetime"),
        (MergeRestated, "proportion_timeout"),
        (Ingest, "country"),
        (LatestPoints, "message_id"),
    ],
)
def test_file_missing_required_column_fails_job(spark, tmp_path, kind, column):
    table_args = (
        ([message(1, "k 1 5")], "topic_messages")
        if kind is LatestPoints
        else ([row(0)],)
    )
    source = write_delivery(tmp_path / "arriving", *table_args)
    job = kind(spark, str(tmp_path / "job"))
    pq.write_table(
        to_arrow_table(*table_args).rename_columns({column: "other"}),
        f"{source}/odd.parquet",
    )
    with pytest.raises(
        StreamingQueryException, match=f"odd.parquet lacks .* column {column}"
    ):
        job.drain(source)
    assert job.result().isEmpty()


def test_resuming_with_different_checkpoint_fails(spark, tmp_path):
    job = DropRedeliveries(spark, str(tmp_path / "job"))
    job.drain(write_delivery(tmp_path / "arriving", [row(0)]))
    (tmp_path / "job/checkpoint").rename(tmp_path / "mislaid")
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        job.drain(write_delivery(tmp_path / "arriving", [row(1)]))


@pytest.mark.parametrize("kind", [MergeRestated, DropRedeliveries])
def test_batch_reads_and_rewrites_only_affected_hour_partitions(spark, tmp_path, kind):
    job = kind(spark, str(tmp_path / "job"))
    original_read = StoredTable.read
    files_read = set()
    files_before = set(
        job.drain(
            write_delivery(tmp_path / "arriving", map(row, range(4)))
        ).inputFiles()
    )

    def read_and_track_files(*args, **kwargs):
        files_read.update(original_read(*args, **kwargs).inputFiles())
        return original_read(*args, **kwargs)

    with patch.object(StoredTable, "read", read_and_track_files):
        job.start(
            write_delivery(tmp_path / "arriving", [row(2), row(2, "New")])
        ).awaitTermination()
    changed_files = files_before ^ set(job.result().inputFiles())
    assert (
        files_read
        and changed_files
        and all("utc_hour=02" in file for file in files_read | changed_files)
    )
    assert job.result().count() == 5


def test_deduplication_shuffles_once_per_batch(spark, tmp_path, written_plans):
    job = DropRedeliveries(spark, str(tmp_path / "job"))
    for rows in ([row(0), row(0, loaded=5), row(1)], [row(1, loaded=9), row(2)]):
        result = job.drain(write_delivery(tmp_path / "arriving", rows))
        assert written_plans[-1].count(" Exchange ") == 1
    assert values(result, "datetime") == [(at_hour(0),), (at_hour(1),), (at_hour(2),)]


def test_deduplication_scans_each_batch_only_twice(spark, tmp_path):
    job = DropRedeliveries(spark, str(tmp_path / "job"))
    query = job.start(write_delivery(tmp_path / "arriving", map(row, range(5))))
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 2 * 5


def test_deduplication_handles_invalid_batches_and_wide_time_ranges(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("netlapse.operators.joins._ROWS_PER_RANGE", 2)
    job = DropRedeliveries(spark, str(tmp_path / "job"))
    invalid_rows = [row(None), row(0, key=(None, None, None))]
    assert job.drain(write_delivery(tmp_path / "arriving", invalid_rows)).isEmpty()
    hours = [-500_000, 0, 0.5, 1024, 500_000]
    result = job.drain(
        write_delivery(tmp_path / "arriving", [*map(row, hours * 2), *invalid_rows])
    )
    assert values(result, "datetime") == [(at_hour(hour),) for hour in hours]


def test_deduplication_splits_large_hour_by_row_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("netlapse.operators.joins._ROWS_PER_RANGE", 1000)
    rows = [row(0, None, i / 4000) for i in range(4000)]
    job = DropRedeliveries(spark, str(tmp_path / "job"))
    result = job.drain(write_delivery(tmp_path / "arriving", rows * 2))
    rows_per_file = [
        count for _, count in values(result.groupBy(input_file_name()).count())
    ]
    assert (len(rows_per_file), sum(rows_per_file)) == (8, 4000)
    assert max(rows_per_file) < 1000


def test_deduplication_handles_nulls_nans_and_signed_zeros(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("netlapse.operators.joins._ROWS_PER_RANGE", 1)
    job = DropRedeliveries(spark, str(tmp_path / "job"))
    for zero in (0.0, -0.0):
        rows = [
            row(0, city, rate)
            for city in (None, "")
            for rate in (None, float("nan"), zero)
        ]
        assert job.drain(write_delivery(tmp_path / "arriving", rows)).count() == 6


def test_merge_writes_restated_rows_with_single_shuffle(spark, tmp_path, written_plans):
    job = MergeRestated(spark, str(tmp_path / "job"))
    rows = [row(0), row(0, timeout=0.5, loaded=5), row(1)]
    result = job.drain(write_delivery(tmp_path / "arriving", rows))
    (plan,) = written_plans
    assert (plan.count(" Exchange "), plan.count(" Scan ")) == (1, 1)
    merged = values(result, "datetime", "proportion_timeout", "deliveries")
    assert merged == [(at_hour(0), 0.5, 2), (at_hour(1), 0.0, 1)]


def test_merge_treats_null_and_empty_city_as_distinct_keys(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("netlapse.operators.joins._ROWS_PER_RANGE", 4)
    job = MergeRestated(spark, str(tmp_path / "job"))
    invalid_rows = [row(None), row(0, key=(None, None, None))]
    assert job.drain(write_delivery(tmp_path / "arriving", invalid_rows)).isEmpty()
    rows = [row(0, None, rate) for rate in (None, float("nan"), 0.5)] * 3
    rows += [row(0, "", None), row(0, "", None), row(1024, None, 0.25), *invalid_rows]
    for batch_count in (1, 2):
        result = job.drain(write_delivery(tmp_path / "arriving", rows))
        merged = values(result, "deliveries", "city", "proportion_timeout")
        expected = [
            (batch_count, None, 0.25),
            (2 * batch_count, "", None),
            (9 * batch_count, None, float("nan")),
        ]
        assert repr(merged) == repr(expected)


def test_merge_does_not_accumulate_small_files(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "1m")
    job = MergeRestated(spark, str(tmp_path / "job"))
    for country in ("XA", "XB", "XC", "XD"):
        result = job.drain(
            write_delivery(tmp_path / "arriving", [row(0, key=(country, "01", None))])
        )
    assert result.count() == 4
    assert len(result.inputFiles()) <= 2


def test_silence_alert_opens_closes_splits_and_is_retracted(spark, tmp_path):
    job = SilenceAlerts(
        spark, str(tmp_path / "job"), region_map(spark, ("XA", "01", None, "1"))
    )

    def load_and_get_alerts(*rows):
        alerts_df = job.drain(write_delivery(tmp_path / "arriving", rows))
        return values(alerts_df, "last_seen", "resumed_at", "status")

    assert load_and_get_alerts(row(0), row(6, key=UNMATCHED_KEY)) == []
    assert load_and_get_alerts(row(7, key=UNMATCHED_KEY)) == [
        (at_hour(0), None, "open")
    ]
    assert load_and_get_alerts(row(20)) == [(at_hour(0), at_hour(20), "closed")]
    assert load_and_get_alerts(row(10)) == [
        (at_hour(0), at_hour(10), "closed"),
        (at_hour(10), at_hour(20), "closed"),
    ]
    assert load_and_get_alerts(row(4), row(16)) == []


def test_late_row_merges_sessions_across_days(spark, tmp_path):
    job = CitySessions(spark, str(tmp_path / "job"))

    def load_and_get_sessions(*rows):
        sessions_df = job.drain(write_delivery(tmp_path / "arriving", rows))
        return values(
            sessions_df, "first_seen", "last_seen", "row_count", "max_timeout"
        )

    assert (
        len(
            load_and_get_sessions(row(-30, timeout=None), row(20, timeout=0.5), row(32))
        )
        == 3
    )
    old_session_files = job.sessions.read(["2024-03-07"]).inputFiles()
    assert load_and_get_sessions(row(26)) == [
        (at_hour(-30), at_hour(-30), 1, None),
        (at_hour(20), at_hour(32), 3, 0.5),
    ]
    assert job.sessions.read(["2024-03-07"]).inputFiles() == old_session_files


def test_very_late_row_rewrites_only_its_session_partition(spark, tmp_path):
    job = CitySessions(spark, str(tmp_path / "job"))
    daily_rows = [row(24 * day, city) for day in range(5) for city in (None, "")]
    files_before = set(
        job.drain(write_delivery(tmp_path / "arriving", daily_rows)).inputFiles()
    )
    sessions_df = job.drain(write_delivery(tmp_path / "arriving", [row(18, None)]))
    changed_files = files_before ^ set(sessions_df.inputFiles())
    assert changed_files and all("2024-03-10" in file for file in changed_files)
    assert sessions_df.count() == len(daily_rows)
    extended_sessions = values(
        sessions_df.where("row_count = 2"), "city", "first_seen", "last_seen"
    )
    assert extended_sessions == [(None, at_hour(18), at_hour(24))]


def test_running_job_processes_files_of_any_age_and_cleans_up_scratch(spark, tmp_path):
    job = DropRedeliveries(spark, str(tmp_path / "job"))
    source = tmp_path / "arriving"
    entries_before = set(os.listdir(get_scratch_root(spark)))
    query = job.start(write_delivery(source, [row(0)]), interval="100 milliseconds")
    try:
        query.processAllAvailable()
        write_delivery(tmp_path / "delayed", [row(0, loaded=9), row(1)])
        os.utime(tmp_path / "delayed/load-0.parquet", (1000, 1000))
        os.link(tmp_path / "delayed/load-0.parquet", source / "delayed.parquet")
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(job.result(), "datetime") == [(at_hour(0),), (at_hour(1),)]
    assert set(os.listdir(get_scratch_root(spark))) == entries_before

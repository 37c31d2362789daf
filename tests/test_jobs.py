"""Tests for batch jobs that maintain tables: output, idempotency and failure recovery."""

import random
import time

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit

from netlapse.conventions import POINT_COLUMNS, RATE_COLUMNS
from netlapse.errors import NoCatalogueError, SchemaError
from netlapse.functions.times import DAY
from netlapse.operators.series import last_sent_points, series_records
from netlapse.plans import loading, runs, series_store
from netlapse.plans.runs import Run
from netlapse.plans.series_store import Feed, series_table
from netlapse.sources.brokers import FolderBroker
from netlapse.sources.stored import CommitMarker, StoredTable
from netlapse.sources.tables import Tables
from tests.builders import (
    NAN,
    at_hour,
    continents,
    make_csv_lines,
    make_dataframe,
    message,
    region_map,
    make_response,
    row,
    ts,
    values,
)
from tests.stops import stopped_at_commit

UNMAPPED_KEY = ("XB", "01", None)
LATE_ROWS = [
    row(1, "Aville", 0.5),
    row(1, "Just in time", 0.25, loaded=48),
    row(1, "Too late", 1.0, loaded=48.001),
    row(0, key=UNMAPPED_KEY, loaded=30),
    row(24, loaded=24),
    row(30, loaded=200),
    row(50),
    row(80),
    row(100, key=UNMAPPED_KEY, loaded=121),
    row(144, loaded=143),
]


def make_tables(spark, rows):
    return Tables(
        spark,
        telemetry=make_dataframe(spark, rows),
        region_map=region_map(spark, ("XA", "01", None, "1")),
        continents=make_dataframe(spark, continents(XA="EU"), "continents"),
        entity_responses=make_dataframe(
            spark, [make_response("XA", "XB")], "entity_responses"
        ),
    )


def open_stored_tables(spark, base_dir, *names):
    return [StoredTable(spark, str(base_dir / name)) for name in names]


@pytest.mark.parametrize("days_apart", [1, 3])
def test_catch_up_matches_sequential_runs(spark, tmp_path, days_apart):
    run_ends = range(ts(48), ts(144) + 1, days_apart * DAY)
    sequential_table = series_table(spark, str(tmp_path / "in turn"))
    for end in run_ends:
        loaded_rows = [
            record for record in LATE_ROWS if record["loaded_at"].timestamp() <= end
        ]
        runs.backfill(make_tables(spark, loaded_rows), Run(end=end), sequential_table)
    catch_up_df = series_store.compute_points_after_runs(
        make_tables(spark, LATE_ROWS), run_ends
    )
    assert values(catch_up_df, *POINT_COLUMNS) == values(sequential_table.read())


def test_catch_up_resumes_after_failure(spark, tmp_path):
    tables = make_tables(spark, LATE_ROWS)
    run_ends = range(ts(24), ts(144) + 1, DAY)
    with stopped_at_commit(2):
        series_store.catch_up(
            tables, series_table(spark, str(tmp_path)), run_ends, runs_per_commit=3
        )
    series = series_table(spark, str(tmp_path))
    assert series.last_step("schedule") == ts(72)
    series_store.catch_up(tables, series, run_ends)
    series_store.catch_up(Tables(spark), series, run_ends)
    assert values(series.read()) == values(
        series_store.compute_points_after_runs(tables, run_ends), *POINT_COLUMNS
    )


def test_catch_up_publishes_new_and_revised_points_despite_failure(spark, tmp_path):
    feed = Feed(
        FolderBroker(str(tmp_path / "topics")), "series", "live", series_records
    )

    def run_catch_up():
        series = series_table(spark, str(tmp_path / "series"))
        run_ends = range(ts(24), ts(73), DAY)
        series_store.catch_up(
            make_tables(spark, LATE_ROWS), series, run_ends, 1, feed=feed
        )
        return series.read()

    with stopped_at_commit(2):
        run_catch_up()
    stored_df = run_catch_up()
    records_df = feed.broker.read(spark, feed.topic)
    deleted_point = (ts(24), "net_tlm.??.country.XB.city_count", 0)
    assert values(last_sent_points(records_df)) == sorted(
        [*values(stored_df), deleted_point]
    )
    published = [
        payload.split() for _, payload in values(records_df, "send_no", "value")
    ]
    counts = [
        (int(timestamp), int(count))
        for key, count, timestamp in published
        if b"XA.city_count" in key
    ]
    assert [count for timestamp, count in counts if timestamp == ts(1)] == [1, 2, 2]
    assert [count for timestamp, count in counts if timestamp == ts(24)] == [1]


def test_future_runs_are_not_marked_complete(spark, tmp_path):
    series = series_table(spark, str(tmp_path))
    due_run_end = int(time.time()) - 60
    series_store.catch_up(
        make_tables(spark, []), series, range(due_run_end, due_run_end + 9 * DAY, DAY)
    )
    assert series.last_step("schedule") == due_run_end


def test_upsert_points_reports_actions_and_is_idempotent(spark, tmp_path):
    # The last two messages are synthetic and should be ignored (invalid value, different topic).
    messages = [message(1, "kept 1 5"), message(2, "same 2 5"), message(3, "moved 3 5")]
    messages += [message(4, "kept 1.5 5"), message(5, "kept 7 5", topic="series.test")]
    updates = [{"ts": 5, "key": key, "value": 2} for key in ("same", "moved", "new")]
    series = series_table(spark, str(tmp_path))

    def restore_and_upsert():
        series_store.restore_from_topic(
            series, make_dataframe(spark, messages, "topic_messages"), "series.live"
        )
        merged_df = series_store.upsert_points(
            series, make_dataframe(spark, updates, "points")
        )
        assert values(merged_df, "key", "value") == values(
            series.read(), "key", "value"
        )
        return values(merged_df, "key", "value", "action")

    assert restore_and_upsert() == [
        ("kept", 1, "retained"),
        ("moved", 2, "updated"),
        ("new", 2, "inserted"),
        ("same", 2, "unchanged"),
    ]
    assert [action for _, _, action in restore_and_upsert()] == [
        "retained",
        *["unchanged"] * 3,
    ]


def test_ingest_partitions_by_day_and_quarantines_invalid_rows_exactly_once(
    spark, tmp_path
):
    valid_rows = [
        row(0, timeout=NAN),
        row(0, timeout=NAN),
        row(24, key=("xa ", None, None)),
    ]
    invalid_rows = [
        row(None, key=(None,) * 3),
        row(1, key=(None,) * 3),
        row(1, key=("", None, None)),
    ]
    batch_df = make_dataframe(spark, valid_rows + invalid_rows).withColumn(
        "probe", lit(7)
    )
    table = loading.telemetry_table(spark, str(tmp_path / "telemetry"))
    (quarantine,) = open_stored_tables(spark, tmp_path, "quarantine")
    with pytest.raises(SchemaError):
        loading.ingest(batch_df.drop("city"), table, quarantine, CommitMarker("monday"))
    with stopped_at_commit(2):
        loading.ingest(batch_df, table, quarantine, CommitMarker("monday"))
    for _ in range(2):
        loading.ingest(batch_df, table, quarantine, CommitMarker("monday"))
    assert table.days() == ["2024-03-09", "2024-03-10"]
    assert values(table.read(), "country", "probe") == [
        ("XA", 7),
        ("XA", 7),
        ("xa ", 7),
    ]
    assert values(quarantine.read(), "outcome") == [("no_country",)] * 2 + [
        ("no_datetime",)
    ]


def test_ingest_does_not_sort_or_shuffle(spark, tmp_path, monkeypatch):
    plans, write_parquet = [], DataFrameWriter.parquet

    def explain_and_write(writer, path, partitionBy):
        # The sort that Spark adds to a partitioned write is only visible in an INSERT plan.
        if partitionBy:
            writer._df.limit(0).write.saveAsTable("by_day", partitionBy=partitionBy)
            plan_df = spark.sql(
                "EXPLAIN INSERT INTO by_day TABLE {rows}", rows=writer._df
            )
            plans.append(plan_df.first()[0])
            spark.sql("DROP TABLE by_day")
        write_parquet(writer, path, partitionBy=partitionBy)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    original_max_writers = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    batch_df = make_dataframe(spark, [row(24 * day) for day in range(40)] * 3).coalesce(
        1
    )
    table = loading.telemetry_table(spark, str(tmp_path / "telemetry"))
    loading.ingest(
        batch_df,
        table,
        *open_stored_tables(spark, tmp_path, "quarantine"),
        CommitMarker("history"),
    )
    (plan,) = plans
    assert "WriteFiles" in plan and "Sort" not in plan and "Exchange" not in plan
    assert (len(table.days()), values(table.read())) == (40, values(batch_df))
    assert (
        spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
        == original_max_writers
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_upsert_load_is_independent_of_batching_and_order(spark, tmp_path, seed):
    rows = [row(0, "Restated", 0.75, loaded=1), row(0, "Restated", 0.25, loaded=2)] * 2
    rows += [row(30, None, rate) for rate in (None, 0.5, NAN)]
    rows += [row(30, "", 0.5, 0.25), row(30, "", 0.5, None), row(None)]
    random.Random(seed).shuffle(rows)
    table = loading.telemetry_table(spark, str(tmp_path))
    for batch_id in (2, 0, 2, 1, 0):
        loading.upsert_load(
            table,
            make_dataframe(spark, rows[batch_id::3]),
            CommitMarker(f"load {batch_id}"),
        )
    actual = values(table.read(), "city", *RATE_COLUMNS, "deliveries")
    expected = [(None, NAN, 0.0, 3), ("", 0.5, 0.25, 2), ("Restated", 0.25, 0.0, 4)]
    assert repr(actual) == repr(expected)


def test_load_region_map_stores_valid_lines_and_quarantines_malformed_lines(
    spark, tmp_path
):
    # The line with an unterminated quote is synthetic test data.
    header = "raw_id,country,geo_subdivision1,geo_subdivision2"
    lines = make_csv_lines(header, "?,XB,,", '"x', "09,NA,01,")
    table, quarantine = open_stored_tables(spark, tmp_path, "map", "quarantine")
    for _ in range(2):
        loading.load_region_map(
            make_dataframe(spark, lines, "region_map_csv"), table, quarantine
        )
    loaded_rows = values(table.read(), "map_order", "country", "region_id")
    assert loaded_rows == [(2, "XB", None), (4, "NA", 9)]
    assert values(quarantine.read()) == [(3, '"x')]


def test_failed_catalogue_load_preserves_allow_list(spark, tmp_path):
    (allow_list,) = open_stored_tables(spark, tmp_path, "allow-list")
    responses = [
        make_response("XA", number=1),
        make_response("NA", "XB", "NA", number=2),
    ]
    loading.load_catalogue(
        make_dataframe(spark, responses, "entity_responses"), allow_list
    )
    with pytest.raises(NoCatalogueError):
        loading.load_catalogue(
            make_dataframe(spark, [make_response()], "entity_responses"), allow_list
        )
    assert values(allow_list.read()) == [("NA",), ("XB",)]


def test_compaction_keeps_latest_by_send_time_and_quarantines_invalid_messages(
    spark, tmp_path
):
    # The invalid payloads are synthetic test data.
    messages = [message(1, "k 1 05", 2), message(2, "k 2 5", 2), message(3, "k 3 5", 1)]
    messages += [message(4, "k nan 5", 3), message(5, None, 3)]
    points, quarantine = open_stored_tables(spark, tmp_path, "points", "quarantine")
    loading.compact_topics(
        make_dataframe(spark, messages, "topic_messages"), points, quarantine
    )
    assert values(points.read()) == [("series.live", 5, "k", 2, at_hour(2), 3)]
    assert values(quarantine.read(), "message_id", "payload") == [
        (4, "k nan 5"),
        (5, None),
    ]

"""Tests that stored tables stay consistent across reruns and interrupted writes."""

import shutil

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from netlapse.errors import InputError
from netlapse.plans.series_store import series_table
from netlapse.sources.stored import CommitMarker, StoredTable
from tests.builders import make_dataframe, ts, values
from tests.stops import stopped_at_commit

INITIAL_ROWS = [(ts(0), "a", 1), (ts(0), "b", 2), (ts(1), "a", 3), (ts(24), "a", 4)]


def points(spark, *rows):
    return make_dataframe(
        spark, [dict(zip(("ts", "key", "value"), row)) for row in rows], "points"
    )


@pytest.fixture
def table(spark, tmp_path):
    stored_table = series_table(spark, str(tmp_path / "my series"))
    stored_table.append(points(spark, *INITIAL_ROWS), CommitMarker("loader", 0))
    return stored_table


def reopened(table):
    return StoredTable(table.spark, table.path)


def test_new_table_is_empty(spark, tmp_path):
    empty_df = series_table(spark, str(tmp_path)).read()
    assert (empty_df.columns, empty_df.count()) == (["ts", "key", "value"], 0)
    with pytest.raises(InputError):
        StoredTable(spark, str(tmp_path)).read()


def test_upsert_rewrites_only_affected_partitions(spark, table):
    unaffected_files = table.read(["2024-03-10"]).inputFiles()
    table.upsert(points(spark, (ts(0), "a", 9), (ts(48), "c", 8)), ["ts", "key"])
    assert values(reopened(table).read()) == [
        (ts(0), "a", 9),
        *INITIAL_ROWS[1:],
        (ts(48), "c", 8),
    ]
    assert table.days() == ["2024-03-09", "2024-03-10", "2024-03-11"]
    assert table.read(["2024-03-10"]).inputFiles() == unaffected_files


def test_direct_parquet_read_fails_instead_of_returning_stale_rows(spark, table):
    table.upsert(points(spark, *INITIAL_ROWS), ["ts"])
    for recursive in (False, True):
        with pytest.raises(AnalysisException):
            spark.read.parquet(table.path, recursiveFileLookup=recursive)


def test_upsert_by_timestamp_replaces_all_matching_rows(spark, table):
    table.upsert(points(spark, (ts(0), "a", 9)), ["ts"])
    assert values(table.read()) == [(ts(0), "a", 9), *INITIAL_ROWS[2:]]


def test_clearing_partition_preserves_existing_snapshots(spark, table):
    snapshot_df = table.read()
    table.replace(points(spark), ["2024-03-09"])
    assert (values(table.read()), values(snapshot_df)) == (
        INITIAL_ROWS[3:],
        INITIAL_ROWS,
    )


def test_table_opened_by_path_stays_partitioned_by_day(spark, table):
    table.append(points(spark, (ts(2), "a", 5)))
    reopened(table).replace(table.read(["2024-03-09"]), ["2024-03-09"])
    assert values(reopened(table).read(["2024-03-09"])) == [
        *INITIAL_ROWS[:3],
        (ts(2), "a", 5),
    ]


def test_append_supports_schema_evolution(spark, table):
    table.append(points(spark, (ts(48), "a", 5)).withColumn("note", lit("new")))
    table.append(points(spark, (ts(72), "a", 6)))
    assert values(table.read(), "value", "note")[3:] == [
        (4, None),
        (5, "new"),
        (6, None),
    ]


def test_append_is_idempotent_per_commit_marker(spark, table):
    for marker in (
        CommitMarker("loader", 0),
        CommitMarker("loader", 1),
        CommitMarker("other", 0),
        CommitMarker("loader", 1),
    ):
        reopened(table).append(
            points(spark, (ts(72), marker.writer, marker.step)), marker
        )
    assert values(reopened(table).read()) == [
        *INITIAL_ROWS,
        (ts(72), "loader", 1),
        (ts(72), "other", 0),
    ]


def test_interrupted_upsert_leaves_table_unchanged(spark, table):
    with stopped_at_commit():
        table.upsert(points(spark, (ts(0), "a", 9)), ["ts"], CommitMarker("loader", 1))
    assert values(reopened(table).read()) == INITIAL_ROWS
    assert reopened(table).last_step("loader") == 0


def test_concurrent_write_is_rejected(spark, table):
    reopened(table).append(points(spark, (ts(30), "a", 5)))
    with pytest.raises(FileExistsError):
        table.append(points(spark, (ts(30), "a", 6)))
    assert values(reopened(table).read()) == [*INITIAL_ROWS, (ts(30), "a", 5)]


def test_unused_folders_are_safe_to_delete(spark, table):
    with stopped_at_commit():
        table.append(points(spark, (ts(99), "a", 0)))
    table.upsert(points(spark, (ts(24), "a", 9)), ["ts"])
    unused = table.unused_folders()
    assert len(unused) == 2
    for folder in unused:
        shutil.rmtree(folder)
    assert values(table.read()) == [*INITIAL_ROWS[:3], (ts(24), "a", 9)]

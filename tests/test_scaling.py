"""Tests for the query plan properties that let the series job scale to large inputs."""

import re

import pytest
from pyspark.sql.functions import col, greatest, lit, spark_partition_id, when

from netlapse.operators import joins, metrics, quality, regions, selection
from netlapse.plans.loading import telemetry_table
from netlapse.queries import models, outages
from tests.builders import at_hour, make_dataframe, region_map, row, ts, values
from tests.comparison import assert_same_rows, run_sql
from tests.plans import explain_plan
from tests.sql_equivalents import SQL_BY_QUERY


def test_time_range_filter_prunes_day_partitions(spark, tmp_path):
    table = telemetry_table(spark, str(tmp_path / "telemetry"))
    table.append(make_dataframe(spark, [row(hour) for hour in (0, 24, 47, 48, 72)]))
    filtered_df = selection.filter_time_range(table.read(with_day=True), ts(25), ts(48))
    assert re.search(
        r"PartitionFilters: [^\]]*>= 2024-03-10[^\]]*<= 2024-03-11",
        explain_plan(filtered_df),
    )
    assert filtered_df.columns == table.read().columns
    assert values(filtered_df, "datetime") == [(at_hour(47),), (at_hour(48),)]


def test_city_masks_balance_skewed_subdivision_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "4")
    cities = [f"Town {i}" for i in range(4000)] + [None] * 2000
    df = make_dataframe(spark, [row(0, city) for city in cities])
    partition_sizes_df = (
        metrics.build_city_masks(df, ["country"]).groupBy(spark_partition_id()).count()
    )
    assert [count for _, count in values(partition_sizes_df)] == pytest.approx(
        [1000] * 4, rel=0.1
    )


def test_region_join_spreads_skewed_subdivision_across_partitions(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.shuffle.partitions", "16")
    df = make_dataframe(spark, [row(i % 50, f"Town {i // 50}") for i in range(4000)])
    matched_df = regions.join_regions(df, region_map(spark, ("XA", "01", None, "1")))
    partition_sizes = [
        count for _, count in values(matched_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 4000
    assert max(partition_sizes) < 4000 / 3


@pytest.mark.parametrize(("limit", "reads"), [(2**20, 1), (0, 2)])
def test_salted_join_spreads_hot_keys(spark, configure, monkeypatch, limit, reads):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.shuffle.partitions", "8")
    df = spark.range(4003).withColumn("key", greatest(col("id") - 3999, lit(0)))
    lookup_df = spark.createDataFrame(
        [(0, 4000), (1, 1), (3, 1), (4, 1)], "key long, count long"
    )
    joined_df = joins.join_salting_hot_keys(df, lookup_df, ["key"], "id")
    assert values(joined_df) == values(df.join(lookup_df, "key"))
    assert (
        max(
            count
            for _, count in values(joined_df.groupBy(spark_partition_id()).count())
        )
        < 2000
    )
    assert explain_plan(joined_df).count(" Range (") == reads


def test_get_latest_rows_splits_large_hour_by_row_count(spark, monkeypatch):
    monkeypatch.setattr(joins, "_ROWS_PER_RANGE", 1000)
    df = make_dataframe(spark, [row(0, f"Town {i}") for i in range(5000)])
    partition_sizes_df = (
        quality.get_latest_rows(df).groupBy(spark_partition_id()).count()
    )
    assert [count for _, count in values(partition_sizes_df)] == pytest.approx(
        [1000] * 5, rel=0.1
    )


def test_get_latest_rows_limits_hours_per_partition(spark):
    latest_df = quality.get_latest_rows(make_dataframe(spark, map(row, range(40))))
    partition_sizes_df = latest_df.groupBy(spark_partition_id()).count()
    assert [count for _, count in values(partition_sizes_df)] == [8] * 5


def test_hot_key_is_aggregated_in_its_input_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "_ROWS_PER_RANGE", 1000)
    city = when(col("id") % 5 > 0, col("id")).alias("city")
    df = spark.range(0, 10_000, 1, 4).select(lit(at_hour(0)).alias("datetime"), city)
    partition_sizes = []

    def count_rows(subset_df, keys):
        partition_sizes.extend(
            count
            for _, count in values(subset_df.groupBy(spark_partition_id()).count())
        )
        return subset_df.groupBy(*keys).count()

    counts_df = joins.reduce_range_partitioned(df, df.columns, "datetime", count_rows)
    assert values(counts_df) == values(df.groupBy(df.columns).count())
    assert sum(partition_sizes) == 10_000
    assert max(partition_sizes) <= 1000


@pytest.mark.parametrize("tasks", [3, 6])
def test_daily_quality_repartitions_by_input_size_before_aggregating(
    spark, monkeypatch, tasks
):
    monkeypatch.setattr(joins, "_ROWS_PER_RANGE", 100)
    df = make_dataframe(spark, [row(0, f"Town {i}") for i in range(100 * tasks)])
    _, range_stage, scan_stage = explain_plan(quality.daily_quality(df)).split(
        " Exchange "
    )
    assert (range_stage.count(" Sort "), range_stage.count("Aggregate")) == (1, 1)
    assert "Aggregate" not in scan_stage
    assert f", {tasks}), REPARTITION_BY_NUM" in scan_stage


def test_worst_cities_daily_uses_partial_window_group_limit(spark, awkward_dir):
    plan = explain_plan(outages.worst_cities_daily(spark, awkward_dir))
    assert re.search("WindowGroupLimit .* 10, Partial", plan)


@pytest.mark.parametrize(
    ("query", "salted_joins"),
    [
        (models.robust_country_rates, 10),
        (models.city_mix_adjusted_rates, 10),
    ],
)
def test_lookup_tables_over_broadcast_limit_use_salted_shuffle_joins(
    spark, awkward_dir, configure, monkeypatch, written_plans, query, salted_joins
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    result = query(spark, awkward_dir)
    plans = "".join([*written_plans, explain_plan(result)])
    assert_same_rows(result, run_sql(SQL_BY_QUERY[query], awkward_dir))
    assert "Broadcast" not in plans
    assert len(re.findall(r"SortMergeJoin \[[^\]]*salt", plans)) == salted_joins

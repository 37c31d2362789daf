"""Check that the scalable operators match naive reference implementations."""

import math
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id
from netlapse.operators import joins
from netlapse.operators.components import connected_components
from netlapse.operators.grid import build_location_timelines
from netlapse.operators.messages import series_revisions
from netlapse.operators.metrics import country_metrics
from netlapse.operators.presence import count_masks, expand_masks, build_hour_masks
from netlapse.sources.scratch import materialize
from tests.builders import at_hour, make_dataframe, message, row, ts, values


def table(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def test_hour_masks_preserve_distinct_timestamps_per_city(spark):
    rng = random.Random(1)
    hours = [*range(-2, 50), 0.25, 23.25, 23.5, 24.5, 1e-7, -ts(0) / 3600 - 0.5]
    pairs = [(rng.choice(hours), rng.choice([None, "", "A", "B"])) for _ in range(300)]
    masks_df = build_hour_masks(
        make_dataframe(spark, [row(*pair) for pair in pairs]), ["city"]
    )
    actual = values(expand_masks(masks_df), "datetime", "city")
    assert len(actual) == len(set(pairs))
    assert set(actual) == {(at_hour(hour), city) for hour, city in pairs}
    assert dict(values(count_masks(masks_df, [], "cities"))) == Counter(
        time for time, _ in actual
    )


@pytest.mark.parametrize("tasks", [1, 7])
def test_means_are_independent_of_row_order(spark, tasks):
    rng = random.Random(5)
    rates = {hour: [rng.randrange(100) / 100 for _ in range(20)] for hour in range(200)}
    df = make_dataframe(
        spark, [row(hour, timeout=rate) for hour in rates for rate in rates[hour]]
    )
    means = values(
        country_metrics(df.repartition(tasks)), "datetime", "proportion_timeout"
    )
    assert means == [(at_hour(hour), math.fsum(rates[hour]) / 20) for hour in rates]


def test_range_join_handles_intervals_of_any_length(spark):
    rng = random.Random(2)
    times = [
        0,
        -1,
        2**14,
        2**25 - 1,
        *(rng.randrange(-(2**26), 2**26) for _ in range(60)),
    ]
    lengths = [
        -1,
        0,
        *(2**bits + offset for bits in range(12, 28) for offset in (-1, 0, 1)),
    ]
    bounds = [(time, time + length) for time in times[:8] for length in lengths]
    bounds += [(time - length, time) for time in times[:8] for length in lengths]
    bounds += [(-(2**63), 2**63 - 1), (None, 5), (5, None)]
    starts, ends = zip(*bounds)
    joined_df = joins.join_intervals(
        table(spark, time=times), table(spark, start=starts, end=ends), col("time")
    )
    assert values(joined_df) == sorted(
        (time, start, end)
        for time in times
        for start, end in bounds[:-2]
        if start <= time <= end
    )


def test_timelines_contain_only_observed_timestamps(spark):
    times = [at_hour(hour) for hour in (-400000, 0, 0.5, 23, 72)]
    timelines_df = build_location_timelines(
        table(spark, country=["XA", "XB"]), table(spark, datetime=times), ["country"]
    )
    assert values(timelines_df) == [
        (time, country) for time in times for country in ("XA", "XB")
    ]


def test_connected_components_handles_long_chains(spark):
    nodes = random.Random(3).sample(range(-500, 500), 90)
    chain = nodes[:80]
    clique = nodes[80:88]
    pair = nodes[88:]
    edges = [
        *zip(chain, chain[1:]),
        *((a, b) for a in clique for b in clique if a < b),
        pair,
    ]
    components_df = connected_components(
        table(spark, low=[*map(min, edges)], high=[*map(max, edges)])
    )
    assert values(components_df) == sorted(
        (node, min(component))
        for component in (chain, clique, pair)
        for node in component
        if node > min(component)
    )


def test_revisions_of_one_point_are_counted_across_slices(spark):
    rng = random.Random(4)
    events = [
        (rng.randrange(3), message_id, rng.choice([1, 1, 5, -9]))
        for message_id in range(200)
    ]
    messages = [
        message(message_id, f"k {value} 7", hour)
        for hour, message_id, value in reversed(events)
    ]
    events.sort()
    deltas = [
        abs(previous[2] - current[2]) for previous, current in zip(events, events[1:])
    ]
    assert values(
        series_revisions(make_dataframe(spark, messages, "topic_messages"), slices=17)
    ) == [("series.live", "k", 200, 1, sum(map(bool, deltas)), 1, max(deltas))]


def test_only_small_file_backed_tables_are_broadcast(spark, monkeypatch):
    materialized_df = materialize(spark.range(100))
    unknown_size_df = spark.range(100)
    assert joins.broadcast_if_small(materialized_df) is not materialized_df
    assert joins.broadcast_if_small(unknown_size_df) is unknown_size_df
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
    assert joins.broadcast_if_small(materialized_df) is materialized_df


def test_salted_join_and_aggregation_spread_hot_key_across_partitions(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.shuffle.partitions", "4")
    skewed_df = table(spark, key=["hot"] * 4000 + ["rare"], id=range(4001))
    lookup_df = table(spark, key=["hot", "unused"], least=[0, 9])
    joined_df = joins.join_salted(skewed_df, lookup_df, ["key"], "id", "left")
    aggregated_df = joins.with_group_aggregates(
        skewed_df, ["key"], "id", least=F.min("id")
    )
    for result_df, expected_rare_value in ((joined_df, None), (aggregated_df, 4000)):
        assert Counter(values(result_df, "key", "least")) == {
            ("hot", 0): 4000,
            ("rare", expected_rare_value): 1,
        }
        assert max(Counter(values(result_df, spark_partition_id())).values()) < 2200

"""Join and partitioning helpers shared by the operators."""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate
from math import ceil
from urllib.parse import unquote

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    sequence,
    try_subtract,
    when,
    xxhash64,
)

from netlapse.functions.times import HOUR, time_bucket
from netlapse.sources.paths import SharedPath
from netlapse.sources.scratch import materialize

MAX_BROADCAST_BYTES = 8 * 2**20

_SALT = "join_salt"
_FREQUENT_KEY_ROWS = 1024
_MAX_DIMENSION_COPIES = 1024

# This many telemetry rows take about 100 MB in a task's hash table.
_ROWS_PER_RANGE = 500_000
# Smaller ranges do not justify the overhead of a separate task and file.
_LEAST_ROWS_PER_RANGE = 20_000
# A writer holds an open file, with its buffers, for each hour of its range.
_MEAN_HOURS_PER_RANGE = 8
_RANGE = "time_range"
_RANGE_SALTS = 2**16
# Hours are counted modulo this value, which bounds the number of counts for any time span.
_HOUR_SLOTS = 1024
# Keys are hashed into this many buckets. A hot key shows up as an oversized bucket.
_KEY_BUCKETS = 1024

# Bucket widths of 2**n seconds: about 4 hours, 18 hours, 3 days, 24 days, a year, and unbounded.
_BUCKET_BITS = (14, 16, 18, 21, 25, 63)


def _is_broadcastable(df: DataFrame, allowance: int = 1) -> bool:
    """Return whether `df` is backed by files whose total size is within the broadcast limit."""
    files = df.inputFiles()
    sizes = (SharedPath(df.sparkSession, unquote(file)).size() for file in files)
    limit = allowance * MAX_BROADCAST_BYTES
    return bool(files) and all(total <= limit for total in accumulate(sizes))


def broadcast_if_small(side: DataFrame, allowance: int = 1) -> DataFrame:
    """Broadcast `side` if its input files are small; otherwise let Spark pick the join strategy.

    The size of `side` must be proportional to that of its input files. `allowance` multiplies
    the limit, for joins where a shuffle would be very expensive.
    """
    return broadcast(side) if _is_broadcastable(side, allowance) else side


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` with an explicit count, so Spark does not coalesce a small input."""
    return df.repartition(get_shuffle_partitions(df), *keys)


def deduplicate_range_partitioned(
    rows: DataFrame, time_column: str, existing: DataFrame | None = None
) -> DataFrame:
    """Return the distinct rows not in `existing`, range-partitioned by `time_column`.

    Each partition holds a few hours, so one shuffle serves both the deduplication and a write
    partitioned by that column. Partitions grow in number rather than in size, and a skewed hour
    is split across several. Only identical rows are guaranteed to share a partition. The input
    is scanned twice: once to count rows per hour and once to shuffle them.
    """
    columns = rows.columns
    flagged = rows.withColumn("is_known", lit(False))
    if existing is not None:
        flagged = flagged.unionByName(existing.withColumn("is_known", lit(True)))
    slot = _hour_slot(time_column)
    slot_counts = dict(flagged.groupBy(slot).count().collect())
    num_partitions = _choose_range_partition_count(rows, sum(slot_counts.values()))
    return (
        _repartition_by_balanced_ranges(
            flagged, columns, slot, slot_counts, num_partitions
        )
        .groupBy(*columns, _RANGE)
        .agg(F.max("is_known").alias("is_known"))
        .where(~col("is_known"))
        .select(*columns)
    )


def reduce_range_partitioned(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    reducer: Callable[[DataFrame, Sequence[str]], DataFrame],
    hot_key_reducer: Callable[[DataFrame, Sequence[str]], DataFrame] | None = None,
) -> DataFrame:
    """Apply `reducer(rows, keys)` after one shuffle into ranges of a few hours of the `time` key.

    `reducer` must group by all the keys it receives. Rows are counted first, so that partitions
    grow in number rather than in size. Hot keys, which have more rows than an average partition,
    are scanned separately and use Spark's default plan, with partial aggregation before the
    shuffle. Window functions have no partial aggregation, so if `reducer` uses one, pass an
    equivalent aggregation as `hot_key_reducer`.
    """
    slot = _hour_slot(time)
    bucket = pmod(xxhash64(*keys), _KEY_BUCKETS)
    bucketed = rows.select(slot.alias("slot"), bucket.alias("bucket"))
    counts = (
        bucketed.groupingSets([["slot"], ["bucket"]], "slot", "bucket")
        .count()
        .collect()
    )
    slot_counts = {row.slot: row["count"] for row in counts if row.bucket is None}
    bucket_counts = {row.bucket: row["count"] for row in counts if row.slot is None}
    total = sum(slot_counts.values())
    num_partitions = _choose_range_partition_count(rows, total)
    rows_per_partition = total / num_partitions
    rows_per_bucket = total / _KEY_BUCKETS
    hot_slots = [
        slot_id for slot_id, count in slot_counts.items() if count > rows_per_partition
    ]
    hot_buckets = [
        bucket_id
        for bucket_id, count in bucket_counts.items()
        if count > rows_per_bucket + rows_per_partition
    ]
    # If either list is empty, this constant-folds to false and Spark prunes the hot-key scan.
    is_hot_key = slot.isin(hot_slots) & bucket.isin(hot_buckets)
    num_partitions = max(num_partitions, ceil(len(slot_counts) / _MEAN_HOURS_PER_RANGE))
    regular_rows = _repartition_by_balanced_ranges(
        rows.where(~is_hot_key), keys, slot, slot_counts, num_partitions
    )
    reduced = reducer(regular_rows, [*keys, _RANGE]).drop(_RANGE)
    return reduced.unionByName(
        (hot_key_reducer or reducer)(rows.where(is_hot_key), keys)
    )


def _hour_slot(time: str) -> Column:
    """Return the hour bucket of `time` modulo `_HOUR_SLOTS`. Null times map to slot 0."""
    return coalesce(pmod(time_bucket(time, HOUR), _HOUR_SLOTS), lit(0))


def _choose_range_partition_count(rows: DataFrame, total: int) -> int:
    """Return enough partitions to hold `total` rows at `_ROWS_PER_RANGE` each.

    Uses more, up to the session's shuffle partition count, while they are not too small.
    """
    preferred_count = min(
        ceil(total / _LEAST_ROWS_PER_RANGE), get_shuffle_partitions(rows)
    )
    return max(ceil(total / _ROWS_PER_RANGE), preferred_count, 1)


def _repartition_by_balanced_ranges(
    rows: DataFrame,
    keys: Sequence[str],
    slot: Column,
    slot_counts: Mapping[int, int],
    num_partitions: int,
) -> DataFrame:
    """Repartition rows into evenly sized ranges, ordered by slot and then by key hash.

    A grouping that includes the added range column needs no further shuffle.
    """
    sizes = np.array([slot_counts.get(slot_id, 0) for slot_id in range(_HOUR_SLOTS)])
    start = lit(sizes.cumsum() - sizes)[slot]
    size = lit(sizes)[slot]
    position = start + size * (pmod(F.hash(*keys), _RANGE_SALTS) / _RANGE_SALTS)
    partition_id = (position * num_partitions / max(sum(slot_counts.values()), 1)).cast(
        "int"
    )
    return rows.withColumn(_RANGE, partition_id).repartitionById(num_partitions, _RANGE)


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Perform a salted inner or left join that tolerates any key skew in `rows`.

    Rows with the same keys are spread across all partitions by their `salt_by` column. A `lookup`
    row is replicated only for the salts that occur with its key, so a rare key costs one copy.
    `rows` is scanned twice.
    """
    salted = _with_salt(rows, salt_by)
    replicated = lookup.join(salted.select(*keys, _SALT).distinct(), list(keys))
    return salted.join(replicated, [*keys, _SALT], how).drop(_SALT)


def join_salting_hot_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Perform an inner join that salts only the hot keys.

    `lookup` must have one row per key, with a `count` that estimates its frequency in `rows`. If
    the hot keys are small enough to broadcast, `rows` is scanned and shuffled once. Otherwise
    this falls back to `join_salted`.
    """
    lookup = materialize(lookup)
    is_hot_key = col("count") > _FREQUENT_KEY_ROWS
    hot_keys = materialize(
        lookup.where(is_hot_key).select(*keys, is_hot_key.alias(_SALT))
    )
    if not _is_broadcastable(hot_keys):
        return join_salted(rows, lookup, keys, salt_by)
    salt = when(col(_SALT), compute_salt(rows, salt_by)).otherwise(0).cast("int")
    salted = rows.join(broadcast(hot_keys), list(keys), "left").withColumn(_SALT, salt)
    max_salt = when(is_hot_key, get_shuffle_partitions(rows) - 1).otherwise(0)
    replicated = lookup.withColumn(_SALT, explode(sequence(lit(0), max_salt)))
    return salted.join(replicated, [*keys, _SALT]).drop(_SALT)


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], sized_like: DataFrame
) -> DataFrame:
    """Join rows with a `salt` column to a lookup whose `salts` column lists each key's salts.

    The lookup is broadcast if its size proxy, `sized_like`, is small. Otherwise its rows are
    replicated once per salt, so that a hot key stays spread across partitions.
    """
    if _is_broadcastable(sized_like):
        return rows.join(broadcast(lookup.drop("salts")), list(keys))
    return rows.join(
        lookup.withColumn("salt", explode("salts")).drop("salts"), [*keys, "salt"]
    )


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], salt_by: str, **aggregates: Column
) -> DataFrame:
    """Add per-group aggregates to each row. Rows with a null key are dropped.

    A window would move each group into one partition. This uses partial aggregation before the
    shuffle and keeps large groups distributed by salting on `salt_by`. `rows` is scanned twice.
    """
    salted = _with_salt(rows, salt_by)
    agg_columns = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    groups = salted.groupBy(*keys).agg(*agg_columns, collect_set(_SALT).alias(_SALT))
    return salted.join(groups.withColumn(_SALT, explode(_SALT)), [*keys, _SALT]).drop(
        _SALT
    )


def compute_salt(rows: DataFrame, *columns: Column | str) -> Column:
    """Return the hash of `columns` modulo the number of shuffle partitions."""
    return pmod(xxhash64(*columns), get_shuffle_partitions(rows))


def _with_salt(rows: DataFrame, salt_by: str) -> DataFrame:
    return rows.withColumn(_SALT, compute_salt(rows, salt_by))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left or anti join, keeping one copy of each join key."""
    right_keys = {key: f"right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def join_dimension(
    rows: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str,
) -> DataFrame:
    """Null-safe join batch or streaming `rows` to a dimension that does not grow with them.

    A dimension too large to broadcast is replicated instead, so that rows with the same keys can
    be spread across partitions by their `salt_by` columns, if any.
    """
    if _is_broadcastable(dimension):
        return join_null_safe(rows, broadcast(dimension), keys, how)
    if not salt_by:
        return join_null_safe(rows, dimension, keys, how)
    num_salts = min(get_shuffle_partitions(rows), _MAX_DIMENSION_COPIES)
    salted = rows.withColumn(_SALT, pmod(xxhash64(*salt_by), num_salts))
    replicated = dimension.withColumn(
        _SALT, explode(sequence(lit(0), lit(num_salts - 1)))
    )
    return join_null_safe(salted, replicated, [*keys, _SALT], how).drop(_SALT)


def join_intervals(
    rows: DataFrame, intervals: DataFrame, epoch_seconds: Column, on: Sequence[str] = ()
) -> DataFrame:
    """Range join each row to the intervals that contain its time and match its `on` columns.

    Intervals have inclusive `start` and `end` bounds in epoch seconds; null or inverted bounds
    match nothing. Each interval uses the smallest bucket width that is at least its length, so it
    spans at most two buckets. Each row then probes one bucket per width, which makes this an
    equi-join instead of a nested loop join.
    """
    length = try_subtract("end", "start")
    candidate_bits = [when(length <= 2**bits, bits) for bits in _BUCKET_BITS[:-1]]

    def to_bucket(time: Column) -> Column:
        return call_function("shiftright", time, col("bits"))

    buckets = sequence(to_bucket(col("start")), to_bucket(col("end")))
    bucketed_intervals = (
        intervals.where(col("start") <= col("end"))
        .withColumn("bits", coalesce(*candidate_bits, lit(_BUCKET_BITS[-1])))
        .withColumn("bucket", explode(buckets))
    )
    return (
        rows.withColumn("bits", explode(lit(list(_BUCKET_BITS))))
        .withColumn("bucket", to_bucket(epoch_seconds))
        .join(broadcast_if_small(bucketed_intervals), [*on, "bits", "bucket"])
        .where(epoch_seconds.between(col("start"), col("end")))
        .drop("bits", "bucket")
    )

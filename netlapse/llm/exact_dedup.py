"""Exact deduplication by a tree merge of sorted digest runs, using only DataFrame operations.

Texts are duplicates if they are identical after removing all ASCII whitespace. Null is treated as
empty, so null, empty and blank texts form one group. Each group keeps the row with the most code
points, breaking ties by smallest ID, nulls last. Empty input produces empty output.
"""

import math
from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    coalesce,
    col,
    isnull,
    lit,
    pmod,
    regexp_replace,
    sha2,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
)

from netlapse.errors import InputError
from netlapse.llm.corpus import (
    WHITESPACE_PATTERN,
    select_texts_with_row_struct,
    select_texts,
)
from netlapse.operators.joins import broadcast_if_small, join_null_safe, join_salted
from netlapse.sources.scratch import materialize, materialize_step

FAN_IN = 4

# Composite row key. It is unique except for rows with the same ID and the same text.
_ROW_KEY_COLUMNS = ("doc_id", "row_hash")


def find_exact_duplicates(
    documents: DataFrame, fan_in: int = FAN_IN, digest_bits: int = 64
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each input row.

    The first merge finds candidate duplicates by short digest. The second merge groups candidates
    by their full normalised text, so hash collisions cannot cause false matches. Rows with the
    same ID and text are all counted and get the same result.

    Args:
        fan_in: Number of runs merged into one at the first level; see `subtree_sizes`.
        digest_bits: Digest length. Fewer bits only increase the number of texts to compare.
    """
    decisions = _compute_dedup_decisions(documents, fan_in, digest_bits)
    return decisions.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(documents: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Keep exactly one row per group of duplicate texts, preserving all columns."""
    duplicates = _compute_dedup_decisions(documents, fan_in, 64).where(
        col("group_size") > 1
    )
    duplicates = materialize(duplicates.select(*_ROW_KEY_COLUMNS, "kept").distinct())
    rows = select_texts_with_row_struct(documents).select("doc_id", _row_hash(), "row")
    unique_rows = join_null_safe(
        rows, broadcast_if_small(duplicates), _ROW_KEY_COLUMNS, "left_anti"
    )
    canonical_rows = join_null_safe(
        rows, broadcast_if_small(duplicates.where("kept")), _ROW_KEY_COLUMNS
    ).drop("kept")
    return unique_rows.union(
        canonical_rows.dropDuplicates(list(_ROW_KEY_COLUMNS))
    ).select("row.*")


def subtree_sizes(runs: int, fan_in: int) -> list[int]:
    """Return the number of runs each merge tree node covers, initially and after each shuffle.

    The first merge has a small fan-in because a run may still consist of one repeated key. After
    that, keys are unique within a run, so the fan-in can grow by a factor of `fan_in` per level.
    Each level costs a shuffle, and this keeps the tree shallow: by default, four levels for a
    million runs.
    """
    sizes = [1, fan_in]
    while sizes[-1] < runs:
        sizes.append(sizes[-1] * min(fan_in ** len(sizes), math.ceil(runs / sizes[-1])))
    return sizes


def merge_runs(
    entries: DataFrame,
    keys: Sequence[str],
    runs: int,
    fan_in: int,
    **aggregations: Callable[[str], Column],
) -> DataFrame:
    """Merge numbered runs into one row per key, aggregating values at every level.

    In shuffle `r`, nodes whose numbers differ only in digit `r` repartition their entries by that
    digit of `digest`. Each node sorts its input into one run and aggregates by key. Every digest is
    thus reduced along a binomial tree, with the roots spread across nodes. No task holds more than
    a few runs of data, and skewed keys shrink at each level. For plain counts, Spark uses hash
    aggregation and skips the sort.
    """

    def digit_value(column: str, place: int, next_place: int) -> Column:
        return pmod(column, next_place) - pmod(column, place)

    sizes = subtree_sizes(runs, fan_in)
    for level in pairwise(sizes):
        target_run = (
            col("run") - digit_value("run", *level) + digit_value("digest", *level)
        )
        entries = (
            entries.withColumn("run", target_run.cast("int"))
            .repartitionById(sizes[-1], "run")
            .sortWithinPartitions(*keys, "run")
            .groupBy(*keys, "run")
            .agg(*(agg_fn(name).alias(name) for name, agg_fn in aggregations.items()))
        )
    return entries.drop("run")


def _row_hash() -> Column:
    return xxhash64("text").alias("row_hash")


def _normalised_text() -> Column:
    return regexp_replace("text", f"{WHITESPACE_PATTERN}+", "").alias("normalised")


def _dedup_rank() -> Column:
    """Return a sort key whose minimum identifies the row to keep in a duplicate group."""
    negated_length = -col("code_points")
    id_is_null = isnull("doc_id")
    return struct(
        negated_length.alias("shortness"),
        id_is_null.alias("nameless"),
        *_ROW_KEY_COLUMNS,
    )


def _compute_dedup_decisions(
    documents: DataFrame, fan_in: int, digest_bits: int
) -> DataFrame:
    if fan_in < 2 or not 1 <= digest_bits <= 64:
        raise InputError("a merge needs at least two runs, and digests of 1 to 64 bits")
    rows = select_texts(documents)

    def compute() -> DataFrame:
        entries = materialize(
            rows.select("*", _normalised_text()).select(
                "doc_id",
                _row_hash(),
                spark_partition_id().alias("run"),
                shiftrightunsigned(xxhash64("normalised"), 64 - digest_bits).alias(
                    "digest"
                ),
                sha2("normalised", 256).alias("text_sha256"),
                char_length("text").alias("code_points"),
                lit(1).cast("long").alias("group_size"),
            )
        )
        runs = (entries.agg(F.max("run")).first()[0] or 0) + 1
        digest_counts = merge_runs(entries, ["digest"], runs, fan_in, group_size=F.sum)
        duplicate_digests = digest_counts.where(col("group_size") > 1).select("digest")
        candidates = materialize(
            join_salted(entries, duplicate_digests, ["digest"], "doc_id")
            .groupBy(*_ROW_KEY_COLUMNS, "digest", "code_points")
            .agg(F.min("run").alias("run"))
        )
        groups = _verify_duplicate_groups(rows, candidates, runs, fan_in)
        best_rank = coalesce("best", _dedup_rank())
        return join_null_safe(
            entries.drop("group_size"), groups, _ROW_KEY_COLUMNS, "left"
        ).select(
            *_ROW_KEY_COLUMNS,
            best_rank["doc_id"].alias("keep_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            best_rank.eqNullSafe(_dedup_rank()).alias("kept"),
            "text_sha256",
        )

    return materialize_step(compute)


def _verify_duplicate_groups(
    rows: DataFrame, candidates: DataFrame, runs: int, fan_in: int
) -> DataFrame:
    """Group candidates by normalised text and return each row's `best` rank and `group_size`."""
    candidate_texts = join_null_safe(
        rows.select("*", _row_hash()), broadcast_if_small(candidates), _ROW_KEY_COLUMNS
    )
    entries = materialize(
        candidate_texts.select(
            *_ROW_KEY_COLUMNS,
            "run",
            "digest",
            _normalised_text(),
            _dedup_rank().alias("best"),
        )
    )
    groups = merge_runs(
        entries.withColumn("group_size", lit(1)),
        ["digest", "normalised"],
        runs,
        fan_in,
        best=F.min,
        group_size=F.sum,
    )
    members = entries.select(
        *_ROW_KEY_COLUMNS, "digest", col("normalised").alias("own")
    )
    return (
        join_salted(members, groups, ["digest"], "doc_id")
        .where(col("own") == col("normalised"))
        .select(*_ROW_KEY_COLUMNS, "best", "group_size")
        .distinct()
    )

"""Tests for exact deduplication, checked against grouping directly by text."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when, xxhash64

from netlapse.llm import exact_dedup, queries
from tests.builders import values
from tests.comparison import assert_same_rows, run_sql
from tests.llm.documents import make_documents, words_of
from tests.plans import explain_plan


def expected_dedup_rows(texts):
    normalized_texts = ["".join(words_of(text)) for text in texts]
    for doc_id, normalized in enumerate(normalized_texts):
        group = [
            member_id
            for member_id, other in enumerate(normalized_texts)
            if other == normalized
        ]
        keep_id = min(group, key=lambda member_id: -len(texts[member_id] or ""))
        digest = hashlib.sha256(normalized.encode()).hexdigest()
        yield doc_id, keep_id, len(group), doc_id == keep_id, digest


@pytest.mark.parametrize(
    ("partitions", "fan_in", "digest_bits"),
    [(1, 4, 64), (7, 2, 64), (19, 2, 64), (5, 3, 2)],
)
def test_groups_are_correct_for_any_merge_tree_despite_hash_collisions(
    spark, partitions, fan_in, digest_bits
):
    rng = random.Random(partitions)
    texts = [
        "".join(rng.choices("aA😀  \n\x0b", k=rng.randint(0, 4))) for _ in range(300)
    ]
    df = make_documents(spark, [*texts, None], partitions)
    result_df = exact_dedup.find_exact_duplicates(df, fan_in, digest_bits)
    assert values(result_df) == [*expected_dedup_rows([*texts, None])]


@pytest.mark.parametrize(
    ("runs", "sizes"),
    [
        (1, [1, 4]),
        (17, [1, 4, 20]),
        (211, [1, 4, 64, 256]),
        (10**6, [1, 4, 64, 4096, 1_003_520]),
    ],
)
def test_merge_tree_is_shallow_with_node_count_close_to_run_count(runs, sizes):
    assert exact_dedup.subtree_sizes(runs, fan_in=4) == sizes


def test_merge_runs_partially_aggregates_skewed_key(spark):
    digest = (
        when(col("id") % 3 == 0, 7).otherwise(F.abs(xxhash64("id"))).alias("digest")
    )
    entries = spark.range(0, 9000, 1, 9).select(
        digest, spark_partition_id().alias("run"), lit(1).alias("rows")
    )
    merged_df = exact_dedup.merge_runs(
        entries, ["digest"], runs=9, fan_in=3, rows=F.sum
    )
    partition_counts = merged_df.groupBy(spark_partition_id()).count()
    assert explain_plan(merged_df).count("Exchange") == 2
    assert values(merged_df.where("rows > 1")) == [(7, 3000)]
    assert [count for _, count in values(partition_counts)] == pytest.approx(
        [667] * 9, rel=0.15
    )


def test_handles_edge_case_rows(odd):
    assert values(exact_dedup.find_exact_duplicates(odd).drop("text_sha256")) == [
        (None, None, 1, True),
        (None, 3, 4, False),
        (-(2**63), -(2**63), 1, True),
        (1, 3, 4, False),
        (2, 3, 4, False),
        (3, 3, 4, True),
        *[(4, 4, 2, True)] * 2,
        *[(5, 5, 1, True)] * 2,
        (6, 6, 1, True),
        (2**63 - 1, 2**63 - 1, 1, True),
    ]


def test_keeps_exactly_one_row_per_group(spark, without_broadcasts):
    rows = [
        (None, "a "),
        (9, " a"),
        (1, "b "),
        (1, " b"),
        (None, "c"),
        (None, "c"),
        (2, "d"),
    ]
    deduplicated = values(
        exact_dedup.drop_exact_duplicates(make_documents(spark, rows)), "doc_id", "text"
    )
    assert [(doc_id, text.strip()) for doc_id, text in deduplicated] == [
        (None, "c"),
        (1, "b"),
        (2, "d"),
        (9, "a"),
    ]


def test_handles_empty_input(nothing):
    assert values(exact_dedup.find_exact_duplicates(nothing)) == []


def test_matches_sql_on_sample_tables_without_python_udfs(
    spark, sample_dir, written_plans
):
    expected = run_sql(queries.EXACT_DUPLICATE_GROUPS_SQL, sample_dir)
    assert_same_rows(queries.exact_duplicate_groups(spark, sample_dir), expected)
    assert not any(
        name in "".join(written_plans) for name in ("Python", "Arrow", "Pandas", "RDD")
    )

"""Find regions with similar time series, which may indicate shared infrastructure.

A self-join on time would emit every pair of regions at every timestamp. Instead, regions are hashed
into blocks, and each task compares two blocks as matrices and emits only the qualifying pairs.
The functions that run in tasks are closures, so executors need only NumPy and pandas.
"""

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
)

from netlapse.conventions import FAILURE_RATE_THRESHOLD
from netlapse.functions.times import to_epoch
from netlapse.operators.components import connected_components, symmetrise_edges
from netlapse.operators.locations import region_universe
from netlapse.operators.metrics import region_timeouts
from netlapse.sources.scratch import materialize

BLOCK_REGIONS = 64

# Takes two region-by-timestamp matrices, with NaN for missing rates. For each (left, right) region
# pair, returns the number of shared timestamps and a score. A NaN score rejects the pair.
Scorer = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def _find_similar_region_pairs(
    rates: DataFrame, region_map: DataFrame, scorer: Scorer, block_regions: int
) -> DataFrame:
    """Return `(low, high, shared_count, score)` for each region pair that the scorer accepts."""

    def compare_blocks(block_pair: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        matrix = pdf.pivot(index=["block", "region_id"], columns="ts", values="rate")
        block_ids, region_ids = (
            matrix.index.get_level_values(level).to_numpy() for level in (0, 1)
        )
        left_mask = block_ids == block_pair[0]
        right_mask = block_ids == block_pair[1]
        shared_count, score = scorer(
            matrix.to_numpy()[left_mask], matrix.to_numpy()[right_mask]
        )
        left_ids, right_ids = np.meshgrid(
            region_ids[left_mask], region_ids[right_mask], indexing="ij"
        )
        pair_mask = ~np.isnan(score) & (
            (left_ids < right_ids) | (block_pair[0] != block_pair[1])
        )
        return pd.DataFrame(
            {
                "low": np.minimum(left_ids, right_ids)[pair_mask],
                "high": np.maximum(left_ids, right_ids)[pair_mask],
                "shared_count": shared_count[pair_mask].astype("int64"),
                "score": score[pair_mask],
            }
        )

    num_blocks = max(1, math.ceil(region_universe(region_map).count() / block_regions))
    group_keys = {
        "first": least("block", "partner"),
        "second": greatest("block", "partner"),
    }
    return (
        rates.select("region_id", to_epoch("datetime").alias("ts"), "rate")
        .withColumn("block", pmod(F.hash("region_id"), num_blocks))
        .withColumn("partner", explode(sequence(lit(0), lit(num_blocks - 1))))
        .withColumns(group_keys)
        .drop("partner")
        .groupBy(*group_keys)
        .applyInPandas(
            compare_blocks, "low BIGINT, high BIGINT, shared_count BIGINT, score DOUBLE"
        )
    )


def timeout_correlations(
    telemetry: DataFrame,
    region_map: DataFrame,
    min_shared: int = 24,
    min_correlation: float = 0.5,
    block_regions: int = BLOCK_REGIONS,
) -> DataFrame:
    """Find region pairs whose timeout rates are correlated over their shared timestamps."""

    def subtract_mean(values: np.ndarray, shared_mask: np.ndarray) -> np.ndarray:
        # Subtract the minimum shared value first so that a constant series becomes exactly zero.
        minimum = np.where(shared_mask, values, np.inf).min(axis=1, keepdims=True)
        shifted = np.where(shared_mask, values - minimum, 0.0)
        mean = shifted.sum(axis=1, keepdims=True) / shared_mask.sum(
            axis=1, keepdims=True
        )
        return np.where(shared_mask, shifted - mean, 0.0)

    def score_pearson(
        left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        shared_count, score = np.zeros((2, len(left), len(right)))
        with np.errstate(divide="ignore", invalid="ignore"):
            for index, series in enumerate(left):
                shared_mask = ~np.isnan(series) & ~np.isnan(right)
                x, y = subtract_mean(series, shared_mask), subtract_mean(
                    right, shared_mask
                )
                shared_count[index] = shared_mask.sum(axis=1)
                norm_product = np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
                score[index] = (x * y).sum(axis=1) / norm_product
        accepted = (shared_count >= min_shared) & (score >= min_correlation)
        return shared_count, np.where(accepted, np.minimum(score, 1.0), np.nan)

    rates = region_timeouts(telemetry, region_map)
    pairs = _find_similar_region_pairs(rates, region_map, score_pearson, block_regions)
    return pairs.toDF("region_a", "region_b", "shared_count", "correlation")


def co_failing_groups(
    telemetry: DataFrame,
    region_map: DataFrame,
    failure_threshold: float = FAILURE_RATE_THRESHOLD,
    min_shared: int = 3,
    min_jaccard: float = 1 / 3,
    block_regions: int = BLOCK_REGIONS,
) -> DataFrame:
    """Group all regions with at least one failure into connected components by shared failures.

    Two regions are connected by an edge if they share at least `min_shared` failure timestamps and
    the Jaccard similarity of their failure timestamps is at least `min_jaccard`.
    """

    def score_jaccard(
        left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        left, right = (
            (~np.isnan(matrix)).astype("float64") for matrix in (left, right)
        )
        shared_count = left @ right.T
        jaccard = shared_count / (
            left.sum(axis=1)[:, None] + right.sum(axis=1) - shared_count
        )
        return shared_count, np.where(
            (shared_count >= min_shared) & (jaccard >= min_jaccard), jaccard, np.nan
        )

    rates = region_timeouts(telemetry, region_map)
    failures = materialize(rates.where(col("rate") >= failure_threshold))
    edges = materialize(
        _find_similar_region_pairs(failures, region_map, score_jaccard, block_regions)
    )
    degrees = (
        symmetrise_edges(edges).groupBy("node").agg(count("*").alias("link_count"))
    )
    return (
        failures.groupBy(col("region_id").alias("node"))
        .agg(count("*").alias("failing_count"))
        .join(degrees, "node", "left")
        .join(connected_components(edges.select("low", "high")), "node", "left")
        .withColumn("group_id", coalesce("component", "node"))
        .select(
            col("node").alias("region_id"),
            "group_id",
            count("*").over(Window.partitionBy("group_id")).alias("group_size"),
            "failing_count",
            coalesce("link_count", lit(0)).alias("link_count"),
        )
    )

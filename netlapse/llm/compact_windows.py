"""Compact windows over a batch of token sequences, and related interval operations.

For a given hash function, the Cartesian tree of a sequence has the minimum hash at its root and the
tokens on either side in its subtrees. A node spanning tokens `left` to `right` represents every
subsequence in that span that contains the node's token, since they all have that token as their
min-hash. Only nodes spanning at least `width` tokens are needed, about two per `width` tokens.
See Peng, Wang and Deng, "Near-Duplicate Sequence Search at Scale for Large Language Model
Memorization Evaluation" (2023).
"""

from typing import NamedTuple

import numpy as np

from netlapse.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    count_covering_intervals,
    mix64,
    run_start_mask,
)

_LOW_32_BITS_MASK = np.uint64(2**32 - 1)

# An odd multiplier and its inverse modulo 2**32, used to hash positions reversibly.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 2**32)


class CompactWindows(NamedTuple):
    """Cartesian tree nodes, with positions relative to the whole batch.

    All subsequences of `width` tokens that start from `first` to `last` have the token at `centre`
    as their min-hash. `signature` identifies that token and the hash function.
    """

    signature: np.ndarray
    first: np.ndarray
    centre: np.ndarray
    last: np.ndarray


def build_compact_windows(
    tokens: Ragged, width: int, hash_count: int
) -> CompactWindows:
    """Build compact windows that cover each start position exactly once per hash function."""
    # Break ties between equal tokens pseudo-randomly to keep the tree shallow for repetitive text.
    tie_breakers = (
        np.arange(len(tokens.values), dtype=np.uint64) * _HASH_MULTIPLIER
        & _LOW_32_BITS_MASK
    )
    windows_per_hash = []
    for seed in (
        mix64(np.arange(1, hash_count + 1, dtype=np.uint64) * GOLDEN_RATIO_64) | 1
    ):
        priorities = tokens.values * seed & ~_LOW_32_BITS_MASK | tie_breakers
        left, centre, right = _find_wide_nodes(priorities, tokens.offsets, width)
        first = np.maximum(left, centre - width + 1)
        last = np.minimum(centre, right - width + 1)
        windows_per_hash.append(
            (mix64(tokens.values[centre] + seed), first, centre, last)
        )
    return CompactWindows(*map(np.concatenate, zip(*windows_per_hash)))


def _find_wide_nodes(
    priorities: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Find `left`, `centre` and `right` of nodes spanning `width` or more tokens, breadth-first."""
    priorities = np.append(priorities, np.uint64(0))
    # Keep spans in descending order so `reduceat` skips the gaps between them.
    spans = np.column_stack([offsets[:-1], offsets[1:]])[::-1]
    nodes = [np.empty((3, 0), np.int64)]
    while len(spans := spans[spans[:, 1] - spans[:, 0] >= width]):
        minima = np.minimum.reduceat(priorities, spans.ravel())[::2]
        start = spans[:, 0]
        centre = (minima * _HASH_MULTIPLIER_INVERSE & _LOW_32_BITS_MASK).view(np.int64)
        end = spans[:, 1]
        nodes.append(np.stack([start, centre, end - 1]))
        spans = np.column_stack([centre + 1, end, start, centre]).reshape(-1, 2)
    return np.concatenate(nodes, axis=1)


def find_interval_overlaps(
    first: np.ndarray, last: np.ndarray, min_depth: int, *keys: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Find the maximal ranges covered by at least `min_depth` closed intervals with equal keys.

    Returns the first and last position of each range, followed by its keys.
    """
    positions, keys = np.concatenate([first, last + 1]), [
        np.tile(key, 2) for key in keys
    ]
    order = np.lexsort([positions, *keys])
    meets_min_depth = np.cumsum(np.where(order < len(first), 1, -1)) >= min_depth
    boundaries = order[np.flatnonzero(np.diff(meets_min_depth, prepend=False))]
    starts, ends = boundaries[::2], boundaries[1::2]
    non_empty = positions[starts] < positions[ends]
    return (
        positions[starts[non_empty]],
        positions[ends[non_empty]] - 1,
        *(key[starts[non_empty]] for key in keys),
    )


def sliding_jaccard(left: np.ndarray, right: np.ndarray, width: int) -> np.ndarray:
    """Return the exact Jaccard similarity for each sliding window of `width` 32-bit tokens."""
    union_sizes = sliding_distinct_counts([left, right], width)
    return (
        sliding_distinct_counts([left], width)
        + sliding_distinct_counts([right], width)
        - union_sizes
    ) / union_sizes


def sliding_distinct_counts(sequences: list[np.ndarray], width: int) -> np.ndarray:
    """Count distinct tokens in each sliding window of `width` positions across aligned sequences.

    A token is counted in the windows that contain it but not its previous occurrence.
    """
    size = len(sequences[0])
    indices = np.arange(size, dtype=np.uint64)
    entries = np.concatenate(
        [tokens.astype(np.uint64) << 32 | indices for tokens in sequences]
    )
    entries.sort()
    position = (entries & _LOW_32_BITS_MASK).view(np.int64)
    after_previous = np.where(
        run_start_mask(entries >> 32), 0, np.roll(position, 1) + 1
    )
    return count_covering_intervals(
        np.maximum(position - width + 1, after_previous), position + 1, size
    )

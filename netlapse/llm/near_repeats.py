"""Exact similarity search for spans that are near-duplicates of a span in an earlier document.

A run is a row with the `tokens` of consecutive spans of one document, the first at `start`.

1. Prefix filter: a match must contain one of a span's rarest tokens, so only those become probes.
2. Probes are paired with all earlier contexts that contain their token (the candidates), in tiles
   of bounded size. Identical contexts are deduplicated.
3. Candidates are compared earliest first, at every offset, until one matches or none is left.
"""

from collections.abc import Iterator
from functools import partial
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from netlapse.llm.arrays import (
    Ragged,
    count_covering_intervals,
    concat_ranges,
    release_memory,
    prefix_sums,
)
from netlapse.operators.joins import (
    broadcast_if_small,
    join_salting_hot_keys,
    get_shuffle_partitions,
    repartition_by_keys,
)
from netlapse.sources.scratch import materialize

if TYPE_CHECKING:
    from netlapse.llm.passages import PassageSettings

# Start positions per page. All starts of a run fall within one page.
PAGE = 256

_TILE_PROBES, _TILE_HOLDERS = 256, 4096
_BUCKETS_PER_TASK = 8

# Approximate number of matrix elements a task holds in memory at a time.
_CELLS = 2**19

_PROBES = "doc_id long, text_crc32 long, start long, token long, count long, tokens binary, open binary"
_MATCH_COLUMNS = ("doc_id", "text_crc32", "start", "end", "source_id")


def near_repeats(
    query_runs: DataFrame,
    source_runs: DataFrame,
    known_passages: DataFrame,
    settings: "PassageSettings",
) -> DataFrame:
    """Find matches for the spans in `query_runs` that add to `known_passages`, in the same schema.

    `source_runs` must include the query spans. It also needs a `fewest` column: the minimum number
    of distinct tokens in any span of the run.
    """
    exploded_tokens = posexplode("tokens").alias("place", "token")
    postings = source_runs.select("doc_id", "start", "fewest", exploded_tokens)
    runs = _with_known_passages(
        _with_earlier_occurrences(query_runs, postings), known_passages, settings
    )
    probes = materialize(
        runs.mapInArrow(partial(_iter_probe_batches, settings), _PROBES)
    )
    probe_tokens = materialize(
        probes.groupBy("token").agg(
            ceil(count("*") / _TILE_PROBES).alias("salts"),
            ceil(F.max("count") / _TILE_HOLDERS).alias("parts"),
        )
    )
    hits = postings.drop("fewest").join(broadcast_if_small(probe_tokens), "token")

    def explode_range(count_col: str) -> Column:
        return explode(sequence(lit(0).cast("long"), col(count_col) - 1))

    context_start = greatest(col("place") - settings.width + 1, lit(0))
    context = F.slice(
        "tokens", context_start + 1, col("place") + settings.width - context_start
    )
    candidates = (
        source_runs.join(hits, ["doc_id", "start"])
        .groupBy("token", "salts", "parts", context.alias("tokens"))
        .agg(F.min("doc_id").alias("doc_id"), F.max("fewest").alias("fewest"))
        .select("*", explode_range("salts").alias("salt"))
        .withColumn("part", pmod(xxhash64("tokens"), "parts"))
    )
    probes = (
        probes.join(broadcast_if_small(probe_tokens), "token")
        .select("*", explode_range("parts").alias("part"))
        .withColumn("salt", pmod(xxhash64("doc_id", "start"), "salts"))
    )

    def search_bucket(probes: pa.Table, candidates: pa.Table) -> pa.Table:
        return _find_earliest_matches(probes, candidates, settings)

    schema = ", ".join(f"{name} long" for name in _MATCH_COLUMNS)
    return (
        _group_by_tile_bucket(probes)
        .cogroup(_group_by_tile_bucket(candidates))
        .applyInArrow(search_bucket, schema)
    )


def _with_earlier_occurrences(runs: DataFrame, postings: DataFrame) -> DataFrame:
    """Add `earlier`: `place`, `count` and `fewest` for each token seen in an earlier document."""
    token_stats = postings.groupBy("token").agg(
        count("*").alias("count"),
        F.min("doc_id").alias("first_id"),
        F.min("fewest").alias("fewest"),
    )
    tokens = runs.select(
        "doc_id", "start", posexplode("tokens").alias("place", "token")
    )
    earlier_occurrences = (
        join_salting_hot_keys(
            tokens, token_stats.where(col("count") > 1), ["token"], "doc_id"
        )
        .where(col("first_id") < col("doc_id"))
        # A run's tokens are spread across tasks, so map-side aggregation would save little.
        .repartition("doc_id", "start")
        .groupBy("doc_id", "start")
        .agg(collect_list(struct("place", "count", "fewest")).alias("earlier"))
    )
    return runs.select("doc_id", "text_crc32", "start", "tokens").join(
        earlier_occurrences, ["doc_id", "start"]
    )


def _with_known_passages(
    runs: DataFrame, known_passages: DataFrame, settings: "PassageSettings"
) -> DataFrame:
    """Add `known`: the passages that overlap the words of each run's page."""
    first_page = floor((col("start") - settings.min_words + 1) / PAGE)
    pages = sequence(first_page, floor((col("end") - 1) / PAGE))
    passages_by_page = (
        known_passages.withColumn("page", explode(pages))
        .groupBy("doc_id", "page")
        .agg(collect_list(struct("start", "end")).alias("known"))
    )
    paged_runs = runs.withColumn("page", floor(col("start") / PAGE))
    return paged_runs.join(passages_by_page, ["doc_id", "page"], "left")


def _group_by_tile_bucket(rows: DataFrame) -> GroupedData:
    rows = rows.withColumn("tile", xxhash64("token", "salt", "part"))
    rows = rows.drop("token", "count", "salt", "salts", "part", "parts")
    bucket = pmod("tile", lit(_BUCKETS_PER_TASK * get_shuffle_partitions(rows)))
    return repartition_by_keys(rows.withColumn("bucket", bucket), "bucket").groupBy(
        "bucket"
    )


def _list_column_to_ragged(
    column: pa.Array | pa.ChunkedArray, field: str | None = None
) -> Ragged:
    """Convert a list column, or one field of its structs, to `Ragged`. Null lists become empty."""
    values = pc.list_flatten(column)
    values = pc.struct_field(values, field) if field else values
    lengths = pc.list_value_length(column).fill_null(0)
    return Ragged.with_lengths(values.to_numpy(), lengths.to_numpy())


def _iter_probe_batches(
    settings: "PassageSettings", batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunk_size = max(_CELLS // (PAGE * settings.width), 1)
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            if len(probes := _build_probes(batch.slice(start, chunk_size), settings)):
                yield probes


def _build_probes(runs: pa.RecordBatch, settings: "PassageSettings") -> pa.RecordBatch:
    """Build one probe for each token occurrence to look up.

    `tokens` is the surrounding context. `open` is the distinct token count of the span at each
    start, or 0 if the probe does not search for that span.
    """
    width = settings.width
    tokens = _list_column_to_ragged(runs["tokens"])
    positions = _list_column_to_ragged(runs["earlier"], "place")
    frequency, min_set_size = np.zeros((2, len(tokens.values)), np.int64)
    preceded = positions.values + tokens.offsets[positions.row_of_each_value()]
    frequency[preceded] = _list_column_to_ragged(runs["earlier"], "count").values
    min_set_size[preceded] = _list_column_to_ragged(runs["earlier"], "fewest").values

    starts = _find_candidate_starts(runs, tokens, np.sort(preceded), settings)
    token_idx = starts[:, None] + np.arange(width)
    token_idx = starts[:, None] + np.lexsort(
        (tokens.values[token_idx], frequency[token_idx])
    )
    is_first = np.ones(token_idx.shape, bool)
    is_first[:, 1:] = (
        tokens.values[token_idx[:, 1:]] != tokens.values[token_idx[:, :-1]]
    )
    # If a token is the rarest shared one, the overlap is limited to it and those sorted after it.
    set_size = is_first.sum(axis=1, keepdims=True)
    max_overlap = set_size - is_first.cumsum(axis=1) + 1
    max_similarity = max_overlap / (
        set_size + np.maximum(min_set_size[token_idx] - max_overlap, 0)
    )
    span_idx, rank = np.nonzero(
        is_first & (frequency[token_idx] > 0) & (max_similarity >= settings.threshold)
    )

    centres, probe_idx = np.unique(token_idx[span_idx, rank], return_inverse=True)
    context_start = centres - width + 1
    row = tokens.row_at(centres)
    open_sizes = np.zeros((len(centres), width), np.uint16)
    open_sizes[probe_idx, starts[span_idx] - context_start[probe_idx]] = set_size[
        span_idx, 0
    ]
    contexts = tokens.values.take(
        context_start[:, None] + np.arange(2 * width - 1), mode="clip"
    )

    def pack_rows(matrix: np.ndarray) -> pa.Array:
        return Ragged(
            matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
        ).to_binary()

    return pa.record_batch(
        {
            "doc_id": runs["doc_id"].take(row),
            "text_crc32": runs["text_crc32"].take(row),
            "start": runs["start"].to_numpy()[row]
            + context_start
            - tokens.offsets[row],
            "token": tokens.values[centres],
            "count": frequency[centres],
            "tokens": pack_rows(contexts),
            "open": pack_rows(open_sizes),
        }
    )


def _find_candidate_starts(
    runs: pa.RecordBatch,
    tokens: Ragged,
    preceded: np.ndarray,
    settings: "PassageSettings",
) -> np.ndarray:
    """Return the start positions whose match could include a word outside the known passages.

    A match is trimmed to its shared tokens, so it lies between the span's first and last tokens
    seen in an earlier document (`preceded`). This prunes spans at the boundaries of a frequent
    passage without comparing its occurrences.
    """
    starts = concat_ranges(tokens.offsets[:-1], tokens.lengths - settings.width + 1)
    first, end = np.searchsorted(preceded, [starts, starts + settings.width])
    starts, first, end = (array[first < end] for array in (starts, first, end))

    extra_words = settings.shingle_words - 1
    word_offsets = prefix_sums(tokens.lengths + extra_words)

    def to_word_positions(field: str) -> np.ndarray:
        bounds = _list_column_to_ragged(runs["known"], field)
        row = bounds.row_of_each_value()
        offset_in_run = bounds.values - runs["start"].to_numpy()[row]
        return word_offsets[row] + offset_in_run.clip(
            0, tokens.lengths[row] + extra_words
        )

    is_uncovered = (
        count_covering_intervals(
            to_word_positions("start"), to_word_positions("end"), word_offsets[-1]
        )
        == 0
    )
    uncovered_before = prefix_sums(is_uncovered)
    shift = tokens.row_at(starts) * extra_words
    return starts[
        uncovered_before[preceded[end - 1] + shift + extra_words + 1]
        > uncovered_before[preceded[first] + shift]
    ]


def _find_earliest_matches(
    probes: pa.Table, candidates: pa.Table, settings: "PassageSettings"
) -> pa.Table:
    """Match each query span to the earliest similar candidate in its tile, if there is one."""
    release_memory()
    width = settings.width
    context_idx = np.arange(2 * settings.width - 1)
    probe_contexts = Ragged.of(probes["tokens"], np.int64).values.reshape(
        -1, len(context_idx)
    )
    set_sizes = Ragged.of(probes["open"], np.uint16).values.reshape(-1, width)
    is_open = set_sizes > 0
    doc_id, checksum, context_start = (
        probes[name].to_numpy() for name in _MATCH_COLUMNS[:3]
    )
    candidates = candidates.append_column(
        "content", _list_column_to_ragged(candidates["tokens"]).to_binary()
    ).drop("tokens")
    candidates = candidates.sort_by(
        [(name, "ascending") for name in ("tile", "doc_id", "content")]
    )
    contexts = Ragged.of(candidates["content"], np.int64)
    source_id = candidates["doc_id"].to_numpy()
    cursor, tile_end = (
        np.searchsorted(candidates["tile"].to_numpy(), probes["tile"].to_numpy(), side)
        for side in ("left", "right")
    )
    min_set_size = candidates["fewest"].to_numpy()
    is_first = _first_occurrence_mask(probe_contexts)

    def split_into_chunks(rows: np.ndarray) -> list[np.ndarray]:
        chunk_size = max(_CELLS // len(context_idx) ** 2, 1)
        return np.split(rows, range(chunk_size, len(rows), chunk_size))

    def get_current_candidates(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the context at each cursor, padded with its last token, and a full-span mask."""
        begin = contexts.offsets[cursor[rows], None]
        stop = contexts.offsets[cursor[rows] + 1, None]
        positions = begin + context_idx
        return (
            contexts.values[np.minimum(positions, stop - 1)],
            positions[:, width - 1 :] < stop,
        )

    def count_per_span(mask: np.ndarray) -> np.ndarray:
        totals = mask.cumsum(axis=1)
        return totals[:, width - 1 :] - totals[:, :width] + mask[:, :width]

    def filter_by_upper_bound(rows: np.ndarray) -> np.ndarray:
        """Keep the probes that could match if all of the candidate's tokens were in one span."""
        probe_tokens = probe_contexts[rows].astype(np.int16)
        candidate_tokens = get_current_candidates(rows)[0].astype(np.int16)
        is_present = (probe_tokens[:, None, :] == candidate_tokens[:, :, None]).any(
            axis=1
        )
        # The second bound handles repetitive text, where a few tokens fill many positions.
        n_missing = count_per_span(is_first[rows] & ~is_present)
        max_overlap = np.minimum(
            count_per_span(is_present), set_sizes[rows] - n_missing
        )
        min_union = np.maximum(set_sizes[rows], 1) + np.maximum(
            min_set_size[cursor[rows], None] - max_overlap, 0
        )
        return rows[
            (is_open[rows] & (max_overlap / min_union >= settings.threshold)).any(
                axis=1
            )
        ]

    matches, pending = [np.empty((5, 0), np.int64)], np.flatnonzero(cursor < tile_end)
    while len(pending := pending[source_id[cursor[pending]] < doc_id[pending]]):
        to_verify = np.concatenate(
            [filter_by_upper_bound(chunk) for chunk in split_into_chunks(pending)]
        )
        for chunk in filter(len, split_into_chunks(to_verify)):
            candidate_contexts, is_whole = get_current_candidates(chunk)
            pair, start, first, last = _similar(
                probe_contexts[chunk],
                is_open[chunk],
                candidate_contexts,
                is_whole,
                settings,
            )
            probe_idx = chunk[pair]
            is_open[probe_idx, start] = False
            word_bounds = (
                context_start[probe_idx] + first,
                context_start[probe_idx] + last + settings.shingle_words,
            )
            matches.append(
                np.stack(
                    [
                        doc_id[probe_idx],
                        checksum[probe_idx],
                        *word_bounds,
                        source_id[cursor[probe_idx]],
                    ]
                )
            )
        cursor[pending] += 1
        pending = pending[
            (cursor[pending] < tile_end[pending]) & is_open[pending].any(axis=1)
        ]
    return pa.table(
        dict(zip(_MATCH_COLUMNS, np.unique(np.concatenate(matches, axis=1), axis=1)))
    )


def _first_occurrence_mask(contexts: np.ndarray) -> np.ndarray:
    """Return a mask of the first occurrence of each token within each context."""
    order = np.argsort(contexts, axis=1, kind="stable")
    sorted_tokens = np.take_along_axis(contexts, order, axis=1)
    is_first = np.ones(contexts.shape, bool)
    np.put_along_axis(
        is_first, order[:, 1:], sorted_tokens[:, 1:] != sorted_tokens[:, :-1], axis=1
    )
    return is_first


def _similar(
    ours: np.ndarray,
    is_open: np.ndarray,
    theirs: np.ndarray,
    is_whole: np.ndarray,
    settings: "PassageSettings",
) -> tuple[np.ndarray, ...]:
    """Compare paired probe (`ours`) and candidate (`theirs`) contexts by Jaccard similarity.

    Each unmatched probe span (`is_open`) is compared with each full candidate span (`is_whole`).
    Returns the pair index, start, and first and last shared token position of each matching span.
    """
    width = settings.width
    probe_labels, candidate_labels, first_counted_start = _encode_context_pairs(
        ours, theirs, width
    )
    pair, start = np.nonzero(is_open)
    probe_spans = sliding_window_view(probe_labels, width, axis=1)[pair, start]
    probe_sets = _sets(probe_spans)
    in_probe = np.take_along_axis(probe_sets, candidate_labels[pair], axis=1)
    overlap = _count_distinct_per_start(first_counted_start[pair], in_probe, width)
    candidate_sizes = _count_distinct_per_start(
        first_counted_start, np.ones(theirs.shape, bool), width
    )
    union = probe_sets.sum(axis=1, keepdims=True) + candidate_sizes[pair] - overlap
    similarity = overlap * is_whole[pair] / union
    is_similar = similarity.max(axis=1) >= settings.threshold
    pair = pair[is_similar]
    start = start[is_similar]
    best_start = similarity[is_similar].argmax(axis=1)
    candidate_sets = _sets(
        sliding_window_view(candidate_labels, width, axis=1)[pair, best_start]
    )
    in_candidate = np.take_along_axis(candidate_sets, probe_spans[is_similar], axis=1)
    first = in_candidate.argmax(axis=1)
    last = width - 1 - in_candidate[:, ::-1].argmax(axis=1)
    return pair, start, start + first, start + last


def _encode_context_pairs(
    ours: np.ndarray, theirs: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Label-encode both contexts, numbering the distinct tokens of each pair from 0.

    Also returns, for each position in `theirs`, the first start whose span includes that position
    but no earlier occurrence of the same token.
    """
    context_length = ours.shape[1]
    combined = np.hstack([ours, theirs])
    order = np.argsort(combined, axis=1, kind="stable")
    sorted_tokens = np.take_along_axis(combined, order, axis=1)
    differs = sorted_tokens[:, 1:] != sorted_tokens[:, :-1]
    labels = np.zeros(combined.shape, np.int64)
    np.put_along_axis(labels, order[:, 1:], differs.cumsum(axis=1), axis=1)
    first_counted_start = np.tile(
        np.maximum(np.arange(context_length) - width + 1, 0), (len(combined), 1)
    )
    row, duplicate_idx = np.nonzero(~differs & (order[:, :-1] >= context_length))
    previous = order[row, duplicate_idx] - context_length
    position = order[row, duplicate_idx + 1] - context_length
    first_counted_start[row, position] = np.maximum(previous + 1, position - width + 1)
    return labels[:, :context_length], labels[:, context_length:], first_counted_start


def _sets(spans: np.ndarray) -> np.ndarray:
    """Return a span-by-label membership matrix. A context pair has under 4 * width labels."""
    membership = np.zeros((len(spans), 4 * spans.shape[1]), bool)
    np.put_along_axis(membership, spans, True, axis=1)
    return membership


def _count_distinct_per_start(
    first_counted_start: np.ndarray, mask: np.ndarray, width: int
) -> np.ndarray:
    """Count the distinct tokens selected by `mask` in each span, indexed by context and start."""
    flat_idx = first_counted_start + np.arange(len(mask))[:, None] * mask.shape[1]
    deltas = np.bincount(flat_idx[mask], minlength=mask.size).reshape(mask.shape)[
        :, :width
    ]
    deltas[:, 1:] -= mask[:, : width - 1]
    return deltas.cumsum(axis=1)

"""Find and remove passages that are exact or near duplicates of text in an earlier document.

Tokens are ASCII-lowercased word shingles, and "earlier" means a smaller id. The first occurrence of
a passage is therefore kept, as is text that repeats only within its own document.

1. Each document's subsequences are grouped into compact windows under several hash functions.
2. Each window is paired with the earliest one that has its signature, which resolves most cases.
3. An interval join keeps the spans where enough hash functions agree on the source position.
4. Those are verified against the source by the exact Jaccard similarity of their shingle sets.

Fragments and variants of a passage in even earlier documents can pair its windows with the wrong
source. Unverified spans that share all their signatures are therefore also compared by digest, and
those with `min_hashes` signatures from earlier documents are searched against all other candidates.
No exact duplicate is missed, nor is a similar span sharing `min_hashes` signatures with its source.
"""

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    char_length,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    crc32,
    explode,
    flatten,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    when,
    zip_with,
)

from netlapse.errors import InputError
from netlapse.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    count_covering_intervals,
    find,
    mix64,
    concat_ranges,
    run_start_mask,
)
from netlapse.llm.blocks import (
    BLOCK_BYTES,
    DocumentBlocks,
    KeyValueTable,
    truncate_hashes,
)
from netlapse.llm.compact_windows import (
    CompactWindows,
    build_compact_windows,
    sliding_distinct_counts,
    find_interval_overlaps,
    sliding_jaccard,
)
from netlapse.llm.corpus import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    select_texts_with_row_struct,
    let,
    select_texts,
    with_columns_evaluated_once,
)
from netlapse.llm.near_repeats import PAGE, near_repeats
from netlapse.llm.shingles import SHINGLE_WORDS, shingle_hashes
from netlapse.operators.joins import (
    broadcast_if_small,
    join_salting_hot_keys,
    join_salted,
)
from netlapse.sources.scratch import materialize, materialize_step

# Fetch source text in pages of this many start positions to avoid shuffling long sources in full.
_PAGE = PAGE

# Candidate span kinds. ALIGNED: a likely copy of one source. SHARED: all signatures occur in other
# documents. PRECEDED: all signatures occur in earlier documents. PARTLY_*: the same conditions for
# at least `min_hashes` signatures.
_ALIGNED, _SHARED, _PRECEDED, _PARTLY_SHARED, _PARTLY_PRECEDED = range(5)

_FINDINGS_SCHEMA = (
    "doc_id long, text_crc32 long, start long, end long, source_id long, digest long, "
    "preceded boolean, tokens array<long>, fewest long"
)


@dataclass(frozen=True)
class PassageSettings:
    """Settings for repeated passage detection.

    Attributes:
        min_words: the length of the compared spans, and the minimum passage length.
        threshold: the minimum Jaccard similarity for two spans to match.
        shingle_words: the number of words per shingle.
        hash_count: the number of MinHash functions.
        min_hashes: how many hash functions must agree before a span is verified.
        block_bytes: how much text a task holds in memory at a time.
    """

    min_words: int = 50
    threshold: float = 0.75
    shingle_words: int = SHINGLE_WORDS
    hash_count: int = 8
    min_hashes: int = 3
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self):
        if not 1 <= self.shingle_words <= self.min_words < 2**16:
            raise InputError("min_words must be at least one shingle, and below 65536")
        if not (0 < self.threshold <= 1 and 1 <= self.min_hashes <= self.hash_count):
            raise InputError(
                "the threshold and min_hashes must be reachable and above 0"
            )

    @property
    def width(self) -> int:
        """The number of shingles in a span of `min_words` words."""
        return self.min_words - self.shingle_words + 1

    def shingles(self, block: pa.Table) -> Ragged:
        return shingle_hashes(Ragged.of(block["text"]), self.shingle_words)


def find_repeated_passages(
    documents: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Return maximal repeated passages as `doc_id`, `text_crc32`, `start`, `end` and `source_id`.

    `start` and `end` are zero-based word offsets, with `end` exclusive. `source_id` is the earliest
    document matched by any part of the passage. Null, empty and short texts have no passages, nor
    do rows with a null id. If different texts share an id, only the one that sorts last is
    searched, and `text_crc32` identifies it.
    """

    def compute() -> DataFrame:
        blocks = DocumentBlocks(documents, settings.block_bytes)
        spans = materialize(
            blocks.take_census(_EarliestWindowAggregator(settings, blocks.bucket_bits))
        )
        findings = materialize(_verify_candidate_spans(blocks, spans, settings))
        verified = findings.where(col("source_id").isNotNull())
        known_passages = materialize(
            _merge_overlapping_passages(
                verified.unionByName(_find_exact_repeats(findings))
            )
        )
        runs = findings.where(col("fewest").isNotNull())
        near_matches = near_repeats(
            runs.where("preceded"), runs.where("NOT preceded"), known_passages, settings
        )
        passages = _merge_overlapping_passages(known_passages.unionByName(near_matches))
        return passages.where(col("end") - col("start") >= settings.min_words)

    return materialize_step(compute)


def cut_repeated_passages(
    documents: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Remove repeated passages and report what was removed from each row.

    Returns `doc_id`, `has_repeats`, `n_removed_words`, `passages` and the remaining `text`. Each
    passage is removed with its trailing whitespace. The text is otherwise unchanged, except that
    null becomes an empty string.
    """
    n_removed_words = aggregate(
        "passages", lit(0).cast("long"), lambda acc, p: acc + p.end - p.start
    )
    return _with_passages(select_texts(documents), settings).select(
        "doc_id",
        isnotnull("passages").alias("has_repeats"),
        coalesce(n_removed_words, lit(0)).alias("n_removed_words"),
        coalesce("passages", array()).alias("passages"),
        coalesce("remainder", "text").alias("text"),
    )


def drop_repeated_passages(
    documents: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Remove repeated passages from the documents, and update `n_chars` if present.

    Documents that lose all their words are dropped. Those with no repeated passage are unchanged.
    """
    updated_row = col("row").withField("text", col("remainder"))
    if "n_chars" in documents.columns:
        length = char_length("remainder").cast(documents.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", length)
    is_unchanged = isnull("remainder")
    return (
        _with_passages(select_texts_with_row_struct(documents), settings)
        .where(is_unchanged | col("remainder").rlike(WORD_PATTERN))
        .select(when(is_unchanged, col("row")).otherwise(updated_row).alias("row"))
        .select("row.*")
    )


@dataclass(frozen=True)
class _EarliestWindowAggregator:
    """Finds the earliest window for each signature, then emits candidate spans to verify."""

    settings: PassageSettings
    bucket_bits: int

    # Window record: document id, centre position, and distances back to its first and last start.
    fact_type = np.dtype(
        [("doc_id", "<i8"), ("centre", "<i4"), ("first", "<u2"), ("last", "<u2")]
    )
    schema = "doc_id long, kind long, first long, last long, source_id long, source_first long"

    def summarise(self, block: pa.Table) -> KeyValueTable:
        return self._index(block)[-1]

    def combine(self, partials: Ragged) -> np.ndarray:
        order = np.lexsort((partials.values["doc_id"], partials.row_of_each_value()))
        return partials.values[order[partials.offsets[:-1]]]

    def finish(self, block: pa.Table, combined: KeyValueTable) -> pa.Table:
        shingles, windows, postings, (keys, earliest) = self._index(block)
        in_other_blocks, combined_idx = find(combined.keys, keys)
        earliest[in_other_blocks] = combined.values[combined_idx]
        source = np.repeat(earliest, postings.lengths)
        preceded = source["doc_id"] < postings.values
        shared = np.repeat(
            in_other_blocks | (postings.sums(preceded) > 0), postings.lengths
        )

        # Both subsequences must have the signature, so intersect the two windows' start ranges.
        first = np.maximum(windows.first, windows.centre - source["first"])
        last = np.minimum(windows.last, windows.centre - source["last"])
        is_paired = preceded & (first <= last)
        alignment_keys = (
            source["doc_id"][is_paired],
            (source["centre"] - windows.centre)[is_paired],
        )
        first, last, source_id, shift = find_interval_overlaps(
            first[is_paired], last[is_paired], self.settings.min_hashes, *alignment_keys
        )

        def build_span_table(
            kind: int, first: np.ndarray, last: np.ndarray, **source_columns
        ) -> pa.Table:
            row = shingles.row_at(first)
            bounds = {
                "first": first - shingles.offsets[row],
                "last": last - shingles.offsets[row],
            }
            kinds = np.full(len(row), kind)
            return pa.table(
                {"doc_id": block["doc_id"].take(row), "kind": kinds}
                | bounds
                | source_columns
            )

        span_tables = [
            build_span_table(
                _ALIGNED, first, last, source_id=source_id, source_first=first + shift
            )
        ]
        for kind, mask, min_signatures in (
            (_SHARED, shared, self.settings.hash_count),
            (_PRECEDED, preceded, self.settings.hash_count),
            (_PARTLY_SHARED, shared, self.settings.min_hashes),
            (_PARTLY_PRECEDED, preceded, self.settings.min_hashes),
        ):
            bounds = find_interval_overlaps(
                windows.first[mask], windows.last[mask], min_signatures
            )
            span_tables.append(build_span_table(kind, *bounds))
        return pa.concat_tables(span_tables, promote_options="default")

    def _index(
        self, block: pa.Table
    ) -> tuple[Ragged, CompactWindows, Ragged, KeyValueTable]:
        """Return shingles, windows sorted by key, and each key's doc ids and earliest window."""
        shingles = self.settings.shingles(block)
        windows = build_compact_windows(
            shingles, self.settings.width, self.settings.hash_count
        )
        order = np.argsort(windows.signature)
        windows = CompactWindows(*(column[order] for column in windows))
        keys = truncate_hashes(windows.signature, self.bucket_bits)
        group_starts = np.flatnonzero(run_start_mask(keys))
        row = shingles.row_of_each_value()[windows.centre]
        postings = Ragged(
            block["doc_id"].to_numpy()[row], np.append(group_starts, len(keys))
        )

        earliest_idx = (
            np.minimum.reduceat(
                windows.centre << 32 | np.arange(len(keys)), group_starts
            )
            % 2**32
        )
        centre = windows.centre[earliest_idx]
        earliest = np.empty(len(earliest_idx), self.fact_type)
        earliest["doc_id"] = postings.values[earliest_idx]
        earliest["centre"] = centre - shingles.offsets[row[earliest_idx]]
        earliest["first"] = centre - windows.first[earliest_idx]
        earliest["last"] = centre - windows.last[earliest_idx]
        return shingles, windows, postings, KeyValueTable(keys[group_starts], earliest)


def _verify_candidate_spans(
    blocks: DocumentBlocks, spans: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Return verified passages (`source_id`), unresolved spans (`digest`) and runs (`tokens`)."""
    aligned = _with_source_tokens(
        blocks, spans.where(col("kind") == _ALIGNED), settings
    )
    unaligned = spans.where(col("kind") != _ALIGNED).drop("source_first")
    candidates = aligned.unionByName(unaligned, allowMissingColumns=True)

    def verify_block(block: pa.Table, spans: pa.Table) -> pa.Table:
        return _SpanVerifier(block, spans, settings).findings()

    return blocks.visit(
        candidates.withColumn("block", blocks.block_of("doc_id")),
        verify_block,
        _FINDINGS_SCHEMA,
    )


def _with_source_tokens(
    blocks: DocumentBlocks, aligned: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Split spans at source page boundaries, and attach the source's `tokens` to each part."""
    source_first = col("source_first")
    page_first = col("page") * _PAGE
    source_last = source_first + col("last") - col("first")
    clipped_first = greatest(source_first, page_first)
    clipped_last = least(source_last, page_first + _PAGE - 1)
    paged_spans = aligned.withColumn(
        "page",
        explode(sequence(floor(source_first / _PAGE), floor(source_last / _PAGE))),
    )

    def read_pages(block: pa.Table, page_requests: pa.Table) -> pa.Table:
        block, row = _select_rows_by_id(block, page_requests["source_id"])
        shingles = settings.shingles(block)
        start = shingles.offsets[row] + page_requests["page"].to_numpy() * _PAGE
        lengths = np.minimum(
            _PAGE + settings.width - 1, shingles.offsets[row + 1] - start
        )
        tokens = shingles.values[concat_ranges(start, lengths)].astype(np.uint32)
        pages = page_requests.select(["source_id", "page"])
        return pages.append_column(
            "tokens", Ragged.with_lengths(tokens, lengths).to_binary()
        )

    page_requests = paged_spans.select(
        "source_id", "page", blocks.block_of("source_id").alias("block")
    )
    pages = blocks.visit(
        page_requests.distinct(), read_pages, "source_id long, page long, tokens binary"
    )
    start_byte = 4 * (clipped_first - page_first) + 1
    n_bytes = 4 * (clipped_last - clipped_first + settings.width)
    return join_salted(paged_spans, pages, ["source_id", "page"], "doc_id").select(
        "doc_id",
        "kind",
        (col("first") + clipped_first - source_first).alias("first"),
        (col("first") + clipped_last - source_first).alias("last"),
        "source_id",
        substring("tokens", start_byte.cast("int"), n_bytes.cast("int")).alias(
            "tokens"
        ),
    )


def _select_rows_by_id(
    block: pa.Table, ids: pa.ChunkedArray
) -> tuple[pa.Table, np.ndarray]:
    """Return the documents with the given ids, and each id's row index in that result."""
    unique_ids, row = np.unique(ids.to_numpy(), return_inverse=True)
    return block.take(np.searchsorted(block["doc_id"].to_numpy(), unique_ids)), row


class _SpanVerifier:
    """Verifies one block's spans. Positions index the concatenated shingles of their documents."""

    def __init__(self, block: pa.Table, spans: pa.Table, settings: PassageSettings):
        self.settings = settings
        self.block, row = _select_rows_by_id(block, spans["doc_id"])
        self.shingles = settings.shingles(self.block)
        self.checksums = np.fromiter(
            map(zlib.crc32, Ragged.of(self.block["text"])), np.int64
        )
        self.kind = spans["kind"].to_numpy()
        self.first = spans["first"].to_numpy() + self.shingles.offsets[row]
        self.last = spans["last"].to_numpy() + self.shingles.offsets[row]
        self.aligned = spans.filter(self.kind == _ALIGNED)

    def findings(self) -> pa.Table:
        width = self.settings.width
        n_shingles = len(self.shingles.values)
        source_tokens = Ragged.of(self.aligned["tokens"], np.uint32)
        position = concat_ranges(
            self.first[self.kind == _ALIGNED], source_tokens.lengths
        )
        doc_tokens = self.shingles.values[position].astype(np.uint32)
        is_start = position <= np.repeat(
            self.last[self.kind == _ALIGNED], source_tokens.lengths
        )
        similarity = sliding_jaccard(doc_tokens, source_tokens.values, width)
        is_similar = is_start & (similarity >= self.settings.threshold)

        mismatches = np.flatnonzero(doc_tokens != source_tokens.values)
        mismatch_counts = count_covering_intervals(
            np.maximum(mismatches - width + 1, 0), mismatches + 1, len(doc_tokens)
        )
        shared, preceded, partly_shared, partly_preceded = (
            count_covering_intervals(
                self.first[self.kind == kind],
                self.last[self.kind == kind] + 1,
                n_shingles,
            )
            > 0
            for kind in (_SHARED, _PRECEDED, _PARTLY_SHARED, _PARTLY_PRECEDED)
        )
        # A span identical to its source is resolved, and cannot be a first occurrence either.
        exact_starts = position[is_start & (mismatch_counts == 0)]
        shared[exact_starts] = partly_shared[exact_starts] = False
        partly_preceded[position[is_similar]] = False
        starts = np.flatnonzero(shared)
        unresolved = self._rows(
            starts,
            starts + width - 1,
            digest=self._digests(starts),
            preceded=preceded[starts],
        )

        first, last = self._trimmed(is_similar, doc_tokens, source_tokens)
        source_id = self.aligned["source_id"].take(source_tokens.row_at(first))
        verified = self._rows(position[first], position[last], source_id=source_id)
        runs = self._runs(partly_shared, preceded=False), self._runs(
            partly_preceded, preceded=True
        )
        return pa.concat_tables(
            [verified, unresolved, *runs], promote_options="default"
        )

    def _runs(self, start_mask: np.ndarray, preceded: bool) -> pa.Table:
        """Group consecutive starts into token runs: query runs if `preceded`, else source runs."""
        width = self.settings.width
        starts = np.flatnonzero(start_mask)
        start_in_doc = starts - self.shingles.offsets[self.shingles.row_at(starts)]
        run_offsets = np.flatnonzero(
            run_start_mask(starts - np.arange(len(starts))) | (start_in_doc % PAGE == 0)
        )
        first = starts[run_offsets]
        counts = np.diff(run_offsets, append=len(starts))
        lengths = counts + width - 1
        values = self.shingles.values[concat_ranges(first, lengths)]
        tokens = Ragged.with_lengths(values.view(np.int64), lengths)
        set_sizes = sliding_distinct_counts([values.astype(np.uint32)], width)
        return self._rows(
            first,
            first + lengths - 1,
            preceded=np.full(len(first), preceded),
            tokens=tokens.to_lists(),
            fewest=np.minimum.reduceat(
                set_sizes[concat_ranges(tokens.offsets[:-1], counts)], run_offsets
            ),
        )

    def _trimmed(
        self, is_similar: np.ndarray, doc_tokens: np.ndarray, source_tokens: Ragged
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last shared token position of each run of similar spans.

        A span can meet the threshold and still extend a few words beyond the duplicated text.
        """
        span_idx = source_tokens.row_of_each_value()
        is_common = doc_tokens == source_tokens.values
        mismatches = np.flatnonzero(~is_common)
        source_keys = np.sort(span_idx << 32 | source_tokens.values)
        is_common[mismatches] = find(
            source_keys, span_idx[mismatches] << 32 | doc_tokens[mismatches]
        )[0]
        common_positions = np.flatnonzero(is_common)
        is_boundary = np.append(
            run_start_mask(is_similar) | run_start_mask(span_idx), True
        )
        first = np.flatnonzero(is_similar & is_boundary[:-1])
        last = np.flatnonzero(is_similar & is_boundary[1:]) + self.settings.width - 1
        return (
            common_positions[np.searchsorted(common_positions, first)],
            common_positions[np.searchsorted(common_positions, last, side="right") - 1],
        )

    def _digests(self, starts: np.ndarray) -> np.ndarray:
        """Hash all the words of the span at each start position."""
        width = self.settings.width
        digests = np.zeros(len(starts), np.uint64)
        for offset in (*range(0, width - 1, self.settings.shingle_words), width - 1):
            digests = digests * GOLDEN_RATIO_64 + self.shingles.values[starts + offset]
        return mix64(digests).view(np.int64)

    def _rows(self, first: np.ndarray, last: np.ndarray, **extra_columns) -> pa.Table:
        """Convert shingle ranges to rows of word ranges relative to each document."""
        row = self.shingles.row_at(first)
        return pa.table(
            {
                "doc_id": self.block["doc_id"].take(row),
                "text_crc32": self.checksums[row],
                "start": first - self.shingles.offsets[row],
                "end": last - self.shingles.offsets[row] + self.settings.shingle_words,
                **extra_columns,
            }
        )


def _find_exact_repeats(findings: DataFrame) -> DataFrame:
    """Return the unresolved spans whose digest occurs in an earlier document."""
    unresolved = findings.where(col("digest").isNotNull()).drop("source_id")
    earliest = (
        unresolved.groupBy("digest")
        .agg(F.min("doc_id").alias("source_id"), count("*").alias("count"))
        .where(col("count") > 1)
    )
    repeats = join_salting_hot_keys(
        unresolved.where("preceded"), earliest, ["digest"], "doc_id"
    )
    return repeats.where(col("source_id") < col("doc_id")).drop("count")


def _merge_overlapping_passages(passages: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent passages within each document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    max_previous_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        passages.withColumn("after_gap", col("start") > max_previous_end)
        .withColumn("number", count_if("after_gap").over(doc_window))
        .groupBy("doc_id", "text_crc32", "number")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.min("source_id").alias("source_id"),
        )
        .drop("number")
    )


def _with_passages(documents: DataFrame, settings: PassageSettings) -> DataFrame:
    """Add sorted `passages` and the text's `remainder`. Both are null for rows without repeats."""
    passage = struct("start", "end", "source_id")
    passages_by_text = materialize(
        find_repeated_passages(documents, settings)
        .groupBy("doc_id", "text_crc32")
        .agg(sort_array(collect_list(passage)).alias("passages"))
    )
    joined = documents.withColumn("text_crc32", crc32("text")).join(
        broadcast_if_small(passages_by_text), ["doc_id", "text_crc32"], "left"
    )
    return with_columns_evaluated_once(
        joined, remainder=when(isnotnull("passages"), _remaining_text())
    )


def _remaining_text() -> Column:
    def remove_passage_words(words: Column) -> Column:
        starts = array_prepend("passages.end", lit(0).cast("long"))
        ends = array_append("passages.start", size(words).cast("long"))
        return flatten(
            zip_with(
                starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
            )
        )

    words = regexp_extract_all("text", lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0)
    return concat_ws(
        "",
        regexp_extract("text", f"^{WHITESPACE_PATTERN}*", 0),
        let(words, remove_passage_words),
    )

"""64-bit hashing of words and word shingles for batches of texts."""

import numpy as np

from netlapse.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    mix64,
    concat_ranges,
    run_start_mask,
    hash_spans,
)

SHINGLE_WORDS = 5


def find_byte_runs(texts: Ragged, mask: np.ndarray) -> tuple[Ragged, np.ndarray]:
    """Return the start and end offsets of each text's maximal byte runs where `mask` is true."""
    continues_run = np.zeros(len(mask) + 1, bool)
    np.logical_and(mask[1:], mask[:-1], out=continues_run[1:-1])
    continues_run[texts.offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
    return Ragged(starts, np.searchsorted(starts, texts.offsets)), ends


def word_hashes(texts: Ragged) -> Ragged:
    """Hash each text's words in order, after lowercasing ASCII letters."""
    data = texts.values
    is_whitespace = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    is_uppercase = (data >= ord("A")) & (data <= ord("Z"))
    starts, ends = find_byte_runs(texts, ~is_whitespace)
    lowercased = data + is_uppercase.view(np.uint8) * (ord("a") - ord("A"))
    return Ragged(hash_spans(lowercased, starts.values, ends), starts.offsets)


def shingle_hashes(texts: Ragged, width: int) -> Ragged:
    """Hash each text's `width`-word shingles in order. A text with fewer words is one shingle."""
    words = word_hashes(texts)
    counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    # Zero-pad each text so that a short text's shingle cannot include words from the next.
    padded = np.insert(words.values, np.repeat(words.offsets[1:], width - 1), 0)
    hashes = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes *= GOLDEN_RATIO_64
        hashes += padded[offset : offset + len(hashes)]
    text_starts = words.offsets[:-1] + np.arange(len(words)) * (width - 1)
    return Ragged.with_lengths(
        mix64(hashes[concat_ranges(text_starts, counts)]), counts
    )


def shingle_sets(texts: Ragged, width: int) -> Ragged:
    """Return each text's distinct shingle hashes in ascending order."""
    return distinct_per_row(shingle_hashes(texts, width))


def distinct_per_row(rows: Ragged) -> Ragged:
    """Return each row's distinct values in ascending order."""
    rows = Ragged(rows.values.copy(), rows.offsets)
    for row in rows:
        row.sort()
    is_first_occurrence = run_start_mask(rows.values)
    is_first_occurrence[rows.offsets[:-1][rows.lengths > 0]] = True
    return rows.where(is_first_occurrence)

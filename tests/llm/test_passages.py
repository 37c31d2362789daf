"""Test compact windows, the window join and repeated passage removal against brute force."""

import random
import tracemalloc
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from netlapse.llm import near_repeats, passages, queries
from netlapse.llm.arrays import Ragged, mix64
from netlapse.llm.compact_windows import (
    build_compact_windows,
    find_interval_overlaps,
    sliding_jaccard,
)
from netlapse.llm.passages import PassageSettings
from tests.builders import values
from tests.llm.documents import (
    make_documents,
    replace_words,
    lowered_words,
    edge_case_rows,
    generate_text,
    words_of,
)

PASSAGE = generate_text("passage", 60)


def find_passage_spans(spark, texts, settings=PassageSettings(block_bytes=2000)):
    passages_df = passages.find_repeated_passages(
        make_documents(spark, texts), settings
    )
    return values(passages_df, "doc_id", "start", "end", "source_id")


def repeated_word_positions(texts, ngram_size):
    """Return `(doc_id, position)` for each word in an n-gram that occurs in an earlier text."""
    first_seen, repeated = {}, set()
    for doc_id, words in enumerate(map(lowered_words, texts)):
        for start in range(len(words) - ngram_size + 1):
            if (
                first_seen.setdefault(tuple(words[start : start + ngram_size]), doc_id)
                < doc_id
            ):
                repeated |= {(doc_id, pos) for pos in range(start, start + ngram_size)}
    return repeated


@given(
    st.lists(st.lists(st.integers(1, 9), max_size=25), max_size=4), st.integers(1, 6)
)
def test_windows_cover_each_start_once_and_equal_sets_get_equal_signatures(rows, width):
    hashes = mix64(np.array(sum(rows, []), np.uint64))
    tokens = Ragged.with_lengths(hashes, np.array([*map(len, rows)], np.int64))
    starts, signature_by_set = [], {}
    for signature, first, centre, last in zip(
        *build_compact_windows(tokens, width, hash_count=1)
    ):
        for start in range(first, last + 1):
            assert start <= centre < start + width
            token_set = frozenset(hashes[start : start + width])
            assert signature_by_set.setdefault(token_set, signature) == signature
            starts.append(start)
    bounds = zip(tokens.offsets, tokens.offsets[1:])
    assert sorted(starts) == [
        pos for start, end in bounds for pos in range(start, end - width + 1)
    ]


@pytest.mark.parametrize("distinct", [1, 10**9])
def test_builds_about_two_windows_per_width_even_for_repetitive_text(distinct):
    tokens = Ragged(
        mix64(np.arange(50_000, dtype=np.uint64) % distinct + 1), np.array([0, 50_000])
    )
    assert 1000 < len(build_compact_windows(tokens, 46, hash_count=1).centre) < 2500


@given(
    st.lists(st.tuples(*[st.integers(0, max_value) for max_value in (9, 4, 1)])),
    st.integers(1, 3),
)
def test_interval_overlaps_cover_positions_meeting_min_depth(intervals, min_depth):
    starts, extents, keys = np.array(intervals, np.int64).reshape(-1, 3).T
    depths = Counter(
        (key, start + offset)
        for start, extent, key in intervals
        for offset in range(extent + 1)
    )
    overlaps = zip(*find_interval_overlaps(starts, starts + extents, min_depth, keys))
    covered = [
        (key, pos) for start, last, key in overlaps for pos in range(start, last + 1)
    ]
    assert covered == sorted(
        location for location, depth in depths.items() if depth >= min_depth
    )


@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 5))), st.integers(1, 5))
def test_sliding_jaccard_matches_brute_force(pairs, width):
    left, right = np.array(pairs, np.uint32).reshape(-1, 2).T
    window_sets = [
        (set(left[i : i + width]), set(right[i : i + width])) for i in range(len(pairs))
    ]
    assert sliding_jaccard(left, right, width).tolist() == [
        len(a & b) / len(a | b) for a, b in window_sets
    ]


@given(
    st.integers(1, 7),
    st.integers(1, 12),
    st.sampled_from([0.3, 0.75, 1]),
    st.integers(0, 999),
)
def test_context_comparison_matches_brute_force_window_jaccard(
    width, vocab_size, threshold, seed
):
    rng = np.random.default_rng(seed)
    probe_contexts, source_contexts = (
        rng.integers(vocab_size, size=(2, 5, 2 * width - 1)) << 40
    )
    is_pending, is_full_window = rng.random((2, 5, width)) < 0.7
    expected = []
    for pair, start in zip(*np.nonzero(is_pending)):
        probe_window = probe_contexts[pair, start : start + width]
        source_sets = [
            set(source_contexts[pair, i : i + width])
            for i in np.flatnonzero(is_full_window[pair])
        ]
        scores = [
            len(set(probe_window) & source) / len(set(probe_window) | source)
            for source in source_sets
        ]
        if max(scores, default=0) >= threshold:
            shared_positions = start + np.flatnonzero(
                np.isin(probe_window, list(source_sets[np.argmax(scores)]))
            )
            expected.append((pair, start, shared_positions[0], shared_positions[-1]))
    settings = PassageSettings(min_words=width, shingle_words=1, threshold=threshold)
    assert (
        list(
            zip(
                *near_repeats._similar(
                    probe_contexts,
                    is_pending,
                    source_contexts,
                    is_full_window,
                    settings,
                )
            )
        )
        == expected
    )


def test_single_pending_window_uses_less_memory_than_full_context_matrix():
    settings, pair_count = PassageSettings(), 50
    contexts = np.tile(np.arange(2 * settings.width - 1), (pair_count, 1))
    is_full_window = np.ones((pair_count, settings.width), bool)
    is_pending = contexts[:, : settings.width] == 7
    tracemalloc.start()
    try:
        matches = near_repeats._similar(
            contexts, is_pending, contexts, is_full_window, settings
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert list(zip(*matches)) == [
        (pair, 7, 7, 6 + settings.width) for pair in range(pair_count)
    ]
    assert peak_bytes < pair_count * contexts.shape[1] ** 2 * np.float32().nbytes


def test_prunes_repetitive_near_misses_before_exact_comparison(monkeypatch):
    settings = PassageSettings()
    similar_spy = Mock(wraps=near_repeats._similar)
    monkeypatch.setattr(near_repeats, "_similar", similar_spy)
    shared_prefix = [1, 2] * 20
    probe_suffix = list(range(10, 16))
    probe = {"doc_id": 99, "text_crc32": 0, "start": 0, "tile": 0}
    probe["tokens"] = np.array(
        shared_prefix + probe_suffix + [0] * 45, np.int64
    ).tobytes()
    probe["open"] = np.array([8] + [0] * 45, np.uint16).tobytes()
    suffixes = [*np.arange(100, 220).reshape(20, 6).tolist(), probe_suffix]
    candidates = [
        {"doc_id": doc_id, "tile": 0, "fewest": 8, "tokens": shared_prefix + suffix}
        for doc_id, suffix in enumerate(suffixes)
    ]
    matches = near_repeats._find_earliest_matches(
        *map(pa.Table.from_pylist, ([probe], candidates)), settings
    )
    assert [tuple(match.values()) for match in matches.to_pylist()] == [
        (99, 0, 0, 50, 20)
    ]
    assert similar_spy.call_count == 1


def test_finds_later_occurrences_with_exact_word_offsets(spark):
    words = words_of(PASSAGE)
    texts = [
        f"{generate_text(0, 30)} first {PASSAGE}",
        f"{generate_text(1, 300)} second {PASSAGE.upper()} {generate_text(2, 20)}",
        " ".join(["fifty", *words[3:53], "words"]),
        " ".join([generate_text(3, 20), "one", *words[3:52], "fewer"]),
        f"{generate_text(4, 70)} {generate_text(4, 70)}",
    ]
    assert find_passage_spans(spark, texts) == [(1, 301, 361, 0), (2, 1, 51, 0)]


def test_finds_near_duplicate_without_exact_fifty_word_match(spark):
    source = generate_text("source", 700)
    words = words_of(replace_words(source, *range(30, 700, 48)))
    words[340:340] = ["inserted"]
    spans = find_passage_spans(spark, [source, " ".join(words)])
    assert not repeated_word_positions([source, " ".join(words)], 50)
    assert sum(end - start for _, start, end, _ in spans) > 650


def test_recall_is_high_for_minimum_length_near_duplicates(spark):
    sources = [generate_text(seed, 50) for seed in range(400)]
    with_replacement = [
        replace_words(text, 5 + i % 40) for i, text in enumerate(sources[:200])
    ]
    with_insertion = [
        " ".join([*words[:25], "more", *words[25:]])
        for words in map(words_of, sources[200:])
    ]
    spans = find_passage_spans(
        spark, [*sources, *with_replacement, *with_insertion], PassageSettings()
    )
    assert all(doc_id == source_id + 400 for doc_id, _, _, source_id in spans)
    assert len(spans) >= 0.95 * 400


def test_finds_duplicate_passage_despite_earlier_fragments(spark):
    words = words_of(PASSAGE)
    fragments = [
        " ".join(
            [
                generate_text(start, 60),
                *words[start : start + 12],
                generate_text(-start - 1, 60),
            ]
        )
        for start in range(0, 56, 4)
    ]
    assert find_passage_spans(spark, [*fragments, PASSAGE, PASSAGE]) == [
        (15, 0, 60, 14)
    ]


def window_shingles_and_signatures(text, settings):
    """Return the shingle set and signature set of the sliding window at each start position."""
    tokens = settings.shingles(pa.table({"text": [text]}))
    windows = [
        *zip(*build_compact_windows(tokens, settings.width, settings.hash_count))
    ]
    return [
        (
            set(tokens.values[start : start + settings.width].tolist()),
            {
                signature
                for signature, first, _, last in windows
                if first <= start <= last
            },
        )
        for start in range(len(tokens.values) - settings.width + 1)
    ]


def test_finds_near_duplicates_despite_earlier_variants_and_fragments(
    spark, without_broadcasts
):
    settings = PassageSettings(block_bytes=50_000)
    sources = [generate_text(seed, 50) for seed in range(200)]
    variants = [replace_words(text, 10, 38) for text in sources[:100]]
    fragments = [
        " ".join(
            [generate_text(f"{i} {start}", 25), *words_of(text)[start : start + 26]]
        )
        for i, text in enumerate(sources[100:])
        for start in (0, 12, 24)
    ]
    near_duplicates = [
        replace_words(text, 18 + i % 14) for i, text in enumerate(sources)
    ]
    texts = [*variants, *fragments, *sources, *near_duplicates]

    seen_windows, expected = [], []
    for doc_id, text in enumerate(texts):
        windows = window_shingles_and_signatures(text, settings)
        expected += [
            (doc_id, start, start + 50, source_id)
            for start, (shingles, signatures) in enumerate(windows)
            for source_id, source_shingles, source_signatures in seen_windows
            if len(signatures & source_signatures) >= 3
            and len(shingles & source_shingles)
            >= 0.75 * len(shingles | source_shingles)
        ]
        seen_windows += [(doc_id, *window) for window in windows]
    spans = set(find_passage_spans(spark, texts, settings))
    assert len(expected) >= 0.95 * len(near_duplicates)
    assert len(spans & set(expected)) == len(expected)
    assert spans <= {(doc_id, 0, 50, doc_id - 200) for doc_id in range(600, 800)}


def test_finds_source_after_many_variants_and_across_tiles(spark, monkeypatch):
    monkeypatch.setattr("netlapse.llm.near_repeats._TILE_PROBES", 2)
    monkeypatch.setattr("netlapse.llm.near_repeats._TILE_HOLDERS", 8)
    template = generate_text("template", 50)
    variants = [replace_words(template, 5 + i % 6, 38 + i // 6) for i in range(36)]
    near_duplicates = [
        f"{generate_text(pos, 229 + pos)} before{pos} {replace_words(template, pos)} after{pos}"
        for pos in range(18, 31)
    ]
    spans = find_passage_spans(
        spark,
        [*variants, template, *near_duplicates],
        PassageSettings(block_bytes=20_000),
    )
    assert spans == [(19 + pos, 230 + pos, 280 + pos, 36) for pos in range(18, 31)]


def test_finds_all_exact_duplicates_without_false_positives(spark, without_broadcasts):
    rng = random.Random(3)
    settings = PassageSettings(12, shingle_words=2, block_bytes=3000)
    texts = [generate_text("stock", 300), "ha " * 40, "ha ho " * 30]
    for seed in range(80):
        sources = [words_of(rng.choice(texts)) for _ in range(4)]
        fragments = [
            source[rng.randrange(len(source)) :][: rng.randint(4, 30)]
            for source in sources
        ]
        texts.append(
            " ".join(
                [
                    *sum(fragments[:2], []),
                    generate_text(seed, 3),
                    *sum(fragments[2:], []),
                ]
            )
        )
    spans = find_passage_spans(spark, texts, settings)
    flagged_positions = {
        (doc_id, pos) for doc_id, start, end, _ in spans for pos in range(start, end)
    }

    seen_sets, similar_positions = set(), set()
    for doc_id, words in enumerate(map(lowered_words, texts)):
        bigrams = [*zip(words, words[1:])]
        shingle_sets = [
            frozenset(bigrams[start : start + 11]) for start in range(len(words) - 11)
        ]
        for start, shingles in enumerate(shingle_sets):
            if shingles in seen_sets or any(
                len(shingles & seen) >= 0.75 * len(shingles | seen)
                for seen in seen_sets
            ):
                similar_positions |= {(doc_id, pos) for pos in range(start, start + 12)}
        seen_sets.update(shingle_sets)
    assert repeated_word_positions(texts, 12) < flagged_positions <= similar_positions


def test_passage_removal_preserves_surrounding_text(spark):
    texts = [PASSAGE, f" \tBefore,\r\n{PASSAGE}\n\nafter  é ", f"\n{PASSAGE}", None]
    deduplicated_df = passages.drop_repeated_passages(make_documents(spark, texts))
    assert values(deduplicated_df, "doc_id", "text", "n_chars") == [
        (0, PASSAGE, len(PASSAGE)),
        (1, " \tBefore,\r\nafter  é ", 20),
        (3, None, None),
    ]


def test_modifies_only_searched_text_when_doc_id_is_duplicated(spark):
    rows = [(0, PASSAGE), (1, f"a {PASSAGE}"), (1, f"z z {PASSAGE}"), (None, PASSAGE)]
    result_df = passages.cut_repeated_passages(make_documents(spark, rows))
    assert values(result_df, "doc_id", "text") == [rows[3], *rows[:2], (1, "z z ")]


def test_edge_case_rows(odd):
    rows = passages.cut_repeated_passages(odd).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        (doc_id, text or "") for doc_id, text in edge_case_rows()
    )
    assert not any(
        row.has_repeats or row.n_removed_words or row.passages for row in rows
    )


def test_empty_input(nothing):
    assert values(passages.cut_repeated_passages(nothing)) == []


def test_removes_repeated_passages_from_sample_data(spark, sample_dir):
    texts = (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    rows = queries.substring_dedup(spark, sample_dir).orderBy("doc_id").collect()
    all_removed_positions = set()
    for doc_index, (text, row) in enumerate(zip(texts, rows, strict=True)):
        removed_positions = {
            pos for start, end, _ in row.passages for pos in range(start, end)
        }
        assert words_of(row.text) == [
            word
            for pos, word in enumerate(words_of(text))
            if pos not in removed_positions
        ]
        assert row.n_removed_words == len(removed_positions)
        all_removed_positions |= {(doc_index, pos) for pos in removed_positions}
    assert repeated_word_positions(texts, 50) <= all_removed_positions

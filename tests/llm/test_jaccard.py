"""Test that the Jaccard similarity join matches a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from netlapse.errors import InputError
from netlapse.llm import jaccard, queries
from netlapse.llm.arrays import Ragged
from netlapse.llm.jaccard import JoinSettings
from tests.builders import values
from tests.comparison import assert_same_rows, run_sql
from tests.llm.documents import (
    make_documents,
    replace_words,
    lowered_words,
    edge_case_rows,
    generate_text,
    words_of,
)


def shingle_set(text, width):
    words = lowered_words(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width, 0) + 1)
        if words
    }


def brute_force_similar_pairs(texts, settings):
    shingle_sets = [shingle_set(text, settings.shingle_words) for text in texts]
    return {
        (left_id, right_id): similarity
        for (left_id, left), (right_id, right) in combinations(
            enumerate(shingle_sets), 2
        )
        if left & right
        and (similarity := Fraction(len(left & right), len(left | right)))
        >= Fraction(str(settings.threshold))
    }


def expected_components(node_count, edges):
    labels = list(range(node_count))
    for left_id, right_id in edges:
        min_label, max_label = sorted((labels[left_id], labels[right_id]))
        labels = [min_label if label == max_label else label for label in labels]
    return labels


def generate_near_duplicates(seed):
    """Generate chains of edited or truncated copies so many pairs lie close to any threshold."""
    rng = random.Random(seed)
    texts = [generate_text((seed, i), rng.randint(3, 90)) for i in range(8)]
    for _ in range(160):
        words = words_of(rng.choice(texts))
        position = rng.randrange(len(words))
        variants = [
            f"{generate_text(rng.random(), 3)} {' '.join(words)}",
            " ".join(words[:-2] or words),
        ]
        texts.append(
            rng.choice(
                [*variants, replace_words(" ".join(words), position), "\n".join(words)]
            )
        )
    rng.shuffle(texts)
    return texts


JOIN_SETTINGS = [
    JoinSettings(slice_length=3, block_bytes=4000),
    JoinSettings(threshold=0.9, shingle_words=2, max_matches=1),
    JoinSettings(threshold=0.4, max_matches=30, block_bytes=9000),
]


@pytest.mark.parametrize("settings", JOIN_SETTINGS)
def test_connected_components_match_brute_force(spark, settings):
    texts = generate_near_duplicates(settings.threshold)
    sizes = [len(shingle_set(text, settings.shingle_words)) for text in texts]
    expected = zip(
        range(len(texts)),
        sizes,
        expected_components(len(texts), brute_force_similar_pairs(texts, settings)),
    )
    assert values(
        jaccard.similarity_components(make_documents(spark, texts), settings)
    ) == [*expected]


@pytest.mark.parametrize("settings", JOIN_SETTINGS[::2])
def test_finds_all_similar_pairs_of_distinct_shingle_sets(
    spark, without_broadcasts, settings
):
    texts = generate_near_duplicates("links")
    members_df, pairs_df = jaccard.find_similar_pairs(
        make_documents(spark, texts), settings
    )
    expected_pairs = brute_force_similar_pairs(texts, settings)
    class_ids = expected_components(
        len(texts),
        [pair for pair, similarity in expected_pairs.items() if similarity == 1],
    )
    assert values(members_df, "doc_id", "class_id") == [*enumerate(class_ids)]
    assert values(pairs_df) == [
        (*pair, float(similarity))
        for pair, similarity in expected_pairs.items()
        if set(pair) <= set(class_ids)
    ]


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    texts = ["a b c d e f g", "A b c d e f\tG h", "k l m n o p", "k l m n o p q"]
    components_df = jaccard.similarity_components(
        make_documents(spark, [*texts, "É x", "é x", "é X"])
    )
    assert [component for _, _, component in values(components_df)] == [
        0,
        0,
        2,
        3,
        4,
        5,
        5,
    ]


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    base_text = generate_text("popular", 150)
    rng = random.Random(1)
    pair_counts = []
    texts = [
        base_text,
        *(
            replace_words(base_text, *rng.sample(range(150), 1 + i % 6))
            for i in range(600)
        ),
    ]
    original_with_sides = jaccard._with_sides

    def with_sides_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_with_sides(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_with_sides", with_sides_spy)
    actual = values(jaccard.similarity_components(make_documents(spark, texts)))
    assert [row[2] for row in actual] == expected_components(
        len(texts), brute_force_similar_pairs(texts, JoinSettings())
    )
    assert sum(pair_counts) < 20 * len(texts)


def test_prefix_extension_stops_at_high_frequency_shingle():
    frequencies = Ragged.with_lengths(
        np.array([3, 3, 3, 3, 900, 900] + [3] * 6), np.array([6, 6])
    )
    min_prefix_lengths = np.array([2, 2])
    sizes = np.array([800, 800])
    assert jaccard.choose_required_matches(
        frequencies, min_prefix_lengths, sizes, 8
    ).tolist() == [3, 5]


def test_edge_case_rows(odd):
    max_text_by_id = dict(
        sorted(
            (doc_id, text or "")
            for doc_id, text in edge_case_rows()
            if doc_id is not None
        )
    )
    expected = [
        (doc_id, len(shingle_set(text, 5)), doc_id)
        for doc_id, text in max_text_by_id.items()
    ]
    assert values(jaccard.similarity_components(odd)) == expected


def test_empty_input(nothing):
    assert values(jaccard.similarity_components(nothing)) == []


def test_rejects_zero_threshold():
    with pytest.raises(InputError):
        JoinSettings(threshold=0)


def test_sample_data_matches_reference_sql(spark, sample_dir):
    expected = run_sql(queries.NEAR_DUPLICATE_GROUPS_SQL, sample_dir)
    assert_same_rows(queries.near_duplicate_groups(spark, sample_dir), expected)

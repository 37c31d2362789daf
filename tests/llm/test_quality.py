"""Test quality metrics against plain Python, and filtering on prose and synthetic bad text."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from netlapse.llm import quality, queries
from tests.builders import values
from tests.llm.documents import (
    COMMON_WORDS,
    make_documents,
    edge_case_rows,
    generate_text,
    words_of,
)
from tests.plans import explain_plan

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_measures(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def run_quality_checks(df):
    return quality.evaluate_quality(df, quality.build_language_references(df))


@pytest.fixture(scope="module")
def references(spark):
    """Build language references from a corpus where most English documents are identical spam."""
    rows = [
        (i, generate_text(i, 200, lang), lang)
        for lang in ("en", "de")
        for i in range(20)
    ]
    rows += [
        (i, generate_text("spam", 200).replace(" ", "$$$ "), "en") for i in range(30)
    ]
    return quality.build_language_references(
        make_documents(spark, [*rows, (0, generate_text(0, 99, "el"), "el")])
    )


def test_quality_metrics_match_python_reference(spark):
    rng = random.Random(5)
    fragments = [
        "a ",
        "a ",
        "b ",
        "B\t",
        "\n",
        "\r\n",
        "😀 <# ",
        "one two three four\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 90))) for _ in range(200)]
    repeated_text = f"{generate_text(1, 15)} and {generate_text(1, 15)} then"
    texts += ["a " * 8, "a " * 9, generate_text(0, 19), generate_text(0, 20)]
    texts += [f"{repeated_text} {generate_text(2, count)}" for count in (67, 68)]
    actual = values(
        run_quality_checks(make_documents(spark, texts)), "doc_id", *MEASURES
    )
    assert actual == [
        (doc_id, *expected_measures(text)) for doc_id, text in enumerate(texts)
    ]
    assert [row[-1] for row in actual[-4:]] == [True, False, True, False]


def test_jensen_shannon_distance(spark):
    cases = [
        ([0.5, 0.5], [0.5, 0.5]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    distances = [quality.jensen_shannon_distance(lit(p), lit(q)) for p, q in cases]
    assert spark.range(1).select(distances).first() == pytest.approx((0, 1, 0.557923))


def test_language_references_exclude_spam(references):
    by_language = {row.lang: row for row in references.collect()}
    assert by_language.keys() == {"en", "de", None}
    assert set(COMMON_WORDS["de"]) == set(by_language["de"].common_words[:7])
    assert sum(by_language["en"].word_shares) == pytest.approx(1)
    assert by_language["en"].character_shares[4] == 0


def test_counts_common_words_regardless_of_length_and_case(spark):
    def generate_text_with_long_word(seed):
        words = words_of(generate_text(seed, 200))
        words[::2] = ["Überhaupt", "überhaupt"] * 50
        return " \n".join(words)

    texts = [generate_text_with_long_word(seed) for seed in range(12)]
    rows = [(0, text, "en") for text in [*texts, texts[0], texts[0], "again " * 5000]]
    references_df = quality.build_language_references(make_documents(spark, rows))
    counts = Counter(word.lower() for text in texts for word in words_of(text))
    top_words = sorted(counts, key=lambda word: (-counts[word], word))[:24]
    english_reference = references_df.where("lang = 'en'").first()
    assert english_reference.common_words == top_words
    assert english_reference.word_shares[:-1] == pytest.approx(
        [counts[word] / counts.total() for word in top_words]
    )

    documents_df = make_documents(
        spark,
        [
            (0, generate_text_with_long_word("judged"), "en"),
            (1, generate_text("judged", 200), "en"),
        ],
    )
    quality_df = quality.evaluate_quality(documents_df, references_df)
    assert values(quality_df, "doc_id", "reason") == [(0, None), (1, "words")]


def test_rejects_low_quality_documents_with_expected_reason(spark, references):
    text = generate_text("judged", 300)
    cases = [
        (text, "en", None),
        (text.replace(" ", " \n "), "en", None),
        (f"{generate_text(1, 24)} 0123-456-789", "en", None),
        (generate_text("judged", 300, "de"), "de", None),
        (generate_text("judged", 300, "el"), "el", None),
        (generate_text("judged", 300, "de"), None, None),
        (generate_text("judged", 300, "de"), "en", "words"),
        (" ".join(word for word in words_of(text) if len(word) > 4), "en", "words"),
        (text.upper(), "en", "characters"),
        (text.replace(" ", "### "), None, "characters"),
        (f"{text} {text}", "en", "repetitive"),
        (generate_text(1, 19), "en", "short"),
    ]
    documents_df = make_documents(
        spark, [(doc_id, text, lang) for doc_id, (text, lang, _) in enumerate(cases)]
    )
    actual = values(
        quality.evaluate_quality(documents_df, references), "doc_id", "reason", "kept"
    )
    assert actual == [
        (doc_id, reason, reason is None) for doc_id, (_, _, reason) in enumerate(cases)
    ]
    assert values(quality.drop_low_quality(documents_df, references)) == values(
        documents_df.where("doc_id < 6")
    )


def test_edge_case_rows(odd):
    expected = [(doc_id, *expected_measures(text)) for doc_id, text in edge_case_rows()]
    actual = values(run_quality_checks(odd), "doc_id", *MEASURES, "kept")
    assert Counter(actual) == Counter((*row, not row[-1]) for row in expected)


def test_empty_input_without_language_column(nothing):
    assert values(run_quality_checks(nothing.drop("lang"))) == []


def test_quality_results_match_sample_labels_without_python_udfs(
    spark, sample_dir, written_plans
):
    quality_df = queries.quality_verdicts(spark, sample_dir)
    plans = "".join([*written_plans, explain_plan(quality_df)])
    assert not any(name in plans for name in ("Python", "Arrow", "Pandas", "RDD"))
    assert "hashpartitioning" not in explain_plan(quality_df)
    labelled_df = quality_df.join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        values(labelled_df.where("NOT base_failed"), "quality", "kept")
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]

"""Quality filtering by distribution divergence, using only DataFrame operations.

Prose in a given language has a typical distribution of character classes and common words. Menus,
spam, tables and all-caps text deviate from it. A document is rejected if either histogram is too far
from its language's reference by Jensen-Shannon distance, or if it is too short or too repetitive.

Evaluation needs no shuffle, and rows are evaluated independently, regardless of id. A null text has
no words. A row whose `lang` is null or has no reference is compared only with the character
distribution pooled across all languages. Without any reference, only the length and repetition
rules apply.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_max,
    arrays_zip,
    char_length,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    lower,
    median,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from netlapse.llm.corpus import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    select_texts_with_row_struct,
    let,
    select_texts,
    with_columns_evaluated_once,
)
from netlapse.operators.joins import broadcast_if_small
from netlapse.sources.scratch import materialize, materialize_step

REPEAT_WINDOW_WORDS = 8
SYMBOL_PATTERN = "[#*$%&|<>]"

# Histogram bins: non-uppercase letters and combining marks (the bulk of any prose); three marked
# classes (uppercase letters, digits and sentence punctuation); all other characters; and word gaps.
_PLAIN_LETTER_PATTERN = r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]"
_MARKED_CLASS_PATTERNS = (
    r"[\p{Lu}\p{Lt}]",
    r"\p{N}",
    r"""[.,;:'"()\p{Pd}\p{Pi}\p{Pf}、。，।،]""",
)
_CLASS_COUNT = len(_MARKED_CLASS_PATTERNS) + 3


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a document.

    Distances range from 0 to 1. To allow for sampling noise in short texts, each squared distance
    threshold is increased by its `slack` divided by the word count.

    Attributes:
        min_words: minimum number of words in a document.
        max_repeat_percent: maximum percentage of words in repeated eight-word windows.
        min_words_for_word_test: shorter documents have too few common words and skip that test.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_character_distance: float = 0.25
    character_slack: float = 2.5
    max_word_distance: float = 0.3
    word_slack: float = 5.0
    min_words_for_word_test: int = 50


def build_language_references(
    documents: DataFrame,
    n_common_words: int = 24,
    min_documents: int = 10,
    min_words: int = 20,
) -> DataFrame:
    """Build per-language reference histograms from texts with at least `min_words` distinct words.

    The input need not be clean: texts are deduplicated, character frequencies are medians, and
    texts with a distinct-word ratio below 20% are excluded. A language needs at least
    `min_documents`. The row with a null `lang` holds character frequencies pooled across languages.

    Returns:
        `lang`, `character_shares`, the lowercased `common_words`, and `word_shares`, whose last
        entry covers all other words.
    """
    texts_df = select_texts(documents, _language_column(documents)).withColumn(
        "digest", xxhash64("text", "lang")
    )
    n_distinct_words = size(array_distinct("words"))
    is_prose = n_distinct_words >= greatest(lit(min_words), col("n_words") / 5)

    def compute_references() -> DataFrame:
        frequencies = when(is_prose, _character_class_histogram()).alias("shares")
        profiles = _with_words(texts_df).select(
            "lang", "n_words", "digest", frequencies
        )
        profiles = materialize(
            profiles.groupBy(profiles.columns).agg(F.count("*").alias("copies"))
        )
        prose_profiles = profiles.where(isnotnull("shares"))
        character_refs = _build_character_references(prose_profiles).where(
            col("documents") >= min_documents
        )
        deduplicated_df = _deduplicate_prose(
            texts_df.where(isnotnull("lang")), profiles
        )
        word_refs = _build_word_references(
            deduplicated_df, prose_profiles, n_common_words
        )
        return character_refs.drop("documents").join(word_refs, "lang", "left")

    return materialize_step(compute_references)


def evaluate_quality(
    documents: DataFrame, references: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and a pass/fail result for each row.

    Returns:
        `doc_id`; `n_words`; `word_chars`; `n_symbols`; `n_dup_lines`, the number of non-blank lines
        that duplicate an earlier line; `n_repeat_words`; `base_failed`, true if too short or
        repetitive; `kept`; `character_distance` and `word_distance`, null where not computed; and
        the rejection `reason`.
    """
    return _apply_quality_rules(
        select_texts(documents, _language_column(documents)), references, rules
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        regexp_count("text", lit(SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
        _count_repeated_lines().cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        "base_failed",
        isnull("reason").alias("kept"),
        "character_distance",
        "word_distance",
        "reason",
    )


def drop_low_quality(
    documents: DataFrame, references: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all their original columns."""
    evaluated_df = _apply_quality_rules(
        select_texts_with_row_struct(documents, _language_column(documents)),
        references,
        rules,
    )
    return evaluated_df.where(isnull("reason")).select("row.*")


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the Jensen-Shannon distance, from 0 to 1, between two arrays that each sum to 1."""

    def divergence(p: Column, q: Column) -> Column:
        return (
            sum(when(a > 0, a * log2(2 * a / (p + q))).otherwise(0.0) for a in (p, q))
            / 2
        )

    return sqrt(F.abs(_array_sum(zip_with(left, right, divergence))))


def _language_column(documents: DataFrame) -> Column:
    lang = col("lang") if "lang" in documents.columns else lit(None)
    return lang.cast("string").alias("lang")


def _with_words(df: DataFrame) -> DataFrame:
    return with_columns_evaluated_once(
        with_columns_evaluated_once(
            df, words=regexp_extract_all("text", lit(WORD_PATTERN), 0)
        ),
        n_words=size("words").cast("long"),
        word_chars=char_length(array_join("words", "")).cast("long"),
    )


def _deduplicate_prose(df: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return distinct prose texts. Joining only duplicate and non-prose digests keeps joins small."""
    is_prose = isnotnull("shares")
    flagged_df = profiles.where(~is_prose | (col("copies") > 1))
    flagged_df = materialize(flagged_df.select("digest", is_prose.alias("is_prose")))
    unique_df = df.join(broadcast_if_small(flagged_df), "digest", "left_anti")
    duplicates_df = df.join(
        broadcast_if_small(flagged_df.where("is_prose")), "digest", "left_semi"
    )
    return unique_df.select("lang", "text").union(
        duplicates_df.select("lang", "text").distinct()
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _normalise_counts(counts: Column) -> Column:
    def divide_by_total(counts: Column, total: Column) -> Column:
        return transform(counts, lambda count: try_divide(count, total))

    return let(
        counts,
        lambda counts: let(
            _array_sum(counts), lambda total: divide_by_total(counts, total)
        ),
    )


def _character_class_histogram() -> Column:
    """Build the character class histogram. Plain letters and whitespace are scanned only once."""

    def count_classes(remaining_chars: Column) -> Column:
        patterns = *_MARKED_CLASS_PATTERNS, f"[^{''.join(_MARKED_CLASS_PATTERNS)}]"
        class_counts = (
            regexp_count(remaining_chars, lit(pattern)) for pattern in patterns
        )
        return array(
            col("word_chars") - char_length(remaining_chars), *class_counts, "n_words"
        )

    return _normalise_counts(
        let(
            regexp_replace(
                "text", f"[a-z{WHITESPACE_PATTERN}{_PLAIN_LETTER_PATTERN}]+", ""
            ),
            count_classes,
        )
    )


def _common_word_histogram() -> Column:
    """Build the histogram of the reference's common words, with one bin for all other words.

    The words are joined into a string, each padded with its own spaces, and a word is counted by
    how much removing it shortens that string. This is several times faster than searching an array.
    Words longer than the longest common word cannot match, so they are filtered out first.
    """

    def pad_with_spaces(text: Column) -> Column:
        return concat(lit(" "), text, lit(" "))

    def count_occurrences(text: Column, word: Column) -> Column:
        return (octet_length(text) - octet_length(replace(text, word))) / octet_length(
            word
        )

    candidates = let(
        array_max(transform("common_words", lambda word: char_length(word))),
        lambda max_length: F.filter(
            "words", lambda word: char_length(word) <= max_length
        ),
    )
    counts = let(
        pad_with_spaces(lower(array_join(candidates, "  "))),
        lambda text: transform(
            "common_words", lambda word: count_occurrences(text, pad_with_spaces(word))
        ),
    )
    return _normalise_counts(
        let(
            counts,
            lambda word_counts: array_append(
                word_counts, col("n_words") - _array_sum(word_counts)
            ),
        )
    )


def _build_character_references(profiles: DataFrame) -> DataFrame:
    """Compute median frequencies. Rounding first limits each median to about 1,000 counters."""
    medians = (
        median(F.round(col("shares")[index], 3)) for index in range(_CLASS_COUNT)
    )
    group_keys = array_distinct(array("lang", lit(None)))
    return (
        profiles.select(explode(group_keys).alias("lang"), "shares")
        .groupBy("lang")
        .agg(F.count("*").alias("documents"), array(*medians).alias("character_shares"))
        .withColumn("character_shares", _normalise_counts(col("character_shares")))
    )


def _build_word_references(
    prose_df: DataFrame, profiles: DataFrame, n_common_words: int
) -> DataFrame:
    """Compute top-word frequencies. Spark ranks map-side first, so no task gets a full vocabulary."""
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "word"))
    top_words_df = (
        prose_df.select(
            "lang", explode(split(lower("text"), WHITESPACE_PATTERN)).alias("word")
        )
        .where(col("word") != "")
        .groupBy("lang", "word")
        .count()
        .withColumn("rank", rank)
        .where(col("rank") <= n_common_words)
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("rank", "word", "count"))).alias("top"))
    )
    totals_df = profiles.groupBy("lang").agg(F.sum("n_words").alias("total"))
    n_other_words = (col("total") - _array_sum(col("top.count"))).cast("long")
    return top_words_df.join(totals_df, "lang").select(
        "lang",
        col("top.word").alias("common_words"),
        _normalise_counts(array_append("top.count", n_other_words)).alias(
            "word_shares"
        ),
    )


def _count_repeated_lines() -> Column:
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(lines, lambda lines: size(lines) - size(array_distinct(lines)))


def _with_window_hashes(df: DataFrame) -> DataFrame:
    """Add `windows`, the 64-bit hashes of sliding eight-word windows, built by pairwise hashing."""
    col_name, width = "words", 1
    while width < REPEAT_WINDOW_WORDS:
        n_windows = greatest(size(col_name) - width, lit(0))
        halves = F.slice(col_name, 1, n_windows), F.slice(
            col_name, width + 1, n_windows
        )
        col_name = f"windows_of_{2 * width}"
        width = 2 * width
        df = with_columns_evaluated_once(
            df, **{col_name: zip_with(*halves, lambda a, b: xxhash64(a, b))}
        )
    return df.withColumnRenamed(col_name, "windows")


def _count_repeated_words() -> Column:
    """Count the words covered by duplicate windows. Most texts have none and skip the sort."""

    def find_duplicate_starts(entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_entry = get(entries, index - 1)
            next_entry = get(entries, index + 1)
            return (entry.windows == prev_entry.windows) | (
                entry.windows == next_entry.windows
            )

        return sort_array(F.filter(entries, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, index: get(starts, index + 1) - start)
        width = lit(REPEAT_WINDOW_WORDS)
        return aggregate(gaps, lit(0), lambda total, gap: total + least(gap, width))

    entries = arrays_zip("windows", sequence(lit(1), size("windows")).alias("start"))
    has_duplicates = size(array_distinct("windows")) < size("windows")
    count = let(let(sort_array(entries), find_duplicate_starts), count_covered_words)
    return when(has_duplicates, count).otherwise(0).cast("long")


def _apply_quality_rules(
    df: DataFrame, references: DataFrame, rules: QualityRules
) -> DataFrame:
    references = materialize(references)
    (pooled_ref,) = (
        references.where(isnull("lang")).agg(F.max("character_shares")).first()
    )
    df = _with_window_hashes(
        _with_words(df.join(broadcast_if_small(references), "lang", "left"))
    )
    df = with_columns_evaluated_once(df, n_repeat_words=_count_repeated_words())

    n_words = col("n_words")
    is_short = n_words < rules.min_words
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = is_short | is_repetitive
    has_word_test = (n_words >= rules.min_words_for_word_test) & isnotnull(
        "common_words"
    )
    character_ref = coalesce("character_shares", lit(pooled_ref).cast("array<double>"))
    character_distance = jensen_shannon_distance(
        _character_class_histogram(), character_ref
    )
    word_distance = jensen_shannon_distance(
        _common_word_histogram(), col("word_shares")
    )
    df = with_columns_evaluated_once(
        df,
        base_failed=base_failed,
        character_distance=when(~base_failed, character_distance),
        word_distance=when(~base_failed & has_word_test, word_distance),
    )

    def adjust_threshold(max_distance: float, slack: float) -> Column:
        return sqrt(max_distance**2 + try_divide(lit(slack), n_words))

    character_threshold = adjust_threshold(
        rules.max_character_distance, rules.character_slack
    )
    word_threshold = adjust_threshold(rules.max_word_distance, rules.word_slack)
    return df.withColumn(
        "reason",
        when(is_short, "short")
        .when(is_repetitive, "repetitive")
        .when(col("character_distance") > character_threshold, "characters")
        .when(col("word_distance") > word_threshold, "words"),
    )

"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering.

The filter follows Wang, Li and Feng, "Can We Beat the Prefix Filtering?" (2012). With shingles
sorted by ascending frequency, two sets with an overlap of at least `o` share `m` shingles among
their first `size - o + m`. `m` is chosen per document by a cost model based on corpus-wide
frequencies, and only pairs with enough prefix matches are verified.

Each document is represented by its distinct shingles of `shingle_words` words, with ASCII letters
lowercased. A shorter text is a single shingle. A null or blank text has none and matches nothing.
Shingles are compared by 64-bit hash. Rows with a null ID are not reported, and rows with the same
ID are treated as one document, using the maximum text value. Empty input produces empty output.
"""

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from netlapse.errors import InputError
from netlapse.llm.arrays import Ragged, find, mix64, concat_ranges, prefix_sums
from netlapse.llm.blocks import (
    BLOCK_BYTES,
    DocumentBlocks,
    KeyValueTable,
    truncate_hashes,
)
from netlapse.llm.corpus import with_columns_evaluated_once, exclude_doc_ids
from netlapse.llm.shingles import SHINGLE_WORDS, shingle_sets
from netlapse.operators.components import connected_components
from netlapse.operators.joins import join_salted, with_group_aggregates
from netlapse.sources.scratch import materialize, materialize_step

# Verifying this many shingles of a pair costs about as much as counting one prefix match.
_SHINGLES_PER_MATCH = 16


@dataclass(frozen=True)
class JoinSettings:
    """Similarity and tuning settings. Only `threshold` and `shingle_words` affect the result.

    Attributes:
        threshold: Minimum Jaccard similarity for two documents to match.
        shingle_words: Number of words per shingle.
        max_matches: Maximum number of prefix matches a document may require.
        slice_length: Target number of documents from one posting list joined in a single task.
        block_bytes: Bytes of text a task holds at a time.
    """

    threshold: float = 0.75
    shingle_words: int = SHINGLE_WORDS
    max_matches: int = 8
    slice_length: int = 256
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise InputError("the threshold must be above 0 and at most 1")

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so rounding never drops a pair exactly at it."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


class SimilarPairs(NamedTuple):
    """Join result, with identical sets grouped into equivalence classes keyed by smallest ID.

    Attributes:
        members: `doc_id`, `n_shingles` and `class_id` for each document.
        links: `low`, `high` and `similarity` for each pair of similar classes.
    """

    members: DataFrame
    links: DataFrame


def find_similar_pairs(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> SimilarPairs:
    """Find all similar pairs of distinct sets. A group of n near-duplicates yields about n^2/2."""
    members, classes = _build_equivalence_classes(documents, settings)
    postings = _build_prefix_postings(classes.withColumn("group", col("id")), settings)
    return SimilarPairs(
        members,
        _verify_candidate_pairs(
            _match_across_groups(postings, settings), classes, settings
        ),
    )


def similarity_components(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id`, the connected component's smallest ID.

    Computes the components of the `find_similar_pairs` graph without enumerating every pair.
    Documents are first compared with one pivot per prefix shingle, which connects most
    near-duplicates in linear time. The exhaustive search then covers only unconnected pairs.
    """

    def compute() -> DataFrame:
        members, classes = _build_equivalence_classes(documents, settings)
        seed_edges = _verify_candidate_pairs(
            _match_with_pivots(_build_prefix_postings(classes, settings)),
            classes,
            settings,
        )
        groups = connected_components(seed_edges.select("low", "high")).toDF(
            "id", "group"
        )
        grouped = classes.drop("shared").join(groups, "id", "left")
        grouped = materialize(grouped.withColumn("group", coalesce("group", "id")))
        cross_group_matches = _match_across_groups(
            _build_prefix_postings(grouped, settings), settings
        )
        cross_group_edges = _verify_candidate_pairs(
            cross_group_matches, classes, settings
        )
        edges = cross_group_edges.select("low", "high").union(
            groups.select("group", "id")
        )
        components = connected_components(edges).toDF("class_id", "component")
        return join_salted(members, components, ["class_id"], "doc_id", "left").select(
            "doc_id",
            "n_shingles",
            coalesce("component", "class_id").alias("component_id"),
        )

    return materialize_step(compute)


def drop_near_duplicates(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the document with the smallest ID in each component, plus any rows with a null ID."""
    components = similarity_components(documents, settings)
    return exclude_doc_ids(
        documents, components.where(col("doc_id") != col("component_id"))
    )


def choose_required_matches(
    frequencies: Ragged,
    min_prefix_lengths: np.ndarray,
    set_sizes: np.ndarray,
    max_matches: int,
) -> np.ndarray:
    """Choose the number of prefix matches that minimises each document's estimated cost.

    Each extra required match extends the prefix by one shingle, whose occurrences in other
    documents must all be counted. In exchange, fewer candidates qualify for verification.

    Args:
        frequencies: Document frequency of each shared shingle, in prefix order.
        min_prefix_lengths: Prefix length that guarantees one match, per document.
        set_sizes: Number of shingles per document.
    """
    match_counts = np.arange(1, max_matches + 1)
    starts = frequencies.offsets[:-1, None]
    lengths = min_prefix_lengths[:, None] + match_counts - 1
    cumulative_postings = prefix_sums(frequencies.values - 1)
    filter_cost = (
        cumulative_postings.take(starts + lengths, mode="clip")
        - cumulative_postings[starts]
    )
    cost = (
        filter_cost
        + filter_cost / match_counts * set_sizes[:, None] / _SHINGLES_PER_MATCH
    )
    return match_counts[
        np.where(lengths <= frequencies.lengths[:, None], cost, np.inf).argmin(axis=1)
    ]


@dataclass(frozen=True)
class _ShingleFrequencyAggregator:
    """Computes the document frequency of each shingle, then builds each document's prefix.

    Shingles unique to one document sort first and cannot match, so they are dropped. Most
    documents have too many unique shingles to reach the threshold, and retain no shingles at all.
    """

    settings: JoinSettings
    bucket_bits: int

    fact_type = np.dtype(np.int64)
    schema = (
        "doc_id long, n_shingles long, digest binary, shared array<long>, prefix array<long>, "
        "n_shared long, matches long, centrality double"
    )

    def summarise(self, block: pa.Table) -> KeyValueTable:
        return KeyValueTable(*np.unique(self._sets(block)[1], return_counts=True))

    def combine(self, facts: Ragged) -> np.ndarray:
        return facts.sums(facts.values)

    def finish(self, block: pa.Table, combined: KeyValueTable) -> pa.Table:
        sets, keys = self._sets(block)
        unique_keys, inverse, counts = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        found, combined_indices = find(combined.keys, unique_keys)
        counts[found] = combined.values[combined_indices]
        frequency = counts[inverse]

        numerator, denominator = self.settings.ratio
        min_overlap = -(-sets.lengths * numerator // denominator)
        can_match = sets.sums(frequency > 1) >= min_overlap
        keep_mask = (frequency > 1) & np.repeat(can_match, sets.lengths)
        shared = sets.where(keep_mask)
        order = np.lexsort((frequency[keep_mask], shared.row_of_each_value()))
        shared = Ragged(shared.values[order].view(np.int64), shared.offsets)
        frequencies = Ragged(frequency[keep_mask][order], shared.offsets)

        min_prefix_lengths = np.maximum(shared.lengths - min_overlap + 1, 0)
        required_matches = choose_required_matches(
            frequencies, min_prefix_lengths, sets.lengths, self.settings.max_matches
        )
        in_prefix = concat_ranges(0, shared.lengths) < np.repeat(
            min_prefix_lengths + required_matches - 1, shared.lengths
        )
        digest_halves = [
            sets.sums(hashes, np.uint64) for hashes in (sets.values, mix64(sets.values))
        ]
        digests = Ragged(
            np.column_stack(digest_halves).ravel(), 2 * np.arange(len(sets) + 1)
        )
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "n_shingles": sets.lengths,
                "digest": digests.to_binary(),
                "shared": shared.to_lists(),
                "prefix": shared.where(in_prefix).to_lists(),
                "n_shared": shared.lengths,
                "matches": required_matches,
                "centrality": sets.sums(np.log(frequency), float)
                / np.maximum(sets.lengths, 1),
            }
        )

    def _sets(self, block: pa.Table) -> tuple[Ragged, np.ndarray]:
        sets = shingle_sets(Ragged.of(block["text"]), self.settings.shingle_words)
        return sets, truncate_hashes(sets.values, self.bucket_bits)


def _build_equivalence_classes(
    documents: DataFrame, settings: JoinSettings
) -> tuple[DataFrame, DataFrame]:
    """Return each document's class assignment, and one row per class that could match another."""
    blocks = DocumentBlocks(documents, settings.block_bytes)
    sets = materialize(
        blocks.take_census(_ShingleFrequencyAggregator(settings, blocks.bucket_bits))
    )
    can_match = col("n_shared") > 0
    columns = ["doc_id", "n_shingles"]
    assignments = with_group_aggregates(
        sets.where(can_match), ["digest"], "doc_id", class_id=F.min("doc_id")
    )
    singletons = sets.where(~can_match).select(*columns, "doc_id")
    members = materialize(assignments.select(*columns, "class_id").union(singletons))
    duplicates = members.where(col("doc_id") != col("class_id"))
    classes = exclude_doc_ids(sets.where(can_match), duplicates).drop("digest")
    return members, classes.withColumnsRenamed({"doc_id": "id", "n_shingles": "size"})


def _build_prefix_postings(classes: DataFrame, settings: JoinSettings) -> DataFrame:
    """Build one posting for each shingle that could be a similar pair's first common shingle.

    The overlap is then bounded by the number of shingles from that position onward. This bound
    determines `reach`, the size of the largest set that can still meet the threshold.
    """
    numerator, denominator = settings.ratio
    max_overlap = col("n_shared") - col("position")
    max_match_size = floor(max_overlap * (numerator + denominator) / numerator) - col(
        "size"
    )
    return (
        classes.select("*", posexplode("prefix").alias("position", "shingle"))
        .where(max_overlap * denominator >= col("size") * numerator)
        .withColumn("reach", max_match_size)
        .drop("shared", "prefix")
    )


def _posting_struct(*extra_columns: str) -> Column:
    return struct("id", "size", "reach", *extra_columns)


def _match_with_pivots(postings: DataFrame) -> DataFrame:
    """Pair each posting with the highest-centrality document in its posting list."""
    pivot = F.max(struct("centrality", _posting_struct().alias("side")))
    return with_group_aggregates(postings, ["shingle"], "id", pivot=pivot).select(
        _posting_struct().alias("one"), col("pivot.side").alias("other")
    )


def _match_across_groups(postings: DataFrame, settings: JoinSettings) -> DataFrame:
    """Pair postings from different groups, emitting each pair once per shingle.

    Every such pair has a member outside the posting list's largest group, so only those postings
    probe the list. A probe is skipped if the size bounds rule out every member of that group and it
    cannot be the smaller set of any similar pair. To limit skew, long lists are split into slices
    that are probed in separate tasks.
    """
    group_stats = postings.groupBy("shingle", "group").agg(
        count("*").alias("count"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
    )
    shingle_stats = group_stats.groupBy("shingle").agg(
        F.max(struct("count", "group", "size", "reach")).alias("main"),
        ceil(F.sum("count") / settings.slice_length).alias("slices"),
        count("*").alias("groups"),
    )
    size = col("size")
    max_match_size = col("reach")
    can_match_main = (col("main.size") <= max_match_size) & (size <= col("main.reach"))
    is_probe = (col("group") != col("main.group")) & (
        can_match_main | (size <= max_match_size)
    )
    multi_group_postings = materialize(
        join_salted(postings, shingle_stats.where(col("groups") > 1), ["shingle"], "id")
        .withColumn("probes", is_probe)
        .select("shingle", "slices", _posting_struct("group", "probes").alias("side"))
    )
    salted_postings = multi_group_postings.select(
        "shingle",
        pmod(xxhash64("side.id"), "slices").alias("slice"),
        col("side").alias("other"),
    )
    replicated_probes = multi_group_postings.where("side.probes").select(
        "shingle",
        explode(sequence(lit(0), col("slices") - 1)).alias("slice"),
        col("side").alias("one"),
    )
    return (
        replicated_probes.join(salted_postings, ["shingle", "slice"])
        .where(col("one.group") != col("other.group"))
        .where(~col("other.probes") | (col("one.id") < col("other.id")))
    )


def _verify_candidate_pairs(
    matches: DataFrame, classes: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Verify pairs with an initial prefix match and return those that meet the threshold.

    Extended prefixes only add matches to existing pairs and never generate new ones. Full sets are
    joined in only for pairs that have as many prefix matches as both documents can guarantee.
    """
    numerator, denominator = settings.ratio
    left, right = col("one"), col("other")
    matched_pairs = materialize(
        matches.where(
            (left.id != right.id)
            & (left.size <= right.reach)
            & (right.size <= left.reach)
        )
        .select(
            least(left.id, right.id).alias("low"),
            greatest(left.id, right.id).alias("high"),
        )
        .distinct()
    )

    min_overlap = ceil((left.size + right.size) * numerator / (numerator + denominator))
    required_matches = least(left.matches, right.matches)
    prefixes = (
        F.slice(
            side.prefix,
            1,
            greatest(side.n_shared - min_overlap + required_matches, lit(0)),
        )
        for side in (left, right)
    )
    candidates = materialize(
        _with_sides(matched_pairs, classes, "size", "n_shared", "matches", "prefix")
        .where(F.size(array_intersect(*prefixes)) >= required_matches)
        .select("low", "high")
    )

    overlap = F.size(array_intersect(left.shared, right.shared))
    return materialize(
        with_columns_evaluated_once(
            _with_sides(candidates, classes, "size", "shared"), overlap=overlap
        )
        .where(col("overlap") >= min_overlap)
        .withColumn(
            "similarity", col("overlap") / (left.size + right.size - col("overlap"))
        )
        .select("low", "high", "similarity")
    )


def _with_sides(pairs: DataFrame, classes: DataFrame, *columns: str) -> DataFrame:
    """Join in columns of the `low` and `high` classes as the structs `one` and `other`."""
    for side, join_key, salt_column in (
        ("one", "low", "high"),
        ("other", "high", "low"),
    ):
        lookup = classes.select(col("id").alias(join_key), struct(*columns).alias(side))
        pairs = join_salted(pairs, lookup, [join_key], salt_column)
    return pairs

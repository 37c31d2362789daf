"""Queries that run each corpus operator with its production settings on a directory of tables.

Queries that can be expressed in SQL are followed by an independent DuckDB implementation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2

from netlapse.llm import (
    bpe,
    exact_dedup,
    jaccard,
    language,
    packing,
    passages,
    quality,
    token_counts,
    toxicity,
    warc,
)
from netlapse.llm.vocabularies import resolve_tokenizer_path
from netlapse.sources.paths import SharedPath
from netlapse.sources.scratch import new_scratch_path

TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
END_ID = 0


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    return passages.cut_repeated_passages(read_table(spark, data_dir))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding 20% out of training for evaluation."""
    documents = read_table(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    model = language.train_language_model(documents.where(~held_out))
    predictions = language.identify_languages(documents, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    pieces = packing.pack_documents(
        read_table(spark, data_dir), resolve_tokenizer_path(TOKENIZER), END_ID
    )
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates using a Jaccard similarity threshold of 0.75 on five-word shingles."""
    return jaccard.similarity_components(read_table(spark, data_dir))


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(w) - 3, 2)), lambda i: array_to_string(w[i:i + 4], ' '))) AS shingle
    FROM words WHERE len(w) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM words LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT one, other FROM common c JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * c.n >= 75 * (a.n + b.n - c.n)),
reached AS (
    SELECT doc_id, doc_id AS target FROM sizes
    UNION SELECT doc_id, other FROM reached JOIN links ON target = one)
SELECT doc_id, n AS n_shingles, min(target) AS component_id
FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the sequence length."""
    counts = token_counts.count_tokens(
        read_table(spark, data_dir), resolve_tokenizer_path(TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > packing.SEQUENCE_LENGTH)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC to shared scratch storage, then read them back and summarise each."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_warc(read_table(spark, data_dir, "pages"), archive_dir)
    SharedPath(spark, archive_dir).remove_on_exit()
    return warc.summarise_archived_pages(warc.read_warc(spark, archive_dir))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    return exact_dedup.find_exact_duplicates(read_table(spark, data_dir))


EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS normalised
    FROM documents)
SELECT doc_id,
    first_value(doc_id) OVER (PARTITION BY normalised ORDER BY code_points DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY normalised) AS group_size,
    doc_id = keep_id AS kept,
    sha256(normalised) AS text_sha256
FROM texts
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's quality against references built from the same corpus."""
    documents = read_table(spark, data_dir)
    return quality.evaluate_quality(
        documents, quality.build_language_references(documents)
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded text."""
    ranks_path = resolve_tokenizer_path(MULTILINGUAL_RANKS)
    encoded_df = bpe.encode(read_table(spark, data_dir), ranks_path)
    return bpe.decode(encoded_df, ranks_path, check_offsets=True).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's severity from 0 to 3 with a model trained on the binary `labels`."""
    documents = read_table(spark, data_dir)
    model = toxicity.train_on_flags(documents, read_table(spark, data_dir, "labels"))
    return toxicity.score_toxicity(documents, model)

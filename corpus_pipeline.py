"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve their input columns. Each stage's output is materialized to the shared
scratch directory, so losing an executor never recomputes more than one stage.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from netlapse.llm import exact_dedup, jaccard, packing, passages, quality
from netlapse.llm.queries import END_ID, TOKENIZER, read_table
from netlapse.llm.vocabularies import resolve_tokenizer_path
from netlapse.session import build_session
from netlapse.sources.scratch import materialize_step


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive or outliers for their language."""
    return quality.drop_low_quality(docs, quality.build_language_references(docs))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace differences. Null text is treated as empty."""
    return exact_dedup.drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, plus rows with no words or no id."""
    return jaccard.drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long passages that also occur in an earlier document. Other rows are unchanged."""
    return passages.drop_repeated_passages(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all token ids into sequences, one row per segment. Null text is treated as empty."""
    return packing.pack_documents(docs, resolve_tokenizer_path(TOKENIZER), END_ID)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("exact_dedup", keep_one_copy),
    ("ngram_jaccard_join", keep_one_near_copy),
    ("substring_dedup", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Empty input yields empty output."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_step(partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description="Clean and pack a corpus.")
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences, as Parquet")
    options = parser.parse_args()
    segments = run(build_session(), options.data)
    packing.assemble_sequences(segments, pad_id=END_ID).write.parquet(options.output)


if __name__ == "__main__":
    main()

"""Test that results are unchanged when tasks fail partway through and are retried."""

import os
import uuid

import pytest
from pyspark import TaskContext

import corpus_pipeline
from netlapse.llm import packing, warc
from tests.builders import values
from tests.llm.documents import make_documents, replace_words, generate_text


@pytest.fixture
def stored(spark, tmp_path):
    clean_texts = [generate_text(seed, 150) for seed in range(30)]
    duplicates = [
        clean_texts[0],
        replace_words(clean_texts[1], 70),
        f"{generate_text('own', 200)} {clean_texts[2]}",
    ]
    make_documents(spark, clean_texts + duplicates).write.parquet(
        str(tmp_path / "documents")
    )
    return spark.read.parquet(str(tmp_path / "documents"))


@pytest.fixture
def unreliable(stored, tmp_path, configure):
    """Wrap `stored` so the first attempt to read a partition crashes after a few rows."""
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "2")

    def crash_on_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 3 and TaskContext.get().attemptNumber() == 0:
                (tmp_path / f"death-{uuid.uuid4()}").touch()
                os._exit(1)
            yield batch

    yield stored.mapInArrow(crash_on_first_attempt, stored.schema)
    assert any(tmp_path.glob("death-*"))


@pytest.mark.parametrize(
    "name", ["exact_dedup", "ngram_jaccard_join", "substring_dedup"]
)
def test_retries_do_not_change_stage_output(spark, stored, unreliable, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    actual = values(stage(spark, unreliable, ""))
    assert actual == values(stage(spark, stored, "")) != values(stored)


def test_retries_do_not_change_packing_output(stored, unreliable, tokenizer_path):
    pieces = values(packing.pack_documents(unreliable, tokenizer_path, end_id=0))
    assert pieces == values(packing.pack_documents(stored, tokenizer_path, end_id=0))


def test_archives_each_page_exactly_once_despite_retries(
    spark, stored, unreliable, tmp_path
):
    output_dir = str(tmp_path / "archives")
    warc.write_warc(
        unreliable.selectExpr("doc_id AS page_id", "'' AS url", "text AS html"),
        output_dir,
    )
    archived_df = warc.summarise_archived_pages(warc.read_warc(spark, output_dir))
    assert values(archived_df, "page_id") == values(stored, "doc_id")

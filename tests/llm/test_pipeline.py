"""Test that the pipeline applies each stage's filtering and handles edge-case rows."""

import struct

import pytest

import corpus_pipeline
from tests.builders import values
from tests.llm.documents import make_documents, replace_words, generate_text

STAGES = dict(corpus_pipeline.STAGES)
FIRST, LAST = -(2**63), 2**63 - 1
EDGE_CASE_IDS = [None, None, FIRST, 1, 2, 3, 4, 4, 5, 5, 6, LAST]


def test_packs_only_quality_filtered_and_deduplicated_text(
    spark, tmp_path, library_ids
):
    clean_texts = [generate_text(seed, 150) for seed in range(20)]
    unique_prefix = f"{generate_text('own', 200)} and "
    rejected_texts = [
        generate_text("shouted", 150).upper(),
        clean_texts[0],
        replace_words(clean_texts[1], 70),
    ]
    texts = [*clean_texts, *rejected_texts, unique_prefix + clean_texts[2]]
    documents_df = make_documents(
        spark, [(doc_id, text, "en") for doc_id, text in enumerate(texts)]
    )
    documents_df.write.parquet(str(tmp_path / "documents.parquet"))
    pieces_df = corpus_pipeline.run(spark, str(tmp_path))
    token_ids_by_doc = {}
    for doc_id, _, ids in values(pieces_df, "doc_id", "start", "ids"):
        token_ids_by_doc.setdefault(doc_id, []).extend(
            token_id for (token_id,) in struct.iter_unpack("<I", ids)
        )
    expected = dict(enumerate(clean_texts)) | {23: unique_prefix}
    assert token_ids_by_doc == {
        doc_id: [*library_ids(text), 0] for doc_id, text in expected.items()
    }


@pytest.mark.parametrize(
    ("stage", "kept_ids"),
    [
        ("quality_rules", [None, 4, 4, 5, 5, LAST]),
        ("exact_dedup", [None, FIRST, 3, 4, 5, 5, 6, LAST]),
        ("ngram_jaccard_join", EDGE_CASE_IDS),
        ("substring_dedup", EDGE_CASE_IDS),
    ],
)
def test_stage_preserves_schema_and_values_of_retained_edge_case_rows(
    spark, odd, stage, kept_ids
):
    result_df = STAGES[stage](spark, odd, "")
    rows = values(result_df)
    assert result_df.dtypes == odd.dtypes
    assert [row[0] for row in rows] == kept_ids
    assert set(rows) <= set(values(odd))


def test_empty_input(spark, nothing, tmp_path):
    nothing.write.parquet(str(tmp_path / "documents.parquet"))
    assert values(corpus_pipeline.run(spark, str(tmp_path))) == []

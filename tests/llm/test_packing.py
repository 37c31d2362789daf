"""Test that packed sequences contain every token of every document exactly once."""

import struct
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from netlapse.llm import packing, queries
from tests.builders import values
from tests.llm.documents import make_documents, edge_case_rows, generate_text
from tests.plans import explain_plan

END_TOKEN_ID = 0


def unpack_token_ids(packed_ids):
    return struct.unpack(f"<{len(packed_ids) // 4}I", packed_ids)


def reassemble_documents(pieces_df, sequence_length):
    """Reassemble documents from packed pieces, asserting that the sequences have no gaps."""
    documents, position, current_ids = [], 0, ()
    for piece in pieces_df.orderBy("sequence_id", "offset").collect():
        assert (piece.sequence_id, piece.offset) == divmod(position, sequence_length)
        assert piece.start == len(current_ids)
        assert (
            0
            < piece.length
            == len(unpack_token_ids(piece.ids))
            <= sequence_length - piece.offset
        )
        position = position + piece.length
        current_ids = current_ids + unpack_token_ids(piece.ids)
        if len(current_ids) == piece.doc_tokens:
            documents.append((piece.doc_id, current_ids))
            current_ids = ()
    assert not current_ids
    return Counter(documents)


@pytest.mark.parametrize("length", [1, 7, 64])
def test_offsets_are_contiguous_across_batches_and_partitions(
    spark, configure, tokenizer_path, library_ids, length
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    texts = [*(generate_text(count, count) for count in range(20)), "a<|endoftext|>b"]
    pieces_df = packing.pack_documents(
        make_documents(spark, texts, 5), tokenizer_path, END_TOKEN_ID, length
    )
    expected = Counter(
        (doc_id, (*library_ids(text), END_TOKEN_ID))
        for doc_id, text in enumerate(texts)
    )
    assert reassemble_documents(pieces_df, length) == expected


@pytest.mark.parametrize(("words", "last_size"), [(9, 2), (10, 8), (15, 8)])
def test_pads_last_sequence_unless_length_is_power_of_two(
    spark, tokenizer_path, library_ids, words, last_size
):
    pieces_df = packing.pack_documents(
        make_documents(spark, [" a" * words]), tokenizer_path, END_TOKEN_ID, 8
    )
    first, last = sorted(
        packing.assemble_sequences(pieces_df, pad_id=9, sequence_length=8).collect()
    )
    expected = (*library_ids(" a" * words), END_TOKEN_ID, *[9] * 8)
    assert unpack_token_ids(first.ids + last.ids) == expected[: 8 + last_size]
    assert (last.n_tokens, last.boundaries) == (words - 7, [(0, words - 7, 0, 8)])


def test_edge_case_rows(odd, tokenizer_path, library_ids, without_broadcasts):
    expected = Counter(
        (doc_id, (*library_ids(text), END_TOKEN_ID))
        for doc_id, text in edge_case_rows()
    )
    assert (
        reassemble_documents(
            packing.pack_documents(odd, tokenizer_path, END_TOKEN_ID), 1024
        )
        == expected
    )


def test_empty_input(nothing, tokenizer_path):
    assert values(packing.pack_documents(nothing, tokenizer_path, END_TOKEN_ID)) == []


def test_packs_sample_data_without_shuffling_token_ids(spark, sample_dir, library_ids):
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    token_ids_by_doc = {
        row["doc_id"]: [*library_ids(row["text"]), END_TOKEN_ID] for row in rows
    }
    pieces_df = queries.packed_pieces(spark, sample_dir)
    pieces = pieces_df.collect()
    for piece in pieces:
        expected_ids = token_ids_by_doc[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(
            struct.pack(f"<{piece.length}I", *expected_ids)
        )
    total_tokens = sum(map(len, token_ids_by_doc.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert max(piece.sequence_id for piece in pieces) == (total_tokens - 1) // 1024
    assert "hashpartitioning" not in explain_plan(pieces_df)

"""Test pre-tokens, token IDs and token counts against the reference tokenizer libraries."""

import hashlib
import struct
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from netlapse.errors import InputError
from netlapse.llm import bpe, queries, token_counts
from netlapse.llm.arrays import Ragged
from netlapse.llm.pretokens import PreTokens
from netlapse.llm.vocabularies import (
    PieceCache,
    RankFile,
    TokenizerFile,
    resolve_tokenizer_path,
)
from tests.builders import values
from tests.llm.documents import make_documents, edge_case_rows, generate_text
from tests.plans import explain_plan

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
FRAGMENTS = [*"'' \n\tstrevmldS1½!é字😀\0\x1c\x85 ́", "'ll", "<|endoftext|>", "<|endof"]
EDGE_CASE_TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=5
)
HYPOTHESIS_SETTINGS = settings(max_examples=400, deadline=None)


def pack_uint32(numbers):
    return struct.pack(f"<{len(numbers)}I", *numbers)


@pytest.fixture(scope="module")
def rank_path():
    return resolve_tokenizer_path(queries.MULTILINGUAL_RANKS)


@pytest.fixture(scope="module")
def ranks(rank_path):
    return RankFile(rank_path)


@pytest.fixture(scope="module")
def encoding(ranks):
    return tiktoken.Encoding(
        "own",
        pat_str=PRETOKENIZER_PATTERN,
        mergeable_ranks=ranks.ranks,
        special_tokens={},
    )


@pytest.fixture(scope="module")
def tokenizer(tokenizer_path):
    return TokenizerFile(tokenizer_path)


@HYPOTHESIS_SETTINGS
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=5))
def test_pretokenizer_matches_reference_regex(texts):
    actual = PreTokens(Ragged.of(pa.array(texts, pa.string())))
    expected = [regex.findall(PRETOKENIZER_PATTERN, text) for text in texts]
    assert [piece.tobytes().decode() for piece in actual.pieces] == sum(expected, [])
    assert actual.per_text.lengths.tolist() == [*map(len, expected)]


@HYPOTHESIS_SETTINGS
@given(EDGE_CASE_TEXTS)
def test_token_ids_match_reference_library_for_both_vocabulary_formats(
    ranks, encoding, tokenizer, library_ids, texts
):
    text_array = pa.array(texts, pa.string())
    assert [ids.tolist() for ids in ranks.encode(text_array)] == [
        *map(encoding.encode_ordinary, texts)
    ]
    assert [ids.tolist() for ids in tokenizer.encode(text_array)] == [
        *map(library_ids, texts)
    ]


def test_unicode_character_classes_match_tiktoken(ranks, encoding):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 7),
        *range(0xE000, 0x33000, 7),
    ]
    text = "".join(
        f"{chr(code_point)}'s 1{chr(code_point)} " for code_point in code_points
    )
    assert ranks.encode(pa.array([text])).values.tolist() == encoding.encode_ordinary(
        text
    )


def test_cache_is_bounded_and_retains_earliest_entries():
    cache = PieceCache(list, max_bytes=1000)
    assert [cache[bytes([byte])] for byte in range(99)] == [
        pack_uint32([byte]) for byte in range(99)
    ]
    assert len(cache) < 10 and b"\0" in cache


def test_rejects_unsupported_tokenizers_and_unknown_token_ids(ranks):
    with pytest.raises(InputError):
        TokenizerFile(resolve_tokenizer_path("word_bpe_49k.json"))
    with pytest.raises(InputError):
        ranks.tokens(np.array([len(ranks.ranks)]))


def test_edge_case_rows_round_trip_with_offsets(odd, rank_path, encoding):
    expected = Counter()
    for doc_id, text in edge_case_rows():
        ids = encoding.encode_ordinary(text or "")
        offsets = [*accumulate(map(len, encoding.decode_tokens_bytes(ids)), initial=0)][
            :-1
        ]
        expected[
            doc_id,
            len(ids),
            pack_uint32(ids),
            pack_uint32(offsets),
            (text or "").encode(),
        ] += 1
    assert (
        Counter(values(bpe.decode(bpe.encode(odd, rank_path), rank_path))) == expected
    )


def test_offset_check_detects_vocabulary_mismatch(spark, rank_path):
    encoded_df = bpe.encode(
        make_documents(spark, [generate_text(1, 30)]),
        resolve_tokenizer_path("byte_bpe_50k.tiktoken"),
    )
    with pytest.raises(PythonException, match="do not fit"):
        bpe.decode(encoded_df, rank_path, check_offsets=True).collect()


def test_null_ids_decode_to_empty_bytes_and_invalid_utf8_is_replaced(spark, rank_path):
    # The invalid UTF-8 is synthetic test data.
    invalid_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61ff' AS STRING) AS text")
    encoded_df = (
        bpe.encode(invalid_df, rank_path).select("ids").union(spark.sql("SELECT NULL"))
    )
    decoded_df = bpe.decode(encoded_df.withColumn("decoded", lit(0)), rank_path)
    assert values(decoded_df, "decoded") == [(b"",), ("a�".encode(),)]


def test_token_count_lookup_returns_stored_count_or_zero():
    pieces = [str(i).encode() for i in range(3000)]
    stored_keys, lookup_keys = (
        Ragged.of(pa.array(keys)) for keys in (pieces[:1024], pieces)
    )
    counts = np.arange(1024) % 300 + 1
    actual = token_counts.TokenCountTable(stored_keys, counts).lookup(lookup_keys)
    assert actual.tolist() == [*np.where(counts < 256, counts, 0), *[0] * 1976]


@pytest.mark.parametrize("table_entries", [0, 20, 2**16])
def test_token_counts_are_independent_of_lookup_table_size(
    spark, tokenizer_path, library_ids, table_entries
):
    texts = [
        generate_text(1, 400),
        generate_text(2, 300, "el"),
        "it's<|endoftext|> 'll  \n",
        "字" * 200,
    ]
    counts_df = token_counts.count_tokens(
        make_documents(spark, texts), tokenizer_path, table_entries
    )
    expected = [
        (doc_id, len(text.encode()), len(library_ids(text)))
        for doc_id, text in enumerate(texts)
    ]
    assert values(counts_df) == expected


def test_counts_tokens_in_edge_case_rows(odd, tokenizer_path, library_ids):
    counts = values(
        token_counts.count_tokens(odd, tokenizer_path), "doc_id", "n_tokens"
    )
    assert Counter(counts) == Counter(
        (doc_id, len(library_ids(text))) for doc_id, text in edge_case_rows()
    )


def test_empty_input(nothing, tokenizer_path, rank_path):
    assert values(token_counts.count_tokens(nothing, tokenizer_path)) == []
    assert values(bpe.decode(bpe.encode(nothing, rank_path), rank_path)) == []


def test_tokenizes_sample_data_without_shuffle(
    spark, sample_dir, encoding, library_ids
):
    counts_df = queries.document_token_counts(spark, sample_dir)
    digests_df = queries.bpe_round_trip(spark, sample_dir)
    assert "Exchange" not in explain_plan(counts_df) + explain_plan(digests_df)
    rows = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    for row, count_row, digest_row in zip(
        rows, values(counts_df), values(digests_df), strict=True
    ):
        text_bytes, token_count = row["text"].encode(), len(library_ids(row["text"]))
        ids = encoding.encode_ordinary(row["text"])
        hashes = (
            hashlib.sha256(payload).hexdigest()
            for payload in (pack_uint32(ids), text_bytes)
        )
        assert count_row == (
            row["doc_id"],
            len(text_bytes),
            token_count,
            token_count > 1024,
        )
        assert digest_row == (row["doc_id"], len(ids), *hashes)

"""Exact token counts using a two-tier lookup, without a shuffle.

A text's token count is the sum over its pre-tokens. Frequent pre-tokens are resolved by a vectorised
lookup in a broadcast hash table. The rest fall back to a worker-local cache, and BPE merges run only
on a cache miss. The table's contents affect performance, never the counts.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from netlapse.llm.arrays import Ragged, split_batches_by_bytes, hash_spans
from netlapse.llm.corpus import map_batches, uniform, select_utf8_texts
from netlapse.llm.vocabularies import ID_TYPE, TokenizerFile, Vocabulary

# Longer texts are excluded when sampling for the lookup table, to bound the sample's size.
MAX_SAMPLED_TEXT_BYTES = 2**14


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    max_table_entries: int = 2**16,
    max_sample_documents: int = 2000,
) -> DataFrame:
    """Return each text's `doc_id`, `n_bytes` and `n_tokens`, with no truncation or special tokens added.

    Null texts are treated as empty. Each input row yields one output row, regardless of id, and
    empty input yields empty output.

    Args:
        tokenizer_path: path to a byte-level BPE file in the `tokenizers` library's format.
        max_table_entries: maximum number of pre-tokens in the broadcast table, at up to 72 bytes each.
        max_sample_documents: maximum number of texts sampled to find the frequent pre-tokens.
    """
    texts_df = select_utf8_texts(documents)
    lookup_table = _build_token_count_table(
        texts_df, tokenizer_path, max_table_entries, max_sample_documents
    )
    broadcast_lookups = documents.sparkSession.sparkContext.broadcast(
        (lookup_table, TokenizerFile(tokenizer_path))
    )

    def count_batch(batch: pa.RecordBatch) -> dict:
        table, vocabulary = broadcast_lookups.value
        pre_tokens = vocabulary.pre_tokens(batch["text"])
        counts = table.lookup(pre_tokens.pieces).astype(np.int64)
        is_miss = counts == 0
        pieces, indices = pre_tokens.distinct(is_miss)
        counts[is_miss] = _count_tokens_per_piece(vocabulary, pieces)[
            indices.to_numpy()
        ]
        return {
            "doc_id": batch["doc_id"],
            "n_bytes": Ragged.of(batch["text"]).lengths,
            "n_tokens": pre_tokens.per_text.sums(counts),
        }

    return map_batches(
        texts_df, count_batch, "doc_id long, n_bytes long, n_tokens long"
    )


class TokenCountTable:
    """An open-addressing hash table that maps 64-bit pre-token hashes to token counts."""

    def __init__(self, pieces: Ragged, counts: np.ndarray):
        """Build the table, skipping counts that overflow a byte. A count of 0 marks a free slot."""
        capacity = 4 << max(len(pieces) - 1, 0).bit_length()
        self._hashes = np.zeros(capacity, np.uint64)
        self._counts = np.zeros(capacity, np.uint8)
        hashes, slots = self._home(pieces)
        pending = np.flatnonzero(counts < 256)
        while len(pending):
            at_free_slot = pending[self._counts[slots[pending]] == 0]
            inserted = at_free_slot[
                np.unique(slots[at_free_slot], return_index=True)[1]
            ]
            self._hashes[slots[inserted]] = hashes[inserted]
            self._counts[slots[inserted]] = counts[inserted]
            pending = np.setdiff1d(pending, inserted, assume_unique=True)
            slots[pending] = (slots[pending] + 1) % capacity

    def lookup(self, pieces: Ragged) -> np.ndarray:
        """Return the token count of each pre-token, or 0 if it is not in the table."""
        hashes, slots = self._home(pieces)
        counts = self._counts[slots]
        probing = np.flatnonzero((self._hashes[slots] != hashes) & (counts > 0))
        while len(probing):
            slots[probing] = (slots[probing] + 1) % len(self._counts)
            counts[probing] = self._counts[slots[probing]]
            is_mismatch = self._hashes[slots[probing]] != hashes[probing]
            probing = probing[is_mismatch & (counts[probing] > 0)]
        return counts

    def _home(self, pieces: Ragged) -> tuple[np.ndarray, np.ndarray]:
        hashes = hash_spans(pieces.values, pieces.offsets[:-1], pieces.offsets[1:])
        return hashes, (hashes & np.uint64(len(self._counts) - 1)).view(np.int64)


def _build_token_count_table(
    texts_df: DataFrame,
    tokenizer_path: str,
    max_entries: int,
    max_sample_documents: int,
) -> TokenCountTable:
    """Build a lookup table of the most frequent pre-tokens in a bounded sample of texts."""
    vocabulary = TokenizerFile(tokenizer_path)
    is_sampled = uniform("doc_id") * texts_df.count() < max_sample_documents
    sample_df = texts_df.where(
        is_sampled & (octet_length("text") <= MAX_SAMPLED_TEXT_BYTES)
    )
    batches = (
        sample_df.orderBy("doc_id").limit(max_sample_documents).toArrow().to_batches()
    )
    pieces = [
        vocabulary.pre_tokens(batch["text"]).pieces.to_binary()
        for batch in split_batches_by_bytes(batches, "text")
    ]
    frequencies = (
        pa.chunked_array(pieces, pa.binary())
        .value_counts()
        .sort("descending", by="counts")
    )
    top_pieces = frequencies.field("values")[:max_entries]
    return TokenCountTable(
        Ragged.of(top_pieces),
        _count_tokens_per_piece(vocabulary, top_pieces.to_pylist()),
    )


def _count_tokens_per_piece(vocabulary: Vocabulary, pieces: list[bytes]) -> np.ndarray:
    return Ragged.of(vocabulary.packed_ids(pieces), ID_TYPE).lengths

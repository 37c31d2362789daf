"""Corpus-wide aggregation by hashed key, shuffling only a few bytes per key.

A corpus has about as many shingles as words, and most occur once. One Spark row per shingle would
shuffle several times the corpus size. Instead, documents are hash-partitioned into blocks of a few
megabytes:

1. Each block pre-aggregates its keys and sends them as packed arrays to buckets of the key space.
2. Each bucket merges the partial aggregates of keys found in multiple blocks and returns only those.
3. Each block is cogrouped with its responses and computes the result for its documents.

A bucket receives one entry per block and key, regardless of how many documents share the key. As
the corpus grows, blocks and buckets grow in number, not in size. They form a butterfly network of
bounded degree, so the packed arrays stay large and hot keys are partially aggregated at each hop.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from netlapse.llm.arrays import Ragged, find, release_memory, run_start_mask
from netlapse.llm.corpus import prepare_workers, select_texts
from netlapse.operators.joins import repartition_by_keys

BLOCK_BYTES = 2**22

# One hop connects up to 2**HOP_BITS blocks, which is 256 GB of text. Two hops reach 16 PB.
HOP_BITS = 16

_PARCEL = "block long, bucket long, fingerprints binary, facts binary"


class KeyValueTable(NamedTuple):
    """Parallel arrays of keys and values, sorted by ascending key."""

    keys: np.ndarray
    values: np.ndarray


class KeyAggregator(Protocol):
    """A per-key aggregation. Blocks are tables of `doc_id` and `text`, sorted by ascending id."""

    fact_type: np.dtype
    schema: str

    def summarise(self, block: pa.Table) -> KeyValueTable:
        """Compute the block's partial aggregates, one per distinct key."""

    def combine(self, facts: Ragged) -> np.ndarray:
        """Merge each row of same-key aggregates into one. Must be commutative and associative."""

    def finish(self, block: pa.Table, combined: KeyValueTable) -> pa.Table:
        """Compute the block's result from the global aggregates of keys shared with other blocks."""


def truncate_hashes(hashes: np.ndarray, bucket_bits: int) -> np.ndarray:
    """Truncate 64-bit hashes to a bucket id and a 32-bit fingerprint.

    Bucket size is bounded, so about one key in ten thousand collides at any scale. An aggregator
    must treat a match as a candidate to verify, never as proof that two keys are equal.
    """
    return hashes >> np.uint64(32 - bucket_bits)


class DocumentBlocks:
    """Documents hash-partitioned by id into blocks of about `block_bytes`.

    Rows with a null id are dropped. For duplicate ids, the text that sorts last is kept.
    """

    def __init__(self, documents: DataFrame, block_bytes: int = BLOCK_BYTES):
        prepare_workers(documents.sparkSession)
        docs_with_id = select_texts(documents).where(col("doc_id").isNotNull())
        total_bytes = docs_with_id.agg(F.sum(octet_length("text") + 8)).first()[0] or 1
        self.count = math.ceil(total_bytes / block_bytes)
        self.bucket_bits = (self.count - 1).bit_length()
        self._texts = repartition_by_keys(
            docs_with_id.withColumn("block", self.block_of("doc_id")), "block"
        )

    def block_of(self, doc_id: str) -> Column:
        return pmod(xxhash64(doc_id), lit(self.count))

    def take_census(self, aggregator: KeyAggregator) -> DataFrame:
        """Pre-aggregate each block, merge shared keys across blocks and compute the results."""
        router = _ShuffleRouter(aggregator, self.bucket_bits, HOP_BITS)

        def build_requests(block: tuple, rows: pa.Table) -> pa.Table:
            return router.ask(
                block[0].as_py(), aggregator.summarise(_build_deduplicated_block(rows))
            )

        def finalize_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            return aggregator.finish(block, router.read(responses))

        requests = self._texts.groupBy("block").applyInArrow(build_requests, _PARCEL)
        return self.visit(router.answers(requests), finalize_block, aggregator.schema)

    def visit(
        self,
        rows: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the documents with `rows` on the `block` column and apply `func` to each pair."""

        def apply_to_block(block: pa.Table, block_rows: pa.Table) -> pa.Table:
            return func(_build_deduplicated_block(block), block_rows)

        grouped_rows = repartition_by_keys(rows, "block").groupBy("block")
        return (
            self._texts.groupBy("block")
            .cogroup(grouped_rows)
            .applyInArrow(apply_to_block, schema)
        )


def _build_deduplicated_block(rows: pa.Table) -> pa.Table:
    release_memory()
    rows = rows.drop("block").sort_by([("doc_id", "ascending"), ("text", "descending")])
    return rows.filter(run_start_mask(rows["doc_id"].to_numpy()))


@dataclass(frozen=True)
class _ShuffleRouter:
    """Routes keys from blocks to buckets, and the responses back to the blocks.

    Each hop replaces up to `hop_bits` bits of the sender's id with those of the key, most
    significant first, until the lowest `bits` bits are all resolved. An intermediate node acts as
    a bucket for the previous hop and a block for the next, and holds about as many keys as either.
    """

    census: KeyAggregator
    bits: int
    hop_bits: int

    def ask(self, block: int, facts: KeyValueTable) -> pa.Table:
        """Serialize a block's partial aggregates into request messages for the first hop."""
        return self._parcels(np.full(len(facts.keys), block), *facts)

    def read(self, messages: pa.Table) -> KeyValueTable:
        """Deserialize the aggregates in first-hop messages."""
        return self._opened(messages)[1]

    def answers(self, requests: DataFrame) -> DataFrame:
        """Return response messages with the global aggregates of each block's shared keys."""
        next_hop = _ShuffleRouter(self.census, self._bits_left, self.hop_bits)

        def build_responses(messages: pa.Table) -> pa.Table:
            empty = KeyValueTable(
                np.empty(0, np.uint64), np.empty(0, self.census.fact_type)
            )
            return self._answered(messages, empty)

        def forward_requests(bucket: tuple, messages: pa.Table) -> pa.Table:
            keys, values = self.read(messages)
            starts = np.flatnonzero(run_start_mask(keys))
            combined = self.census.combine(Ragged(values, np.append(starts, len(keys))))
            return next_hop.ask(
                bucket[0].as_py(), KeyValueTable(keys[starts], combined)
            )

        def relay_responses(messages: pa.Table, responses: pa.Table) -> pa.Table:
            return self._answered(messages, next_hop.read(responses))

        buckets = repartition_by_keys(requests, "bucket").groupBy("bucket")
        if not next_hop.bits:
            return buckets.applyInArrow(build_responses, _PARCEL)
        responses = repartition_by_keys(
            next_hop.answers(buckets.applyInArrow(forward_requests, _PARCEL)), "block"
        )
        return buckets.cogroup(responses.groupBy("block")).applyInArrow(
            relay_responses, _PARCEL
        )

    @property
    def _bits_left(self) -> int:
        """Number of bits unresolved after the first hop, with bits split about evenly over hops."""
        hops = max(math.ceil(self.bits / self.hop_bits), 1)
        return self.bits - math.ceil(self.bits / hops)

    def _answered(
        self, messages: pa.Table, global_aggregates: KeyValueTable
    ) -> pa.Table:
        """Build a bucket's responses, using `global_aggregates` for keys also found outside it."""
        blocks, (keys, values) = self._opened(messages)
        starts = np.flatnonzero(run_start_mask(keys))
        block_counts = np.diff(starts, append=len(keys))
        has_global, global_indices = find(global_aggregates.keys, keys[starts])
        is_shared = has_global | (block_counts > 1)
        entry_mask = np.repeat(is_shared, block_counts)
        block_counts = block_counts[is_shared]
        combined = self.census.combine(
            Ragged.with_lengths(values[entry_mask], block_counts)
        )
        combined[has_global[is_shared]] = global_aggregates.values[global_indices]
        blocks = blocks[entry_mask]
        keys = keys[entry_mask]
        values = np.repeat(combined, block_counts)
        order = np.argsort(blocks, kind="stable")
        return self._parcels(blocks[order], keys[order], values[order])

    def _parcels(
        self, blocks: np.ndarray, keys: np.ndarray, values: np.ndarray
    ) -> pa.Table:
        """Pack each run of entries with the same block and bucket into one message row."""
        buckets = (
            self._settled((keys >> 32).astype(np.int64))
            | blocks & 2**self._bits_left - 1
        )
        starts = np.flatnonzero(run_start_mask(blocks) | run_start_mask(buckets))
        offsets = np.append(starts, len(keys))
        return pa.table(
            {
                "block": blocks[starts],
                "bucket": buckets[starts],
                "fingerprints": Ragged(
                    keys.astype(self._fingerprint_type), offsets
                ).to_binary(),
                "facts": Ragged(values, offsets).to_binary(),
            }
        )

    def _opened(self, messages: pa.Table) -> tuple[np.ndarray, KeyValueTable]:
        """Unpack messages into block ids and their key-value entries, sorted by ascending key."""
        fingerprints = Ragged.of(messages["fingerprints"], self._fingerprint_type)
        buckets = self._settled(messages["bucket"].to_numpy()).astype(np.uint64)
        keys = np.repeat(buckets << 32, fingerprints.lengths) | fingerprints.values
        order = np.argsort(keys)
        blocks = np.repeat(messages["block"].to_numpy(), fingerprints.lengths)
        values = Ragged.of(messages["facts"], self.census.fact_type).values
        return blocks[order], KeyValueTable(keys[order], values[order])

    def _settled(self, buckets: np.ndarray) -> np.ndarray:
        return buckets >> self._bits_left << self._bits_left

    @property
    def _fingerprint_type(self) -> np.dtype:
        """Smallest dtype that holds the key bits not implied by the bucket id."""
        return np.min_scalar_type(2 ** (32 + self._bits_left) - 1)

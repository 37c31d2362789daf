"""Pack documents into training sequences: concatenate their token ids and split at a fixed length.

The first pass tokenises each partition and records each document's offset within it. A prefix sum
over the partition totals gives each partition's global offset, and the second pass splits the
documents. Token ids are materialised once between the passes, so a task retry cannot change an
offset, and they are not shuffled. Only the final sequence can be short.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from netlapse.errors import InputError
from netlapse.llm.arrays import Ragged, split_batches_by_bytes
from netlapse.llm.corpus import prepare_workers, select_utf8_texts
from netlapse.llm.vocabularies import ID_TYPE, TokenizerFile
from netlapse.operators.joins import broadcast_if_small
from netlapse.sources.scratch import materialize

SEQUENCE_LENGTH = 1024


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenise documents and split them at sequence boundaries, returning one row per segment.

    Each document is terminated with `end_id`, so a null or empty text yields just that token.
    All rows are packed in input partition order, regardless of id. Empty input gives empty output.

    Returns:
        `doc_id`; the segment's `start` within the document's `doc_tokens` tokens; its `length` and
        `ids`; and its `offset` in the sequence `sequence_id`.
    """
    if sequence_length < 1:
        raise InputError("a sequence must hold at least one token")
    tokenised = materialize(_tokenise_documents(documents, tokenizer_path, end_id))
    doc_start = col("partition_start") + col("start_in_partition")
    doc_end = doc_start + col("doc_tokens")
    sequence_id_bounds = (
        call_function("div", position, lit(sequence_length))
        for position in (doc_start, doc_end - 1)
    )
    sequence_start = col("sequence_id") * sequence_length
    segment_start = greatest(doc_start, sequence_start)
    start_in_doc = segment_start - doc_start
    length = least(doc_end, sequence_start + sequence_length) - segment_start
    byte_slice = (ID_TYPE.itemsize * start_in_doc + 1).cast("int"), (
        ID_TYPE.itemsize * length
    ).cast("int")
    return (
        tokenised.join(
            broadcast_if_small(_compute_partition_offsets(tokenised), allowance=8),
            "partition",
        )
        .withColumn("sequence_id", explode(sequence(*sequence_id_bounds)))
        .select(
            "doc_id",
            start_in_doc.alias("start"),
            length.alias("length"),
            substring("ids", *byte_slice).alias("ids"),
            "doc_tokens",
            "sequence_id",
            (segment_start - sequence_start).alias("offset"),
        )
    )


def assemble_sequences(
    segments: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `n_tokens`, `ids` and segment `boundaries`.

    A short sequence is padded to the full length, unless its own length is a power of two.
    """
    segment = struct("offset", "length", "doc_id", "start", "ids")
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    padded = rpad(ids, lit(ID_TYPE.itemsize * sequence_length), padding)
    return (
        segments.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            sort_array(collect_list(segment)).alias("pieces"),
        )
        .select(
            "sequence_id",
            "n_tokens",
            when(bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
            transform("pieces", lambda segment: segment.dropFields("ids")).alias(
                "boundaries"
            ),
        )
    )


def _tokenise_documents(
    documents: DataFrame, tokenizer_path: str, end_id: int
) -> DataFrame:
    prepare_workers(documents.sparkSession)
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(
        TokenizerFile(tokenizer_path)
    )

    def tokenise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        for batch in split_batches_by_bytes(batches, "text"):
            ids = broadcast_tokenizer.value.encode(batch["text"])
            terminated_ids = np.insert(ids.values, ids.offsets[1:], end_id)
            ids = Ragged.with_lengths(terminated_ids, ids.lengths + 1)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "partition": np.full(len(batch), partition_id),
                    "start_in_partition": token_offset + ids.offsets[:-1],
                    "doc_tokens": ids.lengths,
                    "ids": ids.to_binary(),
                }
            )
            token_offset += len(ids.values)

    schema = "doc_id long, partition long, start_in_partition long, doc_tokens long, ids binary"
    return select_utf8_texts(documents).mapInArrow(tokenise_partition, schema)


def _compute_partition_offsets(tokenised: DataFrame) -> DataFrame:
    """Compute each partition's token offset. The global window sees only one row per partition."""
    preceding_window = Window.orderBy("partition").rowsBetween(
        Window.unboundedPreceding, -1
    )
    totals = tokenised.groupBy("partition").agg(F.sum("doc_tokens").alias("total"))
    start = coalesce(F.sum("total").over(preceding_window), lit(0))
    return materialize(totals.select("partition", start.alias("partition_start")))

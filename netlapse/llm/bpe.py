"""Byte-level BPE encoding and decoding of whole corpora, without a shuffle.

Each input row produces one output row regardless of its id, so duplicates are preserved and empty
input yields empty output. Token ids and offsets are binary columns of little-endian unsigned
32-bit integers.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from netlapse.errors import InputError
from netlapse.llm.arrays import Ragged
from netlapse.llm.corpus import map_batches, select_utf8_texts
from netlapse.llm.vocabularies import ID_TYPE, RankFile


def encode(documents: DataFrame, rank_file: str) -> DataFrame:
    """Tokenize documents into `doc_id`, `n_tokens`, `ids` and `offsets` (each token's start byte).

    Null text is treated as empty and has no tokens. No string is treated as a special token.
    """
    vocabulary = documents.sparkSession.sparkContext.broadcast(RankFile(rank_file))

    def encode_batch(batch: pa.RecordBatch) -> dict:
        ids = vocabulary.value.encode(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "n_tokens": ids.lengths,
            "ids": ids.to_binary(),
            "offsets": _token_offsets(ids, vocabulary.value.tokens(ids.values)),
        }

    schema = "doc_id long, n_tokens long, ids binary, offsets binary"
    return map_batches(select_utf8_texts(documents), encode_batch, schema)


def decode(
    encoded: DataFrame, rank_file: str, check_offsets: bool = False
) -> DataFrame:
    """Decode `ids` into a binary `decoded` column, replacing any existing column of that name.

    Null ids become empty. The result is binary because a slice of a document's ids can start or
    end inside a multi-byte character. An out-of-vocabulary id fails the job. With `check_offsets`,
    the job also fails if the token offsets differ from the `offsets` produced by `encode`, which
    detects ids from a different vocabulary.
    """
    vocabulary = encoded.sparkSession.sparkContext.broadcast(RankFile(rank_file))
    input_df = encoded.drop("decoded").withColumn("ids", coalesce("ids", lit(b"")))

    def decode_batch(batch: pa.RecordBatch) -> dict:
        ids = Ragged.of(batch["ids"], ID_TYPE)
        tokens = vocabulary.value.tokens(ids.values)
        if check_offsets and not _token_offsets(ids, tokens).equals(
            batch["offsets"].cast(pa.binary())
        ):
            raise InputError(f"the ids and their offsets do not fit {rank_file}")
        decoded = Ragged(tokens.values, tokens.offsets[ids.offsets])
        return dict(zip(batch.column_names, batch.columns), decoded=decoded.to_binary())

    schema = input_df.withColumn("decoded", col("ids")).schema
    return map_batches(input_df, decode_batch, schema, sized_by="ids")


def _token_offsets(ids: Ragged, tokens: Ragged) -> pa.Array:
    text_starts = np.repeat(tokens.offsets[ids.offsets[:-1]], ids.lengths)
    return Ragged(
        (tokens.offsets[:-1] - text_starts).astype(ID_TYPE), ids.offsets
    ).to_binary()

"""Tests that `take_census` gives every block corpus-wide aggregates over any number of shuffles."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from netlapse.llm import blocks, passages
from netlapse.llm.arrays import Ragged, find
from netlapse.llm.blocks import DocumentBlocks, KeyValueTable, truncate_hashes
from netlapse.llm.shingles import word_hashes
from tests.builders import values
from tests.llm.documents import make_documents, replace_words, generate_text


def make_word_counter(bucket_bits, max_fan_in):
    """Build a word counter that fails if it merges over `max_fan_in` partial counts for one word."""

    class WordCounter:
        fact_type = np.dtype(np.int64)
        schema = "doc_id long, counts array<long>"

        def summarise(self, block):
            return KeyValueTable(
                *np.unique(self.keys(block).values, return_counts=True)
            )

        def combine(self, partial_counts):
            if partial_counts.lengths.max(initial=0) > max_fan_in:
                raise OverflowError("a word was not combined on its way")
            return partial_counts.sums(partial_counts.values)

        def finish(self, block, global_counts):
            words, (keys, counts) = self.keys(block), self.summarise(block)
            found, indices = find(global_counts.keys, keys)
            counts[found] = global_counts.values[indices]
            word_counts = Ragged(
                counts[np.searchsorted(keys, words.values)], words.offsets
            )
            return pa.table(
                {"doc_id": block["doc_id"], "counts": word_counts.to_lists()}
            )

        def keys(self, block):
            words = word_hashes(Ragged.of(block["text"]))
            return Ragged(truncate_hashes(words.values, bucket_bits), words.offsets)

    return WordCounter()


@pytest.mark.parametrize("hop_bits", [6, 3, 2])
def test_counts_are_global_and_hot_key_is_partially_aggregated(
    spark, monkeypatch, hop_bits
):
    monkeypatch.setattr(blocks, "HOP_BITS", hop_bits)
    rng = random.Random(3)
    texts = [
        ["everywhere", f"own{doc_id}", *(f"word{rng.randrange(400)}" for _ in range(4))]
        for doc_id in range(200)
    ]
    doc_blocks = DocumentBlocks(
        make_documents(spark, [*map(" ".join, texts), None]), block_bytes=250
    )
    counts = Counter(word for text in texts for word in text)
    actual = values(
        doc_blocks.take_census(make_word_counter(doc_blocks.bucket_bits, 2**hop_bits))
    )
    assert doc_blocks.bucket_bits == 6
    assert actual == [
        (n, [counts[word] for word in text]) for n, text in enumerate([*texts, []])
    ]


def test_finds_first_passage_occurrence_across_multiple_shuffles(spark, monkeypatch):
    monkeypatch.setattr(blocks, "HOP_BITS", 2)
    passage = generate_text("shared", 120)
    versions = [passage, replace_words(passage, 60)]
    texts = [
        f"{generate_text(n, 29)} before{n} {versions[n % 2]} after{n}"
        for n in range(40)
    ]
    settings = passages.PassageSettings(block_bytes=2500)
    result_df = passages.find_repeated_passages(make_documents(spark, texts), settings)
    assert values(result_df, "doc_id", "start", "end", "source_id") == [
        (doc_id, 30, 150, 0) for doc_id in range(1, 40)
    ]

"""Language identification with a byte-level convolutional network.

The network is trained on the driver using a bounded sample of windows, then broadcast; its weights
take only kilobytes. Inference covers each text in full using overlapping fixed-length windows.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, greatest, length, lit, substring

from netlapse.llm.arrays import Ragged, concat_ranges
from netlapse.llm.byte_network import FILTER_WIDTHS, PADDING, WINDOW_BYTES, ByteNetwork
from netlapse.llm.corpus import (
    balanced_sample,
    map_batches,
    select_texts,
    uniform,
    select_utf8_texts,
)

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"

# Windows overlap just enough for the widest filter to cover every byte n-gram once.
_STRIDE = WINDOW_BYTES - max(FILTER_WIDTHS) + 1


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its language labels, in class index order."""

    languages: tuple[str, ...]
    network: ByteNetwork


def train_language_model(
    labelled_documents: DataFrame,
    max_documents: int = 8000,
    windows_per_document: int = 8,
    filters_per_width: int = 16,
    steps: int = 800,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict `lang` from `text`, ignoring rows with no label or no letters.

    Samples at most `max_documents`, roughly balanced by language, and takes `windows_per_document`
    windows at random offsets in each. `doc_id` is used only to make sampling deterministic.
    """
    valid_texts = select_texts(labelled_documents, col("lang").cast("string")).where(
        col("text").rlike(_LETTER_PATTERN)
    )
    text_bytes = col("text").cast("binary")
    num_offsets = greatest(length(text_bytes) - WINDOW_BYTES + 1, lit(1))
    starts = [
        uniform("doc_id", lit(i)) * num_offsets for i in range(windows_per_document)
    ]
    windows = array(
        *(
            substring(text_bytes, start.cast("int") + 1, WINDOW_BYTES)
            for start in starts
        )
    )
    candidates = valid_texts.select("doc_id", "lang", windows.alias("windows"))
    sample = balanced_sample(candidates, "lang", max_documents).toArrow()

    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(seed)
    network = ByteNetwork(max(len(languages), 1), filters_per_width, rng)
    if len(languages) > 1:
        raw_windows = Ragged.of(pc.list_flatten(sample["windows"]))
        padded_windows = _extract_padded_windows(
            raw_windows.values, raw_windows.offsets[:-1], raw_windows.offsets[1:]
        )
        network.fit(padded_windows, np.repeat(labels, windows_per_document), steps, rng)
    return LanguageModel(tuple(languages), network)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's language, returning `doc_id`, `lang_pred` and `score`.

    `score` is the predicted language's length-weighted mean probability over all windows. Null
    texts and texts without letters get `und` with a score of 0, as do all texts if the model has no
    languages. Ties go to the language that sorts first. Each input row produces one output row
    regardless of its ID, so duplicates are preserved and empty input produces empty output.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def predict_batch(batch: pa.RecordBatch) -> dict:
        languages = broadcast_model.value.languages
        network = broadcast_model.value.network
        probabilities = _mean_probabilities(Ragged.of(batch["text"]), network)
        has_letter = pc.match_substring_regex(batch["text"], _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        can_classify = has_letter & bool(languages)
        label_indices = np.where(
            can_classify, probabilities.argmax(axis=1), len(languages)
        )
        return {
            "doc_id": batch["doc_id"],
            "lang_pred": pa.array([*languages, UNDETERMINED]).take(label_indices),
            "score": np.where(can_classify, probabilities.max(axis=1).clip(0, 1), 0.0),
        }

    schema = "doc_id long, lang_pred string, score double"
    return map_batches(select_utf8_texts(documents), predict_batch, schema)


def _mean_probabilities(texts: Ragged, network: ByteNetwork) -> np.ndarray:
    window_counts = -(-texts.lengths // _STRIDE)
    text_indices = np.repeat(np.arange(len(texts)), window_counts)
    starts = texts.offsets[text_indices] + _STRIDE * concat_ranges(0, window_counts)
    ends = texts.offsets[text_indices + 1]
    weights = np.minimum(ends - starts, _STRIDE) / texts.lengths[text_indices]
    window_probabilities = network.probabilities(
        _extract_padded_windows(texts.values, starts, ends)
    )
    means = np.zeros((len(texts), window_probabilities.shape[1]))
    np.add.at(means, text_indices, window_probabilities * weights[:, None])
    return means


def _extract_padded_windows(
    text_bytes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Extract a window at each start offset, padding positions past the end of its text."""
    token_ids = np.concatenate([text_bytes, np.zeros(WINDOW_BYTES, np.uint16)])
    windows = np.lib.stride_tricks.sliding_window_view(token_ids, WINDOW_BYTES)[starts]
    windows[np.arange(WINDOW_BYTES) >= (ends - starts)[:, None]] = PADDING
    return windows
